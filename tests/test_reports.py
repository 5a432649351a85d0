"""Reports on sources, series, preprocessing, segments and forecasts, recomputed with pandas from their inputs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockwise.operators import clustering as cl
from stockwise.operators import evaluation as ev
from stockwise.operators import features as feat
from stockwise.operators import preprocessing as pre
from stockwise.operators import quality as q
from stockwise.plans import demand, forecasting, quality, replenishment, segmentation
from stockwise.plans.run import plan_run

COLS = feat.CLUSTER_FEATURES


@pytest.fixture(scope="module")
def run(spark, sf_dir):
    return plan_run(spark, sf_dir)


def _table(df, *key):
    frame = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    return frame.set_index(list(key)).sort_index() if key else frame


def _same(found, expected, **tolerance):
    pd.testing.assert_frame_equal(
        found[expected.columns], expected.loc[found.index], check_dtype=False, check_names=False, **tolerance
    )
    assert len(found) == len(expected)


# ---- sources ---------------------------------------------------------------

def test_null_profile_lists_columns_with_missing_values(spark, sf_dir, run):
    missing = _table(run.src.articles).isna().sum()
    missing = missing[missing > 0]
    found = _table(quality.null_profile(spark, sf_dir), "column_name")
    assert found.nulls.to_dict() == missing.to_dict()
    n = run.src.articles.count()
    assert found.share_pct.to_dict() == {c: round(100 * v / n, 2) for c, v in missing.items()}


def test_key_violations_of_sales_lines(spark, sf_dir, run):
    found = _table(quality.source_key_violations(spark, sf_dir), "table_name")
    lines, heads = _table(run.src.billing_lines), _table(run.src.billing_headers)
    sizes = lines.groupby(["doc_kind", "doc_id", "line_no"]).size()
    known = set(zip(heads.doc_kind, heads.doc_id))
    assert tuple(found.loc["billing_lines"]) == (
        len(lines), len(sizes), (sizes > 1).sum(), 0, sum(k not in known for k in zip(lines.doc_kind, lines.doc_id))
    )
    brands = _table(run.src.brand_params).brand.str.strip().str.upper().value_counts()
    assert found.loc["brand_params", ["distinct_keys", "duplicate_keys"]].tolist() == [len(brands), (brands > 1).sum()]
    assert (found.loc[~found.index.isin(["billing_lines", "purchase_lines"]), "orphan_rows"] == 0).all()


def test_negative_demand_is_counted_over_the_demand_series(spark, sf_dir, run):
    series = _table(run.dense_series)
    found = {r.month: r.negative_items for r in quality.negative_demand_audit(spark, sf_dir).collect()}
    assert found.pop(None) == (series.qty < 0).sum()
    assert found == (series.qty < 0).groupby(series.month).sum().to_dict() and len(found) == 31
    rows = spark.createDataFrame([(dt.date(2026, 1, 31), -1.0), (dt.date(2026, 1, 31), 0.0)], "month date, qty double")
    assert sorted(map(tuple, q.negative_demand_audit(rows).collect()), key=str) == [(None, 1), (dt.date(2026, 1, 31), 1)]


def test_two_leading_salespeople_per_item(spark, sf_dir, run):
    ranking = _table(run.salesperson_ranking)
    found = _table(replenishment.top_salespeople(spark, sf_dir), "item_id")
    assert set(found.index) == set(ranking.item_id)
    for r in (1, 2):
        part = ranking[ranking["rank"] == r].set_index("item_id").sort_index()
        names = part.salesperson_id.map(lambda i: "" if pd.isna(i) else str(int(i))) + " - " + part.salesperson
        assert found[f"seller_{r}"].dropna().to_dict() == names.dropna().to_dict()
        for ours, theirs in (("qty", "net_qty"), ("share", "share"), ("docs", "net_docs")):
            assert found[f"{ours}_{r}"].dropna().to_dict() == pytest.approx(part[theirs].dropna().to_dict())


def test_leading_customers_are_picked_before_an_items_customers_meet(spark, sf_dir, run):
    ranking = _table(run.customer_ranking)
    found = _table(replenishment.top_customers(spark, sf_dir), "item_id")
    for r in range(1, 6):
        part = ranking[ranking["rank"] == r].set_index("item_id")
        assert found[f"customer_{r}"].dropna().to_dict() == (part.customer_id + " - " + part.customer_name).to_dict()
    plan = replenishment.top_customers(spark, sf_dir).select("*")._jdf.queryExecution().executedPlan().toString()
    limit = plan.index("WindowGroupLimit")  # after the shuffle by item, and once more before it
    assert "WindowGroupLimit" in plan[plan.index("Exchange hashpartitioning(item_id", limit):]


# ---- series ----------------------------------------------------------------

def test_series_summary(spark, sf_dir, run):
    wide = _table(run.forecast_series).pivot(index="item_id", columns="month", values="qty").sort_index()
    train, test = wide.iloc[:, :-6], wide.iloc[:, -6:]
    expected = pd.DataFrame({
        "peak": wide.max(axis=1), "peak_month": wide.idxmax(axis=1), "train_sum": train.sum(axis=1),
        "test_sum": test.sum(axis=1), "train_mean": train.mean(axis=1), "test_mean": test.mean(axis=1),
        **{f"last_{k}_mean": train.iloc[:, -k:].mean(axis=1) for k in (6, 12, 24)},
        **{f"horizon_{k}": 6 * train.iloc[:, -k:].mean(axis=1) for k in (6, 12, 24)},
    })
    _same(_table(forecasting.series_summary(spark, sf_dir), "item_id"), expected)


def test_rolling_baselines_look_one_month_ahead(spark, sf_dir, run):
    wide = _table(run.forecast_series).pivot(index="item_id", columns="month", values="qty")
    found = _table(forecasting.rolling_baselines(spark, sf_dir), "item_id", "month", "model")
    assert len(found) == len(wide) * 6 * 5
    for (item, month, model), row in found.iterrows():
        place = wide.columns.get_loc(month)
        k = 1 if model == "naive" else int(model.removeprefix("mean_"))
        assert row.actual == wide.loc[item, month]
        assert row.forecast == pytest.approx(wide.loc[item].iloc[place - k:place].mean(), abs=0.0051)


# ---- preprocessing -----------------------------------------------------------

def _shape(frame):
    return frame.skew().fillna(0), frame.kurtosis().fillna(0)


def test_clipping_and_the_choice_of_transforms(spark, sf_dir, run):
    raw = _table(run.clustering_input, "item_id")[COLS].astype(float)
    skew, kurtosis = _shape(raw)
    q1, q3 = raw.quantile(0.25), raw.quantile(0.75)
    heavy = (q3 != q1) & ((kurtosis >= 5) | (skew.abs() >= 2))
    assert heavy.any() and not heavy.all()
    clipped = raw.clip((q1 - 2 * (q3 - q1)).where(heavy, -np.inf), (q3 + 2 * (q3 - q1)).where(heavy, np.inf), axis=1)
    _same(_table(demand.winsorize_features(spark, sf_dir), "item_id"), clipped)
    skew, kurtosis = _shape(clipped)
    plan = _table(demand.transform_plan(spark, sf_dir), "variable")
    for c in COLS:
        signed = clipped[c].min() < 0
        bent = (abs(skew[c]) >= 1 if signed else skew[c] >= 1) or kurtosis[c] >= 5
        assert plan.loc[c, "transform"] == ("none" if not bent else "yeo_johnson" if signed else "log1p")
    report = _table(demand.preprocessing_report(spark, sf_dir), "variable")
    transformed = _table(run.transformed, "item_id")[COLS].astype(float)
    assert report.clipped.to_dict() == heavy.to_dict()
    assert report.skew_clipped.to_dict() == pytest.approx(skew.to_dict(), abs=1e-6)
    assert report.skew_transformed.fillna(0).to_dict() == pytest.approx(transformed.skew().fillna(0).to_dict(), abs=1e-6)


def test_scale_follows_from_the_quartiles_before_the_transforms(spark, sf_dir, run):
    transformed = _table(run.transformed, "item_id")[COLS].astype(float)
    for c, (median, spread) in run.scale_params.items():
        q1, q2, q3 = transformed[c].quantile([0.25, 0.5, 0.75])
        assert (median, spread) == pytest.approx((q2, q3 - q1 or 1.0), rel=1e-9, abs=1e-12)


def test_scaled_variables_that_dominate(spark, sf_dir, run):
    scaled = _table(run.scaled, "item_id")[COLS].astype(float)
    low, high, std = scaled.min(), scaled.max(), scaled.std()
    expected = pd.DataFrame({"min": low, "max": high, "range": high - low, "std": std,
                             "dominant": (std > 3) | (high.abs() > 8) | (low.abs() > 8)})
    _same(_table(demand.scale_dominance(spark, sf_dir), "variable"), expected)
    wide = spark.createDataFrame([(0.0, 0.0), (9.0, 1.0)], "a double, b double")
    assert {r.variable: r.dominant for r in pre.scale_dominance(wide, ["a", "b"]).collect()} == {"a": True, "b": False}


# ---- segments ----------------------------------------------------------------

def test_profile_and_leading_variables_of_segments(spark, sf_dir, run):
    raw = _table(run.clustering_input, "item_id")[COLS].astype(float)
    labels = _table(run.labels, "item_id").cluster
    profile = _table(segmentation.cluster_relative_profile(spark, sf_dir), "cluster", "variable")
    assert len(profile) == labels.nunique() * len(COLS)
    for (cluster, variable), row in profile.iterrows():
        assert row.cluster_mean == pytest.approx(raw.loc[labels[labels == cluster].index, variable].mean(), abs=0.0051)
        z = (row.cluster_mean - raw[variable].mean()) / raw[variable].std()
        assert row.z == pytest.approx(z, abs=0.0051)
        level = "very_" * (abs(row.z) >= 1) + ("high" if row.z > 0 else "low") if abs(row.z) >= 0.5 else "medium"
        assert row.level == level
    top = _table(segmentation.cluster_top_variables(spark, sf_dir), "cluster", "position")
    for cluster, part in profile.reset_index().groupby("cluster"):
        part = part.assign(size=-part.z.abs()).sort_values(["size", "variable"]).head(5)
        assert top.loc[cluster].variable.tolist() == part.variable.tolist() and top.loc[cluster].z.tolist() == part.z.tolist()


def test_segments_with_their_descriptions(spark, sf_dir, run):
    catalogue = {r.cluster: r for r in run.src.cluster_catalog.collect()}
    labels = _table(run.labels, "item_id").cluster
    summary = _table(segmentation.cluster_label_summary(spark, sf_dir), "cluster")
    assert summary["items"].to_dict() == labels.value_counts().to_dict()
    for cluster, row in summary.iterrows():
        assert row.share_pct == pytest.approx(100 * row["items"] / len(labels), abs=0.0051)
        assert row.description == catalogue[cluster].description
        assert row.candidate_models == ", ".join(catalogue[cluster].candidate_models)
    attached = segmentation.attach_segments(spark, sf_dir).collect()
    assert {r.item_id for r in attached} == {r.item_id for r in run.item_master.select("item_id").collect()}
    for r in attached:
        cluster = labels.get(r.item_id)
        assert r.cluster == cluster and (r.reviewer, r.review_date) == ("planning", dt.date(2026, 7, 31))
        assert r.demand_type == (None if cluster is None else catalogue[cluster].description)
        assert r.chosen_model is None and r.comment is None


def test_emptied_clusters_are_filled_again(spark):
    """Few distinct points and starts that leave centres without any."""
    points = spark.createDataFrame([(str(i), float(i % 4), 0.0) for i in range(40)], "item_id string, x double, y double")
    starts = [np.array([[0.0, 0.0], [0.0, 0.0], [50.0, 0.0], [60.0, 0.0]])]
    (centers,), (inertia,) = cl._lloyd_all(points, ["x", "y"], starts, 50)
    assert sorted(centers[:, 0]) == [0.0, 1.0, 2.0, 3.0] and inertia == 0
    assert cl.assign_nearest(points, ["x", "y"], centers).select("cluster").distinct().count() == 4


def test_sweep_keeps_its_labels(spark, sf_dir, run):
    from stockwise.sources import snapshots

    segmentation.kmeans_sweep(spark, sf_dir)
    kept = snapshots.read_snapshot(spark, run.store("snapshots", "kmeans_sweep_labels"), run.cfg.as_of)
    assert kept.groupBy("k").count().filter(F.col("count") == run.scaled.count()).count() == 8


# ---- forecasts ---------------------------------------------------------------

def test_whole_units_of_every_model(spark, sf_dir, run):
    forecasts = _table(run.all_forecasts, "item_id", "model").monthly_forecast
    found = forecasting.operational_forecast(spark, sf_dir).collect()
    assert {r.model for r in found} == set(forecasting.SELECTION_MODELS)
    assert len(found) == 6 * 6 * run.eligible_items.count()
    assert all(r.units == max(0, np.ceil(round(forecasts[r.item_id, r.model], 9))) for r in found)


def test_best_models_and_largest_errors(spark, sf_dir, run):
    accuracy = _table(forecasting.accuracy_by_model(spark, sf_dir)).assign(scope="all")
    segments = _table(forecasting.accuracy_by_cluster(spark, sf_dir))
    both = pd.concat([accuracy, segments.assign(scope=segments.cluster.astype(str))])
    expected = both.sort_values(["wape", "model"], na_position="last").groupby("scope").head(1).set_index("scope")
    _same(_table(forecasting.best_model(spark, sf_dir), "scope"), expected[["model", "wape", "mae", "items"]])
    errors = _table(run.horizon_errors)
    errors["size"] = -errors.abs_error.round(9)
    largest = errors.sort_values(["size", "item_id", "model"]).head(30)
    found = _table(forecasting.largest_errors(spark, sf_dir)).sort_values("position")
    assert found.position.tolist() == list(range(1, 31))
    assert list(zip(found.item_id, found.model)) == list(zip(largest.item_id, largest.model))


def test_fit_of_totals(spark, sf_dir, run):
    found = _table(forecasting.total_fit_metrics(spark, sf_dir), "model")
    for model, part in _table(run.horizon_errors).groupby("model"):
        sold = part[part.actual_total != 0]
        spread = ((part.actual_total - part.actual_total.mean()) ** 2).sum()
        assert tuple(found.loc[model]) == pytest.approx((
            len(part), part.abs_error.mean(), part.sq_error.mean() ** 0.5, (sold.abs_error / sold.actual_total).mean(),
            1 - part.sq_error.sum() / spread,
        ))


def test_winner_is_decided_in_order(spark):
    """Made-up metrics where each item is decided by the next criterion."""
    rows = [
        ("wape", "b", 1.0, 9.0, 9.0, 9.0), ("wape", "a", 2.0, 1.0, 1.0, 1.0),
        ("error", "b", 1.0, 1.0, 9.0, 9.0), ("error", "a", 1.0, 2.0, 1.0, 1.0),
        ("rmse", "b", 1.0, 1.0, 1.0, 9.0), ("rmse", "a", 1.0, 1.0, 2.0, 1.0),
        ("total", "b", 1.0, 1.0, 1.0, 1.0), ("total", "a", 1.0, 1.0, 1.0, 2.0),
        ("name", "b", 1.0, 1.0, 1.0, 1.0), ("name", "a", 1.0, 1.0, 1.0, 1.0),
        ("infinite", "b", 5.0, 1.0, 1.0, 1.0), ("infinite", "a", float("inf"), 0.0, 0.0, 0.0),
    ]
    ranked = spark.createDataFrame(
        rows, "item_id string, model string, ranking_wape double, abs_error_total double, rmse double, forecast_total double"
    )
    found = {r.item_id: r.model for r in ev.best_per_item(ranked).collect()}
    assert found == {"wape": "b", "error": "b", "rmse": "b", "total": "b", "name": "a", "infinite": "b"}


def test_winner_summary(spark, sf_dir, run):
    ranked = _table(run.ranking_metrics)
    order = ["ranking_wape", "abs_error_total", "rmse", "forecast_total", "model"]
    winners = ranked.sort_values(order).groupby("item_id").head(1)
    best = _table(forecasting.best_model_per_item(spark, sf_dir), "item_id")
    assert best.model.to_dict() == winners.set_index("item_id").model.to_dict()
    found = _table(forecasting.winner_summary(spark, sf_dir), "model")
    finite = winners.assign(wape=winners.ranking_wape.replace(np.inf, np.nan)).groupby("model")
    expected = pd.DataFrame({
        "items": finite.size(), "share_pct": 100 * finite.size() / len(winners), "mean_ranking_wape": finite.wape.mean(),
        "median_ranking_wape": finite.wape.median(), "mean_mae": finite.mae.mean(), "mean_rmse": finite.rmse.mean(),
        "actual_total": finite.actual_total.sum(), "forecast_total": finite.forecast_total.sum(),
    })
    _same(found, expected, atol=0.0051, rtol=0)
