"""Laws that hold on the real extract: round trips, idempotence, stream = batch."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.operators import clustering as cl
from stockwise.operators import preprocessing as pre
from stockwise.plans import forecasting, publishing, replenishment
from stockwise.plans.run import plan_run
from stockwise.sources import published
from stockwise.sources.tables import read_table
from stockwise.streaming import headers, monthly, visits
from stockwise.config import DEFAULT
from stockwise.operators.ledger import header_state

from helpers import rows_equal


def _land(df, col, path, chunks=3):
    cuts = df.agg(F.percentile_approx(col, [i / chunks for i in range(1, chunks)]).alias("c")).first()["c"]
    edges = [None, *sorted(set(cuts)), None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(col) > F.lit(lo)
        if hi is not None:
            cond &= F.col(col) <= F.lit(hi)
        df.filter(cond).coalesce(1).write.mode("append").parquet(path)


def test_wide_matrix_unpivots_to_dense_series(spark, sf_dir):
    wide = replenishment.wide_history_matrix(spark, sf_dir)
    months = [c for c in wide.columns if c[:2] == "20"]
    long = wide.unpivot(["item_id"], months, "ym", "qty").select(
        "item_id", F.last_day(F.to_date(F.concat(F.col("ym"), F.lit("_01")), "yyyy_MM_dd")).alias("month"), "qty"
    )
    dense = replenishment.dense_monthly_series(spark, sf_dir).select("item_id", "month", "qty")
    assert long.exceptAll(dense).count() == 0 and dense.exceptAll(long).count() == 0


def test_months_add_up_to_years(spark, sf_dir):
    y = replenishment.yearly_net_sales(spark, sf_dir)
    per_year = y.filter(F.col("year").isNotNull()).groupBy("item_id").agg(F.sum("qty").alias("s"))
    total = y.filter(F.col("year").isNull()).select("item_id", F.col("qty").alias("t"))
    bad = per_year.join(total, "item_id").filter(F.abs(F.col("s") - F.col("t")) > 1e-6)
    assert bad.count() == 0


def test_delimited_round_trip_is_exact(spark, sf_dir):
    back = publishing.delimited_roundtrip(spark, sf_dir)
    src = read_table(spark, sf_dir, "articles")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_upsert_is_idempotent(spark, sf_dir, scratch_dir):
    master = plan_run(spark, sf_dir).item_master.select("item_id", "units_window", "brand")
    target = master.filter(F.col("item_id") < "0000300")
    updates = master.filter(F.col("item_id") >= "0000200").withColumn("units_window", F.lit(1.0))
    published.upsert(spark, scratch_dir, target, ["item_id"])
    published.upsert(spark, scratch_dir, updates, ["item_id"])
    once = published.read_published(spark, scratch_dir)
    published.upsert(spark, scratch_dir, updates, ["item_id"])
    twice = published.read_published(spark, scratch_dir)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == master.count()


def test_stage_snapshot_keeps_other_dates(spark, sf_dir):
    store = publishing.stage_snapshot(spark, sf_dir)
    current = replenishment.forecast_eligibility(spark, sf_dir).select("item_id", "eligible")
    july = store.filter(F.col("as_of") == F.lit("2026-07-31").cast("date")).select("item_id", "eligible")
    assert july.exceptAll(current).count() == 0 and current.exceptAll(july).count() == 0
    assert store.filter(F.col("as_of") == F.lit("2026-06-30").cast("date")).count() > 0


def test_header_stream_equals_batch_state(spark, sf_dir, scratch_dir):
    src = read_table(spark, sf_dir, "billing_headers")
    _land(src, "updated_at", f"{scratch_dir}/landing")
    headers.start_header_merge(spark, f"{scratch_dir}/landing", f"{scratch_dir}/cur", f"{scratch_dir}/ck").awaitTermination()
    streamed = headers.read_header_state(spark, f"{scratch_dir}/cur")
    batch = header_state(src).select(*headers.STATE_COLUMNS)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_monthly_stream_equals_ledger(spark, sf_dir, scratch_dir):
    _land(read_table(spark, sf_dir, "billing_headers"), "updated_at", f"{scratch_dir}/h")
    _land(read_table(spark, sf_dir, "billing_lines"), "doc_id", f"{scratch_dir}/l")
    monthly.start_monthly_sales(
        spark, f"{scratch_dir}/l", f"{scratch_dir}/h", f"{scratch_dir}/m", f"{scratch_dir}/ck", DEFAULT
    ).awaitTermination()
    got = [r.asDict() for r in monthly.read_monthly(spark, f"{scratch_dir}/m").collect()]
    ledger = replenishment.net_sales_ledger(spark, sf_dir)
    exp = [r.asDict() for r in ledger.groupBy("item_id", F.last_day("doc_date").alias("month")).agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines")).collect()]
    rows_equal(got, exp, ["item_id", "month"])


def test_visit_ingest_survives_restart(spark, sf_dir, scratch_dir):
    src = read_table(spark, sf_dir, "visit_log")
    _land(src, "entered_at", f"{scratch_dir}/in")
    args = (spark, f"{scratch_dir}/in", f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    visits.start_visit_ingest(*args).awaitTermination()
    first = visits.read_visits(spark, f"{scratch_dir}/t")
    visits.start_visit_ingest(*args).awaitTermination()
    again = visits.read_visits(spark, f"{scratch_dir}/t")
    assert first.count() == again.count()
    assert again.filter(~F.col("comment").rlike(r"[^\s\p{Z}]") | F.col("comment").isNull()).count() == 0
    assert again.filter(~F.col("needs_follow_up") & F.col("follow_up_date").isNotNull()).count() == 0
    assert again.select("visit_id").distinct().count() == again.count()


def test_forecasts_ignore_test_actuals(spark, sf_dir):
    r = plan_run(spark, sf_dir)
    base = {(x["item_id"], x["model"]): x["monthly_forecast"] for x in r.all_forecasts.collect()}
    arrays = r.item_arrays.withColumn("test", F.transform("test", lambda v: v * 10 + 1))
    from stockwise.operators import forecast as fc
    parts = fc.with_demand_parts(arrays)
    moved = fc.croston_family(parts, 6).unionByName(
        fc.fixed_origin_baselines(arrays, 6).drop("months_used"))
    for x in moved.collect():
        assert x["monthly_forecast"] == pytest.approx(base[(x["item_id"], x["model"])])


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(c, 0.6, size=(40, 2)) for c in ([0, 0], [4, 0], [0, 5])])
    labels = np.repeat([0, 1, 2], 40)
    labels[5] = 1  # one misplaced point gives a negative silhouette
    rows = [(f"p{i}", int(labels[i]), float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "item_id string, cluster int, x double, y double")
    got = {r["item_id"]: r["s"] for r in cl.silhouette(df, ["x", "y"], tile_rows=25).collect()}
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    for i in range(len(pts)):
        own = labels == labels[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == k].mean() for k in set(labels) if k != labels[i])
        assert got[f"p{i}"] == pytest.approx((b - a) / max(a, b), abs=1e-9)


def test_kmeans_result_is_a_lloyd_fixed_point(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 0.5, size=(50, 2)) for c in ([0, 0], [5, 5], [0, 6], [6, 0])])
    df = spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "item_id string, x double, y double")
    centers = cl.fit_kmeans(df, ["x", "y"], 4, restarts=3, seed=42)
    labeled = {r["item_id"]: r["cluster"] for r in cl.assign_nearest(df, ["x", "y"], centers).collect()}
    lab = np.array([labeled[f"p{i}"] for i in range(len(pts))])
    for k in range(4):
        assert np.allclose(pts[lab == k].mean(axis=0), centers[k])
    assert list(np.argsort(centers[:, 0], kind="stable")) == list(range(4)) or np.all(np.diff(centers[:, 0]) >= 0)


def test_yeo_johnson_fit_beats_fine_grid(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.exponential(2.0, 300), -rng.exponential(0.5, 60)])
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    lam, ll = pre.fit_yeo_johnson(df, ["v"])["v"]

    def loglik(lmb):
        pos, neg = x >= 0, x < 0
        t = np.empty_like(x)
        t[pos] = np.log1p(x[pos]) if abs(lmb) < 1e-12 else ((x[pos] + 1) ** lmb - 1) / lmb
        t[neg] = -np.log1p(-x[neg]) if abs(lmb - 2) < 1e-12 else -((1 - x[neg]) ** (2 - lmb) - 1) / (2 - lmb)
        return -len(x) / 2 * np.log(t.var()) + (lmb - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    best = max(loglik(v) for v in np.linspace(-5, 5, 20001))
    assert ll >= best - 1e-6 * abs(best)
    assert loglik(lam) == pytest.approx(ll, rel=1e-9)


def test_intermittent_winner_is_among_candidates(spark, sf_dir):
    out = forecasting.intermittent_model_selection(spark, sf_dir)
    models = {r["model"] for r in out.select("model").distinct().collect()}
    assert models <= set(forecasting.SELECTION_MODELS)
    assert out.count() == plan_run(spark, sf_dir).eligible_items.count()


def test_sampled_silhouette_is_close_to_exact(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 0.8, size=(300, 2)) for c in ([0, 0], [4, 1], [1, 5])])
    labels = np.repeat([0, 1, 2], 300)
    rows = [(f"p{i:04d}", int(labels[i]), float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "item_id string, cluster int, x double, y double")
    exact = cl.silhouette(df, ["x", "y"], tile_rows=300).agg(F.avg("s")).first()[0]
    sample = df.filter(F.pmod(F.xxhash64("item_id"), F.lit(3)) == 0)
    est = cl.silhouette(df, ["x", "y"], sample=sample, tile_rows=300).agg(F.avg("s")).first()[0]
    assert sample.count() < df.count()
    assert abs(est - exact) <= 0.02
