"""Profiles, preprocessing, clustering scores and back-test tables against pandas/NumPy.

The Spark jobs run on the sf0.01 extract; their inputs (features, scaled
features, labels, errors) are small at that scale and are recomputed
here with pandas and NumPy from the same stage tables.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockwise.operators import features as feat
from stockwise.plans import demand, forecasting, replenishment, segmentation
from stockwise.plans.run import plan_run

COLS = feat.CLUSTER_FEATURES


@pytest.fixture(scope="module")
def run(spark, sf_dir):
    return plan_run(spark, sf_dir)


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_describe_columns(spark, sf_dir, run):
    got = _pdf(demand.describe_columns(spark, sf_dir)).set_index("variable")
    src = _pdf(run.demand_features)
    for c in feat.FEATURE_COLUMNS:
        x = src[c].dropna().astype(float).to_numpy()
        assert got.loc[c, "n"] == len(x)
        assert got.loc[c, "mean"] == pytest.approx(x.mean())
        assert got.loc[c, "std"] == pytest.approx(x.std(ddof=1))
        for q, name in [(0.01, "p1"), (0.25, "p25"), (0.5, "p50"), (0.99, "p99")]:
            assert got.loc[c, name] == pytest.approx(np.percentile(x, q * 100))


def test_distribution_diagnostics_match_pandas(spark, sf_dir, run):
    got = _pdf(demand.distribution_diagnostics(spark, sf_dir)).set_index("variable")
    src = _pdf(run.clustering_input)
    for c in COLS:
        s = src[c].astype(float)
        assert got.loc[c, "median"] == pytest.approx(s.median())
        assert got.loc[c, "p97"] == pytest.approx(np.percentile(s, 97))
        if s.var() > 0:
            assert got.loc[c, "skew"] == pytest.approx(s.skew(), rel=1e-6, abs=1e-9)
            assert got.loc[c, "kurtosis"] == pytest.approx(s.kurt(), rel=1e-6, abs=1e-9)


def test_box_summary_and_histogram(spark, sf_dir, run):
    src = _pdf(run.clustering_input)
    box = _pdf(demand.box_summary(spark, sf_dir)).set_index("variable")
    hist = _pdf(demand.feature_histogram(spark, sf_dir))
    for c in COLS:
        x = src[c].astype(float).to_numpy()
        q1, q3 = np.percentile(x, 25), np.percentile(x, 75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert box.loc[c, "outliers"] == int(((x < lo) | (x > hi)).sum())
        assert box.loc[c, "upper_whisker"] == pytest.approx(x[x <= hi].max())
        h = hist[hist["variable"] == c].sort_values("bin")
        assert h["items"].sum() == len(x)
        if x.max() > x.min():
            counts, _ = np.histogram(x, bins=30, range=(x.min(), x.max()))
            assert h["items"].tolist() == counts.tolist()


def test_correlations_match_numpy(spark, sf_dir, run):
    got = _pdf(demand.feature_correlations(spark, sf_dir))
    src = _pdf(run.demand_features)[feat.FEATURE_COLUMNS].astype(float).fillna(0.0)
    for _, r in got.iterrows():
        a, b = src[r["first"]].to_numpy(), src[r["second"]].to_numpy()
        if a.std() == 0 or b.std() == 0:
            assert pd.isna(r["r"])
        else:
            assert r["r"] == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)


def test_scaled_features_have_zero_median(spark, sf_dir):
    scaled = _pdf(demand.robust_scaled_features(spark, sf_dir))
    for c in COLS:
        assert np.median(scaled[c].astype(float)) == pytest.approx(0.0, abs=1e-12)


def test_pca_matches_numpy(spark, sf_dir, run):
    got = _pdf(segmentation.pca_projection(spark, sf_dir)).set_index("item_id")
    x = _pdf(run.scaled).set_index("item_id")[COLS].astype(float)
    xc = x - x.mean()
    vals, vecs = np.linalg.eigh(np.cov(xc.to_numpy(), rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(3):
        v = vecs[:, j]
        v = v if v[np.argmax(np.abs(v))] >= 0 else -v
        scores = xc.to_numpy() @ v
        assert np.allclose(got.loc[x.index, f"pc{j + 1}"].to_numpy(), scores, atol=1e-7)
        assert got[f"explained_{j + 1}"].iloc[0] == pytest.approx(vals[j] / vals.sum())


def test_cluster_indices_match_numpy(spark, sf_dir, run):
    got = segmentation.cluster_quality_indices(spark, sf_dir).first()
    seg = _pdf(run.segments)
    x, lab = seg[COLS].astype(float).to_numpy(), seg["cluster"].to_numpy()
    ks = sorted(set(lab))
    cents = np.array([x[lab == k].mean(axis=0) for k in ks])
    w = sum(((x[lab == k] - cents[i]) ** 2).sum() for i, k in enumerate(ks))
    g = x.mean(axis=0)
    b = sum((lab == k).sum() * ((cents[i] - g) ** 2).sum() for i, k in enumerate(ks))
    n, k = len(x), len(ks)
    s = [np.sqrt(((x[lab == kk] - cents[i]) ** 2).sum(axis=1)).mean() for i, kk in enumerate(ks)]
    db = np.mean([max((s[i] + s[j]) / np.linalg.norm(cents[i] - cents[j]) for j in range(k) if j != i)
                  for i in range(k)])
    assert got["inertia"] == pytest.approx(w)
    assert got["calinski_harabasz"] == pytest.approx((b / (k - 1)) / (w / (n - k)))
    assert got["davies_bouldin"] == pytest.approx(db)
    for kk in ks:
        assert np.allclose(cents[ks.index(kk)], x[lab == kk].mean(axis=0))
    d = np.sqrt(((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    assert (d.argmin(axis=1) == np.array([ks.index(v) for v in lab])).all()


def test_lag_and_rolling_features_match_pandas(spark, sf_dir):
    got = _pdf(replenishment.lag_rolling_features(spark, sf_dir)).sort_values(["item_id", "month"])
    for _, g in list(got.groupby("item_id"))[:25]:
        q = g["qty"].astype(float).reset_index(drop=True)
        for k in (1, 12):
            exp = q.shift(k)
            assert np.allclose(g[f"lag_{k}"].astype(float).fillna(-1e9), exp.fillna(-1e9))
        exp = q.shift(1).rolling(3, min_periods=1).mean().round(2)
        assert np.allclose(g["mean_3"].astype(float).fillna(-1e9), exp.fillna(-1e9))


def test_fixed_origin_baselines_and_accuracy(spark, sf_dir, run):
    arrays = _pdf(run.item_arrays).set_index("item_id")
    base = _pdf(forecasting.fixed_origin_baselines(spark, sf_dir))
    for _, r in base.sample(n=min(50, len(base)), random_state=1).iterrows():
        train = np.array(arrays.loc[r["item_id"], "train"], dtype=float)
        exp = train[-1] if r["model"] == "naive" else train[-int(r["model"].split("_")[1]):].mean()
        assert r["monthly_forecast"] == pytest.approx(exp)
    errors = _pdf(run.horizon_errors)
    acc = _pdf(forecasting.accuracy_by_model(spark, sf_dir)).set_index("model")
    for m, g in errors.groupby("model"):
        e = g["actual_total"] - g["forecast_total"]
        assert acc.loc[m, "mae"] == pytest.approx(round(e.abs().mean(), 2), abs=0.006)
        assert acc.loc[m, "wape"] == pytest.approx(
            round(100 * e.abs().sum() / g["actual_total"].abs().sum(), 2), abs=0.006)


def test_class_distribution_counts(spark, sf_dir, run):
    got = _pdf(demand.class_distribution(spark, sf_dir))
    classes = _pdf(run.pattern_classes)
    for col in ["frequency_class", "trend_class"]:
        exp = classes[col].value_counts()
        sub = got[got["variable"] == col].set_index("value")
        for v, n in exp.items():
            assert sub.loc[v, "items"] == n


def test_group_profile_counts(spark, sf_dir, run):
    got = _pdf(demand.group_profile(spark, sf_dir))
    classes = _pdf(run.pattern_classes)[["item_id", "frequency_class"]]
    sizes = classes["frequency_class"].value_counts()
    for _, r in got.iterrows():
        assert r["items"] == sizes[r["frequency_class"]]
