"""Demand features and intermittent forecasts on hand-made 24-month series.

Expected values follow the feature and model definitions (NumPy
computations of the same definitions).
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.operators import features as feat
from stockwise.operators import forecast as fc

SERIES = {
    "zero": [0.0] * 24,
    "constant": [3.0] * 24,
    "ramp": [float(i) for i in range(1, 25)],
    "seasonal": [0, 0, 6, 0, 0, 2, 0, 0, 0, 0, 4, 0] * 2,
    "spike": [0.0] * 23 + [48.0],
    "stopped": [5, 0, 3, 0, 4, 0, 2, 0, 6, 0, 4, 0] + [0] * 12,
    "returns": [0, 0, 4, -2, 0, 0, 0, 6, 0, 0, 0, 0, 0, 3, 0, 0, -1, 0, 0, 0, 2, 0, 0, 0],
}

# cv, peak_months, mean_active, adi, longest_zero_run, months_since_sale, trend_slope,
# concentration, seasonal_corr, active_cv, croston, sba, tsb
EXPECTED = {
    "zero": (0, 0, 0, 24, 24, 24, 0, 0, 0, 0, 0, 0, 0),
    "constant": (0, 0, 3, 1, 0, 0, 0, 1, 0, 0, 3, 2.85, 3),
    "ramp": (0.5657, 5, 12.5, 1, 0, 0, 1, 1.84, 1, 0.5538, 15.7977, 15.0078, 15.7977),
    "seasonal": (1.956, 4, 4, 4, 4, 1, -0.007, 5.3333, 1, 0.4082, 1.4684, 1.3949, 1.1737),
    "spike": (4.899, 1, 48, 24, 23, 0, 0.48, 8, 0, 0, 2, 1.9, 4.8),
    "stopped": (1.8882, 5, 4, 4, 13, 13, -0.1339, 5, 0, 0.3227, 3.223, 3.0619, 0.7985),
    "returns": (3.3362, 3, 3, 6, 5, 3, -0.027, 8.6667, -0.1053, 0.3944, 1.0104, 0.9599, 0.5314),
}


@pytest.fixture(scope="module")
def long_series(spark):
    rows = [(name, t, float(v)) for name, ys in SERIES.items() for t, v in enumerate(ys)]
    return spark.createDataFrame(rows, "item_id string, t int, qty double")


@pytest.fixture(scope="module")
def features(long_series):
    return {r["item_id"]: r for r in feat.demand_features(long_series, 24).collect()}


@pytest.fixture(scope="module")
def forecasts(spark, long_series):
    clipped = long_series.select(
        "item_id",
        F.add_months(F.lit("2024-01-31").cast("date"), F.col("t")).alias("month"),
        F.greatest("qty", F.lit(0.0)).alias("qty"),
    )
    arrays = fc.item_arrays(clipped, "2030-01-01", "2030-01-01").withColumn("train", F.col("train"))
    parts = fc.with_demand_parts(arrays)
    out = {}
    for r in fc.croston_family(parts, 6).collect():
        out[(r["item_id"], r["model"])] = r["monthly_forecast"]
    return out


@pytest.mark.parametrize("name", sorted(SERIES))
def test_features_match_definitions(features, name):
    r = features[name]
    exp = EXPECTED[name]
    got = (
        r["cv"], r["peak_months"], r["mean_active"], r["adi"], r["longest_zero_run"],
        r["months_since_sale"], r["trend_slope"], r["concentration"], r["seasonal_corr"],
        r["active_cv"],
    )
    for g, e in zip(got, exp[:10]):
        assert g == pytest.approx(e, abs=6e-4)


@pytest.mark.parametrize("name", sorted(SERIES))
def test_croston_family(forecasts, name):
    exp = EXPECTED[name]
    assert forecasts[(name, "croston_classic")] == pytest.approx(exp[10], abs=6e-4)
    assert forecasts[(name, "croston_sba")] == pytest.approx(exp[11], abs=6e-4)
    assert forecasts[(name, "tsb")] == pytest.approx(exp[12], abs=6e-4)
    assert forecasts[(name, "croston_sba")] == pytest.approx(0.95 * forecasts[(name, "croston_classic")])


def _ses_sse(v, a):
    level, sse = v[0], 0.0
    for x in v[1:]:
        sse += (x - level) ** 2
        level = a * x + (1 - a) * level
    return level, sse


def _opt(v):
    best = None
    for i in range(21):
        a = round(0.10 + 0.01 * i, 2)
        level, sse = _ses_sse(v, a)
        if best is None or round(sse, 9) < round(best[1], 9):
            best = (a, sse, level)
    return best


def _parts(y):
    pos = [i + 1 for i, v in enumerate(y) if v > 0]
    sizes = [v for v in y if v > 0]
    intervals = [p - (pos[j - 1] if j else 0) for j, p in enumerate(pos)]
    return sizes, intervals


def brute_croston_optimized(y):
    sizes, intervals = _parts(y)
    if not sizes:
        return 0.0
    return _opt(sizes)[2] / _opt([float(i) for i in intervals])[2]


def brute_imapa(y):
    sizes, intervals = _parts(y)
    if not sizes:
        return 0.0
    k_max = max(1, int(np.rint(np.mean(intervals))))
    n = len(y)
    levels = []
    for k in range(1, k_max + 1):
        start = n % k
        blocks = [sum(y[start + b * k: start + (b + 1) * k]) for b in range(n // k)]
        levels.append(_opt(blocks)[2] / k)
    return float(np.mean(levels))


def test_optimized_models_match_brute_force(spark):
    y_sets = {name: [max(0.0, float(v)) for v in ys] for name, ys in SERIES.items()}
    rows = [
        (name, i, v) for name, ys in y_sets.items() for i, v in enumerate(ys)
    ]
    df = spark.createDataFrame(rows, "item_id string, t int, qty double").select(
        "item_id", F.add_months(F.lit("2024-01-31").cast("date"), F.col("t")).alias("month"), "qty"
    )
    parts = fc.with_demand_parts(fc.item_arrays(df, "2030-01-01", "2030-01-01"))
    opt = {r["item_id"]: r["monthly_forecast"] for r in fc.croston_optimized(parts, 6).collect()}
    im = {r["item_id"]: r["monthly_forecast"] for r in fc.imapa(parts, 6).collect()}
    for name, y in y_sets.items():
        assert opt[name] == pytest.approx(brute_croston_optimized(y), rel=1e-9, abs=1e-12)
        assert im[name] == pytest.approx(brute_imapa(y), rel=1e-9, abs=1e-12)


def test_pattern_classes_thresholds(spark):
    df = spark.createDataFrame(
        [("a", 18, 0.70, 2, 1, 0.5, 0.5, 0.10, 1.5), ("b", 3, 0.20, 12, 13, 2.0, 2.01, -0.11, 3.01)],
        "item_id string, positive_months int, seasonal_corr double, longest_zero_run int, "
        "months_since_sale int, cv double, active_cv double, trend_slope double, concentration double",
    )
    got = {r["item_id"]: r for r in feat.pattern_classes(df).collect()}
    a, b = got["a"], got["b"]
    assert (a["frequency_class"], a["seasonality_class"], a["intermittency_class"]) == ("high", "strong", "low")
    assert (a["recency_class"], a["variability_class"], a["trend_class"]) == ("very_recent", "low", "stable")
    assert a["concentration_class"] == "low"
    assert (b["frequency_class"], b["seasonality_class"], b["intermittency_class"]) == ("sporadic", "weak", "critical")
    assert (b["recency_class"], b["variability_class"], b["active_variability_class"]) == ("very_old", "high", "extreme")
    assert (b["trend_class"], b["concentration_class"]) == ("falling", "high")


@pytest.mark.parametrize("name", sorted(SERIES))
def test_quantile_features_match_numpy(features, name):
    y = np.array(SERIES[name], dtype=float)
    r = features[name]
    assert r["max"] == pytest.approx(y.max())
    assert r["median"] == pytest.approx(np.percentile(y, 50))
    assert r["iqr"] == pytest.approx(np.percentile(y, 75) - np.percentile(y, 25))
    assert r["peak_ratio"] == pytest.approx(y.max() / y.mean() if y.mean() > 0 else 0.0)
