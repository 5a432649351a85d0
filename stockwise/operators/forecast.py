"""Baseline and intermittent-demand forecasts per item.

Each item's training months are one month-ordered array (bounded by the
history length), so the sequential smoothing recursions run as array
folds (``aggregate``) inside the JVM, one row per item, with no Python in
the hot path.  All models are flat over the holdout.

Definitions (SES, sizes, intervals):

* ``SES(v, a)``: the level starts at ``v1`` and is updated as
  ``a * v_t + (1 - a) * level``; the forecast is the final level.
* sizes are the positive training values in order; intervals are the gaps
  between their 1-based positions, the first measured from 0.
* Croston (1972): SES(sizes) / SES(intervals); the Syntetos-Boylan
  approximation multiplies by ``1 - a/2``; TSB (Teunter, Syntetos and
  Babai 2011) multiplies SES(sizes) by SES of the 0/1 demand indicator;
  IMAPA (Petropoulos and Kourentzes 2015) averages optimised SES over
  temporal aggregation levels 1..K, K the rounded mean interval.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions import rint_round, round9

ALPHA_GRID = [round(0.10 + 0.01 * i, 2) for i in range(21)]
BASELINE_WINDOWS = (3, 6, 12, 24)
INTERMITTENT_MODELS = ["croston_classic", "croston_sba", "tsb", "croston_optimized", "imapa"]
#: Models among which each item's forecast for purchasing is chosen.
SELECTION_MODELS = [*INTERMITTENT_MODELS, "mean_24"]


def item_arrays(series: DataFrame, train_end, test_start) -> DataFrame:
    """Per item: month-ordered ``train`` and ``test`` arrays of qty."""
    g = series.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("month", "qty"))).alias("seq")
    )
    return g.select(
        "item_id",
        F.transform(F.filter("seq", lambda s: s["month"] <= F.lit(train_end)), lambda s: s["qty"]).alias(
            "train"
        ),
        F.transform(F.filter("seq", lambda s: s["month"] >= F.lit(test_start)), lambda s: s["qty"]).alias(
            "test"
        ),
    )


def _tail(arr: Column) -> Column:
    return F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))


def ses(arr: Column, alpha) -> Column:
    """Final SES level of ``arr`` (NULL for an empty array)."""
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    return F.aggregate(_tail(arr), F.get(arr, 0), lambda lvl, x: a * x + (F.lit(1.0) - a) * lvl)


def ses_with_sse(arr: Column, a: Column) -> Column:
    """Struct of final level and one-step squared error sum for one alpha."""
    init = F.struct(F.get(arr, 0).alias("level"), F.lit(0.0).alias("sse"))

    def step(acc, x):
        return F.struct(
            (a * x + (F.lit(1.0) - a) * acc["level"]).alias("level"),
            (acc["sse"] + (x - acc["level"]) * (x - acc["level"])).alias("sse"),
        )

    return F.aggregate(_tail(arr), init, step)


def optimized_ses(arr: Column, grid=ALPHA_GRID) -> Column:
    """SES with alpha from ``grid`` minimising one-step squared error.

    Ties (compared at 9 decimals) go to the smaller alpha.
    """
    alphas = F.array(*[F.lit(float(a)) for a in grid])
    fits = F.transform(alphas, lambda a: F.struct(a.alias("alpha"), ses_with_sse(arr, a).alias("r")))
    cands = F.transform(
        fits,
        lambda c: F.struct(
            round9(c["r"]["sse"]).alias("sse"), c["alpha"].alias("alpha"), c["r"]["level"].alias("level")
        ),
    )
    return F.array_min(cands)


def demand_parts(train: Column) -> dict[str, Column]:
    """Sizes (positive values) and 1-based positions of demand in a training array."""
    sizes = F.filter(train, lambda x: x > 0)
    positions = F.filter(
        F.transform(train, lambda x, i: F.when(x > 0, i + 1)), lambda p: p.isNotNull()
    )
    return {"sizes": sizes, "positions": positions}


def with_demand_parts(arrays: DataFrame) -> DataFrame:
    """Materialise sizes, intervals and the demand indicator as columns."""
    parts = demand_parts(F.col("train"))
    step1 = arrays.withColumns(parts)
    pos = F.col("positions")
    return step1.withColumns(
        {
            "intervals": F.transform(
                pos, lambda p, j: (p - F.coalesce(F.get(pos, j - 1), F.lit(0))).cast("double")
            ),
            "indicator": F.transform(
                F.col("train"), lambda x: F.when(x > 0, F.lit(1.0)).otherwise(F.lit(0.0))
            ),
        }
    )


def fixed_origin_baselines(arrays: DataFrame, h: int, windows=BASELINE_WINDOWS) -> DataFrame:
    """Last value and trailing means of the training months, flat over ``h``."""
    train = F.col("train")
    n = F.size(train)
    models = [
        F.struct(
            F.lit("naive").alias("model"),
            F.element_at(train, -1).alias("monthly_forecast"),
            F.lit(1).alias("months_used"),
        )
    ]
    for k in windows:
        used = F.least(n, F.lit(k))
        tail = F.slice(train, -used, used)
        models.append(
            F.struct(
                F.lit(f"mean_{k}").alias("model"),
                (F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x) / used).alias(
                    "monthly_forecast"
                ),
                used.cast("int").alias("months_used"),
            )
        )
    return arrays.filter(n > 0).select("item_id", F.inline(F.array(*models))).withColumn(
        "horizon_total", F.col("monthly_forecast") * F.lit(float(h))
    ).select("item_id", "model", "monthly_forecast", "horizon_total", "months_used")


def croston_family(parts: DataFrame, h: int, alpha: float = 0.1) -> DataFrame:
    """Classic Croston, Syntetos-Boylan and TSB forecasts."""
    has = F.size("sizes") > 0
    size_lvl = ses(F.col("sizes"), alpha)
    croston = F.when(has, size_lvl / ses(F.col("intervals"), alpha)).otherwise(F.lit(0.0))
    tsb = F.when(has, size_lvl * ses(F.col("indicator"), alpha)).otherwise(F.lit(0.0))
    models = F.array(
        F.struct(F.lit("croston_classic").alias("model"), croston.alias("monthly_forecast")),
        F.struct(
            F.lit("croston_sba").alias("model"),
            (F.lit(1.0 - alpha / 2.0) * croston).alias("monthly_forecast"),
        ),
        F.struct(F.lit("tsb").alias("model"), tsb.alias("monthly_forecast")),
    )
    return parts.select("item_id", F.inline(models)).withColumn(
        "horizon_total", F.col("monthly_forecast") * F.lit(float(h))
    )


def croston_optimized(parts: DataFrame, h: int) -> DataFrame:
    """Croston with alphas for sizes and intervals chosen by one-step SSE."""
    has = F.size("sizes") > 0
    step = parts.select(
        "item_id",
        has.alias("has"),
        optimized_ses(F.col("sizes")).alias("s"),
        optimized_ses(F.col("intervals")).alias("i"),
    )
    fc = F.when(F.col("has"), F.col("s.level") / F.col("i.level")).otherwise(F.lit(0.0))
    return step.select(
        "item_id",
        F.coalesce(F.col("s.alpha"), F.lit(ALPHA_GRID[0])).alias("alpha_size"),
        F.coalesce(F.col("i.alpha"), F.lit(ALPHA_GRID[0])).alias("alpha_interval"),
        fc.alias("monthly_forecast"),
        (fc * F.lit(float(h))).alias("horizon_total"),
    )


def imapa(parts: DataFrame, h: int) -> DataFrame:
    """IMAPA: mean over k = 1..K of optimised SES on k-month block sums / k."""
    train = F.col("train")
    n = F.size(train)
    mean_interval = F.try_divide(
        F.aggregate("intervals", F.lit(0.0), lambda a, x: a + x), F.size("intervals")
    )
    levels = F.greatest(F.coalesce(F.rint(mean_interval).cast("int"), F.lit(1)), F.lit(1))
    has = F.size("sizes") > 0
    step = parts.select(
        "item_id", "train", has.alias("has"), levels.alias("levels"),
    ).withColumn(
        "blocks",
        F.transform(
            F.sequence(F.lit(1), F.col("levels")),
            lambda k: F.struct(
                k.alias("k"),
                F.transform(
                    F.sequence(F.lit(0), F.floor(n / k).cast("int") - 1),
                    lambda b: F.aggregate(
                        F.slice(train, (n % k) + b * k + 1, k), F.lit(0.0), lambda a, x: a + x
                    ),
                ).alias("sums"),
            ),
        ),
    )
    per_level = F.transform(
        F.col("blocks"), lambda blk: optimized_ses(blk["sums"])["level"] / blk["k"]
    )
    fc = F.when(
        F.col("has"),
        F.aggregate(per_level, F.lit(0.0), lambda a, x: a + x) / F.size(per_level),
    ).otherwise(F.lit(0.0))
    return step.select(
        "item_id",
        F.col("levels").cast("int").alias("levels"),
        fc.alias("monthly_forecast"),
        (fc * F.lit(float(h))).alias("horizon_total"),
    )


def whole_units(forecast: Column) -> Column:
    """A monthly forecast as whole non-negative units (rounded up after 9 decimals)."""
    return F.greatest(F.ceil(round9(forecast)), F.lit(0)).cast("long")


def operational_units(forecasts: DataFrame, test_months) -> DataFrame:
    """Whole non-negative units per test month."""
    months = F.array(*[F.lit(m) for m in test_months])
    return forecasts.select(
        "item_id", "model", F.explode(months).alias("month"),
        whole_units(F.col("monthly_forecast")).alias("units"),
    )


def rolling_baselines(series: DataFrame, test_months, windows=BASELINE_WINDOWS) -> DataFrame:
    """One-step-ahead naive and moving averages for each test month."""
    w = Window.partitionBy("item_id").orderBy("month")
    cols = {"naive": F.lag("qty", 1).over(w)}
    for k in windows:
        cols[f"mean_{k}"] = rint_round(F.avg("qty").over(w.rowsBetween(-k, -1)), 2)
    models = list(cols)
    feats = series.select("item_id", "month", "qty").withColumns(cols)
    lo = min(test_months)
    return feats.filter(F.col("month") >= F.lit(lo)).select(
        "item_id", "month",
        F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("forecast")) for m in models])),
        F.col("qty").alias("actual"),
    )


def refitted_forecasts(arrays: DataFrame, h: int, models: list[str] = SELECTION_MODELS) -> DataFrame:
    """Each item's monthly forecast by its own ``model``, one of ``models``, fitted on its ``train`` array.

    ``arrays`` is a written table: it is scanned once per model, and each
    model is fitted only to the items that chose it.
    """
    fits = {
        "croston_classic": croston_family, "croston_sba": croston_family, "tsb": croston_family,
        "croston_optimized": croston_optimized, "imapa": imapa,
        **dict.fromkeys(["naive", *(f"mean_{k}" for k in BASELINE_WINDOWS)], fixed_origin_baselines),
    }
    forecasts = []
    for model in models:
        fitted = fits[model](with_demand_parts(arrays.filter(F.col("model") == model)), h)
        if "model" in fitted.columns:
            fitted = fitted.filter(F.col("model") == model)
        forecasts.append(fitted.select("item_id", F.lit(model).alias("model"), "monthly_forecast"))
    return reduce(DataFrame.unionByName, forecasts)
