"""Inventory policy: value, criticality, cover, reorder points and advice.

``d`` is the mean monthly demand over the day-exact window
(``units_window / 24``).  Rule chains are first-match-wins and compare
values rounded to 9 places so that float noise cannot flip a class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import PlanConfig, add_months
from stockwise.functions import first_match, rint_round, round9
from stockwise.sources.broadcast import bounded_broadcast


def demand_rate(cfg: PlanConfig):
    """Mean monthly demand ``d`` over the day-exact window."""
    return F.col("units_window") / F.lit(float(cfg.window_months))


def estimated_sales_value(master: DataFrame, monthly: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Units over the last 24 calendar months times the last purchase price."""
    lo, hi = min(cfg.calendar_window), max(cfg.calendar_window)
    units = monthly.filter(F.col("month").between(F.lit(lo), F.lit(hi))).groupBy("item_id").agg(
        F.sum("qty").alias("units_calendar")
    )
    return (
        master.select("item_id", "last_purchase_price")
        .join(units, "item_id", "left")
        .select(
            "item_id",
            F.coalesce("units_calendar", F.lit(0.0)).alias("units_calendar"),
            rint_round(
                F.coalesce("units_calendar", F.lit(0.0))
                * F.coalesce("last_purchase_price", F.lit(0.0)),
                0,
            ).alias("value"),
        )
    )


def running_share(values: DataFrame, cfg: PlanConfig, buckets: int = 64) -> DataFrame:
    """Inclusive running share of ``value`` ordered by value desc, item_id asc.

    A global running sum without a single-partition window: value-range
    buckets are cut at approximate quantiles (only the cut points reach
    the driver), each bucket's total is summed, bucket offsets are a
    running sum over at most ``buckets`` rows, and the running sum inside
    a bucket is a window partitioned by bucket.  Equal values share a bucket,
    so the order within a bucket is the global order; only items worth
    nothing, of which there can be many, are spread over several.
    """
    stats = values.agg(
        F.sum("value").alias("total"),
        F.percentile_approx(
            "value", [i / buckets for i in range(1, buckets)], 10000
        ).alias("cuts"),
    ).first()
    grand = stats["total"] or 0.0
    cuts = sorted(set(stats["cuts"] or []), reverse=True)
    # Bucket 0 holds the largest values.
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col("value") < F.lit(c), 1).otherwise(0)
    # Items worth nothing add nothing to the sum, so their order is free: they
    # are dealt out between the positive and the negative values.
    bucket = (
        F.when(F.col("value") == 0, F.lit(len(cuts) + 1) + F.pmod(F.xxhash64("item_id"), F.lit(buckets)).cast("int"))
        .when(F.col("value") < 0, F.lit(len(cuts) + 1 + buckets) + bucket)
        .otherwise(bucket)
    )
    share = F.when(F.lit(grand) == 0, F.lit(0.0)).otherwise(F.col("value") / F.lit(grand))
    with_b = values.withColumns({"share": share, "bucket": bucket})
    bucket_tot = with_b.groupBy("bucket").agg(F.sum("share").alias("bucket_share"))
    offsets = bounded_broadcast(
        bucket_tot.select(
            "bucket",
            F.coalesce(
                F.sum("bucket_share").over(
                    Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0.0),
            ).alias("offset"),
        )
    )
    w = Window.partitionBy("bucket").orderBy(F.desc("value"), F.asc("item_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return with_b.join(offsets, "bucket").withColumn(
        "running_share", F.col("offset") + F.sum("share").over(w)
    ).drop("bucket", "offset")


def abc_criticality(esv: DataFrame, cfg: PlanConfig) -> DataFrame:
    """ABC class from the inclusive running share of value (value desc, then item)."""
    ranked = running_share(esv.select("item_id", "value"), cfg)
    rs = round9(F.col("running_share"))
    cls = first_match(
        [
            (F.col("value") <= 0, "low"),
            (rs <= F.lit(cfg.abc_high), "high"),
            (rs <= F.lit(cfg.abc_medium), "medium"),
        ],
        "low",
    )
    return ranked.select("item_id", "value", "share", "running_share", cls.alias("class"))


def months_with_sales(master: DataFrame, monthly: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Months with positive net sales among the calendar window, per item."""
    lo, hi = min(cfg.calendar_window), max(cfg.calendar_window)
    counts = monthly.filter(
        F.col("month").between(F.lit(lo), F.lit(hi)) & (F.col("qty") > 0)
    ).groupBy("item_id").agg(F.count(F.lit(1)).alias("months_with_sales"))
    return master.select("item_id").join(counts, "item_id", "left").select(
        "item_id", F.coalesce("months_with_sales", F.lit(0)).cast("long").alias("months_with_sales")
    )


def supply_type(master: DataFrame, monthly: DataFrame, esv: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Supply type from months with sales and, for rare sellers, estimated value."""
    m = months_with_sales(master, monthly, cfg).join(esv.select("item_id", "value"), "item_id", "left")
    n = F.col("months_with_sales")
    kind = first_match(
        [
            (n >= cfg.regular_months, "regular"),
            (n >= cfg.occasional_months, "occasional"),
            (F.coalesce(F.col("value"), F.lit(0.0)) >= cfg.project_value, "project"),
        ],
        "special_order",
    )
    return m.select(
        "item_id",
        "months_with_sales",
        rint_round(F.lit(100.0) * n / F.lit(float(cfg.window_months)), 2).alias("frequency_pct"),
        kind.alias("supply_type"),
    )


def stock_cover(master: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Months of cover (on hand / d) and a class for items without demand."""
    d = demand_rate(cfg)
    recent = F.col("last_purchase_date") >= F.lit(add_months(cfg.as_of, -cfg.infinite_new_months))
    u = F.col("units_window")
    cover_class = (
        F.when(u > 0, F.lit("normal"))
        .when((u == 0) & F.coalesce(recent, F.lit(False)), F.lit("infinite_new"))
        .when(u == 0, F.lit("infinite"))
    )
    return master.select(
        "item_id",
        d.alias("d"),
        F.when(u > 0, F.col("on_hand") / d).alias("cover"),
        cover_class.alias("cover_class"),
    )


def purchase_advice(master: DataFrame, coverage: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Reorder point, order-up-to level, suggested quantity, decision and risk."""
    d = demand_rate(cfg)
    cov = F.col("coverage_months")
    base = master.join(coverage.select("item_id", "coverage_months"), "item_id", "left").select(
        "item_id", "brand", "on_hand", "last_purchase_price",
        F.coalesce(cov, F.lit(0.0)).alias("coverage_months"),
        d.alias("d"),
        (F.col("on_hand") - F.col("committed") + F.col("on_order")).alias("available"),
        F.coalesce("mean_days", F.lit(0.0)).alias("lead_days"),
    )
    step = base.withColumns(
        {
            "safety_stock": F.col("d") * F.lit(cfg.safety_months),
            "reorder_point": F.col("d") * F.col("lead_days") / F.lit(30.0)
            + F.col("d") * F.lit(cfg.safety_months),
            "max_stock": F.col("d") * (F.col("coverage_months") + F.lit(cfg.safety_months)),
        }
    )
    avail, rp, dd = round9(F.col("available")), round9(F.col("reorder_point")), round9(F.col("d"))
    step = step.withColumns(
        {
            "suggested_qty": F.when(
                avail <= rp, F.greatest(F.lit(0.0), F.col("max_stock") - F.col("available"))
            ).otherwise(F.lit(0.0)),
            "months_to_reorder": F.when(
                dd > 0, (F.col("available") - F.col("reorder_point")) / F.col("d")
            ),
            "cover": F.when(dd > 0, F.col("on_hand") / F.col("d")),
        }
    )
    mtr = round9(F.col("months_to_reorder"))
    decision = first_match(
        [
            (dd == 0, "no_sales"),
            (avail <= 0, "urgent_no_stock"),
            (avail <= rp, "urgent_reorder"),
            ((mtr > 0) & (mtr <= F.lit(cfg.review_months)), "evaluate"),
            (
                round9(F.col("cover")) > round9(F.col("coverage_months") + F.lit(cfg.safety_months)),
                "overstock",
            ),
        ],
        "not_yet",
    )
    step = step.withColumn("decision", decision)
    return item_risk_score(step, cfg)


def item_risk_score(advice: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Money at risk now (deficit below the reorder point) and within the horizon."""
    price = F.coalesce(F.col("last_purchase_price"), F.lit(0.0)) * F.lit(cfg.markup)
    m = round9(F.col("months_to_reorder"))
    h = float(cfg.risk_horizon)
    out = advice.withColumn("price", price).withColumn(
        "monthly_value", F.col("d") * F.col("price")
    )
    out = out.withColumns(
        {
            "immediate_risk": F.greatest(F.col("reorder_point") - F.col("available"), F.lit(0.0))
            * F.col("price"),
            "near_risk": F.when(
                (m > 0) & (m <= F.lit(h)),
                F.col("monthly_value") * (F.lit(h) - F.col("months_to_reorder") + F.lit(1.0)),
            ).otherwise(F.lit(0.0)),
            "value_under_review": F.when(
                F.col("decision").isin("urgent_no_stock", "urgent_reorder", "evaluate"),
                F.col("monthly_value"),
            ).otherwise(F.lit(0.0)),
        }
    )
    return out.withColumn("risk_score", F.col("immediate_risk") + F.col("near_risk"))


ADVICE_COLUMNS = [
    "item_id", "brand", "d", "available", "reorder_point", "max_stock", "suggested_qty",
    "months_to_reorder", "decision", "risk_score",
]
RISK_COLUMNS = [
    "item_id", "price", "monthly_value", "immediate_risk", "near_risk", "risk_score",
    "value_under_review",
]


def brand_priority(advice: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Per brand: counts of urgent and evaluate items, summed values and a priority."""
    score = F.round("risk_score", 2)
    prio = first_match(
        [
            (score >= cfg.priority_high, "high"),
            (score >= cfg.priority_medium, "medium"),
            (score > cfg.priority_low, "low"),
        ],
        "none",
    )
    return (
        advice.groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("decision").isin("urgent_no_stock", "urgent_reorder")).alias("urgent"),
            F.count_if(F.col("decision") == "evaluate").alias("evaluate"),
            F.sum("monthly_value").alias("monthly_value"),
            F.sum("value_under_review").alias("value_under_review"),
            F.sum("immediate_risk").alias("immediate_risk"),
            F.sum("near_risk").alias("near_risk"),
            F.sum("risk_score").alias("risk_score"),
        )
        .withColumn("priority", prio)
    )


def recent_sales_ratio(master: DataFrame, monthly: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Mean of the recent months and its ratio to the window rate."""
    recent = cfg.history_months[-cfg.recent_months:]
    lo, hi = min(recent), max(recent)
    sums = monthly.filter(F.col("month").between(F.lit(lo), F.lit(hi))).groupBy("item_id").agg(
        F.sum("qty").alias("recent_sum")
    )
    rm = F.coalesce(F.col("recent_sum"), F.lit(0.0)) / F.lit(float(cfg.recent_months))
    return master.select("item_id", "units_window").join(sums, "item_id", "left").select(
        "item_id",
        rm.alias("recent_mean"),
        F.when(F.col("units_window") > 0, rm / demand_rate(cfg)).otherwise(F.lit(0.0)).alias(
            "recent_ratio"
        ),
    )


def forecast_eligibility(
    master: DataFrame, supply: DataFrame, cover: DataFrame, cfg: PlanConfig
) -> DataFrame:
    """Whether an item has enough regular demand to be forecast, and why."""
    j = (
        master.select("item_id", "units_window")
        .join(supply.select("item_id", "months_with_sales", "frequency_pct"), "item_id", "left")
        .join(cover.select("item_id", "cover", "cover_class"), "item_id", "left")
    )
    units = F.col("units_window")
    d = round9(demand_rate(cfg))
    cov = round9(F.coalesce(F.col("cover"), F.lit(0.0)))
    n, freq = F.col("months_with_sales"), F.col("frequency_pct")
    cls = F.col("cover_class")
    eligible = (
        (units > 0)
        & (n >= cfg.min_sales_months)
        & (freq >= cfg.min_frequency_pct)
        & (d >= cfg.min_monthly_demand)
        & (cov <= cfg.max_cover_months)
        & F.coalesce(cls != "infinite", F.lit(True))
    )
    reason = first_match(
        [
            (units <= 0, "no_sales"),
            (n < cfg.min_sales_months, "few_months"),
            (freq < cfg.min_frequency_pct, "low_frequency"),
            (d < cfg.min_monthly_demand, "low_demand"),
            (cov > cfg.max_cover_months, "excess_cover"),
            (cls == "infinite", "infinite"),
            (cls == "infinite_new", "infinite_new"),
            (eligible, "eligible"),
        ],
        "review",
    )
    return j.select(
        "item_id",
        units.alias("units"),
        "months_with_sales",
        "frequency_pct",
        demand_rate(cfg).alias("d"),
        F.coalesce(F.col("cover"), F.lit(0.0)).alias("cover"),
        F.coalesce(eligible, F.lit(False)).alias("eligible"),
        reason.alias("reason"),
    )


def replenishment_forecast(demand: DataFrame, advice: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Projected stock per item and month, what must be bought by then and when to order it.

    ``demand`` has ``item_id``, ``month`` and whole ``units``; ``advice`` has
    ``available`` and ``lead_days``.  ``need`` is the total to be bought by
    the end of the month so that safety stock remains.  With steady demand it
    never falls from one month to the next.
    """
    through = Window.partitionBy("item_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    projected = F.col("available") - F.sum("units").over(through)
    first_day = F.trunc("month", "month")
    order_by = F.when(F.col("need") > 0, F.date_sub(first_day, F.ceil(round9("lead_days")).cast("int")))
    return (
        demand.join(advice.select("item_id", "available", "lead_days"), "item_id")
        .withColumn("projected_stock", projected.cast("double"))
        .withColumn("need", round9(F.greatest(F.lit(0.0), F.lit(cfg.safety_months) * F.col("units") - F.col("projected_stock"))))
        .withColumn("order_by", order_by)
        .select(
            "item_id", "month", F.col("units").alias("demand"), "projected_stock", "need", "order_by",
            F.coalesce(F.col("order_by") < F.lit(cfg.as_of), F.lit(False)).alias("late"),
        )
    )
