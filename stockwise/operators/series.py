"""Monthly demand series: aggregation, densification, reshaping and windows.

The canonical form is long: ``(item_id, month, qty)`` with ``month`` the
month's last day.  Wide month-per-column tables are an import/export shape
only.  Month lists come from the run configuration, never from the data,
so pivots and melts have a fixed column set.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import PlanConfig
from stockwise.functions import month_key, rint_round


def _month_grid(cfg: PlanConfig):
    """Array column of all month-end dates of the history, oldest first."""
    return F.array(*[F.lit(m) for m in cfg.history_months])


def monthly_totals(item_docs: DataFrame) -> DataFrame:
    """Net quantity per item and month that has ledger rows (sparse)."""
    return item_docs.groupBy("item_id", month_key("doc_date").alias("month")).agg(
        F.sum("qty").alias("qty"), F.sum("lines").alias("lines")
    )


def densify(items: DataFrame, totals: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Every item gets every month of the history; empty months are 0.

    ``t`` numbers the months from 0.  Both sides are keyed by item, so the
    join shares the hash partitioning on ``item_id``.
    """
    grid = items.select(
        "item_id", F.posexplode(_month_grid(cfg)).alias("t", "month")
    )
    return grid.join(totals.select("item_id", "month", "qty"), ["item_id", "month"], "left").select(
        "item_id", "month", F.col("t").cast("int").alias("t"),
        F.coalesce("qty", F.lit(0.0)).alias("qty"),
    )


def monthly_net_sales(item_docs: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Dense monthly net sales of every item that appears in the ledger."""
    totals = monthly_totals(item_docs)
    items = item_docs.select("item_id").distinct()
    return densify(items, totals, cfg).drop("t")


def yearly_net_sales(monthly: DataFrame) -> DataFrame:
    """Per item and year, plus an all-years row with ``year`` NULL."""
    return (
        monthly.rollup("item_id", F.year("month").alias("year"))
        .agg(F.sum("qty").alias("qty"))
        .filter(F.col("item_id").isNotNull())
        .select("item_id", F.col("year").cast("int"), "qty")
    )


def window_sum(series: DataFrame, months: list[dt.date], name: str) -> DataFrame:
    """Sum of qty over a set of calendar months, per item (0 when absent)."""
    lo, hi = min(months), max(months)
    return series.groupBy("item_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("month").between(F.lit(lo), F.lit(hi)), F.col("qty"))),
            F.lit(0.0),
        ).alias(name)
    )


def month_header(d: dt.date) -> str:
    """``YYYY_MM`` column name of a month."""
    return f"{d.year:04d}_{d.month:02d}"


def long_to_wide(series: DataFrame, cfg: PlanConfig, prefix: str = "") -> DataFrame:
    """One row per item and one ``YYYY_MM`` column per history month."""
    return series.groupBy("item_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("month") == F.lit(m), F.col("qty"))), F.lit(0.0)).alias(
                prefix + month_header(m)
            )
            for m in cfg.history_months
        ]
    )


# Spanish month names as they appear in sheet headers (``setiembre`` is a
# common variant of ``septiembre``).
SPANISH_MONTHS = {
    "enero": 1, "febrero": 2, "marzo": 3, "abril": 4, "mayo": 5, "junio": 6,
    "julio": 7, "agosto": 8, "septiembre": 9, "setiembre": 9, "octubre": 10,
    "noviembre": 11, "diciembre": 12,
}


def _fold(text: str) -> str:
    norm = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in norm if not unicodedata.combining(ch)).lower().strip()


def parse_month_header(name: str, prefix: str = "venta_") -> dt.date | None:
    """Month-end date encoded in a wide-sheet column name, or None.

    Accepts ``<prefix><month name>_<year>`` with Spanish names in any case
    and with or without accents, and ``<prefix>YYYY_MM``.  Yearly totals
    (``<prefix>total_<year>``) and other columns give None.
    """
    folded = _fold(name)
    if not folded.startswith(prefix):
        return None
    rest = folded[len(prefix):]
    m = re.fullmatch(r"(\d{4})_(\d{1,2})", rest)
    if m:
        y, mo = int(m.group(1)), int(m.group(2))
    else:
        m = re.fullmatch(r"([a-z]+)_(\d{4})", rest)
        if not m or m.group(1) not in SPANISH_MONTHS:
            return None
        y, mo = int(m.group(2)), SPANISH_MONTHS[m.group(1)]
    if not 1 <= mo <= 12:
        return None
    nxt = dt.date(y + (mo == 12), mo % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def wide_to_long(wide: DataFrame, id_cols: list[str], prefix: str = "venta_") -> DataFrame:
    """Melt month columns of a wide sheet into ``(ids..., month, qty)`` rows.

    Column names are metadata, so they are parsed on the driver; the data
    itself is melted by one ``stack`` expression per row.  Missing cells
    read as 0 and yearly totals are skipped.
    """
    months = [(c, parse_month_header(c, prefix)) for c in wide.columns if c not in id_cols]
    months = [(c, d) for c, d in months if d is not None]
    if not months:
        raise ValueError("no month columns found")
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("month"), F.col(f"`{c}`").cast("double").alias("qty"))
                for c, d in months
            ]
        )
    ).alias("p")
    return wide.select(*id_cols, pairs).select(
        *id_cols, "p.month", F.coalesce("p.qty", F.lit(0.0)).alias("qty")
    )


def lag_rolling_features(
    series: DataFrame, lags=(1, 2, 3, 6, 12, 24), windows=(3, 6, 12, 24)
) -> DataFrame:
    """Calendar, lag and trailing-mean features on a dense monthly series.

    The series must be dense (no missing months) so that row frames equal
    calendar frames.  One window specification partitioned by item.
    """
    w = Window.partitionBy("item_id").orderBy("month")
    cols = {
        "year": F.year("month"),
        "month_of_year": F.month("month"),
        "quarter": F.quarter("month"),
    }
    for k in lags:
        cols[f"lag_{k}"] = F.lag("qty", k).over(w)
    for k in windows:
        cols[f"mean_{k}"] = rint_round(F.avg("qty").over(w.rowsBetween(-k, -1)), 2)
    return series.select("item_id", "month", "qty").withColumns(cols)


def holdout_split(series: DataFrame, h: int) -> DataFrame:
    """Per item train and test bounds: the table's last ``h`` months are test."""
    # Distinct months are bounded by the history length, so ranking them in
    # one partition and broadcasting the result is cheap at any catalogue size.
    months = series.select("month").distinct()
    last = months.withColumn(
        "r", F.row_number().over(Window.orderBy(F.desc("month")))
    ).filter(F.col("r") <= h).select("month")
    test_flag = F.broadcast(last.withColumn("is_test", F.lit(True)))
    flagged = series.join(test_flag, "month", "left").withColumn(
        "is_test", F.coalesce("is_test", F.lit(False))
    )
    per_item = flagged.groupBy("item_id").agg(
        F.min(F.when(~F.col("is_test"), F.col("month"))).alias("train_start"),
        F.max(F.when(~F.col("is_test"), F.col("month"))).alias("train_end"),
        F.min(F.when(F.col("is_test"), F.col("month"))).alias("test_start"),
        F.max(F.when(F.col("is_test"), F.col("month"))).alias("test_end"),
        F.count_if(~F.col("is_test")).cast("int").alias("train_months"),
        F.count_if(F.col("is_test")).cast("int").alias("test_months"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_item.filter((F.lit(h) > 0) & (F.lit(h) < F.col("n"))).drop("n")


def item_trace(results: DataFrame, attributes: DataFrame, attrs: list[str]) -> DataFrame:
    """Attach item attributes to results, flagging items whose attributes disagree.

    ``attributes`` may hold several rows per item (for example the master
    and the segment table); ``conflict`` is true when an attribute has more
    than one distinct value for the item, and the attached value is then
    the smallest one.
    """
    per_item = attributes.groupBy("item_id").agg(
        *[F.min(a).alias(a) for a in attrs],
        *[F.count_distinct(a).alias(f"_n_{a}") for a in attrs],
    )
    conflict = None
    for a in attrs:
        e = F.col(f"_n_{a}") > 1
        conflict = e if conflict is None else conflict | e
    traced = per_item.select("item_id", *attrs, conflict.alias("conflict"))
    return results.join(traced, "item_id", "left")


def trailing_months(series: DataFrame, n: int, by_rows: bool = False) -> DataFrame:
    """The last ``n`` months of a monthly series.

    By calendar (default): months within ``n`` of the table's latest month.
    By rows: each item's own last ``n`` rows, for series that end at
    different months.
    """
    if by_rows:
        w = Window.partitionBy("item_id").orderBy(F.desc("month"))
        return series.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
    last = series.agg(F.max("month").alias("m")).first()["m"]
    if last is None:
        return series
    start = F.last_day(F.add_months(F.lit(last), -(n - 1)))
    return series.filter(F.col("month") >= start)


def series_split(series: DataFrame, h: int | None = 6, fraction: float | None = None) -> DataFrame:
    """Mark each item's months as train or test.

    With ``h``: the item's last ``h`` months are test (items need more
    than ``h`` months).  With ``fraction``: the first ``floor(fraction*n)``
    months are train, the rest test.
    """
    w = Window.partitionBy("item_id").orderBy("month")
    counted = series.withColumns(
        {"_i": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy("item_id"))}
    )
    if fraction is not None:
        train = F.col("_i") <= F.floor(F.col("_n") * F.lit(fraction))
        return counted.withColumn("is_train", train).drop("_i", "_n")
    return (
        counted.filter(F.col("_n") > F.lit(h))
        .withColumn("is_train", F.col("_i") <= F.col("_n") - F.lit(h))
        .drop("_i", "_n")
    )
