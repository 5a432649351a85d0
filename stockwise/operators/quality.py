"""Data-quality checks on sources and on results before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions import rint_round


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share per column, listing only columns with NULLs.

    One aggregation over the table; the per-column counts are turned into
    rows with ``inline`` on that single row.
    """
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    return (
        row.select("_rows", F.inline(pairs))
        .filter(F.col("nulls") > 0)
        .select(
            "column_name", "nulls",
            rint_round(F.lit(100.0) * F.col("nulls") / F.col("_rows"), 2).alias("share_pct"),
        )
    )


def key_violations(df: DataFrame, table: str, key: list, check_nulls: bool = True,
                   parents: DataFrame | None = None, parent_key: list[str] | None = None) -> DataFrame:
    """Rows, distinct keys, duplicated keys, NULL-key rows and orphan rows of one table.

    ``key`` items are column names or Columns (for normalised keys).
    Grouping treats NULL parts as equal, so NULL-bearing keys count as
    keys too.  Orphans are rows whose ``parent_key`` has no row in
    ``parents`` (for example lines without a header); they are flagged by
    a left join, so the whole report is two aggregations and one row.
    """
    if parents is not None and parent_key:
        present = parents.select(*parent_key).distinct().withColumn("_parent", F.lit(True))
        df = df.join(present, parent_key, "left").withColumn(
            "_orphan", F.col("_parent").isNull()
        )
    else:
        df = df.withColumn("_orphan", F.lit(False))
    kcols = [F.col(k) if isinstance(k, str) else k for k in key]
    named = df.select(*[c.alias(f"_k{i}") for i, c in enumerate(kcols)], "_orphan")
    knames = [f"_k{i}" for i in range(len(kcols))]
    any_null = None
    for k in knames:
        e = F.col(k).isNull()
        any_null = e if any_null is None else any_null | e
    per_key = named.groupBy(*knames).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_orphan").alias("orphans")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"),
        (
            F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)) if check_nulls else F.lit(0)
        ).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum("orphans"), F.lit(0)).cast("long").alias("orphan_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def decimal_overflow_report(df: DataFrame, specs: dict[str, tuple[int, int]]) -> DataFrame:
    """Columns whose largest absolute value does not fit ``decimal(p, s)``."""
    row = df.agg(*[F.max(F.abs(F.col(c))).alias(c) for c in specs])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(p).alias("precision"), F.lit(s).alias("scale"),
            F.col(c).alias("max_abs"),
            F.lit(10.0 ** (p - s) - 10.0 ** (-s)).alias("limit"),
            F.lit(10.0 ** (p - s)).alias("_bound"),
        )
        for c, (p, s) in specs.items()
    ]
    return (
        row.select(F.inline(F.array(*structs)))
        .filter(F.col("max_abs") >= F.col("_bound"))
        .drop("_bound")
    )


def decimal_overflow_rows(df: DataFrame, specs: dict[str, tuple[int, int]], key: str,
                          n: int = 20) -> DataFrame:
    """Per column, the rows whose absolute value exceeds the decimal limit, worst first."""
    long = df.select(
        key,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                        F.lit(10.0 ** (p - s) - 10.0 ** (-s)).alias("limit"),
                    )
                    for c, (p, s) in specs.items()
                ]
            )
        ),
    ).filter(F.abs("value") > F.col("limit"))
    w = Window.partitionBy("column_name").orderBy(F.desc("value"), F.asc(key))
    return (
        long.withColumn("row_rank", F.row_number().over(w))
        .filter(F.col("row_rank") <= n)
        .select("column_name", F.col(key).alias("item_id"), "value", "row_rank")
    )


def negative_demand_audit(series: DataFrame) -> DataFrame:
    """Negative item-months per month, plus a total row with month NULL."""
    return series.rollup("month").agg(
        F.count_if(F.col("qty") < 0).alias("negative_items")
    )


def series_completeness(monthly_sparse: DataFrame) -> DataFrame:
    """Per item: months present, net total, positive months and gaps in the overall range."""
    bounds = monthly_sparse.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    span = 0
    if bounds["lo"] is not None:
        lo, hi = bounds["lo"], bounds["hi"]
        span = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    return monthly_sparse.groupBy("item_id").agg(
        F.count_distinct("month").alias("months"),
        F.sum("qty").alias("total"),
        F.count_if(F.col("qty") > 0).alias("positive_months"),
    ).withColumn("has_gap", F.col("months") < F.lit(span))


def customer_name_conflicts(headers: DataFrame) -> DataFrame:
    """Customer codes written under more than one exact name."""
    per_doc = headers.select("customer_id", "customer_name", "doc_kind", "doc_id", "doc_date")
    names = per_doc.filter(F.col("customer_name").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("customer_name").alias("names")
    ).filter(F.col("names") >= 2)
    docs = per_doc.groupBy("customer_id").agg(
        F.count_distinct("doc_kind", "doc_id").alias("documents"),
        F.min("doc_date").alias("first_date"),
        F.max("doc_date").alias("last_date"),
    )
    return names.join(docs, "customer_id").select(
        "customer_id", "names", "documents", "first_date", "last_date"
    )


def coerce_columns(df: DataFrame, numeric: list[str], dates: list[str] | None = None,
                   fill: float = 0.0, fill_infinite: bool = False) -> DataFrame:
    """Parse loosely typed columns: bad or missing numbers become ``fill``; bad dates NULL.

    Text such as ``"1.5"`` is parsed, NaN and (optionally) infinities are
    replaced, and unparseable dates become NULL rather than failing the job.
    """
    cols = {}
    for c in numeric:
        v = F.col(c).cast("string").try_cast("double")
        v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
        if fill_infinite:
            v = F.when(F.abs(v) == F.lit(float("inf")), F.lit(None)).otherwise(v)
        cols[c] = F.coalesce(v, F.lit(float(fill)))
    for c in dates or []:
        cols[c] = F.col(c).cast("string").try_cast("date")
    return df.withColumns(cols)


def unmatched_keys(df: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Distinct keys of ``df`` that have no row in ``lookup``."""
    return df.select(*key).distinct().join(lookup.select(*key).distinct(), key, "left_anti")


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail early, naming the columns a source lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def many_to_one_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys that occur on more than one row of a table that must be unique by key."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
