"""Dated stage snapshots.

One Parquet store per stage, partitioned by ``as_of``.  Writing uses dynamic
partition overwrite, so writing a date replaces that date's partition only
and writing it again is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions import finite_or_null


def write_snapshot(df: DataFrame, path: str, as_of: dt.date) -> None:
    """Write ``df`` as the ``as_of`` partition of a dated store, replacing only that date."""
    (
        df.withColumn("as_of", F.lit(as_of))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(path)
    )


def read_snapshot(spark: SparkSession, path: str, as_of: dt.date | None = None) -> DataFrame:
    """Read a dated store, optionally one date."""
    df = spark.read.parquet(path)
    return df if as_of is None else df.filter(F.col("as_of") == F.lit(as_of))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """NaN and infinities become NULL in every floating-point column."""
    cols = {
        f.name: finite_or_null(F.col(f.name))
        for f in df.schema.fields
        if f.dataType.typeName() in ("double", "float")
    }
    return df.withColumns(cols) if cols else df
