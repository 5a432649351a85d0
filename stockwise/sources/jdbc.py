"""Partitioned extraction of ERP tables over JDBC.

Each table is read by ``num_partitions`` parallel range queries on a
numeric column (document id, or a hash of the item code for the
catalogue), so no single connection carries the whole table.  Filters
applied to the result are pushed into the database's WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table over JDBC in ``num_partitions`` parallel range queries."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties={"fetchsize": str(fetch_size), **(properties or {})},
    )


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Minimum and maximum of a numeric column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url=url, table=query, properties=properties or {}).agg(
        F.min("lo"), F.max("hi")
    ).first()
    return int(row[0] or 0), int(row[1] or 0)


def extract_tables(spark: SparkSession, url: str, plan: dict[str, tuple[str, int]],
                   out_dir: str, properties: dict[str, str] | None = None) -> None:
    """Copy each ``table -> (partition_column, partitions)`` to ``out_dir/<table>.parquet``."""
    for table, (column, parts) in plan.items():
        lo, hi = column_bounds(spark, url, table, column, properties)
        df = read_jdbc(spark, url, table, column, lo, hi + 1, parts, properties)
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{table}.parquet")
