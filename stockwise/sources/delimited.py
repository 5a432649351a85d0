"""Semicolon-separated UTF-8 text with a header row, written as part files.

Options are chosen so a table survives the round trip unchanged: NULL is
an empty unquoted field while an empty string is ``""``; leading and
trailing spaces are kept; quotes inside values are doubled; fields may
span lines.  Reading always uses a declared schema, never inference, so
codes such as ``0004693-R`` stay text.  Spark's CSV reader skips a leading
byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A text no field holds: an unquoted empty field reads as NULL without a null
# value of its own, and a quoted empty one must not match it.
_NO_VALUE = "\u0001null\u0001"

_COMMON = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as semicolon-separated UTF-8 part files with a header row."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read semicolon-separated text with a declared schema."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", _NO_VALUE)
        .option("emptyValue", "")
        .csv(path)
    )
