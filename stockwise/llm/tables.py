"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.sources.storage import fresh_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    Later steps start from the written files, so a lost executor costs no
    recomputation of what came before, and each step sees the same rows.
    """
    path = fresh_path(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[list[str | None]]:
    """The texts of a batch in runs of about ``size`` characters, so that a batch of long texts needs little memory."""
    run, length = [], 0
    for text in texts:
        run.append(text.as_py())
        length += len(run[-1] or "")
        if length >= size:
            yield run
            run, length = [], 0
    if run:
        yield run
