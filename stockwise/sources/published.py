"""Published tables that are kept current by key.

A table's rows lie in buckets by a hash of their key.  An upsert finds out
which update rows differ from what is stored and rewrites only their buckets,
in a new ``version=N`` folder.  A small manifest then names the folder that
holds each bucket now, which makes all of them current at once.

Nothing that is being read is ever overwritten.  A run stopped before its
manifest is written leaves the table as it was, and the next run replaces
what the stopped one left behind.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.sources import storage
from stockwise.sources.snapshots import nullify_non_finite

#: Buckets of a new table.  Choose more for a large one: a bucket is what one changed row rewrites.
BUCKETS = 16


def _manifest(spark: SparkSession, path: str) -> dict | None:
    """The newest manifest: its version, the table's schema and number of buckets, and the folder of each bucket."""
    versions = [
        int(name.removeprefix("manifest-").removesuffix(".json"))
        for name in storage.list_files(spark, path) if name.startswith("manifest-") and name.endswith(".json")
    ]
    if not versions:
        return None
    return json.loads(storage.read_text(spark, f"{path}/manifest-{max(versions)}.json"))


def _read(spark: SparkSession, path: str, manifest: dict, buckets: set[str] | None = None) -> DataFrame:
    """The table, or only some of its buckets."""
    schema = T.StructType.fromJson(manifest["schema"])
    folders = [
        f"{path}/version={version}/bucket={bucket}" for bucket, version in manifest["folders"].items()
        if buckets is None or bucket in buckets
    ]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as last published, or None."""
    manifest = _manifest(spark, path)
    return None if manifest is None else _read(spark, path, manifest)


def _bucket(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("string")


def _aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema``; those it lacks are null."""
    return df.select(*(
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema
    ))


def key_origins(target: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    """What an upsert does to every key: ``updated``, ``inserted`` or ``kept``.

    Kept apart from the table, so that the same updates applied twice leave
    the same table.
    """
    new = updates.select(*key, F.lit(True).alias("_new")).distinct()
    if target is None:
        return new.select(*key, F.lit("inserted").alias("origin"))
    old = target.select(*key, F.lit(True).alias("_old")).distinct()
    return old.join(new, key, "full_outer").select(
        *key,
        F.when(F.col("_new").isNull(), "kept").when(F.col("_old").isNull(), "inserted").otherwise("updated").alias("origin"),
    )


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: list[str], buckets: int = BUCKETS) -> dict:
    """Put ``updates`` into the table at ``path``: their rows as they are, and all others unchanged.

    ``key`` identifies a row and is never null.  NaN and infinity become
    null.  Columns that only one side has stay, with nulls on the other.  A
    table keeps the number of ``buckets`` it was created with.  Returns the
    table's version, how many keys were inserted, updated and kept, and how
    many buckets were rewritten.
    """
    updates = nullify_non_finite(updates)
    manifest = _manifest(spark, path)
    if manifest is None:
        current, schema, version, folders = None, updates.schema, 0, {}
        touched, rows = None, updates
    else:
        current, version, folders, buckets = (
            _read(spark, path, manifest), manifest["version"], manifest["folders"], manifest["buckets"]
        )
        known = set(current.columns)
        schema = T.StructType([*current.schema.fields, *(f for f in updates.schema.fields if f.name not in known)])
        updates = _aligned(updates, schema)
        stored = _aligned(current, schema).select(F.struct("*").alias("_stored"))
        changed = updates.join(stored, F.struct(*updates.columns).eqNullSafe(F.col("_stored")), "left_anti")
        touched = {row[0] for row in changed.select(_bucket(key, buckets)).distinct().collect()}
        before = _aligned(_read(spark, path, manifest, touched), schema)
        rows = updates.filter(_bucket(key, buckets).isin(*touched)).unionByName(
            before.join(updates.select(*key), key, "left_anti")
        )
    if touched or manifest is None:
        version += 1
        folder = f"{path}/version={version}"
        rows.withColumn("bucket", _bucket(key, buckets)).repartition("bucket").write.mode("overwrite").partitionBy(
            "bucket"
        ).parquet(folder)
        touched = {name.removeprefix("bucket=") for name in storage.list_dirs(spark, folder) if name.startswith("bucket=")}
        storage.publish_text(spark, f"{path}/manifest-{version}.json", json.dumps({
            "version": version, "schema": schema.jsonValue(), "buckets": buckets,
            "folders": {**folders, **dict.fromkeys(sorted(touched), version)},
        }))
    counts = {r["origin"]: r["n"] for r in key_origins(current, updates, key).groupBy("origin").agg(
        F.count("*").alias("n")).collect()}
    return {"version": version, "rewritten": len(touched), **{k: counts.get(k, 0) for k in ("inserted", "updated", "kept")}}
