"""Publishing jobs: dated snapshots, key upserts and delimited exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import items as it
from stockwise.plans.run import at, plan_run
from stockwise.sources import delimited, published, snapshots, storage
from stockwise.sources.tables import SCHEMAS


def delimited_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as semicolon-separated text and read it back with its schema."""
    articles = plan_run(spark, data_dir).src.articles
    path = storage.fresh_path(spark, "articles_export")
    delimited.write_delimited(articles, path)
    return delimited.read_delimited(spark, path, SCHEMAS["articles"])


def stage_snapshot(spark: SparkSession, data_dir: str,
                   previous: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Write eligibility into a dated store twice and read the store back.

    The store already holds the ``previous`` date's snapshot; writing the
    current date replaces only that date's partition, so the second write
    leaves the store unchanged.
    """
    current = plan_run(spark, data_dir)
    before = plan_run(spark, data_dir, at(previous))
    store = storage.fresh_path(spark, "eligibility_store")
    snapshots.write_snapshot(before.forecast_eligibility, store, previous)
    for _ in range(2):
        snapshots.write_snapshot(current.forecast_eligibility, store, current.cfg.as_of)
    return snapshots.read_snapshot(spark, store).select("as_of", "item_id", "eligible")


def publish_item_master(spark: SparkSession, data_dir: str,
                        previous: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Upsert the current item master into a table published from an earlier run.

    Every upsert writes a new committed version; the returned rows are the
    newest version with what the upsert did to each.
    """
    current = plan_run(spark, data_dir)
    before = plan_run(spark, data_dir, at(previous))
    store = storage.fresh_path(spark, "published_item_master")
    cols = it.ITEM_MASTER_COLUMNS
    published.upsert(spark, store, before.item_master.select(*cols), ["item_id"])
    updates = current.item_master.select(*cols)
    origins = published.key_origins(published.read_published(spark, store), updates, ["item_id"])
    report = published.upsert(spark, store, updates, ["item_id"])
    result = published.read_published(spark, store).join(origins, "item_id")
    storage.write_text(
        spark, f"{store}/_report_version_{report['version']}.txt",
        f"inserted={report['inserted']} updated={report['updated']} kept={report['kept']}\n",
    )
    return result.select("item_id", "origin", "units_window")
