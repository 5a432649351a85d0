"""Awkward rows that jobs must get right: late visits, constant columns, empty strings, replaced files."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockwise.config import DEFAULT
from stockwise.operators.follow_up import open_order_lines, overdue_follow_ups
from stockwise.operators.policy import abc_criticality, brand_priority
from stockwise.operators.profiling import correlations, prune_correlated
from stockwise.plans import demand, forecasting, quality, replenishment, segmentation
from stockwise.plans.run import PlanRun, plan_run
from stockwise.sources import snapshots
from stockwise.sources.delimited import read_delimited, write_delimited
from stockwise.sources.tables import SCHEMAS, read_table
from stockwise.streaming import visits


def _visit(number, entered, comment="called"):
    return (number, entered.date(), "Ana", "Shop", "call", comment, None, False, None, entered)


def test_late_visits_are_stored_once(spark, scratch_dir):
    new, late = dt.datetime(2026, 7, 30, 9), dt.datetime(2026, 6, 30, 9)
    batches = [[_visit(1, new), _visit(1, new)], [_visit(2, late), _visit(1, new), _visit(3, late, " ")]]

    def ingest():
        visits.start_visit_ingest(
            spark, f"{scratch_dir}/in", f"{scratch_dir}/visits", f"{scratch_dir}/rejected", f"{scratch_dir}/state"
        ).awaitTermination()
        return sorted(r.visit_id for r in visits.read_visits(spark, f"{scratch_dir}/visits").collect())

    stored = []
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["visit_log"]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stored.append(ingest())
    assert stored == [[1], [1, 2]]
    assert ingest() == [1, 2]
    assert spark.read.parquet(f"{scratch_dir}/rejected").count() == 1


def test_constant_column_correlates_with_nothing(spark):
    table = spark.createDataFrame([(5.0, float(n), float(n % 3)) for n in range(9)], "flat double, x double, y double")
    corr = correlations(table, ["flat", "x", "y"], 0.85)
    assert all(r.r is None and not r.strong for r in corr.filter("first = 'flat'").collect())
    assert all(r.kept for r in prune_correlated(corr, ["flat", "x", "y"]).collect())


def test_delimited_text_keeps_empty_strings_apart_from_null(spark, scratch_dir):
    table = spark.createDataFrame([("a", ""), ("b", None), ("c", '"'), ("d", " ;\n"), ("", "e")], "k string, v string")
    write_delimited(table, f"{scratch_dir}/t")
    assert sorted(map(tuple, read_delimited(spark, f"{scratch_dir}/t", table.schema).collect()), key=str) == sorted(
        map(tuple, table.collect()), key=str
    )


def test_brand_priority_compares_cents(spark):
    row = {"brand": "B", "decision": "evaluate", "monthly_value": 1.0, "value_under_review": 0.0, "immediate_risk": 0.0,
           "near_risk": 0.0, "risk_score": DEFAULT.priority_high - 0.004}
    assert brand_priority(spark.createDataFrame([row]), DEFAULT).first().priority == "high"


def test_replaced_extract_gives_new_results(spark, data_root, scratch_dir):
    folder = f"{scratch_dir}/extract"
    # Only contents are copied: the source folder may be read-only.
    Path(folder).mkdir()
    for table in Path(data_root, "sf0.001").iterdir():
        shutil.copyfile(table, f"{folder}/{table.name}")
    before = replenishment.stock_rollup(spark, folder).count()
    assert plan_run(spark, folder) is plan_run(spark, folder)
    stock = spark.read.parquet(f"{data_root.rstrip('/')}/sf0.001/warehouse_stock.parquet")
    stock.limit(0).write.parquet(f"{folder}/warehouse_stock.new")
    Path(folder, "warehouse_stock.parquet").unlink()
    Path(folder, "warehouse_stock.new").rename(f"{folder}/warehouse_stock.parquet")
    assert before > 0 and replenishment.stock_rollup(spark, folder).count() == 0


def test_discarded_run_deletes_its_tables(spark, data_root):
    run = PlanRun(spark, f"{data_root.rstrip('/')}/sf0.001")
    assert run.monthly_totals.count() > 0
    folder = run._workdir
    run.discard()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{folder}/monthly_totals")


def test_segment_table_holds_the_whole_item_master(spark, sf_dir):
    segmentation.demand_segmentation(spark, sf_dir)
    run = plan_run(spark, sf_dir)
    stored = snapshots.read_snapshot(spark, run.store("snapshots", "item_master_segments"), run.cfg.as_of)
    assert {*run.item_master.columns, "cluster", "demand_type", "chosen_model"} <= set(stored.columns)
    assert stored.count() == run.item_master.count()


def test_every_active_item_has_one_advice(spark, sf_dir):
    missing = replenishment.out_of_stock_advice(spark, sf_dir)
    stocked = replenishment.purchase_advice_table(spark, sf_dir).select("item_id")
    active = replenishment.active_stocked_items(spark, sf_dir).select("item_id")
    both = missing.select("item_id").unionAll(stocked)
    assert both.exceptAll(active).count() == 0 and active.exceptAll(both).count() == 0
    urgent = missing.filter("d > 0 AND available <= 0")
    assert urgent.count() > 0
    assert urgent.filter("decision != 'urgent_no_stock' OR suggested_qty <= 0").count() == 0
    assert missing.filter("decision = 'overstock'").count() == 0


def test_supply_and_forecast_counts_add_up(spark, sf_dir):
    counts = replenishment.supply_forecast_counts(spark, sf_dir)
    assert counts.agg(F.sum("items")).first()[0] == plan_run(spark, sf_dir).item_master.count()


def test_traced_errors_keep_every_row(spark, sf_dir):
    traced, errors = forecasting.traced_forecast_errors(spark, sf_dir), forecasting.horizon_errors(spark, sf_dir)
    columns = ["item_id", "model", "actual_total", "forecast_total", "error"]
    assert traced.select(columns).exceptAll(errors.select(columns)).count() == 0
    assert traced.count() == errors.count() and traced.filter("cluster IS NULL OR brand IS NULL").count() == 0


def test_candidate_features_and_their_selection(spark, sf_dir):
    features = demand.candidate_features(spark, sf_dir).toPandas()
    assert len(features) == plan_run(spark, sf_dir).eligible_items.count() and len(features.columns) == 25
    found = demand.clustering_feature_selection(spark, sf_dir).toPandas()
    for number, names, threshold in ((1, demand.CANDIDATE_FEATURES, 0.85), (2, demand.ANALYSIS_FEATURES, 0.70)):
        r = features[names].astype(float).fillna(0).corr().abs().round(9)
        wanted = {
            name: next((earlier for earlier in names[:i] if r.loc[earlier, name] >= threshold), None)
            for i, name in enumerate(names)
        }
        part = found[found["round"] == number]
        assert {v: c or None for v, c in zip(part.variable, part.conflict_with)} == wanted
        assert (part.kept == part.conflict_with.isna()).all()


def test_abc_shares_with_many_worthless_items(spark):
    values = [(f"i{n}", float(max(0, 50 - n))) for n in range(300)]
    rows = abc_criticality(spark.createDataFrame(values, "item_id string, value double"), DEFAULT).collect()
    total, running = sum(v for _, v in values), 0.0
    share = {r.item_id: r.running_share for r in rows}
    for name, value in values:
        running += value / total
        assert abs(share[name] - running) < 1e-9


def test_open_order_lines_on_made_up_orders(spark):
    day = dt.date(2026, 7, 1)
    headers = [
        (1, "order", "N", day), (1, "receipt", "N", day), (2, "receipt", "Y", day), (3, "order", "y ", day),
        (4, "receipt", "N", dt.date(2026, 8, 2)),
    ]
    headers = spark.createDataFrame(
        [(i, k, i, d, d, c, "S1", "Supplier") for i, k, c, d in headers],
        "doc_id long, doc_kind string, doc_number long, doc_date date, created_date date, "
        "cancelled string, supplier_id string, supplier_name string",
    )
    lines = spark.createDataFrame(
        [
            (1, "order", 1, " a-1", 10.0, None, None, None), (1, "order", 2, "B-2", 5.0, None, None, None),
            (3, "order", 1, "A-1", 9.0, None, None, None), (1, "receipt", 1, "A-1", 4.0, 1, 1, 22),
            (1, "receipt", 2, "B-2", 5.0, 1, 2, 22), (2, "receipt", 1, "A-1", 6.0, 1, 1, 22),
            (4, "receipt", 1, "A-1", 6.0, 1, 1, 22), (1, "receipt", 3, "A-1", 6.0, 1, 1, 20),
        ],
        "doc_id long, doc_kind string, line_no int, item_id string, qty double, "
        "base_doc_id long, base_line_no int, base_type int",
    )
    lead_times = spark.createDataFrame([("A-1", 9.2)], "item_id string, mean_days double")
    found = open_order_lines(headers, lines, lead_times, DEFAULT).collect()
    assert [tuple(r) for r in found] == [(1, 1, "A-1", "S1", "Supplier", 10.0, 4.0, 6.0, dt.date(2026, 7, 11), 20)]


def test_overdue_follow_ups_on_made_up_visits(spark):
    early, due, later = dt.date(2026, 5, 1), dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    entered = dt.datetime(2026, 7, 2)

    def visit(number, customer, day, follow_up=None):
        return (number, day, "Ana ", customer, "call", "x", None, follow_up is not None, follow_up, entered)

    table = spark.createDataFrame([
        visit(2, " shop", early, due), visit(1, " shop", early, due), visit(3, "Bar", early, due), visit(4, "BAR ", later),
        visit(5, "Inn", early, dt.date(2026, 9, 1)), visit(6, "Pub", later, DEFAULT.as_of),
    ], SCHEMAS["visit_log"])
    found = sorted(tuple(r) for r in overdue_follow_ups(table, DEFAULT).collect())
    assert found == [
        (1, "ANA", "SHOP", early, due, 60, None), (6, "ANA", "PUB", later, DEFAULT.as_of, 0, None),
    ]


def test_reconciliation_equals_pandas(spark, sf_dir):
    found = quality.ledger_reconciliation(spark, sf_dir).toPandas()
    lines = read_table(spark, sf_dir, "billing_lines").toPandas().drop_duplicates()
    heads = read_table(spark, sf_dir, "billing_headers").select("doc_kind", "doc_id").distinct().toPandas()
    lines["amount"] = lines.qty * lines.price * lines.doc_kind.map({"invoice": 1, "credit_note": -1})
    orphans = lines.merge(heads, how="left", indicator=True).query("_merge == 'left_only'")
    row = found[found.month.isna()].iloc[0]
    assert row.documents == len(orphans[["doc_kind", "doc_id"]].drop_duplicates())
    assert abs(row.line_total - orphans.amount.sum()) < 0.01
    assert (found.documents >= found.documents_off).all() and found[found.month.notna()].documents.sum() > 0
