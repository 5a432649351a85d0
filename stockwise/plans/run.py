"""One planning run over one extract: shared stages built once, lazily.

Jobs ask a ``PlanRun`` for the stages they need (ledger, item master,
monthly series, eligibility, features, ...).  Each stage is a lazy
DataFrame built on first use.  The stages that many jobs reuse (the
per-item document table, the item master, the dense series, features,
scaled features, segments, forecasts) are written once as Parquet stage
tables in the session's shared folder and read back.  That cuts the
lineage: later jobs plan against a short scan instead of the whole
upstream plan, a lost executor recomputes from the stage table rather
than from the raw documents, and scans of the stage tables still get
column pruning and filter pushdown.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.config import DEFAULT, PlanConfig
from stockwise.operators import clustering as cl
from stockwise.operators import evaluation as ev
from stockwise.operators import features as feat
from stockwise.operators import forecast as fc
from stockwise.operators import items as it
from stockwise.operators import ledger as lg
from stockwise.operators import policy as pol
from stockwise.operators import preprocessing as pre
from stockwise.operators import series as ser
from stockwise.sources import storage
from stockwise.sources.tables import SCHEMAS, Sources, table_path

_LOCK = threading.Lock()
_RUNS: dict[tuple, "PlanRun"] = {}


def stage(fn):
    """Memoize a zero-argument stage method on its run."""
    name = fn.__name__

    @functools.wraps(fn)
    def wrapper(self):
        with self._lock:
            if name not in self._stages:
                self._stages[name] = fn(self)
            return self._stages[name]

    return property(wrapper)


class PlanRun:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.src = Sources(spark, data_dir)
        self._stages: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self._workdir: str | None = None

    @property
    def extract_key(self) -> str:
        """Folder name of this extract: its base name and a short hash of its path."""
        path = self.data_dir.rstrip("/")
        digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
        return f"{path.rsplit('/', 1)[-1]}-{digest}"

    @functools.cached_property
    def extract_bytes(self) -> int:
        """Size of the extract's source tables."""
        return sum(storage.size(self.spark, table_path(self.data_dir, name)) for name in SCHEMAS)

    def store(self, *parts: str) -> str:
        """Location of a written table (snapshot, published version, export) of this extract."""
        return storage.work_path(self.spark, "extracts", self.extract_key, *parts)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage table once and continue from the written copy."""
        if self._workdir is None:
            self._workdir = storage.work_path(
                self.spark, "runs", f"{self.cfg.as_of}-{uuid.uuid4().hex[:12]}"
            )
        path = f"{self._workdir}/{name}"
        with storage.small_tasks(self.spark, self.extract_bytes):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def discard(self) -> None:
        """Delete the stage tables that this run wrote."""
        with self._lock:
            self._stages.clear()
            if self._workdir is not None:
                storage.delete(self.spark, self._workdir)
                self._workdir = None

    # ---- documents -------------------------------------------------------
    @stage
    def sales_doc_state(self) -> DataFrame:
        return lg.header_state(self.src.billing_headers)

    @stage
    def sales_ledger(self) -> DataFrame:
        return lg.sales_ledger(
            self.src.billing_headers, self.src.billing_lines, self.src.salespeople, self.cfg
        )

    @stage
    def sales_item_docs(self) -> DataFrame:
        docs = lg.sales_item_documents(
            self.src.billing_headers, self.src.billing_lines, self.src.salespeople, self.cfg
        )
        return self._keep(docs, "sales_item_docs")

    @stage
    def purchase_ledger(self) -> DataFrame:
        return lg.purchase_ledger(self.src.purchase_headers, self.src.purchase_lines, self.cfg)

    @stage
    def purchase_item_docs(self) -> DataFrame:
        return lg.item_documents(self.purchase_ledger, lg.PURCHASE_PARTIES)

    # ---- per-item aggregates --------------------------------------------
    @stage
    def sales_metrics(self) -> DataFrame:
        return lg.sales_metrics(self.sales_item_docs, self.cfg)

    @stage
    def purchase_metrics(self) -> DataFrame:
        return lg.purchase_metrics(self.purchase_item_docs, self.cfg)

    @stage
    def salesperson_ranking(self) -> DataFrame:
        return lg.salesperson_ranking(self.sales_item_docs, self.cfg)

    @stage
    def top_salespeople(self) -> DataFrame:
        return lg.top_salespeople(self.salesperson_ranking)

    @stage
    def customer_ranking(self) -> DataFrame:
        return lg.customer_ranking(self.sales_item_docs, self.cfg)

    @stage
    def top_customers(self) -> DataFrame:
        return lg.top_customers(self.customer_ranking)

    @stage
    def purchase_order_stats(self) -> DataFrame:
        return lg.purchase_order_stats(self.src.purchase_headers, self.src.purchase_lines, self.cfg)

    @stage
    def lead_time_stats(self) -> DataFrame:
        return lg.lead_time_stats(self.src.purchase_headers, self.src.purchase_lines, self.cfg)

    @stage
    def stock_rollup(self) -> DataFrame:
        return it.stock_rollup(self.src.warehouse_stock, self.cfg)

    @stage
    def price_list_pivot(self) -> DataFrame:
        return it.price_list_pivot(self.src.price_lists, self.cfg)

    @stage
    def active_stocked_items(self) -> DataFrame:
        return it.active_stocked_items(self.src.articles, self.src.brand_params)

    # ---- item master and policy -----------------------------------------
    @stage
    def item_master(self) -> DataFrame:
        return self._keep(
            it.item_master(
                self.src.articles,
                self.active_stocked_items,
                self.stock_rollup,
                self.purchase_order_stats,
                self._keep(self.top_salespeople, "top_salespeople"),
                self.lead_time_stats,
                self.sales_metrics,
                self.purchase_metrics,
                self._keep(self.top_customers, "top_customers"),
                self.price_list_pivot,
            ),
            "item_master",
        )

    @stage
    def coverage_targets(self) -> DataFrame:
        return it.coverage_targets(self.item_master, self.src.brand_params)

    @stage
    def monthly_net_sales(self) -> DataFrame:
        return self._keep(ser.monthly_net_sales(self.sales_item_docs, self.cfg), "monthly_net_sales")

    @stage
    def monthly_totals(self) -> DataFrame:
        return self._keep(ser.monthly_totals(self.sales_item_docs), "monthly_totals")

    @stage
    def dense_series(self) -> DataFrame:
        return self._keep(
            ser.densify(self.item_master.select("item_id"), self.monthly_totals, self.cfg),
            "dense_series",
        )

    @stage
    def estimated_sales_value(self) -> DataFrame:
        return pol.estimated_sales_value(self.item_master, self.monthly_totals, self.cfg)

    @stage
    def abc_criticality(self) -> DataFrame:
        return pol.abc_criticality(self.estimated_sales_value, self.cfg)

    @stage
    def supply_type(self) -> DataFrame:
        return pol.supply_type(
            self.item_master, self.monthly_totals, self.estimated_sales_value, self.cfg
        )

    @stage
    def stock_cover(self) -> DataFrame:
        return pol.stock_cover(self.item_master, self.cfg)

    @stage
    def purchase_advice(self) -> DataFrame:
        return pol.purchase_advice(self.item_master, self.coverage_targets, self.cfg)

    @stage
    def out_of_stock_advice(self) -> DataFrame:
        master = it.out_of_stock_master(
            self.active_stocked_items, self.src.articles, self.src.warehouse_stock, self.stock_rollup,
            self.sales_metrics, self.lead_time_stats, self.cfg,
        )
        return pol.purchase_advice(master, it.coverage_targets(master, self.src.brand_params), self.cfg)

    @stage
    def recent_sales_ratio(self) -> DataFrame:
        return pol.recent_sales_ratio(self.item_master, self.monthly_totals, self.cfg)

    @stage
    def forecast_eligibility(self) -> DataFrame:
        return self._keep(
            pol.forecast_eligibility(self.item_master, self.supply_type, self.stock_cover, self.cfg),
            "forecast_eligibility",
        )

    @stage
    def eligible_items(self) -> DataFrame:
        return self.forecast_eligibility.filter("eligible").select("item_id")

    # ---- demand features -------------------------------------------------
    @stage
    def window_series(self) -> DataFrame:
        """Eligible items' last 24 calendar months, t re-based to 0..23."""
        first = len(self.cfg.history_months) - self.cfg.window_months
        return (
            self.dense_series.join(self.eligible_items, "item_id", "left_semi")
            .filter(F.col("t") >= first)
            .withColumn("t", F.col("t") - F.lit(first))
        )

    @stage
    def demand_features(self) -> DataFrame:
        base = feat.demand_features(self.window_series, self.cfg.window_months)
        extra = self.item_master.select("item_id", "units_window", "net_invoices").join(
            self.recent_sales_ratio.select("item_id", "recent_ratio"), "item_id", "left"
        )
        return self._keep(base.join(extra, "item_id", "left"), "demand_features")

    @stage
    def pattern_classes(self) -> DataFrame:
        return feat.pattern_classes(self.demand_features)

    @stage
    def clustering_input(self) -> DataFrame:
        """The eight clustering features of the eligible items."""
        return self._keep(feat.clustering_input(self.demand_features), "clustering_input")

    # ---- preprocessing -----------------------------------------------------
    @stage
    def input_diagnostics(self) -> DataFrame:
        return self._keep(
            pre.distribution_diagnostics(self.clustering_input, feat.CLUSTER_FEATURES),
            "input_diagnostics",
        )

    @property
    def winsor_bounds(self) -> dict:
        with self._lock:
            if "_winsor" not in self._stages:
                self._stages["_winsor"] = pre.fit_winsor_bounds(
                    self.input_diagnostics, self.cfg.winsor_factor
                )
            return self._stages["_winsor"]

    @stage
    def winsorized(self) -> DataFrame:
        return pre.apply_clip(self.clustering_input, self.winsor_bounds)

    @stage
    def transform_plan(self) -> DataFrame:
        return self._keep(pre.transform_plan(self.winsorized, feat.CLUSTER_FEATURES), "transform_plan")

    @property
    def plan_and_lambdas(self) -> tuple[dict, dict]:
        with self._lock:
            if "_plan" not in self._stages:
                plan = {r["variable"]: r["transform"] for r in self.transform_plan.collect()}
                yj = sorted(c for c, t in plan.items() if t == "yeo_johnson")
                fits = pre.fit_yeo_johnson(self.winsorized, yj)
                self._stages["_plan"] = (plan, fits)
            return self._stages["_plan"]

    def transform(self, features: DataFrame) -> DataFrame:
        """Clip and transform the clustering features as planned for this run."""
        plan, fits = self.plan_and_lambdas
        clipped = pre.apply_clip(features, self.winsor_bounds)
        return pre.apply_transforms(clipped, plan, {c: v[0] for c, v in fits.items()})

    @stage
    def transformed(self) -> DataFrame:
        return self.transform(self.clustering_input)

    @property
    def scale_params(self) -> dict:
        with self._lock:
            if "_scale" not in self._stages:
                self._stages["_scale"] = pre.fit_robust_scale(
                    self.input_diagnostics, self.transform, feat.CLUSTER_FEATURES
                )
            return self._stages["_scale"]

    @stage
    def scaled(self) -> DataFrame:
        return self._keep(pre.apply_robust_scale(self.transformed, self.scale_params), "scaled")

    # ---- segmentation --------------------------------------------------------
    @property
    def centers(self):
        with self._lock:
            if "_centers" not in self._stages:
                self._stages["_centers"] = cl.fit_kmeans(
                    self.scaled, feat.CLUSTER_FEATURES, self.cfg.n_clusters,
                    self.cfg.kmeans_restarts, self.cfg.kmeans_seed,
                )
            return self._stages["_centers"]

    @property
    def sweep_centers(self) -> dict:
        """Centroids for every number of clusters from 2 to 9 that the distinct items allow."""
        with self._lock:
            if "_sweep" not in self._stages:
                points = self.scaled.select(*feat.CLUSTER_FEATURES).distinct().limit(9).count()
                self._stages["_sweep"] = cl.fit_kmeans_many(
                    self.scaled, feat.CLUSTER_FEATURES, list(range(2, points + 1)),
                    self.cfg.kmeans_restarts, self.cfg.kmeans_seed,
                )
            return self._stages["_sweep"]

    @stage
    def segments(self) -> DataFrame:
        """Scaled features with cluster label and distance to the centroid."""
        return self._keep(
            cl.assign_nearest(self.scaled, feat.CLUSTER_FEATURES, self.centers), "segments"
        )

    @stage
    def labels(self) -> DataFrame:
        return self.segments.select("item_id", "cluster")

    # ---- forecasting -----------------------------------------------------------
    @stage
    def forecast_series(self) -> DataFrame:
        """Eligible items' dense history with negative months clipped to 0."""
        return self.dense_series.join(self.eligible_items, "item_id", "left_semi").withColumn(
            "qty", F.greatest(F.col("qty"), F.lit(0.0))
        )

    @stage
    def item_arrays(self) -> DataFrame:
        return self._keep(
            fc.item_arrays(
                self.forecast_series, max(self.cfg.train_months), min(self.cfg.test_months)
            ),
            "item_arrays",
        )

    @stage
    def demand_parts(self) -> DataFrame:
        return fc.with_demand_parts(self.item_arrays)

    @stage
    def baselines(self) -> DataFrame:
        return fc.fixed_origin_baselines(self.item_arrays, self.cfg.holdout)

    @stage
    def croston(self) -> DataFrame:
        return fc.croston_family(self.demand_parts, self.cfg.holdout)

    @stage
    def croston_optimized(self) -> DataFrame:
        return fc.croston_optimized(self.demand_parts, self.cfg.holdout)

    @stage
    def imapa(self) -> DataFrame:
        return fc.imapa(self.demand_parts, self.cfg.holdout)

    @stage
    def all_forecasts(self) -> DataFrame:
        cols = ["item_id", "model", "monthly_forecast", "horizon_total"]
        return self._keep(
            self.baselines.select(*cols)
            .unionByName(self.croston.select(*cols))
            .unionByName(self.croston_optimized.select(
                "item_id", F.lit("croston_optimized").alias("model"), "monthly_forecast", "horizon_total"))
            .unionByName(self.imapa.select(
                "item_id", F.lit("imapa").alias("model"), "monthly_forecast", "horizon_total")),
            "all_forecasts",
        )

    @stage
    def horizon_errors(self) -> DataFrame:
        return self._keep(ev.horizon_errors(self.all_forecasts, self.item_arrays), "horizon_errors")

    @stage
    def month_metrics(self) -> DataFrame:
        return ev.month_metrics(self.all_forecasts, self.item_arrays)

    @stage
    def ranking_metrics(self) -> DataFrame:
        return self._keep(ev.ranking_metrics(self.month_metrics), "ranking_metrics")

    @stage
    def future_demand(self) -> DataFrame:
        """Monthly forecast of the coming months by each item's winning model, fitted on the whole history."""
        whole = fc.item_arrays(self.forecast_series, max(self.cfg.history_months), min(self.cfg.future_months))
        winners = ev.best_per_item(self.ranking_metrics.filter(F.col("model").isin(*fc.SELECTION_MODELS)))
        chosen = self._keep(whole.join(winners.select("item_id", "model"), "item_id"), "whole_arrays")
        return self._keep(fc.refitted_forecasts(chosen, self.cfg.holdout), "future_demand")


def plan_run(spark: SparkSession, data_dir: str, cfg: PlanConfig = DEFAULT) -> PlanRun:
    """The run for this session, extract and configuration.

    Created once for as long as the extract's files stay as they are; when
    any of them is replaced, the next job starts from the new ones.
    """
    data_dir = data_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, data_dir, storage.files_state(spark, data_dir), cfg)
    with _LOCK:
        run = _RUNS.get(key)
        if run is None:
            run = _RUNS[key] = PlanRun(spark, data_dir, cfg)
        return run


def at(as_of: dt.date) -> PlanConfig:
    """The default configuration with another as-of date."""
    return DEFAULT.with_as_of(as_of)


def release(spark: SparkSession | None = None) -> None:
    """Forget the runs (of one session, or all) and delete the stage tables they wrote.

    Results of these runs that were not written elsewhere can no longer be read.
    """
    with _LOCK:
        for key in list(_RUNS):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                run = _RUNS.pop(key)
                if key[0] == run.spark.sparkContext.applicationId:
                    run.discard()


__all__ = ["PlanRun", "plan_run", "release", "at"]
