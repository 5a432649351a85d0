"""Demand and replenishment planning on Spark.

The package turns raw ERP extracts (catalogue, stock, prices, sales and
purchase documents, hand-kept parameter sheets) into per-item purchase
advice, monthly demand series, demand features and segments, and
back-tested intermittent-demand forecasts.  Every step is a
``DataFrame -> DataFrame`` transform so that Catalyst can plan the whole
run; the few places that need fitted parameters (quantile bounds,
power-transform exponents, centroids) collect only per-variable or
per-cluster statistics.

Layout:

* ``sources``    - declared schemas, table loading, delimited text,
                   dated snapshots, key upserts, JDBC extraction.
* ``functions``  - column-expression helpers (keys, rounding, array folds).
* ``operators``  - the domain transforms (ledgers, policy, series,
                   features, profiling, preprocessing, clustering,
                   forecasting, evaluation, data quality).
* ``plans``      - end-to-end jobs that compose operators and are run
                   by name with ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming ingestion jobs.
"""

from stockwise.config import PlanConfig

__all__ = ["PlanConfig"]
