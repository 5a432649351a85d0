"""Declared schemas of the ERP extract and loading with those schemas.

Sources are always read with a fixed ``StructType``: item codes such as
``0004693-R`` must stay text, and a schema that drifts between extracts
should fail loudly rather than be inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, DT, TS, B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "articles": _schema(
        ("item_id", S), ("description", S), ("group_id", I), ("group_name", S),
        ("brand", S), ("unit", S), ("category", S), ("subcategory", S),
        ("item_type", S), ("last_purchase_date", DT), ("last_purchase_price", D),
        ("min_order_qty", D), ("sellable", S), ("purchasable", S), ("stocked", S),
        ("valid", S), ("frozen", S),
    ),
    "warehouse_stock": _schema(
        ("item_id", S), ("warehouse", S), ("on_hand", D), ("committed", D),
        ("on_order", D), ("avg_cost", D), ("min_stock", D), ("max_stock", D),
    ),
    "price_lists": _schema(("item_id", S), ("price_list", I), ("price", D)),
    "billing_headers": _schema(
        ("doc_id", L), ("doc_kind", S), ("doc_number", L), ("doc_date", DT),
        ("cancelled", S), ("customer_id", S), ("customer_name", S),
        ("salesperson_id", L), ("total", D), ("tax", D), ("currency", S),
        ("comments", S), ("updated_at", TS),
    ),
    "billing_lines": _schema(
        ("doc_id", L), ("doc_kind", S), ("line_no", I), ("item_id", S),
        ("qty", D), ("price", D),
    ),
    "purchase_headers": _schema(
        ("doc_id", L), ("doc_kind", S), ("doc_number", L), ("doc_date", DT),
        ("created_date", DT), ("cancelled", S), ("supplier_id", S),
        ("supplier_name", S),
    ),
    "purchase_lines": _schema(
        ("doc_id", L), ("doc_kind", S), ("line_no", I), ("item_id", S),
        ("qty", D), ("base_doc_id", L), ("base_line_no", I), ("base_type", I),
    ),
    "salespeople": _schema(("salesperson_id", L), ("salesperson", S)),
    "brand_params": _schema(("brand", S), ("stocked", B), ("coverage_months", D)),
    "lifecycle_params": _schema(
        ("sheet_row", L), ("category", S), ("subcategory", S), ("item_type", S),
        ("lifecycle_months", I),
    ),
    "cluster_catalog": _schema(
        ("cluster", L), ("description", S),
        ("candidate_models", T.ArrayType(S, True)),
    ),
    "visit_log": _schema(
        ("visit_id", L), ("visit_date", DT), ("salesperson", S), ("customer", S),
        ("visit_type", S), ("comment", S), ("product", S),
        ("needs_follow_up", B), ("follow_up_date", DT), ("entered_at", TS),
    ),
}

# Hand-kept sheets are small by construction (one row per brand, category
# triple or segment); joins against them are broadcast after a row-count
# check (see ``bounded_broadcast``).
SHEETS = ("salespeople", "brand_params", "lifecycle_params", "cluster_catalog")


def table_path(data_dir: str, name: str) -> str:
    """Path of a source table inside an extract folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Sources:
    """Lazily loaded source tables of one extract directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_parameters(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a hand-kept parameter sheet with its declared schema.

    Sheets exported as semicolon-separated text (``.csv`` or ``.txt``) and
    Parquet folders are both accepted.
    """
    if path.endswith((".csv", ".txt")):
        from stockwise.sources.delimited import read_delimited

        return read_delimited(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)
