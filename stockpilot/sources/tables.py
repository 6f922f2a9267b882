"""Declared schemas of the landed exports and readers for them.

Cells arrive as text exactly as exported; the readers never infer types, so
a column that drifts to another type in one export cannot silently change
the meaning of the jobs.  Only the columns a job selects are read: Parquet
column pruning keeps the scan narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_TEXT_COLUMNS = (
    "company", "stage", "order_date", "category", "seller", "customer", "order_id",
    "project", "description", "note", "qty", "on_hand", "on_hand_1", "pending_total",
    "inbound", "bottles", "fill_flag", "qty_sold",
)

STOCK_TEXT_COLUMNS = (
    "company", "code", "description", "brand", "model", "family", "period", "control",
    "on_hand", "future_stock", "outbound", "inbound", "sales", "min_stock",
    "purchase_need", "unit_cost", "painted", "bottles",
)


def _text_fields(names) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


ORDER_LINES_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType(), False),
     T.StructField("exported_at", T.TimestampType(), True)]
    + _text_fields(ORDER_TEXT_COLUMNS)
)

ORDER_CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), True),
])

STOCK_SNAPSHOTS_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType(), False)] + _text_fields(STOCK_TEXT_COLUMNS)
)

SALES_GRID_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType(), False),
    T.StructField("cells", T.ArrayType(T.StringType(), True), True),
])

COMPANY_TAGS_SCHEMA = T.StructType([
    T.StructField("rule_seq", T.LongType(), False),
    T.StructField("pattern", T.StringType(), True),
    T.StructField("code", T.StringType(), True),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_csv_lines": ORDER_CSV_LINES_SCHEMA,
    "stock_snapshots": STOCK_SNAPSHOTS_SCHEMA,
    "sales_grid": SALES_GRID_SCHEMA,
    "company_tags": COMPANY_TAGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def read_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_snapshots")


def read_sales_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_grid")


def read_order_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_csv_lines")


def read_company_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_tags")
