"""Raw ERP Parquet tables. Exported fields are strings; only ingestion metadata is typed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stocklens.filesystem import escape_glob, join_path

SCHEMAS = {
    "invoice_lines": (
        "src_order long, product_code string, product_name string, brand string, "
        "quantity string, invoice_date string, invoice_no string, unit_price string, "
        "received_at timestamp_ntz"
    ),
    "stock_levels": (
        "src_order long, product_code string, product_name string, brand string, "
        "available_qty string, is_inactive string"
    ),
    "purchase_order_lines": (
        "src_order long, status string, product_code string, product_name string, "
        "po_number string, in_transit string, pending_qty string"
    ),
    "stock_lots": (
        "src_order long, product_code string, product_name string, brand string, lot_no string, "
        "expiry string, lot_qty string, bin_code string, last_purchase_date string"
    ),
    "stock_snapshots": (
        "src_order long, snapshot_date date, product_code string, product_name string, "
        "brand string, available_qty string, is_inactive string"
    ),
    "export_files": (
        "file_id long, folder string, file_name string, received_at timestamp_ntz, "
        "file_bytes binary"
    ),
    "counter_sales": (
        "src_order long, product_code string, product_name string, brand string, "
        "quantity string, invoice_date string, unit_price string"
    ),
    "code_reviews": (
        "src_order long, code_a string, code_b string, same_product boolean, reviewed_on date"
    ),
}

SOURCE_TABLES = {
    "sales": "invoice_lines",
    "stock": "stock_levels",
    "orders": "purchase_order_lines",
    "lots": "stock_lots",
}


class Sources(NamedTuple):
    """The four inputs of the report, raw or cleaned. Each has a unique, sortable ``src_order``."""

    sales: DataFrame
    stock: DataFrame
    orders: DataFrame
    lots: DataFrame


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    columns = (
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    path = join_path(escape_glob(data_dir), f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the report's four raw input tables."""
    return Sources(
        **{s: read_table(spark, data_dir, t) for s, t in SOURCE_TABLES.items()}
    )


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a streaming file reader with effectively no file age limit."""
    # By default, Spark skips files whose timestamp is over a week older than the newest file's.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream, oldest files first."""
    reader = file_stream(spark, SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(join_path(escape_glob(data_dir), f"{{{name}.parquet}}"))
