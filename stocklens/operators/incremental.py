"""Stored tables maintained incrementally by upserting only new or changed rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.flags import is_true
from stocklens.operators.sales import monthly_sales
from stocklens.scratch import checkpoint
from stocklens.settings import PRODUCT_KEY
from stocklens.sinks.stored_table import StoredTable

log = logging.getLogger(__name__)


def add_to_totals(
    increments: DataFrame, stored_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to ``stored_totals`` by key, returning only new and updated rows."""
    measures = [name for name in increments.columns if name not in keys]
    sums = {
        name: F.col("added")[name] + F.coalesce(name, F.lit(0)) for name in measures
    }
    return (
        increments.select(*keys, F.struct(*measures).alias("added"))
        .join(stored_totals, list(keys), "left")
        .withColumns(sums)
        .select(*stored_totals.columns)
    )


class MonthlySalesTable:
    """Units per product and month, accumulated from numbered invoice line batches (deliveries)."""

    KEYS = ["product_code", "month"]
    SCHEMA = (
        "product_code string, month date, qty long, n_lines long, last_delivery int"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, self.KEYS, self.SCHEMA)

    def merge(self, sales: DataFrame, batch_id: int) -> bool:
        """Merge a batch of cleaned sales lines; return False if it was already merged.

        The changed rows and the batch label are committed in a single write, so a job that
        fails at any point can safely retry the batch.
        """
        label = f"delivery_{batch_id}"
        if self._table.has_label(label):
            log.info("delivery %d is already in %s", batch_id, self._table.path)
            return False
        increments = checkpoint(monthly_sales(sales))
        # Months are few enough to collect. Files are sorted by month, so other months are skipped.
        months = [row.month for row in increments.select("month").distinct().collect()]
        totals = add_to_totals(
            increments, self.read().filter(F.col("month").isin(months)), self.KEYS
        )
        updates = totals.withColumn(
            "last_delivery", F.greatest("last_delivery", F.lit(batch_id))
        )
        self._table.upsert(updates.sortWithinPartitions("month"), label)
        return True

    def read(self) -> DataFrame:
        """Return the totals across all merged batches."""
        return self._table.read()


class CurrentStockTable:
    """The latest known stock row of every product ever exported."""

    VALUES = ["product_name", "brand", "available_qty", "is_inactive"]
    SCHEMA = (
        "product_code string, product_name string, brand string, available_qty long, "
        "is_inactive boolean, first_seen date, last_seen date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, PRODUCT_KEY, self.SCHEMA)

    def upsert(self, snapshots: DataFrame) -> None:
        """Upsert one or more full, cleaned stock snapshots. Idempotent and order-independent."""
        sort_key = F.struct(-F.unix_date("snapshot_date"), "src_order")
        latest_records = snapshots.groupBy("product_code").agg(
            F.min_by(F.struct(*self.VALUES), sort_key).alias("latest"),
            F.min("snapshot_date").alias("seen_from"),
            F.max("snapshot_date").alias("seen_until"),
        )
        is_newer = ~is_true(F.col("seen_until") <= F.col("last_seen"))
        values = F.when(is_newer, F.col("latest")).otherwise(F.struct(*self.VALUES))
        updates = (
            latest_records.join(self._table.read(), "product_code", "left")
            .filter(is_newer | (F.col("seen_from") < F.col("first_seen")))
            .select(
                "product_code",
                *(values[name].alias(name) for name in self.VALUES),
                F.least("seen_from", "first_seen").alias("first_seen"),
                F.greatest("seen_until", "last_seen").alias("last_seen"),
            )
        )
        self._table.upsert(updates)

    def read(self) -> DataFrame:
        """Return all products; ``listed`` is false for those missing from the latest snapshot."""
        df = self._table.read()
        latest_snapshot_date = df.select(F.max("last_seen")).scalar()
        return df.withColumn("listed", F.col("last_seen") == latest_snapshot_date)
