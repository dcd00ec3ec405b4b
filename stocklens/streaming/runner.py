"""Helpers for writing streams to stored tables and resuming them from checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stocklens.session import session_options
from stocklens.sinks.stored_table import StoredTable

# Late data is always accepted, so state never expires and is kept off-heap by default.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting state rows would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_label(batch_id: int) -> str:
    """Return the label under which a stored table records a micro-batch."""
    return f"batch_{batch_id}"


def build_upsert_writer(totals_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Sync ``table`` with a streaming aggregation by upserting each micro-batch's changed rows.

    The rows hold totals, not increments, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_label(batch_id))

    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process everything that has arrived since the last run with this checkpoint, then stop."""
    defaults = {
        key: value
        for key, value in STATE_OPTIONS.items()
        if not spark.conf.get(key, None)
    }
    with session_options(spark, defaults):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
