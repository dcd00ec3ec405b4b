"""Streaming alerts that identify the sale causing low stock cover or a stockout.

Balances are kept in a stored table because per-key streaming state would send all lines for a
hot product to one task. Each micro-batch computes a sliced running sum to avoid this skew.

Lines may arrive out of order, so the monitored products' lines are persisted. When a product
receives a line older than its latest processed one, its balance is recomputed from opening stock,
which may add, update or retract its alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stocklens.filesystem import escape_glob
from stocklens.functions.metrics import rounded_cover
from stocklens.operators.joins import skew_aware_join
from stocklens.operators.running import RunningTotals
from stocklens.operators.sales import filter_period, product_demand
from stocklens.operators.snapshots import closing_stock
from stocklens.scratch import checkpoint
from stocklens.settings import PRODUCT_KEY, Settings, month_start
from stocklens.sinks.stored_table import StoredTable
from stocklens.streaming.runner import batch_label

ALERT_TYPES = ("low_cover", "out_of_stock")
ALERT_KEYS = ("product_code", "alert")
ALERT_SCHEMA = "product_code string, alert string, received_at timestamp_ntz, src_order long, balance long"
_ARRIVAL_COLUMNS = ("received_at", "src_order")
_LINE_COLUMNS = (*PRODUCT_KEY, *_ARRIVAL_COLUMNS, "quantity")
_ARRIVAL_TYPE = "struct<received_at: timestamp_ntz, src_order: long>"


def get_opening_balances(
    sales_df: DataFrame, snapshots_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return opening balances for products that had stock and demand at the end of last month."""
    period = settings.previous_window
    monitored_df = (
        closing_stock(snapshots_df, period)
        .withColumnRenamed("stock", "opening")
        .join(product_demand(filter_period(sales_df, period), period), "product_code")
        .filter((F.col("opening") > 0) & (F.col("total_qty") > 0))
    )
    return _initialize_balances(monitored_df, settings)


def reorder_alerts(
    sales_df: DataFrame,
    balances: StoredTable,
    alerts: StoredTable,
    lines_dir: str,
    settings: Settings,
) -> DataStreamWriter:
    """Build a stream writer that deducts this month's sales from ``balances`` and upserts alerts.

    Seed ``balances`` with ``get_opening_balances`` first. Replaying a batch is idempotent: balances
    are committed last with the batch label, alerts are keyed, and lines are deduplicated on read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if balances.has_label(label):
            return
        state_df = balances.read()
        monitored_df = checkpoint(
            skew_aware_join(
                checkpoint(batch_df), state_df, PRODUCT_KEY, "src_order", how="inner"
            )
        )
        monitored_df.select(*_LINE_COLUMNS).write.mode("append").parquet(lines_dir)
        is_late = F.struct(*_ARRIVAL_COLUMNS) < F.col("drawn_until")
        reset_balances_df = checkpoint(
            _initialize_balances(monitored_df.filter(is_late), settings).distinct()
        )
        if not reset_balances_df.isEmpty():
            history_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                escape_glob(lines_dir)
            )
            replay_df = skew_aware_join(
                history_df, reset_balances_df, PRODUCT_KEY, "src_order", how="inner"
            ).distinct()
            monitored_df = monitored_df.join(
                reset_balances_df, "product_code", "left_anti"
            ).unionByName(replay_df)
        updated_df = checkpoint(apply_sales_to_balances(monitored_df, settings))
        candidates_df = updated_df.unpivot(
            [*PRODUCT_KEY, "from_opening"], list(ALERT_TYPES), "alert", "sale"
        )
        alert_updates_df = candidates_df.filter(
            F.col("sale").isNotNull() | F.col("from_opening")
        )
        alerts.upsert(alert_updates_df.select(*ALERT_KEYS, "sale.*"), label)
        balances.upsert(updated_df.select(*state_df.columns), label)

    current_sales_df = sales_df.filter(
        F.col("invoice_date") >= month_start(settings.as_of)
    )
    return current_sales_df.select(*_LINE_COLUMNS).writeStream.foreachBatch(
        process_batch
    )


def get_active_alerts(alerts: StoredTable) -> DataFrame:
    """Return active alerts, excluding tombstones (rows without a triggering sale)."""
    active_df = alerts.read().filter(F.col("src_order").isNotNull())
    return active_df.select(*ALERT_KEYS, "src_order", "received_at", "balance")


def apply_sales_to_balances(lines_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each product's updated balance row and the sale that triggered each alert.

    ``lines_df`` must contain sales lines joined to their product's current balance row.
    """
    running_balances_df = (
        RunningTotals(lines_df, PRODUCT_KEY, _ARRIVAL_COLUMNS)
        .with_sums({"sold_so_far": F.col("quantity")})
        .rows()
        .withColumnRenamed("balance", "carried")
        .withColumn("balance", F.col("carried") - F.col("sold_so_far"))
    )
    sale = F.struct(*_ARRIVAL_COLUMNS, "balance")
    trigger_sales = {
        alert: F.min(F.when(F.col(f"{alert}_armed") & condition, sale))
        for alert, condition in _alert_conditions(settings).items()
    }
    return running_balances_df.groupBy("product_code", "opening", "total_qty").agg(
        (F.max("carried") - F.sum("quantity")).alias("balance"),
        *(
            (F.max(f"{a}_armed") & trigger_sales[a].isNull()).alias(f"{a}_armed")
            for a in ALERT_TYPES
        ),
        F.max("drawn_until").isNull().alias("from_opening"),
        F.max(F.struct(*_ARRIVAL_COLUMNS)).alias("drawn_until"),
        *(trigger_sale.alias(alert) for alert, trigger_sale in trigger_sales.items()),
    )


def _initialize_balances(products_df: DataFrame, settings: Settings) -> DataFrame:
    """Build balance rows from opening stock. Alerts whose condition is already met are disabled."""
    return (
        products_df.select(
            "product_code", "opening", "total_qty", F.col("opening").alias("balance")
        )
        .withColumns(
            {
                f"{alert}_armed": ~condition
                for alert, condition in _alert_conditions(settings).items()
            }
        )
        .withColumn("drawn_until", F.lit(None).cast(_ARRIVAL_TYPE))
    )


def _alert_conditions(settings: Settings) -> dict[str, Column]:
    balance = F.col("balance")
    is_low_cover = (
        rounded_cover(balance, F.col("total_qty"), settings) < settings.reorder_below
    )
    return dict(zip(ALERT_TYPES, (is_low_cover, balance <= 0)))
