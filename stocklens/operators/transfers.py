"""Allocate surplus stock between branches to cover shortages before purchasing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import first_value, net_units_in_period
from stocklens.functions.metrics import purchase_quantity
from stocklens.functions.numbers import at_least_zero, widen_to_decimal
from stocklens.operators.joins import outer_merge, union_by_name
from stocklens.operators.running import RunningTotals
from stocklens.scratch import checkpoint
from stocklens.settings import PRODUCT_KEY, Period
from stocklens.sources.tables import Sources


def compute_shortages_and_surpluses(sources: Sources, window: Period) -> DataFrame:
    """Compute the shortage (``need``) and surplus (``spare``) per ``folder`` and product."""
    keys = ["folder", *PRODUCT_KEY]
    facts = [
        sources.sales.groupBy(*keys).agg(
            net_units_in_period(window).alias("total_qty")
        ),
        sources.stock.groupBy(*keys).agg(first_value("available_qty")),
        sources.orders.groupBy(*keys).agg(
            F.count_if("in_transit").alias("incoming_qty")
        ),
    ]
    available = F.col("available_qty")
    total = F.col("total_qty")
    shortage = purchase_quantity(available + F.col("incoming_qty"), total).alias("need")
    surplus = at_least_zero(available - at_least_zero(total)).alias("spare")
    return outer_merge(facts, keys).fillna(0).select(*keys, shortage, surplus)


def allocate_transfers(branches: DataFrame) -> DataFrame:
    """Match each product's shortages to its surpluses, largest first, breaking ties by folder.

    Unfilled shortages have a null ``from_folder``. Running totals map shortages and surpluses to
    intervals, and each overlap is a transfer. Every overlap begins at the start of one of its
    intervals, so one sweep-line pass finds them all without joining receivers to senders.
    """
    branches = checkpoint(branches)
    shortage = F.col("need")
    surplus = F.col("spare")
    receivers = branches.filter(shortage > 0)
    purchase_supply = receivers.groupBy(*PRODUCT_KEY).agg(
        F.sum(widen_to_decimal(shortage)).alias("qty")
    )

    def build_queue(
        df: DataFrame, is_receiver: bool, qty: Column, sort_key: Column
    ) -> DataFrame:
        return df.withColumns(
            {
                "takes": F.lit(is_receiver),
                "qty": widen_to_decimal(qty),
                "turn": sort_key,
            }
        )

    queues = union_by_name(
        [
            build_queue(receivers, True, shortage, -shortage),
            build_queue(branches.filter(surplus > 0), False, surplus, -surplus),
            build_queue(purchase_supply, False, F.col("qty"), F.lit(0)),
        ]
    )
    running_totals = RunningTotals(queues, [*PRODUCT_KEY, "takes"], ["turn", "folder"])
    intervals = running_totals.with_sums({"end": F.col("qty")}).rows()
    intervals = intervals.withColumn("start", F.col("end") - F.col("qty"))

    interval = F.struct("end", "folder")
    is_receiver = F.col("takes")
    with_preceding = (
        RunningTotals(intervals, PRODUCT_KEY, ["start", "takes"])
        .with_earlier_max("taker", F.when(is_receiver, interval))
        .with_earlier_max("giver", F.when(~is_receiver, interval))
        .rows()
    )
    receiver = F.when(is_receiver, interval).otherwise(F.col("taker"))
    sender = F.when(~is_receiver, interval).otherwise(F.col("giver"))
    return with_preceding.filter(receiver["end"] > F.col("start")).select(
        *PRODUCT_KEY,
        receiver["folder"].alias("to_folder"),
        sender["folder"].alias("from_folder"),
        (F.least(receiver["end"], sender["end"]) - F.col("start"))
        .cast("long")
        .alias("qty"),
    )
