"""Which order cycles arrived in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.time import whole_millis_between

#: Orders that the job generates in a cycle.
ORDERS_PER_CYCLE = 1000


def is_expected(order_id: str, expected: int) -> Column:
    """Is the id one of ``ORD_0000`` to the id of ``expected`` - 1, exactly as the job writes them?"""
    number = F.substring(order_id, 5, 18).try_cast("bigint")
    return F.coalesce((number >= 0) & (number < expected)
                      & (F.col(order_id) == F.format_string("ORD_%04d", number)), F.lit(False))


def cycle_completeness(orders: DataFrame, expected: int = ORDERS_PER_CYCLE) -> DataFrame:
    """Per cycle: expected, received and missing orders, and the time from first to last.

    Each cycle should hold the ids numbered 0 to ``expected`` - 1. Whether an id is expected follows
    from the id itself, so the missing ones are counted without listing what a cycle should
    hold. Repeated deliveries count once; unexpected ids are received, but replace no missing one.
    """
    distinct = (orders.groupBy("cycle_id", "order_id")
                .agg(F.min("ordered_at").alias("first"), F.max("ordered_at").alias("last")))
    per_cycle = distinct.groupBy("cycle_id").agg(
        F.count("order_id").alias("received_orders"),
        (F.lit(expected) - F.count_if(is_expected("order_id", expected))).alias("missing_orders"),
        F.min("first").alias("first_ordered_at"), F.max("last").alias("last_ordered_at"))
    return per_cycle.select(
        "cycle_id", F.lit(expected).cast("bigint").alias("expected_orders"), "received_orders",
        "missing_orders", (F.col("missing_orders") == 0).alias("complete"),
        "first_ordered_at", "last_ordered_at",
        whole_millis_between("first_ordered_at", "last_ordered_at").alias("span_ms"))
