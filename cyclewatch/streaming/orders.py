"""Streaming order jobs: keyed ingest, per-cycle reports and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.operators.orders import (ORDER_KEY, category_analysis, customer_analysis,
                                         sum_parts, whole_sum)
from cyclewatch.schemas import CATEGORY_REPORT, CUSTOMER_REPORT, SHOP_ORDERS
from cyclewatch.sources.csv import read_csv, write_csv
from cyclewatch.streaming.tables import (append_unseen, read_appended, read_snapshot, run_to_end,
                                         write_batch)


def ingest_order_cycles(stream: DataFrame, out_dir: str) -> str:
    """Append each streamed (cycle_id, order_id) to the orders table ``<out_dir>/orders`` once.

    Repeated rows, replayed cycles and redelivered batches add nothing: a batch is checked
    against the part of the table that holds its cycles. Batch ``n`` writes ``version=n``,
    so a replay rewrites the same rows. Returns the table folder; read it with
    :func:`read_orders_table`.
    """
    table = f"{out_dir}/orders"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_unseen(batch, table, SHOP_ORDERS, ORDER_KEY, "cycle_id", batch_id)

    run_to_end(stream, handle, f"{out_dir}/_checkpoint")
    return table


def read_orders_table(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, SHOP_ORDERS)


def stream_order_reports(stream: DataFrame, out_dir: str, more_than: int = 5) -> None:
    """The order job as a stream: both reports always show the greatest cycle.

    The rows of the greatest cycle seen so far are the only state, kept as a
    snapshot per batch; a batch adds its rows of that cycle (or of a newer
    one, which replaces it) and rewrites ``category_analysis`` and
    ``customer_analysis`` under ``out_dir`` as headed CSV folders. An empty
    batch, or one holding only older cycles, leaves both folders alone.
    """
    state = f"{out_dir}/_greatest_cycle"
    columns = SHOP_ORDERS.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_top = batch.agg(F.max("cycle_id")).first()[0]
        if batch_top is None:
            return
        prev = read_snapshot(spark, state, SHOP_ORDERS, before=batch_id)
        prev_top = prev.agg(F.max("cycle_id")).first()[0]
        if prev_top is not None and batch_top < prev_top:
            return
        rows = (prev.unionByName(batch.select(*columns))
                .filter(F.col("cycle_id") == F.lit(batch_top)))
        cycle = spark.read.schema(SHOP_ORDERS).parquet(write_batch(rows, state, batch_id))
        write_csv(category_analysis(cycle), f"{out_dir}/category_analysis")
        write_csv(customer_analysis(cycle, more_than), f"{out_dir}/customer_analysis")

    run_to_end(stream, handle, f"{out_dir}/_checkpoint")


def read_order_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both report folders as one table: report, group_key and the figures."""
    category = read_csv(spark, f"{out_dir}/category_analysis", CATEGORY_REPORT)
    customer = read_csv(spark, f"{out_dir}/customer_analysis", CUSTOMER_REPORT)
    return category.select(F.lit("category").alias("report"),
                           F.col("product_category").alias("group_key"),
                           "total_orders", "avg_amount", "max_amount").unionByName(
        customer.select(F.lit("customer").alias("report"),
                        F.col("customer_id").alias("group_key"),
                        "total_orders", "avg_amount",
                        F.lit(None).cast("double").alias("max_amount")))


def stream_category_totals(stream: DataFrame, out_dir: str) -> str:
    """Running category totals over every order received, republished whole per batch.

    A streaming aggregation keeps, per category, the row count, the exact
    decimal sum and count of amounts, and the maximum in Spark's state store;
    after each batch the complete totals replace ``<out_dir>/totals``.
    """
    table = f"{out_dir}/totals"
    exact, others = sum_parts("amount")
    totals = (stream.groupBy("product_category")
              .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"),
                   exact.alias("_sum"), others.alias("_others"),
                   F.count("amount").alias("_n"),
                   F.max("amount").alias("max_amount")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("product_category", "total_orders",
                      F.try_divide(whole_sum(F.col("_sum"), F.col("_others")), F.col("_n")).alias("avg_amount"),
                      "max_amount")
         .write.mode("overwrite").parquet(table))

    run_to_end(totals, handle, f"{out_dir}/_checkpoint", output_mode="complete")
    return table
