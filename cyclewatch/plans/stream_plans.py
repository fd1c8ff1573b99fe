"""Streaming jobs run over the input tables read as streams, to the end of the input.

Each plan streams one table, processes everything it holds in micro-batches
with a checkpoint under ``out_dir`` (a fresh folder in the shared root by
default) and returns the job's resulting table. Calling a job again with the
same ``out_dir`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.session import run_dir
from cyclewatch.sources.tables import stream_table
from cyclewatch.streaming import logs, orders, retries, status


def _run(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, name)


def ingest_order_cycles(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The keyed orders table after streaming every order in once."""
    out_dir = _run(spark, "ingest_order_cycles", out_dir)
    table = orders.ingest_order_cycles(stream_table(spark, tables_dir, "shop_orders"), out_dir)
    return orders.read_orders_table(spark, table)


def stream_order_reports(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Both reports of the greatest cycle, as left by the streaming order job."""
    out_dir = _run(spark, "stream_order_reports", out_dir)
    orders.stream_order_reports(stream_table(spark, tables_dir, "shop_orders"), out_dir)
    return orders.read_order_reports(spark, out_dir)


def stream_category_totals(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Running category totals after the last batch."""
    out_dir = _run(spark, "stream_category_totals", out_dir)
    table = orders.stream_category_totals(stream_table(spark, tables_dir, "shop_orders"),
                                          out_dir)
    return spark.read.parquet(table)


def ingest_log_stream(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """The keyed log table after streaming every shipped line in once."""
    out_dir = _run(spark, "ingest_log_stream", out_dir)
    table = logs.ingest_log_stream(stream_table(spark, tables_dir, "app_log_lines"), out_dir)
    return logs.read_log_table(spark, table)


def stream_log_volume_hourly(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Hourly per-source log volume after the last batch."""
    out_dir = _run(spark, "stream_log_volume_hourly", out_dir)
    deltas = logs.stream_log_volume_hourly(stream_table(spark, tables_dir, "app_log_lines"),
                                           out_dir)
    return logs.read_hourly(spark, deltas)


def stream_app_status(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Every source's log health status after the last batch."""
    out_dir = _run(spark, "stream_app_status", out_dir)
    table = logs.stream_app_status(stream_table(spark, tables_dir, "app_log_lines"), out_dir)
    return logs.read_app_status(spark, table)


def stream_latest_status(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The newest master and worker record per source after the last batch."""
    out_dir = _run(spark, "stream_latest_status", out_dir)
    table = status.stream_latest_status(stream_table(spark, tables_dir, "probe_responses"),
                                        out_dir)
    return status.read_current_status(spark, table)


def stream_retry_audit(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The retry audit of every attempt after the last batch."""
    out_dir = _run(spark, "stream_retry_audit", out_dir)
    audit = retries.stream_retry_audit(stream_table(spark, tables_dir, "job_attempts"), out_dir)
    return retries.read_retry_audit(spark, audit)
