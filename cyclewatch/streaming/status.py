"""Streaming current status of every job's master and worker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.operators.status import METRICS, status_records
from cyclewatch.schemas import STATUS_RECORD
from cyclewatch.streaming.tables import read_current, run_to_end, write_current

STATUS_KEY = ["source", "component"]


def stream_latest_status(stream: DataFrame, out_dir: str) -> str:
    """Keep the greatest-seq record per (source, component) as probes stream in.

    A streaming aggregation holds one record per key in Spark's state store:
    the maximum of a struct led by seq, i.e. the newest record whole, so a
    late older response never wins. Update mode hands each batch only the
    keys it touched, and only their rows are written to ``<out_dir>/current``.
    """
    table = f"{out_dir}/current"
    fields = ["seq", "status", "last_check", *METRICS]
    newest = (status_records(stream).groupBy(*STATUS_KEY)
              .agg(F.max(F.struct(*fields)).alias("_r"))
              .select(*STATUS_KEY, *[F.col(f"_r.{f}").alias(f) for f in fields]))

    def handle(updates: DataFrame, batch_id: int) -> None:
        write_current(updates, table, STATUS_RECORD, STATUS_KEY, batch_id)

    run_to_end(newest, handle, f"{out_dir}/_checkpoint", output_mode="update")
    return table


def read_current_status(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, STATUS_RECORD, STATUS_KEY)
