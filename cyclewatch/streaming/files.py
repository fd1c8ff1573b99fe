"""Growing log files taken into one table of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cyclewatch.schemas import LOG_FILE_LINES
from cyclewatch.sources.growing_logs import stream_log_files
from cyclewatch.streaming.tables import read_appended, read_snapshot, run_to_end, write_batch

#: The lines of each source so far; for each piece read last, also the lines before it and those up to its end.
_COUNTS = StructType([StructField("source", StringType()), StructField("piece", LongType()),
                      StructField("first", LongType()), StructField("lines", LongType())])


def follow_log_files(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Take in all lines appended to the files in ``folder`` since the last call.

    Lines are numbered from 1 in each file. The numbers go on from a small table with the lines
    that every source has so far. Batch ``n`` writes version ``n`` of both tables and reads only older
    ones, so a batch that is repeated after a stop writes the same rows again. Returns the
    table's folder; read it with :func:`read_followed_lines`.
    """
    table, counts = f"{out_dir}/lines", f"{out_dir}/counts"

    handled: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        handled.append(batch_id)
        batch = batch.persist()
        try:
            before = (read_snapshot(spark, counts, _COUNTS, before=batch_id)
                      .groupBy("source").agg(F.max("lines").alias("lines")))
            # Few rows: one for each piece of a file that a task read.
            pieces = batch.groupBy("source", "piece").agg(F.max("n").alias("n"))
            earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
            known = F.coalesce("lines", F.lit(0))
            counted = (pieces.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                       .join(before, "source", "full")
                       .select("source", "piece", (known + F.col("first")).alias("first"),
                               (known + F.coalesce(F.col("first") + F.col("n"), F.lit(0))).alias("lines")))
            # Read back, so that the batch is counted once.
            starts = (spark.read.schema(_COUNTS).parquet(write_batch(counted, counts, batch_id))
                      .where("piece IS NOT NULL").select("source", "piece", "first"))
            rows = batch.join(F.broadcast(starts), ["source", "piece"]).select(
                "source", (F.col("first") + F.col("n")).alias("seq"), "line")
            write_batch(rows, table, batch_id)
        finally:
            batch.unpersist()

    for _ in range(2):  # after a stop, the first run only repeats the batch that was cut off
        handled.clear()
        run_to_end(stream_log_files(spark, folder), handle, f"{out_dir}/_checkpoint")
        if not handled:
            break
    return table


def read_followed_lines(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, LOG_FILE_LINES)
