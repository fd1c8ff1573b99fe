"""Streaming retry audit that corrects later attempts when an earlier one arrives late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from cyclewatch.operators.retries import ATTEMPT_KEY, retry_audit
from cyclewatch.streaming.tables import VERSION, append_batch, append_unseen, read_appended, run_to_end

ATTEMPT = StructType([StructField("source", StringType()), StructField("seq", LongType()),
                      StructField("ok", BooleanType())])
AUDIT = StructType([
    *ATTEMPT.fields, StructField("failure_streak", LongType()), StructField("restart_count", IntegerType()),
    StructField("backoff_s", LongType()), StructField("gave_up", BooleanType())])
AUDIT_COLUMNS = AUDIT.fieldNames()


def stream_retry_audit(stream: DataFrame, out_dir: str, max_restarts: int = 5,
                       base: int = 2, cap_s: int = 60) -> str:
    """Audit rows kept current in an append table of corrections.

    Each batch appends the attempts that are new to the table of distinct attempts.
    For every touched source, the audit is recomputed from the last success
    before its earliest new attempt (or from its first attempt): a success
    resets the streak, so nothing before it can change. Rows from the
    earliest new attempt on are appended as this batch's corrections; the
    audit of an attempt is its row from the newest batch.
    """
    attempts, audit = f"{out_dir}/attempts", f"{out_dir}/audit"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = append_unseen(batch, attempts, ATTEMPT, ATTEMPT_KEY, "seq", batch_id, within="source")
        first_new = added.groupBy("source").agg(F.min("seq").alias("_from"))
        known = read_appended(spark, attempts, ATTEMPT, before=batch_id + 1).join(
            first_new, "source")
        anchors = (known.filter(F.col("ok") & (F.col("seq") < F.col("_from")))
                   .groupBy("source").agg(F.max("seq").alias("_anchor")))
        scope = (known.join(anchors, "source", "left")
                 .filter(F.col("_anchor").isNull() | (F.col("seq") >= F.col("_anchor")))
                 .select("source", "seq", "ok"))
        fixed = (retry_audit(scope, max_restarts, base, cap_s).join(first_new, "source")
                 .filter(F.col("seq") >= F.col("_from")).select(*AUDIT_COLUMNS))
        append_batch(fixed, audit, AUDIT, batch_id)

    run_to_end(stream, handle, f"{out_dir}/_checkpoint")
    return audit


def read_retry_audit(spark: SparkSession, audit: str) -> DataFrame:
    """The newest audit row of every attempt."""
    rows = read_appended(spark, audit, AUDIT, with_version=True)
    newest = rows.groupBy(*ATTEMPT_KEY).agg(
        F.max_by(F.struct(*AUDIT_COLUMNS[2:]), VERSION).alias("_r"))
    return newest.select(*ATTEMPT_KEY, "_r.ok", "_r.failure_streak",
                         "_r.restart_count",
                         "_r.backoff_s", "_r.gave_up")
