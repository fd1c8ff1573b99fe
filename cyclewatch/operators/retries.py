"""Retry accounting over recorded attempts (source, seq, ok, ...).

The job counts consecutive failures; a success resets the counter. After
``max_restarts`` failures in a row it gives up, is restarted with the
counter at zero, and counts again from one. Waits between attempts are
``base ** restart_count`` seconds, capped at ``cap_s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.time import whole_seconds_between
from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan

ATTEMPT_KEY = ["source", "seq"]


def audit_columns(streaked: DataFrame, max_restarts: int = 5, base: int = 2,
                  cap_s: int = 60) -> DataFrame:
    """restart_count, backoff_s and gave_up from ``ok`` and ``failure_streak``."""
    failed = ~F.col("ok")
    restart = (F.when(failed, F.pmod(F.col("failure_streak") - 1, F.lit(max_restarts)) + 1)
               .otherwise(F.lit(0)).cast("int"))
    with_restart = streaked.withColumn("restart_count", restart)
    gave_up = failed & (F.col("restart_count") == max_restarts)
    backoff = F.when(failed & ~gave_up,
                     F.least(F.pow(F.lit(base), F.col("restart_count")), F.lit(cap_s))
                     .cast("bigint"))
    return with_restart.withColumns({"backoff_s": backoff, "gave_up": gave_up})


def retry_audit(attempts: DataFrame, max_restarts: int = 5, base: int = 2, cap_s: int = 60,
                keep: tuple[str, ...] = (),
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per distinct attempt: failure_streak, restart_count, backoff_s and gave_up.

    failure_streak is the attempt's index in its source minus the index of
    the latest success at or before it, both from one ordered scan that splits
    busy sources over many tasks.
    """
    distinct = keep_one(attempts.select(*ATTEMPT_KEY, "ok", *keep), ATTEMPT_KEY)
    scanned = ordered_scan(distinct, ["source"], ["seq"], index="_i", last={"_ok_i": F.col("ok")},
                           rows_per_chunk=rows_per_chunk)
    streak = (F.col("_i") - F.coalesce(F.col("_ok_i"), F.lit(0))).cast("bigint")
    streaked = scanned.select(*ATTEMPT_KEY, "ok", streak.alias("failure_streak"), *keep)
    out = audit_columns(streaked, max_restarts, base, cap_s)
    return out.select(*ATTEMPT_KEY, "ok", "failure_streak", "restart_count", "backoff_s",
                      "gave_up", *keep)


def attempt_summary(attempts: DataFrame, max_restarts: int = 5, base: int = 2,
                    cap_s: int = 60, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per source: attempts, failures, give-ups, longest streak, total backoff, span."""
    audit = retry_audit(attempts, max_restarts, base, cap_s, keep=("started_at",),
                        rows_per_chunk=rows_per_chunk)
    return (audit.groupBy("source")
            .agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                 F.count_if(~F.col("ok")).cast("bigint").alias("failures"),
                 F.count_if("gave_up").cast("bigint").alias("give_ups"),
                 F.coalesce(F.max("failure_streak"), F.lit(0)).cast("bigint")
                 .alias("longest_streak"),
                 F.coalesce(F.sum("backoff_s"), F.lit(0)).cast("bigint").alias("backoff_total_s"),
                 F.min("started_at").alias("first_started_at"),
                 F.max("started_at").alias("last_started_at"),
                 F.max_by("ok", "seq").alias("last_ok")))


def daily_failure_rate(attempts: DataFrame) -> DataFrame:
    """Per source and day: attempts, failures, failure share and lower-median run time."""
    distinct = keep_one(attempts.select(*ATTEMPT_KEY, "started_at", "ok", "duration_ms"),
                        ATTEMPT_KEY)
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)")
    return (distinct.groupBy("source", F.to_date("started_at").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                 F.count_if(~F.col("ok")).cast("bigint").alias("failures"),
                 median.cast("bigint").alias("median_duration_ms"))
            .select("source", "day", "attempts", "failures",
                    (F.col("failures") / F.col("attempts")).alias("failure_rate"),
                    "median_duration_ms"))


def attempt_duration_stats(attempts: DataFrame) -> DataFrame:
    """Per source and outcome: count, min, lower median, max, mean and total run time."""
    distinct = keep_one(attempts.select(*ATTEMPT_KEY, "ok", "duration_ms"), ATTEMPT_KEY)
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)")
    return (distinct.groupBy("source", "ok")
            .agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                 F.min("duration_ms").alias("min_ms"),
                 median.cast("bigint").alias("median_ms"),
                 F.max("duration_ms").alias("max_ms"),
                 (F.sum(F.col("duration_ms").cast("decimal(38,0)")).cast("double")
                  / F.count("duration_ms")).alias("mean_ms"),
                 F.sum("duration_ms").cast("bigint").alias("total_ms")))


def attempt_error_counts(attempts: DataFrame) -> DataFrame:
    """Failure messages grouped by their first line, with counts and traced failures."""
    failed = keep_one(attempts.filter(~F.col("ok")).select(*ATTEMPT_KEY, "error"), ATTEMPT_KEY)
    head = F.regexp_replace(F.regexp_extract("error", r"^([^\r\n]*)", 1),
                            r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")
    multi = F.coalesce(F.col("error").rlike(r"[\r\n]"), F.lit(False))
    per_source = (failed.select("source", F.when(F.col("error").isNotNull(), head)
                                .alias("error_head"), multi.alias("_multi"))
                  .groupBy("error_head", "source")
                  .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_multi").alias("_t")))
    return (per_source.groupBy("error_head")
            .agg(F.sum("_n").cast("bigint").alias("failures"),
                 F.count(F.lit(1)).cast("bigint").alias("sources"),
                 F.sum("_t").cast("bigint").alias("with_trace")))


def recovery_times(attempts: DataFrame, max_restarts: int = 5,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per failure streak: start, length, give-ups and time to the next success.

    Streaks are numbered by the running count of successes; the success
    that ends a streak is the first row of the next number.
    """
    distinct = keep_one(attempts.select(*ATTEMPT_KEY, "ok", "started_at"), ATTEMPT_KEY)
    numbered = ordered_scan(distinct, ["source"], ["seq"], sums={"_g": F.col("ok")},
                            rows_per_chunk=rows_per_chunk)
    streaks = (numbered.filter(~F.col("ok")).groupBy("source", "_g")
               .agg(F.min("seq").alias("first_seq"),
                    F.min_by("started_at", "seq").alias("failed_at"),
                    F.count(F.lit(1)).cast("bigint").alias("failures")))
    ends = (numbered.filter(F.col("ok"))
            .select("source", (F.col("_g") - 1).alias("_g"), F.col("started_at").alias("recovered_at")))
    return (streaks.join(ends, ["source", "_g"], "left")
            .select("source", "first_seq", "failed_at", "failures",
                    F.floor(F.col("failures") / max_restarts).cast("bigint").alias("give_ups"),
                    "recovered_at",
                    whole_seconds_between("failed_at", "recovered_at").alias("recovery_s")))
