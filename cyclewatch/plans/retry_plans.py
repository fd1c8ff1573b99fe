"""Retry accounting plans over ``job_attempts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.operators import failure_model as fm
from cyclewatch.operators import retries as ops
from cyclewatch.plans.log_plans import EDGE_SPACE_CLASS
from cyclewatch.session import materialize
from cyclewatch.sources.tables import read_table


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_attempts")


def retry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure streak, retry counter, backoff and give-up per attempt."""
    return ops.retry_audit(_attempts(spark, tables_dir))


def attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: attempts, failures, give-ups, longest streak and backoff."""
    return ops.attempt_summary(_attempts(spark, tables_dir))


def daily_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and day: failure share and median run time."""
    return ops.daily_failure_rate(_attempts(spark, tables_dir))


def attempt_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and outcome: run time statistics."""
    return ops.attempt_duration_stats(_attempts(spark, tables_dir))


def attempt_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure messages by first line."""
    return ops.attempt_error_counts(_attempts(spark, tables_dir))


def recovery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failure streak: length, give-ups and time to recovery."""
    return ops.recovery_times(_attempts(spark, tables_dir))


# Reference SQL over views named after the input tables, with the default
# parameters (give up after 5 failures, waits 2 ** n seconds capped at 60).

RETRY_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT source, seq, ok FROM job_attempts),
g AS (
  SELECT *, SUM(CASE WHEN ok THEN 1 ELSE 0 END)
              OVER (PARTITION BY source ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp
  FROM a),
s AS (
  SELECT source, seq, ok,
         CASE WHEN ok THEN 0 ELSE SUM(CASE WHEN ok THEN 0 ELSE 1 END)
           OVER (PARTITION BY source, grp ORDER BY seq ROWS UNBOUNDED PRECEDING) END AS streak
  FROM g),
r AS (
  SELECT *, CASE WHEN ok THEN 0 ELSE (streak - 1) % 5 + 1 END AS rc FROM s)
SELECT source, seq, ok, CAST(streak AS BIGINT) AS failure_streak,
       CAST(rc AS INTEGER) AS restart_count,
       CAST(CASE WHEN ok OR rc = 5 THEN NULL ELSE LEAST(POWER(2, rc), 60) END AS BIGINT)
         AS backoff_s,
       (NOT ok AND rc = 5) AS gave_up
FROM r
"""

ATTEMPT_SUMMARY_SQL = """
WITH audit AS (""" + RETRY_AUDIT_SQL + """),
a AS (SELECT DISTINCT source, seq, started_at FROM job_attempts)
SELECT audit.source, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE NOT ok) AS failures,
       COUNT(*) FILTER (WHERE gave_up) AS give_ups,
       COALESCE(MAX(failure_streak), 0) AS longest_streak,
       CAST(COALESCE(SUM(backoff_s), 0) AS BIGINT) AS backoff_total_s,
       MIN(started_at) AS first_started_at, MAX(started_at) AS last_started_at,
       arg_max(ok, audit.seq) AS last_ok
FROM audit JOIN a ON audit.source = a.source AND audit.seq = a.seq
GROUP BY audit.source
"""

DAILY_FAILURE_RATE_SQL = """
WITH a AS (SELECT DISTINCT source, seq, started_at, ok, duration_ms FROM job_attempts),
d AS (
  SELECT source, CAST(started_at AS DATE) AS day, ok, duration_ms,
         ROW_NUMBER() OVER (PARTITION BY source, CAST(started_at AS DATE)
                            ORDER BY duration_ms) AS pos,
         COUNT(*) OVER (PARTITION BY source, CAST(started_at AS DATE)) AS n
  FROM a)
SELECT source, day, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE NOT ok) AS failures,
       COUNT(*) FILTER (WHERE NOT ok) / COUNT(*) AS failure_rate,
       MAX(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN duration_ms END)
         AS median_duration_ms
FROM d GROUP BY source, day
"""

ATTEMPT_DURATION_STATS_SQL = """
WITH a AS (SELECT DISTINCT source, seq, ok, duration_ms FROM job_attempts),
d AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, ok ORDER BY duration_ms) AS pos,
         COUNT(*) OVER (PARTITION BY source, ok) AS n
  FROM a)
SELECT source, ok, COUNT(*) AS attempts, MIN(duration_ms) AS min_ms,
       MAX(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN duration_ms END) AS median_ms,
       MAX(duration_ms) AS max_ms, AVG(duration_ms) AS mean_ms,
       CAST(SUM(duration_ms) AS BIGINT) AS total_ms
FROM d GROUP BY source, ok
"""


def attempt_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the first three quarters of the timeline; held-out figures on the rest."""
    features = fm.attempt_features(_attempts(spark, tables_dir),
                                   read_table(spark, tables_dir, "app_log_lines"),
                                   read_table(spark, tables_dir, "probe_responses")).persist()
    train, test = fm.time_split(features)
    model = fm.fit_failure_model(train)
    report = fm.evaluate(model, train, "train").unionByName(fm.evaluate(model, test, "test"))
    rows = report.collect()
    features.unpersist()
    return spark.createDataFrame(rows, report.schema)

def attempt_failure_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempt: the predicted chance that it fails, from what was known at its start.

    The model trains on the first three quarters of the timeline; ``split`` says
    whether an attempt was in that part or in the held-out rest, where a high
    ``p_fail`` is a warning before a job's next run.
    """
    features = materialize(fm.attempt_features(
        _attempts(spark, tables_dir), read_table(spark, tables_dir, "app_log_lines"),
        read_table(spark, tables_dir, "probe_responses")))
    cut = fm.split_time(features)
    model = fm.fit_failure_model(features.filter(F.col("started_at") < F.lit(cut)))
    split = F.when(F.col("started_at") < F.lit(cut), "train").otherwise("test")
    return fm.score(model, features).select(
        "source", "seq", "started_at", split.alias("split"),
        F.col("label").alias("failed"), "p_fail", "prediction")


RECOVERY_TIMES_SQL = """
WITH a AS (SELECT DISTINCT source, seq, started_at, ok FROM job_attempts),
g AS (
  SELECT *, SUM(CASE WHEN ok THEN 1 ELSE 0 END)
              OVER (PARTITION BY source ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp
  FROM a),
streaks AS (
  SELECT source, grp, MIN(seq) AS first_seq, arg_min(started_at, seq) AS failed_at,
         COUNT(*) AS failures
  FROM g WHERE NOT ok GROUP BY source, grp),
ends AS (SELECT source, grp - 1 AS grp, started_at AS recovered_at FROM g WHERE ok)
SELECT s.source, first_seq, failed_at, failures, failures // 5 AS give_ups, recovered_at,
       CAST(floor((epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6) AS BIGINT)
         AS recovery_s
FROM streaks s LEFT JOIN ends e ON s.source = e.source AND s.grp = e.grp
"""

ATTEMPT_ERROR_COUNTS_SQL = f"""
WITH f AS (
  SELECT DISTINCT source, seq, error FROM job_attempts WHERE NOT ok),
h AS (
  SELECT source,
         CASE WHEN error IS NOT NULL THEN regexp_replace(
           regexp_extract(error, '^[^\\r\\n]*', 0),
           '^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$', '', 'g') END AS error_head,
         COALESCE(regexp_matches(error, '[\\r\\n]'), false) AS multi
  FROM f)
SELECT error_head, COUNT(*) AS failures, COUNT(DISTINCT source) AS sources,
       COUNT(*) FILTER (WHERE multi) AS with_trace
FROM h GROUP BY error_head
"""
