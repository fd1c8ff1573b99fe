"""Log analytics plans over ``app_log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.functions.text import (ERROR_KEYWORDS, RESTART_KEYWORDS, RESTART_WORD,
                                       SUCCESS_KEYWORDS)
from cyclewatch.operators import logs as ops
from cyclewatch.operators import runs
from cyclewatch.session import run_dir
from cyclewatch.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_log_lines")


def job_runs_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job's run history, from its log alone."""
    return runs.job_runs_from_log(_lines(spark, tables_dir))


def dedupe_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each shipped line, by (source, seq)."""
    return ops.dedupe_log_lines(_lines(spark, tables_dir))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time, level and message of every distinct line."""
    return ops.parse_log_lines(_lines(spark, tables_dir))


def flag_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error, success and restart keyword flags of every distinct line."""
    return ops.flag_log_lines(_lines(spark, tables_dir))


def tail_log(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The last ``n`` stripped lines of every source."""
    return ops.tail_log(_lines(spark, tables_dir), n)


def app_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: health from the last ten lines, restart markers in the last fifty."""
    return ops.app_status(_lines(spark, tables_dir))


def restart_counts(spark: SparkSession, tables_dir: str, tail: int = 50) -> DataFrame:
    """Per source: restart-marker lines among the last ``tail`` lines."""
    return ops.restart_counts(_lines(spark, tables_dir), tail)


def restart_counts_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: restart markers and restart words over the whole log."""
    return ops.restart_counts_full_history(_lines(spark, tables_dir))


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and level: lines and their seq range."""
    return ops.log_level_counts(_lines(spark, tables_dir))


def log_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and logged hour: lines and keyword lines."""
    return ops.log_volume_hourly(_lines(spark, tables_dir))


def top_error_messages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error-level messages across the fleet."""
    return ops.top_error_messages(_lines(spark, tables_dir), k)


def unparsed_log_lines(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Lines outside the log format, written to a quarantine table with their kind."""
    out_dir = out_dir or run_dir(spark, "unparsed_log_lines")
    bad = ops.unparsed_log_lines(_lines(spark, tables_dir))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def assemble_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per logged event, continuation lines attached to their head."""
    return ops.assemble_log_records(_lines(spark, tables_dir))


def app_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app status after every line of every source."""
    return ops.app_status_timeline(_lines(spark, tables_dir))


def status_change_events_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after which a source's log-derived status changed."""
    return ops.status_change_events_from_log(_lines(spark, tables_dir))


def log_gaps(spark: SparkSession, tables_dir: str, min_gap_s: int = 1800) -> DataFrame:
    """Silences longer than ``min_gap_s`` between consecutive timed lines."""
    return ops.log_gaps(_lines(spark, tables_dir), min_gap_s)


def log_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: delivery lag and out-of-order storage of well-formed lines."""
    return ops.log_delivery_lag(_lines(spark, tables_dir))


def approx_error_sources_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: error lines and an estimate of the sources logging them."""
    return ops.approx_error_sources_hourly(_lines(spark, tables_dir))


def log_anomaly_scores(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per source-hour: z-scores of volume and error share against the source's hours."""
    return ops.log_anomaly_scores(_lines(spark, tables_dir), threshold)


# Reference SQL over views named after the input tables. A line is well formed
# when it starts with a valid "yyyy-MM-dd HH:mm:ss,SSS - LEVEL - " prefix.

def _any_of(words) -> str:
    return "(" + " OR ".join(f"contains(line, '{w}')" for w in words) + ")"


_IS_ERROR = _any_of(ERROR_KEYWORDS)
_IS_SUCCESS = _any_of(SUCCESS_KEYWORDS)
_IS_RESTART = _any_of(RESTART_KEYWORDS)
_IS_WORD = _any_of([RESTART_WORD])
_PREFIX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - ([^ ]+) - "
_LOGGED_AT = f"""CASE WHEN regexp_matches(line, '{_PREFIX}', 's')
  THEN try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END"""
_DISTINCT_LINES = "(SELECT DISTINCT source, seq, line, shipped_at FROM app_log_lines)"

FLAG_LOG_LINES_SQL = f"""
SELECT source, seq, {_IS_ERROR} AS is_error, {_IS_SUCCESS} AS is_success,
       {_IS_RESTART} AS is_restart
FROM {_DISTINCT_LINES}
"""

APP_STATUS_SQL = f"""
WITH ranked AS (
  SELECT source, line, ROW_NUMBER() OVER (PARTITION BY source ORDER BY seq DESC) AS pos
  FROM {_DISTINCT_LINES})
SELECT source,
       CASE WHEN bool_or(pos <= 10 AND {_IS_ERROR}) THEN 'error'
            WHEN bool_or(pos <= 10 AND {_IS_SUCCESS}) THEN 'healthy'
            ELSE 'running' END AS status,
       COUNT(*) FILTER (WHERE {_IS_RESTART}) AS restart_count,
       COUNT(*) AS log_lines
FROM ranked WHERE pos <= 50 GROUP BY source
"""

RESTART_COUNTS_SQL = f"""
WITH ranked AS (
  SELECT source, line, ROW_NUMBER() OVER (PARTITION BY source ORDER BY seq DESC) AS pos
  FROM {_DISTINCT_LINES})
SELECT source, COUNT(*) FILTER (WHERE {_IS_RESTART}) AS restart_count
FROM ranked WHERE pos <= 50 GROUP BY source
"""

RESTART_COUNTS_FULL_HISTORY_SQL = f"""
SELECT source, COUNT(*) AS total_lines, COUNT(*) FILTER (WHERE {_IS_RESTART}) AS marker_lines,
       COUNT(*) FILTER (WHERE {_IS_WORD}) AS word_lines
FROM {_DISTINCT_LINES} GROUP BY source
"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH parsed AS (
  SELECT source, seq,
         CASE WHEN ({_LOGGED_AT}) IS NOT NULL
              THEN regexp_extract(line, '{_PREFIX}', 1, 's') END AS level
  FROM {_DISTINCT_LINES})
SELECT source, level, COUNT(*) AS lines, MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM parsed GROUP BY source, level
"""

LOG_VOLUME_HOURLY_SQL = f"""
WITH timed AS (
  SELECT source, line, date_trunc('hour', {_LOGGED_AT}) AS hour FROM {_DISTINCT_LINES})
SELECT source, CAST(hour AS TIMESTAMP) AS hour, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE {_IS_ERROR}) AS error_lines,
       COUNT(*) FILTER (WHERE {_IS_SUCCESS}) AS success_lines,
       COUNT(*) FILTER (WHERE {_IS_RESTART}) AS restart_lines
FROM timed WHERE hour IS NOT NULL GROUP BY source, hour
"""

LOG_GAPS_SQL = f"""
WITH timed AS (
  SELECT source, seq, {_LOGGED_AT} AS logged_at FROM {_DISTINCT_LINES}),
paired AS (
  SELECT source, seq, logged_at,
         LAG(logged_at) OVER (PARTITION BY source ORDER BY seq) AS prev_at
  FROM timed WHERE logged_at IS NOT NULL)
SELECT source, seq AS after_seq, CAST(prev_at AS TIMESTAMP) AS gap_start,
       CAST(logged_at AS TIMESTAMP) AS gap_end,
       CAST(floor((epoch_us(logged_at) - epoch_us(prev_at)) / 1e6) AS BIGINT) AS gap_s
FROM paired WHERE epoch_us(logged_at) - epoch_us(prev_at) > 1800000000
"""

LOG_DELIVERY_LAG_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, {_LOGGED_AT} AS logged_at FROM {_DISTINCT_LINES})
  WHERE logged_at IS NOT NULL),
ordered AS (
  SELECT *, MAX(seq) OVER (PARTITION BY source ORDER BY shipped_at, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM d)
SELECT source, COUNT(*) AS lines,
       MAX(CAST(floor((epoch_us(shipped_at) - epoch_us(logged_at)) / 1000.0) AS BIGINT))
         AS max_lag_ms,
       COUNT(*) FILTER (WHERE floor((epoch_us(shipped_at) - epoch_us(logged_at)) / 1000.0)
                              > 600000) AS late_lines,
       COUNT(*) FILTER (WHERE seen_max > seq) AS out_of_order
FROM ordered GROUP BY source
"""

# Characters stripped at both ends of a line: Unicode White_Space and the
# information separators U+001C..U+001F, as Python's str.strip() does.
EDGE_SPACE_CLASS = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

DEDUPE_LOG_LINES_SQL = f"""
SELECT source, seq, line, shipped_at FROM {_DISTINCT_LINES}
"""

PARSE_LOG_LINES_SQL = f"""
WITH p AS (SELECT source, seq, line, {_LOGGED_AT} AS logged_at FROM {_DISTINCT_LINES})
SELECT source, seq, CAST(logged_at AS TIMESTAMP) AS logged_at,
       CASE WHEN logged_at IS NOT NULL THEN regexp_extract(line, '{_PREFIX}', 1, 's') END
         AS level,
       CASE WHEN logged_at IS NOT NULL
            THEN substr(line, length(regexp_extract(line, '{_PREFIX}', 0, 's')) + 1)
            ELSE line END AS message
FROM p
"""

TAIL_LOG_SQL = f"""
WITH ranked AS (
  SELECT source, seq, line, ROW_NUMBER() OVER (PARTITION BY source ORDER BY seq DESC) AS pos
  FROM {_DISTINCT_LINES})
SELECT source, CAST(pos AS INTEGER) AS pos, seq,
       regexp_replace(line, '^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$', '', 'g') AS line
FROM ranked WHERE pos <= 50
"""

_TRIM_EDGES = f"'^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$', '', 'g'"

TOP_ERROR_MESSAGES_SQL = f"""
WITH p AS ({PARSE_LOG_LINES_SQL}),
m AS (
  SELECT regexp_replace(message, {_TRIM_EDGES}) AS message, COUNT(*) AS lines,
         COUNT(DISTINCT source) AS sources
  FROM p WHERE level IN ('ERROR', 'CRITICAL') GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, message) AS INTEGER) AS rank,
       message, lines, sources
FROM m ORDER BY lines DESC, message LIMIT 20
"""

UNPARSED_LOG_LINES_SQL = f"""
SELECT source, seq,
       CASE WHEN regexp_replace(message, {_TRIM_EDGES}) = '' THEN 'blank'
            WHEN starts_with(message, ' ') OR starts_with(message, chr(9))
                 OR starts_with(message, 'Traceback') THEN 'continuation'
            ELSE 'other' END AS kind,
       message AS line
FROM ({PARSE_LOG_LINES_SQL}) WHERE logged_at IS NULL
"""

ASSEMBLE_LOG_RECORDS_SQL = f"""
WITH p AS ({PARSE_LOG_LINES_SQL}),
d AS (
  SELECT l.source, l.seq, l.line, p.logged_at IS NOT NULL AS head,
         regexp_replace(l.line, {_TRIM_EDGES}) = '' AS blank
  FROM {_DISTINCT_LINES} l JOIN p ON p.source = l.source AND p.seq = l.seq),
o AS (
  SELECT *, MAX(CASE WHEN head THEN seq END)
              OVER (PARTITION BY source ORDER BY seq ROWS UNBOUNDED PRECEDING) AS rec
  FROM d),
r AS (
  SELECT source, rec, CAST(COUNT(*) FILTER (WHERE NOT head) AS INTEGER) AS extra_lines,
         string_agg(line, chr(10) ORDER BY seq) AS text
  FROM o WHERE rec IS NOT NULL AND (head OR NOT blank) GROUP BY source, rec)
SELECT r.source, r.rec AS seq, p.logged_at, p.level, p.message, r.extra_lines, r.text
FROM r JOIN p ON p.source = r.source AND p.seq = r.rec
"""

JOB_RUNS_FROM_LOG_SQL = f"""
WITH m AS (
  SELECT source, seq, logged_at, regexp_replace(message, {_TRIM_EDGES}) AS message
  FROM ({PARSE_LOG_LINES_SQL}) WHERE level IS NOT NULL),
s AS (
  SELECT *, MAX(CASE WHEN regexp_full_match(message, '🔄 attempt #[0-9]{{1,9}} starting') THEN seq END)
              OVER (PARTITION BY source ORDER BY seq) AS start_seq,
         message = '✓ processing COMPLETED' OR starts_with(message, '💥 job error:') AS is_end
  FROM m),
r AS (
  SELECT source, start_seq, arg_min(logged_at, seq) AS started_at, arg_min(message, seq) AS start,
         arg_min(message, seq) FILTER (WHERE is_end) AS ending, arg_min(logged_at, seq) FILTER (WHERE is_end) AS ended_at,
         arg_min(message, seq) FILTER (WHERE regexp_full_match(message, '✓ [0-9]{{1,9}} orders generated')) AS orders,
         arg_min(message, seq) FILTER (WHERE regexp_full_match(message, '- categories: [0-9]{{1,9}} rows')) AS categories,
         arg_min(message, seq) FILTER (WHERE regexp_full_match(message, '- customers: [0-9]{{1,9}} rows')) AS customers
  FROM s WHERE start_seq IS NOT NULL GROUP BY source, start_seq)
SELECT source, start_seq, started_at, CAST(regexp_extract(start, '[0-9]+') AS INTEGER) AS attempt_no,
       CASE WHEN ending IS NULL THEN 'unfinished' WHEN starts_with(ending, '✓') THEN 'completed' ELSE 'failed' END AS outcome,
       ended_at, CAST(regexp_extract(orders, '[0-9]+') AS BIGINT) AS orders,
       CAST(regexp_extract(categories, '[0-9]+') AS BIGINT) AS category_rows,
       CAST(regexp_extract(customers, '[0-9]+') AS BIGINT) AS customer_rows,
       CASE WHEN starts_with(ending, '💥') THEN regexp_replace(substr(ending, 13), {_TRIM_EDGES}) END AS error
FROM r
"""
