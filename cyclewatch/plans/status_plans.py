"""Status plans over ``probe_responses`` (and logs for the app component)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.operators import status as ops
from cyclewatch.plans.common import resolve_as_of
from cyclewatch.plans.log_plans import APP_STATUS_SQL
from cyclewatch.session import run_dir
from cyclewatch.schemas import STATUS_RECORD
from cyclewatch.sources.tables import (committed_versions, read_table, read_version,
                                       write_split, write_version)


# Timestamps in status documents: ISO local date-time with microseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "probe_responses")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_log_lines")


def master_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A health record per stored master response."""
    return ops.master_status(_probes(spark, tables_dir))


def worker_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A health record per stored worker response."""
    return ops.worker_status(_probes(spark, tables_dir))


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest whole record per source and component."""
    return ops.latest_status(_probes(spark, tables_dir))


def probe_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and component: probes answered and healthy."""
    return ops.probe_availability(_probes(spark, tables_dir))


def probe_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Healthy/unhealthy switches per source and component."""
    return ops.probe_status_changes(_probes(spark, tables_dir))


def health_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of one status per source and component."""
    return ops.health_intervals(_probes(spark, tables_dir))


def worker_usage_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and hour: peak and mean worker use."""
    return ops.worker_usage_hourly(_probes(spark, tables_dir))


def approx_probe_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate response-time percentiles per component and day."""
    return ops.approx_probe_latency_quantiles(_probes(spark, tables_dir))


def probe_latency_by_source_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, component and hour: probes, timeouts, mean, p95 and maximum response time."""
    return ops.probe_latency_hourly(_probes(spark, tables_dir))


# Exact figures of probe_latency_by_source_hourly; p95_ms is approximate there and is
# checked against the exact distribution separately.
PROBE_LATENCY_BY_SOURCE_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT ON (source, seq) * FROM probe_responses)
SELECT source, component, date_trunc('hour', checked_at) AS hour,
       COUNT(*) AS probes, COUNT(*) FILTER (WHERE http_status IS NULL) AS timeouts,
       COUNT(elapsed_ms) AS timed, AVG(elapsed_ms) AS mean_ms, MAX(elapsed_ms) AS max_ms
FROM d GROUP BY 1, 2, 3
"""


def probe_body_quarantine(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Classify every stored response; write clean and quarantined probes apart."""
    out_dir = out_dir or run_dir(spark, "probe_body_quarantine")
    classified = ops.probe_body_quarantine(_probes(spark, tables_dir))
    write_split(classified, "quarantined", out_dir)
    return (spark.read.parquet(out_dir)
            .select("source", "component", "seq", "checked_at", "http_status", "kind",
                    "quarantined"))


def status_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Master, worker and app rows per source at ``as_of`` (default: last input)."""
    as_of = resolve_as_of(spark, tables_dir, as_of)
    return ops.status_snapshot(_probes(spark, tables_dir), _lines(spark, tables_dir), as_of)


def status_payload(spark: SparkSession, tables_dir: str, as_of=None,
                   out_dir: str | None = None) -> DataFrame:
    """Per-source status documents, also written as JSON lines to ``out_dir``."""
    as_of = resolve_as_of(spark, tables_dir, as_of)
    out_dir = out_dir or run_dir(spark, "status_payload")
    payload = ops.status_payload(_probes(spark, tables_dir), _lines(spark, tables_dir), as_of)
    (payload.write.mode("overwrite").option("timestampNTZFormat", JSON_TIME_FORMAT)
     .json(out_dir))
    # The documents as written, read back: the plan is not run a second time.
    return (spark.read.schema(payload.schema).option("timestampNTZFormat", JSON_TIME_FORMAT)
            .json(out_dir))


def dashboard_cards(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Display fields per source and component."""
    return ops.dashboard_cards(status_snapshot(spark, tables_dir, as_of))


def fleet_health_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sources per component and status at ``as_of``."""
    return ops.fleet_health_counts(status_snapshot(spark, tables_dir, as_of))


def monitor_refresh(spark: SparkSession, tables_dir: str, as_of=None,
                    out_dir: str | None = None) -> DataFrame:
    """The monitor's cycle as one batch: snapshot table and status documents.

    Reads probes and logs with their declared schemas, builds the snapshot at
    ``as_of`` (default: the last input time), replaces the snapshot table and
    the per-source JSON documents under ``out_dir``, and returns the written
    snapshot.
    """
    as_of = resolve_as_of(spark, tables_dir, as_of)
    out_dir = out_dir or run_dir(spark, "monitor_refresh")
    probes, lines = _probes(spark, tables_dir), _lines(spark, tables_dir)
    (ops.status_snapshot(probes, lines, as_of).write.mode("overwrite")
     .parquet(f"{out_dir}/snapshot"))
    (ops.status_payload(probes, lines, as_of).write.mode("overwrite")
     .option("timestampNTZFormat", JSON_TIME_FORMAT).json(f"{out_dir}/status"))
    return (spark.read.parquet(f"{out_dir}/snapshot")
            .select("source", "component", "status", "last_check", "restart_count"))


def merge_latest_status(spark: SparkSession, table_dir: str, incoming: DataFrame,
                        version: int | None = None) -> str:
    """Upsert one load of probe responses into the versioned current-status table.

    Each load writes a new full version of the table, keyed by (source,
    component), keeping the record with the greater seq; a version becomes
    visible only once its write has finished, so a failed load leaves the
    previous table. Passing the same ``version`` again replaces that version
    from the one before it, so a retried load gives the same table.
    Returns the written version's folder.
    """
    versions = committed_versions(spark, table_dir)
    version = (versions[-1] + 1 if versions else 1) if version is None else version
    current = read_version(spark, table_dir, STATUS_RECORD, before=version)
    merged = ops.merge_records(current, ops.status_records(incoming))
    return write_version(merged, table_dir, version)


def read_current_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a current-status table."""
    return read_version(spark, table_dir, STATUS_RECORD)


# Reference SQL over views named after the input tables, using DuckDB's JSON
# functions. A body counts only when it is one valid JSON object.

def _records_sql(component: str, columns: str) -> str:
    return f"""
WITH p AS (
  SELECT DISTINCT source, seq, checked_at, http_status, body
  FROM probe_responses WHERE component = '{component}'),
j AS (
  SELECT *, COALESCE(http_status = 200 AND CASE WHEN json_valid(body)
                     THEN json_type(body) = 'OBJECT' END, false) AS obj
  FROM p),
o AS (SELECT source, seq, body FROM j WHERE obj),
f AS (SELECT source, seq, {columns} FROM o)
SELECT * FROM j LEFT JOIN f USING (source, seq)
"""


def _length(key: str) -> str:
    t = f"json_type(body, '$.{key}')"
    return f"""CASE WHEN {t} IS NULL THEN 0
            WHEN {t} = 'ARRAY' THEN json_array_length(body, '$.{key}')
            WHEN {t} = 'OBJECT' THEN len(json_keys(body, '$.{key}'))
            WHEN {t} = 'VARCHAR' THEN length(json_extract_string(body, '$.{key}')) END"""


def _whole(key: str) -> str:
    t = f"json_type(body, '$.{key}')"
    text = f"json_extract_string(body, '$.{key}')"
    return f"""CASE WHEN {t} IS NULL THEN 0
            WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT)
            WHEN {t} = 'VARCHAR' AND regexp_matches({text}, '^-?[0-9]+$')
              THEN TRY_CAST({text} AS BIGINT) END"""


MASTER_STATUS_SQL = f"""
WITH r AS ({_records_sql("master", f"{_length('workers')} AS w, {_length('activeapps')} AS a, "
                                   f"{_length('completedapps')} AS c")}),
h AS (SELECT *, obj AND w IS NOT NULL AND a IS NOT NULL AND c IS NOT NULL AS healthy FROM r)
SELECT source, seq, CASE WHEN healthy THEN 'healthy' ELSE 'unhealthy' END AS status,
       checked_at AS last_check,
       CAST(CASE WHEN healthy THEN w END AS BIGINT) AS workers,
       CAST(CASE WHEN healthy THEN a END AS BIGINT) AS running_apps,
       CAST(CASE WHEN healthy THEN c END AS BIGINT) AS completed_apps
FROM h
"""

WORKER_STATUS_SQL = f"""
WITH r AS ({_records_sql("worker", f"{_whole('cores')} AS cores, {_whole('memory')} AS memory, "
                                   f"{_whole('coresused')} AS cores_used, "
                                   f"{_whole('memoryused')} AS memory_used")})
SELECT source, seq, CASE WHEN obj THEN 'healthy' ELSE 'unhealthy' END AS status,
       checked_at AS last_check,
       CASE WHEN obj THEN cores END AS cores, CASE WHEN obj THEN memory END AS memory,
       CASE WHEN obj THEN cores_used END AS cores_used,
       CASE WHEN obj THEN memory_used END AS memory_used
FROM r
"""

_RECORDS_SQL = f"""
  SELECT source, 'master' AS component, seq, status, last_check, workers, running_apps,
         completed_apps, NULL::BIGINT AS cores, NULL::BIGINT AS memory,
         NULL::BIGINT AS cores_used, NULL::BIGINT AS memory_used
  FROM ({MASTER_STATUS_SQL})
  UNION ALL
  SELECT source, 'worker', seq, status, last_check, NULL, NULL, NULL, cores, memory,
         cores_used, memory_used
  FROM ({WORKER_STATUS_SQL})
"""

LATEST_STATUS_SQL = f"""
WITH r AS ({_RECORDS_SQL})
SELECT source, component, seq, status, last_check, workers, running_apps, completed_apps,
       cores, memory, cores_used, memory_used
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source, component ORDER BY seq DESC) AS k
      FROM r)
WHERE k = 1
"""

PROBE_STATUS_CHANGES_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
p AS (
  SELECT source, component, seq, status, last_check,
         LAG(seq) OVER (PARTITION BY source, component ORDER BY seq) AS previous_seq,
         LAG(status) OVER (PARTITION BY source, component ORDER BY seq) AS from_status
  FROM r)
SELECT source, component, seq, previous_seq, from_status, status AS to_status,
       last_check AS changed_at
FROM p WHERE from_status IS NOT NULL AND from_status <> status
"""

HEALTH_INTERVALS_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
c AS (
  SELECT *, CASE WHEN LAG(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS change
  FROM r WINDOW w AS (PARTITION BY source, component ORDER BY seq)),
g AS (
  SELECT *, SUM(change) OVER (PARTITION BY source, component ORDER BY seq
                              ROWS UNBOUNDED PRECEDING) AS run
  FROM c),
i AS (
  SELECT source, component, run, MIN(seq) AS start_seq, arg_min(status, seq) AS status,
         arg_min(last_check, seq) AS started_at, arg_max(last_check, seq) AS last_seen,
         COUNT(*) AS probes
  FROM g GROUP BY source, component, run)
SELECT a.source, a.component, a.start_seq, a.status, a.started_at, a.last_seen,
       b.started_at AS ended_at,
       CAST(floor((epoch_us(b.started_at) - epoch_us(a.started_at)) / 1e6) AS BIGINT)
         AS duration_s,
       a.probes
FROM i a LEFT JOIN i b
  ON a.source = b.source AND a.component = b.component AND b.run = a.run + 1
"""

WORKER_USAGE_HOURLY_SQL = f"""
WITH r AS ({WORKER_STATUS_SQL})
SELECT source, CAST(date_trunc('hour', last_check) AS TIMESTAMP) AS hour,
       COUNT(*) AS probes, MAX(cores_used) AS max_cores_used,
       MAX(memory_used) AS max_memory_used,
       AVG(CASE WHEN cores > 0 AND cores_used IS NOT NULL THEN cores_used / cores END)
         AS avg_core_share
FROM r WHERE status = 'healthy' GROUP BY source, hour
"""

PROBE_AVAILABILITY_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
codes AS (SELECT DISTINCT source, seq, http_status FROM probe_responses)
SELECT r.source, component, COUNT(*) AS probes,
       COUNT(*) FILTER (WHERE http_status IS NULL) AS no_response,
       COUNT(*) FILTER (WHERE status = 'healthy') AS healthy,
       COUNT(*) FILTER (WHERE status = 'healthy') / COUNT(*) AS healthy_share,
       MIN(last_check) AS first_check, MAX(last_check) AS last_check
FROM r JOIN codes ON r.source = codes.source AND r.seq = codes.seq
GROUP BY r.source, component
"""

# The snapshot is taken at the last input time, the default of the plans.
STATUS_SNAPSHOT_SQL = f"""
WITH as_of AS (
  SELECT MAX(t) AS t FROM (SELECT MAX(checked_at) AS t FROM probe_responses
                           UNION ALL SELECT MAX(shipped_at) FROM app_log_lines)),
src AS (SELECT source FROM probe_responses UNION SELECT source FROM app_log_lines),
slots AS (
  SELECT src.source, c.component
  FROM src, (VALUES ('master'), ('worker'), ('app')) c(component)),
latest AS ({LATEST_STATUS_SQL}),
apps AS ({APP_STATUS_SQL}),
j AS (
  SELECT s.source, s.component, l.*, a.status AS app_status, a.restart_count AS app_restarts,
         a.log_lines AS app_lines,
         CASE WHEN s.component = 'app' THEN COALESCE(a.status, 'unknown')
              ELSE COALESCE(l.status, 'unknown') END AS final_status
  FROM slots s
  LEFT JOIN latest l ON l.source = s.source AND l.component = s.component
  LEFT JOIN apps a ON a.source = s.source AND s.component = 'app')
SELECT j.source, j.component, final_status AS status, upper(final_status) AS status_label,
       CASE WHEN j.component = 'app'
            THEN CASE WHEN app_status IS NOT NULL THEN (SELECT t FROM as_of) END
            ELSE last_check END AS last_check,
       workers, running_apps, completed_apps, cores, memory, cores_used, memory_used,
       CASE WHEN j.component = 'app' THEN COALESCE(app_restarts, 0) END AS restart_count,
       CASE WHEN j.component = 'app' THEN app_lines END AS log_lines
FROM j
"""

FLEET_HEALTH_COUNTS_SQL = f"""
SELECT component, status, COUNT(DISTINCT source) AS sources
FROM ({STATUS_SNAPSHOT_SQL}) GROUP BY component, status
"""

DASHBOARD_CARDS_SQL = f"""
SELECT source, component, status_label, last_check,
       CASE WHEN component = 'worker' AND cores IS NOT NULL AND cores_used IS NOT NULL
            THEN cores_used || '/' || cores END AS cores_label,
       CASE WHEN component = 'worker' AND memory IS NOT NULL AND memory_used IS NOT NULL
            THEN memory_used || 'MB/' || memory || 'MB' END AS memory_label,
       CASE WHEN component = 'master' THEN workers END AS workers,
       CASE WHEN component = 'master' THEN running_apps END AS running_apps,
       CASE WHEN component = 'app' THEN restart_count END AS restart_count
FROM ({STATUS_SNAPSHOT_SQL})
"""
