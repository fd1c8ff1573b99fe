"""Fleet plans joining the registry with all activity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewatch.operators import fleet as ops
from cyclewatch.operators import incidents, outages
from cyclewatch.plans.log_plans import (APP_STATUS_SQL, EDGE_SPACE_CLASS,
                                       RESTART_COUNTS_FULL_HISTORY_SQL)
from cyclewatch.plans.log_plans import FLAG_LOG_LINES_SQL, PARSE_LOG_LINES_SQL
from cyclewatch.plans.retry_plans import ATTEMPT_SUMMARY_SQL, RECOVERY_TIMES_SQL, RETRY_AUDIT_SQL
from cyclewatch.plans.status_plans import (HEALTH_INTERVALS_SQL, LATEST_STATUS_SQL, MASTER_STATUS_SQL,
                                          STATUS_SNAPSHOT_SQL, WORKER_STATUS_SQL,
                                          status_snapshot)
from cyclewatch.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _activity(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [_t(spark, tables_dir, n)
            for n in ("app_log_lines", "probe_responses", "job_attempts", "shop_orders")]


def unregistered_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources with activity but no registry entry."""
    return ops.unregistered_sources(_t(spark, tables_dir, "fleet_sources"),
                                    *_activity(spark, tables_dir))


def silent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sources without any activity."""
    return ops.silent_sources(_t(spark, tables_dir, "fleet_sources"),
                              *_activity(spark, tables_dir))


def source_overview(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per registered source with statuses, attempts and cycles."""
    return ops.source_overview(_t(spark, tables_dir, "fleet_sources"),
                               status_snapshot(spark, tables_dir, as_of),
                               _t(spark, tables_dir, "job_attempts"),
                               _t(spark, tables_dir, "shop_orders"))


def environment_health_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Registered sources per environment, component and status."""
    return ops.environment_health_summary(_t(spark, tables_dir, "fleet_sources"),
                                          status_snapshot(spark, tables_dir, as_of))


def restart_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log restart counts against the restarts implied by the attempts."""
    return ops.restart_count_check(_t(spark, tables_dir, "app_log_lines"),
                                   _t(spark, tables_dir, "job_attempts"))


def daily_source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and day: attempts, probes, error lines and cycles in one row."""
    return ops.daily_source_report(*_activity(spark, tables_dir))


def status_at_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attempt with the master and worker health seen last before it."""
    return ops.status_at_attempt(_t(spark, tables_dir, "job_attempts"),
                                 _t(spark, tables_dir, "probe_responses"))


# Reference SQL over views named after the input tables.

def cluster_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of every master and worker page, pooled from all jobs that use it."""
    return outages.cluster_outages(*(read_table(spark, tables_dir, name)
                                     for name in ("fleet_sources", "probe_responses", "job_attempts")))


def job_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job's overlapping troubles, merged into incidents."""
    return incidents.job_incidents(_t(spark, tables_dir, "probe_responses"), _t(spark, tables_dir, "job_attempts"))


def daily_cluster_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long every job's master and worker were both healthy, per day."""
    return incidents.daily_cluster_uptime(_t(spark, tables_dir, "probe_responses"))


UNREGISTERED_SOURCES_SQL = """
WITH seen AS (
  SELECT source, 'logs' AS t FROM app_log_lines
  UNION ALL SELECT source, 'probes' FROM probe_responses
  UNION ALL SELECT source, 'attempts' FROM job_attempts
  UNION ALL SELECT source, 'orders' FROM shop_orders)
SELECT source, bool_or(t = 'logs') AS in_logs, bool_or(t = 'probes') AS in_probes,
       bool_or(t = 'attempts') AS in_attempts, bool_or(t = 'orders') AS in_orders,
       COUNT(*) AS rows
FROM seen WHERE source NOT IN (SELECT source FROM fleet_sources)
GROUP BY source
"""

SILENT_SOURCES_SQL = """
SELECT source, environment, team, registered_at FROM fleet_sources f
WHERE NOT EXISTS (SELECT 1 FROM app_log_lines x WHERE x.source = f.source)
  AND NOT EXISTS (SELECT 1 FROM probe_responses x WHERE x.source = f.source)
  AND NOT EXISTS (SELECT 1 FROM job_attempts x WHERE x.source = f.source)
  AND NOT EXISTS (SELECT 1 FROM shop_orders x WHERE x.source = f.source)
"""

STATUS_AT_ATTEMPT_SQL = f"""
WITH a AS (SELECT DISTINCT source, seq, started_at, ok FROM job_attempts),
m AS (SELECT source, seq, status, last_check FROM ({MASTER_STATUS_SQL})),
w AS (SELECT source, seq, status, last_check FROM ({WORKER_STATUS_SQL})),
am AS (
  SELECT a.source, a.seq, m.status, m.last_check,
         ROW_NUMBER() OVER (PARTITION BY a.source, a.seq
                            ORDER BY m.last_check DESC, m.seq DESC) AS k
  FROM a JOIN m ON m.source = a.source AND m.last_check <= a.started_at),
aw AS (
  SELECT a.source, a.seq, w.status, w.last_check,
         ROW_NUMBER() OVER (PARTITION BY a.source, a.seq
                            ORDER BY w.last_check DESC, w.seq DESC) AS k
  FROM a JOIN w ON w.source = a.source AND w.last_check <= a.started_at)
SELECT a.source, a.seq, a.started_at, a.ok, am.status AS master_status,
       am.last_check AS master_checked_at, aw.status AS worker_status,
       aw.last_check AS worker_checked_at
FROM a
LEFT JOIN am ON am.source = a.source AND am.seq = a.seq AND am.k = 1
LEFT JOIN aw ON aw.source = a.source AND aw.seq = a.seq AND aw.k = 1
"""

RESTART_COUNT_CHECK_SQL = f"""
WITH l AS ({RESTART_COUNTS_FULL_HISTORY_SQL}),
r AS (
  SELECT source, COUNT(*) FILTER (WHERE NOT ok AND NOT gave_up) AS attempt_restarts
  FROM ({RETRY_AUDIT_SQL}) GROUP BY source),
s AS (SELECT source FROM l UNION SELECT source FROM r)
SELECT s.source, COALESCE(l.marker_lines, 0) AS log_marker_lines,
       COALESCE(l.word_lines, 0) AS log_word_lines,
       COALESCE(r.attempt_restarts, 0) AS attempt_restarts,
       COALESCE(l.word_lines, 0) - COALESCE(r.attempt_restarts, 0) AS difference
FROM s LEFT JOIN l ON l.source = s.source LEFT JOIN r ON r.source = s.source
"""

ENVIRONMENT_HEALTH_SUMMARY_SQL = f"""
WITH f AS (
  SELECT source, lower(regexp_replace(environment,
           '^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$', '', 'g')) AS environment
  FROM fleet_sources),
latest AS ({LATEST_STATUS_SQL}),
apps AS ({APP_STATUS_SQL}),
slots AS (
  SELECT f.source, f.environment, c.component
  FROM f, (VALUES ('master'), ('worker'), ('app')) c(component)),
st AS (
  SELECT s.environment, s.component,
         COALESCE(CASE WHEN s.component = 'app' THEN a.status ELSE l.status END, 'unknown')
           AS status
  FROM slots s
  LEFT JOIN latest l ON l.source = s.source AND l.component = s.component
  LEFT JOIN apps a ON a.source = s.source)
SELECT environment, component, status, COUNT(*) AS sources
FROM st GROUP BY environment, component, status
"""

SOURCE_OVERVIEW_SQL = f"""
WITH snap AS ({STATUS_SNAPSHOT_SQL}),
per AS (
  SELECT source, MAX(status) FILTER (WHERE component = 'master') AS master_status,
         MAX(status) FILTER (WHERE component = 'worker') AS worker_status,
         MAX(status) FILTER (WHERE component = 'app') AS app_status,
         MAX(restart_count) FILTER (WHERE component = 'app') AS restart_count
  FROM snap GROUP BY source),
summary AS (SELECT source, attempts, failures, give_ups FROM ({ATTEMPT_SUMMARY_SQL})),
cyc AS (SELECT source, COUNT(DISTINCT cycle_id) AS cycles FROM shop_orders GROUP BY source)
SELECT f.source,
       lower(regexp_replace(f.environment, '^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$', '',
                            'g')) AS environment,
       regexp_replace(f.team, '^{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+$', '', 'g') AS team,
       COALESCE(master_status, 'unknown') AS master_status,
       COALESCE(worker_status, 'unknown') AS worker_status,
       COALESCE(app_status, 'unknown') AS app_status,
       COALESCE(restart_count, 0) AS restart_count, COALESCE(attempts, 0) AS attempts,
       COALESCE(failures, 0) AS failures, COALESCE(give_ups, 0) AS give_ups,
       COALESCE(cycles, 0) AS cycles
FROM fleet_sources f
LEFT JOIN per ON per.source = f.source
LEFT JOIN summary ON summary.source = f.source
LEFT JOIN cyc ON cyc.source = f.source
"""

DAILY_SOURCE_REPORT_SQL = f"""
WITH audit AS ({RETRY_AUDIT_SQL}),
starts AS (SELECT DISTINCT source, seq, started_at FROM job_attempts),
att AS (
  SELECT a.source, CAST(s.started_at AS DATE) AS day, COUNT(*) AS attempts,
         COUNT(*) FILTER (WHERE NOT a.ok) AS failures,
         COUNT(*) FILTER (WHERE a.gave_up) AS give_ups
  FROM audit a JOIN starts s ON s.source = a.source AND s.seq = a.seq GROUP BY ALL),
probes AS (
  SELECT source, CAST(last_check AS DATE) AS day, COUNT(*) AS unhealthy_probes
  FROM (SELECT source, status, last_check FROM ({MASTER_STATUS_SQL})
        UNION ALL SELECT source, status, last_check FROM ({WORKER_STATUS_SQL}))
  WHERE status = 'unhealthy' GROUP BY ALL),
errs AS (
  SELECT p.source, CAST(p.logged_at AS DATE) AS day, COUNT(*) AS error_lines
  FROM ({PARSE_LOG_LINES_SQL}) p
  JOIN ({FLAG_LOG_LINES_SQL}) f ON f.source = p.source AND f.seq = p.seq
  WHERE p.logged_at IS NOT NULL AND f.is_error GROUP BY ALL),
cyc AS (
  SELECT source, day, COUNT(*) AS cycles, SUM(n) AS orders
  FROM (SELECT cycle_id, MAX(source) AS source, CAST(MAX(ordered_at) AS DATE) AS day,
               COUNT(*) AS n
        FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY cycle_id)
  GROUP BY ALL),
keys AS (
  SELECT source, day FROM att UNION SELECT source, day FROM probes
  UNION SELECT source, day FROM errs UNION SELECT source, day FROM cyc)
SELECT k.source, k.day, COALESCE(attempts, 0) AS attempts, COALESCE(failures, 0) AS failures,
       COALESCE(give_ups, 0) AS give_ups, COALESCE(unhealthy_probes, 0) AS unhealthy_probes,
       COALESCE(error_lines, 0) AS error_lines, COALESCE(cycles, 0) AS cycles,
       CAST(COALESCE(orders, 0) AS BIGINT) AS orders
FROM keys k
LEFT JOIN att USING (source, day) LEFT JOIN probes USING (source, day)
LEFT JOIN errs USING (source, day) LEFT JOIN cyc USING (source, day)
"""

CLUSTER_OUTAGES_SQL = f"""
WITH pages AS (
  SELECT 'master' AS component, master_url AS url, source FROM fleet_sources
  UNION SELECT 'worker', worker_url, source FROM fleet_sources),
checks AS (
  SELECT 'master' AS component, source, status, last_check FROM ({MASTER_STATUS_SQL})
  UNION ALL SELECT 'worker', source, status, last_check FROM ({WORKER_STATUS_SQL})),
times AS (
  SELECT component, url, last_check AS moment, bool_or(status = 'healthy') AS up, COUNT(*) AS n
  FROM checks JOIN pages USING (component, source) GROUP BY ALL),
marked AS (
  SELECT *, COUNT(*) FILTER (WHERE up) OVER (PARTITION BY component, url ORDER BY moment) AS run,
         MIN(CASE WHEN up THEN moment END) OVER (PARTITION BY component, url ORDER BY moment
                                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_up
  FROM times),
outages AS (
  SELECT component, url, MIN(moment) AS started_at, MAX(next_up) AS ended_at, SUM(n)::BIGINT AS checks
  FROM marked WHERE NOT up GROUP BY component, url, run),
failed AS (SELECT DISTINCT source, seq, started_at AS moment FROM job_attempts WHERE NOT ok)
SELECT o.*, (SELECT COUNT(*) FROM pages p WHERE p.component = o.component AND p.url = o.url) AS jobs,
       (SELECT COUNT(*) FROM pages p JOIN failed f USING (source)
        WHERE p.component = o.component AND p.url = o.url AND f.moment >= o.started_at
          AND (o.ended_at IS NULL OR f.moment < o.ended_at)) AS failed_attempts
FROM outages o
"""

JOB_INCIDENTS_SQL = f"""
WITH t AS (
  SELECT source, CASE component WHEN 'master' THEN 0 ELSE 1 END AS kind, started_at AS s, ended_at AS e, 0 AS failures
  FROM ({HEALTH_INTERVALS_SQL}) WHERE status = 'unhealthy'
  UNION ALL SELECT source, 2, failed_at, recovered_at, failures FROM ({RECOVERY_TIMES_SQL})),
u AS (SELECT *, GREATEST(s, COALESCE(e, 'infinity'::TIMESTAMP)) AS until FROM t),
b AS (
  SELECT *, COALESCE(s > MAX(until) OVER (PARTITION BY source ORDER BY s, kind, until
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM u),
n AS (
  SELECT *, COUNT(*) FILTER (WHERE begins) OVER (PARTITION BY source ORDER BY s, kind, until ROWS UNBOUNDED PRECEDING) AS i
  FROM b)
SELECT source, MIN(s) AS started_at, CASE WHEN bool_and(e IS NOT NULL) THEN MAX(until) END AS ended_at,
       ['master', 'worker', 'attempts'][1 + arg_min(kind, (s, kind))] AS first_signal,
       COUNT(*) FILTER (WHERE kind = 0) AS master_troubles, COUNT(*) FILTER (WHERE kind = 1) AS worker_troubles,
       COUNT(*) FILTER (WHERE kind = 2) AS failure_streaks, SUM(failures)::BIGINT AS failures
FROM n GROUP BY source, i
"""

DAILY_CLUSTER_UPTIME_SQL = f"""
WITH r AS (
  SELECT 'master' AS component, source, seq, status, last_check AS t FROM ({MASTER_STATUS_SQL})
  UNION ALL SELECT 'worker', source, seq, status, last_check FROM ({WORKER_STATUS_SQL})),
s AS (
  SELECT source, t, COALESCE(LEAD(t) OVER w, (SELECT MAX(checked_at) FROM probe_responses)) AS n,
         LAST_VALUE(CASE WHEN component = 'master' THEN status END IGNORE NULLS) OVER w AS m,
         LAST_VALUE(CASE WHEN component = 'worker' THEN status END IGNORE NULLS) OVER w AS k
  FROM r WINDOW w AS (PARTITION BY source ORDER BY t, seq, component)),
d AS (
  SELECT *, CAST(day AS DATE) AS on_day,
         epoch_us(LEAST(n, day + INTERVAL 1 DAY)) - epoch_us(GREATEST(t, day)) AS us
  FROM s, unnest(generate_series(date_trunc('day', t), n, INTERVAL 1 DAY)) x(day)),
z AS (
  SELECT source, on_day AS day,
         COALESCE(SUM(us) FILTER (WHERE m = 'healthy' AND k = 'healthy'), 0)::BIGINT AS up_us,
         COALESCE(SUM(us) FILTER (WHERE m = 'unhealthy' OR k = 'unhealthy'), 0)::BIGINT AS down_us, SUM(us)::BIGINT AS us
  FROM d WHERE us > 0 GROUP BY source, on_day)
SELECT source, day, up_us, down_us, us - up_us - down_us AS partial_us,
       CASE WHEN up_us + down_us > 0 THEN up_us / (up_us + down_us) END AS availability
FROM z
"""
