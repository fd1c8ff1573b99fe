"""Plans compared with their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from rowcheck import assert_same_rows, duckdb_rows, rows
from cyclewatch.plans import cycle_publisher, fleet_plans, log_plans, order_plans, order_releases, retry_plans, status_plans

CASES = [
    (order_plans.category_analysis, order_plans.CATEGORY_ANALYSIS_SQL),
    (order_plans.customer_analysis, order_plans.CUSTOMER_ANALYSIS_SQL),
    (order_plans.category_analysis_by_cycle, order_plans.CATEGORY_ANALYSIS_BY_CYCLE_SQL),
    (order_plans.customer_analysis_by_cycle, order_plans.CUSTOMER_ANALYSIS_BY_CYCLE_SQL),
    (order_plans.category_analysis_by_source, order_plans.CATEGORY_ANALYSIS_BY_SOURCE_SQL),
    (order_plans.cycle_report_sizes, order_plans.CYCLE_REPORT_SIZES_SQL),
    (order_plans.cycle_completeness, order_plans.CYCLE_COMPLETENESS_SQL),
    (cycle_publisher.publish_complete_cycles, cycle_publisher.PUBLISH_COMPLETE_CYCLES_SQL),
    (order_releases.release_order_reports, order_releases.RELEASE_ORDER_REPORTS_SQL),
    (order_plans.dedupe_orders, order_plans.DEDUPE_ORDERS_SQL),
    (order_plans.top_customers_by_category, order_plans.TOP_CUSTOMERS_BY_CATEGORY_SQL),
    (order_plans.customer_spend_history, order_plans.CUSTOMER_SPEND_HISTORY_SQL),
    (order_plans.late_orders, order_plans.LATE_ORDERS_SQL),
    (log_plans.dedupe_log_lines, log_plans.DEDUPE_LOG_LINES_SQL),
    (log_plans.parse_log_lines, log_plans.PARSE_LOG_LINES_SQL),
    (log_plans.tail_log, log_plans.TAIL_LOG_SQL),
    (log_plans.flag_log_lines, log_plans.FLAG_LOG_LINES_SQL),
    (log_plans.app_status, log_plans.APP_STATUS_SQL),
    (log_plans.restart_counts, log_plans.RESTART_COUNTS_SQL),
    (log_plans.restart_counts_full_history, log_plans.RESTART_COUNTS_FULL_HISTORY_SQL),
    (log_plans.log_level_counts, log_plans.LOG_LEVEL_COUNTS_SQL),
    (log_plans.log_volume_hourly, log_plans.LOG_VOLUME_HOURLY_SQL),
    (log_plans.log_gaps, log_plans.LOG_GAPS_SQL),
    (log_plans.log_delivery_lag, log_plans.LOG_DELIVERY_LAG_SQL),
    (retry_plans.recovery_times, retry_plans.RECOVERY_TIMES_SQL),
    (retry_plans.attempt_error_counts, retry_plans.ATTEMPT_ERROR_COUNTS_SQL),
    (status_plans.master_status, status_plans.MASTER_STATUS_SQL),
    (status_plans.worker_status, status_plans.WORKER_STATUS_SQL),
    (status_plans.latest_status, status_plans.LATEST_STATUS_SQL),
    (status_plans.probe_status_changes, status_plans.PROBE_STATUS_CHANGES_SQL),
    (status_plans.health_intervals, status_plans.HEALTH_INTERVALS_SQL),
    (status_plans.worker_usage_hourly, status_plans.WORKER_USAGE_HOURLY_SQL),
    (retry_plans.retry_audit, retry_plans.RETRY_AUDIT_SQL),
    (retry_plans.attempt_summary, retry_plans.ATTEMPT_SUMMARY_SQL),
    (retry_plans.daily_failure_rate, retry_plans.DAILY_FAILURE_RATE_SQL),
    (retry_plans.attempt_duration_stats, retry_plans.ATTEMPT_DURATION_STATS_SQL),
    (fleet_plans.unregistered_sources, fleet_plans.UNREGISTERED_SOURCES_SQL),
    (fleet_plans.silent_sources, fleet_plans.SILENT_SOURCES_SQL),
    (fleet_plans.job_incidents, fleet_plans.JOB_INCIDENTS_SQL),
    (fleet_plans.daily_cluster_uptime, fleet_plans.DAILY_CLUSTER_UPTIME_SQL),
    (fleet_plans.cluster_outages, fleet_plans.CLUSTER_OUTAGES_SQL),
    (log_plans.job_runs_from_log, log_plans.JOB_RUNS_FROM_LOG_SQL),
    (fleet_plans.status_at_attempt, fleet_plans.STATUS_AT_ATTEMPT_SQL),
    (fleet_plans.restart_count_check, fleet_plans.RESTART_COUNT_CHECK_SQL),
    (fleet_plans.environment_health_summary, fleet_plans.ENVIRONMENT_HEALTH_SUMMARY_SQL),
    (status_plans.probe_availability, status_plans.PROBE_AVAILABILITY_SQL),
    (status_plans.status_snapshot, status_plans.STATUS_SNAPSHOT_SQL),
    (status_plans.fleet_health_counts, status_plans.FLEET_HEALTH_COUNTS_SQL),
    (fleet_plans.source_overview, fleet_plans.SOURCE_OVERVIEW_SQL),
    (fleet_plans.daily_source_report, fleet_plans.DAILY_SOURCE_REPORT_SQL),
    (order_plans.validate_orders, order_plans.VALIDATE_ORDERS_SQL),
    (order_plans.conform_orders, order_plans.CONFORM_ORDERS_SQL),
    (log_plans.top_error_messages, log_plans.TOP_ERROR_MESSAGES_SQL),
    (log_plans.unparsed_log_lines, log_plans.UNPARSED_LOG_LINES_SQL),
    (log_plans.assemble_log_records, log_plans.ASSEMBLE_LOG_RECORDS_SQL),
    (status_plans.dashboard_cards, status_plans.DASHBOARD_CARDS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_reference_sql(spark, request, folder, plan, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(rows(plan(spark, tables_dir)), duckdb_rows(tables_dir, sql))


def test_category_report_is_busiest_first(spark, small):
    totals = [r.total_orders for r in order_plans.category_analysis(spark, small).collect()]
    assert totals == sorted(totals, reverse=True)
