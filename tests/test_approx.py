"""Approximate queries against exact answers computed directly, within their tolerances."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest

from rowcheck import assert_same_rows, duckdb_rows, rows
from cyclewatch.plans import log_plans, order_plans, status_plans
from cyclewatch.functions.text import ERROR_KEYWORDS
from cyclewatch.sources.tables import read_table


def _rank_ok(values, v, q, slack=0.01):
    """True when ``v`` sits at a rank within ``slack * n`` of rank ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    target = math.ceil(q * n)
    return lo <= hi and lo <= target + slack * n and hi >= target - slack * n


def _count_ok(estimate, exact):
    return abs(estimate - exact) <= (0.05 * exact if exact >= 100 else 5)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_category_amount_quantiles(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in read_table(spark, tables_dir, "shop_orders").collect():
        if r.amount is not None:
            groups[r.product_category].append(r.amount)
    got = {r.product_category: r
           for r in order_plans.approx_category_amount_quantiles(spark, tables_dir).collect()}
    assert got.keys() == groups.keys()
    for cat, amounts in groups.items():
        assert got[cat].orders == len(amounts)
        assert _rank_ok(amounts, got[cat].p50_amount, 0.5)
        assert _rank_ok(amounts, got[cat].p90_amount, 0.9)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_distinct_customers_by_cycle(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows, customers = defaultdict(int), defaultdict(set)
    for r in read_table(spark, tables_dir, "shop_orders").collect():
        rows[r.cycle_id] += 1
        if r.customer_id is not None:
            customers[r.cycle_id].add(r.customer_id)
    got = {r.cycle_id: r
           for r in order_plans.approx_distinct_customers_by_cycle(spark, tables_dir).collect()}
    assert got.keys() == rows.keys()
    for cycle, n in rows.items():
        assert got[cycle].order_rows == n
        assert _count_ok(got[cycle].customers, len(customers[cycle]))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_hot_customers(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    orders = {}
    for r in read_table(spark, tables_dir, "shop_orders").collect():
        orders[(r.cycle_id, r.order_id)] = r.customer_id
    counts = defaultdict(int)
    for customer in orders.values():
        counts[customer] += 1
    total = len(orders)
    got = {r.customer_id: r.share_est
           for r in order_plans.approx_hot_customers(spark, tables_dir).collect()}
    for customer, n in counts.items():
        share = n / total
        if share >= 0.051:
            assert customer in got
        if share < 0.049:
            assert customer not in got
        if customer in got:
            assert abs(got[customer] - share) <= 0.001


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_probe_latency_quantiles(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    seen, groups = set(), defaultdict(list)
    for r in read_table(spark, tables_dir, "probe_responses").collect():
        if r.elapsed_ms is None or (r.source, r.seq) in seen:
            continue
        seen.add((r.source, r.seq))
        groups[(r.component, r.checked_at.date())].append(r.elapsed_ms)
    got = {(r.component, r.day): r
           for r in status_plans.approx_probe_latency_quantiles(spark, tables_dir).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        row = got[key]
        assert row.probes == len(values)
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert _rank_ok(values, v, q)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_error_sources_hourly(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    parsed = {(r.source, r.seq): r for r in log_plans.parse_log_lines(spark, tables_dir).collect()}
    lines = {(r.source, r.seq): r.line
             for r in read_table(spark, tables_dir, "app_log_lines").collect()}
    per_hour, sources = defaultdict(int), defaultdict(set)
    for key, row in parsed.items():
        if row.logged_at is None or not any(k in lines[key] for k in ERROR_KEYWORDS):
            continue
        hour = row.logged_at.replace(minute=0, second=0, microsecond=0)
        per_hour[hour] += 1
        sources[hour].add(key[0])
    got = {r.hour: r for r in log_plans.approx_error_sources_hourly(spark, tables_dir).collect()}
    assert got.keys() == per_hour.keys()
    for hour, n in per_hour.items():
        assert got[hour].error_lines == n
        assert _count_ok(got[hour].sources, len(sources[hour]))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_probe_latency_by_source_hourly(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = status_plans.probe_latency_by_source_hourly(spark, tables_dir)
    exact = [c for c in got.columns if c != "p95_ms"]
    assert_same_rows(rows(got.select(*exact)),
                     duckdb_rows(tables_dir, status_plans.PROBE_LATENCY_BY_SOURCE_HOURLY_SQL))
    seen, groups = set(), defaultdict(list)
    for r in read_table(spark, tables_dir, "probe_responses").collect():
        if (r.source, r.seq) in seen:
            continue
        seen.add((r.source, r.seq))
        key = (r.source, r.component, r.checked_at.replace(minute=0, second=0, microsecond=0))
        groups[key]
        if r.elapsed_ms is not None:
            groups[key].append(r.elapsed_ms)
    by_key = {(r.source, r.component, r.hour): r.p95_ms for r in got.collect()}
    assert by_key.keys() == groups.keys()
    for key, values in groups.items():
        if values:
            assert _rank_ok(values, by_key[key], 0.95)
        else:
            assert by_key[key] is None
