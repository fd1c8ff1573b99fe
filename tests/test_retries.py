"""Retry accounting against a direct simulation of the job's retry loop."""

from __future__ import annotations

import datetime as dt
import random

from rowcheck import assert_same_rows, duckdb_rows, rows
from cyclewatch.operators import retries
from cyclewatch.plans.retry_plans import RETRY_AUDIT_SQL
from cyclewatch.sources.tables import read_table

SCHEMA = ("source string, seq long, started_at timestamp_ntz, ok boolean, error string, "
          "duration_ms long")


def simulate(outcomes, max_restarts=5, base=2, cap_s=60):
    """Walk the attempts in order the way the job counts them."""
    streak, out = 0, []
    for ok in outcomes:
        if ok:
            streak = 0
            out.append((0, 0, None, False))
            continue
        streak += 1
        restart = (streak - 1) % max_restarts + 1
        gave_up = restart == max_restarts
        out.append((streak, restart, None if gave_up else min(base ** restart, cap_s), gave_up))
    return out


def test_retry_audit_matches_simulation_with_repeats_and_disorder(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2026, 3, 2)
    expected, data = [], []
    for src, n, p_fail in (("busy", 300, 0.8), ("calm", 40, 0.2), ("down", 13, 1.0)):
        outcomes = [rng.random() >= p_fail for _ in range(n)]
        for seq, (ok, audit) in enumerate(zip(outcomes, simulate(outcomes))):
            expected.append((src, seq, ok, *audit))
            row = (src, seq, t0 + dt.timedelta(minutes=seq), ok, None if ok else "boom", 10)
            data.append(row)
            if rng.random() < 0.1:
                data.append(row)
    rng.shuffle(data)
    df = spark.createDataFrame(data, SCHEMA)
    for chunk in (4, 1_000_000):
        got = retries.retry_audit(df, rows_per_chunk=chunk)
        assert_same_rows(rows(got), expected)


def test_sixth_failure_counts_one_again(spark):
    t0 = dt.datetime(2026, 3, 2)
    data = [("s", i, t0, False, None, 1) for i in range(7)]
    got = retries.retry_audit(spark.createDataFrame(data, SCHEMA)).orderBy("seq").collect()
    assert [r.restart_count for r in got] == [1, 2, 3, 4, 5, 1, 2]
    assert [r.backoff_s for r in got] == [2, 4, 8, 16, None, 2, 4]
    assert [r.gave_up for r in got] == [False] * 4 + [True, False, False]


def test_small_chunks_give_the_sql_answer(spark, small):
    got = retries.retry_audit(read_table(spark, small, "job_attempts"), rows_per_chunk=5)
    assert_same_rows(rows(got), duckdb_rows(small, RETRY_AUDIT_SQL))
