"""Shared outages and runs rebuilt from logs against plain loops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from cyclewatch.operators.incidents import daily_cluster_uptime, job_incidents
from cyclewatch.operators.outages import cluster_outages
from cyclewatch.operators.runs import job_runs_from_log, run_messages
from cyclewatch.schemas import APP_LOG_LINES, FLEET_SOURCES, JOB_ATTEMPTS, PROBE_RESPONSES
from cyclewatch.sources.tables import read_table

AT = dt.datetime(2026, 3, 2)


def _minute(n: float) -> dt.datetime:
    return AT + dt.timedelta(minutes=n)


def _outages(registry, probes, attempts):
    """Page by page and check by check."""
    out = []
    for component, column in (("master", 3), ("worker", 4)):
        for url in {r[column] for r in registry}:
            jobs = {r[0] for r in registry if r[column] == url}
            checks = {(p[0], p[2]): p for p in probes if p[0] in jobs and p[1] == component}.values()
            failed = {(a[0], a[1]): a[2] for a in attempts if a[0] in jobs and not a[3]}.values()
            current = None
            for at in [*sorted({p[3] for p in checks}), None]:
                now = [p for p in checks if p[3] == at]
                if at and not any(p[4] == 200 for p in now):
                    current = current or [at, 0]
                    current[1] += len(now)
                elif current:
                    inside = sum(current[0] <= x and (at is None or x < at) for x in failed)
                    out.append((component, url, current[0], at, current[1], len(jobs), inside))
                    current = None
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,rows_per_chunk", [(1, 7), (2, 1_000_000)])
def test_outages_equal_a_loop_over_checks(spark, seed, rows_per_chunk):
    draw = random.Random(seed)
    registry = [(f"job{i}", None, None, f"m{i % 3}", f"w{i % 5}", "log", AT, []) for i in range(8)]
    probes = [(f"job{draw.randrange(10)}", draw.choice(("master", "worker")), seq, _minute(draw.randrange(60)),
               draw.choice((200, 500, 500, None)), "{}", 1) for seq in range(400)]
    attempts = [(f"job{draw.randrange(10)}", seq, _minute(draw.randrange(-5, 130) / 2), draw.random() < 0.3, None, 1)
                for seq in range(300)]
    want = _outages(registry, probes, attempts)
    tables = [spark.createDataFrame(draw.sample(rows * copies, len(rows) * copies), schema).repartition(3)
              for rows, copies, schema in ((registry, 1, FLEET_SOURCES), (probes, 2, PROBE_RESPONSES),
                                           (attempts, 2, JOB_ATTEMPTS))]
    got = [tuple(r) for r in cluster_outages(*tables, rows_per_chunk).collect()]
    assert sorted(got, key=str) == want and any(r[3] is None for r in want) and any(r[6] for r in want)


def test_no_probes_no_outages(spark):
    tables = [spark.createDataFrame([], schema) for schema in (FLEET_SOURCES, PROBE_RESPONSES, JOB_ATTEMPTS)]
    assert cluster_outages(*tables).isEmpty()


MESSAGES = ["🔄 attempt #3 starting", "🔄 attempt #12 starting \t", "🔄 attempt #1234567890 starting",
            "✓ 1000 orders generated", "✓ 77 orders generated", "   - categories: 4 rows", "- customers: 9 rows\r",
            "✓ processing COMPLETED", "💥 job error: disk full: /data ", "💥 job error:", "other", "- categories: x rows"]


def _runs(lines):
    """Source by source and line by line."""
    out, seen = [], {}
    for source, seq, line, _ in sorted(set(lines)):
        parts = re.match(r"(\S+ \S+),(\d+) - \S+ - (.*)\Z", line, re.S)
        if not parts:
            continue
        at, message = dt.datetime.fromisoformat(f"{parts[1]}.{parts[2]}"), parts[3].strip()
        if start := re.fullmatch(r"🔄 attempt #([0-9]{1,9}) starting", message):
            seen[source] = [source, seq, at, int(start[1]), "unfinished", None, None, None, None, None]
            out.append(seen[source])
        run = seen.get(source)
        if not run:
            continue
        for place, pattern in ((6, "✓ ([0-9]{1,9}) orders generated"), (7, "- categories: ([0-9]{1,9}) rows"),
                               (8, "- customers: ([0-9]{1,9}) rows")):
            if run[place] is None and (found := re.fullmatch(pattern, message)):
                run[place] = int(found[1])
        if run[4] == "unfinished" and message == "✓ processing COMPLETED":
            run[4:6] = "completed", at
        elif run[4] == "unfinished" and message.startswith("💥 job error:"):
            run[4:6], run[9] = ("failed", at), message[12:].strip()
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("rows_per_chunk", [5, 1_000_000])
def test_runs_equal_a_loop_over_lines(spark, rows_per_chunk):
    draw = random.Random(6)
    lines = []
    for seq in range(600):
        text = f"{_minute(seq):%Y-%m-%d %H:%M:%S},123 - INFO - {draw.choice(MESSAGES)}"
        lines.append((draw.choice("aaab"), seq, draw.choice([text] * 9 + [text[30:]]), AT))
    want = _runs(lines)
    table = spark.createDataFrame(draw.sample(lines * 2, 1_200), APP_LOG_LINES).repartition(4)
    got = [tuple(r) for r in job_runs_from_log(table, rows_per_chunk).collect()]
    assert sorted(got, key=str) == want and {r[4] for r in want} == {"completed", "failed", "unfinished"}


def test_odd_lines_of_runs(spark):
    def line(message, day=2):
        return f"2026-02-{day:02} 00:00:00,000 - INFO - {message}"

    rows = [("a", 1, line("\u00a0\x1c🔄 attempt #7 starting\u3000\n")), ("a", 2, None), ("a", 3, ""),
            ("a", 4, line("✓ 5 orders generated", day=30)), ("a", 5, "✓ 6 orders generated"),
            ("a", 6, line("so ✓ 7 orders generated")), ("a", 7, line("✓ 8 orders generated")), ("a", 7, None),
            ("a", 8, line("\u2003💥 job error:\u2003no space \n left\x1f")), ("a", None, line("✓ processing COMPLETED")),
            ("a", None, line("🔄 attempt #8 starting")), (None, 1, line("🔄 attempt #9 starting"))]
    table = spark.createDataFrame(rows, "source string, seq bigint, line string")
    at = dt.datetime(2026, 2, 2)
    assert sorted(map(tuple, job_runs_from_log(table).collect()), key=str) == [
        ("a", 1, at, 7, "failed", at, 8, None, None, "no space \n left"),
        (None, 1, at, 9, "unfinished", None, None, None, None, None)]


def test_lines_are_chosen_before_they_are_parsed(spark):
    table = spark.createDataFrame([], APP_LOG_LINES)
    plan = run_messages(table.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    filters = [x for x in plan.splitlines() if x.strip(" +-:").startswith("Filter")]
    assert len(filters) == 1 and "RLIKE" in filters[0] and "regexp_replace" not in filters[0]
    assert "try_cast(regexp_extract" not in plan


def test_incidents_and_uptime_do_not_depend_on_chunks(spark, odd):
    probes, attempts = (read_table(spark, odd, name) for name in ("probe_responses", "job_attempts"))
    for made in (lambda n: job_incidents(probes, attempts, n), lambda n: daily_cluster_uptime(probes, n)):
        assert sorted(map(tuple, made(40).collect()), key=str) == sorted(map(tuple, made(1_000_000).collect()), key=str)


def test_troubles_that_touch_are_one_incident(spark):
    def probe(minute, healthy, component="worker"):
        return "a", component, minute, _minute(minute), 200 if healthy else 500, "{}", 1

    probes = [probe(1, False), probe(5, True), probe(9, False, "master"), probe(11, True, "master")]
    attempts = [("a", 1, _minute(5), False, None, 1), ("a", 2, _minute(6), False, None, 1),
                ("a", 3, _minute(8), True, None, 1), ("a", 4, _minute(20), False, None, 1)]
    got = job_incidents(spark.createDataFrame(probes, PROBE_RESPONSES), spark.createDataFrame(attempts, JOB_ATTEMPTS))
    assert sorted(map(tuple, got.collect())) == [
        ("a", _minute(1), _minute(8), "worker", 0, 1, 1, 2), ("a", _minute(9), _minute(11), "master", 1, 0, 0, 0),
        ("a", _minute(20), None, "attempts", 0, 0, 1, 1)]
    days = daily_cluster_uptime(spark.createDataFrame(probes, PROBE_RESPONSES)).collect()
    assert [tuple(r)[2:5] for r in days] == [(0, 6 * 60_000_000, 4 * 60_000_000)]
    empty = spark.createDataFrame([], PROBE_RESPONSES)
    assert daily_cluster_uptime(empty).isEmpty() and job_incidents(empty, spark.createDataFrame([], JOB_ATTEMPTS)).isEmpty()
