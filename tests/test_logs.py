"""Log parsing, keyword flags, tails and the health classifier on made-up lines."""

from __future__ import annotations

import datetime as dt

from cyclewatch.operators import logs

SCHEMA = "source string, seq long, line string, shipped_at timestamp_ntz"
T = dt.datetime(2026, 3, 2, 12)

# Made up for the test: log lines with the odd shapes a shipped log carries.
DECOMPOSED = "Redémarrage"
LINES = [
    ("a", 1, "2026-03-02 10:00:00,123 - INFO - start - phase 1 \t"),
    ("a", 2, "2026-03-02 10:00:01,000 - WARNING - Redémarrage 🔄"),
    ("a", 3, "\tat org.example.Main.run(Main.java:10)"),
    ("a", 4, ""),
    ("a", 5, "2026-03-02 10:00:02,500 - INFO - ✓ cycle COMPLETED\r"),
    ("a", 6, f"2026-03-02 10:00:03,000 - INFO - {DECOMPOSED} no error here"),
    ("a", 7, "2026-13-02 10:00:03,000 - INFO - bad month"),
    ("b", 1, "2026-03-02 11:00:00,000 - ERROR - 💥 crash"),
    ("b", 2, "2026-03-02 11:00:01,000 - INFO - 🚀 SUCCESS"),
]


def _df(spark, data=LINES, repeat=True):
    rows = [(s, q, line, T) for s, q, line in data]
    if repeat:
        rows += rows[:3]
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_splits_only_on_the_first_two_separators(spark):
    got = {(r.source, r.seq): r for r in logs.parse_log_lines(_df(spark)).collect()}
    assert len(got) == len(LINES)
    first = got[("a", 1)]
    assert first.logged_at == dt.datetime(2026, 3, 2, 10, 0, 0, 123000)
    assert (first.level, first.message) == ("INFO", "start - phase 1 \t")
    assert got[("a", 2)].level == "WARNING"
    for key in (("a", 3), ("a", 4), ("a", 7)):
        assert got[key].logged_at is None and got[key].level is None
    assert got[("a", 3)].message == "\tat org.example.Main.run(Main.java:10)"


def test_flags_match_exact_code_points(spark):
    got = {(r.source, r.seq): (r.is_error, r.is_success, r.is_restart)
           for r in logs.flag_log_lines(_df(spark)).collect()}
    assert got[("a", 2)] == (False, False, True)
    assert got[("a", 5)] == (False, True, False)
    # Decomposed spelling and lower-case 'error' match nothing.
    assert got[("a", 6)] == (False, False, False)
    assert got[("b", 1)] == (True, False, False)
    assert got[("b", 2)] == (False, True, False)


def _brute_status(data, window=10, tail=50):
    out = {}
    for src in {s for s, _, _ in data}:
        newest = sorted([(q, l) for s, q, l in data if s == src], reverse=True)[:tail]
        recent = [l for _, l in newest[:window]]
        err = any(k in l for l in recent for k in ("ERROR", "CRITICAL", "FAILED", "✗", "💥"))
        ok = any(k in l for l in recent for k in ("SUCCESS", "COMPLETED", "✓", "🚀"))
        status = "error" if err else ("healthy" if ok else "running")
        restarts = sum(1 for _, l in newest if "Redémarrage" in l or "🔄" in l)
        out[src] = (status, restarts, len(newest))
    return out


def test_app_status_matches_brute_force(spark):
    data = list(LINES)
    # A long log: an old error falls out of the window, restarts fall out of the tail.
    data += [("c", i, "2026-03-02 09:00:00,000 - ERROR - old") for i in range(5)]
    data += [("c", 100 + i, "x 🔄") for i in range(60)]
    data += [("c", 200 + i, "2026-03-02 09:30:00,000 - INFO - ✓ ok") for i in range(3)]
    got = {r.source: (r.status, r.restart_count, r.log_lines)
           for r in logs.app_status(_df(spark, data)).collect()}
    assert got == _brute_status(data)
    assert got["a"][0] == "healthy" and got["b"][0] == "error"


def test_tail_strips_and_numbers_newest_first(spark):
    got = logs.tail_log(_df(spark), n=3).filter("source = 'a'").orderBy("pos").collect()
    assert [(r.pos, r.seq) for r in got] == [(1, 7), (2, 6), (3, 5)]
    assert got[2].line == "2026-03-02 10:00:02,500 - INFO - ✓ cycle COMPLETED"


def test_status_timeline_matches_brute_force_with_small_chunks(spark, small):
    from cyclewatch.sources.tables import read_table

    lines = read_table(spark, small, "app_log_lines")
    by_source = {}
    for r in lines.select("source", "seq", "line").distinct().collect():
        by_source.setdefault(r.source, []).append((r.seq, r.line))
    want = {}
    for src, items in by_source.items():
        items.sort()
        for i in range(len(items)):
            upto = [(src, q, line) for q, line in items[:i + 1]]
            want[(src, items[i][0])] = _brute_status(upto)[src]
    got = {(r.source, r.seq): (r.status, r.restart_count, r.log_lines)
           for r in logs.app_status_timeline(lines, rows_per_chunk=97).collect()}
    assert got == want


def test_anomaly_scores_use_only_earlier_hours(spark):
    import statistics

    # Made up for the test: a steady hourly log with one burst of errors.
    rows, seq = [], 0
    base = dt.datetime(2026, 3, 2)
    for h in range(40):
        n = 100 if h == 30 else 10 + (h % 3)
        for i in range(n):
            seq += 1
            level = "ERROR" if (h == 30 and i % 2) else "INFO"
            stamp = (base + dt.timedelta(hours=h, seconds=i)).strftime("%Y-%m-%d %H:%M:%S,000")
            rows.append(("s", seq, f"{stamp} - {level} - step {i}", T))
    got = {r.hour: r for r in logs.log_anomaly_scores(
        spark.createDataFrame(rows, SCHEMA), min_history=24, rows_per_chunk=7).collect()}
    counts = [10 + (h % 3) if h != 30 else 100 for h in range(40)]
    for h in range(40):
        row = got[base + dt.timedelta(hours=h)]
        if h < 24:
            assert row.score == 0.0 and not row.unusual
            continue
        prior = counts[:h]
        want = (counts[h] - statistics.mean(prior)) / statistics.stdev(prior)
        assert abs(row.volume_z - want) < 1e-9
    assert got[base + dt.timedelta(hours=30)].unusual
    assert not any(r.unusual for hour, r in got.items() if hour < base + dt.timedelta(hours=30))
