"""Probe responses turned into health records, dirty bodies included."""

from __future__ import annotations

import datetime as dt

from cyclewatch.operators import status

SCHEMA = ("source string, component string, seq long, checked_at timestamp_ntz, "
          "http_status int, body string, elapsed_ms int")
T = dt.datetime(2026, 3, 2, 12)

# Made up for the test: status page responses, healthy and broken.
MASTER_BODIES = [
    (1, 200, '{"workers": [{"id": 1}, {"id": 2}], "activeapps": [], "completedapps": [1,2,3]}',
     ("healthy", 2, 0, 3)),
    (2, 200, '{}', ("healthy", 0, 0, 0)),
    (3, 200, '{"workers": null, "activeapps": []}', ("unhealthy", None, None, None)),
    (4, 200, '{"workers": 3}', ("unhealthy", None, None, None)),
    (5, 200, '[{"workers": []}]', ("unhealthy", None, None, None)),
    (6, 200, '{"workers": [1, 2', ("unhealthy", None, None, None)),
    (7, 200, '<html>ok</html>', ("unhealthy", None, None, None)),
    (8, 503, '{"workers": []}', ("unhealthy", None, None, None)),
    (9, None, None, ("unhealthy", None, None, None)),
    (10, 200, '', ("unhealthy", None, None, None)),
    (11, 200, '{"workers": {"a": 1, "b": 2}, "activeapps": "xyz"}', ("healthy", 2, 3, 0)),
]

WORKER_BODIES = [
    (1, 200, '{"cores": 8, "coresused": 2, "memory": 4096, "memoryused": 512}',
     ("healthy", 8, 4096, 2, 512)),
    (2, 200, '{"cores": "8", "coresused": null, "memory": "n/a"}',
     ("healthy", 8, None, None, 0)),
    (3, 200, '{"cores": 1.5, "coresused": [1]}', ("healthy", None, 0, None, 0)),
    (4, 200, '{"cores": 8', ("unhealthy", None, None, None, None)),
    (5, 500, '{"cores": 8}', ("unhealthy", None, None, None, None)),
]


def _probes(spark, component, bodies):
    data = [("s", component, seq, T + dt.timedelta(seconds=seq), code, body, 5)
            for seq, code, body, _ in bodies]
    return spark.createDataFrame(data + data[:2], SCHEMA)


def test_master_records(spark):
    got = {r.seq: (r.status, r.workers, r.running_apps, r.completed_apps)
           for r in status.master_status(_probes(spark, "master", MASTER_BODIES)).collect()}
    assert got == {seq: want for seq, _, _, want in MASTER_BODIES}


def test_worker_records(spark):
    got = {r.seq: (r.status, r.cores, r.memory, r.cores_used, r.memory_used)
           for r in status.worker_status(_probes(spark, "worker", WORKER_BODIES)).collect()}
    assert got == {seq: want for seq, _, _, want in WORKER_BODIES}


def test_latest_status_takes_the_greatest_seq_whole(spark):
    probes = _probes(spark, "master", MASTER_BODIES).unionByName(
        _probes(spark, "worker", WORKER_BODIES))
    got = {r.component: (r.seq, r.status) for r in status.latest_status(probes).collect()}
    assert got == {"master": (11, "healthy"), "worker": (5, "unhealthy")}


def test_status_documents_read_back_whole(spark, odd):
    from collections import Counter

    from cyclewatch.plans import status_plans
    from cyclewatch.plans.common import resolve_as_of
    from cyclewatch.sources.tables import read_table

    got = status_plans.status_payload(spark, odd)
    want = status.status_payload(read_table(spark, odd, "probe_responses"),
                                 read_table(spark, odd, "app_log_lines"),
                                 resolve_as_of(spark, odd))

    def norm(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                       for r in df.collect())

    assert norm(got) == norm(want)
