"""Inputs that once gave wrong answers: folders as streams, odd JSON, reports that shrink."""

from __future__ import annotations

import datetime as dt

import pytest

from cyclewatch.operators import status
from cyclewatch.plans import log_plans, order_plans, retry_plans, status_plans, stream_plans
from cyclewatch.schemas import PROBE_RESPONSES, SHOP_ORDERS
from cyclewatch.sources.tables import read_table
from cyclewatch.sources.text_logs import read_log_files

T0 = dt.datetime(2026, 3, 2, 12)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, small, tmp_path, files):
    read_table(spark, small, "job_attempts").repartition(files).write.parquet(
        str(tmp_path / "job_attempts.parquet"))
    got = stream_plans.stream_retry_audit(spark, str(tmp_path))
    want = retry_plans.retry_audit(spark, small)
    assert got.count() > 0
    assert _rows(got) == _rows(want.select(*got.columns))


# Made-up response bodies, most of them damaged on purpose.
@pytest.mark.parametrize("body, healthy, kind", [
    ('{"workers":[]}', True, "ok"),
    ('{"workers":[],"workers":[1]}', True, "ok"),
    (' {"workers":[]}\n', True, "ok"),
    ('{"workers":[]}] {x}', False, "not_json"),
    ('{"workers":[]}] junk', False, "not_json"),
    ('{"workers":[]},1', False, "not_json"),
    ('{"workers":[]', False, "not_json"),
])
def test_body_must_be_one_json_object(spark, body, healthy, kind):
    row = {"source": "a", "component": "master", "seq": 1, "checked_at": T0, "http_status": 200,
           "body": body, "elapsed_ms": 5}
    probes = spark.createDataFrame([tuple(row[f.name] for f in PROBE_RESPONSES)], PROBE_RESPONSES)
    assert status.master_status(probes).first().status == ("healthy" if healthy else "unhealthy")
    assert status.probe_body_quarantine(probes).first().kind == kind


def test_a_cycle_without_frequent_customers_replaces_its_old_report(spark, tmp_path):
    def report(orders: int):
        rows = [(1, "a", f"ORD_{i:04}", "CUST_001", "Books", 10.0, T0) for i in range(orders)]
        folder = str(tmp_path / f"orders{orders}")
        spark.createDataFrame(rows, SHOP_ORDERS).write.parquet(f"{folder}/shop_orders.parquet")
        return order_plans.customer_analysis_by_cycle(spark, folder, out_dir=str(tmp_path / "out"))

    first = report(6)
    assert dict(first.dtypes)["cycle_id"] == "bigint"
    assert [tuple(r) for r in first.collect()] == [(1, "CUST_001", 6, 10.0)]
    assert report(2).count() == 0


def test_only_one_carriage_return_belongs_to_the_line_break(spark, tmp_path):
    (tmp_path / "job.log").write_bytes(b"one\r\r\ntwo\r\nthree\n")
    got = read_log_files(spark, str(tmp_path))
    assert [r.line for r in got.orderBy("seq").collect()] == ["one\r", "two", "three"]


def test_written_tables_keep_every_input_column(spark, small, tmp_path):
    order_plans.validate_orders(spark, small, str(tmp_path / "orders"))
    status_plans.probe_body_quarantine(spark, small, str(tmp_path / "probes"))
    assert set(read_table(spark, small, "shop_orders").columns) <= set(
        spark.read.parquet(str(tmp_path / "orders")).columns)
    assert set(read_table(spark, small, "probe_responses").columns) <= set(
        spark.read.parquet(str(tmp_path / "probes")).columns)


def test_monitor_refresh_writes_the_status_snapshot(spark, small):
    got = status_plans.monitor_refresh(spark, small)
    assert _rows(got) == _rows(status_plans.status_snapshot(spark, small).select(*got.columns))


def test_status_changes_from_log_follow_the_timeline(spark, small):
    changes = log_plans.status_change_events_from_log(spark, small)
    assert changes.count() > 0
    assert changes.where("from_status = to_status").count() == 0
