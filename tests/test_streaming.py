"""Streaming jobs fed in shuffled parts, stopped, resumed and replayed, equal the batch jobs."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cyclewatch.operators import logs as log_ops
from cyclewatch.operators import orders as order_ops
from cyclewatch.operators import retries as retry_ops
from cyclewatch.operators import status as status_ops
from cyclewatch.schemas import TABLES
from cyclewatch.sources.tables import read_table
from cyclewatch.streaming import logs, orders, retries, status

PARTS = 4


def _write_parts(spark, tables_dir, name, folder, seed):
    """Write the table as PARTS files in a random row order, oldest file first."""
    df = read_table(spark, tables_dir, name).withColumn("_part", (F.rand(seed) * PARTS).cast("int"))
    os.makedirs(folder)
    paths = []
    for i in range(PARTS):
        table = df.filter(F.col("_part") == i).drop("_part").orderBy(F.rand(seed + i)).toArrow()
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def _stream(spark, folder, name):
    return (spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", "1")
            .parquet(folder))


def _run_in_two_halves(spark, tmp_path, tables_dir, name, job):
    """Feed half the parts, stop, add the rest, run, then replay the last batch."""
    staged = str(tmp_path / "staged")
    folder = str(tmp_path / "input")
    out = str(tmp_path / "out")
    paths = _write_parts(spark, tables_dir, name, staged, seed=11)
    os.makedirs(folder)
    for i, path in enumerate(paths):
        target = os.path.join(folder, os.path.basename(path))
        os.link(path, target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
        if i == PARTS // 2 - 1:
            job(_stream(spark, folder, name), out)
    job(_stream(spark, folder, name), out)
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget the last commit (and its checksum) as a crash before it would.
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    job(_stream(spark, folder, name), out)
    return out


def _same(actual, expected):
    a = Counter(tuple(r) for r in actual.collect())
    e = Counter(tuple(r) for r in expected.select(*actual.columns).collect())
    assert a == e


def test_ingest_order_cycles(spark, small, tmp_path):
    out = _run_in_two_halves(spark, tmp_path, small, "shop_orders", orders.ingest_order_cycles)
    _same(orders.read_orders_table(spark, f"{out}/orders"),
          order_ops.dedupe_orders(read_table(spark, small, "shop_orders")))


def test_stream_category_totals(spark, odd, tmp_path):
    out = _run_in_two_halves(spark, tmp_path, odd, "shop_orders", orders.stream_category_totals)
    got = spark.read.parquet(f"{out}/totals")
    want = order_ops.category_analysis(read_table(spark, odd, "shop_orders"))
    a = {r.product_category: r for r in got.collect()}
    e = {r.product_category: r for r in want.collect()}
    assert a.keys() == e.keys()
    for k, row in e.items():
        assert a[k].total_orders == row.total_orders and a[k].max_amount == row.max_amount
        assert (a[k].avg_amount is None) == (row.avg_amount is None)
        assert row.avg_amount is None or abs(a[k].avg_amount - row.avg_amount) < 1e-9


def test_stream_order_reports(spark, small, tmp_path):
    out = _run_in_two_halves(spark, tmp_path, small, "shop_orders", orders.stream_order_reports)
    shop = read_table(spark, small, "shop_orders")
    top = shop.agg(F.max("cycle_id")).first()[0]
    cycle = shop.filter(F.col("cycle_id") == top)
    got = orders.read_order_reports(spark, out)
    want_cat = order_ops.category_analysis(cycle)
    want_cust = order_ops.customer_analysis(cycle)
    assert got.filter("report = 'category'").count() == want_cat.count()
    assert got.filter("report = 'customer'").count() == want_cust.count()
    got_totals = {r.group_key: r.total_orders for r in got.filter("report = 'customer'").collect()}
    assert got_totals == {r.customer_id: r.total_orders for r in want_cust.collect()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ingest_log_stream(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = _run_in_two_halves(spark, tmp_path, tables_dir, "app_log_lines", logs.ingest_log_stream)
    _same(logs.read_log_table(spark, f"{out}/lines"),
          log_ops.dedupe_log_lines(read_table(spark, tables_dir, "app_log_lines")))


def test_stream_log_volume_hourly(spark, small, tmp_path):
    out = _run_in_two_halves(spark, tmp_path, small, "app_log_lines",
                             logs.stream_log_volume_hourly)
    _same(logs.read_hourly(spark, f"{out}/hourly_deltas"),
          log_ops.log_volume_hourly(read_table(spark, small, "app_log_lines")))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stream_app_status(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = _run_in_two_halves(spark, tmp_path, tables_dir, "app_log_lines", logs.stream_app_status)
    _same(logs.read_app_status(spark, f"{out}/current"),
          log_ops.app_status(read_table(spark, tables_dir, "app_log_lines")))


def test_stream_latest_status(spark, small, tmp_path):
    out = _run_in_two_halves(spark, tmp_path, small, "probe_responses",
                             status.stream_latest_status)
    _same(status.read_current_status(spark, f"{out}/current"),
          status_ops.latest_status(read_table(spark, small, "probe_responses")))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stream_retry_audit(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    out = _run_in_two_halves(spark, tmp_path, tables_dir, "job_attempts",
                             retries.stream_retry_audit)
    _same(retries.read_retry_audit(spark, f"{out}/audit"),
          retry_ops.retry_audit(read_table(spark, tables_dir, "job_attempts")))
