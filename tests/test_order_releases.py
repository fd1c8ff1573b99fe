"""Releases of a job's orders and reports: always from one cycle, whatever stops or repeats. Orders are made up."""

from __future__ import annotations

import datetime as dt

import pytest

import cyclewatch.plans.order_releases as releases
from cyclewatch.schemas import SHOP_ORDERS
from cyclewatch.session import run_dir


def _cycle(cycle: int, source: str, numbers):
    return [(cycle, source, f"ORD_{n:04}", f"CUST_{n % 2}", (" Books", "", None)[n % 3], 10.5 + n, dt.datetime(2026, 3, 2))
            for n in numbers]


def _load(spark, *cycles):
    return spark.createDataFrame([row for rows in cycles for row in rows], SHOP_ORDERS).repartition(3)


def _state(spark, out):
    return (sorted(tuple(r) for r in releases.released_counts(spark, out).collect()),
            *(sorted((tuple(r) for r in releases.read_released(spark, out, name).collect()), key=str)
              for name in releases.DATASETS))


def test_releases_grow_and_give_way_to_newer_cycles(spark):
    out, whole = run_dir(spark, "releases"), run_dir(spark, "whole")
    releases.release_load(_load(spark, _cycle(1, "a", range(9)), _cycle(2, "b", range(12))), out)
    assert _state(spark, out)[0] == [("a", 1, 9, 3, 0), ("b", 2, 12, 3, 2)]
    first = {r.source: r.version for r in releases.current_releases(spark, out).collect()}
    releases.release_load(_load(spark, _cycle(3, "a", range(5)), _cycle(1, "b", range(20))), out)
    releases.release_load(_load(spark, _cycle(3, "a", range(3, 13)), _cycle(1, "a", range(9))), out)
    assert _state(spark, out)[0] == [("a", 3, 13, 3, 2), ("b", 2, 12, 3, 2)]
    assert {r.source: r.version for r in releases.current_releases(spark, out).collect()} == {"a": 2, "b": first["b"]}
    releases.release_load(_load(spark, _cycle(3, "a", range(13)), _cycle(2, "b", range(12)), _cycle(1, "b", range(20))), whole)
    assert _state(spark, out) == _state(spark, whole)


@pytest.mark.parametrize("stop_at", ["orders", "category_analysis", "customer_analysis", "releases"])
def test_a_stop_leaves_the_former_release(spark, monkeypatch, stop_at):
    out = run_dir(spark, "stopped")
    releases.release_load(_load(spark, _cycle(1, "a", range(9))), out)
    before = _state(spark, out)

    def stopping(write):
        def run(rows, path, *version):
            if f"/{stop_at}" in path[len(out):]:
                raise OSError("stopped")
            return write(rows, path, *version)
        return run

    with monkeypatch.context() as patch:
        for name in ("write_csv", "write_version"):
            patch.setattr(releases, name, stopping(getattr(releases, name)))
        with pytest.raises(OSError):
            releases.release_load(_load(spark, _cycle(2, "a", range(14))), out)
    assert _state(spark, out) == before
    # The next run completes the release, from what was stored if the load doesn't come again.
    again = _cycle(2, "a", range(14)) if stop_at == "orders" else _cycle(1, "a", range(2))
    releases.release_load(_load(spark, again), out)
    assert _state(spark, out)[0] == [("a", 2, 14, 3, 2)]


def test_nothing_to_release(spark):
    out = run_dir(spark, "none")
    releases.release_load(_load(spark), out)
    assert _state(spark, out) == ([], [], [], [])
