"""Order cycles: completeness, and publishing from loads cut anywhere. All orders are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import cyclewatch.plans.cycle_publisher as publisher
from cyclewatch.operators.cycles import cycle_completeness
from cyclewatch.operators.orders import category_analysis, category_analysis_by_source, customer_spend_history, late_orders
from cyclewatch.schemas import SHOP_ORDERS
from cyclewatch.session import run_dir

AT = dt.datetime(2026, 3, 2, 12)


def _order(cycle: int, number: int, order_id: str | None = None, **changes):
    row = {"cycle_id": cycle, "source": "shop", "order_id": order_id or f"ORD_{number:04}",
           "customer_id": f"CUST_{number % 3:03}", "product_category": ("Books", "Home")[number % 2],
           "amount": 10.0 + number, "ordered_at": AT + dt.timedelta(seconds=number, microseconds=1999)}
    return tuple({**row, **changes}.values())


def _table(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS).repartition(3)


def _sorted(df):
    return sorted(df.collect(), key=str)


def test_completeness_compares_ids_exactly(spark):
    rows = ([_order(1, n) for n in range(20)] * 2
            + [_order(2, n) for n in range(17)]
            + [_order(2, 0, x) for x in ("ORD_017", "ORD_00018", " ORD_0019", "ord_0019", "ORD_0020", "ORD_-001", "ORD_ 17", "ORD_")])
    got = {r.cycle_id: r for r in cycle_completeness(_table(spark, rows), expected=20).collect()}
    assert tuple(got[1]) == (1, 20, 20, 0, True, AT + dt.timedelta(microseconds=1999),
                             AT + dt.timedelta(seconds=19, microseconds=1999), 19_000)
    assert tuple(got[2])[1:5] == (20, 25, 3, False)


def test_ids_over_four_digits_are_expected_unpadded(spark):
    rows = [_order(1, n) for n in range(10_002)]
    assert [r.missing_orders for r in cycle_completeness(_table(spark, rows), expected=10_003).collect()] == [1]


@pytest.fixture(scope="module")
def deliveries():
    rows = [_order(cycle, n) for cycle in range(1, 6) for n in range(30) if (cycle, n) != (4, 7)]
    rows += [_order(5, 0, "ORD_9999"), _order(3, 0)]  # an order too many, and a repeated one
    rows = [r[:5] + (-1.0,) + r[6:] if r[2] == "ORD_0011" else r for r in rows]
    random.Random(4).shuffle(rows)
    return rows


def test_loads_cut_anywhere_end_like_one_load(spark, deliveries):
    one, several = run_dir(spark, "one"), run_dir(spark, "several")
    publisher.publish_load(_table(spark, deliveries), one, expected=30)
    for load in (deliveries[:70], deliveries[70:71], deliveries[:90], deliveries[90:], deliveries[:40]):
        publisher.publish_load(_table(spark, load), several, expected=30)
    for read in (publisher.published_reports, publisher.quarantined_orders, publisher.held_cycles):
        assert _sorted(read(spark, one)) == _sorted(read(spark, several))
    reports = publisher.published_reports(spark, several).collect()
    assert {r.cycle_id for r in reports} == {1, 2, 3, 5}
    for cycle in (1, 2, 3, 5):
        assert sum(r.total_orders for r in reports if r.cycle_id == cycle and r.report == "category") == 29 + (cycle == 5)
    assert [tuple(r) for r in publisher.held_cycles(spark, several).collect()] == [(4, 29, 1)]
    bad = publisher.quarantined_orders(spark, several).collect()
    assert sorted((r.cycle_id, r.order_id, r.reason) for r in bad) == [(c, "ORD_0011", "amount") for c in range(1, 6)]


def test_late_orders_release_a_cycle_and_leave_others_alone(spark, deliveries):
    out = run_dir(spark, "release")
    publisher.publish_load(_table(spark, deliveries), out, expected=30)
    before = {r.cycle_id: r.version for r in publisher.cycle_states(spark, out).collect()}
    publisher.publish_load(_table(spark, [_order(4, 7)]), out, expected=30)
    after = {r.cycle_id: r.version for r in publisher.cycle_states(spark, out).collect()}
    assert {c for c in after if after[c] != before[c]} == {4}
    assert publisher.held_cycles(spark, out).isEmpty()
    assert {r.cycle_id for r in publisher.published_reports(spark, out).collect()} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("stop_at", ["category", "quarantine", "cycles"])
def test_a_stopped_run_shows_nothing_and_is_made_up_for(spark, deliveries, monkeypatch, stop_at):
    out, whole = run_dir(spark, "stopped"), run_dir(spark, "whole")
    publisher.publish_load(_table(spark, deliveries[:100]), out, expected=30)
    before = _sorted(publisher.published_reports(spark, out)), _sorted(publisher.quarantined_orders(spark, out))

    def stop(rows, table, version):
        if table.endswith(stop_at):
            raise OSError("stopped")
        return write(rows, table, version)

    write = publisher.write_version
    monkeypatch.setattr(publisher, "write_version", stop)
    with pytest.raises(OSError):
        publisher.publish_load(_table(spark, deliveries[100:]), out, expected=30)
    assert before == (_sorted(publisher.published_reports(spark, out)), _sorted(publisher.quarantined_orders(spark, out)))
    monkeypatch.setattr(publisher, "write_version", write)
    publisher.publish_load(_table(spark, deliveries[100:]), out, expected=30)
    publisher.publish_load(_table(spark, deliveries), whole, expected=30)
    assert _sorted(publisher.published_reports(spark, out)) == _sorted(publisher.published_reports(spark, whole))


def test_an_empty_load_publishes_nothing(spark):
    out = run_dir(spark, "nothing")
    publisher.publish_load(_table(spark, []), out)
    assert publisher.published_reports(spark, out).isEmpty() and publisher.held_cycles(spark, out).isEmpty()


def test_means_are_exact_and_huge_amounts_have_reports(spark):
    rows = [_order(1, n, amount=a, product_category="Books") for n, a in enumerate((3.0, 3.0, 4.0))]
    assert category_analysis_by_source(_table(spark, rows)).first().avg_amount == 10 / 3
    rows += [_order(1, n, amount=a, product_category="Home") for n, a in enumerate((1e30, 1.0, None))]
    got = {r.product_category: r.avg_amount for r in category_analysis(_table(spark, rows)).collect()}
    assert got == {"Books": 10 / 3, "Home": 5e29}
    assert customer_spend_history(_table(spark, rows)).count() == 3


def test_late_orders_in_any_time_zone(spark):
    at = dt.datetime(2026, 3, 29, 3, 30)  # an hour after clocks change in Paris
    rows = [_order(1, n, ordered_at=at) for n in range(5)] + [_order(1, 9, ordered_at=at - dt.timedelta(hours=3))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = late_orders(_table(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.late_orders, r.max_lag_seconds) for r in got] == [(1, 10_800)]
