"""Headed CSV folders read back to exactly the rows written."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

# Made up for the test: order rows whose text and numbers are hard to keep in CSV.
ODD_TEXT = ["", " ", "  Books", "Books ", "\tHome", "Home\t", "Clothing ", "a,b",
            'say "hi"', '"', "two\nlines", "crlf\r\nline", "trail\r", "Redémarrage", "🚀", None]
ODD_AMOUNTS = [0.1 + 0.2, 1e-300, 99999.99, -12.5, 10.0, 499.99, None, 123456789.123456]


def _rows():
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0, 123456)
    out = []
    for i, text in enumerate(ODD_TEXT):
        amount = ODD_AMOUNTS[i % len(ODD_AMOUNTS)]
        out.append((i, text, f"ORD_{i:04d}", text, text, amount, t0 + dt.timedelta(microseconds=i)))
    out.append((99, "s", None, None, None, None, dt.datetime(1970, 1, 1)))
    return out


def test_order_table_round_trip_on_dirty_rows(spark, odd):
    from cyclewatch.plans import order_plans
    from cyclewatch.sources.tables import read_table

    back = order_plans.write_report_csv(spark, odd)
    table = read_table(spark, odd, "shop_orders")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in table.collect())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_folders_read_back(spark, request, folder):
    from cyclewatch.plans import order_plans

    tables_dir = request.getfixturevalue(folder)
    checked = {r.dataset: r for r in order_plans.order_reports_csv_roundtrip(spark, tables_dir)
               .collect()}
    counts = {r.dataset: r.row_count for r in order_plans.order_report_cycle(spark, tables_dir)
              .collect()}
    assert set(checked) == {"orders", "category_analysis", "customer_analysis"}
    assert all(r.matches for r in checked.values())
    assert {k: r.rows for k, r in checked.items()} == counts
