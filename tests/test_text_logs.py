"""Line numbers of text log files read in many splits. All lines are made up, some damaged on purpose."""

from __future__ import annotations

import pytest

from cyclewatch.sources.text_logs import read_log_files

LINES = [b"first", b"", b"caf\xc3\xa9 \r", b"two\r\r", b"damaged \xff!", b"\r", "🔄 again".encode(), b"x" * 90]


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "10"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_lines_are_numbered_across_splits_in_one_scan(spark, tmp_path, small_splits):
    files = {"a b+c%2.log": LINES * 20, "d.old.log": LINES[:3], "e": LINES[3:] * 3, "empty.log": []}
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"".join(line + b"\n" for line in lines))
    got = read_log_files(spark, str(tmp_path))
    want = [(name.removesuffix(".log"), n, line.removesuffix(b"\r").decode(errors="replace"))
            for name, lines in files.items() for n, line in enumerate(lines, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan text") == 1 and "ReusedExchange" in plan
