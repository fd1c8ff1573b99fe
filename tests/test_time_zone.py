"""Times without a zone mean the same in every session, also in hours that some zone skips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclewatch.functions.text import parsed_log_time
from cyclewatch.functions.time import hour_of, micros, whole_seconds_between


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_skipped_hour(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([("2026-03-08 02:30:00,125 - INFO - made up",),
                                      ("2026-02-30 02:30:00,125 - INFO - made up",)], "line string")
        at, midnight = parsed_log_time("line"), F.expr("TIMESTAMP_NTZ'2026-03-08 00:00:00'")
        good, bad = rows.select(at.alias("at"), hour_of(at).alias("hour"), micros(at).alias("us"),
                                whole_seconds_between(midnight, at).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert good.at == dt.datetime(2026, 3, 8, 2, 30, 0, 125_000)
    assert good.hour == dt.datetime(2026, 3, 8, 2)
    assert good.us == (good.at - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert good.s == 9000
    assert tuple(bad) == (None, None, None, None)
