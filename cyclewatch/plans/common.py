"""Helpers shared by the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cyclewatch.sources.tables import read_table


def latest_seen(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """The greatest checked_at or shipped_at in the probe and log tables.

    This is the monitor's default ``as_of``: a snapshot taken as soon as the
    last input arrived. One scalar comes back to the driver.
    """
    probes = read_table(spark, tables_dir, "probe_responses").agg(F.max("checked_at"))
    lines = read_table(spark, tables_dir, "app_log_lines").agg(F.max("shipped_at"))
    values = [v for v in (probes.first()[0], lines.first()[0]) if v is not None]
    return max(values) if values else dt.datetime(1970, 1, 1)


def resolve_as_of(spark: SparkSession, tables_dir: str, as_of=None):
    return latest_seen(spark, tables_dir) if as_of is None else as_of
