"""Declared schemas of the input tables.

Inputs are always read with these schemas, so a file with a missing or
retyped column fails at read time instead of producing wrong results.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FLEET_SOURCES = _schema(
    ("source", StringType()), ("environment", StringType()), ("team", StringType()),
    ("master_url", StringType()), ("worker_url", StringType()), ("log_path", StringType()),
    ("registered_at", TimestampNTZType()), ("tags", ArrayType(StringType())))

APP_LOG_LINES = _schema(
    ("source", StringType()), ("seq", LongType()), ("line", StringType()),
    ("shipped_at", TimestampNTZType()))

PROBE_RESPONSES = _schema(
    ("source", StringType()), ("component", StringType()), ("seq", LongType()),
    ("checked_at", TimestampNTZType()), ("http_status", IntegerType()), ("body", StringType()),
    ("elapsed_ms", IntegerType()))

JOB_ATTEMPTS = _schema(
    ("source", StringType()), ("seq", LongType()), ("started_at", TimestampNTZType()),
    ("ok", BooleanType()), ("error", StringType()), ("duration_ms", LongType()))

SHOP_ORDERS = _schema(
    ("cycle_id", LongType()), ("source", StringType()), ("order_id", StringType()),
    ("customer_id", StringType()), ("product_category", StringType()), ("amount", DoubleType()),
    ("ordered_at", TimestampNTZType()))

# The shared order table that conform_orders reshapes.
ORDERS = _schema(
    ("o_orderkey", LongType()), ("o_custkey", LongType()), ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()), ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()))

# The job's own order shape: five columns, amount in cents as a double.
JOB_ORDERS = _schema(
    ("order_id", StringType()), ("customer_id", StringType()),
    ("product_category", StringType()), ("amount", DoubleType()),
    ("timestamp", TimestampNTZType()))

# Lines read from plain text log files.
LOG_FILE_LINES = _schema(("source", StringType()), ("seq", LongType()), ("line", StringType()))

TABLES: dict[str, StructType] = {
    "fleet_sources": FLEET_SOURCES,
    "app_log_lines": APP_LOG_LINES,
    "probe_responses": PROBE_RESPONSES,
    "job_attempts": JOB_ATTEMPTS,
    "shop_orders": SHOP_ORDERS,
    "orders": ORDERS,
}

# Output tables that are written and read back, or kept as streaming state.
CATEGORY_REPORT = _schema(
    ("product_category", StringType()), ("total_orders", LongType()),
    ("avg_amount", DoubleType()), ("max_amount", DoubleType()))

CUSTOMER_REPORT = _schema(
    ("customer_id", StringType()), ("total_orders", LongType()), ("avg_amount", DoubleType()))

STATUS_RECORD = _schema(
    ("source", StringType()), ("component", StringType()), ("seq", LongType()),
    ("status", StringType()), ("last_check", TimestampNTZType()),
    ("workers", LongType()), ("running_apps", LongType()), ("completed_apps", LongType()),
    ("cores", LongType()), ("memory", LongType()), ("cores_used", LongType()),
    ("memory_used", LongType()))
