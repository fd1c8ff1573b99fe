"""Order cycles from raw deliveries to published reports.

Deliveries come in loads: late, repeated, and cut anywhere, also inside a cycle. Every load
adds its new orders to a keyed table. The cycles it touched are then judged again: one
that is now complete gets its reports, one that is not is held with its number of missing
orders. Other cycles are neither read nor written.

Each run writes its results as a new version, the state of the touched cycles last. That write is what
publishes: readers take the reports of a cycle from the version its latest state came with.
So a run that stops half-way shows nothing, and the next one makes up for it.

=================  =====================================================================
``orders``         every order once, as delivered
``category``       category report per published cycle
``customer``       customer report per published cycle
``quarantine``     invalid orders with the first check that they failed
``cycles``         state per cycle: received and missing orders, published or held
=================  =====================================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from cyclewatch.operators.cycles import ORDERS_PER_CYCLE, cycle_completeness
from cyclewatch.operators.orders import (ORDER_KEY, category_analysis_by_cycle, customer_analysis_by_cycle,
                                         validate_orders)
from cyclewatch.schemas import CATEGORY_REPORT, CUSTOMER_REPORT, SHOP_ORDERS
from cyclewatch.session import materialize, run_dir
from cyclewatch.sources.tables import committed_versions, read_table, write_version
from cyclewatch.streaming.tables import VERSION, append_unseen, near_values_of, read_appended

_CYCLE = StructField("cycle_id", LongType())
CATEGORY = StructType([_CYCLE, *CATEGORY_REPORT.fields])
CUSTOMER = StructType([_CYCLE, *CUSTOMER_REPORT.fields])
QUARANTINE = StructType([*SHOP_ORDERS.fields, StructField("reason", StringType())])
#: ``orders_version`` is the version of ``orders`` up to which a run has looked.
CYCLES = StructType([_CYCLE, StructField("received_orders", LongType()), StructField("missing_orders", LongType()),
                     StructField("complete", BooleanType()), StructField("orders_version", LongType())])


def _next(versions: list[int]) -> int:
    return versions[-1] + 1 if versions else 0


def publish_load(load: DataFrame, out_dir: str, expected: int = ORDERS_PER_CYCLE, more_than: int = 5) -> None:
    """Take in one load of deliveries (columns of ``shop_orders``) and publish what it completes.

    One load is taken in at a time. A load may repeat rows or come again as a whole, which changes nothing.
    """
    spark = load.sparkSession
    loaded = _next(committed_versions(spark, f"{out_dir}/orders"))
    append_unseen(load, f"{out_dir}/orders", SHOP_ORDERS, ORDER_KEY, "cycle_id", loaded)

    runs = committed_versions(spark, f"{out_dir}/cycles")
    seen = -1
    if runs:
        last = spark.read.schema(CYCLES).parquet(f"{out_dir}/cycles/{VERSION}={runs[-1]}")
        seen = last.agg(F.max("orders_version")).first()[0]
    stored = read_appended(spark, f"{out_dir}/orders", SHOP_ORDERS, with_version=True)
    touched = materialize(stored.where(F.col(VERSION) > seen).select("cycle_id").distinct())
    if touched.isEmpty():
        return
    orders = materialize(stored.drop(VERSION).where(near_values_of(touched, "cycle_id"))
                         .join(touched, "cycle_id", "left_semi"))
    state = materialize(cycle_completeness(orders, expected).select(
        *[F.lit(loaded).cast("bigint").alias(c) if c == "orders_version" else c for c in CYCLES.names]))
    checked = validate_orders(orders)
    valid = checked.where("valid").join(state.where("complete").select("cycle_id"), "cycle_id", "left_semi")
    results = {"category": category_analysis_by_cycle(valid).select(*CATEGORY.names),
               "customer": customer_analysis_by_cycle(valid, more_than).select(*CUSTOMER.names),
               "quarantine": checked.where("NOT valid").select(*QUARANTINE.names),
               "cycles": state}  # last: it makes the others current
    for name, rows in results.items():
        write_version(rows, f"{out_dir}/{name}", _next(runs))


def cycle_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest state of every cycle, with the version it came with."""
    fields = [*CYCLES.names[1:4], VERSION]
    return (read_appended(spark, f"{out_dir}/cycles", CYCLES, with_version=True).groupBy("cycle_id")
            .agg(F.max_by(F.struct(*fields), VERSION).alias("r"))
            .select("cycle_id", *[F.col(f"r.{field}").alias(field) for field in fields]))


def held_cycles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cycles held back, with the number of orders that they lack."""
    return cycle_states(spark, out_dir).where("NOT complete").select("cycle_id", "received_orders", "missing_orders")


def _current(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    rows = read_appended(spark, f"{out_dir}/{name}", schema, with_version=True)
    return rows.join(cycle_states(spark, out_dir).select("cycle_id", VERSION), ["cycle_id", VERSION], "left_semi").drop(VERSION)


def quarantined_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Invalid orders of all cycles, held ones included, with the reason."""
    return _current(spark, out_dir, "quarantine", QUARANTINE)


def published_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both reports of every published cycle: a row per cycle, ``report`` and ``group_key``."""
    category = _current(spark, out_dir, "category", CATEGORY)
    customer = _current(spark, out_dir, "customer", CUSTOMER).withColumn("max_amount", F.lit(None).cast("double"))
    both = [rows.select("cycle_id", F.lit(report).alias("report"), F.col(key).alias("group_key"),
                        "total_orders", "avg_amount", "max_amount")
            for report, key, rows in (("category", "product_category", category), ("customer", "customer_id", customer))]
    return both[0].union(both[1])


def publish_complete_cycles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            expected: int = ORDERS_PER_CYCLE) -> DataFrame:
    """Take in all stored deliveries as one load; the reports of every complete cycle."""
    out_dir = out_dir or run_dir(spark, "publish_complete_cycles")
    publish_load(read_table(spark, tables_dir, "shop_orders"), out_dir, expected)
    return published_reports(spark, out_dir)


PUBLISH_COMPLETE_CYCLES_SQL = """
WITH orders AS (
  SELECT DISTINCT ON (cycle_id, order_id) * FROM shop_orders),
complete AS (
  SELECT cycle_id FROM orders JOIN (SELECT printf('ORD_%04d', range) AS order_id FROM range(1000)) USING (order_id)
  GROUP BY cycle_id HAVING COUNT(DISTINCT order_id) = 1000),
valid AS (
  SELECT * FROM orders WHERE cycle_id IN (FROM complete)
    AND regexp_full_match(order_id, 'ORD_[0-9]{4}') AND regexp_full_match(customer_id, 'CUST_[0-9]{3,}')
    AND product_category IN ('Electronics', 'Clothing', 'Books', 'Home') AND amount BETWEEN 10 AND 500)
SELECT cycle_id, 'category' AS report, product_category AS group_key, COUNT(*) AS total_orders,
       AVG(amount) AS avg_amount, MAX(amount) AS max_amount
FROM valid GROUP BY cycle_id, product_category
UNION ALL
SELECT cycle_id, 'customer', customer_id, COUNT(*), AVG(amount), NULL
FROM valid GROUP BY cycle_id, customer_id HAVING COUNT(*) > 5
"""
