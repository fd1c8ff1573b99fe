"""Order report plans over ``shop_orders`` and the shared ``orders`` table."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cyclewatch.operators import orders as ops
from cyclewatch.operators.cycles import cycle_completeness as completeness
from cyclewatch.schemas import CATEGORY_REPORT, CUSTOMER_REPORT, SHOP_ORDERS
from cyclewatch.session import run_dir
from cyclewatch.sources.csv import read_csv, write_csv
from cyclewatch.sources.tables import read_table, write_split


def _shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def category_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category report over every order row, busiest category first."""
    return ops.category_analysis(_shop(spark, tables_dir))


def customer_analysis(spark: SparkSession, tables_dir: str, more_than: int = 5) -> DataFrame:
    """Customer report: customers with more than ``more_than`` orders, busiest first."""
    return ops.customer_analysis(_shop(spark, tables_dir), more_than)


def _write_per_cycle(report: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write one report folder per cycle of ``orders``; rewriting a cycle replaces only that cycle.

    A cycle without report rows gets a row of NULLs, so that it replaces an older report
    too; reading leaves such rows out.
    """
    schema = report.schema
    report = report.join(orders.select("cycle_id").distinct(), "cycle_id", "right")
    (report.repartition("cycle_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("cycle_id").parquet(out_dir))
    return report.sparkSession.read.schema(schema).parquet(out_dir).where("total_orders IS NOT NULL")


def category_analysis_by_cycle(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Category report of every cycle, kept as a history partitioned by cycle."""
    out_dir = out_dir or run_dir(spark, "category_analysis_by_cycle")
    orders = _shop(spark, tables_dir)
    written = _write_per_cycle(ops.category_analysis_by_cycle(orders), orders, out_dir)
    return written.select("cycle_id", "product_category", "total_orders", "avg_amount",
                          "max_amount")


def customer_analysis_by_cycle(spark: SparkSession, tables_dir: str, more_than: int = 5,
                               out_dir: str | None = None) -> DataFrame:
    """Customer report of every cycle, kept as a history partitioned by cycle."""
    out_dir = out_dir or run_dir(spark, "customer_analysis_by_cycle")
    orders = _shop(spark, tables_dir)
    report = ops.customer_analysis_by_cycle(orders, more_than)
    written = _write_per_cycle(report, orders, out_dir)
    return written.select("cycle_id", "customer_id", "total_orders", "avg_amount")


def category_analysis_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category report split by the job that generated the orders."""
    return ops.category_analysis_by_source(_shop(spark, tables_dir))


def cycle_report_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle: its order rows and the row counts of both reports."""
    return ops.cycle_report_sizes(_shop(spark, tables_dir))


def cycle_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle: expected against received orders, and the time from first to last."""
    return completeness(_shop(spark, tables_dir))


def dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each (cycle_id, order_id)."""
    return ops.dedupe_orders(_shop(spark, tables_dir))


def validate_orders(spark: SparkSession, tables_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Check every order row; write clean rows and quarantined rows with a reason."""
    out_dir = out_dir or run_dir(spark, "validate_orders")
    checked = ops.validate_orders(_shop(spark, tables_dir))
    write_split(checked.withColumn("_bad", ~F.col("valid")), "_bad", out_dir)
    return (spark.read.parquet(out_dir)
            .select("cycle_id", "order_id", "customer_id", "product_category", "amount",
                    "valid", "reason"))


def conform_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared orders table in the job's order shape."""
    return ops.conform_orders(read_table(spark, tables_dir, "orders"))


def late_orders(spark: SparkSession, tables_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per cycle, orders stamped more than an hour before the cycle's start."""
    return ops.late_orders(_shop(spark, tables_dir), late_after_s)


def top_customers_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest customers of every category."""
    return ops.top_customers_by_category(_shop(spark, tables_dir), k)


def approx_category_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile amount per category."""
    return ops.approx_category_amount_quantiles(_shop(spark, tables_dir))


def approx_distinct_customers_by_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per cycle."""
    return ops.approx_distinct_customers_by_cycle(_shop(spark, tables_dir))


def approx_hot_customers(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """Customers holding at least ``share`` of all orders."""
    return ops.approx_hot_customers(_shop(spark, tables_dir), share)


def customer_spend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and cycle: orders, spend and running totals."""
    return ops.customer_spend_history(_shop(spark, tables_dir))


def greatest_cycle(orders: DataFrame) -> int | None:
    return orders.agg(F.max("cycle_id")).first()[0]


REPORT_DATASETS = ("orders", "category_analysis", "customer_analysis")


def _count_and_write(df: DataFrame, path: str) -> int:
    """Write ``df`` as a headed CSV folder and return the rows written.

    The count is an observed metric of the write itself, attached last so it
    sees each row once, instead of a second job that recomputes the input.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def run_order_reports(orders: DataFrame, out_dir: str, more_than: int = 5) -> DataFrame:
    """One cycle of the order job: write the orders and both reports, count each.

    The three folders ``orders``, ``category_analysis`` and
    ``customer_analysis`` under ``out_dir`` are replaced. The cycle's rows
    are persisted for the three writes, so the input is scanned once.
    """
    spark = orders.sparkSession
    cached = orders.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {
            "orders": cached,
            "category_analysis": ops.category_analysis(cached),
            "customer_analysis": ops.customer_analysis(cached, more_than),
        }
        counts = [(name, _count_and_write(df, f"{out_dir}/{name}"))
                  for name, df in reports.items()]
    finally:
        cached.unpersist()
    return spark.createDataFrame(counts, "dataset string, row_count bigint")


def order_report_cycle(spark: SparkSession, tables_dir: str, cycle_id: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Run one cycle of the order job (default: the latest cycle) and report row counts."""
    shop = _shop(spark, tables_dir)
    cycle_id = greatest_cycle(shop) if cycle_id is None else cycle_id
    out_dir = out_dir or run_dir(spark, "order_report_cycle")
    return run_order_reports(shop.filter(F.col("cycle_id") == F.lit(cycle_id)), out_dir)


def write_report_csv(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Write every order row to a headed CSV folder and read it back by header."""
    out_dir = out_dir or run_dir(spark, "write_report_csv")
    write_csv(_shop(spark, tables_dir), out_dir)
    return read_csv(spark, out_dir, SHOP_ORDERS)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same multiset of rows.

    Both differences are computed on the cluster (EXCEPT ALL compares NULLs
    as equal); only whether any mismatching row exists reaches the driver.
    """
    return a.exceptAll(b).unionByName(b.exceptAll(a)).isEmpty()


def order_reports_csv_roundtrip(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Read the order job's three CSV folders back with declared schemas and check them.

    The latest cycle is written by :func:`order_report_cycle`; each folder is
    then read the way a downstream consumer would, binding columns by header
    name, and compared with what the writer produced.
    """
    out_dir = out_dir or run_dir(spark, "order_reports_csv_roundtrip")
    shop = _shop(spark, tables_dir)
    cycle = shop.filter(F.col("cycle_id") == F.lit(greatest_cycle(shop)))
    run_order_reports(cycle, out_dir)
    expected = {"orders": (cycle, SHOP_ORDERS),
                "category_analysis": (ops.category_analysis(cycle), CATEGORY_REPORT),
                "customer_analysis": (ops.customer_analysis(cycle), CUSTOMER_REPORT)}
    checked = []
    for name, (produced, schema) in expected.items():
        back = read_csv(spark, f"{out_dir}/{name}", schema)
        checked.append((name, back.count(),
                        same_rows(produced.select(*schema.fieldNames()), back)))
    return spark.createDataFrame(checked, "dataset string, rows bigint, matches boolean")


# Reference SQL over views named after the input tables. Each states what
# the plan of the same name returns; the tests compare the two.

CATEGORY_ANALYSIS_SQL = """
SELECT product_category, COUNT(*) AS total_orders, AVG(amount) AS avg_amount,
       MAX(amount) AS max_amount
FROM shop_orders GROUP BY product_category
"""

CUSTOMER_ANALYSIS_SQL = """
SELECT customer_id, COUNT(*) AS total_orders, AVG(amount) AS avg_amount
FROM shop_orders GROUP BY customer_id HAVING COUNT(*) > 5
"""

CATEGORY_ANALYSIS_BY_CYCLE_SQL = """
SELECT cycle_id, product_category, COUNT(*) AS total_orders, AVG(amount) AS avg_amount,
       MAX(amount) AS max_amount
FROM shop_orders GROUP BY cycle_id, product_category
"""

CUSTOMER_ANALYSIS_BY_CYCLE_SQL = """
SELECT cycle_id, customer_id, COUNT(*) AS total_orders, AVG(amount) AS avg_amount
FROM shop_orders GROUP BY cycle_id, customer_id HAVING COUNT(*) > 5
"""

CATEGORY_ANALYSIS_BY_SOURCE_SQL = """
SELECT source, product_category, COUNT(*) AS total_orders, AVG(amount) AS avg_amount,
       MAX(amount) AS max_amount, COUNT(DISTINCT cycle_id) AS cycles
FROM shop_orders GROUP BY source, product_category
"""

CYCLE_REPORT_SIZES_SQL = """
WITH per_customer AS (
  SELECT cycle_id, customer_id, COUNT(*) AS n FROM shop_orders GROUP BY cycle_id, customer_id)
SELECT o.cycle_id, MAX(o.source) AS source, COUNT(*) AS order_rows,
       COUNT(*) - COUNT(o.amount) AS null_amounts,
       COUNT(DISTINCT COALESCE(o.product_category, chr(0) || 'null')) AS category_rows,
       (SELECT COUNT(*) FROM per_customer p WHERE p.cycle_id = o.cycle_id AND p.n > 5)
         AS customer_rows,
       MIN(o.ordered_at) AS first_ordered_at, MAX(o.ordered_at) AS last_ordered_at
FROM shop_orders o GROUP BY o.cycle_id
"""

CYCLE_COMPLETENESS_SQL = """
WITH expected AS (SELECT printf('ORD_%04d', range) AS order_id FROM range(1000)),
missing AS (
  SELECT cycle_id, COUNT(*) AS n
  FROM (SELECT c.cycle_id, e.order_id FROM (SELECT DISTINCT cycle_id FROM shop_orders) c CROSS JOIN expected e
        EXCEPT SELECT cycle_id, order_id FROM shop_orders)
  GROUP BY cycle_id)
SELECT o.cycle_id, 1000 AS expected_orders, COUNT(DISTINCT order_id) AS received_orders,
       COALESCE(MAX(n), 0) AS missing_orders, MAX(n) IS NULL AS complete,
       MIN(ordered_at) AS first_ordered_at, MAX(ordered_at) AS last_ordered_at,
       CAST(floor((epoch_us(MAX(ordered_at)) - epoch_us(MIN(ordered_at))) / 1000) AS BIGINT) AS span_ms
FROM shop_orders o LEFT JOIN missing m ON o.cycle_id IS NOT DISTINCT FROM m.cycle_id
GROUP BY o.cycle_id
"""

DEDUPE_ORDERS_SQL = """
SELECT DISTINCT cycle_id, source, order_id, customer_id, product_category, amount, ordered_at
FROM shop_orders
"""

TOP_CUSTOMERS_BY_CATEGORY_SQL = """
WITH counted AS (
  SELECT product_category, customer_id, COUNT(*) AS order_count, SUM(amount) AS total_amount
  FROM shop_orders WHERE product_category IS NOT NULL
  GROUP BY product_category, customer_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_category
                               ORDER BY order_count DESC, customer_id) AS rank
  FROM counted)
SELECT product_category, CAST(rank AS INTEGER) AS rank, customer_id, order_count, total_amount
FROM ranked WHERE rank <= 10
"""

CUSTOMER_SPEND_HISTORY_SQL = """
WITH per_cycle AS (
  SELECT customer_id, cycle_id, COUNT(*) AS orders, COALESCE(SUM(amount), 0.0) AS spend
  FROM shop_orders GROUP BY customer_id, cycle_id)
SELECT customer_id, cycle_id, orders, spend,
       SUM(orders) OVER (PARTITION BY customer_id ORDER BY cycle_id) AS running_orders,
       SUM(spend) OVER (PARTITION BY customer_id ORDER BY cycle_id) AS running_spend
FROM per_cycle
"""

LATE_ORDERS_SQL = """
WITH ranked AS (
  SELECT cycle_id, source, ordered_at,
         ROW_NUMBER() OVER (PARTITION BY cycle_id ORDER BY ordered_at) AS pos,
         COUNT(*) OVER (PARTITION BY cycle_id) AS n
  FROM shop_orders),
starts AS (
  SELECT cycle_id, MAX(CASE WHEN pos = (n + 1) // 2 THEN ordered_at END) AS started
  FROM ranked GROUP BY cycle_id)
SELECT o.cycle_id, MAX(o.source) AS source, COUNT(*) AS late_orders,
       MIN(o.ordered_at) AS earliest_ordered_at,
       CAST(floor((epoch_us(MIN(s.started)) - epoch_us(MIN(o.ordered_at))) / 1e6) AS BIGINT)
         AS max_lag_seconds
FROM shop_orders o JOIN starts s ON o.cycle_id = s.cycle_id
WHERE epoch_us(s.started) - epoch_us(o.ordered_at) > 3600000000
GROUP BY o.cycle_id
"""

VALIDATE_ORDERS_SQL = """
WITH r AS (
  SELECT *, CASE
    WHEN NOT COALESCE(regexp_full_match(order_id, 'ORD_[0-9]{4}'), false) THEN 'order_id'
    WHEN NOT COALESCE(regexp_full_match(customer_id, 'CUST_[0-9]{3,}'), false)
      THEN 'customer_id'
    WHEN NOT COALESCE(product_category IN ('Electronics', 'Clothing', 'Books', 'Home'), false)
      THEN 'product_category'
    WHEN amount IS NULL OR amount < 10.0 OR amount > 500.0 THEN 'amount' END AS reason
  FROM shop_orders)
SELECT cycle_id, order_id, customer_id, product_category, amount, reason IS NULL AS valid,
       reason
FROM r
"""

CONFORM_ORDERS_SQL = """
SELECT CASE WHEN o_orderkey IS NOT NULL THEN printf('ORD_%04d', o_orderkey) END AS order_id,
       CASE WHEN o_custkey IS NOT NULL THEN printf('CUST_%03d', o_custkey) END AS customer_id,
       o_orderpriority AS product_category, round_even(o_totalprice, 2) AS amount,
       CAST(o_orderdate AS TIMESTAMP) AS timestamp
FROM orders
"""
