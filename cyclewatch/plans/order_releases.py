"""Each job's newest order cycle, released with both its reports at once.

A release has three datasets: the cycle's orders and the category and customer reports over
them. A run writes those of all jobs with news as one version of three headed CSV tables, and
then the list of what it released. That last write makes all three datasets of a job current
together; until then, readers find the former release. Jobs without news keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.orders import ORDER_KEY, report_aggs
from cyclewatch.schemas import CATEGORY_REPORT, CUSTOMER_REPORT, SHOP_ORDERS
from cyclewatch.session import materialize, run_dir
from cyclewatch.sources.csv import read_csv, write_csv
from cyclewatch.sources.tables import committed_versions, read_table, write_version
from cyclewatch.streaming.tables import VERSION, read_appended

_SOURCE, _VERSION = StructField("source", StringType()), StructField(VERSION, LongType())
DATASETS = {"orders": SHOP_ORDERS,
            "category_analysis": StructType([_SOURCE, *CATEGORY_REPORT.fields]),
            "customer_analysis": StructType([_SOURCE, *CUSTOMER_REPORT.fields])}
RELEASES = StructType([_SOURCE, StructField("cycle_id", LongType())])


def current_releases(spark: SparkSession, out_dir: str) -> DataFrame:
    """The released cycle of every job, and the version that holds its datasets."""
    return (read_appended(spark, f"{out_dir}/releases", RELEASES, with_version=True).groupBy("source")
            .agg(F.max_by(F.struct("cycle_id", VERSION), VERSION).alias("r")).select("source", "r.*"))


def _versions(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    schema = DATASETS[dataset]
    if not committed_versions(spark, f"{out_dir}/{dataset}"):
        return spark.createDataFrame([], StructType([*schema.fields, _VERSION]))
    return read_csv(spark, f"{out_dir}/{dataset}", StructType([*schema.fields, _VERSION]))


def read_released(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    """One dataset (a key of ``DATASETS``) of every current release."""
    current = current_releases(spark, out_dir).select("source", VERSION)
    return _versions(spark, out_dir, dataset).join(current, ["source", VERSION], "left_semi").drop(VERSION)


def release_load(load: DataFrame, out_dir: str, more_than: int = 5) -> None:
    """Take in one load of orders and release what is new in each job's newest cycle.

    A cycle may come in several loads: its release then grows. Repeated orders and older cycles change
    nothing. What an earlier run wrote but did not get to release is taken in again.
    """
    spark = load.sparkSession
    stored, released = (committed_versions(spark, f"{out_dir}/{name}") for name in ("orders", "releases"))
    left_over = _versions(spark, out_dir, "orders").where(F.col(VERSION) > (released[-1] if released else -1))
    load = load.select(*SHOP_ORDERS.names).unionByName(left_over.drop(VERSION))
    known = read_released(spark, out_dir, "orders")

    newest = (load.select("source", "cycle_id").union(known.select("source", "cycle_id"))
              .groupBy("source").agg(F.max("cycle_id").alias("cycle_id")))
    fresh = materialize(keep_one(load.join(newest, ["source", "cycle_id"], "left_semi"), ORDER_KEY)
                        .join(known, ORDER_KEY, "left_anti"))
    news = fresh.select("source", "cycle_id").distinct()
    orders = materialize(fresh.unionByName(known.join(news, ["source", "cycle_id"], "left_semi").select(*fresh.columns)))
    if orders.isEmpty():
        return
    version = max([-1, *stored, *released]) + 1
    results = {
        "orders": orders,
        "category_analysis": orders.groupBy("source", "product_category").agg(*report_aggs(True)),
        "customer_analysis": (orders.groupBy("source", "customer_id").agg(*report_aggs(False))
                              .where(F.col("total_orders") > more_than))}
    for name, rows in results.items():
        write_csv(rows.select(*DATASETS[name].names).repartition("source"), f"{out_dir}/{name}/{VERSION}={version}")
    write_version(news, f"{out_dir}/releases", version)


def released_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per job: the released cycle, and the rows of its three datasets as readers find them."""
    out = current_releases(spark, out_dir).select("source", "cycle_id")
    for dataset, count in (("orders", "orders"), ("category_analysis", "category_rows"), ("customer_analysis", "customer_rows")):
        rows = read_released(spark, out_dir, dataset).groupBy("source").agg(F.count(F.lit(1)).alias(count))
        out = out.join(rows, "source", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return out


def release_order_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Release every job's newest cycle from all stored orders, taken in as one load."""
    out_dir = out_dir or run_dir(spark, "release_order_reports")
    release_load(read_table(spark, tables_dir, "shop_orders"), out_dir)
    return released_counts(spark, out_dir)


RELEASE_ORDER_REPORTS_SQL = """
WITH orders AS (SELECT DISTINCT ON (cycle_id, order_id) * FROM shop_orders),
newest AS (
  SELECT * FROM orders QUALIFY cycle_id = MAX(cycle_id) OVER (PARTITION BY source)),
busy AS (
  SELECT source, customer_id FROM newest GROUP BY source, customer_id HAVING COUNT(*) > 5)
SELECT source, MAX(cycle_id) AS cycle_id, COUNT(*) AS orders,
       COUNT(DISTINCT COALESCE(product_category, chr(0) || 'null')) AS category_rows,
       (SELECT COUNT(*) FROM busy b WHERE b.source = n.source) AS customer_rows
FROM newest n GROUP BY source
"""
