"""Order reports: the job's two aggregations and the checks around them.

Categories and customers are compared exactly as stored: case, spaces and
other Unicode make different groups, and NULL is a group of its own. Means
are exact: amounts are summed as decimals, so the result does not depend on
how rows are split over tasks, then divided by the count of non-NULL amounts.
Amounts too large for that (or NaN) are summed apart, as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.time import micros, whole_seconds_between
from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan

ORDER_KEY = ["cycle_id", "order_id"]
# Decimal used for order-independent sums of amounts; a sum of it holds ten more digits.
EXACT = "decimal(28,9)"
# The product categories the order job generates.
CATEGORIES = ("Electronics", "Clothing", "Books", "Home")


def sum_parts(col: str) -> tuple[Column, Column]:
    """Two sums that make up the whole: amounts that fit a decimal, exactly, and all others."""
    exact = F.col(col).try_cast(EXACT)
    return F.sum(exact), F.sum(F.when(exact.isNull(), F.col(col)))


def whole_sum(exact: Column, others: Column) -> Column:
    """The double that both parts of a sum make; NULL if neither has a value."""
    return F.coalesce(exact.cast("double") + others, exact.cast("double"), others)


def exact_sum(col: str) -> Column:
    return whole_sum(*sum_parts(col))


def exact_mean(col: str) -> Column:
    """Mean of the non-NULL values, NULL when there are none."""
    return F.try_divide(exact_sum(col), F.count(col))


def report_aggs(with_max: bool) -> list[Column]:
    aggs = [F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            exact_mean("amount").alias("avg_amount")]
    if with_max:
        aggs.append(F.max("amount").alias("max_amount"))
    return aggs


def category_analysis(orders: DataFrame) -> DataFrame:
    """Per product category: total_orders, avg_amount, max_amount, busiest first.

    total_orders counts every row, NULL amounts included; ties are ordered by
    category so the output order is stable.
    """
    return (orders.groupBy("product_category").agg(*report_aggs(True))
            .orderBy(F.col("total_orders").desc(), F.col("product_category").asc_nulls_first()))


def customer_analysis(orders: DataFrame, more_than: int = 5) -> DataFrame:
    """Per customer with more than ``more_than`` orders: total_orders, avg_amount."""
    return (orders.groupBy("customer_id").agg(*report_aggs(False))
            .filter(F.col("total_orders") > more_than)
            .orderBy(F.col("total_orders").desc(), F.col("customer_id").asc_nulls_first()))


def category_analysis_by_cycle(orders: DataFrame) -> DataFrame:
    """The category report of every cycle: one row per (cycle_id, category)."""
    return orders.groupBy("cycle_id", "product_category").agg(*report_aggs(True))


def customer_analysis_by_cycle(orders: DataFrame, more_than: int = 5) -> DataFrame:
    """The customer report of every cycle: customers with more than ``more_than`` orders."""
    return (orders.groupBy("cycle_id", "customer_id").agg(*report_aggs(False))
            .filter(F.col("total_orders") > more_than))


def category_analysis_by_source(orders: DataFrame) -> DataFrame:
    """The category report per generating job, with the number of cycles behind it."""
    exact, others = sum_parts("amount")
    per_cycle = (orders.groupBy("source", "product_category", "cycle_id")
                 .agg(F.count(F.lit(1)).alias("_n"),
                      exact.alias("_sum"), others.alias("_others"),
                      F.count("amount").alias("_cnt"),
                      F.max("amount").alias("_max")))
    return (per_cycle.groupBy("source", "product_category")
            .agg(F.sum("_n").cast("bigint").alias("total_orders"),
                 F.try_divide(whole_sum(F.sum("_sum"), F.sum("_others")), F.sum("_cnt")).alias("avg_amount"),
                 F.max("_max").alias("max_amount"),
                 F.count(F.lit(1)).cast("bigint").alias("cycles")))


def cycle_report_sizes(orders: DataFrame, more_than: int = 5) -> DataFrame:
    """Per cycle: order rows, NULL amounts, and the row counts of both reports."""
    per_customer = (orders.groupBy("cycle_id", "customer_id")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.count_if(F.col("amount").isNull()).alias("_nulls"),
                         F.min("ordered_at").alias("_first"),
                         F.max("ordered_at").alias("_last"),
                         F.max("source").alias("_source")))
    per_cycle = (per_customer.groupBy("cycle_id")
                 .agg(F.max("_source").alias("source"),
                      F.sum("_n").cast("bigint").alias("order_rows"),
                      F.sum("_nulls").cast("bigint").alias("null_amounts"),
                      F.count_if(F.col("_n") > more_than).cast("bigint").alias("customer_rows"),
                      F.min("_first").alias("first_ordered_at"),
                      F.max("_last").alias("last_ordered_at")))
    categories = (orders.groupBy("cycle_id", "product_category").agg(F.lit(1).alias("_one"))
                  .groupBy("cycle_id").agg(F.count(F.lit(1)).cast("bigint").alias("category_rows")))
    return per_cycle.join(categories, "cycle_id").select(
        "cycle_id", "source", "order_rows", "null_amounts", "category_rows", "customer_rows",
        "first_ordered_at", "last_ordered_at")


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per (cycle_id, order_id); repeated deliveries are identical rows."""
    return keep_one(orders, ORDER_KEY)


def validate_orders(orders: DataFrame, categories=CATEGORIES,
                    low: float = 10.0, high: float = 500.0) -> DataFrame:
    """Every row with ``valid`` and the first failed check as ``reason``."""
    amount = F.col("amount")
    reason = (F.when(~F.coalesce(F.col("order_id").rlike(r"^ORD_[0-9]{4}\z"), F.lit(False)),
                     F.lit("order_id"))
              .when(~F.coalesce(F.col("customer_id").rlike(r"^CUST_[0-9]{3,}\z"), F.lit(False)),
                    F.lit("customer_id"))
              .when(~F.coalesce(F.col("product_category").isin(*categories), F.lit(False)),
                    F.lit("product_category"))
              .when(amount.isNull() | (amount < low) | (amount > high), F.lit("amount")))
    return orders.select("*", reason.isNull().alias("valid"), reason.alias("reason"))


def _padded(prefix: str, width: int, key: str) -> Column:
    fmt = f"{prefix}%0{width}d"
    return F.when(F.col(key).isNotNull(), F.format_string(fmt, F.col(key)))


def conform_orders(orders: DataFrame) -> DataFrame:
    """Shape the shared ``orders`` table as the job's orders.

    order_id is ORD_ and the key padded to four digits, customer_id CUST_ and
    the customer key padded to three (wider keys are kept whole); amount is
    rounded to cents, halves to even; a NULL key gives a NULL id.
    """
    return orders.select(
        _padded("ORD_", 4, "o_orderkey").alias("order_id"),
        _padded("CUST_", 3, "o_custkey").alias("customer_id"),
        F.col("o_orderpriority").alias("product_category"),
        F.bround("o_totalprice", 2).alias("amount"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("timestamp"))


def generate_orders(spark, at, n: int = 1000, customers: int = 100,
                    categories=CATEGORIES, amount_range=(10, 500), seed: int = 42) -> DataFrame:
    """A reproducible cycle of ``n`` orders in the job's shape.

    Draws come from ``md5("<seed>:<field>:<row>")``, so the rows do not depend
    on how ``spark.range`` is partitioned. Amounts are whole cents.
    """
    low_c, high_c = int(amount_range[0] * 100), int(amount_range[1] * 100)

    def draw(field: str) -> Column:
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string")))
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")

    cats = F.array(*[F.lit(c) for c in categories])
    return spark.range(n).select(
        ((F.lit(low_c) + F.pmod(draw("amount"), F.lit(high_c - low_c + 1))) / F.lit(100))
        .cast("double").alias("amount"),
        F.format_string("CUST_%03d", F.lit(1) + F.pmod(draw("customer"), F.lit(customers)))
        .alias("customer_id"),
        F.format_string("ORD_%04d", F.col("id")).alias("order_id"),
        F.element_at(cats, (F.pmod(draw("category"), F.lit(len(categories))) + 1).cast("int"))
        .alias("product_category"),
        F.lit(at).cast("timestamp_ntz").alias("timestamp"))


def late_orders(orders: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per cycle: orders stamped more than ``late_after_s`` before the cycle's start.

    The start is the lower median of the cycle's ordered_at values.
    """
    start_us = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _us)")
    starts = (orders.select("cycle_id", micros("ordered_at").alias("_us")).groupBy("cycle_id")
              .agg(F.timestamp_add("MICROSECOND", start_us.cast("bigint"),
                                   F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("_start")))
    late = (orders.join(starts, "cycle_id")
            .filter(F.col("ordered_at") < F.col("_start") - F.expr(f"INTERVAL {late_after_s} SECONDS")))
    return (late.groupBy("cycle_id")
            .agg(F.max("source").alias("source"),
                 F.count(F.lit(1)).cast("bigint").alias("late_orders"),
                 F.min("ordered_at").alias("earliest_ordered_at"),
                 F.max("_start").alias("_start"))
            .select("cycle_id", "source", "late_orders", "earliest_ordered_at",
                    whole_seconds_between("earliest_ordered_at", "_start").alias("max_lag_seconds")))


def top_customers_by_category(orders: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the ``k`` customers with most orders (ties by customer_id)."""
    counts = (orders.filter(F.col("product_category").isNotNull())
              .groupBy("product_category", "customer_id")
              .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"),
                   exact_sum("amount").alias("total_amount")))
    ranking = Window.partitionBy("product_category").orderBy(
        F.col("order_count").desc(), F.col("customer_id").asc_nulls_first())
    return (counts.withColumn("rank", F.row_number().over(ranking).cast("int"))
            .filter(F.col("rank") <= k)
            .select("product_category", "rank", "customer_id", "order_count", "total_amount"))


def approx_category_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact count and approximate 50th and 90th percentile amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (orders.filter(F.col("amount").isNotNull()).groupBy("product_category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
            .select("product_category", "orders",
                    F.col("_q")[0].alias("p50_amount"), F.col("_q")[1].alias("p90_amount")))


def approx_distinct_customers_by_cycle(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cycle: exact row count and an HyperLogLog++ estimate of distinct customers."""
    return (orders.groupBy("cycle_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_rows"),
                 F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")))


def approx_hot_customers(orders: DataFrame, share: float = 0.05) -> DataFrame:
    """Customers with at least ``share`` of all distinct orders, with their share.

    Counts are exact (a partial aggregate per task, then one row per customer),
    which satisfies any tolerance; only the threshold is applied to them.
    """
    distinct = keep_one(orders.select(*ORDER_KEY, "customer_id"), ORDER_KEY)
    per_customer = distinct.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_customer.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return per_customer.select("customer_id", F.lit(0.0).alias("share_est")).limit(0)
    return (per_customer.filter(F.col("_n") >= F.lit(share * total))
            .select("customer_id", (F.col("_n") / F.lit(total)).alias("share_est")))


def customer_spend_history(orders: DataFrame,
                           rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per customer and cycle: orders and spend, with running totals over cycles."""
    exact, others = sum_parts("amount")
    per_cycle = (orders.groupBy("customer_id", "cycle_id")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                      F.coalesce(exact, F.lit(0)).alias("_spend"), F.coalesce(others, F.lit(0.0)).alias("_others")))
    running = ordered_scan(per_cycle, ["customer_id"], ["cycle_id"],
                           sums={"running_orders": F.col("orders"),
                                 "_running_spend": F.col("_spend"), "_running_others": F.col("_others")},
                           rows_per_chunk=rows_per_chunk)
    return running.select("customer_id", "cycle_id", "orders",
                          whole_sum(F.col("_spend"), F.col("_others")).alias("spend"),
                          F.col("running_orders").cast("bigint").alias("running_orders"),
                          whole_sum(F.col("_running_spend"), F.col("_running_others")).alias("running_spend"))
