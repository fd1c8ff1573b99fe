"""What on-call staff and service-level reports ask of a job: its incidents and its uptime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.time import micros
from cyclewatch.operators.retries import recovery_times
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan
from cyclewatch.operators.status import distinct_records, health_intervals

#: Kinds of trouble; of several that start together, the first names the incident.
SIGNALS = ("master", "worker", "attempts")
DAY_US = 86_400_000_000


def troubles(probes: DataFrame, attempts: DataFrame,
             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Unhealthy intervals of both components and failure streaks: ``source, kind, id, start, end, failures``."""
    unhealthy = health_intervals(probes, rows_per_chunk).where("status = 'unhealthy'").select(
        "source", F.when(F.col("component") == "master", 0).otherwise(1).alias("kind"), F.col("start_seq").alias("id"),
        F.col("started_at").alias("start"), F.col("ended_at").alias("end"), F.lit(0).cast("bigint").alias("failures"))
    streaks = recovery_times(attempts, rows_per_chunk=rows_per_chunk).select(
        "source", F.lit(2).alias("kind"), F.col("first_seq").alias("id"), F.col("failed_at").alias("start"),
        F.col("recovered_at").alias("end"), "failures")
    return unhealthy.union(streaks).withColumn("end", F.when(F.col("end").isNotNull(), F.greatest("start", "end")))


def job_incidents(probes: DataFrame, attempts: DataFrame,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Overlapping and touching troubles of a job merged into incidents.

    Every trouble opens at its start and closes at its end, if it has one. An incident lasts as long
    as any trouble is open, so it ends where the running count of open ones is back at zero.
    """
    own = troubles(probes, attempts, rows_per_chunk)
    moments = F.array(F.struct(F.col("start").alias("at"), F.lit(0).alias("closes")),
                      F.struct(F.col("end").alias("at"), F.lit(1).alias("closes")))
    events = own.select("*", F.explode(moments).alias("m")).select(*own.columns, "m.*").where("at IS NOT NULL")
    order = ["at", "closes", "kind", "id"]
    open_ = ordered_scan(events, ["source"], order, sums={"open": 1 - 2 * F.col("closes")}, rows_per_chunk=rows_per_chunk)
    numbered = ordered_scan(open_, ["source"], order, sums={"ended": F.col("open") == 0}, rows_per_chunk=rows_per_chunk)
    first = F.min_by("kind", F.struct("start", "kind"))
    incidents = numbered.where("closes = 0").groupBy("source", "ended").agg(
        F.min("start").alias("started_at"),
        F.when(~F.bool_or(F.col("end").isNull()), F.max("end")).alias("ended_at"),
        F.element_at(F.lit(list(SIGNALS)), first + 1).alias("first_signal"),
        *[F.count_if(F.col("kind") == i).alias(name)
          for i, name in enumerate(("master_troubles", "worker_troubles", "failure_streaks"))],
        F.sum("failures").alias("failures"))
    return incidents.drop("ended")


def daily_cluster_uptime(probes: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per job and day, microseconds with master and worker both healthy, either unhealthy, or one unseen.

    A component keeps the status of its latest record until the next. A job is observed from its
    first record to the latest check of any job, on days without a probe too.
    """
    records = distinct_records(probes).select("source", "component", "seq", "status", F.col("last_check").alias("at"))
    last = probes.agg(F.max("checked_at")).first()[0]
    closing = records.select("source").distinct().select(
        "source", F.lit(None).cast("string"), F.lit((1 << 63) - 1), F.lit(None).cast("string"),
        F.lit(last).cast("timestamp_ntz"))
    order = ["at", "seq", "component"]
    seen = {c: F.when(F.col("component") == c, F.struct("at", "seq", "status")) for c in ("master", "worker")}
    known = ordered_scan(records.union(closing), ["source"], order, maxes=seen, rows_per_chunk=rows_per_chunk)
    master, worker = (F.coalesce(F.col(f"{c}.status"), F.lit("unseen")) for c in ("master", "worker"))
    state = (F.when((master == "unhealthy") | (worker == "unhealthy"), "down")
             .when((master == "healthy") & (worker == "healthy"), "up").otherwise("partial"))
    spans = ordered_scan(known, ["source"], order, previous={"before": F.struct("at", state.alias("state"))},
                         rows_per_chunk=rows_per_chunk).where("before.at < at")
    days = spans.select("source", F.col("before.state").alias("state"), micros("before.at").alias("start"),
                        micros("at").alias("end"),
                        F.explode(F.sequence(F.to_date("before.at"), F.to_date("at"))).alias("day"))
    midnight = F.unix_date("day").cast("bigint") * DAY_US
    inside = F.least("end", midnight + DAY_US) - F.greatest("start", midnight)
    totals = days.withColumn("us", inside).where("us > 0").groupBy("source", "day").agg(*[
        F.coalesce(F.sum(F.when(F.col("state") == s, F.col("us"))), F.lit(0)).alias(f"{s}_us")
        for s in ("up", "down", "partial")])
    return totals.withColumn("availability", F.try_divide("up_us", F.col("up_us") + F.col("down_us")))
