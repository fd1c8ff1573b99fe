"""Outages of masters and workers that several jobs share.

Jobs on one cluster probe the same status pages. Pooled, their checks show when a page itself
was down, and which failed attempts of any of its jobs fell into that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.retries import ATTEMPT_KEY
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan
from cyclewatch.operators.status import distinct_records

PAGE = ["component", "url"]


def status_pages(registry: DataFrame) -> DataFrame:
    """The master and worker page of every registered job: ``component, url, source``."""
    pages = F.array(*[F.struct(F.lit(c).alias("component"), F.col(f"{c}_url").alias("url"))
                      for c in ("master", "worker")])
    return registry.select(F.explode(pages).alias("p"), "source").select("p.*", "source").where("url IS NOT NULL").distinct()


def page_outages(pages: DataFrame, probes: DataFrame,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per page, its maximal runs of check times at which no job found it healthy.

    ``ended_at`` is the next time at which one did, NULL while there is none.
    """
    healthy = F.col("status") == "healthy"
    times = (distinct_records(probes).join(pages, ["source", "component"])
             .groupBy(*PAGE, F.col("last_check").alias("at"))
             .agg(F.bool_or(healthy).alias("up"), F.count(F.lit(1)).alias("n")))
    scanned = ordered_scan(times, PAGE, ["at"], index="i", last={"last_up": F.col("up")},
                           rows_per_chunk=rows_per_chunk)
    # Down times between the same two up times share the latest up time before them.
    down = (scanned.where("NOT up").groupBy(*PAGE, F.coalesce("last_up", F.lit(0)).alias("last_up"))
            .agg(F.min("at").alias("started_at"), F.max("i").alias("i"), F.sum("n").alias("checks")))
    after = scanned.where("up").select(*PAGE, (F.col("i") - 1).alias("i"), F.col("at").alias("ended_at"))
    return down.join(after, [*PAGE, "i"], "left").select(*PAGE, "started_at", "ended_at", "checks")


def attempts_in_outages(outages: DataFrame, pages: DataFrame, attempts: DataFrame,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """How many failed attempts of a page's jobs began in each of its outages that saw any.

    Outages of a page never overlap, so the only one that can hold an attempt is the latest to begin
    by then. One sweep over outages and attempts in time order finds it, without comparing ranges.
    """
    failed = keep_one(attempts.where("NOT ok").select(*ATTEMPT_KEY, "started_at"), ATTEMPT_KEY)
    begins = outages.select(*PAGE, F.col("started_at").alias("at"), F.lit("").alias("source"),
                            F.lit(None).cast("bigint").alias("seq"), F.struct("started_at", "ended_at").alias("outage"))
    events = begins.unionByName(
        failed.join(pages, "source").select(*PAGE, F.col("started_at").alias("at"), "source", "seq"),
        allowMissingColumns=True).withColumn("is_attempt", F.col("seq").isNotNull())
    swept = ordered_scan(events, PAGE, ["at", "is_attempt", "source", "seq"], maxes={"current": F.col("outage")},
                         rows_per_chunk=rows_per_chunk)
    inside = F.col("is_attempt") & F.col("current").isNotNull() & (
        F.col("current.ended_at").isNull() | (F.col("at") < F.col("current.ended_at")))
    return (swept.where(inside).groupBy(*PAGE, F.col("current.started_at").alias("started_at"))
            .agg(F.count(F.lit(1)).alias("failed_attempts")))


def cluster_outages(registry: DataFrame, probes: DataFrame, attempts: DataFrame,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Outages of every registered master and worker page, with its jobs and their failed attempts."""
    pages = status_pages(registry)
    outages = page_outages(pages, probes, rows_per_chunk)
    jobs = pages.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("jobs"))
    hit = attempts_in_outages(outages, pages, attempts, rows_per_chunk)
    return (outages.join(jobs, PAGE).join(hit, [*PAGE, "started_at"], "left")
            .select(*PAGE, "started_at", "ended_at", "checks", "jobs",
                    F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts")))
