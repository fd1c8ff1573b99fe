"""Fleet views that combine the registry with logs, probes, attempts and orders.

Sources are matched exactly as stored. Each table is first reduced to one
row per source (or per source and day) with a partial aggregate, so the joins
between tables only ever see small, already-aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.text import ERROR_KEYWORDS, contains_any, log_parts, strip_ws
from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.logs import restart_counts_full_history
from cyclewatch.operators.retries import attempt_summary, retry_audit
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan
from cyclewatch.operators.status import status_records


def _source_counts(df: DataFrame, flag: str) -> DataFrame:
    return df.groupBy("source").agg(F.count(F.lit(1)).alias(f"_{flag}"))


def source_presence(lines: DataFrame, probes: DataFrame, attempts: DataFrame,
                    orders: DataFrame) -> DataFrame:
    """Per source seen anywhere: which tables hold it and how many rows in total."""
    parts = {"logs": lines, "probes": probes, "attempts": attempts, "orders": orders}
    tagged = None
    for name, df in parts.items():
        counted = df.groupBy("source").agg(F.count(F.lit(1)).alias("_rows")).select(
            "source", F.lit(name).alias("_table"), "_rows")
        tagged = counted if tagged is None else tagged.unionByName(counted)
    flags = [F.bool_or(F.col("_table") == name).alias(f"in_{name}") for name in parts]
    return tagged.groupBy("source").agg(*flags, F.sum("_rows").cast("bigint").alias("rows"))


def unregistered_sources(fleet: DataFrame, lines: DataFrame, probes: DataFrame,
                         attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Sources found in any table but missing from the registry."""
    seen = source_presence(lines, probes, attempts, orders)
    return seen.join(fleet.select("source"), "source", "left_anti")


def silent_sources(fleet: DataFrame, lines: DataFrame, probes: DataFrame,
                   attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Registered sources with no row in logs, probes, attempts or orders."""
    seen = source_presence(lines, probes, attempts, orders).select("source")
    return (fleet.join(seen, "source", "left_anti")
            .select("source", "environment", "team", "registered_at"))


def normalized_environment(col: str = "environment"):
    """The environment trimmed of white space at both ends and lower-cased."""
    return F.lower(strip_ws(col))


def _per_source_snapshot(snapshot: DataFrame) -> DataFrame:
    def pick(component: str, col: str):
        return F.max(F.when(F.col("component") == component, F.col(col)))
    return snapshot.groupBy("source").agg(
        pick("master", "status").alias("master_status"),
        pick("worker", "status").alias("worker_status"),
        pick("app", "status").alias("app_status"),
        pick("app", "restart_count").alias("restart_count"))


def source_overview(fleet: DataFrame, snapshot: DataFrame, attempts: DataFrame,
                    orders: DataFrame) -> DataFrame:
    """One row per registered source: statuses, restarts, attempt figures, cycles."""
    statuses = _per_source_snapshot(snapshot)
    summary = attempt_summary(attempts).select("source", "attempts", "failures", "give_ups")
    cycles = (orders.groupBy("source", "cycle_id").agg(F.lit(1).alias("_one"))
              .groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("cycles")))
    unknown = F.lit("unknown")
    zero = F.lit(0).cast("bigint")
    return (fleet.select("source", "environment", "team")
            .join(statuses, "source", "left")
            .join(summary, "source", "left")
            .join(cycles, "source", "left")
            .select("source", normalized_environment().alias("environment"),
                    strip_ws("team").alias("team"),
                    F.coalesce("master_status", unknown).alias("master_status"),
                    F.coalesce("worker_status", unknown).alias("worker_status"),
                    F.coalesce("app_status", unknown).alias("app_status"),
                    F.coalesce("restart_count", zero).alias("restart_count"),
                    F.coalesce("attempts", zero).alias("attempts"),
                    F.coalesce("failures", zero).alias("failures"),
                    F.coalesce("give_ups", zero).alias("give_ups"),
                    F.coalesce("cycles", zero).alias("cycles")))


def environment_health_summary(fleet: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Registered sources per environment, component and status."""
    components = F.explode(F.array(F.lit("master"), F.lit("worker"), F.lit("app")))
    slots = fleet.select("source", normalized_environment().alias("environment"),
                         components.alias("component"))
    status = snapshot.select("source", "component", "status")
    return (slots.join(status, ["source", "component"], "left")
            .select("environment", "component",
                    F.coalesce("status", F.lit("unknown")).alias("status"), "source")
            .groupBy("environment", "component", "status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("sources")))


def restart_count_check(lines: DataFrame, attempts: DataFrame,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Log restart markers and words against the restarts the attempts imply."""
    logs = restart_counts_full_history(lines).select("source", "marker_lines", "word_lines")
    audit = retry_audit(attempts, rows_per_chunk=rows_per_chunk)
    implied = (audit.groupBy("source")
               .agg(F.count_if(~F.col("ok") & ~F.col("gave_up")).cast("bigint")
                    .alias("attempt_restarts")))
    zero = F.lit(0).cast("bigint")
    joined = logs.join(implied, "source", "full")
    return joined.select(
        "source",
        F.coalesce("marker_lines", zero).alias("log_marker_lines"),
        F.coalesce("word_lines", zero).alias("log_word_lines"),
        F.coalesce("attempt_restarts", zero).alias("attempt_restarts"),
        (F.coalesce("word_lines", zero) - F.coalesce("attempt_restarts", zero))
        .alias("difference"))


def daily_source_report(lines: DataFrame, probes: DataFrame, attempts: DataFrame,
                        orders: DataFrame,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per source and day: attempts, failures, give-ups, unhealthy probes, error lines,
    order cycles and their orders; every count 0 rather than NULL."""
    audit = retry_audit(attempts, keep=("started_at",), rows_per_chunk=rows_per_chunk)
    a = (audit.groupBy("source", F.to_date("started_at").alias("day"))
         .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures"),
              F.count_if("gave_up").alias("give_ups")))
    records = keep_one(status_records(probes).select("source", "seq", "status", "last_check"),
                       ["source", "seq"])
    p = (records.filter(F.col("status") == "unhealthy")
         .groupBy("source", F.to_date("last_check").alias("day"))
         .agg(F.count(F.lit(1)).alias("unhealthy_probes")))
    logged = log_parts("line")["logged_at"]
    errors = keep_one(lines.filter(contains_any("line", ERROR_KEYWORDS))
                      .select("source", "seq", F.to_date(logged).alias("day"))
                      .filter(F.col("day").isNotNull()), ["source", "seq"])
    e = errors.groupBy("source", "day").agg(F.count(F.lit(1)).alias("error_lines"))
    per_cycle = (keep_one(orders.select("cycle_id", "order_id", "source", "ordered_at"),
                          ["cycle_id", "order_id"])
                 .groupBy("cycle_id")
                 .agg(F.max("source").alias("source"),
                      F.to_date(F.max("ordered_at")).alias("day"),
                      F.count(F.lit(1)).alias("_orders")))
    o = (per_cycle.groupBy("source", "day")
         .agg(F.count(F.lit(1)).alias("cycles"), F.sum("_orders").alias("orders")))
    counts = ["attempts", "failures", "give_ups", "unhealthy_probes", "error_lines",
              "cycles", "orders"]
    parts = [a, p, e, o]
    combined = None
    for part in parts:
        filled = part.select("source", "day", *[
            (F.col(c) if c in part.columns else F.lit(0)).cast("bigint").alias(c)
            for c in counts])
        combined = filled if combined is None else combined.unionByName(filled)
    return (combined.groupBy("source", "day")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))


def status_at_attempt(attempts: DataFrame, probes: DataFrame,
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Each attempt with the latest master and worker record checked at or before it.

    An as-of join without a range join: attempts and probe records of a
    source are merged into one timeline, probes sorting before attempts at the
    same instant, and a running maximum of ``struct(checked_at, seq, status)``
    per component carries the latest record forward to every attempt.
    """
    a = keep_one(attempts.select("source", "seq", "started_at", "ok"), ["source", "seq"])
    r = keep_one(status_records(probes).select("source", "seq", "component", "status",
                                               "last_check"), ["source", "seq"])
    events = (a.select("source", F.col("started_at").alias("_t"), F.lit(1).alias("_kind"),
                       F.col("seq").alias("_seq"), "seq", "started_at", "ok",
                       F.lit(None).cast("string").alias("component"),
                       F.lit(None).cast("string").alias("status"),
                       F.lit(None).cast("timestamp_ntz").alias("last_check"))
              .unionByName(r.select("source", F.col("last_check").alias("_t"),
                                    F.lit(0).alias("_kind"), F.col("seq").alias("_seq"),
                                    F.lit(None).cast("bigint").alias("seq"),
                                    F.lit(None).cast("timestamp_ntz").alias("started_at"),
                                    F.lit(None).cast("boolean").alias("ok"),
                                    "component", "status", "last_check")))

    def latest(component: str):
        return F.when(F.col("component") == component,
                      F.struct(F.col("last_check").alias("t"), F.col("_seq").alias("s"),
                               F.col("status").alias("status")))

    scanned = ordered_scan(events, ["source"], ["_t", "_kind", "_seq"],
                           maxes={"_m": latest("master"), "_w": latest("worker")},
                           rows_per_chunk=rows_per_chunk)
    return (scanned.filter(F.col("_kind") == 1)
            .select("source", "seq", "started_at", "ok",
                    F.col("_m.status").alias("master_status"),
                    F.col("_m.t").alias("master_checked_at"),
                    F.col("_w.status").alias("worker_status"),
                    F.col("_w.t").alias("worker_checked_at")))
