"""Health records from stored status-page responses, and the monitor's views.

A probe is healthy only with HTTP 200 and a body that is exactly one JSON
object whose metric fields have usable types. A record is always taken whole:
an unhealthy record has NULL metrics and replaces older healthy ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.json_fields import collection_length, whole_number, with_probe_fields
from cyclewatch.functions.text import is_blank, strip_ws
from cyclewatch.functions.time import hour_of, whole_seconds_between
from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.logs import app_status, newest_lines
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan

PROBE_KEY = ["source", "seq"]
COMPONENTS = ("master", "worker", "app")
MASTER_METRICS = ("workers", "running_apps", "completed_apps")
WORKER_METRICS = ("cores", "memory", "cores_used", "memory_used")
METRICS = MASTER_METRICS + WORKER_METRICS
# Master page keys behind workers, running_apps and completed_apps.
MASTER_KEYS = {"workers": "workers", "running_apps": "activeapps",
               "completed_apps": "completedapps"}
# Worker page keys behind cores, memory, cores_used and memory_used (MB).
WORKER_KEYS = {"cores": "cores", "memory": "memory", "cores_used": "coresused",
               "memory_used": "memoryused"}


def _parsed(probes: DataFrame) -> DataFrame:
    """Probes with the body parsed once and every metric key looked up once."""
    return with_probe_fields(probes, [*MASTER_KEYS.values(), *WORKER_KEYS.values()])


def _record_columns(staged: DataFrame) -> DataFrame:
    """status and the seven metrics of a master or worker record, from staged fields.

    A master is healthy when each of its three keys has a length (absent,
    array, object or string); a worker only needs a well-formed object, and
    an unusable metric value is NULL.
    """
    answered = F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("_object")
    lengths = {name: collection_length(f"_f_{key}", f"_k_{key}")
               for name, key in MASTER_KEYS.items()}
    usable = None
    for length in lengths.values():
        usable = length.isNotNull() if usable is None else usable & length.isNotNull()
    is_master = F.col("component") == "master"
    is_worker = F.col("component") == "worker"
    healthy_master = is_master & answered & usable
    healthy_worker = is_worker & answered
    healthy = healthy_master | healthy_worker
    metrics = {name: F.when(healthy_master, length).cast("bigint")
               for name, length in lengths.items()}
    metrics.update({name: F.when(healthy_worker, whole_number(f"_f_{key}", f"_k_{key}"))
                    .cast("bigint") for name, key in WORKER_KEYS.items()})
    return staged.withColumns({
        "status": F.when(healthy, F.lit("healthy")).otherwise(F.lit("unhealthy")),
        "last_check": F.col("checked_at"),
        **metrics,
    })


def status_records(probes: DataFrame, keep: tuple[str, ...] = (),
                   all_components: bool = False) -> DataFrame:
    """Master and worker records in one shape, the other component's metrics NULL.

    Repeats are not removed: callers that count remove them, callers that
    take the newest record do not need to. With ``all_components`` rows of any
    other component are kept as unhealthy records instead of dropped.
    """
    is_known = F.col("component").isin("master", "worker")
    rows = probes if all_components else probes.filter(is_known)
    records = _record_columns(_parsed(rows))
    return records.select("source", "component", "seq", "status", "last_check",
                          *METRICS, *keep)


def master_status(probes: DataFrame) -> DataFrame:
    """One health record per distinct master probe: workers and application counts."""
    masters = probes.filter(F.col("component") == "master")
    return keep_one(status_records(masters).select(
        "source", "seq", "status", "last_check", *MASTER_METRICS), PROBE_KEY)


def worker_status(probes: DataFrame) -> DataFrame:
    """One health record per distinct worker probe: cores and memory figures."""
    workers = probes.filter(F.col("component") == "worker")
    return keep_one(status_records(workers).select(
        "source", "seq", "status", "last_check", *WORKER_METRICS), PROBE_KEY)


def latest_records(records: DataFrame) -> DataFrame:
    """The greatest-seq record per (source, component), taken whole.

    ``max_by`` over a struct runs as a partial aggregate in each task, so a
    busy source sends one row per task through the shuffle.
    """
    fields = ["seq", "status", "last_check", *METRICS]
    return (records.groupBy("source", "component")
            .agg(F.max_by(F.struct(*fields), "seq").alias("_r"))
            .select("source", "component", *[F.col(f"_r.{f}").alias(f) for f in fields]))


def latest_status(probes: DataFrame) -> DataFrame:
    """The newest master and worker record of every probed source.

    The newest response is picked first, so only that one is parsed.
    """
    fields = ["seq", "checked_at", "http_status", "body"]
    newest = (probes.filter(F.col("component").isin("master", "worker"))
              .groupBy("source", "component")
              .agg(F.max_by(F.struct(*fields), "seq").alias("_r"))
              .select("source", "component", *[F.col(f"_r.{f}").alias(f) for f in fields]))
    return status_records(newest).select("source", "component", "seq", "status", "last_check",
                                         *METRICS)


def probe_availability(probes: DataFrame) -> DataFrame:
    """Per source and component: probes, no-response probes, healthy probes and share."""
    records = keep_one(status_records(probes, keep=("http_status",)), PROBE_KEY)
    return (records.groupBy("source", "component")
            .agg(F.count(F.lit(1)).cast("bigint").alias("probes"),
                 F.count_if(F.col("http_status").isNull()).cast("bigint").alias("no_response"),
                 F.count_if(F.col("status") == "healthy").cast("bigint").alias("healthy"),
                 F.min("last_check").alias("first_check"), F.max("last_check").alias("last_check"))
            .select("source", "component", "probes", "no_response", "healthy",
                    (F.col("healthy") / F.col("probes")).alias("healthy_share"),
                    "first_check", "last_check"))


def distinct_records(probes: DataFrame) -> DataFrame:
    """Status and check time of every distinct master and worker probe."""
    return keep_one(status_records(probes).select(
        "source", "component", "seq", "status", "last_check"), PROBE_KEY)


def probe_status_changes(probes: DataFrame,
                         rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Records whose status differs from the previous record of the same component."""
    paired = ordered_scan(distinct_records(probes), ["source", "component"], ["seq"],
                          previous={"from_status": F.col("status"), "previous_seq": F.col("seq")},
                          rows_per_chunk=rows_per_chunk)
    return (paired.filter(F.col("from_status").isNotNull()
                          & (F.col("from_status") != F.col("status")))
            .select("source", "component", "seq", "previous_seq", "from_status",
                    F.col("status").alias("to_status"), F.col("last_check").alias("changed_at")))


def health_intervals(probes: DataFrame,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Maximal runs of one status per (source, component), with start, end and length.

    A status is healthy or not, so the records of one run share the latest record of the
    other status, after which the run began. The interval ends where the next run
    starts, which is one place after its own last record.
    """
    key = ["source", "component"]
    healthy = F.col("status") == "healthy"
    scanned = ordered_scan(distinct_records(probes), key, ["seq"], index="_i",
                           last={"_well": healthy, "_ill": ~healthy}, rows_per_chunk=rows_per_chunk)
    runs = scanned.withColumn(
        "_run", F.coalesce(F.when(healthy, F.col("_ill")).otherwise(F.col("_well")), F.lit(0)))
    intervals = (runs.groupBy(*key, "_run")
                 .agg(F.min("seq").alias("start_seq"),
                      F.min_by("status", "seq").alias("status"),
                      F.min_by("last_check", "seq").alias("started_at"),
                      F.max_by("last_check", "seq").alias("last_seen"),
                      F.max("_i").alias("_end"),
                      F.count(F.lit(1)).cast("bigint").alias("probes")))
    following = intervals.select(*key, F.col("_run").alias("_end"),
                                 F.col("started_at").alias("ended_at"))
    return (intervals.join(following, [*key, "_end"], "left")
            .select(*key, "start_seq", "status", "started_at", "last_seen", "ended_at",
                    whole_seconds_between("started_at", "ended_at").alias("duration_s"),
                    "probes"))


def worker_usage_hourly(probes: DataFrame) -> DataFrame:
    """Per source and hour: peak and mean use reported by healthy worker probes."""
    healthy = worker_status(probes).filter(F.col("status") == "healthy")
    share = F.when((F.col("cores") > 0) & F.col("cores_used").isNotNull(),
                   F.col("cores_used") / F.col("cores"))
    return (healthy.groupBy("source", hour_of("last_check").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("probes"),
                 F.max("cores_used").alias("max_cores_used"),
                 F.max("memory_used").alias("max_memory_used"),
                 F.avg(share).alias("avg_core_share")))


def approx_probe_latency_quantiles(probes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per component and day: probe count and approximate p50, p95, p99 response time."""
    timed = keep_one(probes.select("source", "seq", "component", "checked_at", "elapsed_ms")
                     .filter(F.col("elapsed_ms").isNotNull()), PROBE_KEY)
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (timed.groupBy("component", F.to_date("checked_at").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("probes"), q.alias("_q"))
            .select("component", "day", "probes",
                    F.col("_q")[0].cast("int").alias("p50_ms"),
                    F.col("_q")[1].cast("int").alias("p95_ms"),
                    F.col("_q")[2].cast("int").alias("p99_ms")))


def probe_latency_hourly(probes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source, component and hour: probes, timeouts and response times.

    A timeout is a check that got no response at all. Slow answers with few
    timeouts point at a loaded cluster, timeouts with few answers at one that is
    down. Counts, mean and maximum are exact; p95_ms is approximate, and all of
    them are combined map-side, so a source holding many probes is not a hot key.
    """
    distinct = keep_one(probes.select("source", "seq", "component", "checked_at",
                                      "http_status", "elapsed_ms"), PROBE_KEY)
    return (distinct.groupBy("source", "component", hour_of("checked_at").alias("hour"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("probes"),
                 F.count_if(F.col("http_status").isNull()).cast("bigint").alias("timeouts"),
                 F.count("elapsed_ms").cast("bigint").alias("timed"),
                 F.avg("elapsed_ms").alias("mean_ms"),
                 F.percentile_approx("elapsed_ms", 0.95, accuracy).cast("int").alias("p95_ms"),
                 F.max("elapsed_ms").alias("max_ms")))


def probe_body_quarantine(probes: DataFrame) -> DataFrame:
    """Every stored response with what came back; all but 'ok' are quarantined."""
    records = status_records(probes, keep=("http_status", "body", "elapsed_ms", "_whole", "_v"),
                             all_components=True)
    kind = (F.when(F.col("http_status").isNull(), F.lit("timeout"))
            .when(F.col("http_status") != 200, F.lit("http_error"))
            .when(F.col("body").isNull() | is_blank("body"), F.lit("empty"))
            .when(~F.col("_whole"), F.lit("not_json"))
            .when(F.try_variant_get("_v", "$", "map<string,variant>").isNull(),
                  F.lit("not_object"))
            .when(F.col("status") != "healthy", F.lit("bad_field"))
            .otherwise(F.lit("ok")))
    return records.select("source", "component", "seq",
                          F.col("last_check").alias("checked_at"), "http_status", "body", "elapsed_ms",
                          kind.alias("kind"), (kind != "ok").alias("quarantined"))


def status_snapshot(probes: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """Three rows per source seen in probes or logs: master, worker and app.

    An unseen component is 'unknown' with NULL last check; a source without
    log lines has an 'unknown' app row with restart_count 0. The app row's
    last_check is ``as_of``.
    """
    latest = latest_status(probes)
    apps = app_status(lines)
    sources = (probes.select("source").union(lines.select("source"))
               .groupBy("source").agg(F.lit(1).alias("_one")).select("source"))
    slots = sources.select("source", F.explode(F.array(*[F.lit(c) for c in COMPONENTS]))
                           .alias("component"))
    probed = slots.join(latest, ["source", "component"], "left")
    app = F.col("component") == "app"
    joined = probed.join(apps.withColumnRenamed("status", "_app_status"), "source", "left")
    status = (F.when(app, F.coalesce(F.col("_app_status"), F.lit("unknown")))
              .otherwise(F.coalesce(F.col("status"), F.lit("unknown"))))
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    last_check = F.when(app, F.when(F.col("_app_status").isNotNull(), as_of_col)).otherwise(
        F.col("last_check"))
    return joined.select(
        "source", "component", status.alias("status"), F.upper(status).alias("status_label"),
        last_check.alias("last_check"), *[F.col(m) for m in METRICS],
        F.when(app, F.coalesce(F.col("restart_count"), F.lit(0))).cast("bigint")
        .alias("restart_count"),
        F.when(app, F.col("log_lines")).cast("bigint").alias("log_lines"))


def status_payload(probes: DataFrame, lines: DataFrame, as_of, log_lines: int = 10) -> DataFrame:
    """Per source, the status document: three statuses, restarts and the last lines."""
    snap = status_snapshot(probes, lines, as_of)

    def pick(component: str, col: str) -> Column:
        return F.max(F.when(F.col("component") == component, F.col(col)))

    per_source = snap.groupBy("source").agg(
        pick("master", "status").alias("master_status"),
        pick("worker", "status").alias("worker_status"),
        pick("app", "status").alias("app_status"),
        pick("master", "last_check").alias("master_last_check"),
        pick("worker", "last_check").alias("worker_last_check"),
        pick("app", "restart_count").alias("restart_count"))
    recent = (newest_lines(lines, log_lines, {"line": F.col("line")})
              .withColumn("line", strip_ws("line"))
              .groupBy("source")
              .agg(F.sort_array(F.collect_list(F.struct("seq", "line"))).alias("_lines")))
    return (per_source.join(recent, "source", "left")
            .select("source", "master_status", "worker_status", "app_status",
                    "master_last_check", "worker_last_check", "restart_count",
                    F.coalesce(F.transform("_lines", lambda x: x["line"]),
                               F.array().cast("array<string>")).alias("logs"),
                    F.lit(as_of).cast("timestamp_ntz").alias("generated_at")))


def dashboard_cards(snapshot: DataFrame) -> DataFrame:
    """Display fields per source and component from a status snapshot."""
    worker = F.col("component") == "worker"
    master = F.col("component") == "master"
    cores = F.when(worker & F.col("cores").isNotNull() & F.col("cores_used").isNotNull(),
                   F.concat(F.col("cores_used").cast("string"), F.lit("/"),
                            F.col("cores").cast("string")))
    memory = F.when(worker & F.col("memory").isNotNull() & F.col("memory_used").isNotNull(),
                    F.concat(F.col("memory_used").cast("string"), F.lit("MB/"),
                             F.col("memory").cast("string"), F.lit("MB")))
    return snapshot.select(
        "source", "component", F.upper("status").alias("status_label"), "last_check",
        cores.alias("cores_label"), memory.alias("memory_label"),
        F.when(master, F.col("workers")).alias("workers"),
        F.when(master, F.col("running_apps")).alias("running_apps"),
        F.when(F.col("component") == "app", F.col("restart_count")).alias("restart_count"))


def fleet_health_counts(snapshot: DataFrame) -> DataFrame:
    """Sources per component and status in a snapshot."""
    return (snapshot.groupBy("component", "status")
            .agg(F.count_distinct("source").cast("bigint").alias("sources")))


def merge_records(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert records by (source, component): the greater seq wins, whole."""
    fields = ["source", "component", "seq", "status", "last_check", *METRICS]
    merged = incoming.select(*fields)
    if current is not None:
        merged = current.select(*fields).unionByName(merged)
    return latest_records(merged)
