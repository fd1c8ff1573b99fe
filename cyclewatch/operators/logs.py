"""Log analytics over ``app_log_lines``-shaped tables (source, seq, line, ...).

A source's log order is its ``seq``; arrival order never matters. Shipped
lines may arrive twice, so every operator keeps one row per (source, seq).
Work that only needs a few columns projects them before removing repeats, so
the shuffle carries small rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.text import (ERROR_KEYWORDS, RESTART_KEYWORDS, RESTART_WORD,
                                       SUCCESS_KEYWORDS, contains_any, health_status, is_blank,
                                       keyword_flags, log_parts, strip_ws)
from cyclewatch.functions.time import (hour_of, micros_between, whole_millis_between,
                                       whole_seconds_between)
from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan, value_before

LINE_KEY = ["source", "seq"]


def dedupe_log_lines(lines: DataFrame) -> DataFrame:
    """One row per (source, seq); repeated deliveries are identical rows."""
    return keep_one(lines, LINE_KEY)


def with_parsed(lines: DataFrame) -> DataFrame:
    parts = log_parts("line")
    return lines.withColumns(parts)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Split each distinct line into logged_at, level and message.

    Repeats are removed first: the parts are as wide as the line, so this
    shuffles no more, and the parsing then runs spread over the shuffle's
    partitions rather than in the tasks that happen to read the input.
    """
    parts = log_parts("line")
    distinct = keep_one(lines.select(*LINE_KEY, "line"), LINE_KEY)
    return distinct.select(*LINE_KEY, *[v.alias(k) for k, v in parts.items()])


def flag_log_lines(lines: DataFrame,
                   error_keywords: Iterable[str] = ERROR_KEYWORDS,
                   success_keywords: Iterable[str] = SUCCESS_KEYWORDS,
                   restart_keywords: Iterable[str] = RESTART_KEYWORDS) -> DataFrame:
    """is_error, is_success and is_restart per distinct line, by substring match."""
    flags = keyword_flags("line", error_keywords, success_keywords, restart_keywords)
    return keep_one(lines.select(*LINE_KEY, *[v.alias(k) for k, v in flags.items()]), LINE_KEY)


def newest_lines(lines: DataFrame, n: int, extra: dict) -> DataFrame:
    """The ``n`` greatest-seq distinct lines per source with ``pos`` 1 = newest.

    ``dense_rank`` gives repeated copies of a line the same rank, so the limit
    can run before repeats are removed. Spark applies it partially in every
    map task (WindowGroupLimit), so at most ``n`` distinct lines per source
    and task cross the shuffle, however large a source is.
    """
    newest_first = Window.partitionBy("source").orderBy(F.col("seq").desc())
    ranked = (lines.select("source", "seq", *[v.alias(k) for k, v in extra.items()])
              .withColumn("pos", F.dense_rank().over(newest_first))
              .filter(F.col("pos") <= n))
    return ranked.dropDuplicates(LINE_KEY)


def tail_log(lines: DataFrame, n: int = 50) -> DataFrame:
    """The last ``n`` lines of each source, white space stripped at both ends."""
    t = newest_lines(lines, n, {"line": F.col("line")})
    return t.select("source", F.col("pos").cast("int").alias("pos"), "seq",
                    strip_ws("line").alias("line"))


def app_status(lines: DataFrame, status_lines: int = 10, tail: int = 50,
               error_keywords: Iterable[str] = ERROR_KEYWORDS,
               success_keywords: Iterable[str] = SUCCESS_KEYWORDS,
               restart_keywords: Iterable[str] = RESTART_KEYWORDS) -> DataFrame:
    """Per source: status from the newest ``status_lines`` lines, restarts in the tail.

    status is 'error' when any of those lines has an error keyword, else
    'healthy' when any has a success keyword, else 'running'. restart_count
    counts tail lines with a restart keyword; log_lines is the tail length.
    """
    flags = keyword_flags("line", error_keywords, success_keywords, restart_keywords)
    return status_of_tail(newest_lines(lines, tail, flags), status_lines)


def status_of_tail(t: DataFrame, status_lines: int = 10) -> DataFrame:
    """Per source: status, restart_count and log_lines from ranked, flagged tail lines.

    ``t`` holds one row per tail line with ``pos`` (1 = newest) and the
    is_error, is_success and is_restart flags.
    """
    recent = F.col("pos") <= status_lines
    return (t.groupBy("source")
            .agg(F.bool_or(F.col("is_error") & recent).alias("_err"),
                 F.bool_or(F.col("is_success") & recent).alias("_ok"),
                 F.count_if("is_restart").alias("restart_count"),
                 F.count(F.lit(1)).alias("log_lines"))
            .select("source", health_status(F.col("_err"), F.col("_ok")).alias("status"),
                    F.col("restart_count").cast("bigint"), F.col("log_lines").cast("bigint")))


def restart_counts(lines: DataFrame, tail: int | None = 50,
                   markers: Iterable[str] = RESTART_KEYWORDS) -> DataFrame:
    """Per source: lines with a restart marker among the newest ``tail`` lines.

    ``tail=None`` counts over the whole log.
    """
    marked = contains_any("line", markers)
    if tail is None:
        flagged = keep_one(lines.select(*LINE_KEY, marked.alias("_m")), LINE_KEY)
    else:
        flagged = newest_lines(lines, tail, {"_m": marked})
    return (flagged.groupBy("source")
            .agg(F.count_if("_m").cast("bigint").alias("restart_count")))


def restart_counts_full_history(lines: DataFrame) -> DataFrame:
    """Per source over the whole log: all lines, marker lines and word-only lines."""
    flagged = keep_one(lines.select(*LINE_KEY,
                                    contains_any("line", RESTART_KEYWORDS).alias("_marker"),
                                    contains_any("line", [RESTART_WORD]).alias("_word")),
                       LINE_KEY)
    return (flagged.groupBy("source")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_lines"),
                 F.count_if("_marker").cast("bigint").alias("marker_lines"),
                 F.count_if("_word").cast("bigint").alias("word_lines")))


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Per source and parsed level (NULL for malformed lines): count and seq range."""
    level = log_parts("line")["level"]
    distinct = keep_one(lines.select(*LINE_KEY, level.alias("level")), LINE_KEY)
    return (distinct.groupBy("source", "level")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def log_volume_hourly(lines: DataFrame) -> DataFrame:
    """Per source and clock hour of the logged time: lines and keyword lines."""
    parts = log_parts("line")
    flags = keyword_flags("line")
    timed = (lines.select(*LINE_KEY, hour_of(parts["logged_at"]).alias("hour"),
                          *[v.alias(k) for k, v in flags.items()])
             .filter(F.col("hour").isNotNull()))
    return (keep_one(timed, LINE_KEY).groupBy("source", "hour")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.count_if("is_error").cast("bigint").alias("error_lines"),
                 F.count_if("is_success").cast("bigint").alias("success_lines"),
                 F.count_if("is_restart").cast("bigint").alias("restart_lines")))


def top_error_messages(lines: DataFrame, k: int = 20,
                       levels: Iterable[str] = ("ERROR", "CRITICAL")) -> DataFrame:
    """The ``k`` most frequent stripped messages of error-level lines."""
    parts = log_parts("line")
    errors = (lines.select(*LINE_KEY, parts["level"].alias("level"),
                           strip_ws(parts["message"]).alias("message"))
              .filter(F.col("level").isin(*levels)))
    per_source = (keep_one(errors, LINE_KEY)
                  .groupBy("message", "source").agg(F.count(F.lit(1)).alias("_n")))
    per_message = (per_source.groupBy("message")
                   .agg(F.sum("_n").cast("bigint").alias("lines"),
                        F.count(F.lit(1)).cast("bigint").alias("sources")))
    top = per_message.orderBy(F.col("lines").desc(), F.col("message").asc()).limit(k)
    ranking = Window.orderBy(F.col("lines").desc(), F.col("message").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"),
                      "message", "lines", "sources")


def unparsed_log_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are not time - level - message, with the kind of problem."""
    parts = log_parts("line")
    kind = (F.when(is_blank("line"), F.lit("blank"))
            .when(F.col("line").rlike(r"^[ \t]") | F.col("line").startswith("Traceback"),
                  F.lit("continuation"))
            .otherwise(F.lit("other")))
    bad = lines.filter(parts["logged_at"].isNull()).select(*LINE_KEY, kind.alias("kind"), "line")
    return keep_one(bad, LINE_KEY)


def assemble_log_records(lines: DataFrame,
                         rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One record per logged event: a well-formed head plus its continuation lines.

    Each line belongs to the latest well-formed line at or before it in seq
    order (a running maximum). Blank lines and lines before a source's first
    well-formed line belong to no record.
    """
    parts = log_parts("line")
    distinct = dedupe_log_lines(lines.select(*LINE_KEY, "line"))
    marked = distinct.withColumns({
        "_head": parts["logged_at"].isNotNull(),
        "_blank": is_blank("line"),
    })
    owned = ordered_scan(marked, ["source"], ["seq"],
                         maxes={"_record": F.when(F.col("_head"), F.col("seq"))},
                         rows_per_chunk=rows_per_chunk)
    members = owned.filter(F.col("_record").isNotNull() & (F.col("_head") | ~F.col("_blank")))
    head = F.col("_head")
    grouped = members.groupBy("source", F.col("_record").alias("seq")).agg(
        F.max(F.when(head, F.col("line"))).alias("_head_line"),
        F.count_if(~head).cast("int").alias("extra_lines"),
        F.sort_array(F.collect_list(F.struct("seq", "line"))).alias("_parts"),
    )
    head_parts = log_parts("_head_line")
    return grouped.select(
        "source", "seq",
        head_parts["logged_at"].alias("logged_at"), head_parts["level"].alias("level"),
        head_parts["message"].alias("message"), "extra_lines",
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"))


def _timeline(lines: DataFrame, status_lines: int, rows_per_chunk: int) -> DataFrame:
    """Per distinct line: its index, the running count of restart lines and the status.

    The last ``status_lines`` lines hold an error if the latest error line is
    fewer than that many places back.
    """
    flags = keyword_flags("line")
    narrow = lines.select(*LINE_KEY, *[v.alias(k) for k, v in flags.items()],
                          log_parts("line")["logged_at"].alias("logged_at"))
    scanned = ordered_scan(keep_one(narrow, LINE_KEY), ["source"], ["seq"], index="_i",
                           sums={"_r": F.col("is_restart")},
                           last={"_e": F.col("is_error"), "_s": F.col("is_success")},
                           rows_per_chunk=rows_per_chunk)
    recent = [F.coalesce(F.col(c) > F.col("_i") - status_lines, F.lit(False)) for c in ("_e", "_s")]
    return scanned.select("source", "seq", "logged_at", "_i", "_r",
                          health_status(*recent).alias("status"))


def app_status_timeline(lines: DataFrame, status_lines: int = 10, tail: int = 50,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The app status each source would have shown right after each of its lines.

    Restart lines among the last ``tail`` are the running count less that of ``tail``
    lines earlier.
    """
    t = _timeline(lines, status_lines, rows_per_chunk).drop("logged_at")
    t = value_before(t, ["source"], "_i", tail, {"_r": "_r0"})
    return t.select("source", "seq", "status",
                    (F.col("_r") - F.coalesce(F.col("_r0"), F.lit(0))).cast("bigint").alias("restart_count"),
                    F.least(F.col("_i"), F.lit(tail)).cast("bigint").alias("log_lines"))


def status_change_events_from_log(lines: DataFrame, status_lines: int = 10,
                                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Lines after which a source's log-derived status changed (first line included)."""
    t = _timeline(lines, status_lines, rows_per_chunk).drop("_r")
    prev = value_before(t, ["source"], "_i", 1, {"status": "from_status"})
    changed = prev.filter(F.col("from_status").isNull()
                          | (F.col("from_status") != F.col("status")))
    return changed.select("source", "seq", "from_status", F.col("status").alias("to_status"),
                          "logged_at")


def log_gaps(lines: DataFrame, min_gap_s: int = 1800,
             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Consecutive timed lines of a source (by seq) more than ``min_gap_s`` apart."""
    parts = log_parts("line")
    timed = keep_one(lines.select(*LINE_KEY, parts["logged_at"].alias("logged_at"))
                     .filter(F.col("logged_at").isNotNull()), LINE_KEY)
    paired = ordered_scan(timed, ["source"], ["seq"], previous={"gap_start": F.col("logged_at")},
                          rows_per_chunk=rows_per_chunk)
    gap_us = micros_between("gap_start", "logged_at")
    return (paired.filter(F.col("gap_start").isNotNull()
                          & (gap_us > F.lit(min_gap_s * 1_000_000)))
            .select("source", F.col("seq").alias("after_seq"), "gap_start",
                    F.col("logged_at").alias("gap_end"),
                    whole_seconds_between("gap_start", "logged_at").alias("gap_s")))


def log_delivery_lag(lines: DataFrame, late_after_ms: int = 600_000,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per source, over well-formed lines: delivery lag and lines stored out of order.

    A line is out of order when a line of the same source stored before it
    (by shipped_at, then seq) has a greater seq: the running maximum of seq in
    storage order is then above its own.
    """
    parts = log_parts("line")
    timed = keep_one(lines.select(*LINE_KEY, "shipped_at", parts["logged_at"].alias("logged_at"))
                     .filter(F.col("logged_at").isNotNull()), LINE_KEY)
    stored = ordered_scan(timed, ["source"], ["shipped_at", "seq"],
                          maxes={"_max_seq": F.col("seq")}, rows_per_chunk=rows_per_chunk)
    lag = whole_millis_between("logged_at", "shipped_at")
    return (stored.groupBy("source")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.max(lag).cast("bigint").alias("max_lag_ms"),
                 F.count_if(lag > F.lit(late_after_ms)).cast("bigint").alias("late_lines"),
                 F.count_if(F.col("_max_seq") > F.col("seq")).cast("bigint")
                 .alias("out_of_order")))


def approx_error_sources_hourly(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: distinct error lines (exact) and distinct sources (HyperLogLog++)."""
    parts = log_parts("line")
    errors = (lines.select(*LINE_KEY, hour_of(parts["logged_at"]).alias("hour"))
              .filter(F.col("hour").isNotNull() & contains_any("line", ERROR_KEYWORDS)))
    return (keep_one(errors, LINE_KEY).groupBy("hour")
            .agg(F.count(F.lit(1)).cast("bigint").alias("error_lines"),
                 F.least(F.approx_count_distinct("source", rsd), F.count(F.lit(1)))
                 .cast("bigint").alias("sources")))


def log_anomaly_scores(lines: DataFrame, threshold: float = 3.0, min_history: int = 24,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Score each source-hour's volume and error share against the source's earlier hours.

    For every logged hour, the mean and sample standard deviation of the
    source's hourly line counts and error shares over its earlier logged
    hours come from running sums (count, sum, sum of squares) of an ordered
    scan, so a busy source is spread over many tasks and no hour sees the
    future. The score is the larger absolute z-score; an hour is unusual
    when it exceeds ``threshold``. Hours with fewer than ``min_history``
    earlier hours, or whose history has no spread, score 0.
    """
    hourly = log_volume_hourly(lines).select(
        "source", "hour", "lines", "error_lines",
        (F.col("error_lines") / F.col("lines")).alias("error_share"))
    x, e = F.col("lines").cast("double"), F.col("error_share")
    running = ordered_scan(hourly, ["source"], ["hour"],
                           sums={"_n": F.lit(1), "_s": x, "_q": x * x, "_es": e, "_eq": e * e},
                           rows_per_chunk=rows_per_chunk)
    prior_n = F.col("_n") - 1

    def z(value: str, total: str, squares: str):
        v = F.col(value).cast("double")
        s_prev, q_prev = F.col(total) - v, F.col(squares) - v * v
        mean = F.try_divide(s_prev, prior_n.cast("double"))
        var = F.try_divide(q_prev - prior_n * mean * mean, (prior_n - 1).cast("double"))
        sd = F.sqrt(F.greatest(var, F.lit(0.0)))
        enough = (prior_n >= F.lit(max(min_history, 2))) & (sd > F.lit(1e-12))
        return F.coalesce(F.when(enough, F.try_divide(v - mean, sd)), F.lit(0.0))

    scored = running.select(
        "source", "hour", "lines", "error_lines", "error_share",
        z("lines", "_s", "_q").alias("volume_z"),
        z("error_share", "_es", "_eq").alias("error_z"))
    score = F.greatest(F.abs("volume_z"), F.abs("error_z"))
    return scored.select("*", score.alias("score"), (score > threshold).alias("unusual"))
