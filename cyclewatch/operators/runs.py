"""Runs of the order job, rebuilt from what it logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.text import EDGE_SPACE, LOG_PREFIX_PATTERN, log_parts, strip_ws
from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.logs import LINE_KEY
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan

#: Messages with a number: the start of a run, and what it produced.
START = "🔄 attempt #([0-9]{1,9}) starting"
COUNTS = {"orders": "✓ ([0-9]{1,9}) orders generated",
          "category_rows": "- categories: ([0-9]{1,9}) rows",
          "customer_rows": "- customers: ([0-9]{1,9}) rows"}
#: Messages that end a run, the second with an error after it.
COMPLETED, FAILED = "✓ processing COMPLETED", "💥 job error:"
#: A raw line with one of these messages, white space around it aside.
RUN_LINE = (rf"{LOG_PREFIX_PATTERN}(?U:{EDGE_SPACE}*)"
            rf"(?:{FAILED}|(?:{'|'.join([START, *COUNTS.values(), COMPLETED])})(?U:{EDGE_SPACE}*)\z)")


def _number(message: Column, pattern: str) -> Column:
    # No match gives "". try_cast would raise and catch an error for each of those.
    return F.nullif(F.regexp_extract(message, rf"^{pattern}\z", 1), F.lit("")).cast("bigint")


def run_messages(lines: DataFrame) -> DataFrame:
    """What each line about a run tells, a column for each kind of message; other lines are left out.

    They are left out by the raw line. Spark evaluates a filter on parsed columns before it parses, so
    it would parse every line anew for each column in the filter.
    """
    parts = log_parts("line")
    parsed = (lines.where(F.col("line").rlike(RUN_LINE))
              .select(*LINE_KEY, parts["logged_at"].alias("logged_at"), parts["message"].alias("message"))
              .where("logged_at IS NOT NULL").withColumn("message", strip_ws("message")))
    message = F.col("message")
    return parsed.select(
        *LINE_KEY, "logged_at", _number(message, START).alias("attempt_no"),
        *[_number(message, pattern).alias(name) for name, pattern in COUNTS.items()],
        F.when(message == COMPLETED, F.lit("completed"))
        .when(message.startswith(FAILED), F.lit("failed")).alias("outcome"),
        F.when(message.startswith(FAILED), strip_ws(F.substring(message, len(FAILED) + 1, F.length(message))))
        .alias("error"))


def job_runs_from_log(lines: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per run: when it started and ended, how it ended and what it produced.

    A run begins with its attempt message and holds the source's lines up to the next one. Of
    each kind of message, the first in the run counts. All other lines are dropped before anything
    is shuffled.
    """
    scanned = ordered_scan(keep_one(run_messages(lines), LINE_KEY), ["source"], ["seq"],
                           maxes={"start_seq": F.when(F.col("attempt_no").isNotNull(), F.col("seq"))},
                           rows_per_chunk=rows_per_chunk)

    def first(value: Column | str, name: str) -> Column:
        return F.min_by(value, F.when(F.col(name).isNotNull(), F.col("seq")))

    runs = scanned.where("start_seq IS NOT NULL").groupBy("source", "start_seq").agg(
        F.min_by(F.struct("logged_at", "attempt_no"), "seq").alias("start"),
        first(F.struct("outcome", "logged_at", "error"), "outcome").alias("end"),
        *[first(name, name).alias(name) for name in COUNTS])
    return runs.select(
        "source", "start_seq", F.col("start.logged_at").alias("started_at"),
        F.col("start.attempt_no").cast("int").alias("attempt_no"),
        F.coalesce("end.outcome", F.lit("unfinished")).alias("outcome"),
        F.col("end.logged_at").alias("ended_at"), *COUNTS, F.col("end.error").alias("error"))
