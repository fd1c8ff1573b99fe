"""Streaming log jobs: keyed ingest, hourly volume and the live health status."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.types import TimestampNTZType

from cyclewatch.functions.text import health_status, keyword_flags
from cyclewatch.operators.logs import LINE_KEY, log_volume_hourly
from cyclewatch.schemas import TABLES
from cyclewatch.streaming.tables import (append_batch, append_unseen, read_appended, read_current, run_to_end,
                                         write_current)

LINES = TABLES["app_log_lines"]
HOURLY = StructType([
    StructField("source", StringType()), StructField("hour", TimestampNTZType()),
    StructField("lines", LongType()), StructField("error_lines", LongType()),
    StructField("success_lines", LongType()), StructField("restart_lines", LongType())])
STATUS = StructType([
    StructField("source", StringType()), StructField("status", StringType()),
    StructField("restart_count", LongType()), StructField("log_lines", LongType())])
#: The bit of each keyword flag in a line's marks.
MARKS = {"is_error": 1, "is_success": 2, "is_restart": 4}


def ingest_log_stream(stream: DataFrame, out_dir: str) -> str:
    """Append each streamed (source, seq) to the log table ``<out_dir>/lines`` once.

    A batch is checked against the parts of the table that its ``seq`` values fall in, however
    late they arrive, so no state is kept beside the table. Batch ``n`` writes
    ``version=n``, so a replay rewrites the same rows.
    """
    table = f"{out_dir}/lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_unseen(batch, table, LINES, LINE_KEY, "seq", batch_id, within="source")

    run_to_end(stream, handle, f"{out_dir}/_checkpoint")
    return table


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, LINES)


def stream_log_volume_hourly(stream: DataFrame, out_dir: str) -> str:
    """Hourly line and keyword counts per source, by logged time, lateness no object.

    A table of the (source, seq) counted so far tells new lines from repeats; each
    batch's hourly counts of its new lines are appended as the batch's delta,
    and the current table is the sum of all deltas.
    """
    deltas = f"{out_dir}/hourly_deltas"
    keys = StructType([LINES[c] for c in LINE_KEY])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = append_unseen(batch, f"{out_dir}/counted", keys, LINE_KEY, "seq", batch_id,
                            within="source")
        append_batch(log_volume_hourly(batch.join(new, LINE_KEY, "left_semi")), deltas, HOURLY, batch_id)

    run_to_end(stream, handle, f"{out_dir}/_checkpoint")
    return deltas


def read_hourly(spark: SparkSession, deltas: str) -> DataFrame:
    counts = ["lines", "error_lines", "success_lines", "restart_lines"]
    return (read_appended(spark, deltas, HOURLY).groupBy("source", "hour")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))


def _newest(lines: pd.DataFrame, tail: int) -> pd.DataFrame:
    """The ``tail`` greatest-seq lines of each source, newest first, repeats left out."""
    lines = lines.sort_values(["seq", "marks"], ascending=False).drop_duplicates(["source", "seq"])
    return lines.groupby("source", dropna=False, sort=False).head(tail)


def stream_app_status(stream: DataFrame, out_dir: str, status_lines: int = 10,
                      tail: int = 50) -> str:
    """Each source's log health, updated from the sources a batch touches.

    Spark's state store holds the keyword marks of each source's newest ``tail`` lines. A
    batch brings along only the newest lines of each source, so a busy source is no
    large group, and a late line older than a full tail falls out at once. The new status of
    the sources that a batch touches is written to ``<out_dir>/current``.
    """
    table = f"{out_dir}/current"
    flags = keyword_flags("line")
    marks = sum(F.coalesce(flags[name], F.lit(False)).cast("int") * bit for name, bit in MARKS.items())
    lowest = F.lit(-2 ** 63).cast("bigint")  # a line without seq is older than all others

    def thin_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lines in batches:
            yield _newest(lines, tail)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seqs, marks = state.get if state.exists else ([], [])
        held = pd.DataFrame({"source": key[0], "seq": pd.Series(seqs, dtype="int64"),
                             "marks": pd.Series(marks, dtype="int32")})
        for lines in batches:
            held = _newest(pd.concat([held, lines]) if len(held) else lines, tail)
        state.update((held["seq"].tolist(), held["marks"].tolist()))
        has = {name: held["marks"] & bit > 0 for name, bit in MARKS.items()}
        yield pd.DataFrame({"source": [key[0]], "error": [has["is_error"][:status_lines].any()],
                            "success": [has["is_success"][:status_lines].any()],
                            "restart_count": [has["is_restart"].sum()], "log_lines": [len(held)]})

    lines = stream.select("source", F.coalesce("seq", lowest).alias("seq"), marks.alias("marks"))
    followed = (lines.mapInPandas(thin_out, "source string, seq bigint, marks int").groupBy("source")
                .applyInPandasWithState(
                    follow, "source string, error boolean, success boolean, restart_count bigint, log_lines bigint",
                    "seqs array<bigint>, marks array<int>", "update", GroupStateTimeout.NoTimeout))
    status = followed.select("source", health_status(F.col("error"), F.col("success")).alias("status"),
                             "restart_count", "log_lines")

    def handle(updates: DataFrame, batch_id: int) -> None:
        write_current(updates, table, STATUS, ["source"], batch_id)

    run_to_end(status, handle, f"{out_dir}/_checkpoint", output_mode="update")
    return table


def read_app_status(spark: SparkSession, table: str) -> DataFrame:
    """The current status of every source."""
    return read_current(spark, table, STATUS, ["source"])
