"""Plain text log files, one file per source, read into numbered lines.

A text scan has no line number, so one is rebuilt from where each split of a
file starts (``_metadata.file_block_start``) and the scan order inside the
split. A task reads all lines of a split one after another, so a line's place in
its split follows from the first one's. Each split's offset is the line count of
the earlier splits of the same file, so no task ever has to hold a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file in ``folder``: ``source, seq, line``.

    ``source`` is the file name without folder or extension, ``seq`` the
    1-based line number in the file. Only a line feed ends a line; a carriage
    return right before it belongs to the break, so CRLF files read like LF
    files. Blank lines are rows with empty text.
    """
    reader = spark.read.option("lineSep", "\n").option("wholetext", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Most lines are taken as they are; the slower replacement also decodes damaged bytes.
    line = F.when(F.is_valid_utf8("value") & ~F.endswith("value", F.lit("\r")), F.col("value")).otherwise(
        F.regexp_replace("value", r"\r\z", ""))
    # Shuffled here, before the lines are counted, so that the files are read once for both uses below.
    lines = reader.text(folder).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        line.alias("line"),
    ).repartition("_path", "_split")
    # Counting "line" and not rows keeps that column, without which Spark would make a second shuffle.
    splits = lines.groupBy("_path", "_split").agg(F.min("_pos").alias("_first"), F.count("line").alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    name = F.regexp_extract("_path", r"([^/]+)$", 1)
    source = F.regexp_replace(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))),
                              r"\.[^.]*$", "")
    starts = splits.select("_path", "_split", source.alias("source"), "_first",
                           F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    return (lines.join(starts, ["_path", "_split"])
            .select("source", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("seq"), "line"))
