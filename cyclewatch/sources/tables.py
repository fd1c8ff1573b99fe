"""Input tables stored as Parquet, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    Filters and column selections applied later reach the Parquet scan.
    """
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream in storage order.

    A stream source must be a folder. A table stored as a folder of files is streamed
    itself; of a single file, the folder around it is, with a filter on its name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    fs, stored = _fs(spark, path)
    if fs.getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def write_split(df: DataFrame, to_quarantine: str, out_dir: str,
                names: tuple[str, str] = ("clean", "quarantine")) -> dict[str, str]:
    """Write ``df`` once, rows split into a clean and a quarantine table.

    One pass partitioned by the boolean column ``to_quarantine`` writes both
    tables, so the input is read and classified once instead of once per
    table. Returns the folder of each table; each holds Parquet files with
    every column of ``df`` but the flag.
    """
    clean, quarantine = names
    table = F.when(F.col(to_quarantine), F.lit(quarantine)).otherwise(F.lit(clean))
    (df.withColumn("table", table).write.mode("overwrite")
     .partitionBy("table").parquet(out_dir))
    return {name: f"{out_dir}/table={name}" for name in names}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write finished.

    A versioned table keeps each write in ``version=<n>``, and versions are
    written one after another, each only once the one before it finished. So
    only the newest folder can be an unfinished write; it counts once its
    ``_SUCCESS`` marker exists. One listing and one marker check per call.
    """
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = sorted(int(st.getPath().getName().split("=", 1)[1])
                   for st in fs.listStatus(root)
                   if st.isDirectory() and st.getPath().getName().startswith("version="))
    if found:
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{table_dir.rstrip('/')}/version={found[-1]}/_SUCCESS")
        if not fs.exists(marker):
            found.pop()
    return found


def read_version(spark: SparkSession, table_dir: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """The newest committed version of a versioned table (older than ``before``).

    An empty DataFrame with ``schema`` when there is none yet.
    """
    versions = [v for v in committed_versions(spark, table_dir)
                if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir.rstrip('/')}/version={versions[-1]}")


def write_version(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as version ``version``; rewriting the same version replaces it."""
    path = f"{table_dir.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path
