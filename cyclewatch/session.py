"""Session set-up and the shared working folder.

Jobs that write tables or run streaming queries need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never invented. Only a local-mode session
without that setting gets a fresh folder of its own under the system's
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints go once no DataFrame needs them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (deduplication keys, running aggregates) in RocksDB, so
    # it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "cyclewatch",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Extra ``conf`` keys use underscores for dots, e.g.
    ``spark_driver_memory="8g"``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in _CONF_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises on a non-local master without ``spark.checkpoint.dir``: a folder
    local to the driver machine would not be visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cyclewatch-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/cyclewatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a plan reads the same costly intermediate (parsed JSON, a
    ranked log) from several branches: the rows are written once to the
    shared checkpoint folder, so a lost executor re-reads them instead of
    recomputing every branch, and later stages read the narrow stored
    columns rather than re-parsing the input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
