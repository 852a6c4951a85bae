"""Spark session settings shared by the jobs.

All jobs interpret epoch values as UTC instants and label windows in UTC, so the session time
zone is pinned to UTC. Adaptive query execution is on so that shuffle partition counts follow
the data and skewed join partitions are split at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()

# Settings every userpulse session should carry; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (open windows, unreleased events) lives in RocksDB off the JVM heap, and
    # each micro-batch checkpoints only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "userpulse",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the userpulse defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, landing tables and lineage cuts go below it, so that they survive the
    loss of any executor. The setting is read from the session, never invented here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


# A task of ``spread`` gets the rows of about this many stored bytes, until there are so many tasks.
TASK_BYTES = 8 << 20
MOST_TASKS = 20_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to a number of partitions that grows with its largest input table.

    Adaptive execution merges the partitions of other shuffles until there is one for each core, so that
    the rows, and the memory, of a task grow with the input. It keeps a number that is asked for. There are
    never fewer than ``spark.sql.shuffle.partitions``, which is the way to have more than ``MOST_TASKS``.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    # Spark gives tables of unknown size the largest number there is.
    stored = max([size for size in sizes if size < 2**62], default=0)
    asked = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(asked, min(MOST_TASKS, stored // TASK_BYTES)), *keys)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again.

    Cuts the lineage and keeps costly columns from being computed twice. Lost executors cost
    nothing: the rows lie in the shared folder.
    """
    path = f"{work_dir(df.sparkSession)}/steps/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``userpulse`` importable in the executors' Python workers.

    Keyed-state and pandas steps run Python on the executors, where functions are loaded by
    module name. The package is zipped once per application and added with ``addPyFile``, which
    is what ``--py-files`` does at submit time; clusters that install the package on every node
    need nothing. Spark distributes the zip itself.
    """
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect: the package must be installed on the server
        return
    app = context.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="userpulse-pyfiles-"), "userpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    context.addPyFile(archive)
    _SHIPPED.add(app)
