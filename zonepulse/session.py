"""Spark session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Of the files behind a table, how much one task gets to sort: half a million pings as Parquet.
BYTES_PER_TASK = 8 << 20


def build_session(app: str = "zonepulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent, a folder on the default file system serves
    all executors. Where that is a local disk, only a session in local mode can
    use it; on a cluster the setting is required.
    """
    context = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not d:
        files = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
        if files.getUri().getScheme() != "file":
            d = f"{files.getHomeDirectory()}/.zonepulse/{context.applicationId}"
        elif context.master.startswith("local") and not context.master.startswith("local-cluster"):
            d = tempfile.mkdtemp(prefix="zonepulse-ckpt-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for small aggregates that feed both a scalar and the final result,
    so the large input behind them is scanned once; the checkpoint also cuts
    lineage, so a lost executor does not recompute the aggregate.
    """
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def source_files(df: DataFrame) -> list[tuple[str, int, int]]:
    """Path, size and modification time of each file behind ``df`` (none if it reads no files)."""
    context = df.sparkSession.sparkContext
    found = []
    for f in df.inputFiles():
        path = context._jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append((f, status.getLen(), status.getModificationTime()))
    return sorted(found)


def tasks_for(df: DataFrame) -> tuple[int, ...]:
    """Number of tasks, as first argument of ``repartition``, of which each sorts a bounded part of ``df``.

    Without a number Spark merges partitions by compressed size, and pings compress so well that one task
    would sort millions. Empty where that can't happen, as a share of the files for each core is small
    enough, and for rows that come from no file.
    """
    spark = df.sparkSession
    tasks = math.ceil(sum(size for _, size, _ in source_files(df)) / BYTES_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return ()
    # Spark would shuffle the rows once more for a join if there were fewer partitions than its setting says.
    return (max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))),)
