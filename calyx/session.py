"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)
#: Removes the shuffle files of a query when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "calyx",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    ``master`` is left to the cluster manager when ``None``. The web UI is
    off; skew handling and partition coalescing of adaptive execution are
    on, so the shuffle partition count only has to be an upper bound.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). There is no fallback to a machine-local folder: on a cluster
    every executor must see what is written here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location every executor can reach")
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{_scratch.get() or shared_dir(spark) + '/calyx'}/{kind}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_tables(spark: SparkSession, kind: str, name: str) -> Iterator[str]:
    """Remove the tables written in a ``with`` block when it ends, also after an error.

    The block gets a new folder for its results, which stay. Everything that
    is read after the block has to be written there, as a DataFrame over the
    other tables can't be read any more. Blocks may be nested: the results of
    an inner one last as long as the outer one's tables. Within a block the
    shuffle files of a table are removed as soon as it is written.
    """
    results = fresh_path(spark, kind, name)
    own = fresh_path(spark, "scratch", name)
    token = _scratch.set(own)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield results
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
        _scratch.reset(token)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_table(df: DataFrame, name: str, sort_by: list[str] | None = None,
                partition_by: list[str] | None = None, folder: str | None = None) -> DataFrame:
    """Write ``df`` as parquet under the shared folder and read it back.

    The table gets a new path of its own, or ``<folder>/<name>``, so that the
    tables of one result (in a folder from :func:`fresh_path`) lie together
    under their names.

    The returned DataFrame has no lineage beyond the written files, so a
    lost executor never forces the upstream shuffles to run again.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else fresh_path(spark, "tables", name)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
