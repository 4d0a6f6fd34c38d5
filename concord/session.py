"""Session settings and the few helpers that depend on the running session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension sides up to this many rows are broadcast; larger ones are joined
# by shuffle. The vocabulary and category tables hold a few dozen rows.
DIMENSION_BROADCAST_ROWS = 100_000

# Rows that one task groups by nearly unique keys, on average.
TASK_ROWS = 250_000

# Keeps the state of streams on disk; the default store keeps it all in memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "concord", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  shared_folder: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins whose side proves small at run time into
    broadcast joins. Automatic broadcasts rest only on those measured sizes,
    never on file-size estimates made before the job runs; dimension tables
    are broadcast explicitly after a row-count check (:func:`dimension`).
    Time stamps are read and written in UTC. ``shared_folder`` sets
    ``spark.checkpoint.dir`` where the cluster does not.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.autoBroadcastJoinThreshold", "-1")
               .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "64MB")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if shared_folder:
        builder = builder.config("spark.checkpoint.dir", shared_folder)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a table write there, never to a
    machine-local temporary folder, so that a lost executor's output stays
    readable by the others.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/concord-{purpose}-{uuid.uuid4().hex}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks for grouping ``rows`` rows by nearly unique keys in bounded memory."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt out to ``tasks`` tasks by ``keys``, by default whole rows.

    Grouping by nearly unique keys then starts after the shuffle, in tasks of
    bounded size, and not in those that read the files. Without ``tasks``,
    ``df`` stays as it is.
    """
    return df.repartition(tasks, *(keys or df.columns)) if tasks else df


def is_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> bool:
    """Whether a frame has at most ``max_rows`` rows; reads no more than one beyond."""
    return df.limit(max_rows + 1).count() <= max_rows


def dimension(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension side for broadcast once its size is proven small.

    The check reads at most ``max_rows + 1`` rows. A side that turns out
    larger is returned unmarked and joins by shuffle instead.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
