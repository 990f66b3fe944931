"""Session helpers.

``build_session`` creates a session with the settings these jobs are tuned
for; callers on a cluster usually pass their own session instead.
``shared_dir`` returns a folder for job state (checkpoints, stored tables):
it is taken from ``spark.checkpoint.dir`` so it lies on the cluster's shared
storage; only when that is unset (a local run or a test) a fresh local folder
is made and set (local mode only).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "loglens",
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    ``rocksdb_state`` keeps streaming state in RocksDB (on local disk, with
    changes checkpointed), which holds large running aggregates such as word
    counts without keeping them on the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is set, a local-mode session (one machine) gets a fresh local
    folder; any other session fails, since state on one machine's disk would
    not survive the loss of that machine.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="loglens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A folder under :func:`shared_dir` for one job's state, unique to this call."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
