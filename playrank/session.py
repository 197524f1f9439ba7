"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

# Seconds between clean-ups while a long job runs.
FREE_EVERY = 15.0


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "playrank") -> SparkSession:
    """A single-machine session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run time,
    skew-join splitting is on, the UI is off and the SQL session time zone is UTC.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint directory and return it.

    The shared folder named by ``spark.checkpoint.dir`` is used when the context has
    none yet. On a local master with no setting at all, a fresh temporary folder is
    set; on a cluster the setting is required, since executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="playrank-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` when set, else the context's checkpoint folder.

    Versioned snapshots, models and stream checkpoints live below it so that any
    executor can read them after a restart.
    """
    current = ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared work root."""
    return f"{work_root(spark)}/playrank/{job}/{uuid.uuid4().hex}"


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete exchanged files and cached rows that nothing refers to any more.

    Spark only does so after a garbage collection in its driver, which may be many large fits away.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def freed_meanwhile(spark: SparkSession) -> Iterator[None]:
    """Within this context, call :func:`free_unused` every ``FREE_EVERY`` seconds.

    For long jobs that exchange rows many times, so that the disk they take doesn't grow with every exchange.
    """
    ended = Event()

    def free() -> None:
        while not ended.wait(FREE_EVERY):
            free_unused(spark)

    thread = Thread(target=free, daemon=True)
    thread.start()
    try:
        yield
    finally:
        ended.set()
        thread.join()
