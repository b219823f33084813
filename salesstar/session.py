"""Spark session helpers shared by the pipeline and its command-line entry."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the warehouse relies on; cluster launchers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "salesstar", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the warehouse's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Steps that must fix intermediate results, such as surrogate key assignment
    and default warehouse locations, write there.  It has to be a folder every
    executor can reach, so it is never invented here.  The session setting is
    read first; a folder set with ``SparkContext.setCheckpointDir`` also counts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    raise RuntimeError(
        "spark.checkpoint.dir is not set: give the session a shared folder "
        "for checkpoints before building the warehouse"
    )


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_users: dict[int, tuple[int, str | None]] = {}


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Let Spark remove the shuffle files of each query run meanwhile as soon as it ends; then the session's own setting holds again."""
    with _cleanup_lock:
        users, before = _cleanup_users.get(id(spark), (0, spark.conf.get(_SHUFFLE_CLEANUP, None)))
        _cleanup_users[id(spark)] = users + 1, before
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            users, before = _cleanup_users.pop(id(spark))
            if users > 1:
                _cleanup_users[id(spark)] = users - 1, before
            elif before is None:
                spark.conf.unset(_SHUFFLE_CLEANUP)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, before)


def stage(df):
    """Write ``df`` to a fresh Parquet folder under the shared checkpoint folder and read it back.

    This fixes values computed from partition positions (and cuts the lineage)
    with a single write job; a retried task rewrites its own file, so the
    staged values are the ones every later read sees.  Shuffle files behind the
    written table serve nothing any more and go at once.
    """
    spark = df.sparkSession
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/salesstar-staging/{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    staged = spark.read.parquet(path)
    staged.staged_path = path
    return staged


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def discard(staged) -> None:
    """Remove the files of a table that ``stage`` returned, once nothing reads it any more."""
    fs, path = file_system(staged.sparkSession, staged.staged_path)
    fs.delete(path, True)
