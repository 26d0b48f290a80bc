"""Session helpers: configuration, shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def get_session(master: str | None = None, app: str = "logtide", **conf: str) -> SparkSession:
    """Return a session configured the way the library expects.

    UTC session time zone (all times in the namespace are UTC), adaptive
    query execution with skew-join splitting, no web UI, and streaming state
    in RocksDB with changelog checkpoints: the record-level deduplication of
    the tails keeps one key per record, which must spill to disk rather than
    sit in executor memory, and each micro-batch uploads only its changes.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, in order; none if it doesn't exist."""
    fs, jpath = _hadoop_path(spark, path)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(jpath)) if fs.exists(jpath) else []


def files_by_time(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Names of the Parquet files in ``path`` and when they were changed (epoch ms), the oldest first."""
    fs, jpath = _hadoop_path(spark, path)
    files = [(entry.getPath().getName(), entry.getModificationTime()) for entry in fs.listStatus(jpath)]
    return sorted((file for file in files if file[0].endswith(".parquet")), key=lambda file: file[::-1])


def move_file(spark: SparkSession, source: str, target: str, time_ms: int) -> None:
    """Move a file to a new name, with the given time of change."""
    fs, old = _hadoop_path(spark, source)
    _, new = _hadoop_path(spark, target)
    fs.setTimes(old, time_ms, -1)
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, jpath = _hadoop_path(spark, path)
    fs.create(jpath, False).close()


def make_dirs(spark: SparkSession, path: str) -> str:
    fs, jpath = _hadoop_path(spark, path)
    fs.mkdirs(jpath)
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured a fresh temporary folder is
    set, so tests and single-machine runs work; a cluster must name one,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logtide jobs")
        configured = tempfile.mkdtemp(prefix="logtide-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return make_dirs(spark, f"{base}/logtide-{name}-{uuid.uuid4().hex[:12]}")


_held: ContextVar[list[str | DataFrame] | None] = ContextVar("held", default=None)


def hold(made: str | DataFrame) -> None:
    """Note a staged folder or cached table for :func:`release_after`, if one is open."""
    held = _held.get()
    if held is not None:
        held.append(made)


@contextmanager
def release_after(spark: SparkSession) -> Iterator[None]:
    """Drop the staged tables and cached join sides that the block makes when it ends.

    For steps that repeat in a long-running job. What the block computes must
    be written before it ends, because its DataFrames can't be read later.
    """
    held: list[str | DataFrame] = []
    token = _held.set(held)
    try:
        yield
    finally:
        _held.reset(token)
        for made in held:
            if isinstance(made, str):
                fs, path = _hadoop_path(spark, made)
                fs.delete(path, True)
            else:
                made.unpersist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and return that table.

    Used where later steps must see exactly the same rows (range-partition
    ids, write times) and where a long lineage would be expensive to
    recompute after an executor is lost. A columnar table is cheaper to
    write and read back than a checkpoint of serialised rows, and later
    scans prune its columns.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "stage")
    hold(folder)
    path = f"{folder}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
