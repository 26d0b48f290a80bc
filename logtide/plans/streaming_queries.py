"""Named queries that run a streaming job over the log table read as a
stream and return the job's final result.

Each starts a real Structured Streaming query with ``availableNow``, so it
drains every file present and stops; checkpoints and outputs go to a fresh
folder under the session's checkpoint folder. In production the same jobs
run with a processing-time trigger and a fixed checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.plans.queries import TEXT_STREAM, cursor_times, default_reader
from logtide.session import work_dir
from logtide.sources.namespace import Namespace
from logtide.streaming import jobs as sj


def _setup(spark: SparkSession, tables_dir: str, name: str) -> tuple[Namespace, str, str]:
    root = work_dir(spark, name)
    return Namespace.open(spark, tables_dir, root), f"{root}/out", f"{root}/checkpoint"


def stream_word_count_job(
    spark: SparkSession,
    tables_dir: str,
    stream: str = TEXT_STREAM,
    from_txid: int = 0,
    partitions: int = 2,
    records_per_partition: int = 100,
    echo: bool = True,
) -> DataFrame:
    """Per-batch word counts of one stream, at most ``partitions *
    records_per_partition`` records per micro-batch; with ``echo`` the first
    ten pairs of each batch are printed as it commits."""
    ns, out, ckpt = _setup(spark, tables_dir, "stream-words")
    sj.stream_word_count(
        ns, stream, from_txid, partitions, records_per_partition, out, ckpt, available_now=True, echo=echo
    )
    return sj.read_stream_word_counts(spark, out)


def _reader_and_start(ns: Namespace, reader, at):
    reader = reader if reader is not None else default_reader(ns)
    if at is None:
        at, _ = cursor_times(ns, reader)
    return reader, at


def namespace_word_count_job(spark: SparkSession, tables_dir: str, reader=None, at=None) -> DataFrame:
    ns, out, ckpt = _setup(spark, tables_dir, "namespace-words")
    reader, at = _reader_and_start(ns, reader, at)
    sj.namespace_word_count(ns, reader, at, out, ckpt, available_now=True)
    return sj.read_namespace_word_counts(spark, out)


def live_batch_word_counts(spark: SparkSession, tables_dir: str, reader=None, at=None) -> DataFrame:
    """Word counts of each micro-batch of new records across the namespace,
    keyed by the micro-batch id."""
    ns, out, ckpt = _setup(spark, tables_dir, "live-words")
    reader, at = _reader_and_start(ns, reader, at)
    sj.namespace_word_count(ns, reader, at, out, ckpt, available_now=True)
    return sj.read_batch_word_counts(spark, out).select("batch_id", "word", "n")


def tail_stream(spark: SparkSession, tables_dir: str, stream: str = TEXT_STREAM, from_txid: int = 0) -> DataFrame:
    ns, out, ckpt = _setup(spark, tables_dir, "tail")
    sj.tail_to_table(ns, stream, from_txid, out, ckpt, available_now=True)
    return sj.read_tail_table(spark, out).select("pos", "txid", "payload")


def tail_capped(
    spark: SparkSession,
    tables_dir: str,
    stream: str = TEXT_STREAM,
    from_txid: int = 0,
    partitions: int = 2,
    records_per_partition: int = 100,
) -> DataFrame:
    """Every record of one stream with the number of the capped batch that delivered it."""
    ns, out, ckpt = _setup(spark, tables_dir, "tail-capped")
    sj.tail_capped(ns, stream, from_txid, partitions, records_per_partition, out, ckpt, available_now=True)
    return sj.read_capped_table(spark, out).select("pos", "txid", "payload", "batch_no")


def tail_namespace_discover(spark: SparkSession, tables_dir: str, reader=None, at=None) -> DataFrame:
    ns, out, ckpt = _setup(spark, tables_dir, "tail-ns")
    reader, at = _reader_and_start(ns, reader, at)
    sj.namespace_to_table(ns, reader, at, out, ckpt, discover=True, available_now=True)
    return sj.read_namespace_table(spark, out).select("stream", "pos", "txid", "payload")


def campaign_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ns, out, ckpt = _setup(spark, tables_dir, "windows")
    sj.campaign_window_counts(ns, out, ckpt, available_now=True)
    return sj.read_campaign_window_counts(spark, out)


def active_users_per_minute_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    ns, out, ckpt = _setup(spark, tables_dir, "active-users")
    sj.active_users_per_minute(ns, out, ckpt, available_now=True)
    return sj.read_active_users(spark, out)


def ad_event_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ns, out, ckpt = _setup(spark, tables_dir, "dedup-stream")
    sj.ad_event_dedup_stream(ns, out, ckpt, available_now=True)
    return sj.read_dedup_stream(spark, out)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ns, out, ckpt = _setup(spark, tables_dir, "sessions")
    sj.user_sessions(ns, out, ckpt, available_now=True)
    return sj.read_user_sessions(spark, out)
