"""Streaming jobs: tails to tables, per-batch word counts, stateful roll-ups.

Result sinks written from ``foreachBatch`` overwrite their own
``batch_id=<n>`` folder, so a micro-batch replayed after a failure replaces
its earlier output instead of adding to it. Every job takes its own
checkpoint folder and output folder; restarting with the same checkpoint
resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions.text import decode_utf8
from logtide.operators.adevents import ad_campaigns, ingest, window_views
from logtide.operators.joins import checked_broadcast
from logtide.operators.words import count_words
from logtide.schema import AD_EVENT_PREFIX
from logtide.session import path_exists, release_after
from logtide.sources.namespace import Namespace
from logtide.streaming.capped import keep_queueing, queue_records, queued_stream
from logtide.streaming.once import read_first
from logtide.streaming.stateful import mark_resends, sessionize
from logtide.streaming.tails import records_stream, saved_start_positions, tail_namespace, tail_stream

DEFAULT_INTERVAL = "2 seconds"

# Up to this many records are counted in one task, because a shuffle would take longer than the counting.
ONE_TASK_RECORDS = 100_000


def _trigger(writer, interval: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or DEFAULT_INTERVAL)


def _batch_dir(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.schema(schema + ", batch_id bigint").option("basePath", out).parquet(f"{out}/batch_id=*")


def _each_record_once(spark: SparkSession, checkpoint: str, sink: Callable[[DataFrame, int], None]):
    """``sink`` for ``foreachBatch``, given only records that no micro-batch of the job held before."""

    def once(batch: DataFrame, batch_id: int) -> None:
        with release_after(spark):
            sink(read_first(batch, batch_id, f"{checkpoint.rstrip('/')}_read"), batch_id)

    return once


def run(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Block until an ``availableNow`` query has drained its input."""
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------- tails
def tail_to_table(
    ns: Namespace,
    stream: str,
    from_txid: int,
    out: str,
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    run_no: int | None = None,
) -> StreamingQuery:
    """Follow one stream into a per-batch table: each micro-batch's records
    land in ``out/batch_id=<n>`` (overwritten if the batch is replayed).

    Calling again with the same ``checkpoint`` resumes after the last
    committed micro-batch. ``run_no``, when given, is stored with every row
    a run delivers, so deliveries can be traced to the run (start or
    restart) that made them."""
    cols = [F.col("pos"), F.col("txid"), F.col("payload")]
    if run_no is not None:
        cols.append(F.lit(run_no).cast("int").alias("run_no"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(*cols).write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    src = tail_stream(ns, stream, from_txid, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(_each_record_once(ns.spark, checkpoint, sink)).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, interval, available_now).start(), available_now)


def read_tail_table(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, out, "pos bigint, txid bigint, payload binary")


def read_tail_runs(spark: SparkSession, out: str) -> DataFrame:
    """A tail table written with ``run_no``: one row per delivered record."""
    return _read_batches(spark, out, "pos bigint, txid bigint, payload binary, run_no int")


def _follow_capped(ns: Namespace, stream: str, from_txid: int, cap: int, sink, checkpoint: str, interval: str | None, available_now: bool):
    """Queue the stream's records beside the checkpoint and pass them to ``sink``, at most ``cap`` in a micro-batch."""
    queue = f"{checkpoint.rstrip('/')}_queue"
    queue_records(ns, stream, from_txid, cap, queue)
    if not available_now:
        keep_queueing(ns, stream, from_txid, cap, queue, f"{checkpoint.rstrip('/')}_queueing", interval or DEFAULT_INTERVAL)
    writer = queued_stream(ns, queue).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, interval, available_now).start(), available_now)


def tail_capped(
    ns: Namespace,
    stream: str,
    from_txid: int,
    partitions: int,
    records_per_partition: int,
    out: str,
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Follow one stream into a per-batch table with at most ``partitions * records_per_partition`` records a micro-batch.

    A backlog is delivered in pos order, and the rest of it waits. Without ``available_now``, a second query queues new
    records for this one as they are appended; stop both to end the job."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    return _follow_capped(ns, stream, from_txid, partitions * records_per_partition, sink, checkpoint, interval, available_now)


def read_capped_table(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, out, "pos bigint, txid bigint, payload binary, batch_no bigint")


def namespace_to_table(
    ns: Namespace,
    reader,
    at,
    out: str,
    checkpoint: str,
    discover: bool = False,
    interval: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Follow the namespace from ``reader``'s saved positions as of ``at``
    (saved once beside the checkpoint) into a per-batch table."""
    positions = saved_start_positions(ns, reader, at, f"{checkpoint.rstrip('/')}_start_positions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("stream", "pos", "txid", "payload").write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    src = tail_namespace(ns, positions, discover)
    writer = src.writeStream.foreachBatch(_each_record_once(ns.spark, checkpoint, sink)).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, interval, available_now).start(), available_now)


def read_namespace_table(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, out, "stream string, pos bigint, txid bigint, payload binary")


# -------------------------------------------------------------- word counts
def _write_and_print(counts: DataFrame, path: str, shown: int = 10) -> None:
    """Write a batch's word counts and print the first ``shown`` of them, the most frequent words first.

    A small micro-batch spends most of its time on starting jobs, so the job that writes the counts also notes the first
    rows of each of its partitions."""
    # The lower 33 bits of the id number the rows of a partition.
    ordered = counts.sortWithinPartitions(F.desc("n"), "word").withColumn("_row", F.monotonically_increasing_id() % (1 << 33))
    noted = Observation()
    first = F.collect_list(F.when(F.col("_row") < shown, F.struct("batch_no", "word", "n")))
    ordered.observe(noted, first.alias("first")).drop("_row").write.mode("overwrite").parquet(path)
    for row in sorted(noted.get["first"], key=lambda row: (-row["n"], row["word"]))[:shown]:
        print(f"batch {row['batch_no']}: ({row['word']},{row['n']})")


def stream_word_count(
    ns: Namespace,
    stream: str,
    from_txid: int,
    partitions: int,
    records_per_partition: int,
    out: str,
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
    echo: bool = False,
) -> StreamingQuery:
    """Word counts of one stream per batch of ``partitions *
    records_per_partition`` records, counted from ``from_txid`` in pos order.

    Each micro-batch reads at most that many records (:func:`tail_capped`).
    Counts are per batch, never cumulative."""

    cap = partitions * records_per_partition

    def sink(batch: DataFrame, batch_id: int) -> None:
        texts = batch.select("batch_no", decode_utf8("payload").alias("text"))
        counts = count_words(texts.coalesce(1) if cap <= ONE_TASK_RECORDS else texts, ["batch_no"])
        if echo:
            _write_and_print(counts, _batch_dir(out, batch_id))
        else:
            counts.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    return _follow_capped(ns, stream, from_txid, cap, sink, checkpoint, interval, available_now)


def read_stream_word_counts(spark: SparkSession, out: str) -> DataFrame:
    per = _read_batches(spark, out, "batch_no bigint, word string, n bigint")
    return per.groupBy("batch_no", "word").agg(F.sum("n").alias("n"))


def namespace_word_count(
    ns: Namespace,
    reader,
    at,
    out: str,
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Word counts over the new records of every followed stream, merged by
    word, one set of counts per micro-batch."""
    positions = saved_start_positions(ns, reader, at, f"{checkpoint.rstrip('/')}_start_positions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        texts = batch.select(F.lit(batch_id).cast("bigint").alias("batch"), decode_utf8("payload").alias("text"))
        count_words(texts, ["batch"]).select("word", "n").write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    src = tail_namespace(ns, positions)
    writer = src.writeStream.foreachBatch(_each_record_once(ns.spark, checkpoint, sink)).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, interval, available_now).start(), available_now)


def read_batch_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return _read_batches(spark, out, "word string, n bigint")


def read_namespace_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_batch_word_counts(spark, out).groupBy("word").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------ ad events
def _ad_event_stream(ns: Namespace) -> DataFrame:
    recs = records_stream(ns).where(F.col("stream").startswith(AD_EVENT_PREFIX)).dropDuplicates(["stream", "pos"])
    return ingest(recs)


def _latest_per_key(spark: SparkSession, out: str, schema: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    rows = _read_batches(spark, out, schema)
    latest = F.max_by(F.struct(*value_cols), "batch_id")
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols])


def campaign_window_counts(
    ns: Namespace,
    out: str,
    checkpoint: str,
    interval: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Views per campaign and 10-second event-time window, kept in streaming
    state and emitted as updates. The campaign lookup is loaded once per run.

    A late event updates its own window however late it is, so every window
    stays in state."""
    lookup = checked_broadcast(ad_campaigns(ns.campaign_ads()))
    events = _ad_event_stream(ns)
    counts = window_views(events, lookup)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, interval, available_now).start(), available_now)


def read_campaign_window_counts(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_key(
        spark, out, "campaign_id string, window_start timestamp, views bigint", ["campaign_id", "window_start"], ["views"]
    )


def active_users_per_minute(
    ns: Namespace,
    out: str,
    checkpoint: str,
    lg_k: int = 14,
    interval: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Events and a distinct-user sketch per minute of event time, kept in
    streaming state; the sketch merges across micro-batches and is
    aggregated partially before the shuffle, so a busy minute is spread
    over many tasks. Late events count however late they are."""
    ev = _ad_event_stream(ns).where(F.col("valid"))
    agg = ev.groupBy(F.window("event_time", "1 minute").alias("_w")).agg(
        F.count(F.lit(1)).alias("n_events"), F.hll_sketch_agg(F.xxhash64("user_id"), lg_k).alias("sketch")
    ).select(F.col("_w.start").alias("minute"), "n_events", "sketch")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("minute", "n_events", F.hll_sketch_estimate("sketch").alias("users_approx")).write.mode(
            "overwrite"
        ).parquet(_batch_dir(out, batch_id))

    writer = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, interval, available_now).start(), available_now)


def read_active_users(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_key(
        spark, out, "minute timestamp, n_events bigint, users_approx bigint", ["minute"], ["n_events", "users_approx"]
    )


def ad_event_dedup_stream(
    ns: Namespace,
    out: str,
    checkpoint: str,
    window_ms: int = 600_000,
    interval: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Tell of every ad-event record whether it is a resend, in one folder of ``out`` for each micro-batch.

    State covers the last ``window_ms`` of each stream (:func:`mark_resends`)."""
    recs = records_stream(ns, max_files_per_trigger).where(F.col("stream").startswith(AD_EVENT_PREFIX))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    writer = mark_resends(recs, window_ms).writeStream.outputMode("update").foreachBatch(sink)
    return run(_trigger(writer.option("checkpointLocation", checkpoint), interval, available_now).start(), available_now)


def read_dedup_stream(spark: SparkSession, out: str) -> DataFrame:
    """The records that are not resends, each once."""
    told = _read_batches(spark, out, "stream string, pos bigint, txid bigint, resend boolean")
    told = told.groupBy("stream", "pos", "txid").agg(F.bool_or("resend").alias("resend"))
    return told.where(~F.col("resend")).drop("resend")


def user_sessions(
    ns: Namespace,
    out: str,
    checkpoint: str,
    gap_ms: int = 1_800_000,
    interval: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sessions of every user's valid ad events. Export copies of a record
    are collapsed however far apart they arrive; resent events are separate
    records and count. Each micro-batch writes
    the full session list of the users it touched to its own folder."""
    recs = records_stream(ns, max_files_per_trigger).where(F.col("stream").startswith(AD_EVENT_PREFIX))
    events = ingest(recs.dropDuplicates(["stream", "pos"])).where(F.col("valid"))
    sessions = sessionize(events.select("user_id", "event_ms", (F.col("event_type") == "view").alias("is_view")), gap_ms)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "user_id",
            F.timestamp_millis("start_ms").alias("session_start"),
            F.timestamp_millis("end_ms").alias("session_end"),
            "n_events",
            "views",
        ).write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    writer = sessions.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run(_trigger(writer, interval, available_now).start(), available_now)


def read_user_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The newest session list of every user."""
    rows = _read_batches(
        spark, out, "user_id string, session_start timestamp, session_end timestamp, n_events bigint, views bigint"
    )
    newest = rows.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["user_id", "batch_id"]).drop("batch_id")
