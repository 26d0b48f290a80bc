"""Write jobs: appends with dense or time-based txids, round-robin spreads,
hot-stream rebalancing, chunked export, lookup publishing, registry merge,
and the ad-event load generator.

Every job computes its rows with Spark, materialises them (so the result
does not move when the log grows), writes them, and returns them. Dense
numbering uses :func:`logtide.operators.ordered.number_rows`, which never
runs a whole stream or the whole input in one task.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.adevents import AD_TYPES, EVENT_TYPES, canonical_event_text
from logtide.functions.ids import choose, pick, uuid_from
from logtide.functions.text import decode_utf8, split_lines
from logtide.operators.joins import checked_broadcast
from logtide.operators.layout import cuts_by_count, part_of
from logtide.operators.ordered import number_rows
from logtide.operators.uploads import upload_lines
from logtide.session import cut_lineage
from logtide.sinks.log import (
    TxidRegression,  # raised by bulk_append_timestamped(strict=True)
    append_records,
    append_sequenced,
    append_timestamped,
    last_write_wins,
    publish_lookup,
    publish_table,
    replace_table,
    stream_tail,
    stream_tails,
    text_records,
)
from logtide.sources.namespace import Namespace

LINE_ORDER = ["uploaded_at", "file_id", "line_no"]


def _names(spark: SparkSession, streams: list[str]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in streams], "stream string")


def _now_ms() -> F.Column:
    return F.unix_millis(F.current_timestamp())


def console_append(ns: Namespace, file_id: int, stream: str) -> DataFrame:
    """Append the lines of one upload to ``stream``. The body is read as
    UTF-8 whatever its declared charset; txid = last txid + 1 + line_no
    (from 0 on an empty or new stream)."""
    up = ns.uploads().where(F.col("file_id") == F.lit(file_id))
    lines = up.select(F.posexplode(split_lines(decode_utf8("body"))).alias("line_no", "text"))
    last_txid, last_pos = stream_tail(ns, stream)
    rows = lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        (last_txid + 1 + F.col("line_no")).alias("txid"),
        "text",
        (last_pos + 1 + F.col("line_no")).alias("pos"),
        F.lit(stream).alias("stream"),
    )
    rows = cut_lineage(rows)
    append_records(ns, text_records(rows))
    return rows.select("line_no", "txid", "text")


def file_copy_append(ns: Namespace, file_id: int, stream: str) -> DataFrame:
    """Copy the lines of one upload (charset-aware decoding) to ``stream``
    with txid = the write time in epoch ms, never below the stream's last
    txid."""
    lines = upload_lines(ns.uploads().where(F.col("file_id") == F.lit(file_id)))
    last_txid, last_pos = stream_tail(ns, stream)
    rows = lines.select(
        "line_no",
        F.greatest(_now_ms(), last_txid).alias("txid"),
        F.col("line").alias("text"),
        (last_pos + 1 + F.col("line_no")).alias("pos"),
        F.lit(stream).alias("stream"),
    )
    rows = cut_lineage(rows)
    append_records(ns, text_records(rows))
    return rows.select("line_no", "txid", "text")


def _upload_lines(ns: Namespace) -> DataFrame:
    return upload_lines(ns.uploads()).select("file_id", "line_no", "uploaded_at", "line")


def bulk_append_sequenced(ns: Namespace, stream: str) -> DataFrame:
    """Append every line of every upload to ``stream`` in (uploaded_at,
    file_id, line_no) order with dense txids after the stream's last txid."""
    rows = append_sequenced(ns, _upload_lines(ns), stream, LINE_ORDER, text="line")
    return rows.select("file_id", "line_no", "txid")


def bulk_append_timestamped(ns: Namespace, stream: str, strict: bool = False) -> DataFrame:
    """Append every uploaded line to ``stream`` with txid = upload time in
    epoch ms. If the smallest new txid is below the stream's last txid,
    nothing is appended and the result is empty (or, with ``strict``,
    :class:`TxidRegression` is raised)."""
    rows = append_timestamped(ns, _upload_lines(ns), stream, LINE_ORDER, "uploaded_at", text="line", strict=strict)
    return rows.select("file_id", "line_no", "seq", "txid")


def _indexed(spark: SparkSession, streams: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, s) for i, s in enumerate(streams)], "_k int, stream string")


def append_round_robin(ns: Namespace, streams: list[str]) -> DataFrame:
    """Spread uploaded lines over ``streams`` in turn: line i goes to stream
    i mod k as that stream's (i div k)-th new record; txid is the write time
    in ms (not below each stream's last txid). Each call starts again at the
    first stream."""
    k = len(streams)
    if k < 1:
        raise ValueError("need at least one stream")
    targets = _indexed(ns.spark, streams)
    tails = checked_broadcast(stream_tails(ns, targets).join(targets, "stream"))
    lines = number_rows(_upload_lines(ns), [], LINE_ORDER, out="i").withColumn("_k", F.pmod("i", F.lit(k)).cast("int")).withColumn(
        "seq", F.floor(F.col("i") / k).cast("bigint")
    )
    rows = lines.join(tails, "_k").select(
        "file_id",
        "line_no",
        "stream",
        "seq",
        F.greatest(_now_ms(), F.col("last_txid")).alias("txid"),
        (F.col("last_pos") + 1 + F.col("seq")).alias("pos"),
        F.col("line").alias("text"),
    )
    rows = cut_lineage(rows)
    append_records(ns, text_records(rows))
    return rows.select("file_id", "line_no", "stream", "seq", "txid")


def rebalance_stream(ns: Namespace, source: str = "adevents-firehose", k: int = 4, prefix: str = "rebalanced") -> DataFrame:
    """Split ``source``'s records round robin over ``prefix-0 .. prefix-(k-1)``:
    record i (pos order) becomes record i div k of target i mod k, with txid
    and payload unchanged. The source is left as it is."""
    if k < 1:
        raise ValueError("k must be at least 1")
    names = [f"{prefix}-{j}" for j in range(k)]
    targets = _indexed(ns.spark, names)
    tails = checked_broadcast(stream_tails(ns, targets).join(targets, "stream"))
    src = ns.distinct_records([source]).select("pos", "txid", "payload", F.col("stream").alias("_src"))
    numbered = number_rows(src, ["_src"], ["pos"], out="i")
    rows = (
        numbered.withColumn("_k", F.pmod("i", F.lit(k)).cast("int"))
        .withColumn("seq", F.floor(F.col("i") / k).cast("bigint"))
        .join(tails, "_k")
        .select(
            F.col("pos").alias("src_pos"),
            "stream",
            "seq",
            "txid",
            "payload",
            (F.col("last_pos") + 1 + F.col("seq")).alias("pos"),
        )
    )
    rows = cut_lineage(rows)
    append_records(ns, rows)
    return rows.select("src_pos", "stream", "seq", "txid")


def write_chunked(ns: Namespace, path: str, max_records: int) -> DataFrame:
    """Export every stream as consecutive chunks of ``max_records`` records in
    pos order, each under ``<path>/stream=<s>/chunk=<c>``; returns one row per
    chunk. The chunks are cut on positions alone, and each payload is shuffled
    once, to its chunk."""
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    chunk = part_of(cuts_by_count(ns, max_records)).alias("chunk")
    rows = ns.records().select("pos", "txid", "payload", "stream", chunk).repartition("stream", "chunk").distinct()
    rows.sortWithinPartitions("stream", "chunk", "pos").write.mode("overwrite").partitionBy("stream", "chunk").parquet(path)
    numbered = ns.distinct_records(columns=["stream", "pos", "txid"]).withColumn("chunk", chunk)
    return numbered.groupBy("stream", "chunk").agg(
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.min_by("txid", "pos").alias("first_txid"),
        F.count(F.lit(1)).alias("n"),
    )


def current_lookup(campaign_ads: DataFrame) -> DataFrame:
    """The campaign lookup: per campaign the greatest-seq write of its ad
    wins; a null ad id deletes the campaign."""
    return last_write_wins(campaign_ads, "campaign_id", "ad_id", "seq")


def publish_campaign_lookup(ns: Namespace) -> DataFrame:
    return publish_lookup(ns.campaign_ads(), ns.overlay_path("campaign_lookup"), "campaign_id", "ad_id", "seq")


def registry_merge(ns: Namespace) -> DataFrame:
    """Put a registry that lists every stream with records in place of the old one; existing entries stay as they are."""
    old = ns.table("log_streams")
    new = ns.records().select("stream").distinct().join(old, "stream", "left_anti")
    merged = old.unionByName(new, allowMissingColumns=True)
    return replace_table(ns, "log_streams", merged.write.parquet)


# ----------------------------------------------------------------- generator

def gen_campaign_ads(spark: SparkSession, campaigns: int = 100, ads_each: int = 10, seed: int = 0) -> DataFrame:
    """Each campaign owns ``ads_each`` distinct ads."""
    i = F.col("id")
    return spark.range(campaigns * ads_each).select(
        uuid_from(seed, "campaign", F.floor(i / ads_each)).alias("campaign_id"),
        F.pmod(i, F.lit(ads_each)).alias("ad_no"),
        uuid_from(seed, "ad", i).alias("ad_id"),
    )


def gen_ad_events(
    spark: SparkSession,
    rate: int,
    start_ms: int,
    seed: int = 0,
    n_ads: int = 1000,
    n_pages: int = 100,
    n_users: int = 100,
    ip_address: str = "1.2.3.4",
    seconds: int = 1,
) -> DataFrame:
    """Evenly spaced events, numbered ``k`` from 1 over all ``seconds``. With the period p = 10^9 div rate ns, each second
    has 10^9 div p events, its j-th (from 1) at ``(j * p) div 10^6`` ms after the second began. Ad, page, user, ad type
    and event type are uniform and independent."""
    if not 1 <= rate <= 10**9:
        raise ValueError("rate must be between 1 and 10^9")
    if seconds < 1:
        raise ValueError("seconds must be at least 1")
    period = 10**9 // rate
    each = 10**9 // period
    k = F.col("id")
    second, event = F.expr(f"(id - 1) div {each}"), F.expr(f"(id - 1) % {each} + 1")
    ev = spark.range(1, seconds * each + 1).select(
        k.alias("k"),
        (F.lit(start_ms) + 1000 * second + F.floor(event * period / 10**6)).cast("bigint").alias("event_time"),
        uuid_from(seed, "user", pick(seed, "user_id", k, n_users)).alias("user_id"),
        uuid_from(seed, "page", pick(seed, "page_id", k, n_pages)).alias("page_id"),
        uuid_from(seed, "ad", pick(seed, "ad_id", k, n_ads)).alias("ad_id"),
        choose(seed, "ad_type", k, AD_TYPES).alias("ad_type"),
        choose(seed, "event_type", k, EVENT_TYPES).alias("event_type"),
    )
    text = canonical_event_text("user_id", "page_id", "ad_id", "ad_type", "event_type", "event_time", F.lit(ip_address))
    return ev.withColumn("text", text)


def ad_event_load(ns: Namespace, rate: int, start_ms: int, seed: int | None = None, seconds: int = 1) -> DataFrame:
    """Generate new campaigns, ads and ``seconds`` of events; publish the 1,000
    (campaign, ad) pairs as the campaign lookup (replacing only that table);
    spread the events round robin over the registry's streams in ascending
    name order and append them with txid = write time. Every load has ids of its
    own unless ``seed`` repeats those of an earlier one."""
    spark = ns.spark
    seed = random.SystemRandom().getrandbits(31) if seed is None else seed
    pairs = gen_campaign_ads(spark, seed=seed)
    publish_table(pairs.select("campaign_id", "ad_id"), ns.overlay_path("campaign_lookup"))
    reg = ns.registry().select("stream")
    ordered = reg.withColumn("_k", (F.row_number().over(Window.orderBy("stream")) - 1).cast("bigint"))
    ordered = checked_broadcast(ordered)
    n = ordered.count()
    if n == 0:
        raise ValueError("the namespace has no registered streams")
    tails = checked_broadcast(stream_tails(ns, ordered.select("stream")).join(ordered, "stream"))
    ev = gen_ad_events(spark, rate, start_ms, seed, seconds=seconds)
    ev = ev.withColumn("_k", F.pmod(F.col("k") - 1, F.lit(n))).withColumn("_seq", F.floor((F.col("k") - 1) / n))
    rows = ev.join(tails, "_k").select(
        "k",
        "stream",
        "event_time",
        "text",
        F.greatest(_now_ms(), F.col("last_txid")).alias("txid"),
        (F.col("last_pos") + 1 + F.col("_seq")).cast("bigint").alias("pos"),
    )
    rows = cut_lineage(rows)
    append_records(ns, text_records(rows))
    return rows.select("k", "stream", "event_time", "text")
