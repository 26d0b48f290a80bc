"""Per-stream statistics and audits.

Every aggregate here is a two-phase hash aggregate, so a stream holding a
large share of the records is combined map-side before the shuffle. Registry
joins are on one row per stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.joins import checked_broadcast
from logtide.operators.ordered import with_previous
from logtide.operators.records import scan_ranges
from logtide.schema import EPOCH_MS_PREFIXES
from logtide.sources.namespace import Namespace


def list_streams(ns: Namespace) -> DataFrame:
    """Every stream name in the registry or in the log, whether registered,
    and its number of records."""
    counts = ns.distinct_records(columns=["stream", "pos"]).groupBy("stream").agg(F.count(F.lit(1)).alias("n_records"))
    reg = ns.registry().select("stream", F.lit(True).alias("registered"))
    return counts.join(reg, "stream", "full").select(
        "stream",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
    )


def stream_stats(ns: Namespace) -> DataFrame:
    """Per stream: record count and smallest and largest txid (by value)."""
    agg = ns.distinct_records(columns=["stream", "pos", "txid"]).groupBy("stream").agg(
        F.count(F.lit(1)).alias("n"), F.min("txid").alias("first_txid"), F.max("txid").alias("last_txid")
    )
    names = ns.registry().select("stream")
    return agg.join(names, "stream", "full").select(
        "stream", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "first_txid", "last_txid"
    )


def stream_endpoints(ns: Namespace) -> DataFrame:
    """Per stream: first and last position and the payload at the last one;
    ``last_pos`` is -1 for a stream without records. Two snapshots of this
    table bound an incremental read. The positions are aggregated alone and
    once, and then one payload per stream is fetched."""
    ends = ns.records().groupBy("stream").agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
    ends = checked_broadcast(ends)
    last = F.col("last_pos")
    newest = scan_ranges(ns, ends.select("stream", (last - 1).alias("from_pos"), last.alias("until_pos")))
    agg = ends.join(newest.select("stream", F.col("payload").alias("last_payload")), "stream")
    names = ns.registry().select("stream")
    return agg.join(names, "stream", "full").select(
        "stream", "first_pos", F.coalesce("last_pos", F.lit(-1)).cast("bigint").alias("last_pos"), "last_payload"
    )


def payload_size_stats(ns: Namespace) -> DataFrame:
    size = F.col("size")
    sizes = ns.distinct_records(columns=["stream", "pos", F.octet_length("payload").cast("bigint").alias("size")])
    return (
        sizes.groupBy("stream")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(size).alias("total_bytes"),
            F.min(size).alias("min_bytes"),
            F.max(size).alias("max_bytes"),
        )
        .withColumn("mean_bytes", F.col("total_bytes").cast("double") / F.col("n"))
    )


def hourly_stream_volume(ns: Namespace) -> DataFrame:
    """Records and bytes per stream and hour of write time, for the stream
    families whose txid is the write time in epoch ms."""
    size = F.octet_length("payload").cast("bigint").alias("size")
    recs = ns.distinct_records(prefixes=EPOCH_MS_PREFIXES, columns=["stream", "pos", "txid", size])
    hour = F.timestamp_millis(F.col("txid") - F.pmod("txid", F.lit(3_600_000)))
    return recs.groupBy("stream", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))


def txid_audit(ns: Namespace, blocks: int | None = None) -> DataFrame:
    """Per stream, compare each record's txid with the previous record's in
    pos order: repeats, decreases and gaps, and whether the txids are exactly
    0, 1, ..., n - 1."""
    recs = ns.distinct_records(columns=["stream", "pos", "txid"])
    prev = with_previous(recs, ["stream"], ["pos"], "txid", "prev_txid", blocks)
    d, c = F.col("txid"), F.col("prev_txid")
    agg = prev.groupBy("stream").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(d == c, 1)).alias("repeats"),
        F.count(F.when(d < c, 1)).alias("decreases"),
        F.count(F.when(d > c + 1, 1)).alias("gaps"),
        F.min_by("txid", "pos").alias("_first_txid"),
    )
    dense = (F.col("_first_txid") == 0) & (F.col("repeats") == 0) & (F.col("decreases") == 0) & (F.col("gaps") == 0)
    return agg.withColumn("dense", dense).drop("_first_txid")
