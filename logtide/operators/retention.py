"""Dropping the records before a stream's truncation mark, as a log trims old segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.joins import checked_broadcast
from logtide.session import cut_lineage
from logtide.sinks.log import replace_table
from logtide.sources.namespace import Namespace


def trim_positions(ns: Namespace) -> DataFrame:
    """Per stream with a mark: its largest ``truncate_txid``, and ``keep_from``,
    the smallest position whose txid reaches it (null if none does)."""
    marks = ns.table("stream_truncations").groupBy("stream").agg(F.max("truncate_txid").alias("truncate_txid"))
    reached = (
        ns.records()
        .select("stream", "pos", "txid")
        .join(checked_broadcast(marks.where(F.col("truncate_txid").isNotNull())), "stream")
        .where(F.col("txid") >= F.col("truncate_txid"))
        .groupBy("stream")
        .agg(F.min("pos").alias("keep_from"))
    )
    return marks.join(reached, "stream", "left")


def trim_log(ns: Namespace) -> DataFrame:
    """Put a log without the trimmed records in place of the old one and report per stream what went.

    A run that fails leaves the old log as it was, and a second run removes nothing."""
    trims = checked_broadcast(trim_positions(ns))
    gone = F.col("truncate_txid").isNotNull() & (F.col("keep_from").isNull() | (F.col("pos") < F.col("keep_from")))
    sizes = ns.distinct_records(columns=["stream", "pos", F.octet_length("payload").cast("bigint").alias("size")])
    counts = (
        sizes.join(trims, "stream", "left")
        .withColumn("gone", gone)
        .groupBy("stream")
        .agg(
            F.count_if("gone").alias("removed"),
            F.coalesce(F.sum(F.when(F.col("gone"), F.col("size"))), F.lit(0)).alias("removed_bytes"),
            F.count_if(~F.col("gone")).alias("kept"),
            F.min(F.when(~F.col("gone"), F.col("pos"))).alias("first_pos"),
        )
    )
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("removed", "removed_bytes", "kept")]
    report = counts.join(trims, "stream", "full").select("stream", "truncate_txid", *numbers, "first_pos")
    report = cut_lineage(report)
    kept = ns.records().join(trims, "stream", "left").where(~gone)
    replace_table(ns, "log_records", kept.select("pos", "txid", "payload", "stream").write.parquet)
    return report
