"""Merging many streams into one, in the order in which their records were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.ordered import number_rows, with_running_max
from logtide.session import cut_lineage
from logtide.sinks.log import register_streams
from logtide.sources.namespace import Namespace

RECORDS_PER_FILE = 1_000_000


def merge_streams(ns: Namespace, prefix: str, target: str) -> DataFrame:
    """Append the records of all streams whose name starts with ``prefix`` to the new stream ``target``, by merge time.

    A record's merge time is the largest txid so far in its own stream, so a clock that went back doesn't change the order
    of a stream. Ties go by stream name, then position. The merge time is the record's txid in ``target``, and ``seq``, from
    0, its position. Returns ``seq, src_stream, src_pos, txid``. The order is found without payloads."""
    if not ns.records([target]).isEmpty() or not ns.registry().where(F.col("stream") == target).isEmpty():
        raise ValueError(f"the stream {target!r} exists already")
    records = ns.distinct_records(prefixes=(prefix,), columns=["stream", "pos", "txid"])
    timed = with_running_max(records, ["stream"], ["pos"], "txid", "merge_time").drop("txid")
    placed = number_rows(timed, [], ["merge_time", "stream", "pos"], out="seq")
    source = [F.col("stream").alias("src_stream"), F.col("pos").alias("src_pos")]
    placed = cut_lineage(placed.select("seq", *source, F.col("merge_time").alias("txid")))

    payloads = ns.records().select(*source, "payload")
    file = F.floor(F.col("seq") / RECORDS_PER_FILE).alias("file")
    merged = placed.join(payloads, ["src_stream", "src_pos"]).select(F.col("seq").alias("pos"), "txid", "payload", file)
    merged = merged.repartition("file").distinct().sortWithinPartitions("pos")  # export copies end here
    merged.select("pos", "txid", "payload", F.lit(target).alias("stream")).write.mode("append").parquet(
        ns.appended_path("log_records")
    )
    register_streams(ns, ns.spark.createDataFrame([(target,)], "stream string"))
    return placed
