"""Following streams with Structured Streaming.

The log table is read with the file source: every file present when the
query starts, then each new file as writers commit it. Progress lives in
the query's checkpoint, so a restarted query continues after the last
committed micro-batch. Copies of a record in the export (rows equal in
``(stream, pos)``) come through; :func:`logtide.streaming.once.read_first`
drops them in the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.joins import checked_broadcast
from logtide.operators.records import cursor_as_of
from logtide.session import path_exists
from logtide.sources.namespace import Namespace


def records_stream(ns: Namespace, max_files_per_trigger: int | None = None) -> DataFrame:
    return ns.read_records_stream(max_files_per_trigger)


def tail_stream(ns: Namespace, stream: str, from_txid: int = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of ``stream`` whose own txid is at least ``from_txid``, those
    present at the start and those appended later."""
    recs = records_stream(ns, max_files_per_trigger)
    keep = (F.col("stream") == F.lit(stream)) & (F.col("txid") >= F.lit(from_txid))
    return recs.where(keep)


def saved_start_positions(ns: Namespace, reader, at, path: str) -> DataFrame:
    """Start positions per stream (``reader``'s cursor as of ``at``), saved
    once at ``path`` beside the checkpoint and reused on every restart, so a
    restart never recomputes them against a grown log."""
    spark = ns.spark
    if not path_exists(spark, f"{path}/_SUCCESS"):  # a run that broke off may have left a part
        cursor_as_of(ns.cursors(), reader, at).select("stream", "last_pos").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tail_namespace(
    ns: Namespace, positions: DataFrame, discover: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records after the saved start positions, all streams together.

    Only streams with a start position are followed (``last_pos`` null: the
    whole stream); with ``discover`` streams that had no position also
    appear, with all of their records. The positions table has one row per
    stream and is broadcast after a size check (stream-static join)."""
    starts = checked_broadcast(positions.select("stream", F.col("last_pos").alias("_start"), F.lit(True).alias("_known")))
    recs = records_stream(ns, max_files_per_trigger)
    joined = recs.join(starts, "stream", "left" if discover else "inner")
    after = F.col("_start").isNull() | (F.col("pos") > F.col("_start"))
    return joined.where(after).drop("_start", "_known")
