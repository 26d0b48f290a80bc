"""Reader cursors: backlog and regressions.

A cursor ``(reader, stream, last_pos, saved_at)`` says every record of the
stream with ``pos <= last_pos`` was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.joins import checked_broadcast
from logtide.operators.ordered import range_blocks
from logtide.sources.namespace import Namespace


def latest_cursors(cursors: DataFrame) -> DataFrame:
    """Per (reader, stream) the save with the greatest ``saved_at``; on ties
    the largest ``last_pos`` (null only when all tied rows are null)."""
    latest = cursors.groupBy("reader", "stream").agg(F.max("saved_at").alias("saved_at"))
    return (
        cursors.join(latest, ["reader", "stream", "saved_at"])
        .groupBy("reader", "stream", "saved_at")
        .agg(F.max("last_pos").alias("last_pos"))
    )


def records_at_or_below(records: DataFrame, probes: DataFrame, blocks: int | None = None) -> DataFrame:
    """For each probe ``(probe_id, stream, at_pos)``, unique in
    ``(probe_id, stream)``, the number of records of
    its stream with ``pos <= at_pos``.

    Records and probes are merged in ``(stream, pos)`` order and a running
    count of records is taken, so no record is paired with a probe: the work
    is one range-partitioned pass however many readers share a stream.
    Within a block the count is a window; across blocks an offset from the
    per-block summary is added."""
    recs = records.select("stream", "pos", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("probe_id"))
    prb = probes.select("stream", F.col("at_pos").alias("pos"), F.lit(1).alias("_kind"), "probe_id")
    merged = recs.unionByName(prb)
    keyed = range_blocks(merged, ["stream"], ["pos", "_kind", "probe_id"], blocks)
    is_rec = F.when(F.col("_kind") == 0, 1).otherwise(0)
    summary = keyed.groupBy("stream", "_blk").agg(F.sum(is_rec).alias("_n"))
    before = Window.partitionBy("stream").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy("stream", "_blk").orderBy("pos", "_kind", "probe_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = keyed.withColumn("_run", F.sum(is_rec).over(inside)).where(F.col("_kind") == 1)
    return counted.join(checked_broadcast(summary), ["stream", "_blk"]).select(
        "probe_id", "stream", (F.col("_run") + F.col("_off")).cast("bigint").alias("n_at_or_below")
    )


def reader_backlog(ns: Namespace) -> DataFrame:
    """Per (reader, stream): the latest cursor and how many records lie
    beyond it (all of the stream's records when ``last_pos`` is null)."""
    cur = latest_cursors(ns.cursors()).withColumn("probe_id", F.col("reader"))
    recs = ns.distinct_records(columns=["stream", "pos"])
    totals = recs.groupBy("stream").agg(F.count(F.lit(1)).alias("_total"))
    probes = cur.where(F.col("last_pos").isNotNull()).select("probe_id", "stream", F.col("last_pos").alias("at_pos"))
    below = records_at_or_below(recs, probes)
    out = cur.join(below, ["probe_id", "stream"], "left").join(totals, "stream", "left")
    total = F.coalesce("_total", F.lit(0))
    backlog = F.when(F.col("last_pos").isNull(), total).otherwise(total - F.coalesce("n_at_or_below", F.lit(0)))
    return out.select("reader", "stream", "saved_at", "last_pos", backlog.cast("bigint").alias("backlog"))


def cursor_regressions(cursors: DataFrame) -> DataFrame:
    """Saves whose position is below the previous save's for the same reader
    and stream (or null after a non-null one). Identical rows count once;
    rows sharing a ``saved_at`` collapse to the largest ``last_pos``. The
    window groups are the saves of one reader and stream, which grow with
    time, not with the log."""
    saves = cursors.groupBy("reader", "stream", "saved_at").agg(F.max("last_pos").alias("last_pos"))
    w = Window.partitionBy("reader", "stream").orderBy("saved_at")
    prev = saves.withColumn("prev_saved_at", F.lag("saved_at").over(w)).withColumn(
        "prev_last_pos", F.lag("last_pos").over(w)
    )
    regress = (F.col("last_pos") < F.col("prev_last_pos")) | (
        F.col("last_pos").isNull() & F.col("prev_last_pos").isNotNull()
    )
    return prev.where(F.col("prev_saved_at").isNotNull() & regress).select(
        "reader", "stream", "saved_at", "last_pos", "prev_saved_at", "prev_last_pos"
    )
