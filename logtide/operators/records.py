"""Record-level reads: whole streams, txid seeks, position ranges, metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8, is_well_formed_utf8
from logtide.operators.joins import checked_broadcast
from logtide.sources.namespace import Namespace


def scan_stream(ns: Namespace, stream: str) -> DataFrame:
    """Every record of ``stream`` as it stands when the read starts: the file
    list is fixed when the DataFrame is made. Gaps, repeats and decreasing
    txids are kept as they are."""
    return ns.distinct_records([stream]).select("pos", "txid", "payload")


def scan_from_txid(ns: Namespace, stream: str, from_txid: int, n: int | None = None) -> DataFrame:
    """Seek to the first record (smallest pos) whose txid reaches
    ``from_txid`` and read up to ``n`` records onward in pos order; later
    records are included even when their own txid is lower."""
    positions = ns.records([stream]).select("pos", "txid")
    start = positions.where(F.col("txid") >= F.lit(from_txid)).agg(F.min("pos")).first()[0]
    wanted = F.col("pos") >= F.lit(start).cast("bigint")
    if n is not None:  # the last position too, so that no other payload is read
        last = positions.where(wanted).select("pos").distinct().orderBy("pos").limit(int(n)).agg(F.max("pos")).first()[0]
        wanted = wanted & (F.col("pos") <= F.lit(last).cast("bigint"))
    return ns.records([stream]).where(wanted).select("pos", "txid", "payload").distinct().orderBy("pos")


def cursor_as_of(cursors: DataFrame, reader: str, at) -> DataFrame:
    """Per stream, ``reader``'s saved position as of time ``at``: the row with
    the greatest ``saved_at <= at``; on ties the largest ``last_pos`` (null
    only when every tied row is null)."""
    reader = reader if isinstance(reader, Column) else F.lit(reader)
    at = at if isinstance(at, Column) else F.lit(at)
    rows = cursors.where((F.col("reader") == reader) & (F.col("saved_at") <= at))
    latest = rows.groupBy("stream").agg(F.max("saved_at").alias("saved_at"))
    return (
        rows.join(latest, ["stream", "saved_at"])
        .groupBy("stream", "saved_at")
        .agg(F.max("last_pos").alias("last_pos"))
    )


def ranges_between(cursors: DataFrame, reader: str, start, end) -> DataFrame:
    """Position ranges ``(from_pos, until_pos]`` per stream between two
    cursor snapshots of one reader. Streams without an end position give no
    range; a missing start means the stream's beginning (``from_pos`` null)."""
    lo = cursor_as_of(cursors, reader, start).select("stream", F.col("last_pos").alias("from_pos"))
    hi = cursor_as_of(cursors, reader, end).select("stream", F.col("last_pos").alias("until_pos"))
    return hi.where(F.col("until_pos").isNotNull()).join(lo, "stream", "left")


def range_bounds(ranges: DataFrame, groups: int = 16) -> Column:
    """A filter that lets the Parquet scan skip what no range needs.

    Each stream with something to read has bounds of its own, as long as there are no more than ``groups`` such streams. Of
    more, neighbours by name share the outermost bounds. The filter is also evaluated for every row that the scan doesn't
    skip, and the JVM leaves a loop with more than 8,000 bytes of code uncompiled, so it has to stay short."""
    filled = ranges.where(F.col("from_pos").isNull() | (F.col("from_pos") < F.col("until_pos")))
    numbered = filled.withColumn("_group", F.ntile(groups).over(Window.orderBy("stream")))
    bounds = numbered.groupBy("_group").agg(
        F.min("stream").alias("first"),
        F.max("stream").alias("last"),
        F.min("from_pos").alias("low"),
        F.bool_or(F.col("from_pos").isNull()).alias("open"),
        F.max("until_pos").alias("high"),
    )
    wanted = F.lit(False)
    for row in bounds.collect():
        own = F.col("pos") <= F.lit(row["high"])
        own = own if row["open"] else (F.col("pos") > row["low"]) & own
        wanted = wanted | (own & F.col("stream").between(row["first"], row["last"]))
    return wanted


def scan_ranges(ns: Namespace, ranges: DataFrame) -> DataFrame:
    """Incremental read: per stream the records with ``from_pos < pos <=
    until_pos`` (null ``from_pos``: from the beginning), all streams
    together. Equal or reversed bounds give nothing for that stream."""
    small = checked_broadcast(ranges.select("stream", "from_pos", "until_pos"))
    recs = ns.records().where(range_bounds(small))
    joined = recs.join(small, "stream")
    keep = (F.col("from_pos").isNull() | (F.col("pos") > F.col("from_pos"))) & (F.col("pos") <= F.col("until_pos"))
    # Copies collapse after the range filter, so only records in range shuffle. They do so behind the shuffle: a task that
    # reads a large part of a file would otherwise hold all its payloads to look for copies.
    return joined.where(keep).select("stream", "pos", "txid", "payload").repartition("stream", "pos").distinct()


def describe_records(ns: Namespace) -> DataFrame:
    """Per-record metadata for inspection."""
    return ns.distinct_records(
        columns=["stream", "pos", "txid", F.octet_length("payload").cast("bigint").alias("n_bytes")]
    )


def decode_payload(ns: Namespace) -> DataFrame:
    """Payload as text (malformed UTF-8 replaced by U+FFFD) and whether the
    bytes were well-formed."""
    return ns.distinct_records().select(
        "stream", "pos", decode_utf8("payload").alias("text"), is_well_formed_utf8("payload").alias("well_formed")
    )


def count_records(ns: Namespace, streams: list[str] | None = None) -> DataFrame:
    """Number of records (distinct ``(stream, pos)``) in the given streams,
    or in the whole namespace; one row with ``n``. Only the key columns are
    read, and the count is aggregated partially in every task."""
    recs = ns.records(streams).select("stream", "pos").distinct()
    return recs.agg(F.count(F.lit(1)).alias("n"))
