"""A reader's next incremental load, in two steps that can be repeated.

The new records land first, and the reader's cursors are saved second. A run
that stops between the two leaves the old cursors, so the next one reads the
same records again; it recognises those that have landed and adds the rest.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.cursors import latest_cursors
from logtide.operators.records import scan_ranges
from logtide.schema import RECORD_SCHEMA
from logtide.session import cut_lineage, path_exists
from logtide.sources.namespace import Namespace


def next_ranges(ns: Namespace, reader: str) -> DataFrame:
    """Per stream of the namespace ``from_pos``, the reader's latest cursor, and ``until_pos``, the end of the stream now.

    ``saved_at`` is the time of that cursor. A cursor beyond the end of its stream stays where it is."""
    registered = ns.registry().select("stream", F.lit(None).cast("bigint").alias("pos"))
    end = F.max(F.when(F.col("stream").isNotNull(), F.col("pos"))).alias("end")  # no name, no end
    ends = ns.records().select("stream", "pos").union(registered).groupBy("stream").agg(end)
    cursors = latest_cursors(ns.cursors().where(F.col("reader") == reader))
    cursors = cursors.select("stream", F.col("last_pos").alias("from_pos"), "saved_at")
    joined = ends.join(cursors, "stream", "left")
    return joined.select("stream", "from_pos", F.greatest("from_pos", "end").alias("until_pos"), "saved_at")


def landing_path(ns: Namespace, reader: str) -> str:
    return ns.overlay_path(f"landed_records/{quote(reader, safe='')}")


def landed_records(ns: Namespace, reader: str) -> DataFrame:
    """Every record that the reader's loads have landed, once."""
    path = landing_path(ns, reader)
    if not path_exists(ns.spark, path):
        return ns.spark.createDataFrame([], RECORD_SCHEMA)
    return ns.spark.read.schema(RECORD_SCHEMA).parquet(path)


def land_records(ns: Namespace, reader: str, ranges: DataFrame) -> None:
    """Add the records within ``ranges`` that have not landed yet."""
    new = scan_ranges(ns, ranges.where(F.col("until_pos").isNotNull()))
    new = new.join(landed_records(ns, reader).select("stream", "pos"), ["stream", "pos"], "left_anti")
    new.select(*RECORD_SCHEMA.names).write.mode("append").parquet(landing_path(ns, reader))


def save_cursors(ns: Namespace, reader: str, ranges: DataFrame) -> None:
    """Save ``until_pos`` as the reader's cursor of each stream, later than any before it even if clocks differ."""
    now = F.greatest(F.current_timestamp(), F.col("saved_at") + F.expr("INTERVAL 0.000001 SECOND"))
    cursors = ranges.select(F.lit(reader).alias("reader"), "stream", F.col("until_pos").alias("last_pos"), now.alias("saved_at"))
    cursors.write.mode("append").parquet(ns.appended_path("reader_cursors"))


def catch_up(ns: Namespace, reader: str) -> DataFrame:
    """Land every record after the reader's latest cursors, then save new ones from which the next run continues.

    Returns for each stream where the load began and ended, and the number and payload bytes of its new records. Records
    appended while it runs come with the next run. A cursor that was set back is followed: its records count again, but
    the landing table keeps each once."""
    ranges = cut_lineage(next_ranges(ns, reader))
    land_records(ns, reader, ranges)
    save_cursors(ns, reader, ranges)
    size = F.octet_length("payload").cast("bigint")
    landed = landed_records(ns, reader).select("stream", "pos", size.alias("size"))
    after = F.col("from_pos").isNull() | (F.col("pos") > F.col("from_pos"))
    counts = landed.join(ranges, "stream").where(after & (F.col("pos") <= F.col("until_pos")))
    counts = counts.groupBy("stream").agg(F.count(F.lit(1)).alias("records"), F.sum("size").alias("bytes"))
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "bytes")]
    return ranges.join(counts, "stream", "left").select("stream", "from_pos", "until_pos", *numbers)
