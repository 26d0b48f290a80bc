"""Rewriting the log's files: fewer and larger ones, each with one stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.layout import cuts_by_bytes, part_of
from logtide.schema import RECORD_SCHEMA
from logtide.session import cut_lineage
from logtide.sinks.log import publish_table, replace_table
from logtide.sources.namespace import Namespace


def file_contents(ns: Namespace) -> DataFrame:
    """Rows and payload bytes of each stream in each file of the log, with the file's size on disk."""
    frames = [
        ns.spark.read.schema(RECORD_SCHEMA).parquet(path).select(
            "stream", F.octet_length("payload").cast("bigint").alias("size"), "_metadata.file_path", "_metadata.file_size"
        )
        for path in ns.table_paths("log_records")
    ]
    rows = reduce(lambda a, b: a.unionByName(b), frames)
    return rows.groupBy("stream", "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))


def _by_stream(contents: DataFrame, when: str) -> DataFrame:
    totals = {"files": F.count(F.lit(1)), "rows": F.sum("rows"), "bytes": F.sum("bytes")}
    return contents.groupBy("stream").agg(*(total.alias(f"{name}_{when}") for name, total in totals.items()))


def _on_disk(contents: DataFrame, when: str) -> DataFrame:
    files = contents.select("file_path", "file_size").distinct()
    return files.agg(F.count(F.lit(1)).alias(f"files_{when}"), F.coalesce(F.sum("file_size"), F.lit(0)).alias(f"disk_bytes_{when}"))


def compact_log(ns: Namespace, target: int = 128 << 20) -> DataFrame:
    """Put a compacted log in place of the old one and report files, rows and payload bytes of each stream.

    Copies of a record in the export collapse. Each new file holds records of one stream, in order, with at most
    ``2 * target`` payload bytes or a single record. The totals of files and bytes on disk go to the table
    ``compaction_report``. A run that fails leaves the old files as the log."""
    if target < 1:
        raise ValueError("target must be at least 1")
    before = cut_lineage(file_contents(ns))

    def write(path: str) -> None:
        rows = ns.records().withColumn("part", part_of(cuts_by_bytes(ns, target)))
        # The stream as a number: a name may be empty, which a folder's name can't be.
        rows = rows.withColumn("source", F.xxhash64("stream")).repartition("source", "part").distinct()
        rows.sortWithinPartitions("source", "part", "pos").write.partitionBy("source", "part").parquet(path)

    replace_table(ns, "log_records", write)
    after = cut_lineage(file_contents(ns))
    publish_table(_on_disk(before, "before").crossJoin(_on_disk(after, "after")), ns.overlay_path("compaction_report"))
    columns = [f"{name}_{when}" for name in ("files", "rows", "bytes") for when in ("before", "after")]
    return _by_stream(before, "before").join(_by_stream(after, "after"), "stream").select("stream", *columns)
