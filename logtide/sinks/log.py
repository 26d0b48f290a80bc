"""Writes to a namespace: record appends, registry entries, published tables.

Appends add Parquet files to ``<write_root>/log_records_appended``, one
committed Spark job per append. A reader that lists the folder while the job
commits may see part of it. One writer per stream at a time is assumed (there is no lock);
two writers appending to the same stream concurrently could pick the same
positions. Rows to append are materialised before the write, so the
returned DataFrame does not change when the log grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import encode_utf8
from logtide.operators.joins import checked_broadcast
from logtide.operators.ordered import number_rows
from logtide.session import create_marker, cut_lineage, folder_names
from logtide.sources.namespace import Namespace


def stream_tails(ns: Namespace, streams: DataFrame) -> DataFrame:
    """Per requested stream (a one-column DataFrame of names): the greatest
    txid and pos among its records, -1 when it has none."""
    names = streams.select("stream").distinct()
    small = checked_broadcast(names)
    recs = ns.records().join(small, "stream", "left_semi")
    tails = recs.groupBy("stream").agg(F.max("txid").alias("last_txid"), F.max("pos").alias("last_pos"))
    return names.join(tails, "stream", "left").select(
        "stream",
        F.coalesce("last_txid", F.lit(-1)).cast("bigint").alias("last_txid"),
        F.coalesce("last_pos", F.lit(-1)).cast("bigint").alias("last_pos"),
    )


def append_records(ns: Namespace, records: DataFrame, max_records_per_file: int | None = None) -> None:
    """Append rows ``(pos, txid, payload, stream)`` to the log and register
    any stream that is not yet in the registry."""
    out = records.select("pos", "txid", "payload", "stream")
    writer = out.sortWithinPartitions("stream", "pos").write.mode("append")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(ns.appended_path("log_records"))
    register_streams(ns, out.select("stream").distinct())


def register_streams(ns: Namespace, names: DataFrame) -> DataFrame:
    """Add registry rows (``created_at`` null) for names not yet registered.
    Running it again adds nothing."""
    new = names.select("stream").distinct().join(ns.registry().select("stream"), "stream", "left_anti")
    new = cut_lineage(new.select("stream", F.lit(None).cast("timestamp").alias("created_at")))
    if not new.isEmpty():
        new.write.mode("append").parquet(ns.appended_path("log_streams"))
    return new


def text_records(rows: DataFrame, text: str = "text") -> DataFrame:
    """Text rows with ``pos, txid, stream`` to log records (UTF-8 payload)."""
    return rows.select("pos", "txid", encode_utf8(text).alias("payload"), "stream")


def last_write_wins(writes: DataFrame, key: str, value: str, order_by: str) -> DataFrame:
    """Replay a key-value write log: per key (exactly as written) the write
    with the greatest ``order_by`` wins, and a null ``value`` deletes the
    key. ``max_by`` aggregates partially in every task, so a key written
    very often does not gather its writes into one task."""
    last = writes.groupBy(key).agg(F.max_by(F.struct(value, order_by), order_by).alias("_w"))
    return last.where(F.col(f"_w.{value}").isNotNull()).select(
        key, F.col(f"_w.{value}").alias(value), F.col(f"_w.{order_by}").alias(order_by)
    )


def publish_lookup(writes: DataFrame, path: str, key: str, value: str, order_by: str) -> DataFrame:
    """Replace the lookup table at ``path`` with the current value of every
    key (:func:`last_write_wins`); no other table is touched."""
    return publish_table(last_write_wins(writes, key, value, order_by), path)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` whole; no other table is touched."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(ns: Namespace, table: str, write: Callable[[str], None]) -> DataFrame:
    """Put a new version in place of a table of the namespace and return it.

    ``write`` writes the whole table as Parquet to the path that it is given. Readers move to it when it is complete, in
    one step; if ``write`` fails, they keep the old table. The new version can be computed from the old one, whose files
    stay (:meth:`Namespace.retired_paths`). Of two replacements at a time, one fails. Rows appended to the table meanwhile
    would be lost, so a replacement counts as the one writer of every stream."""
    versions = ns.versions_path(table)
    earlier = [int(name.split("_")[0].split(".")[0]) for name in folder_names(ns.spark, versions)]
    path = f"{versions}/{max(earlier, default=0) + 1:08d}"
    write(path)
    create_marker(ns.spark, f"{path}.complete")
    return ns.table(table)


class TxidRegression(ValueError):
    """New txids would be lower than txids already in the stream."""


def stream_tail(ns: Namespace, stream: str) -> tuple[F.Column, F.Column]:
    """Scalar subqueries: the stream's greatest txid and pos, -1 when empty."""
    recs = ns.records([stream])
    last_txid = recs.agg(F.coalesce(F.max("txid"), F.lit(-1)).cast("bigint")).scalar()
    last_pos = recs.agg(F.coalesce(F.max("pos"), F.lit(-1)).cast("bigint")).scalar()
    return last_txid, last_pos


def _numbered_for(ns: Namespace, df: DataFrame, stream: str, order_by: list[str]) -> tuple[DataFrame, F.Column]:
    last_txid, last_pos = stream_tail(ns, stream)
    numbered = number_rows(df, [], order_by, out="seq")
    rows = numbered.withColumn("pos", last_pos + 1 + F.col("seq")).withColumn("stream", F.lit(stream))
    return rows, last_txid


def append_sequenced(ns: Namespace, df: DataFrame, stream: str, order_by: list[str], text: str = "text") -> DataFrame:
    """Append the ``text`` column of ``df`` to ``stream`` in ``order_by``
    order (unique across ``df``) with dense txids continuing after the
    stream's last txid, from 0 on an empty or new stream.

    Returns the appended rows: ``df``'s columns plus ``seq`` (0-based order),
    ``txid``, ``pos`` and ``stream``. Numbering is distributed, so the input
    is never gathered into one task.
    """
    rows, last_txid = _numbered_for(ns, df, stream, order_by)
    rows = cut_lineage(rows.withColumn("txid", last_txid + 1 + F.col("seq")))
    append_records(ns, text_records(rows, text))
    return rows


def append_timestamped(
    ns: Namespace,
    df: DataFrame,
    stream: str,
    order_by: list[str],
    time_col: str | None = None,
    text: str = "text",
    strict: bool = False,
) -> DataFrame:
    """Append the ``text`` column of ``df`` to ``stream`` in ``order_by``
    order with txid = ``time_col`` in epoch ms (sub-millisecond digits
    truncated), or the write time when ``time_col`` is None. Txids may
    repeat.

    With ``time_col``, if the smallest new txid is below the stream's last
    txid nothing is appended and the result is empty (or, with ``strict``,
    :class:`TxidRegression` is raised). The write time is never below the
    last txid.
    """
    rows, last_txid = _numbered_for(ns, df, stream, order_by)
    if time_col is None:
        txid = F.greatest(F.unix_millis(F.current_timestamp()), last_txid)
    else:
        txid = F.unix_millis(F.col(time_col))
    rows = cut_lineage(rows.withColumn("txid", txid).withColumn("_last_txid", last_txid))
    if not rows.where(F.col("txid") < F.col("_last_txid")).isEmpty():
        if strict:
            raise TxidRegression(f"new txids go below the last txid of {stream!r}")
        return rows.drop("_last_txid").limit(0)
    rows = rows.drop("_last_txid")
    append_records(ns, text_records(rows, text))
    return rows
