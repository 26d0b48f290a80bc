"""Erasing every record that mentions given users, wherever in its bytes it does so."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.joins import checked_broadcast
from logtide.session import cut_lineage
from logtide.sinks.log import replace_table
from logtide.sources.namespace import Namespace

#: A look-ahead, so that an id that begins inside another one is found too.
ID_SHAPED = "(?=([0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}))"


def mentions(ns: Namespace, users: DataFrame) -> DataFrame:
    """``stream, pos, size, user_id`` for every record and each of ``users`` (lower case) that its payload mentions.

    Bytes are read as Latin-1, where each byte is a character, so it doesn't matter what surrounds an id. Whatever has the
    form of an id is cut out of the payloads and joined to ``users``; their number doesn't slow down the search."""
    found = F.regexp_extract_all(F.decode("payload", "ISO-8859-1"), F.lit(ID_SHAPED), 1)
    cut_out = ns.records().select(
        "stream", "pos", F.octet_length("payload").cast("bigint").alias("size"), F.explode(found).alias("user_id")
    )
    return cut_out.withColumn("user_id", F.lower("user_id")).join(checked_broadcast(users), "user_id").distinct()


def erase_users(ns: Namespace, users: DataFrame) -> DataFrame:
    """Put a log without the records that mention ``users`` (a column ``user_id`` of UUID text) in place of the old one.

    Returns for each user, in lower case, the number of records that mentioned them, of streams these were in, and their
    payload bytes; a second run gives zeros. The other records keep position, txid and payload. A run that fails leaves
    the old log. The old files, which still hold the erased records, are the ``retired_paths`` of the namespace: its owner
    has to delete them to complete the erasure."""
    ids = cut_lineage(users.select(F.lower("user_id").alias("user_id")).distinct())  # asked for three times
    if not ids.where(~F.coalesce(F.col("user_id").rlike(f"^{ID_SHAPED}.{{36}}$"), F.lit(False))).isEmpty():
        raise ValueError("every user id must be UUID text")
    found = cut_lineage(mentions(ns, ids))
    erased = checked_broadcast(found.select("stream", "pos").distinct())
    kept = ns.records().join(erased, ["stream", "pos"], "left_anti").select("pos", "txid", "payload", "stream")
    replace_table(ns, "log_records", kept.write.parquet)
    counts = found.groupBy("user_id", "stream").agg(F.count(F.lit(1)).alias("records"), F.sum("size").alias("bytes"))
    counts = counts.groupBy("user_id").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("streams"), F.sum("bytes").alias("bytes")
    )
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "streams", "bytes")]
    return ids.join(counts, "user_id", "left").select("user_id", *numbers)
