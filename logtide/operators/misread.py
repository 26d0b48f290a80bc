"""Repairing text whose UTF-8 bytes were once read as ISO-8859-1 and encoded again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import LATIN1, is_well_formed_utf8
from logtide.session import cut_lineage
from logtide.sinks.log import replace_table
from logtide.sources.namespace import Namespace

#: Each round halves the bytes above 0x7F, and a payload has fewer than 2**31 bytes.
MOST_ROUNDS = 31


def _one_byte_characters(text: Column) -> Column:
    """Whether the text has characters above U+007F, and none above U+00FF."""
    return text.rlike(r"[^\x00-\x7F]") & ~text.rlike(r"[^\x00-\xFF]")


def repaired(payload: str) -> Column:
    """A struct of the repaired ``text`` and the number of ``rounds`` it took; null if the payload isn't misread.

    A payload is misread when it is UTF-8 text of characters up to U+00FF, some of them above U+007F, whose code points
    as bytes are UTF-8 too. These bytes replace it, and again while the result is misread."""

    def once(state: Column, _: Column) -> Column:
        read = F.when(_one_byte_characters(state["text"]), F.encode(state["text"], LATIN1).cast("string"))
        return F.when(F.is_valid_utf8(read), F.struct(read.alias("text"), (state["rounds"] + 1).alias("rounds"))).otherwise(state)

    text = F.col(payload).cast("string")
    start = F.struct(text.alias("text"), F.lit(0).alias("rounds"))
    final = F.reduce(F.sequence(F.lit(1), F.lit(MOST_ROUNDS)), start, once)
    likely = F.when(is_well_formed_utf8(payload), _one_byte_characters(text))
    return F.when(likely, F.when(final["rounds"] > 0, final))


def repair_log(ns: Namespace) -> DataFrame:
    """Put a log with repaired payloads in place of the old one, and return ``stream, pos, rounds, text`` of those changed.

    Positions, txids and all other payloads stay. A run that fails leaves the old log, and a second run repairs nothing."""
    rows = ns.records().withColumn("_repaired", repaired("payload"))
    changed = rows.where(F.col("_repaired").isNotNull()).select("stream", "pos", "_repaired.rounds", "_repaired.text")
    changed = cut_lineage(changed.distinct())
    payload = F.coalesce(F.col("_repaired.text").cast("binary"), "payload").alias("payload")
    replace_table(ns, "log_records", rows.select("pos", "txid", payload, "stream").write.parquet)
    return changed
