"""How records are dealt out to files: cuts by bytes or by number of records, found on sizes alone.

The cuts are worked out on narrow rows without payloads, as a distributed
running total. They form a table with about one row for each file. The records
then find their file there, and each payload is shuffled once, to its file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.joins import checked_broadcast
from logtide.operators.ordered import BLOCK, range_blocks
from logtide.sources.namespace import Namespace


def running_total(rows: DataFrame, amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all earlier records of the stream, in ``pos`` order.

    A hot stream is spread over many blocks; only one sum for each block and stream crosses them."""
    blocks = range_blocks(rows, ["stream"], ["pos"])
    before = Window.partitionBy("stream").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy("stream", BLOCK).agg(F.sum(amount).alias("_sum"))
    sums = checked_broadcast(sums.select("stream", BLOCK, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("stream", BLOCK).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return blocks.join(sums, ["stream", BLOCK]).withColumn(out, total).drop("_before", "_row")


def cuts(rows: DataFrame, part: Column) -> DataFrame:
    """``stream, first_pos, part`` wherever ``part`` changes along the stream, or a new block of rows begins."""
    order = Window.partitionBy("stream", BLOCK).orderBy("pos")
    changed = rows.withColumn("part", part).withColumn("_last", F.lag("part").over(order))
    changed = changed.where(F.col("_last").isNull() | (F.col("_last") != F.col("part")))
    return changed.select("stream", F.col("pos").alias("first_pos"), "part")


def cuts_by_bytes(ns: Namespace, target: int) -> DataFrame:
    """Cut every stream into parts of at most ``2 * target`` payload bytes, or one record.

    A record above ``target`` is a part of its own. Of the others, those that begin within the same ``target`` bytes
    belong together. So a stream has at most one part more than its bytes hold whole targets."""
    size = F.octet_length("payload").cast("bigint").alias("size")
    sizes = ns.distinct_records(columns=["stream", "pos", size])
    sizes = sizes.withColumn("small", F.when(F.col("size") <= target, F.col("size")).otherwise(0))
    part = F.when(F.col("size") > target, -1 - F.col("pos")).otherwise(F.floor(F.col("before") / target))
    return cuts(running_total(sizes, "small", "before"), part)


def cuts_by_count(ns: Namespace, most: int) -> DataFrame:
    """Cut every stream into parts of ``most`` records each; the last may hold fewer."""
    records = ns.distinct_records(columns=["stream", "pos"]).withColumn("one", F.lit(1))
    return cuts(running_total(records, "one", "before"), F.floor(F.col("before") / most))


def part_of(cuts: DataFrame) -> Column:
    """The ``part`` in which a record lies, by its ``stream`` and ``pos``.

    The cuts are held in memory, as Spark does with the list of files that they lead to."""
    table = cuts.toPandas().sort_values(["stream", "first_pos"])
    held = {name: (own["first_pos"].to_numpy(), own["part"].to_numpy()) for name, own in table.groupby("stream")}
    shared = cuts.sparkSession.sparkContext.broadcast(held)

    def find(stream: pd.Series, pos: pd.Series) -> pd.Series:
        codes, names = pd.factorize(stream)
        found = np.empty(len(pos), np.int64)
        for code, name in enumerate(names):
            first, part = shared.value[name]
            own = codes == code
            found[own] = part[np.searchsorted(first, pos[own], "right") - 1]
        return pd.Series(found)

    return F.pandas_udf(find, "long")("stream", "pos")
