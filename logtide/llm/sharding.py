"""Deal documents out to shards of nearly equal size, equal texts together."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import number_within, stage_for_numbering
from logtide.operators.joins import checked_broadcast
from logtide.session import cut_lineage

#: Groups with at least this fraction of all bytes are joined apart from the others, so that none lands in one task.
LARGE = 1 / 16_384


def schedule(counts: dict[int, int], shards: int) -> Iterator[tuple[int, int, int, int]]:
    """Longest processing time first: the largest item goes to the least loaded shard, and so on; of equal loads, to the
    first shard.

    ``counts`` are the numbers of items by size. Yields ``(size, first, stop, shard)``: the items of a size from number
    ``first`` up to ``stop`` go to the shard. Items of one size are dealt in one step, however many there are.
    """
    loads = [(0, shard) for shard in range(shards)]
    for size, count in sorted(counts.items(), reverse=True):
        taken = [0] * shards
        if count > shards:  # all shards fill up to the highest level that the items reach everywhere

            def needed(level: int) -> int:
                return sum(max(0, -(-(level - load) // size)) for load, _ in loads)

            levels = range(loads[0][0], max(loads)[0] + size * count + 1)
            level = levels[bisect_right(levels, count, key=needed) - 1]
            for load, shard in loads:
                taken[shard] = max(0, -(-(level - load) // size))
            loads = [(load + size * taken[shard], shard) for load, shard in loads]
            heapq.heapify(loads)
        for _ in range(count - sum(taken)):
            load, shard = loads[0]
            heapq.heapreplace(loads, (load + size, shard))
            taken[shard] += 1
        first = 0
        for shard, own in enumerate(taken):
            if own:
                yield size, first, first + own, shard
                first += own


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Give every document a shard so that the shards' bytes are nearly equal.

    Groups of equal texts stay together, and every group is scheduled by its
    bytes. The schedule needs the number of groups of each size only, and there
    are far fewer sizes than groups.

    Returns ``doc_id, size, text_crc32, shard, slot``: ``size`` is the text's
    UTF-8 bytes plus 1, and ``slot`` numbers a shard's documents from 0
    without gaps. A null text counts as empty. Rows with an equal or null
    ``doc_id`` are kept apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage_for_numbering(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_group"),
        )
    )
    groups = stage_for_numbering(rows.groupBy("_group").agg(F.sum("size").alias("_bytes")))
    counts = {row["_bytes"]: row["count"] for row in groups.groupBy("_bytes").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        list(schedule(counts, shards)), "_bytes long, _first long, _stop long, shard int"
    )
    own = (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_stop"))
    numbered = number_within(groups, "_bytes", "_number").join(checked_broadcast(plan), "_bytes").where(own)
    dealt = cut_lineage(numbered.select("_group", "_bytes", "shard"))
    large = F.col("_bytes") >= LARGE * sum(size * count for size, count in counts.items())
    few, rest = dealt.where(large).select("_group", "shard"), dealt.where(~large).select("_group", "shard")
    apart = rows.join(F.broadcast(few), "_group")
    others = rows.join(F.broadcast(few), "_group", "left_anti").join(rest, "_group")
    return number_within(cut_lineage(apart.unionByName(others).drop("_group")), "shard", "slot")
