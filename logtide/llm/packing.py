"""Pack tokenized documents into sequences of a fixed length.

Lengths run from 1 to the sequence length, so a histogram of lengths states
the whole packing problem in a table of bounded size. The plan is made on that
histogram: exact complements first (one, two or three lengths that together
fill a gap exactly), then best fit for what is left. Spark counts the
histogram, and numbers and places the pieces; documents never reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.bpe import encoder
from logtide.llm.common import number_within, slices, stage_for_numbering

SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """Encode each document's ``text``, append ``end_id`` and cut what is longer than ``length``.

    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned
    32-bit). A null text counts as empty and gives one piece with the end id.
    Other columns of ``docs`` are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_bytes())
    end, size = np.array([end_id], "<u4").tobytes(), 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).encode
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                ids += end
                for piece, start in enumerate(range(0, len(ids), size)):
                    own = ids[start : start + size]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, own))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


Plan = list[tuple[int, int, int, int, int]]


class LengthSums:
    """Index of the sums of one, two and three available lengths.

    For each sum it keeps the place of the next combination to try, the one with the longest short pieces first, so that
    short pieces are left for the end. Lengths only run out, so what has failed once never fits again, and each
    combination is looked at once.
    """

    def __init__(self, left: list[int]):
        self.left = left
        self.low_of_two = [total // 2 for total in range(len(left))]
        self.low_of_three = [total // 3 for total in range(len(left))]

    def pair(self, total: int) -> tuple[int, ...] | None:
        low = self.low_of_two[total]
        while low and not (self.left[low] and self.left[total - low] > (2 * low == total)):
            low -= 1
        self.low_of_two[total] = low
        return (total - low, low) if low else None

    def find(self, total: int, most: int) -> tuple[int, ...] | None:
        """Up to ``most`` available lengths, three at most, with the sum ``total``."""
        if self.left[total]:
            return (total,)
        if most > 1 and (found := self.pair(total)):
            return found
        if most < 3:
            return None
        low = self.low_of_three[total]
        while low:
            rest = self.pair(total - low) if self.left[low] else None
            if rest and all(self.left[length] >= n for length, n in Counter((*rest, low)).items()):
                break
            low -= 1
        self.low_of_three[total] = low
        return (*rest, low) if low else None


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences for ``counts`` (pieces per length, 1 to ``capacity``).

    Complements of two and three pieces take one sequence each without waste. Where there are few short pieces, they may use
    up what best fit needs later. So plans with complements of at most two pieces and one piece are made too; of plans
    that are equally short, the one with the larger complements counts. See :func:`plan_with_complements` for the rows.
    """
    return min((plan_with_complements(counts, capacity, most) for most in (3, 2, 1)), key=lambda plan: plan[0])[1]


def plan_with_complements(counts: dict[int, int], capacity: int, most: int) -> tuple[int, Plan]:
    """Fill gaps exactly with up to ``most`` pieces, then place the rest where it fits best.

    From the longest piece on, the gap behind it is filled exactly as often as the counts allow. Returns the number of
    sequences and rows ``(length, first, each, sequence, offset)``: from number ``first`` of its length on, pieces go
    ``each`` to a sequence, from ``sequence`` on, the first at ``offset``. A row holds until the next one of its length.
    Every step uses up a length or a kind of gap, so the number of rows depends on ``capacity`` and not on the number of
    pieces.
    """
    left = [counts.get(length, 0) for length in range(capacity + 1)]
    used = [0] * (capacity + 1)
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    gaps: dict[int, list[tuple[int, int]]] = {}
    sums = LengthSums(left)

    def place(length: int, each: int, bins: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], each, sequence, offset))
        used[length] += each * bins
        left[length] -= each * bins

    for longest in range(capacity, 0, -1):
        while left[longest]:
            found = sums.find(capacity - longest, most) if longest < capacity else ()
            if found is None:
                break
            need = Counter((longest, *found))
            bins = min(left[length] // n for length, n in need.items())
            if not bins:  # the complement needs the last piece of this length itself
                break
            offset = 0
            for length, n in need.items():
                place(length, n, bins, sequences, offset)
                offset += n * length
            sequences += bins

    for longest in range(capacity, 0, -1):
        while left[longest]:
            gap = next((gap for gap in range(longest, capacity + 1) if gaps.get(gap)), None)
            if gap is None:
                gap, bins = capacity, -(-left[longest] // (capacity // longest))
                sequence = sequences
                sequences += bins
            else:
                sequence, bins = gaps[gap].pop()
            each = min(gap // longest, left[longest])
            filled = min(bins, left[longest] // each)
            place(longest, each, filled, sequence, capacity - gap)
            if gap > each * longest:
                gaps.setdefault(gap - each * longest, []).append((sequence, filled))
            if bins > filled:
                gaps.setdefault(gap, []).append((sequence + filled, bins - filled))
    return sequences, rows


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps and never beyond
    ``capacity``. All other columns are kept; an empty table gives an empty one.
    """
    staged = stage_for_numbering(pieces)
    counts = {row["length"]: row["count"] for row in staged.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast(plan)
    numbered = number_within(staged, "length", "_number")
    schema = numbered.drop("_number").schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, each, sequences, offsets = plan.value.T
        keys = lengths << 48 | firsts
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            at = np.searchsorted(keys, length << 48 | number, "right") - 1
            turn, place = np.divmod(number - firsts[at], np.maximum(each[at], 1))
            columns = [batch.column(k) for k, name in enumerate(batch.schema.names) if name != "_number"]
            columns += [pa.array(sequences[at] + turn), pa.array(offsets[at] + place * length)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return numbered.mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """Join placed pieces that carry their ``ids`` into ``sequence_id, ids``, one row per sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
