"""Documents that share most of their five-word shingles.

MinHash bands propose pairs. Their MinHash values are then compared a few at a
time, and a pair is dropped as soon as the posterior probability that its
Jaccard similarity reaches the threshold falls below a tolerance. Documents
that stay linked are verified exactly on their shingles. Equal texts are
treated as one with a weight, and large groups are cut into blocks that are
compared in separate tasks, so pairs are only ever counted and never written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import PART, ROW, hash_words, slices, stage_for_numbering
from logtide.llm.components import connected_components
from logtide.operators.joins import checked_broadcast
from logtide.session import cut_lineage

SHINGLE = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS = 27
BAND_ROWS = 5
#: Most texts, and shingles in them, that one block holds. Larger groups are compared block by block.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 2_000_000
COLUMNS = 4_096


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the texts' five-word runs, and the place in them where each text begins.

    Words are runs without ASCII white space. A text of one to four words has
    one shingle of all of them; one without words has none.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    starts, _, words = hash_words(data)
    first = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in texts[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), first
    with np.errstate(over="ignore"):
        counts = np.diff(np.append(first, len(words)))
        sizes = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
        begin = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(first - begin, sizes)
        last = np.repeat(first + counts, sizes)
        runs = np.zeros(len(at), np.uint64)
        for k in range(SHINGLE):
            word = np.where(at + k < last, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
            runs = (runs ^ word) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(32)
    return runs, begin


def signatures(runs: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The smallest of each of ``BANDS * BAND_ROWS`` hashes of the shingles of each text that has any."""
    rng = np.random.default_rng(5)
    mixers = rng.integers(1, 1 << 32, (BANDS * BAND_ROWS, 2), dtype=np.uint64).astype(np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begin), len(mixers)), np.uint32)
    with np.errstate(over="ignore"):
        for k, (mask, factor) in enumerate(mixers):
            out[:, k] = np.minimum.reduceat((short ^ mask) * (factor | np.uint32(1)), begin)
    return out


def least_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that keep a pair.

    With a uniform prior, the probability that the similarity reaches the
    threshold after ``m`` matches is that of at most ``m`` successes in
    ``compared + 1`` trials at the threshold.
    """
    below = 0.0
    for m in range(compared + 1):
        below += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if below >= tolerance:
            return m
    return compared


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, key, words, signature``; ``key`` is equal for equal word sequences and null without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            runs, begin = shingles([text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()])
            sizes = np.diff(np.append(begin, len(runs)))
            some = np.flatnonzero(sizes)
            keys, marks = [None] * len(sizes), [None] * len(sizes)
            if len(some):
                marked = signatures(runs, begin[some])
                for k, key, mark in zip(some.tolist(), text_keys(runs, begin[some]), marked):
                    keys[k], marks[k] = key, mark.tobytes()
            own = [batch.column("doc_id"), batch.column("text_hash")]
            columns = [*own, pa.array(keys, pa.binary()), pa.array(sizes), pa.array(marks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "key", "words", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, key binary, words long, signature binary"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(describe, schema)


def text_keys(runs: np.ndarray, begin: np.ndarray) -> list[bytes]:
    """128 bits for each text, from all its shingles."""
    with np.errstate(over="ignore"):
        other = (runs ^ runs >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
        sums = np.stack([np.add.reduceat(runs, begin), np.add.reduceat(other ^ other >> np.uint64(32), begin)], 1)
    return [row.tobytes() for row in sums]


def in_blocks(members: DataFrame, group: str, weight: str) -> DataFrame:
    """Deal the members of each group out to cells, so that every two of them meet in a cell.

    A group within the limits of a block is one cell. A larger one is cut into
    blocks by the hash of ``node``, and each two blocks are a cell. Adds
    ``low, high`` (the cell's blocks) and ``part`` (the member's own), and
    sorts each partition by cell.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_texts"), F.sum(weight).alias("_weight"))
    sizes = sizes.filter("_texts > 1")
    parts = F.ceil(F.greatest(F.col("_texts") / BLOCK_TEXTS, F.col("_weight") / BLOCK_SHINGLES)).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("_parts")).cast("int")
    cells = (
        members.join(sizes.select(group, parts.alias("_parts")), group)
        .withColumn("part", part)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")})
        .drop("_parts", "_other")
    )
    return cells


def cell_rows(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The rows of each cell together, from partitions that are sorted by cell."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        keys = np.stack([held[name].to_numpy() for name in (group, "low", "high")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for start, end in zip([0, *edges.tolist()], edges.tolist()):
            yield held.slice(start, end - start)
        held = held.slice(int(edges[-1]) if len(edges) else 0).combine_chunks()
    if held is not None and len(held):
        yield held


def link_cells(cells: DataFrame, group: str, value: str, links: Callable) -> DataFrame:
    """Compare the members of each cell. ``links`` gets a cell's table and yields
    ``(place, places after it that it is linked with)``.

    Returns ``a, b, n``: enough links to connect what is connected within a
    cell, and for each node with links their weight ``n`` (``b`` is null).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cell_rows(batches, group):
            nodes, parts = table["node"].to_numpy(), table["part"].to_numpy()
            if len(nodes) < 2:
                continue
            weights = table["copies"].to_numpy()
            crossing = bool(table["low"][0].as_py() != table["high"][0].as_py())
            roots, sums, rows = list(range(len(nodes))), np.zeros(len(nodes), np.int64), []

            def root(k: int) -> int:
                while roots[k] != k:
                    roots[k] = k = roots[roots[k]]
                return k

            for one, others in links(table):
                # Two members of the same block meet in a cell of their own.
                others = others[parts[others] != parts[one]] if crossing else others
                sums[one] += weights[others].sum()
                np.add.at(sums, others, weights[one])
                for other in others.tolist():
                    if (a := root(one)) != (b := root(other)):
                        roots[a] = b
                        rows.append((int(nodes[one]), int(nodes[other]), 0))
            linked = np.flatnonzero(sums)
            rows += zip(nodes[linked].tolist(), [None] * len(linked), sums[linked].tolist())
            if rows:
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])

    chosen = cells.select(group, "low", "high", "part", "node", "copies", value)
    dealt = chosen.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")
    return dealt.mapInArrow(compare, "a long, b long, n long")


def likely_links(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Links that the comparison of MinHash values leaves, one band's worth of values after the other."""
    marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(table), -1)
    steps = [(start, start + BANDS, least_matches(start + BANDS)) for start in range(0, marks.shape[1], BANDS)]
    for one in range(len(marks) - 1):
        others, matches = np.arange(one + 1, len(marks)), 0
        for start, end, least in steps:
            matches = matches + (marks[others, start:end] == marks[one, start:end]).sum(1)
            stay = matches >= least
            others, matches = others[stay], matches[stay]
            if not len(others):
                break
        yield one, others


def exact_links(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Links by the exact similarity of the shingle sets."""
    sets = [np.frombuffer(data, np.uint64) for data in table["shingles"].to_pylist()]
    sizes = np.array([len(own) for own in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    places = (np.cumsum(shared) - 1)[columns]
    rows = np.repeat(np.arange(len(sets)), sizes)[shared[columns]]
    places = places[shared[columns]]
    order = np.argsort(places, kind="stable")
    rows, places = rows[order], places[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(places, [start, start + COLUMNS])
        used = np.zeros((len(sets), COLUMNS), np.float32)
        used[rows[low:high], places[low:high] - start] = 1
        common += used @ used.T
    for one in range(len(sets) - 1):
        others = np.arange(one + 1, len(sets))
        both = common[one, others].astype(np.float64)
        yield one, others[both >= THRESHOLD * (sizes[one] + sizes[others] - both) - 1e-9]


def shingle_sets(members: DataFrame) -> DataFrame:
    """``node, root, copies, shingles`` for rows whose ``text`` has the member's ``key``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            runs, begin = shingles(batch.column("text").cast(pa.binary()).to_pylist())
            ends = np.append(begin[1:], len(runs))
            same = [own == key for own, key in zip(text_keys(runs, begin), batch.column("key").to_pylist())]
            sets = [np.unique(runs[start:end]).tobytes() for start, end in zip(begin, ends)]
            columns = [batch.column("node"), batch.column("root"), batch.column("copies"), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "root", "copies", "shingles"]).filter(pa.array(same))

    return members.select("node", "root", "copies", "key", "text").mapInArrow(
        cut, "node long, root long, copies long, shingles binary"
    )


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every document and the number of its links.

    A link is a similarity of at least ``THRESHOLD``; a class is all that
    links connect. Returns ``doc_id, class_id, n_links``: ``class_id`` is the
    smallest ``doc_id`` of the class, and ``n_links`` counts other documents,
    copies included. A null text or one without words has no links and is a
    class of its own. Rows with an equal ``doc_id`` are different documents.
    """
    rows = stage_for_numbering(sketch(docs)).drop(PART)
    texts = cut_lineage(
        rows.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min(ROW).alias("node"),
            F.count(F.lit(1)).alias("copies"),
            F.min("doc_id").alias("least_id"),
            F.first("doc_id").alias("doc_id"),
            F.first("text_hash").alias("text_hash"),
            F.first("words").alias("words"),
            F.first("signature").alias("signature"),
        )
    )

    size = 4 * BAND_ROWS
    bands = F.expr(
        f"transform(sequence(0, {BANDS - 1}), k -> xxhash64(k, substring(signature, k * {size} + 1, {size})))"
    )
    proposed = texts.select("node", F.lit(1).alias("one"), F.explode(bands).alias("bucket"))
    cells = in_blocks(proposed, "bucket", "one").join(texts.select("node", "copies", "signature"), "node")
    likely = link_cells(cells, "bucket", "signature", likely_links).filter("b is not null").select("a", "b")
    groups = connected_components(likely)

    members = cut_lineage(texts.drop("signature").join(groups, "node"))
    found = checked_broadcast(members.withColumnRenamed("doc_id", "_member"))
    # By the text's hash too: many different rows may share a doc_id, or have none.
    with_text = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        found, ["text_hash"]
    ).filter(F.col("doc_id").eqNullSafe(F.col("_member")))
    # A doc_id may stand for several rows with the same text; one of them is enough.
    sets = cut_lineage(shingle_sets(with_text).dropDuplicates(["node"]))
    weighed = sets.withColumn("size", F.octet_length("shingles") / 8)
    exact = cut_lineage(link_cells(in_blocks(weighed, "root", "size"), "root", "shingles", exact_links))

    classes = connected_components(exact.filter("b is not null").select("a", "b"))
    links = exact.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    known = (
        texts.select("key", "node", "copies", F.col("least_id").alias("first_id"))
        .join(classes, "node", "left")
        .join(links, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    names = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = known.join(names, "root").select(
        "key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("doc_id", "key").join(known, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The first row of each class of near duplicates, with all columns."""
    rows = stage_for_numbering(docs)
    classes = find_near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    others = classes.filter("doc_id != class_id").select(F.col("doc_id").alias(ROW))
    return rows.join(others, ROW, "left_anti").select(*docs.columns)
