"""Passages of a text that repeat the same words over and over.

A run is a stretch of words that keeps a period as far as it can: words one
period apart are equal. Every run holds a Lyndon word of the length of its
period, which is the longest one from its first word on, in the order of the
words or in the opposite order. So each word gives two candidates, and each
candidate is extended as far as it goes to both sides. How far two places agree
comes from suffix trees of the words and of their reversal: it is the depth of
the lowest common ancestor of two leaves, a range minimum on the Euler tour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.common import hash_words, slices

SHORTEST = 12
SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))


class SuffixTree:
    """Ukkonen's suffix tree of a sequence, with its leaves in order and an index for common prefixes of suffixes."""

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are integers from 1 on."""
        text = [*symbols.tolist(), 0]
        size, end = max(text) + 1, len(text)
        first, last, link, leaves = [0], [0], [0], []
        edges: dict[int, int] = {}
        node = at = length = pending = 0
        for place, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    at = place
                key = node * size + text[at]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(first)
                    inner = node
                else:
                    begin = first[child]
                    if length >= last[child] - begin:
                        length -= last[child] - begin
                        at += last[child] - begin
                        node = child
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = edges[key] = len(first)
                    first.append(begin)
                    last.append(begin + length)
                    link.append(0)
                    first[child] = begin + length
                    edges[inner * size + text[begin + length]] = child
                    edges[inner * size + symbol] = len(first)
                leaves.append(len(first))
                first.append(place)
                last.append(end)
                link.append(0)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner if child is not None else 0
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    at = place - pending + 1
        self._tour(edges, size, np.subtract(last, first).tolist(), np.array(leaves))

    def _tour(self, edges: dict[int, int], size: int, spans: list[int], leaves: np.ndarray) -> None:
        """Walk the tree in order. Between two leaves, the tour's highest node is their lowest common ancestor."""
        keys, kids = np.fromiter(edges, np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        parents, kids = keys[order] // size, kids[order]
        parent, eldest, sibling = (np.zeros(len(spans), np.int64) for _ in range(3))
        parent[kids] = parents
        begins = np.flatnonzero(np.diff(parents, prepend=-1))
        eldest[parents[begins]] = kids[begins]
        follows = np.flatnonzero(np.diff(parents) == 0)
        sibling[kids[follows]] = kids[follows + 1]
        parent, eldest, sibling = parent.tolist(), eldest.tolist(), sibling.tolist()
        depth = [0] * len(spans)
        tour, between, node = [], [], eldest[0]
        while True:
            while eldest[node]:
                depth[node] = depth[parent[node]] + spans[node]
                node = eldest[node]
            tour.append(node)
            while node and not sibling[node]:
                node = parent[node]
            if not node:
                break
            between.append(depth[parent[node]])
            node = sibling[node]
        places = np.empty(len(spans), np.int64)
        places[tour] = np.arange(len(tour))
        self.ranks = places[leaves]  # leaves were made in the order of the suffixes
        self._lowest = [np.array(between, np.int32)]
        while len(self._lowest[-1]) > 1 << len(self._lowest) - 1:
            row, step = self._lowest[-1], 1 << len(self._lowest) - 1
            self._lowest.append(np.minimum(row[:-step], row[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``a`` and from ``b`` on, for places that differ."""
        a, b = self.ranks[a], self.ranks[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        result = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            row = self._lowest[k]
            result[own] = np.minimum(row[low[own]], row[high[own] - (1 << k)])
        return result


def next_smaller(values: list[int]) -> np.ndarray:
    """Place of the next smaller value for each but the last, which is the smallest."""
    following = [0] * (len(values) - 1)
    for place in range(len(following) - 1, -1, -1):
        after, value = place + 1, values[place]
        while values[after] > value:
            after = following[after]
        following[place] = after
    return np.array(following, np.int64)


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least ``shortest`` words and two periods, in that order."""
    count = len(words)
    if count < shortest:
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    ranks = forward.ranks
    ends = [next_smaller(ranks.tolist()), next_smaller([*(count - ranks[:-1]).tolist(), -1])]
    starts = np.tile(np.arange(count), 2)
    ends = np.concatenate(ends)
    real = np.append(np.ones(count, bool), ends[count:] < count)  # in the opposite order, no word ends at the end
    starts, ends = starts[real], ends[real]
    periods = ends - starts
    before = backward.common(count - starts, count - ends)
    lengths = before + periods + forward.common(starts, ends)
    long = lengths >= np.maximum(2 * periods, shortest)
    runs = np.stack([starts - before, lengths, periods], axis=1)[long]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def recurring_stretches(hashes: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Number the stretches of words in which each ``size`` consecutive words occur twice or more in their group.

    ``groups`` numbers the group of each word, 0 for none. Words outside such stretches get 0.
    """
    with np.errstate(over="ignore"):
        keys = groups[: len(hashes) - size + 1].astype(np.uint64)
        for k in range(size):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - size + 1 + k]
            keys ^= keys >> np.uint64(31)
    valid = np.flatnonzero((groups[: len(keys)] > 0) & (groups[: len(keys)] == groups[size - 1 :]))
    valid = valid[np.argsort(keys[valid])]
    same = keys[valid[1:]] == keys[valid[:-1]]
    twice = np.concatenate([valid[1:][same], valid[:-1][same]])
    cover = np.zeros(len(hashes) + 1, np.int64)
    cover[: len(keys)] += np.bincount(twice, minlength=len(keys)) > 0
    cover[size:] -= cover[: len(keys)].copy()[: len(cover) - size]
    inside = np.cumsum(cover)[:-1] > 0
    begins = inside & (np.diff(groups, prepend=0) != 0) | inside & ~np.append(False, inside[:-1])
    return np.where(inside, np.cumsum(begins), 0)


RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find the runs in every whole ``text`` and take out their repetitions.

    Returns ``doc_id, runs, text``: all runs by start and then period, as word
    numbers from 0, and the words that are left, joined by single spaces. Of
    each run, the first period stays unless another run drops it. Words are
    separated by ASCII white space; a null text has none. Words are told apart
    by 64-bit hashes. Trees are only built of stretches in which everything
    recurs; half of a shortest run does so within the run, so no run lies
    outside them.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(SPACES), np.uint8)
            starts, ends, hashes = hash_words(data)
            first = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in texts]))
            runs, dropped = runs_of_texts(hashes, first, shortest)
            rows = np.searchsorted(first, runs[:, 0], "right") - 1
            fields = [pa.array(column) for column in (runs[:, 0] - first[rows], runs[:, 1], runs[:, 2])]
            offsets = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32))
            columns = [
                batch.column("doc_id"),
                pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                joined_words(data, starts, ends, first, ~dropped),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, text string")


def runs_of_texts(hashes: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs in the words of several texts that begin at ``first``, and whether each word repeats one before it in a run."""
    dropped = np.zeros(len(hashes) + 1, np.int64)
    found = [np.zeros((0, 3), np.int64)]
    if len(hashes) >= shortest:
        stretches = np.repeat(np.arange(1, len(first)), np.diff(first))
        for _ in range(2):  # a passage that only recurs in another stretch drops out in the second turn
            stretches = recurring_stretches(hashes, stretches, shortest // 2)
        edges = np.flatnonzero(np.diff(stretches, prepend=0, append=0))
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if stretches[start]:
                runs = find_runs(hashes[start:stop], shortest)
                runs[:, 0] += start
                found.append(runs)
    runs = np.concatenate(found)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return runs, np.cumsum(dropped)[:-1] > 0


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    starts, stops = starts[kept], ends[kept] + (np.diff(texts, append=-1) == 0)  # one space behind all but a text's last word
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, stops, -1)
    sizes = np.bincount(texts, stops - starts, len(first) - 1).astype(np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    chosen = data[np.cumsum(edges, dtype=np.int8)[:-1] > 0]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(chosen))
