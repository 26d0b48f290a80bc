"""Find passages of test sets in documents.

The windows of the test texts (ten consecutive words, or a whole shorter text)
are searched all at once, as Wu and Manber do with strings, but by word. For
blocks of up to three words, a shift table says how far the next possible end
of a window lies, so most words are skipped. Where the shift is zero, the
block is the end of some window: windows with that ending lie together in a
bucket, the one with the right hash is picked, and its words are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import hash_words, slices
from logtide.session import cut_lineage

WINDOW = 10
BLOCK = 3
#: About how many windows the workers hold at a time. Larger test sets are searched part by part.
WINDOWS_AT_A_TIME = 1_000_000
#: Words that one cursor searches. All cursors of a run of texts move together.
LANE = 512

#: ASCII letters in lower case, digits and all bytes beyond ASCII; anything else separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass
class Words:
    """Words of several texts: their bytes joined by single spaces, and where each text's words begin."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry more than there are texts

    def combined(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words up to and including each place in ``at``."""
        total = np.zeros(len(at), np.uint64)
        with np.errstate(over="ignore"):
            for back in range(length):
                total = total * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at - back]
                total ^= total >> np.uint64(31)
        return total


def read_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(WORD_BYTES), np.uint8)
    dense = data != 32
    begins = np.flatnonzero(dense[1:] & ~dense[:-1]) + 1
    first = np.searchsorted(begins, np.cumsum([1] + [len(text) + 1 for text in texts]))
    dense[1:] |= dense[:-1].copy()  # one space behind each word stays
    dense[0] = True
    data = data[dense]
    return Words(data.tobytes(), *hash_words(data), first)


class WindowTable:
    """Windows of one length in words, ready to be searched."""

    def __init__(self, words: Words, ends: np.ndarray, owners: np.ndarray, length: int):
        """``ends`` are the windows' last words, and ``owners`` the number of the text of each."""
        self.length, self.block = length, min(BLOCK, length)
        self.mask = np.uint64((1 << max(16, int(8 * len(ends)).bit_length())) - 1)
        self.shifts = np.full(int(self.mask) + 1, length - self.block + 1, np.uint8)
        for shift in range(length - self.block, -1, -1):
            self.shifts[words.combined(ends - shift, self.block) & self.mask] = shift
        keys = self.bucket_keys(words, ends)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        spans = zip(words.starts[ends - length + 1][order].tolist(), words.ends[ends][order].tolist())
        self.windows = [words.data[start:end] for start, end in spans]

    def bucket_keys(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """The hash of a window's last block, which names its bucket, then that of the whole window."""
        bucket = words.combined(ends, self.block) << np.uint64(40)
        return bucket | words.combined(ends, self.length) >> np.uint64(24)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Last word of every occurrence, with the number of the test text that holds the window."""
        lanes = [
            np.arange(start + self.length - 1, stop, LANE) for start, stop in zip(words.first[:-1], words.first[1:])
        ]
        at = np.concatenate([np.zeros(0, np.int64), *lanes])
        stop = np.minimum(at + LANE, np.repeat(words.first[1:], [len(lane) for lane in lanes]))
        possible = [at[:0]]
        while len(at):
            shift = self.shifts[words.combined(at, self.block) & self.mask]
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends = np.concatenate(possible)
        keys = self.bucket_keys(words, ends)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        ends, low, high = ends[low < high], low[low < high], high[low < high]
        starts = words.starts[ends - self.length + 1]
        same = [
            (end, window)
            for end, begin, close, a, b in zip(
                ends.tolist(), starts.tolist(), words.ends[ends].tolist(), low.tolist(), high.tolist()
            )
            for window in range(a, b)
            if self.windows[window] == words.data[begin:close]
        ]
        found = np.array(same, np.int64).reshape(-1, 2)
        return found[:, 0], self.owners[found[:, 1]]


def window_tables(texts: list[bytes], window: int = WINDOW) -> list[WindowTable]:
    """One table for each length of window. A text of fewer than ``window`` words is one window; one without has none.

    Of equal windows in one text, one is kept.
    """
    words = read_words(texts)
    sizes = np.diff(words.first)
    tables = []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        fits = np.flatnonzero(sizes >= length if length == window else sizes == length)
        ends = np.concatenate([np.arange(words.first[k] + length - 1, words.first[k + 1]) for k in fits])
        owners = np.searchsorted(words.first, ends, "right") - 1
        _, once = np.unique(np.stack([owners.astype(np.uint64), words.combined(ends, length)]), axis=1, return_index=True)
        tables.append(WindowTable(words, ends[once], owners[once], length))
    return tables


def parts_of(test_set: DataFrame, most_windows: int) -> Iterator[tuple[list[str], list[bytes]]]:
    """Names and texts of the test set in parts of about ``most_windows`` words, read one after another."""
    names: list[str] = []
    texts: list[bytes] = []
    held = 0
    rows = test_set.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text.encode())
        held += 1 + len(text) // 4
        if held >= most_windows:
            yield names, texts
            names, texts, held = [], [], 0
    yield names, texts


FOUND = "n_words long, spans array<struct<start: int, stop: int>>, items array<string>"


def find_test_passages(docs: DataFrame, test_set: DataFrame, most_windows: int = WINDOWS_AT_A_TIME) -> DataFrame:
    """Find every window of ``test_set`` (``item_id, text``) in whole ``docs`` (``doc_id, text``).

    Returns per document ``doc_id, n_words, spans, items``: the passages that
    windows cover, as word numbers from 0 with ``stop`` exclusive, and the
    sorted ids of the items that have a window there, as text. Null texts have
    no words, rows with the same ``item_id`` are one item, and a null
    ``item_id`` is the empty text. Workers hold about ``most_windows`` windows
    at a time; each further part of the test set takes another pass, and the
    texts with what was found so far are staged between passes.
    """
    context = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    nothing = F.array().cast("array<struct<start: int, stop: int>>"), F.array().cast("array<string>")
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), nothing[0].alias("spans"), nothing[1].alias("items"))
    parts = parts_of(test_set, most_windows)
    part = next(parts)
    while part:
        following = next(parts, None)
        shared = context.broadcast((part[0], window_tables(part[1])))
        text = "text string, " if following else ""
        found = found.mapInArrow(_search(shared, bool(following)), f"doc_id {kind}, {text}{FOUND}")
        found = cut_lineage(found) if following else found
        part = following
    return found


def _search(shared, keep_text: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = shared.value
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = read_words([text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()])
            first = words.first
            items: dict[int, set[str]] = defaultdict(set)
            cover = np.zeros(len(words.starts) + 1, np.int64)  # +1 where a passage starts, -1 behind it
            for row, (spans, known) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())):
                for span in spans:
                    cover[first[row] + span["start"]] += 1
                    cover[first[row] + span["stop"]] -= 1
                if known:
                    items[row].update(known)
            for table in tables:
                ends, owners = table.find(words)
                np.add.at(cover, ends - table.length + 1, 1)
                np.add.at(cover, ends + 1, -1)
                rows = np.searchsorted(first, ends, "right") - 1
                for row, owner in set(zip(rows.tolist(), owners.tolist())):
                    items[row].add(names[owner])
            hit = np.cumsum(cover) > 0
            edge = np.zeros(len(hit) + 1, bool)
            edge[first] = True  # passages of neighbouring texts stay apart
            before = np.concatenate([[False], hit[:-1]])
            starts = np.flatnonzero(hit & (~before | edge[:-1]))
            stops = np.flatnonzero(hit & (~np.append(hit[1:], False) | edge[1:])) + 1
            rows = np.searchsorted(first, starts, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array((x - first[rows]).astype(np.int32)) for x in (starts, stops)], ["start", "stop"]
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            columns = {
                **{name: batch.column(name) for name in ("doc_id", "text")[: 1 + keep_text]},
                "n_words": pa.array(np.diff(first)),
                "spans": pa.ListArray.from_arrays(pa.array(offsets), spans),
                "items": pa.array([sorted(items.get(row, ())) for row in range(len(batch))], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return search
