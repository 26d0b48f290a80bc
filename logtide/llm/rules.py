"""Quality rules for documents, as a cascade that stops at the first rejection.

Rules differ in cost and in how much they reject. On a sample the cascade
measures both, then runs the rules in order of rejections per second. The
order only saves time: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.common import slices

WINDOW = 8
SAMPLE_ROWS = 1_000
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"


class Facts:
    """What rules ask about one text (UTF-8). Each fact is worked out when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        dense = self.text.translate(None, SPACES)
        return len(dense) if dense.isascii() else len(dense.decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that equal an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that the text holds at least twice."""
        windows = self.n_words - WINDOW + 1
        if windows < 2:
            return 0
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in self.words), np.int64, self.n_words)
        if len(numbers) == self.n_words:
            return 0
        width = 1
        while width < WINDOW:  # number the runs of 2, 4, then 8 words exactly
            pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
            width *= 2
            unique, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            if len(unique) == len(pairs):
                return 0
        edges = np.zeros(self.n_words + 1, np.int64)
        repeated = np.flatnonzero(counts[ids] > 1)
        edges[repeated] += 1
        edges[repeated + WINDOW] -= 1
        return int((np.cumsum(edges) > 0).sum())


Rule = Callable[[Facts], bool]

#: The two rules that every corpus is held to.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda facts: facts.n_words < 20,
    "repeated_passages": lambda facts: 100 * facts.n_repeat_words > 30 * facts.n_words,
}

#: Rules against text that is decoration, a table or boilerplate. They leave
#: room for the odd symbol, heading or repeated line of ordinary prose.
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda facts: 10 * facts.n_symbols > 3 * facts.n_words,
    "repeated_lines": lambda facts: 2 * facts.n_dup_lines > len(facts.lines),
    "long_words": lambda facts: facts.word_chars > 40 * facts.n_words,
    "exclamations": lambda facts: 10 * facts.text.count(b"!!") > 3 * facts.n_words,
}


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejections per second on up to ``sample_rows`` documents, the best first.

    Only the measured sums leave the executors. Rules that reject nothing come
    last, the cheapest first, and an empty table keeps the given order.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for text in (text for batch in batches for text in batch.column("text").to_pylist()):
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected[name] += rule(Facts((text or "").encode()))
                seconds[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"name": list(rules), "seconds": list(seconds.values()), "rejected": list(rejected.values())}
        )

    measured = docs.select("text").limit(sample_rows).mapInArrow(measure, "name string, seconds double, rejected long")
    totals = {name: [0.0, 0] for name in rules}
    for row in measured.collect():
        totals[row["name"]][0] += row["seconds"]
        totals[row["name"]][1] += row["rejected"]
    return sorted(rules, key=lambda name: (-totals[name][1] / max(totals[name][0], 1e-9), totals[name][0]))


def judge_documents(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Measure every whole text and apply the cascade.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. A null text has no words. Words are
    runs without ASCII white space.
    """
    order = [rules[name] for name in order_rules(docs, rules)]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                facts = Facts(text or b"")
                rejected = any(rule(facts) for rule in order)
                failed = any(rule(facts) for rule in BASE_RULES.values())
                rows.append((*(getattr(facts, name) for name in counts), failed, not (failed or rejected)))
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *counts, "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{name} long' for name in counts)}, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns. Facts that no further rule needs are never worked out."""
    order = [rules[name] for name in order_rules(docs, rules)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            all_facts = (Facts(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist())
            yield batch.filter(pa.array([not any(rule(facts) for rule in order) for facts in all_facts]))

    return docs.mapInArrow(keep, docs.schema)
