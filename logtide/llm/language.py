"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import slices
from logtide.session import cut_lineage

BUCKETS = 1 << 16
LANGUAGES_AT_A_TIME = 256
UNDETERMINED = "und"


def letter_codes() -> np.ndarray:
    """For each code point of the basic plane its lower-case letter, or 0 for what is no letter."""
    characters = map(chr, range(0x10000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in characters], np.uint32)


def ngrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the texts' n-grams, and the place in them where each text begins.

    Every letter gives three: itself, itself with the next character, and
    itself with both neighbours. All that is no letter counts as one boundary.
    """
    data = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    codes = letters[np.minimum(data, 0xFFFF)]
    if (beyond := data > 0xFFFF).any():
        own, at = np.unique(data[beyond], return_inverse=True)
        codes[beyond] = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, own)], np.uint32)[at]
    at = np.flatnonzero(codes)
    before, own, after = codes[at - 1], codes[at], codes[at + 1]
    with np.errstate(over="ignore"):
        pair = own * np.uint32(0x9E3779B1) + after * np.uint32(0x85EBCA77)
        mixed = np.stack([own * np.uint32(0xC2B2AE3D), pair, pair ^ (before + np.uint32(1)) * np.uint32(0x27D4EB2F)], 1)
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    starts = np.cumsum([1] + [len(text) + 1 for text in texts[:-1]])
    return (mixed >> np.uint32(16)).reshape(-1), np.searchsorted(at, starts) * 3


def learn_languages(docs: DataFrame, training: Column) -> tuple[list[str], DataFrame]:
    """Learn from ``text`` and ``lang`` of all ``training`` rows that have both.

    Returns the languages and how often each n-gram bucket occurs in each, as
    ``lang, bucket, n``; bucket ``BUCKETS`` counts the documents. Tasks hold
    the counts of a limited number of languages at a time.
    """

    def rows_of(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, counts = letter_codes(), {}
        for batch in (part for whole in batches for part in slices(whole, "text")):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in set(langs):
                own = texts[langs == lang].tolist()
                found = np.bincount(ngrams(own, letters)[0], minlength=BUCKETS)
                counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                counts[lang] += np.append(found, len(own))
                if len(counts) == LANGUAGES_AT_A_TIME:
                    yield from rows_of(counts)
                    counts = {}
        yield from rows_of(counts)

    known = docs.filter(training & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts)
    return sorted(row["lang"] for row in counts.where(F.col("bucket") == BUCKETS).select("lang").collect()), counts


def log_probabilities(languages: list[str], counts: DataFrame) -> np.ndarray:
    """A table ``(BUCKETS + 1, languages)`` of the n-grams' log probabilities; its last row has the languages' shares of all
    documents."""
    documents = counts.where(F.col("bucket") == BUCKETS).agg(F.sum("n")).first()[0]
    found = counts.where(F.col("lang").isin(languages)).toPandas()
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[found["bucket"], np.searchsorted(languages, found["lang"])] = found["n"]
    grams = table[:-1] + 0.5
    return np.log(np.concatenate([grams / grams.sum(0), table[-1:] / documents])).astype(np.float32)


def identify_languages(
    docs: DataFrame, languages: list[str], counts: DataFrame, at_a_time: int = LANGUAGES_AT_A_TIME
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, by its whole text.

    ``score`` is the posterior probability. A text that is null or has no
    letters is ``und`` with score 0, as is every text if nothing was learned.
    Workers hold the probabilities of ``at_a_time`` languages; each further
    block of languages takes another pass over the texts, which are staged
    between passes together with the best language so far.
    """
    minus = F.lit(float("-inf"))
    found = docs.select("doc_id", "text", F.lit(UNDETERMINED).alias("lang_pred"), minus.alias("best"), minus.alias("total"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    for start in range(0, len(languages), at_a_time):
        block = languages[start : start + at_a_time]
        last = start + at_a_time >= len(languages)
        table = docs.sparkSession.sparkContext.broadcast(log_probabilities(block, counts))
        text = "" if last else "text string, "
        found = found.mapInArrow(_identify(block, table, not last), f"doc_id {kind}, {text}lang_pred string, best double, total double")
        found = found if last else cut_lineage(found)
    score = F.when(F.col("lang_pred") == UNDETERMINED, 0.0).otherwise(F.exp(F.col("best") - F.col("total")))
    return found.select("doc_id", "lang_pred", score.alias("score"))


def _identify(languages: list[str], table, keep_text: bool):
    """Compare the best language so far, and the log of the sum over all so far, with those of ``languages``."""
    block = (1 << 20) // len(languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, weights = letter_codes(), table.value
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 20)):
            grams, starts = ngrams([text or "" for text in batch.column("text").to_pylist()], letters)
            sums = np.tile(weights[-1].astype(np.float64), (len(starts), 1))
            ends = np.append(starts[1:], len(grams))
            for low in range(0, len(grams), block):
                part = weights[grams[low : low + block]]
                texts = np.flatnonzero((starts < low + len(part)) & (ends > low) & (ends > starts))
                sums[texts] += np.add.reduceat(part, np.maximum(starts[texts] - low, 0), axis=0, dtype=np.float64)
            best, high = batch.column("best").to_numpy(), sums.max(1)
            better = (high > best) & (ends > starts)
            names = np.where(better, np.array(languages, object)[sums.argmax(1)], batch.column("lang_pred").to_pylist())
            total = np.logaddexp(batch.column("total").to_numpy(), high + np.log(np.exp(sums - high[:, None]).sum(1)))
            columns = {name: batch.column(name) for name in ("doc_id", "text")[: 1 + keep_text]}
            columns |= {"lang_pred": pa.array(names, pa.string()), "best": np.where(better, high, best), "total": total}
            yield pa.RecordBatch.from_pydict(columns)

    return identify
