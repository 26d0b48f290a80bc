"""A quality classifier on random-indexing word vectors.

Every token has a fixed sparse random vector, its index. A word's vector is
the sum of the indexes of the tokens around it, over the whole corpus, so
words used alike get like vectors. A document is the mean of its words'
vectors, and a small two-layer network turns that into a probability.

Words are told apart by a hash with ``WORDS`` values. Words with the same hash
share a vector, which the more frequent ones shape, so vectors get coarser as
the number of different words grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import slices

WORDS = 1 << 14
WIDTH = 32
NEIGHBOURS = (-2, -1, 1, 2)
MOST_LABELLED = 20_000
HIDDEN = 24


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the texts' tokens, and the place in them where each text begins.

    A token is a run of letters and digits (any byte above ASCII counts as a
    letter) or a run of other characters without white space.
    """
    kinds = np.ones(256, np.uint8)
    kinds[:128] = [0 if chr(c).isspace() or c == 0 else 1 if chr(c).isalnum() else 2 for c in range(128)]
    data = np.frombuffer(b"\n" + b"\n".join(texts), np.uint8)
    kind = kinds[data]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    sizes = np.diff(np.append(edges, len(data)))
    place = np.arange(edges[0] if len(edges) else len(data), len(data), dtype=np.int32)
    place -= np.repeat(edges, sizes).astype(np.int32)
    factors = np.random.default_rng(7).integers(1, 1 << 62, 64, dtype=np.uint64) | np.uint64(1)
    with np.errstate(over="ignore"):
        mixed = factors[place & 63] * (data[len(data) - len(place) :] + np.uint64(1))
        hashes = np.add.reduceat(mixed, edges - edges[0]) if len(edges) else mixed[:0]
        buckets = (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int32)
    some = kind[edges] > 0
    starts = np.cumsum([1] + [len(text) + 1 for text in texts[:-1]])
    return buckets[some], np.searchsorted(edges[some], starts)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two places and their signs for the index of each bucket."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (WORDS, 2)), rng.choice([-1.0, 1.0], (WORDS, 2))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Sum the neighbours' indexes for each word of all texts; a table of ``WORDS`` unit vectors."""
    names = [f"v{k}" for k in range(WIDTH)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        sums = np.zeros(WORDS * WIDTH)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, starts = tokens([text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()])
            text = np.zeros(len(words), np.int32)
            np.add.at(text, starts[(starts > 0) & (starts < len(words))], 1)
            text = np.cumsum(text)
            for step in (step for step in NEIGHBOURS if step > 0):
                near = np.flatnonzero(text[step:] == text[:-step])
                for own, other in ((words[near], words[near + step]), (words[near + step], words[near])):
                    for k in range(2):
                        cells = own * WIDTH + places[other, k]
                        sums += np.bincount(cells, signs[other, k], WORDS * WIDTH)
        table = sums.reshape(WORDS, WIDTH)
        used = np.flatnonzero(table.any(1))
        columns = [pa.array(used), *(pa.array(column) for column in table[used].T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["word", *names])

    parts = docs.select("text").mapInArrow(add_up, f"word long, {', '.join(f'{name} double' for name in names)}")
    found = parts.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toPandas()
    table = np.zeros((WORDS, WIDTH), np.float32)
    table[found["word"]] = found[names]
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pool(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros for a text without words."""
    words, starts = tokens(texts)
    ends = np.append(starts[1:], len(words))
    means, some = np.zeros((len(texts), WIDTH)), ends > starts
    if some.any():
        means[some] = np.add.reduceat(vectors[words], starts[some], axis=0) / (ends - starts)[some, None]
    return means


@dataclass
class Network:
    """Standardised inputs, one hidden layer, one output, and the temperature that calibrates it."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float = 0.0
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        layer = np.tanh((inputs - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return layer @ self.out + self.out_bias

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def train_network(inputs: np.ndarray, labels: np.ndarray, steps: int = 1_500, rate: float = 0.01) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature.

    Without rows of both labels, all probabilities are the share of label 1, or 0.5 without rows.
    """
    rng = np.random.default_rng(3)
    share = (labels.sum() + 1) / (len(labels) + 2)
    hidden = rng.normal(0, WIDTH**-0.5, (WIDTH, HIDDEN))
    scale = inputs.std(0) + 1e-6 if len(inputs) else np.ones(WIDTH)
    mean = inputs.mean(0) if len(inputs) else np.zeros(WIDTH)
    net = Network(mean, scale, hidden, np.zeros(HIDDEN), np.zeros(HIDDEN), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return net
    order = rng.permutation(len(labels))
    held, used = order[::5], np.delete(order, np.s_[::5])
    values = [net.hidden, net.hidden_bias, net.out, np.array([net.out_bias])]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        rows = rng.choice(used, min(len(used), 512), replace=False)
        x = (inputs[rows] - mean) / scale
        layer = np.tanh(x @ values[0] + values[1])
        error = (1 / (1 + np.exp(-np.clip(layer @ values[2] + values[3][0], -30, 30))) - labels[rows]) / len(rows)
        back = np.outer(error, values[2]) * (1 - layer**2)
        slopes = [x.T @ back + 1e-4 * values[0], back.sum(0), layer.T @ error + 1e-4 * values[2], np.array([error.sum()])]
        for value, slope, m, v in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    net.out_bias = float(values[3][0])
    logits, truth = net.logits(inputs[held]), labels[held]

    def loss(temperature: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / temperature) - truth * logits / temperature))

    net.temperature = min(np.geomspace(0.25, 8, 61).tolist(), key=loss)
    return net


def learn_quality(
    docs: DataFrame, labels: DataFrame, training: Column, most_labelled: int = MOST_LABELLED
) -> tuple[np.ndarray, Network]:
    """Word vectors from all texts, and a network fitted on labelled ``training`` rows.

    The network sees at most ``most_labelled`` documents, chosen by a hash of
    ``doc_id``. Where a document has several labels, the larger counts.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    chosen = (
        labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & training)
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).cast("double").alias("_label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_labelled)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_label")
    names = [f"v{k}" for k in range(WIDTH)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            means = pool([text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()], shared.value)
            columns = [batch.column("_label"), *(pa.array(column) for column in means.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["label", *names])

    schema = f"label double, {', '.join(f'{name} double' for name in names)}"
    found = known.mapInArrow(describe, schema).toPandas().sort_values(["label", *names])
    return vectors, train_network(found[names].to_numpy(), found["label"].to_numpy())


def score_documents(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``doc_id, score`` for every document, by its whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            scores = shared.value[1].probability(pool(texts, shared.value[0]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_likely(docs: DataFrame, vectors: np.ndarray, network: Network, least: float = 0.5) -> DataFrame:
    """The documents with a score of at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(shared.value[1].probability(pool(texts, shared.value[0])) >= least))

    return docs.mapInArrow(keep, docs.schema)
