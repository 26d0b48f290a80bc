"""Learned word scores against a direct solution of the equations. The small texts are made up for the test."""

from __future__ import annotations

import collections
import os

import numpy as np
import pyarrow as pa
import pytest

import brute
from logtide.operators import word_scores
from logtide.operators.word_scores import learn_scores


def solved(texts, known):
    """Scores of the new words from a dense linear system."""
    texts = [[word for word in brute.java_split_space(text) if word] for text in texts]
    counts = collections.Counter(word for words in texts for word in words if word not in known)
    place = {word: k for k, word in enumerate(counts)}
    matrix, right = np.eye(len(place)), np.zeros(len(place))
    for words in texts:
        new = collections.Counter(word for word in words if word not in known)
        base = sum(known.get(word, 0) for word in words)
        for word, n in new.items():
            factor = n / (2 * counts[word] * len(words))
            right[place[word]] += factor * base
            for other, m in new.items():
                matrix[place[word], place[other]] -= factor * m
    scores = np.linalg.solve(matrix, right)
    return {word: (counts[word], scores[k]) for word, k in place.items()}


def compare(got, want):
    assert {word: n for word, (n, _) in got.items()} == {word: n for word, (n, _) in want.items()}
    np.testing.assert_allclose([got[word][1] for word in want], [want[word][1] for word in want], atol=1e-11, rtol=0)


def test_small_texts(spark):
    texts = ["good a a b", "b c", "c  d", "far away", "bad d", "bad d", "", "  ", "good"]
    known = {"good": 3.0, "bad": -2.5, "unused": 5.0}
    records = spark.createDataFrame([(text,) for text in texts], "text string")
    for sign in (1, -1):
        scores = spark.createDataFrame([(word, sign * score) for word, score in known.items()], "word string, score double")
        got = {row.word: (row.n, sign * row.score) for row in learn_scores(records, scores).collect()}
        compare(got, solved(texts, known))
        assert got["far"][1] == got["away"][1] == 0


def test_without_words_or_scores(spark):
    records = spark.createDataFrame([("a b",)], "text string")
    none = spark.createDataFrame([], "word string, score double")
    assert sorted(map(tuple, learn_scores(records, none).collect())) == [("a", 1, 0.0), ("b", 1, 0.0)]
    assert learn_scores(records.limit(0), none).count() == 0


def test_a_block_moves_one_score_for_each_word(monkeypatch):
    texts = [["a", "b", "a"], ["b"], ["c", "a"]]
    batch = pa.RecordBatch.from_pydict({"copies": pa.array([1, 5, 2], pa.int64()), "words": texts})
    monkeypatch.setattr(word_scores, "BLOCK_BYTES", 1)
    assert len(list(word_scores._pack([batch, batch]))) == 2
    monkeypatch.undo()
    (block,) = word_scores._pack([batch] * 1000)
    words = block.column("words")[0].as_py()
    assert sorted(words) == ["a", "b", "c"]
    value = {"a": 3.0, "b": 0.0, "c": 1.0}
    codes = [2, 0, 1]
    scores = pa.table({"id": [10 + code for code in codes], "code": codes, "value": [value[words[code]] for code in codes]})
    got = word_scores._spread(pa.Table.from_batches([block]), scores).to_pylist()
    assert {words[row["id"] - 10]: (row["n"], row["spread"]) for row in got} == {"a": (4000, 8000.0), "b": (6000, 2000.0), "c": (2000, 4000.0)}
