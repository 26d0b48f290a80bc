"""Periodic runs, against a search over every period."""

import random

import numpy as np

from logtide.llm.periodic import collapse_runs, find_runs


def plain_runs(words, shortest=12):
    """All runs ``(start, length, period)``, with the smallest period of each stretch."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(shortest, 2 * period):
                inside = any(a <= start and start + length <= a + n and period % p == 0 for a, n, p in found)
                found += [] if inside else [(start, length, period)]
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def words_with_runs():
    kinds = random.choice([1, 2, 3, 8, 50])
    words = random.choices(range(kinds), k=random.randint(0, 80))
    for _ in range(random.randint(0, 3)):
        block, at = random.choices(range(kinds), k=random.randint(1, 9)), random.randint(0, len(words))
        words[at:at] = (block * 9)[: random.randint(1, 8 * len(block))]
    return words


def test_runs_equal_every_period():
    random.seed(3)
    for _ in range(1500):
        words = words_with_runs()
        assert [tuple(run) for run in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words), words


def test_collapsed_texts(spark):
    random.seed(4)
    docs = [(k, words_with_runs()) for k in range(300)] + [(300, [7] * 50_000), (301, list(range(20_000)) * 2)]
    rows = [(k, random.choice([" ", "\t", " \r\n"]).join(f"é{word}" for word in words), "x") for k, words in docs]
    rows += [(400, None, "x"), (401, " \n ", "x"), (401, " \n ", "x")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    got = {row["doc_id"]: ([tuple(run) for run in row["runs"]], row["text"]) for row in found}
    assert got.pop(300) == ([(0, 50_000, 1)], "é7")
    assert got.pop(301)[0] == [(0, 40_000, 20_000)]
    assert got.pop(400) == got.pop(401) == ([], "")
    for k, words in docs[:300]:
        runs = plain_runs(words)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert got[k] == (runs, " ".join(f"é{word}" for place, word in enumerate(words) if place not in dropped))
    assert collapse_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
