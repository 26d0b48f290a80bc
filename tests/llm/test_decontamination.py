"""Search for passages of test sets, against a look-up of every window."""

import random
import re

import pytest

from logtide.llm.decontamination import find_test_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_hits(docs, items):
    """Per document: number of words, the words that are hit, and the items found."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(size, {}).setdefault(tuple(words[k : k + size]), set()).add(str(item))
    result = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size, table in windows.items():
            for k in range(len(words) - size + 1):
                if owners := table.get(tuple(words[k : k + size])):
                    found |= owners
                    hit.update(range(k, k + size))
        result[doc_id] = len(words), sorted(hit), sorted(found)
    return result


@pytest.mark.parametrize("most_windows", [1_000_000, 20])
def test_equals_every_window(spark, most_windows):
    random.seed(5)

    def text(size):
        return random.choice([" ", ", ", "\n"]).join(random.choices(["a", "b", "C", "é", "d1", "x_y", "中"], k=size))

    items = [(k, text(size)) for k, size in enumerate([1, 2, 3, 9, 10, 11, 40])]
    items += [(7, None), (8, "..."), (9, "a b"), (9, "b a a"), (10, items[5][1])]
    docs = [(k, text(random.choice([0, 1, 2, 9, 10, 30, 1500]))) for k in range(200)]
    docs += [(300 + k, f"zz {text.upper()}! zz") for k, (_, text) in enumerate(items) if text]
    docs += [(400, None), (401, ""), (402, "a " * 20_000)]
    found = find_test_passages(
        spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, items int"),
        spark.createDataFrame(items, "item_id long, text string"),
        most_windows,
    )
    got = {
        row["doc_id"]: (row["n_words"], [k for s in row["spans"] for k in range(s["start"], s["stop"])], row["items"])
        for row in found.collect()
    }
    assert got == plain_hits(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a", "one two")], "doc_id string, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row) for row in find_test_passages(docs, items).collect()] == [("a", 2, [], [])]
    assert find_test_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
