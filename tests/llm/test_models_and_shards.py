"""Models and schedules against plain versions. All texts and URLs are made up for the tests."""

import heapq
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtide.llm.language import identify_languages, learn_languages
from logtide.llm.sharding import schedule, shard_documents
from logtide.llm.url_filter import ALPHABET, ORDER, SMOOTHING, judge_urls


def test_more_languages_than_are_held_at_a_time(spark):
    random.seed(1)
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéèñçøåæœþðłžšćđő"
    alphabets = {f"l{k:03}": random.sample(letters, 6) for k in range(40)}
    rows = [
        (k * 100 + n, " ".join("".join(random.choices(own, k=5)) for _ in range(60)), lang)
        for k, (lang, own) in enumerate(alphabets.items())
        for n in range(4)
    ]
    docs = spark.createDataFrame([*rows, (-1, None, None), (-2, "12 !", "l000")], "doc_id long, text string, lang string")
    learned = learn_languages(docs, F.col("doc_id") % 100 < 3)
    whole = {r["doc_id"]: r for r in identify_languages(docs, *learned).collect()}
    parts = {r["doc_id"]: r for r in identify_languages(docs, *learned, at_a_time=7).collect()}
    assert all(whole[key]["lang_pred"] == lang for key, _, lang in rows)
    assert {key: row["lang_pred"] for key, row in whole.items()} == {key: row["lang_pred"] for key, row in parts.items()}
    assert all(parts[key]["score"] == pytest.approx(row["score"]) for key, row in whole.items())
    assert (parts[-1]["lang_pred"], parts[-1]["score"]) == (parts[-2]["lang_pred"], parts[-2]["score"]) == ("und", 0.0)


def test_every_size_is_dealt_to_the_least_loaded_shard():
    random.seed(2)
    for _ in range(500):
        shards = random.randint(1, 9)
        counts = {random.choice([1, 2, 3, 7, 50, 1000]): random.choice([1, 2, 5, 30, 200]) for _ in range(6)}
        loads, plain = [(0, shard) for shard in range(shards)], Counter()
        for size in sorted(counts, reverse=True):
            for _ in range(counts[size]):
                load, shard = loads[0]
                heapq.heapreplace(loads, (load + size, shard))
                plain[size, shard] += 1
        planned = Counter()
        for size, first, stop, shard in schedule(counts, shards):
            planned[size, shard] += stop - first
        assert planned == plain


def test_small_groups_follow_the_schedule(spark):
    random.seed(3)
    texts = ["x" * random.randint(0, 400) + random.choice("abc") for _ in range(3000)] + ["hot"] * 2000 + [None, ""]
    rows = shard_documents(spark.createDataFrame([(1, text) for text in texts], "doc_id long, text string")).collect()
    groups = Counter()
    for text in texts:
        groups[text or ""] += len((text or "").encode()) + 1
    plain, found = Counter(), Counter()
    for size, first, stop, shard in schedule(Counter(groups.values()), 8):
        plain[shard] += size * (stop - first)
    for row in rows:
        found[row["shard"]] += row["size"]
    assert found == plain and len(rows) == len(texts)


class PlainModel:
    """Variable-order Markov model of characters, smoothed with the shorter contexts."""

    def __init__(self, urls):
        self.grams, self.contexts = Counter(), Counter()
        for url in urls:
            text = "\u0002" * ORDER + url + "\u0003"
            for at in range(ORDER, len(text)):
                for k in range(ORDER + 1):
                    self.grams[text[at - k : at + 1]] += 1
                    self.contexts[k, text[at - k : at]] += 1

    def chance(self, gram):
        shorter = self.chance(gram[1:]) if len(gram) > 1 else 1 / ALPHABET
        return (self.grams[gram] + SMOOTHING * shorter) / (self.contexts[len(gram) - 1, gram[:-1]] + SMOOTHING)

    def mean_log(self, url):
        text = "\u0002" * ORDER + url + "\u0003"
        return sum(math.log(self.chance(text[at - ORDER : at + 1])) for at in range(ORDER, len(text))) / (len(text) - ORDER)


def test_url_scores_equal_plain_models(spark):
    random.seed(4)
    words = ["news", "shop", "win", "free", "x", "ä", "%20", "a" * 9]
    hosts = ["www.example.net/en", "b.net", "c.org/fr", "example.com/de", "other.io", "example.net"]
    urls = [f"http://{random.choice(hosts)}/" + "-".join(random.choices(words, k=random.randint(0, 4))) for _ in range(300)]
    urls += ["http://q.io/ZZZ~~", "", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {row["page_id"]: row for row in judge_urls(pages).collect()}
    ruled = {side: [url for k, url in enumerate(urls) if rows[k]["rule"] and rows[k]["verdict"] == side] for side in ("allow", "block")}
    accepted, rejected = PlainModel(ruled["allow"]), PlainModel(ruled["block"])
    for k, url in enumerate(urls):
        assert rows[k]["score"] == pytest.approx(accepted.mean_log(url or "") - rejected.mean_log(url or ""), abs=1e-9)
