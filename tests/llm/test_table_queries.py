"""Queries over whole tables against plain versions of what they return. All rows are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import pytest

from logtide.llm import queries
from logtide.session import work_dir

SECRETS = [
    "password = hunter2hunter2", "api_key: 'Xk29fjs83hsAB'", "token=short", "AKIA" + "Q7" * 8, "AKIAQ7", "0123456789abcdef" * 3,
    "SECRET := a.b-c/d+e=f", "é password='p4ssw0rd-é'",
]
KINDS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables_dir(spark):
    random.seed(6)
    root = work_dir(spark, "corpus-tables")
    words = ["Alpha", "beta", "γάμμα", "delta7", "x"]
    items = [(k, " ".join(random.choices(words, k=n))) for k, n in enumerate([30, 12, 10, 4, 0])]
    texts = [None, "", *(" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(60)), *SECRETS * 3]
    texts += [f"before, {text.upper()}! after" for _, text in items] + ["; ".join(SECRETS)]
    vectors = [(k, [random.gauss(0, 0.3) for _ in range(64)]) for k in range(120)]
    vectors += [(200, None), (201, [0.5] * 63), (202, [math.nan] * 64), (203, [None] + [0.5] * 63)]
    for name, rows, schema in (
        ("documents", list(enumerate(texts)), "doc_id long, text string"),
        ("benchmark", items, "item_id long, text string"),
        ("embeddings", vectors, "vec_id long, embedding array<float>"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows_of(spark, tables_dir, name):
    return [tuple(row) for row in spark.read.parquet(f"{tables_dir}/{name}.parquet").collect()]


def test_secret_findings(spark, tables_dir):
    found = {row["doc_id"]: row for row in queries.secret_findings(spark, tables_dir).collect()}
    for doc_id, text in rows_of(spark, tables_dir, "documents"):
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, least)) in enumerate(KINDS.items())
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= least
        ]
        row, listed = found[doc_id], [span for *_, span in sorted(spans)]
        assert row["base_sha256"] == sha256(",".join(listed))
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(rank == k for _, k, _ in spans) for rank in range(3)]
        assert set(listed) <= set(row["spans"].split(",")) or not listed


def test_contaminated_documents(spark, tables_dir):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = {str(item): words_of(text) for item, text in rows_of(spark, tables_dir, "benchmark")}
    found = {row["doc_id"]: tuple(row)[1:] for row in queries.contaminated_documents(spark, tables_dir).collect()}
    for doc_id, text in rows_of(spark, tables_dir, "documents"):
        words, hit, names = words_of(text), set(), set()
        for name, own in items.items():
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else ()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(name)
        assert found[doc_id] == (len(words), len(hit), len(names), sha256(",".join(sorted(names))), bool(hit))


def test_clustered_vectors(spark, tables_dir):
    kept = [
        (key, [math.floor(1024 * x) for x in vector])
        for key, vector in rows_of(spark, tables_dir, "embeddings")
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centroids = [vector for _, vector in sorted((sha256(f"3:{key}"), vector) for key, vector in kept)[:8]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, one)), k) for k, one in enumerate(centroids))

    for _ in range(10):
        members = {}
        for _, vector in kept:
            members.setdefault(nearest(vector)[1], []).append(vector)
        centroids = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else old for k, old in enumerate(centroids)]
    last = {key: nearest(vector) for key, vector in kept}
    inertia = {k: sum(distance for distance, own in last.values() if own == k) for k in range(8)}
    digests = [sha256(",".join(map(str, one))) for one in centroids]
    want = {(key, k, distance, inertia[k], sum(inertia.values()), digests[k]) for key, (distance, k) in last.items()}
    assert {tuple(row) for row in queries.clustered_vectors(spark, tables_dir).collect()} == want


def test_sharded_documents(spark, tables_dir):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows_of(spark, tables_dir, "documents")}
    rows = queries.sharded_documents(spark, tables_dir).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(k, len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    loads, shard_of = [0] * 8, {}
    for row in rows:
        loads[row["shard"]] += row["size"]
        assert shard_of.setdefault(texts[row["doc_id"]], row["shard"]) == row["shard"]
    assert max(loads) - min(loads) <= 0.05 * sum(loads) and {row["law"] for row in rows} == {"bytes"}
    for shard in range(8):
        own = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert own == list(range(len(own)))
