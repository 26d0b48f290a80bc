"""Nearest vectors over whole tables and over odd rows, against all inner products."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logtide.llm import queries, top_k


def plain(vectors: dict[int, list[int]], every: int, k: int) -> set[tuple]:
    want = set()
    for size in {len(own) for own in vectors.values()} - {0}:
        ids = np.array(sorted(key for key, own in vectors.items() if len(own) == size))
        table = np.array([vectors[key] for key in ids.tolist()], np.int64)
        for query in ids[ids % every == 0]:
            scores = table @ np.array(vectors[int(query)], np.int64)
            order = [at for at in np.lexsort((ids, -scores)) if ids[at] != query][:k]
            want |= {(int(query), rank, int(ids[at]), int(scores[at])) for rank, at in enumerate(order, 1)}
    return want


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_whole_tables(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    vectors = {}
    for row in pq.read_table(os.path.join(tables_dir, "embeddings.parquet"), columns=["vec_id", "embedding"]).to_pylist():
        if row["embedding"] is not None and all(x is not None and math.isfinite(x) for x in row["embedding"]):
            vectors[row["vec_id"]] = [math.floor(256 * x) for x in row["embedding"]]
    assert set(map(tuple, queries.nearest_vectors(spark, tables_dir).collect())) == plain(vectors, 50, 5)


def test_blocks_lengths_and_ties(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 7)
    monkeypatch.setattr(top_k, "ROW_BLOCK", 40)
    rng = np.random.default_rng(4)
    vectors = {key: rng.integers(-3, 4, 3 if key % 3 else 5).tolist() for key in range(300)}
    vectors |= {300: [], 301: [1], 310: [2, 2]}
    rows = [*vectors.items(), (400, None), (410, [1, None, 2]), (None, [1, 2, 3])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k.exact_top_k(table, F.col("vec_id") % 10 == 0, k=4)
    assert set(map(tuple, found.collect())) == plain(vectors, 10, 4)
    assert top_k.exact_top_k(table.limit(0), F.lit(True)).count() == 0


def test_vectors_beyond_exact_products(spark):
    table = spark.createDataFrame([(0, [2**27, 1]), (1, [1, 1])], "vec_id long, vector array<long>")
    with pytest.raises(PySparkException, match="too long"):
        top_k.exact_top_k(table, F.col("vec_id") == 0).collect()
