"""Clustering of integer vectors, against a plain version of the same rounds."""

import hashlib
import random

import pytest

from logtide.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, vector array<long>, cluster string"  # the last column clashes with one of the result


def plain_clusters(rows, clusters=8, rounds=10):
    """Assigned ``{vec_id: (cluster, distance)}`` and the last centroids."""
    ordered = sorted((hashlib.sha256(f"3:{key}".encode()).hexdigest(), vector) for key, vector in rows)
    centroids = [list(vector) for _, vector in ordered[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, one)), k) for k, one in enumerate(centroids))[::-1]

    for _ in range(rounds):
        members = {}
        for _, vector in rows:
            members.setdefault(nearest(vector)[0], []).append(vector)
        for k, own in members.items():
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {key: nearest(vector) for key, vector in rows}, centroids


@pytest.mark.parametrize("shards", [1, 4, 9])
def test_equals_plain_rounds(spark, shards):
    random.seed(shards)
    rows = [(key, [random.randint(-9, 9) for _ in range(5)]) for key in range(300)]
    rows += [(key, rows[0][1]) for key in range(300, 400)]  # one vector many times
    odd = [(900, None), (901, [1, 2]), (902, [1, None, 2, 3, 4])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA)
    assigned, centroids = cluster_vectors(vectors, dimensions=5, shards=shards)
    plain, last = plain_clusters(rows)
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in assigned.collect()} == plain
    assert centroids.tolist() == last


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2], "x"), (2, [5, 5], "x"), (2, [5, 5], "x")], SCHEMA)
    assigned, centroids = cluster_vectors(vectors, dimensions=2)
    assert sorted((row["vec_id"], row["distance"]) for row in assigned.collect()) == [(1, 0), (2, 0), (2, 0)]
    assert len(centroids) == 3
    assigned, centroids = cluster_vectors(vectors.limit(0), dimensions=2)
    assert assigned.collect() == [] and len(centroids) == 0


def test_refuses_components_whose_distances_pass_64_bits(spark):
    with pytest.raises(Exception, match="must lie within"):
        cluster_vectors(spark.createDataFrame([(1, [2**62, 0], "x")], SCHEMA), dimensions=2)
