"""Lloyd's clustering of integer vectors, with the dimensions dealt out to shards.

The vectors are cut into blocks of rows and shards of columns. In each round,
a task works out the part of every squared distance that lies in its columns,
against its slice of the centroids. The parts of a block of rows are added up,
which gives the nearest centroid of each vector. Each shard then averages its
own columns by cluster into the next slice. All arithmetic is on whole numbers,
so the result does not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import cut_lineage

SHARDS = 4
BLOCK_ROWS = 4_096
LONGS = "array<long>"


def column_shards(vectors: DataFrame, dimensions: int, shards: int = SHARDS) -> DataFrame:
    """Stage vectors as ``block, shard, part, vec_id``: the columns of one shard for up to 4,096 vectors.

    ``part`` holds 32-bit integers, row by row. The ids stand with shard 0.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    edges = np.linspace(0, dimensions, min(shards, dimensions) + 1).astype(int)
    limit = int((2**63 / dimensions) ** 0.5 / 2)  # up to here, no squared distance passes 64 bits

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[at : at + BLOCK_ROWS] for whole in batches for at in range(0, len(whole), BLOCK_ROWS)):
            rows = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            if max(-int(rows.min()), int(rows.max())) > min(limit, 2**31 - 1):
                raise ValueError(f"vector components must lie within {limit} of 0")
            parts = [rows[:, a:b].astype("<i4").tobytes() for a, b in zip(edges[:-1], edges[1:])]
            columns = [pa.array([parts], pa.list_(pa.binary())), pa.array([batch.column("vec_id").to_pylist()], pa.list_(batch.schema.field("vec_id").type))]
            yield pa.RecordBatch.from_arrays(columns, ["parts", "vec_id"])

    blocks = vectors.select("vec_id", "vector").mapInArrow(cut, f"parts array<binary>, vec_id array<{kind}>")
    rows = blocks.withColumn("block", F.monotonically_increasing_id()).select("block", F.posexplode("parts").alias("shard", "part"), "vec_id")
    return cut_lineage(rows.withColumn("vec_id", F.when(F.col("shard") == 0, F.col("vec_id"))))


def nearest_centroids(parts: DataFrame, centroids: np.ndarray, slices: list[np.ndarray]) -> DataFrame:
    """Nearest centroid and squared distance of every vector, as ``block, cluster, distance`` with one array entry a vector.

    ``slices`` are the column numbers of each shard. Of equally near centroids, the first counts.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for shard, part in zip(batch.column("shard").to_pylist(), batch.column("part").to_pylist()):
                own = centroids[:, slices[shard]]
                rows = np.frombuffer(part, "<i4").reshape(-1, own.shape[1]).astype(np.int64)
                sums.append(np.stack([np.square(rows - one).sum(1) for one in own]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(sums, pa.binary())], ["block", "sums"])

    def choose(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.int64) for part in group.column("sums").to_pylist()).reshape(len(centroids), -1)
        columns = [group.column("block")[:1], pa.array([total.argmin(0)], pa.list_(pa.int64())), pa.array([total.min(0)], pa.list_(pa.int64()))]
        return pa.Table.from_arrays(columns, ["block", "cluster", "distance"])

    measured = parts.select("block", "shard", "part").mapInArrow(measure, "block long, sums binary")
    return measured.groupBy("block").applyInArrow(choose, f"block long, cluster {LONGS}, distance {LONGS}")


def cluster_sums(parts: DataFrame, nearest: DataFrame, clusters: int, slices: list[np.ndarray]) -> DataFrame:
    """Sum of each column over each cluster, as ``cluster, dimension, total, vectors``. Every shard adds up its own columns."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimensions = sum(map(len, slices))
        totals, counts = np.zeros((clusters, dimensions), np.int64), np.zeros((clusters, dimensions), np.int64)
        for batch in batches:
            for row, shard in enumerate(batch.column("shard").to_pylist()):
                chosen = batch.column("cluster")[row].values.to_numpy()
                rows = np.frombuffer(batch.column("part")[row].as_py(), "<i4").reshape(len(chosen), -1)
                order = np.argsort(chosen, kind="stable")
                found, first, sizes = np.unique(chosen[order], return_index=True, return_counts=True)
                totals[np.ix_(found, slices[shard])] += np.add.reduceat(rows[order], first, axis=0, dtype=np.int64)
                counts[np.ix_(found, slices[shard])] += sizes[:, None]
        cluster, dimension = np.nonzero(counts)
        columns = [cluster, dimension, totals[cluster, dimension], counts[cluster, dimension]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["cluster", "dimension", "total", "vectors"])

    shards = F.explode(F.sequence(F.lit(0), F.lit(len(slices) - 1))).alias("shard")
    joined = parts.select("block", "shard", "part").join(nearest.select("block", shards, "cluster"), ["shard", "block"])
    sums = joined.mapInArrow(add, "cluster long, dimension long, total long, vectors long")
    return sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:vec_id`` has the smallest SHA-256, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in sorted(chosen)], np.int64)


def cluster_vectors(
    vectors: DataFrame, dimensions: int, clusters: int = 8, rounds: int = 10, seed: int = 3, shards: int = SHARDS
) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors`` (``vec_id``, ``vector`` of ``dimensions`` integers) to ``clusters`` centroids.

    Each round assigns every vector to its nearest centroid (squared Euclidean
    distance; of equal ones the first) and moves each centroid to the floor of
    its vectors' mean; one without vectors stays. Returns ``vec_id, cluster,
    distance`` by the last centroids, and these. Null vectors and those of
    another length or with null components take no part, and repeated rows count
    each. With fewer vectors than ``clusters``, every vector starts a centroid.
    Only the centroids pass through the driver.
    """
    fits = (F.size("vector") == dimensions) & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.where(fits).select("vec_id", F.col("vector").cast(LONGS).alias("vector"))
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, dimensions)
    staged = column_shards(vectors, dimensions, shards)
    if not len(centroids):
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return staged.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), centroids
    slices = np.split(np.arange(dimensions), np.linspace(0, dimensions, min(shards, dimensions) + 1).astype(int)[1:-1])
    tasks = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = staged.repartition(tasks, "shard", "block").persist()
    for _ in range(rounds):
        moved = centroids.copy()
        for row in cluster_sums(parts, nearest_centroids(parts, centroids, slices), len(centroids), slices).collect():
            moved[row["cluster"], row["dimension"]] = row["total"] // row["vectors"]
        if (moved == centroids).all():  # no later round would change anything
            break
        centroids = moved
    parts.unpersist()
    nearest = nearest_centroids(staged, centroids, slices)
    assigned = staged.where("shard = 0").select("block", "vec_id").join(nearest, "block")
    assigned = assigned.select(F.inline(F.arrays_zip("vec_id", "cluster", "distance")))
    return assigned.withColumn("cluster", F.col("cluster").cast("int")), centroids
