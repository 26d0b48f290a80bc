"""Exact nearest vectors by inner product, with a table of pivot distances.

The distances of a query and a candidate to the same pivot differ by at most
their own distance. The largest difference over many pivots so bounds the
distance from below and the inner product from above. Queries and candidates
meet in blocks. Each takes its candidates in order of that bound and stops
where the bound falls below the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.common import ROW, stage_for_numbering
from logtide.session import cut_lineage

PIVOTS = 24
SEEDS = 2_048
QUERY_BLOCK = 16_384
ROW_BLOCK = 65_536
ROWS = 2_048
STEP = 64


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((rows - pivot) ** 2).sum(1)) for pivot in pivots], 1)


def search_block(
    rows: dict[str, np.ndarray], queries: dict[str, np.ndarray], best: list[list[tuple]], k: int
) -> int:
    """Merge a block of candidates into each query's ``best``, a list of up to
    ``k`` ``(-score, vec_id, row)`` in order. Returns how many inner products it took."""
    vectors, far, row_ids, vec_ids = (rows[name] for name in ("vector", "far", "row", "vec_id"))
    norms = (vectors**2).sum(1)
    query_norms = (queries["vector"] ** 2).sum(1)
    taken = 0
    for at, query in enumerate(queries["vector"]):
        gap = np.abs(far - queries["far"][at]).max(1)
        sums = norms + query_norms[at]
        bound = (sums - gap**2) / 2 + 1e-9 * sums + 1e-6
        own = best[at]
        floor = max(queries["floor"][at], -own[-1][0] if len(own) == k else -np.inf)
        open_rows = np.flatnonzero(bound >= floor)
        order = open_rows[np.argsort(-bound[open_rows], kind="stable")]
        for start in range(0, len(order), STEP):
            some = order[start : start + STEP]
            if bound[some[0]] < floor:
                break
            taken += len(some)
            scores = vectors[some] @ query
            good = np.flatnonzero((scores >= floor) & (row_ids[some] != queries["row"][at]))
            if len(good):
                some = some[good]
                own.extend(zip((-scores[good]).tolist(), vec_ids[some].tolist(), row_ids[some].tolist()))
                own.sort()
                del own[k:]
                if len(own) == k:
                    floor = max(floor, -own[-1][0])
    return taken


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. The square
    of a vector's length must stay below 2**53, or the search fails. Ties go to
    the smaller ``vec_id``. Rows with an equal ``vec_id`` are different rows. A
    null vector or one with a null takes no part; vectors are compared with
    those of the same length.

    Pivot distances are worked out once and kept in a table. Scores among a
    fixed number of seed rows give every query a floor, so a block returns only
    rows that may still win. Returns ``query_id, rank, vec_id, score``.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    asks = F.coalesce(is_query, F.lit(False)).alias("is_query")
    staged = stage_for_numbering(
        vectors.filter(whole & F.col("vec_id").isNotNull()).select("vec_id", "vector", F.size("vector").alias("size"), asks)
    )
    counts = staged.filter("size > 0").groupBy("size").agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"))
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for size, rows, queries in counts.filter("queries > 0").collect():
        found = found.unionAll(_search(staged.filter(F.col("size") == size), rows, queries, k))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "found_row")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = staged.filter("is_query").select(F.col("vec_id").alias("query_id"), F.col(ROW).alias("query_row"))
    return best.join(names, "query_row").select("query_id", "rank", "vec_id", "score")


FOUND = "query_row long, vec_id long, found_row long, score long"
DESCRIBED = "row long, vec_id long, is_query boolean, vector array<long>, far array<double>, floor double"


def _describe(same: DataFrame, k: int) -> DataFrame:
    """The table of pivot distances, with the least score that can be among each query's best."""
    seeds = same.orderBy(F.xxhash64(ROW)).limit(SEEDS).select("vector", ROW).toArrow().combine_chunks()
    shared = same.sparkSession.sparkContext.broadcast((_matrix(seeds["vector"].combine_chunks()), seeds[ROW].to_numpy()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_rows, seed_ids = shared.value
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, whole.num_rows, ROWS)):
            rows, ids = _matrix(batch.column("vector")), batch.column("row").to_numpy()
            if (rows**2).sum(1).max() >= 2**53:
                raise ValueError("vectors are too long for exact inner products")
            asks = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
            floors = np.full(len(rows), -np.inf)
            if len(seed_rows) > k and len(asks):
                known = rows[asks] @ seed_rows.T
                known[ids[asks][:, None] == seed_ids] = -np.inf
                floors[asks] = np.partition(known, -k, 1)[:, -k]
            far = pa.array(list(_distances(rows, seed_rows[:PIVOTS])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, far, pa.array(floors)], [*batch.schema.names, "far", "floor"])

    return same.select(F.col(ROW).alias("row"), "vec_id", "is_query", "vector").mapInArrow(describe, DESCRIBED)


def _search(same: DataFrame, rows: int, queries: int, k: int) -> DataFrame:
    """Each query's best rows in every block of rows. ``rows`` and ``queries`` count those of ``same``."""
    table = cut_lineage(_describe(same, k))
    tasks = 3 * same.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-rows // ROW_BLOCK), min(tasks, -(-rows // ROWS)))
    query_blocks = -(-queries // QUERY_BLOCK)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        df = df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(blocks)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))).groupBy("query_block", "row_block")

    def columns(table: pa.Table) -> dict[str, np.ndarray]:
        table = table.combine_chunks()
        arrays = {name: _matrix(table[name].combine_chunks()) for name in ("vector", "far")}
        return arrays | {name: table[name].to_numpy() for name in ("row", "vec_id", "floor")}

    def search(asking: pa.Table, asked: pa.Table) -> pa.Table:
        best: list[list[tuple]] = [[] for _ in range(len(asking))]
        if len(asking) and len(asked):
            wanted = columns(asking)
            for start in range(0, len(asked), ROWS):
                search_block(columns(asked.slice(start, ROWS)), wanted, best, k)
            names = wanted["row"].tolist()
        else:
            names = []
        rows = [(query, vec, row, int(-score)) for query, top in zip(names, best) for score, vec, row in top]
        found = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(column, pa.int64()) for column in found], ["query_row", "vec_id", "found_row", "score"])

    asking = dealt(table.filter("is_query"), "query_block", query_blocks, "row_block", row_blocks)
    asked = dealt(table, "row_block", row_blocks, "query_block", query_blocks)
    return asking.cogroup(asked).applyInArrow(search, FOUND)
