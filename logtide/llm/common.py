"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.session import cut_lineage

PART, ROW = "_numbering_part", "_numbering_row"


def key_fold(key: str, folds: int) -> Column:
    """crc32 of the key's decimal text, modulo ``folds``. A null key counts as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def slices(batch: pa.RecordBatch, column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows with about ``size`` bytes in
    ``column``, so that Python objects made from a run stay small."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, length in enumerate(lengths):
        if held + length > size and row > start:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if len(lengths) > start:
        yield batch.slice(start)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word in UTF-8 bytes that begin and end with white space.

    Words are runs without ASCII white space.
    """
    dense = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = np.flatnonzero(dense[1:] & ~dense[:-1]) + 1, np.flatnonzero(dense[:-1] & ~dense[1:]) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    begin = np.repeat(np.append(starts, len(data)), np.diff(np.concatenate([[0], ends, [len(data)]])))
    with np.errstate(over="ignore"):
        place = np.arange(1, len(data) + 1, dtype=np.uint64) - begin.astype(np.uint64)
        place *= np.uint64(0x9E3779B97F4A7C15)
        place = (place ^ place >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)
        words = np.add.reduceat(np.where(dense, place * (data + np.uint64(1)), np.uint64(0)), starts)
        words = (words ^ words >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return starts, ends, words ^ words >> np.uint64(29)


def stage_for_numbering(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder with each row's partition and order, which :func:`number_within` reads."""
    return cut_lineage(df.withColumn(PART, F.spark_partition_id()).withColumn(ROW, F.monotonically_increasing_id()))


def number_within(staged: DataFrame, by: str, out: str) -> DataFrame:
    """Number the rows of each ``by`` value from 0 without gaps.

    Rows are numbered within their part of the staged table, then moved up by
    the rows of the parts before it. A value that holds most of the table is
    so spread over as many tasks as the table has parts. ``by`` is never null.
    """
    rows = staged.withColumn(out, F.row_number().over(Window.partitionBy(by, PART).orderBy(ROW)) - 1)
    earlier = Window.partitionBy(by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy(by, PART)
        .agg(F.count(F.lit(1)).alias("_numbering_rows"))
        .select(by, PART, F.coalesce(F.sum("_numbering_rows").over(earlier), F.lit(0)).alias("_numbering_before"))
    )
    return (
        rows.join(offsets, [by, PART])
        .withColumn(out, F.col(out) + F.col("_numbering_before"))
        .drop(PART, ROW, "_numbering_before")
    )
