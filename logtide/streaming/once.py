"""Passing on each record once, with a compact memory of what was read.

Exports repeat records, sometimes much later. A stream is nearly always read in
the order of its positions, so one number for each stream, its largest position
so far, shows most records to be new. Only those at or below it are looked up
among the positions read before. These are kept as sorted Parquet columns, about
two bytes each, and not as one entry of streaming state for each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.joins import checked_broadcast

KEYS = "stream string, pos bigint"


def read_first(batch: DataFrame, batch_id: int, memory: str) -> DataFrame:
    """The records of a micro-batch (with ``stream, pos``) that neither it nor an earlier one held before.

    ``memory`` is a folder beside the checkpoint. A repeated micro-batch only asks the ones before it and replaces what it
    noted the first time, so it gives the same records again. Call it from ``foreachBatch``, within ``release_after``."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["stream", "pos"])
    keys = batch.select("stream", "pos").distinct()
    ends = keys.groupBy("stream").agg(F.max("pos").alias("last"))
    if batch_id:
        before = spark.read.schema("stream string, last bigint").parquet(f"{memory}/ends/batch_id={batch_id - 1}")
        ends = ends.union(before).groupBy("stream").agg(F.max("last").alias("last"))
        late = keys.join(checked_broadcast(before), "stream").where(F.col("pos") <= F.col("last")).select("stream", "pos")
        late = checked_broadcast(late)
        low, high = late.agg(F.min("pos"), F.max("pos")).first()
        if low is not None:
            known = spark.read.schema(f"{KEYS}, batch_id bigint").option("basePath", f"{memory}/keys").parquet(f"{memory}/keys")
            known = known.where((F.col("batch_id") < batch_id) & F.col("pos").between(low, high)).select("stream", "pos")
            repeated = checked_broadcast(known.join(late, ["stream", "pos"], "left_semi").distinct())
            new = new.join(repeated, ["stream", "pos"], "left_anti")
            keys = keys.join(repeated, ["stream", "pos"], "left_anti")
    # Version 2 of the format stores sorted integers as differences.
    writer = keys.repartition("stream").sortWithinPartitions("stream", "pos").write.mode("overwrite")
    writer.option("parquet.writer.version", "PARQUET_2_0").option("compression", "zstd").parquet(f"{memory}/keys/batch_id={batch_id}")
    ends.write.mode("overwrite").parquet(f"{memory}/ends/batch_id={batch_id}")
    return new
