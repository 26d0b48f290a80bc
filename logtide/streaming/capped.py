"""Following one stream with a cap on the records of each micro-batch.

Spark's file source can limit the files of a micro-batch, but not their
records. So the records are first queued: written in log order to files that
hold no more records than the cap allows. The stream then reads one file at a
time. The queue also remembers how far it has come, by position alone.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.operators.layout import cuts, part_of, running_total
from logtide.session import files_by_time, folder_names, hold, make_dirs, move_file, release_after, work_dir
from logtide.sources.namespace import Namespace

QUEUED = "pos bigint, txid bigint, payload binary, batch_no bigint"


def queue_records(ns: Namespace, stream: str, from_txid: int, cap: int, queue: str) -> None:
    """Add the records of ``stream`` with ``txid >= from_txid`` that the folder ``queue`` doesn't hold yet.

    The records are numbered from 0 in ``pos`` order, over all calls, and ``batch_no`` is that number div ``cap``. A file
    holds the records of one ``batch_no``; where a call ended in the middle of one, the next call adds a second file for
    the rest. Files are written aside and moved in one by one, in order. So a run that breaks off leaves whole files, and
    the next run goes on behind the last of them. New records have larger positions than those read before, which holds
    for appends; a later copy of a record is skipped."""
    if cap < 1:
        raise ValueError("the cap must be at least 1")
    spark = ns.spark
    make_dirs(spark, queue)
    held = files_by_time(spark, queue)
    records = ns.records([stream]).where(F.col("txid") >= from_txid)
    done = 0
    if held:  # a file is named for the number of its first record
        name = held[-1][0]
        last, size = spark.read.schema(QUEUED).parquet(f"{queue}/{name}").agg(F.max("pos"), F.count("pos")).first()
        done = int(name.split(".")[0]) + size
        records = records.where(F.col("pos") > last)
    with release_after(spark):
        staged = work_dir(spark, "queue")
        hold(staged)
        counted = running_total(records.select("stream", "pos").distinct().withColumn("one", F.lit(1)), "one", "before")
        part = part_of(cuts(counted, F.floor((F.col("before") + done) / cap)))
        rows = records.select("pos", "txid", "payload", part.alias("part")).repartition("part").distinct()
        rows = rows.withColumn("batch_no", F.col("part")).sortWithinPartitions("part", "pos")
        rows.write.partitionBy("part").parquet(f"{staged}/parts")
        # Spark takes files in the order of their times, so each gets a later one than the file before.
        now = max(int(time.time() * 1000), held[-1][1] + 1 if held else 0)
        parts = [name for name in folder_names(spark, f"{staged}/parts") if name.startswith("part=")]
        for number in sorted(int(name.removeprefix("part=")) for name in parts):
            folder = f"{staged}/parts/part={number}"
            (file,) = [name for name in folder_names(spark, folder) if name.endswith(".parquet")]
            move_file(spark, f"{folder}/{file}", f"{queue}/{max(done, number * cap):020d}.parquet", now + number)


def keep_queueing(ns: Namespace, stream: str, from_txid: int, cap: int, queue: str, checkpoint: str, interval: str) -> StreamingQuery:
    """Go on queueing as records are appended, beside the query that reads the queue."""
    news = ns.read_records_stream().where(F.col("stream") == stream)
    writer = news.writeStream.foreachBatch(lambda batch, batch_id: queue_records(ns, stream, from_txid, cap, queue))
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def queued_stream(ns: Namespace, queue: str) -> DataFrame:
    """The queue as a stream of ``pos, txid, payload, batch_no``, one file for each micro-batch."""
    return ns.spark.readStream.schema(QUEUED).option("maxFilesPerTrigger", "1").parquet(queue)
