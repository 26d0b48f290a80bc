"""The cap on the records of each micro-batch. All records are made up for the tests."""

from __future__ import annotations

import time

from logtide.session import work_dir
from logtide.sinks.log import append_records
from logtide.sources.namespace import Namespace
from logtide.streaming import capped
from logtide.streaming import jobs as sj

SCHEMA = "pos bigint, txid bigint, payload binary, stream string"


def rows(first: int, last: int):
    return [(7 * k, k, b"word " * (k % 3), s) for k in range(first, last) for s in ("s", "t")]


def delivered(spark, out):
    return sorted((r.pos // 7, r.batch_no, r.batch_id) for r in sj.read_capped_table(spark, out).collect())


def test_no_micro_batch_reads_more_than_the_cap(spark, monkeypatch):
    root = work_dir(spark, "capped")
    ns = Namespace.open(spark, root)
    spark.createDataFrame(rows(0, 57) + rows(3, 20), SCHEMA).repartition(7).write.parquet(f"{root}/log_records")
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"

    def run():
        query = sj.tail_capped(ns, "s", 2, 2, 5, out, checkpoint, available_now=True)
        return [progress["numInputRows"] for progress in query.recentProgress if progress["numInputRows"]]

    assert run() == [10, 10, 10, 10, 10, 5]
    assert delivered(spark, out) == [(k, (k - 2) // 10, (k - 2) // 10) for k in range(2, 57)]
    assert run() == []

    append_records(ns, spark.createDataFrame(rows(50, 80), SCHEMA))  # with copies of records that were read
    moved, move = [], capped.move_file

    def breaks_off(*args):
        if len(moved) == 2:
            raise OSError("lost")
        moved.append(args)
        move(*args)

    with monkeypatch.context() as patched:
        patched.setattr(capped, "move_file", breaks_off)
        try:
            run()
        except OSError:
            pass
    assert run() == [5, 10, 8]
    got = delivered(spark, out)
    assert [(k, batch) for k, batch, _ in got] == [(k, (k - 2) // 10) for k in range(2, 80)]
    assert sorted({batch for _, _, batch in got}) == list(range(9))


def test_live_tail_takes_up_new_records(spark):
    root = work_dir(spark, "capped-live")
    ns = Namespace.open(spark, root)
    append_records(ns, spark.createDataFrame(rows(0, 12), SCHEMA))
    before = set(spark.streams.active)
    sj.tail_capped(ns, "s", 0, 1, 5, f"{root}/out", f"{root}/checkpoint", interval="100 milliseconds")
    append_records(ns, spark.createDataFrame(rows(12, 20), SCHEMA))
    deadline = time.monotonic() + 90
    while sj.read_capped_table(spark, f"{root}/out").count() < 20 and time.monotonic() < deadline:
        time.sleep(1)
    for query in set(spark.streams.active) - before:
        query.stop()
    got = delivered(spark, f"{root}/out")
    assert [k for k, *_ in got] == list(range(20))
    assert max(sum(one == batch for *_, one in got) for batch in range(10)) <= 5
