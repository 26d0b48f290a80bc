"""Jobs that put a new version in place of a table: what readers see, also when a job breaks off.

All records are made up for the tests."""

from __future__ import annotations

import collections
import glob
import os
import urllib.parse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtide.operators import catch_up as cu
from logtide.operators.compaction import compact_log
from logtide.operators.erasure import erase_users
from logtide.operators.records import scan_ranges
from logtide.operators.retention import trim_log
from logtide.plans import jobs
from logtide.session import work_dir
from logtide.sinks.log import append_records, replace_table
from logtide.sources.namespace import Namespace
from logtide.streaming import jobs as sj

SCHEMA = "pos bigint, txid bigint, payload binary, stream string"
USERS = [f"0000000{k}-aaaa-4bbb-8ccc-dddddddddd0{k}" for k in range(10)]


def namespace(spark, rows) -> Namespace:
    root = work_dir(spark, "replace")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{root}/log_records")
    return Namespace.open(spark, root)


def records(ns, streams=None):
    return sorted((r.stream, r.pos, r.txid, bytes(r.payload)) for r in ns.records(streams).collect())


def test_readers_keep_the_old_table_until_the_new_one_is_complete(spark):
    ns = namespace(spark, [(1, 1, b"a", "s"), (2, 2, b"b", "s")])
    append_records(ns, spark.createDataFrame([(3, 3, b"c", "s")], SCHEMA))

    def breaks_off(path):
        ns.records().where("pos = 1").write.parquet(path)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        replace_table(ns, "log_records", breaks_off)
    assert [r[1] for r in records(ns)] == [1, 2, 3]
    replace_table(ns, "log_records", ns.records().where("pos > 1").write.parquet)
    append_records(ns, spark.createDataFrame([(4, 4, b"d", "s")], SCHEMA))
    assert [r[1] for r in records(ns)] == [2, 3, 4]
    # Another reader with an overlay of its own starts from the replaced table.
    other = Namespace.open_with_scratch_overlay(spark, ns.root, "other")
    append_records(other, spark.createDataFrame([(5, 5, b"e", "s")], SCHEMA))
    assert [r[1] for r in records(other)] == [2, 3, 4, 5]
    replace_table(other, "log_records", other.records().where("pos > 4").write.parquet)
    assert [r[1] for r in records(other)] == [5] and [r[1] for r in records(ns)] == [2, 3, 4]
    assert {os.path.basename(path) for path in ns.retired_paths("log_records")} == {"log_records", "log_records_appended"}


def test_registry_merge_replaces_the_registry(spark):
    ns = namespace(spark, [(1, 1, b"a", "new"), (1, 1, b"a", "New")])
    spark.sql("SELECT 'old' AS stream, TIMESTAMP '2026-03-02' AS created_at").write.parquet(f"{ns.root}/log_streams")
    for _ in range(2):
        merged = {(r.stream, r.created_at is None) for r in jobs.registry_merge(ns).collect()}
        assert merged == {("old", False), ("new", True), ("New", True)}
        assert ns.table("log_streams").count() == 3


def test_trimmed_log_is_the_log(spark):
    ns = namespace(spark, [(pos, txid, b"xx", "s") for pos, txid in [(1, 5), (2, 9), (2, 9), (3, 7)]] + [(1, 1, b"", "t")])
    marks = spark.sql("SELECT 1L AS mark_id, 's' AS stream, 8L AS truncate_txid, current_timestamp() AS saved_at")
    marks.write.parquet(f"{ns.root}/stream_truncations")
    report = {r.stream: (r.removed, r.removed_bytes, r.kept, r.first_pos) for r in trim_log(ns).collect()}
    assert report == {"s": (1, 2, 2, 2), "t": (0, 0, 1, 1)}
    assert set(records(ns)) == {("s", 2, 9, b"xx"), ("s", 3, 7, b"xx"), ("t", 1, 1, b"")}
    assert {r.removed for r in trim_log(ns).collect()} == {0}


def test_compaction_keeps_its_laws(spark):
    target = 100
    sizes = {"": [0, 0, 7], "big one": [250, 30, 101, 30, 30, 30, 100, 99, 1] * 20, "s": [10] * 300, "S": [1]}
    rows = [(2 * k, k, bytes([k % 256]) * size, stream) for stream, own in sizes.items() for k, size in enumerate(own)]
    ns = namespace(spark, rows + rows[::3])
    old = set(records(ns))
    report = {r.stream: r for r in compact_log(ns, target).collect()}
    assert records(ns) == sorted(old)
    held = collections.defaultdict(list)
    for path in glob.glob(urllib.parse.unquote(ns.table_paths("log_records")[0].removeprefix("file:")) + "/**/*.parquet", recursive=True):
        table = pq.ParquetFile(path).read().to_pylist()
        (stream,) = {row["stream"] for row in table}
        held[stream].append(sum(len(row["payload"]) for row in table))
        assert len(table) == 1 or held[stream][-1] <= 2 * target
        assert [row["pos"] for row in table] == sorted(row["pos"] for row in table)
    for stream, own in sizes.items():
        r = report[stream]
        assert (r.rows_after, r.bytes_after, r.files_after) == (len(own), sum(own), len(held[stream]))
        assert r.files_after <= 1 + 2 * (r.bytes_after // target) and r.rows_before >= r.rows_after
    assert all(r.rows_before == r.rows_after for r in compact_log(ns, target).collect())
    # A stream can follow the compacted files.
    out = work_dir(spark, "follow")
    sj.tail_to_table(ns, "s", 0, f"{out}/out", f"{out}/checkpoint", available_now=True)
    assert sj.read_tail_table(spark, f"{out}/out").count() == 300


def test_erasure_finds_ids_anywhere(spark):
    first, second, third, fourth, absent = USERS[:5]
    payloads = {
        1: b'{"user_id": "' + first.encode() + b'"}',
        2: b"\xff\xfe" + first.upper().encode() + b"\x80",  # beside invalid UTF-8
        3: b'{"page": "' + second.encode() + b'", "user',  # broken JSON
        4: f"ff{third}00 and {first}".encode(),  # within longer runs of digits
        5: f"{third[:-8]}{fourth}".encode(),  # one id begins inside another
        6: b"nobody",
        7: USERS[9].encode(),  # not to be erased
    }
    rows = [(pos, pos, payload, "s" if pos % 2 else "t") for pos, payload in payloads.items()]
    ns = namespace(spark, rows + rows[:3])
    users = spark.createDataFrame([(u,) for u in [first.upper(), first, second, third, fourth, absent]], "user_id string")
    receipts = {r.user_id: (r.records, r.streams, r.bytes) for r in erase_users(ns, users).collect()}
    size = {pos: len(payload) for pos, payload in payloads.items()}
    assert receipts == {
        first: (3, 2, size[1] + size[2] + size[4]),
        second: (1, 1, size[3]),
        third: (1, 1, size[4]),
        fourth: (1, 1, size[5]),
        absent: (0, 0, 0),
    }
    assert [r[1] for r in records(ns)] == [7, 6]
    assert {r.records for r in erase_users(ns, users).collect()} == {0}
    with pytest.raises(ValueError):
        erase_users(ns, spark.createDataFrame([("bob",)], "user_id string"))


def test_the_users_to_erase_are_worked_out_once(spark):
    ns = namespace(spark, [(1, 1, USERS[0].encode(), "s"), (2, 2, b"nobody", "s")])
    asked = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def user(number):
        asked.add(1)
        return USERS[number]

    users = spark.range(5).select(user(F.col("id").cast("int")).alias("user_id"))
    assert sorted(row.records for row in erase_users(ns, users).collect()) == [0, 0, 0, 0, 1]
    assert asked.value == 5


def test_new_records_are_compared_behind_the_shuffle(spark):
    ns = namespace(spark, [(pos, pos, b"x", "a") for pos in (1, 2, 2, 3)])
    ranges = spark.createDataFrame([("a", 1, 3)], "stream string, from_pos bigint, until_pos bigint")
    new = scan_ranges(ns, ranges)
    assert sorted(row.pos for row in new.collect()) == [2, 3]
    plan = new._jdf.queryExecution().sparkPlan().toString() + new._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("== Initial Plan ==")[-1].rpartition("Exchange hashpartitioning(stream")[2]
    assert before_shuffle and "HashAggregate" not in before_shuffle


def test_next_ranges_find_names_and_ends_in_one_pass(spark):
    ns = namespace(spark, [(4, 4, b"x", "a"), (4, 4, b"x", "a"), (9, 9, b"x", "a"), (7, 7, b"x", "b"), (8, 8, b"x", None)])
    registered = spark.createDataFrame([("a", None), ("empty", None)], "stream string, created_at timestamp")
    registered.write.parquet(f"{ns.root}/log_streams")
    saved = spark.createDataFrame([("r", "a", 5), ("r", "b", 20), ("r", "gone", 3), ("other", "empty", 1)], "reader string, stream string, last_pos bigint")
    saved.withColumn("saved_at", F.current_timestamp()).write.parquet(f"{ns.root}/reader_cursors")
    ranges = cu.next_ranges(ns, "r")
    found = {tuple(row) for row in ranges.select("stream", "from_pos", "until_pos").collect()}
    assert found == {("a", 5, 9), ("b", 20, 20), ("empty", None, None), (None, None, None)} and ranges.count() == 4
    leaves = ranges._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert sum(leaves.apply(k).toString().startswith("Relation [pos") for k in range(leaves.size())) == 1


def test_catch_up_survives_a_stop_between_landing_and_saving(spark, monkeypatch):
    ns = namespace(spark, [(pos, pos, b"x" * pos, s) for s in ("a", "b") for pos in range(1, 6)] + [(2, 2, b"xx", "a")])
    spark.sql("SELECT 'empty' AS stream, current_timestamp() AS created_at").write.parquet(f"{ns.root}/log_streams")
    cursors = "reader string, stream string, last_pos bigint, saved_at timestamp"
    saved = spark.createDataFrame([("r", "a", 9, None), ("r", "a", 3, None), ("other", "b", 5, None)], cursors)
    day = F.when(F.col("last_pos") == 9, 1).otherwise(2)
    saved.withColumn("saved_at", F.make_timestamp(F.lit(2100), F.lit(1), day, *[F.lit(0)] * 3)).write.parquet(f"{ns.root}/reader_cursors")

    def landed():
        return sorted((r.stream, r.pos) for r in cu.landed_records(ns, "r").collect())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(cu, "save_cursors", stop)
        with pytest.raises(RuntimeError):
            cu.catch_up(ns, "r")
    first = [("a", 4), ("a", 5), *(("b", pos) for pos in range(1, 6))]
    assert landed() == first
    append_records(ns, spark.createDataFrame([(6, 6, b"y", "a")], SCHEMA))

    def run():
        return {r.stream: (r.from_pos, r.until_pos, r.records, r.bytes) for r in cu.catch_up(ns, "r").collect()}

    assert run() == {"a": (3, 6, 3, 10), "b": (None, 5, 5, 15), "empty": (None, None, 0, 0)}
    assert landed() == sorted([*first, ("a", 6)])
    assert run() == {"a": (6, 6, 0, 0), "b": (5, 5, 0, 0), "empty": (None, None, 0, 0)}
    append_records(ns, spark.createDataFrame([(7, 7, b"z", "b")], SCHEMA))
    assert run()["b"] == (5, 7, 1, 1)
    assert len(landed()) == len(set(landed())) == 9
