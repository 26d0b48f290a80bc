"""Merging streams and repairing misread text, against plain versions. Records are made up where a test builds them."""

from __future__ import annotations

import os

import pytest

import brute
from logtide.operators.merging import merge_streams
from logtide.operators.misread import repair_log
from logtide.plans import queries as q
from logtide.session import work_dir
from logtide.sources.namespace import Namespace

SCHEMA = "pos bigint, txid bigint, payload binary, stream string"


def namespace(spark, rows) -> Namespace:
    root = work_dir(spark, "merge-test")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/log_records")
    return Namespace.open(spark, root)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_merged_stream(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    ns = Namespace.open_with_scratch_overlay(spark, tables_dir, "merge-test")
    before = brute.distinct_records(tables_dir)
    latest, timed = {}, []
    for (stream, pos), row in sorted(before.items()):
        if stream.startswith("adevents-"):
            latest[stream] = max(latest.get(stream, row["txid"]), row["txid"])
            timed.append((latest[stream], stream, pos))
    timed.sort()
    got = sorted(tuple(row) for row in merge_streams(ns, "adevents-", "merged").collect())
    assert got == [(seq, stream, pos, time) for seq, (time, stream, pos) in enumerate(timed)]
    merged = sorted((r.pos, r.txid, bytes(r.payload)) for r in ns.records(["merged"]).collect())
    assert merged == [(seq, time, bytes(before[stream, pos]["payload"])) for seq, (time, stream, pos) in enumerate(timed)]
    assert ns.registry().where("stream = 'merged'").count() == 1
    with pytest.raises(ValueError):
        merge_streams(ns, "adevents-", "merged")


def plain_repair(payload: bytes) -> tuple[int, bytes]:
    rounds = 0
    while True:
        try:
            text = payload.decode("utf-8")
            below = text.encode("latin-1")
            below.decode("utf-8")
        except UnicodeError:
            return rounds, payload
        if text.isascii():
            return rounds, payload
        rounds, payload = rounds + 1, below


def spoilt(text: str, times: int) -> bytes:
    payload = text.encode()
    for _ in range(times):
        payload = payload.decode("latin-1").encode()
    return payload


def test_repaired_log(spark):
    texts = [spoilt(text, times) for text in ("é", "naïve 東京", "plain", "", "\u0085\n ü", "ÿ") for times in (0, 1, 2, 7)]
    texts += ["Ã© €".encode(), "Ã".encode(), b"\xff\xc3\xa9", b"\x00" + spoilt("\x00é", 1), "Ã©é".encode(), spoilt("é" * 9000, 3)]
    rows = [(pos, 5, text, "s") for pos, text in enumerate(texts)]
    ns = namespace(spark, rows + rows[:9])
    want = {pos: plain_repair(text) for pos, _, text, _ in rows}
    got = {row.pos: (row.rounds, row.text.encode()) for row in repair_log(ns).collect()}
    assert got == {pos: found for pos, found in want.items() if found[0]}
    assert max(rounds for rounds, _ in got.values()) == 7
    after = sorted((r.pos, r.txid, bytes(r.payload)) for r in ns.records().collect())
    assert after == sorted((pos, 5, want[pos][1]) for pos, *_ in rows + rows[:9])
    assert repair_log(ns).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repairs_of_the_whole_log(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    want = {}
    for key, row in brute.distinct_records(tables_dir).items():
        rounds, payload = plain_repair(bytes(row["payload"]))
        if rounds:
            want[key] = rounds, payload.decode()
    got = {(r.stream, r.pos): (r.rounds, r.text) for r in q.misread_text_repair(spark, tables_dir).collect()}
    assert got == want
