"""Reading text files as lines, and the generic append sinks, on small
inputs built here (mixed line ends, blank lines, malformed UTF-8, a file
read in many splits)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import brute
from logtide.sinks.log import TxidRegression, append_sequenced, append_timestamped
from logtide.sources.files import read_lines
from logtide.sources.namespace import Namespace

FILES = {
    "mixed.txt": b"a\r\nb\n\nc\rd\n",
    "empty.txt": b"",
    "no_end.txt": b"x",
    "blank_tail.txt": b"no end\r\n\r\n",
    "bad.txt": b"\xff\xfeok\n  spaced \t\n",
    "big.txt": b"".join(f"line {i}{' ' * (i % 7)}\n".encode() for i in range(5000)),
}


def test_read_lines_keeps_file_order(spark, tmp_path):
    for name, body in FILES.items():
        (tmp_path / name).write_bytes(body)
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    got = {(os.path.basename(r.file), r.line_no): r.line for r in rows}
    want = {(name, i): line for name, body in FILES.items() for i, line in enumerate(brute.lines(brute.decode(body)))}
    assert got == want


def _empty_namespace(spark, tmp_path):
    root = tmp_path / "ns"
    root.mkdir()
    return Namespace.open(spark, str(root))


def test_append_sequenced_continues_txids(spark, tmp_path):
    ns = _empty_namespace(spark, tmp_path)
    first = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k long, text string")
    append_sequenced(ns, first, "s", ["k"])
    more = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "k long, text string").repartition(7)
    append_sequenced(ns, more, "s", ["k"])
    got = [(r.pos, r.txid, bytes(r.payload).decode()) for r in ns.records(["s"]).orderBy("pos").collect()]
    texts = ["a", "b", "c"] + [f"t{i}" for i in range(50)]
    assert got == [(i, i, t) for i, t in enumerate(texts)]
    assert ns.registry().where(F.col("stream") == "s").count() == 1


def test_append_timestamped_refuses_older_txids(spark, tmp_path):
    ns = _empty_namespace(spark, tmp_path)
    rows = spark.createDataFrame([(1, "a", 5000), (2, "b", 7000)], "k long, text string, ms long").withColumn(
        "t", F.timestamp_millis("ms")
    )
    out = append_timestamped(ns, rows, "s", ["k"], time_col="t")
    assert sorted((r.seq, r.txid) for r in out.collect()) == [(0, 5000), (1, 7000)]
    older = rows.withColumn("t", F.timestamp_millis(F.col("ms") - 3000))
    assert append_timestamped(ns, older, "s", ["k"], time_col="t").count() == 0
    with pytest.raises(TxidRegression):
        append_timestamped(ns, older, "s", ["k"], time_col="t", strict=True)
    assert ns.records(["s"]).count() == 2
    now = append_timestamped(ns, rows.select("k", "text"), "s", ["k"])
    assert all(r.txid >= 7000 for r in now.collect())
    assert [r.pos for r in ns.records(["s"]).orderBy("pos").collect()] == [0, 1, 2, 3]
