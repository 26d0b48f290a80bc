"""How far uploads got into the log, against a search line by line. Small files and records are made up for the test."""

from __future__ import annotations

import collections
import os
import random

import pytest

import brute
from logtide.operators import delivery
from logtide.operators.delivery import delivered_lines
from logtide.plans import jobs
from logtide.plans import queries as q
from logtide.session import work_dir
from logtide.sources.namespace import Namespace


def plain(files: dict[int, list[bytes]], records: dict[tuple[str, int], bytes]) -> dict[int, tuple]:
    streams = collections.defaultdict(list)
    for (stream, pos), payload in sorted(records.items()):
        streams[stream].append((pos, payload))
    found = {}
    for file_id, lines in files.items():
        best = (0, None, None)
        for stream, own in sorted(streams.items()):
            for start in range(len(own)):
                k = 0
                while k < len(lines) and start + k < len(own) and own[start + k][1] == lines[k]:
                    k += 1
                if k > best[0]:
                    best = (k, stream, own[start][0])
        found[file_id] = best
    return found


def test_made_up_files(spark):
    rng = random.Random(3)
    records = {(stream, 3 * k): rng.choice([b"", b"", b"a", b"b"]) for stream in ('s"1', "s2") for k in range(150)}
    files = {k: [rng.choice([b"", b"", b"a", b"b"]) for _ in range(rng.randrange(1, 20))] for k in range(30)}
    whole = [payload for (stream, _), payload in sorted(records.items()) if stream == "s2"]
    files |= {90: whole[17:81], 91: whole[17:80] + [b"z"], 92: whole[140:] + [b""] * 9, 93: [b"z", b"a"], 94: [b"A"], 95: whole}
    root = work_dir(spark, "delivery-test")
    rows = [(pos, 0, payload, stream) for (stream, pos), payload in records.items()]
    spark.createDataFrame(rows + rows[:40], "pos long, txid long, payload binary, stream string").write.parquet(f"{root}/log_records")
    lines = [(file_id, k, line.decode()) for file_id, own in files.items() for k, line in enumerate(own)]
    lines = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    got = {row.file_id: tuple(row)[1:] for row in delivered_lines(Namespace.open(spark, root), lines).collect()}
    assert got == {file_id: found for file_id, found in plain(files, records).items() if found[0]}


def test_records_that_no_file_holds_are_not_kept(spark, monkeypatch):
    root = work_dir(spark, "delivery-test")
    own = [f"line {k}" for k in range(40)]
    rows = [(k, 0, text.encode(), "s") for k, text in enumerate([f"other {k}" for k in range(2000)] + own)]
    spark.createDataFrame(rows, "pos long, txid long, payload binary, stream string").write.parquet(f"{root}/log_records")
    lines = spark.createDataFrame([(1, k, line) for k, line in enumerate(own)], "file_id long, line_no long, line string")
    kept, stage = [], delivery.cut_lineage

    def counted(df):
        df = stage(df)
        kept.append(df.count())
        return df

    monkeypatch.setattr(delivery, "cut_lineage", counted)
    assert list(map(tuple, delivered_lines(Namespace.open(spark, root), lines).collect())) == [(1, 40, "s", 2000)]
    assert sum(kept) < 1000


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    files = {row["file_id"]: [line.encode() for line in brute.lines(brute.upload_text(row))] for row in brute.table(tables_dir, "text_uploads")}
    records = {key: bytes(row["payload"]) for key, row in brute.distinct_records(tables_dir).items()}
    want = {file_id: (len(files[file_id]), *found) for file_id, found in plain(files, records).items()}
    assert {row.file_id: tuple(row)[1:] for row in q.upload_delivery_audit(spark, tables_dir).collect()} == want


def test_a_copied_file_is_delivered(spark, data_root, monkeypatch):
    ns = Namespace.open_with_scratch_overlay(spark, os.path.join(data_root, "sf0.001"), "delivery-test")
    file_id = q.first_upload_id(ns)
    copied = jobs.file_copy_append(ns, file_id, "copy-of-a-file").count()
    monkeypatch.setattr(q, "_scratch", lambda *_: ns)
    row = q.upload_delivery_audit(spark, ns.root).where(f"file_id = {file_id}").first()
    assert row.delivered == row.lines == copied > 0
    left = spark.read.parquet(ns.overlay_path("undelivered_lines"))
    assert left.where(f"file_id = {file_id}").isEmpty() and not left.isEmpty()
