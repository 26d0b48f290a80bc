"""Append jobs, checked by reading back what they wrote.

Each job runs against a namespace whose writes go to a fresh overlay folder,
so the test tables are never changed. The expected lines come from the
plain-Python rules in ``brute``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import brute
from logtide.plans import jobs
from logtide.sources.namespace import Namespace

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(params=TABLE_SETS)
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _scratch(spark, tables_dir, name):
    return Namespace.open_with_scratch_overlay(spark, tables_dir, name)


def _tail(tables_dir, stream):
    recs = [r for (s, _), r in brute.distinct_records(tables_dir).items() if s == stream]
    return max((r["txid"] for r in recs), default=-1), max((r["pos"] for r in recs), default=-1)


def _written(ns, stream, after_pos):
    rows = ns.records([stream]).where(F.col("pos") > after_pos).select("pos", "txid", "payload").collect()
    return sorted((r.pos, r.txid, bytes(r.payload)) for r in rows)


def _registered(ns, stream):
    return ns.registry().where(F.col("stream") == stream).count() == 1


def _ordered_lines(tables_dir):
    """Every upload line in (uploaded_at, file_id, line_no) order."""
    uploads = sorted(brute.table(tables_dir, "text_uploads"), key=lambda u: (u["uploaded_at"], u["file_id"]))
    return [(u, i, line) for u in uploads for i, line in enumerate(brute.lines(brute.upload_text(u)))]


@pytest.mark.parametrize("stream", ["console-00000", "console-brand-new"])
def test_console_append(spark, tables_dir, stream):
    ns = _scratch(spark, tables_dir, "console-append")
    upload = min(brute.table(tables_dir, "text_uploads"), key=lambda u: u["file_id"])
    want_lines = brute.lines(brute.decode(upload["body"]))
    last_txid, last_pos = _tail(tables_dir, stream)
    got = sorted((r.line_no, r.txid, r.text) for r in jobs.console_append(ns, upload["file_id"], stream).collect())
    assert got == [(i, last_txid + 1 + i, t) for i, t in enumerate(want_lines)]
    written = _written(ns, stream, last_pos)
    assert [(t, p) for _, t, p in written] == [(last_txid + 1 + i, t.encode("utf-8")) for i, t in enumerate(want_lines)]
    assert _registered(ns, stream)


def test_file_copy_append(spark, tables_dir):
    stream = "filecopy-00000"
    ns = _scratch(spark, tables_dir, "file-copy")
    upload = max(brute.table(tables_dir, "text_uploads"), key=lambda u: u["file_id"])
    want_lines = brute.lines(brute.upload_text(upload))
    last_txid, last_pos = _tail(tables_dir, stream)
    got = sorted((r.line_no, r.txid, r.text) for r in jobs.file_copy_append(ns, upload["file_id"], stream).collect())
    assert [(i, t) for i, _, t in got] == list(enumerate(want_lines))
    txids = [x for _, x, _ in got]
    assert txids == sorted(txids) and all(x >= last_txid for x in txids)
    written = _written(ns, stream, last_pos)
    assert [p for _, _, p in written] == [t.encode("utf-8") for t in want_lines]
    assert _registered(ns, stream)


def test_bulk_append_sequenced(spark, tables_dir):
    stream = "console-00000"
    ns = _scratch(spark, tables_dir, "bulk-seq")
    last_txid, last_pos = _tail(tables_dir, stream)
    ordered = _ordered_lines(tables_dir)
    got = {(r.file_id, r.line_no): r.txid for r in jobs.bulk_append_sequenced(ns, stream).collect()}
    assert got == {(u["file_id"], i): last_txid + 1 + k for k, (u, i, _) in enumerate(ordered)}
    written = _written(ns, stream, last_pos)
    assert [(t, p) for _, t, p in written] == [(last_txid + 1 + k, line.encode("utf-8")) for k, (_, _, line) in enumerate(ordered)]


def test_bulk_append_timestamped_refuses_going_back(spark, tables_dir):
    stream = "filecopy-bulk"
    ns = _scratch(spark, tables_dir, "bulk-ts")
    ordered = _ordered_lines(tables_dir)
    got = {(r.file_id, r.line_no): (r.seq, r.txid) for r in jobs.bulk_append_timestamped(ns, stream).collect()}
    want = {}
    for k, (u, i, _) in enumerate(ordered):
        want[(u["file_id"], i)] = (k, brute.epoch_ms(u["uploaded_at"]))
    assert got == want
    assert len(_written(ns, stream, -1)) == len(ordered)
    times = {ms for _, ms in want.values()}
    if len(times) > 1:
        # A second run starts below the txids the first one wrote.
        assert jobs.bulk_append_timestamped(ns, stream).count() == 0
        assert len(_written(ns, stream, -1)) == len(ordered)


def test_append_round_robin(spark, tables_dir):
    streams = ["spread-a", "spread-b", "spread-c"]
    ns = _scratch(spark, tables_dir, "round-robin")
    ordered = _ordered_lines(tables_dir)
    got = {(r.file_id, r.line_no): (r.stream, r.seq) for r in jobs.append_round_robin(ns, streams).collect()}
    assert got == {(u["file_id"], i): (streams[k % 3], k // 3) for k, (u, i, _) in enumerate(ordered)}
    for j, s in enumerate(streams):
        written = _written(ns, s, -1)
        assert [p for _, _, p in written] == [line.encode("utf-8") for _, _, line in ordered[j::3]]
        txids = [t for _, t, _ in written]
        assert txids == sorted(txids)
        assert _registered(ns, s)
