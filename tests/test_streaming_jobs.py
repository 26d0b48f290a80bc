"""Streaming word counts, checked against plain-Python counts over the
whole test tables: the split into capped micro-batches, start positions
from saved cursors, and restarts that neither lose nor repeat records."""

from __future__ import annotations

import collections
import glob
import os

import pytest
from pyspark.sql import functions as F

import brute
from logtide.plans import streaming_queries as sq
from logtide.session import work_dir
from logtide.sources.namespace import Namespace
from logtide.streaming import jobs as sj

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(params=TABLE_SETS)
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _batched_counts(tables_dir, stream, from_txid, cap):
    recs = sorted(
        (r["pos"], brute.decode(r["payload"]))
        for (s, _), r in brute.distinct_records(tables_dir).items()
        if s == stream and r["txid"] >= from_txid
    )
    return collections.Counter((i // cap, w) for i, (_, text) in enumerate(recs) for w in brute.java_split_space(text))


def test_stream_word_count_batches(spark, tables_dir):
    got = {(r.batch_no, r.word): r.n for r in sq.stream_word_count_job(spark, tables_dir).collect()}
    assert got == dict(_batched_counts(tables_dir, sq.TEXT_STREAM, 0, 2 * 100))


def test_stream_word_count_resumes_without_repeats(spark, tables_dir):
    ns = Namespace.open(spark, tables_dir)
    root = work_dir(spark, "words-restart")
    out, ckpt = f"{root}/out", f"{root}/checkpoint"
    sj.stream_word_count(ns, sq.TEXT_STREAM, 100, 3, 20, out, ckpt, available_now=True)
    first = {(r.batch_no, r.word): r.n for r in sj.read_stream_word_counts(spark, out).collect()}
    sj.stream_word_count(ns, sq.TEXT_STREAM, 100, 3, 20, out, ckpt, available_now=True)
    again = {(r.batch_no, r.word): r.n for r in sj.read_stream_word_counts(spark, out).collect()}
    assert first == again == dict(_batched_counts(tables_dir, sq.TEXT_STREAM, 100, 60))
    # Following a namespace opened without an overlay only reads it.
    assert not os.path.exists(os.path.join(tables_dir, "log_records"))


def test_stream_word_count_goes_on_with_new_records_and_leaves_nothing_behind(spark, tmp_path):
    ns = Namespace.open(spark, str(tmp_path / "log"), str(tmp_path / "added"))
    context = spark.sparkContext

    def left() -> tuple:
        stages = glob.glob(f"{context.getCheckpointDir().removeprefix('file:')}/logtide-stage-*")
        return len(stages), context._jsc.getPersistentRDDs().size()

    texts = [f"w{k % 3} x" for k in range(25)]
    for start, end in ((0, 12), (12, 25)):
        rows = [(k, k, texts[k].encode(), "s") for k in range(start, end)]
        new = spark.createDataFrame(rows, "pos long, txid long, payload binary, stream string")
        new.write.mode("append").parquet(ns.appended_path("log_records"))
        before = left()
        sj.stream_word_count(ns, "s", 0, 2, 5, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True)
        assert left() == before
    got = {(r.batch_no, r.word): r.n for r in sj.read_stream_word_counts(spark, str(tmp_path / "out")).collect()}
    assert got == collections.Counter((k // 10, word) for k, text in enumerate(texts) for word in text.split(" "))


@pytest.mark.parametrize("one_task", [True, False])
def test_each_batch_prints_its_first_pairs_in_the_job_that_counts(spark, tmp_path, monkeypatch, capsys, one_task):
    if not one_task:
        monkeypatch.setattr(sj, "ONE_TASK_RECORDS", 0)
    # Made up for the test; the last batch holds no word at all.
    texts = [" ".join(f"w{j:02}" for j in range(12) for _ in range(1 + (j + k) % 3)) for k in range(20)] + ["  "] * 3
    ns = Namespace.open(spark, str(tmp_path / "log"))
    rows = [(k, k, text.encode(), "s") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "pos long, txid long, payload binary, stream string").write.parquet(f"{ns.root}/log_records")
    capsys.readouterr()
    out = str(tmp_path / "out")
    query = sj.stream_word_count(ns, "s", 0, 2, 5, out, str(tmp_path / "ckpt"), available_now=True, echo=True)
    want = [collections.Counter(word for text in texts[at : at + 10] for word in text.split()) for at in (0, 10)]
    firsts = [(no, pair) for no, n in enumerate(want) for pair in sorted(n.items(), key=lambda pair: (-pair[1], pair[0]))[:10]]
    assert capsys.readouterr().out.splitlines() == [f"batch {no}: ({word},{n})" for no, (word, n) in firsts]
    got = {(r.batch_no, r.word): r.n for r in sj.read_stream_word_counts(spark, out).collect()}
    assert got == {(no, word): n for no, counts in enumerate(want) for word, n in counts.items()}
    if one_task:
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 3


def _reader_and_time(tables_dir):
    cursors = [c for c in brute.table(tables_dir, "reader_cursors") if c["reader"] is not None and c["saved_at"] is not None]
    reader = min(c["reader"] for c in cursors)
    times = sorted(c["saved_at"] for c in cursors if c["reader"] == reader)
    return reader, times[len(times) // 2], cursors


def _namespace_counts(tables_dir):
    reader, at, cursors = _reader_and_time(tables_dir)
    best = {}
    for c in cursors:
        if c["reader"] != reader or c["saved_at"] > at:
            continue
        key = (c["saved_at"], -1 if c["last_pos"] is None else c["last_pos"])
        if c["stream"] not in best or key > best[c["stream"]][0]:
            best[c["stream"]] = (key, c["last_pos"])
    counts = collections.Counter()
    for (s, p), r in brute.distinct_records(tables_dir).items():
        if s in best and (best[s][1] is None or p > best[s][1]):
            counts.update(brute.java_split_space(brute.decode(r["payload"])))
    return reader, at, counts


def _at(ts):
    return F.timestamp_micros(F.lit(brute.epoch_ms(ts) * 1000 + ts.microsecond % 1000))


def test_namespace_word_count(spark, tables_dir):
    reader, at, want = _namespace_counts(tables_dir)
    got = {r.word: r.n for r in sq.namespace_word_count_job(spark, tables_dir, F.lit(reader), _at(at)).collect()}
    assert got == dict(want)


def test_live_batch_word_counts_add_up(spark, tables_dir):
    reader, at, want = _namespace_counts(tables_dir)
    total = collections.Counter()
    for r in sq.live_batch_word_counts(spark, tables_dir, F.lit(reader), _at(at)).collect():
        total[r.word] += r.n
    assert total == want
