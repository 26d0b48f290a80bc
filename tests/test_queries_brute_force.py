"""Queries with no reference SQL, checked against plain-Python versions of
the same rules over the whole test tables (the odd set holds nulls,
repeated rows, malformed UTF-8 and mixed line ends)."""

from __future__ import annotations

import collections
import os

import pytest

import brute
from logtide.plans import queries as q

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(params=TABLE_SETS)
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_payload(spark, tables_dir):
    got = {(r.stream, r.pos): (r.text, r.well_formed) for r in q.decode_payload(spark, tables_dir).collect()}
    want = {
        k: (brute.decode(r["payload"]), brute.well_formed(r["payload"]))
        for k, r in brute.distinct_records(tables_dir).items()
    }
    assert got == want


def _upload_lines(tables_dir):
    return {
        (u["file_id"], i): line
        for u in brute.table(tables_dir, "text_uploads")
        for i, line in enumerate(brute.lines(brute.upload_text(u)))
    }


def test_upload_lines(spark, tables_dir):
    got = {(r.file_id, r.line_no): r.line for r in q.upload_lines(spark, tables_dir).collect()}
    assert got == _upload_lines(tables_dir)


def test_encode_payload_round_trips(spark, tables_dir):
    got = {(r.file_id, r.line_no): bytes(r.payload) for r in q.encode_payload(spark, tables_dir).collect()}
    want = _upload_lines(tables_dir)
    assert got == {k: v.encode("utf-8") for k, v in want.items()}
    assert {k: v.decode("utf-8") for k, v in got.items()} == want


def _sentiment(tables_dir):
    lexicon = collections.defaultdict(int)
    for term, score in {(r["term"], r["score"]) for r in brute.table(tables_dir, "lexicon")}:
        if term is not None and score is not None:
            lexicon[term] += score
    out = {}
    for key, text in brute.text_records(tables_dir).items():
        toks = brute.java_split_space(text)
        hits = [t for t in toks if t in lexicon]
        out[key] = (sum(lexicon[t] for t in hits), len(hits))
    return out


def _eol(body: bytes) -> str:
    kinds = set()
    i = 0
    while i < len(body):
        if body[i : i + 2] == b"\r\n":
            kinds.add("crlf")
            i += 2
            continue
        if body[i : i + 1] == b"\r":
            kinds.add("cr")
        elif body[i : i + 1] == b"\n":
            kinds.add("lf")
        i += 1
    if not kinds:
        return "none"
    return kinds.pop() if len(kinds) == 1 else "mixed"


def test_upload_decode_validate(spark, tables_dir):
    want = {}
    for u in brute.table(tables_dir, "text_uploads"):
        body = bytes(u["body"])
        latin = u["charset"] == brute.LATIN1
        want[u["file_id"]] = (
            brute.LATIN1 if latin else "UTF-8",
            True if latin else brute.well_formed(body),
            body.startswith(b"\xef\xbb\xbf"),
            _eol(body),
            len(brute.lines(brute.upload_text(u))),
        )
    got = {
        r.file_id: (r.decoded_as, r.valid, r.has_bom, r.eol, r.n_lines)
        for r in q.upload_decode_validate(spark, tables_dir).collect()
    }
    assert got == want


def test_count_records(spark, tables_dir):
    from logtide.operators.records import count_records
    from logtide.sources.namespace import Namespace

    ns = Namespace.open(spark, tables_dir)
    keys = brute.distinct_records(tables_dir)
    assert count_records(ns).first().n == len(keys)
    assert count_records(ns, [q.HOT_STREAM]).first().n == sum(1 for s, _ in keys if s == q.HOT_STREAM)
