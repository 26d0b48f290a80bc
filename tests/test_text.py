"""Text functions and word counts against plain-Python versions on small
tables built here, including odd rows (empty text, only spaces, tabs,
malformed UTF-8, CR/LF mixes)."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8, is_well_formed_utf8, space_tokens, split_lines

TEXTS = ["a b c", "", "   ", " a  b ", "tab\tinside  word", "x", "a a a b", "ünï cödé ü", "end  ", "  lead"]


def java_split_space(s: str) -> list[str]:
    """``String.split(" ")``: trailing empty strings removed, and a text of
    only separators gives no tokens; the empty text gives one empty token."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_lines(s: str) -> list[str]:
    if s == "":
        return []
    parts = re.split(r"\r\n|\r|\n", s)
    if parts[-1] == "":
        parts.pop()
    return parts


def test_space_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    got = {r.id: list(r.toks) for r in df.select("id", space_tokens("text").alias("toks")).collect()}
    assert got == {i: java_split_space(t) for i, t in enumerate(TEXTS)}


def test_split_lines(spark):
    texts = ["one\ntwo", "a\r\nb\rc\n", "", "\n", "\n\nx", "no break", "trail\r\n\r\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: list(r.lines) for r in df.select("id", split_lines("text").alias("lines")).collect()}
    assert got == {i: python_lines(t) for i, t in enumerate(texts)}


def test_decode_replaces_malformed_utf8(spark):
    # Made-up byte strings: well-formed, a lone continuation byte, a truncated sequence.
    payloads = [b"plain", b"bad \x80 byte", "café".encode(), b"cut \xe2\x82"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload binary")
    rows = {r.id: (r.text, r.ok) for r in df.select("id", decode_utf8("payload").alias("text"),
                                                     is_well_formed_utf8("payload").alias("ok")).collect()}
    for i, p in enumerate(payloads):
        assert rows[i][0] == p.decode("utf-8", errors="replace")
        assert rows[i][1] == (p.decode("utf-8", errors="replace").encode() == p)


def test_decoded_counts_are_whole_text(spark):
    df = spark.createDataFrame([(b"x y",), (b"x y",), (b"z",)], "payload binary")
    got = {r.text: r.n for r in df.select(decode_utf8("payload").alias("text")).groupBy("text").agg(F.count("*").alias("n")).collect()}
    assert got == {"x y": 2, "z": 1}
