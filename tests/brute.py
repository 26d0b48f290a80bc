"""Plain-Python versions of the text rules, computed from the Parquet tables
with pyarrow, for checking queries that plain SQL cannot state."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq

TEXT_PREFIXES = ("console-", "filecopy-")
LATIN1 = "ISO-8859-1"


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def distinct_records(tables_dir: str) -> dict[tuple[str, int], dict]:
    """One row per (stream, pos); copies in the export are identical."""
    return {(r["stream"], r["pos"]): r for r in table(tables_dir, "log_records")}


def decode(payload: bytes) -> str:
    # Python replaces each maximal ill-formed subsequence with one U+FFFD,
    # the same rule the library follows.
    return bytes(payload).decode("utf-8", "replace")


def well_formed(payload: bytes) -> bool:
    try:
        bytes(payload).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def java_split_space(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines(s: str) -> list[str]:
    if s == "":
        return []
    parts = re.split(r"\r\n|\r|\n", s)
    if parts[-1] == "":
        parts.pop()
    return parts


def upload_text(row: dict) -> str:
    body = bytes(row["body"])
    return body.decode("latin-1") if row["charset"] == LATIN1 else decode(body)


def text_records(tables_dir: str) -> dict[tuple[str, int], str]:
    return {
        k: decode(r["payload"]) for k, r in distinct_records(tables_dir).items() if k[0].startswith(TEXT_PREFIXES)
    }


def word_counts(tables_dir: str) -> collections.Counter:
    return collections.Counter(
        (stream, w) for (stream, _), text in text_records(tables_dir).items() for w in java_split_space(text)
    )


def top_k(counts: dict[str, int], k: int) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def epoch_ms(t: dt.datetime) -> int:
    """Epoch milliseconds of a UTC time, sub-millisecond digits truncated."""
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
