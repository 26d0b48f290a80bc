"""Find secrets in text by reading its assignments.

Three fixed patterns give the base findings. A lexer then reads names with
their literals from source code and configuration (``name = "..."``,
``name: value``, ``"name": "..."``), follows names that stand for a constant
set elsewhere in the text, and scores each literal by the names that it
reaches. Literals that score high enough and that no base finding covers are
added.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import slices

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: In the order in which findings with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

#: A type between a name and "=": a common type of text, or one with brackets or alternatives. Any other lone word there
#: can also be the name that is set, as in a log line, and is read as a pair of its own.
TYPE = (
    r"(?:&(?:'\w+[ \t]+)?)?"
    r"(?:(?:str|bytes|[Ss]tring|Text|SecretStr|Final|Any|any|object)(?![\w.-])|[A-Za-z_][\w.]*(?=[\[<?]|[ \t]*\|))"
    r"(?:\[[^\]\n=:]*\]+|<[^>\n=:]*>+|[ \t]*\|[ \t]*[\w.]+|\?)*"
)
#: Ends before an unquoted value, so that the value can start the next pair.
PAIR = re.compile(
    rf"(?<![\w.-])([A-Za-z_][\w.-]*)[\"']?[ \t]*(?:(?::[ \t]*{TYPE}|(?<=[ \t])string)[ \t]*(?==))?(?::=|=>|[:=])[ \t]*"
    r"(?:\"([^\"\n]*)\"|'([^'\n]*)'|(?=[^\s\"'#;,(){}\[\]])(?=([A-Za-z_][\w.-]*)?))"
)
UNQUOTED = re.compile(r"[^\s\"'#;,(){}\[\]]+")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "bearer": 0.8, "auth": 0.5, "private": 0.5, "access": 0.4,
    "api": 0.4, "signing": 0.5, "encryption": 0.5, "key": 0.5,
}
ORDINARY = re.compile(r"[$<{%].*|.*(?:example|changeme|placeholder|your[_-]).*|[*x.]+|https?://.*", re.IGNORECASE)
LEAST_SCORE = 1.0
#: Behind a name, these call or index it.
OPENS = ("(", "[")


def name_score(name: str) -> float:
    """Sum over the parts of a name, so that ``api_key`` counts for more than ``key``."""
    return sum(SENSITIVE.get(part.lower(), 0.0) for part in set(NAME_PART.findall(name)))


def literal_score(literal: str) -> float:
    """0 for what can't be a secret, up to 1 for long text of many different characters."""
    if len(literal) < 8 or " " in literal or ORDINARY.fullmatch(literal) or literal.isalpha():
        return 0.0
    share = [n / len(literal) for n in Counter(literal).values()]
    return min(1.0, -len(literal) * sum(p * math.log2(p) for p in share) / 48)


def assignments(text: str) -> Iterator[tuple[int, str, int, int, str | None]]:
    """Start of the name, name, span of the value, and the value if it is an unquoted word."""
    stop = 0
    for match in PAIR.finditer(text):
        if match.lastindex in (2, 3):
            yield match.start(), match[1], *match.span(match.lastindex), None
            continue
        start = match.end()
        if start >= stop:  # else the value is the rest of the one before
            stop = UNQUOTED.match(text, start).end()
        yield match.start(), match[1], start, stop, match[4] if match.end(4) == stop else None


def sensitivity(names: set[str], uses: dict[str, set[str]]) -> dict[str, float]:
    """For each name the highest score among itself and the names set to it, directly or through others.

    ``uses`` gives the names that a name is set to. The highest scores are passed on first, so each name is visited once.
    """
    scores: dict[str, float] = {}
    own = {name: name_score(name) for name in names.union(uses)}
    for name in sorted(own, key=own.__getitem__, reverse=True):
        left = [name]
        while left:
            if (one := left.pop()) not in scores:
                scores[one] = own[name]
                left.extend(uses.get(one, ()))
    return scores


def overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of ``spans``, which are in order and apart from each other, shares a character with the given one."""
    before = bisect_left(spans, (end,))
    return before > 0 and start < spans[before - 1][1]


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals whose own name, or a name set to that one, is sensitive.

    An unquoted value refers to another name only if the text sets that name. A lone word behind a name, as in prose,
    doesn't set it. Any other unquoted value is a literal, unless it is called or indexed.
    """
    pairs = list(assignments(text))
    names = {name for _, name, start, *_ in pairs if text[start - 1 : start + 1] != "=="}  # a comparison sets nothing
    known = {
        name
        for _, name, _, end, word in pairs
        if name in names and (not (word and word.isalpha()) or word in names or text[end : end + 1] in OPENS)
    }
    literals: list[tuple[int, str, int, int]] = []
    uses: dict[str, set[str]] = {}
    for at, name, start, end, word in pairs:
        if word and word in names:
            uses.setdefault(name, set()).add(word)
        if not word or word not in known and not (word.isidentifier() and text[end : end + 1] in OPENS):
            literals.append((at, name, start, end))
    scores = sensitivity({name for _, name, _, _ in literals}, uses)
    found: list[tuple[int, int]] = []
    for at, name, start, end in literals:
        inside = bool(found) and start < found[-1][1]
        if inside and at != found[-1][0] or scores[name] * 2 < LEAST_SCORE:
            continue
        if literal_score(text[start:end]) * scores[name] * 2 >= LEAST_SCORE:
            if inside:  # what was found is this name with its value
                found.pop()
            found.append((start, end))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All findings ``(kind, start, end)`` in code points, by start and then kind."""
    spans = [("hex", *match.span()) for match in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *match.span()) for match in ACCESS.finditer(text) if len(match[0]) >= 16]
    if "=" in text or ":" in text:
        spans += [("assign", *match.span()) for match in ASSIGN.finditer(text) if len(match[2]) >= 8]
        base: list[tuple[int, int]] = []
        for start, end in sorted(span[1:] for span in spans):
            if base and start < base[-1][1]:
                base[-1] = base[-1][0], max(end, base[-1][1])
            else:
                base.append((start, end))
        spans += [("literal", *span) for span in assigned_secrets(text) if not overlaps(base, *span)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str, mark: str = "[redacted]") -> str:
    """``text`` with every finding replaced by ``mark``. Findings that overlap are replaced together."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every document, by whole text. A null text has no findings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            spans = [
                [dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, spans {SPANS}")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents and columns, with the secrets in ``text`` replaced. Where there is a column ``n_chars``, it follows."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            at = batch.schema.get_field_index("text")
            texts = [text and redact(text) for text in batch.column("text").to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
