"""Text column functions: payload decoding, tokens and line splitting.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN1 = "ISO-8859-1"

# Line terminators: CRLF first so that it counts as one terminator.
LINE_BREAK_PATTERN = "\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(payload) -> Column:
    """Bytes to text. Each maximal ill-formed UTF-8 subsequence becomes one
    U+FFFD; nothing else changes (a byte-order mark stays)."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_well_formed_utf8(payload) -> Column:
    """True when the bytes are well-formed UTF-8 (no replacement needed)."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def decode_charset(body, charset) -> Column:
    """Decode as ISO-8859-1 when the declared charset is exactly that name,
    otherwise as UTF-8 with U+FFFD replacement."""
    return F.when(_col(charset) == F.lit(LATIN1), F.decode(_col(body), LATIN1)).otherwise(decode_utf8(body))


def encode_utf8(text) -> Column:
    return F.encode(_col(text), "UTF-8")


def space_tokens(text) -> Column:
    """Split on the space character with the rules of Java's ``split(" ")``.

    Leading and inner empty tokens are kept, trailing ones dropped; the empty
    text gives one empty token and a text of only spaces gives none. Tabs,
    newlines, punctuation and case stay inside tokens. ``rtrim`` removes only
    U+0020, which is what makes the trailing rule exact.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return F.when((trimmed == F.lit("")) & (t != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def split_lines(text) -> Column:
    """Split text at LF, CRLF or a lone CR. Terminators are dropped, blank
    lines kept, a final terminator adds no empty line, and the empty text
    gives no lines."""
    parts = F.split(_col(text), LINE_BREAK_PATTERN, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
