"""Uploaded text files: lines, encodings, line endings and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import LATIN1, decode_charset, decode_utf8, encode_utf8, is_well_formed_utf8, split_lines


def upload_lines(uploads: DataFrame, charset_aware: bool = True) -> DataFrame:
    """One row per line of every upload: ``file_id``, ``line_no`` from 0,
    ``line``. With ``charset_aware`` a body declared ISO-8859-1 is decoded
    as such, any other as UTF-8 with U+FFFD; otherwise always UTF-8."""
    text = decode_charset("body", "charset") if charset_aware else decode_utf8("body")
    keep = [c for c in uploads.columns if c not in ("body",)]
    return uploads.select(*keep, F.posexplode(split_lines(text)).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("bigint")
    )


def encode_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_id", "line_no", encode_utf8("line").alias("payload"))


def _count(text, pattern: str, width: int):
    return ((F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / width).cast("bigint")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Per upload: the charset used, whether the body decodes in it, a
    byte-order mark, the kind of line ends and the line count."""
    raw = F.decode("body", LATIN1)  # one character per byte
    crlf = _count(raw, "\r\n", 2)
    cr = _count(raw, "\r", 1) - crlf
    lf = _count(raw, "\n", 1) - crlf
    eol = (
        F.when((cr + lf + crlf) == 0, "none")
        .when((cr == 0) & (crlf == 0), "lf")
        .when((cr == 0) & (lf == 0), "crlf")
        .when((lf == 0) & (crlf == 0), "cr")
        .otherwise("mixed")
    )
    latin = F.col("charset") == F.lit(LATIN1)
    decoded_as = F.when(latin, F.lit(LATIN1)).otherwise(F.lit("UTF-8"))
    valid = F.when(latin, F.lit(True)).otherwise(is_well_formed_utf8("body"))
    has_bom = F.hex(F.substring("body", 1, 3)) == F.lit("EFBBBF")
    n_lines = F.size(split_lines(decode_charset("body", "charset"))).cast("bigint")
    return uploads.select(
        "file_id",
        decoded_as.alias("decoded_as"),
        valid.alias("valid"),
        has_bom.alias("has_bom"),
        eol.alias("eol"),
        n_lines.alias("n_lines"),
    )


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Groups of two or more uploads with byte-identical bodies.

    Bodies are first grouped by (SHA-256, length), which moves only 40 bytes
    per file; only files in a group of two or more are then grouped by the
    body itself, so the result is exact without shuffling every body."""
    keyed = uploads.withColumn("_h", F.sha2("body", 256)).withColumn("bytes", F.octet_length("body").cast("bigint"))
    candidates = keyed.groupBy("_h", "bytes").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).drop("_c")
    dup = keyed.join(candidates, ["_h", "bytes"], "left_semi")
    first = F.min(F.struct("uploaded_at", "file_id"))
    return dup.groupBy("body").agg(
        first["file_id"].alias("first_file_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("path").alias("paths"),
        F.first("bytes").alias("bytes"),
    ).where(F.col("copies") > 1).drop("body")
