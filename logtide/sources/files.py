"""Plain text files as lines, for appending them to streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.ordered import number_rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of the files at ``path`` (a file, folder or
    glob): ``file``, ``line_no`` from 0 in file order, ``line``.

    Lines end at LF, CRLF or a lone CR; terminators are dropped, blank lines
    kept, and a final terminator adds no empty line. Ill-formed UTF-8 becomes
    U+FFFD. A large file is read in parallel splits; a line's place in its
    file comes from its split's byte offset and its order within the split,
    and the numbering is distributed, so no file is gathered into one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        F.make_valid_utf8("value").alias("line"),
    )
    numbered = number_rows(raw, ["file"], ["_split", "_at"], out="line_no")
    return numbered.select("file", "line_no", "line")
