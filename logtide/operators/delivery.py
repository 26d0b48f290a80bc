"""How far uploaded files got into the log: the longest start of a file that stands in a stream, record by record.

Runs of 2, 4, 8, ... lines or records in a row get a digest, made of those of
their halves. A file's match then grows by the largest run that still fits,
next by half of that, down to a single line. So a run of 8 only ever begins at
a file's line 0, 8, 16, ..., and of the log only the runs that equal one of
those are kept. Files that begin alike share one search, so neither a common
first line nor many copies of a file lead to more pairs. The log is numbered
once; after that the work grows with what it has in common with the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.ordered import number_rows
from logtide.session import cut_lineage
from logtide.sources.namespace import Namespace


def _digest(*parts: str):
    return F.unhex(F.md5(F.concat(*parts)))


def _doubled(runs: DataFrame, length: int) -> DataFrame:
    """``owner, at, run`` for runs of twice the ``length`` of those given, where both halves are there."""
    second = runs.select("owner", (F.col("at") - length).alias("at"), F.col("run").alias("_second"))
    return runs.join(second, ["owner", "at"]).select("owner", "at", _digest("run", "_second").alias("run"))


def _shared(runs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``runs`` that equal one of the ``wanted``."""
    return runs.join(wanted.select("run").distinct(), "run", "left_semi")


def _grown(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``run`` that follows each match of ``done`` lines, and the digest ``longer`` of both."""
    following = runs.withColumnRenamed("at", "_next")
    grown = matches.withColumn("_next", F.col("start") + F.col("done")).join(following, ["owner", "_next"])
    return grown.withColumn("longer", _digest("match", "run")).drop("_next")


def delivered_lines(ns: Namespace, lines: DataFrame) -> DataFrame:
    """``file_id, delivered, stream, first_pos`` for each file with lines in the log.

    ``lines`` has ``file_id``, ``line_no`` from 0 and ``line``. ``delivered`` is the largest number of first lines that
    equal, byte for byte, that many records in a row of one stream, and ``first_pos`` the first such place: by stream, then
    by position. Places are compared by 128-bit digests."""
    records = ns.distinct_records(columns=["stream", "pos", F.unhex(F.md5("payload")).alias("run")])
    records = number_rows(records, ["stream"], ["pos"], out="at")
    owner = F.col("file_id").cast("string").alias("owner")
    own = lines.select(owner, F.col("line_no").alias("at"), F.unhex(F.md5(F.col("line").cast("binary"))).alias("run"))
    filed = [cut_lineage(own)]
    logged = [cut_lineage(_shared(records.select(F.col("stream").alias("owner"), "at", "run"), filed[0]))]
    longest = (lines.agg(F.max("line_no")).first()[0] or 0) + 1
    while 2 ** len(filed) <= longest:
        length = 2 ** (len(filed) - 1)
        filed.append(cut_lineage(_doubled(filed[-1], length).where(F.col("at") % (2 * length) == 0)))
        logged.append(cut_lineage(_shared(_doubled(logged[-1], length), filed[-1])))

    none = [F.lit(0).cast("bigint").alias("done"), F.lit(b"").alias("match")]
    begins = filed[0].where("at = 0")
    files = begins.select("owner", F.col("owner").cast("bigint").alias("file_id"), F.col("at").alias("start"), *none)
    places = _shared(logged[0], begins).select("owner", F.col("at").alias("start"), *none)
    files, places = cut_lineage(files), cut_lineage(places)
    for level in reversed(range(len(filed))):
        length = 2**level
        asked = cut_lineage(_grown(files, filed[level]).select("file_id", "match", "run", "longer"))
        wanted = asked.select("match", "run").distinct()
        found = cut_lineage(_grown(places, logged[level]).join(wanted, ["match", "run"], "left_semi"))
        reached = asked.join(found.select("longer").distinct(), "longer", "left_semi").select("file_id", "longer")
        files = files.join(reached, "file_id", "left").select(
            "owner", "file_id", "start",
            F.when(F.col("longer").isNull(), F.col("done")).otherwise(F.col("done") + length).alias("done"),
            F.coalesce("longer", "match").alias("match"),
        )
        files = cut_lineage(files)
        longer = found.select("owner", "start", (F.col("done") + length).alias("done"), F.col("longer").alias("match"))
        places = cut_lineage(places.unionByName(longer).join(files.select("match").distinct(), "match", "left_semi"))

    places = places.where("done > 0").select("match", F.col("owner").alias("stream"), F.col("start").alias("at"))
    first = places.join(records.select("stream", "at", "pos"), ["stream", "at"]).groupBy("match")
    first = first.agg(F.min(F.struct("stream", "pos")).alias("first"))
    return files.where("done > 0").join(first, "match").select(
        "file_id", F.col("done").alias("delivered"), "first.stream", F.col("first.pos").alias("first_pos")
    )
