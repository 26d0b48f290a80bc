"""Sentiment scores for words that the word list lacks, learned from the words they appear with.

A record's mood is the mean score of its words, and a new word's score is half
the mean mood over its occurrences. These linear equations have one solution.
Their operator has eigenvalues from 1/2 to 1, so Chebyshev's iteration gains
about three digits in every four passes over the texts, whatever their number.

The texts are packed into blocks once, each word a small number within its
block. The blocks stay where they are: a pass only moves one score for each
word and block to them and one sum back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import space_tokens
from logtide.session import cut_lineage

PRECISION = 1e-13
CENTRE, REACH = 0.75, 0.25  # of the range of eigenvalues
BLOCK_BYTES = 2**25  # of words in a block, about three million

BLOCKS = "codes binary, lengths binary, copies binary, words array<string>"


def known_scores(lexicon: DataFrame) -> DataFrame:
    """``word, score``: each term with the mean of its distinct scores."""
    return lexicon.distinct().groupBy(F.col("term").alias("word")).agg(F.avg("score").alias("score"))


def _packed(words: list[pa.Array], lengths: list[np.ndarray], copies: list[np.ndarray]) -> pa.RecordBatch:
    coded = pa.concat_arrays(words).dictionary_encode()
    row = {
        "codes": coded.indices.to_numpy().astype("<i4").tobytes(),
        "lengths": np.concatenate(lengths).astype("<i4").tobytes(),
        "copies": np.concatenate(copies).astype("<i8").tobytes(),
    }
    columns = [pa.array([value], pa.binary()) for value in row.values()]
    each = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
    return pa.RecordBatch.from_arrays([*columns, each], [*row, "words"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts: the numbers of their words one after the other, and the words that the numbers stand for."""
    words, lengths, copies, size = [], [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("words")
        lengths.append(lists.value_lengths().to_numpy())
        copies.append(batch.column("copies").to_numpy())
        words.append(lists.flatten())
        size += words[-1].nbytes
        if size >= BLOCK_BYTES:
            yield _packed(words, lengths, copies)
            words, lengths, copies, size = [], [], [], 0
    if words:
        yield _packed(words, lengths, copies)


def _spread(block: pa.Table, scores: pa.Table) -> pa.Table:
    """For each word of a block with these ``scores``, the sum of the moods of its texts over its occurrences."""
    codes, lengths = (np.frombuffer(block.column(name)[0].as_py(), "<i4") for name in ("codes", "lengths"))
    copies = np.frombuffer(block.column("copies")[0].as_py(), "<i8")
    own = scores.column("code").to_numpy()
    by_code = np.zeros(len(own))
    by_code[own] = scores.column("value").to_numpy()
    moods = np.add.reduceat(by_code[codes], np.cumsum(lengths) - lengths) / lengths
    sums = np.bincount(codes, np.repeat(moods * copies, lengths), len(own))
    counts = np.bincount(codes, np.repeat(copies, lengths), len(own))
    return pa.table({"id": scores.column("id"), "n": counts[own].astype("int64"), "spread": sums[own]})


def learn_scores(records: DataFrame, known: DataFrame) -> DataFrame:
    """``word, n, score`` for every word of the records' ``text`` that isn't in ``known``; ``n`` counts its occurrences.

    Scores are exact to about ``PRECISION`` times the largest known score. Words without a link to a known word get 0."""
    texts = records.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    texts = texts.select("copies", F.array_remove(space_tokens("text"), "").alias("words")).where(F.size("words") > 0)
    blocks = cut_lineage(texts.mapInArrow(_pack, BLOCKS).withColumn("block", F.monotonically_increasing_id()))
    placed = blocks.select("block", F.posexplode("words").alias("code", "word"))
    words = placed.select("word").distinct().join(known, "word", "left").withColumn("id", F.monotonically_increasing_id())
    words = cut_lineage(words)
    placed = cut_lineage(placed.join(words.select("word", "id"), "word").select("id", "block", "code"))
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = blocks.drop("words").repartition(tasks, "block").persist()

    def spread(values: DataFrame) -> DataFrame:
        """``id, n, spread`` of every word, given the ``value`` of every ``id``."""
        asked = placed.join(values, "id").groupBy("block")
        sums = packed.groupBy("block").cogroup(asked).applyInArrow(_spread, "id bigint, n bigint, spread double")
        return sums.groupBy("id").agg(F.sum("n").alias("n"), F.sum("spread").alias("spread"))

    # The remaining error of the equations (rest) is worked off in steps. Known words take no steps.
    start = spread(words.select("id", F.coalesce("score", F.lit(0.0)).alias("value"))).withColumn("rest", F.col("spread") / (2 * F.col("n")))
    state = start.join(words.select("id", F.col("score").isNull().alias("new")), "id")
    state = state.select("id", "new", "n", F.lit(0.0).alias("score"), F.when(F.col("new"), F.col("rest")).otherwise(0.0).alias("rest"))
    state = cut_lineage(state.withColumn("step", F.col("rest") / CENTRE))
    enough = PRECISION * (known.agg(F.max(F.abs("score"))).first()[0] or 0.0)
    ratio = REACH / CENTRE
    while (state.agg(F.max(F.abs("rest"))).first()[0] or 0.0) > enough:
        following = 1 / (2 * CENTRE / REACH - ratio)
        moved = state.join(spread(state.select("id", F.col("step").alias("value"))).drop("n"), "id")
        rest = F.col("rest") - F.col("step") + F.col("spread") / (2 * F.col("n"))
        state = moved.select(
            "id", "new", "n", (F.col("score") + F.col("step")).alias("score"), F.when(F.col("new"), rest).otherwise(0.0).alias("rest"), "step"
        )
        step = following * ratio * F.col("step") + 2 * following / REACH * F.col("rest")
        state, ratio = cut_lineage(state.withColumn("step", step)), following
    packed.unpersist()
    return state.where("new").join(words.select("id", "word"), "id").select("word", "n", "score")
