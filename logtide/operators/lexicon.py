"""Sentiment word list checks and token scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.text import space_tokens
from logtide.operators.joins import checked_broadcast

_EDGE_SPACE = r"^\s|\s$"
_STRIP = r"^\s+|\s+$"


def lexicon_validate(lexicon: DataFrame) -> DataFrame:
    """One row per distinct (term, score) with flags: padded, conflicting
    scores for the same term, case variants, multi-word terms."""
    rows = lexicon.select("term", "score").distinct()
    by_term = Window.partitionBy("term")
    by_lower = Window.partitionBy(F.lower("term"))
    return rows.select(
        "term",
        "score",
        F.col("term").rlike(_EDGE_SPACE).alias("padded"),
        (F.size(F.collect_set("score").over(by_term)) > 1).alias("conflict"),
        (F.size(F.collect_set("term").over(by_lower)) > 1).alias("case_variant"),
        F.regexp_replace("term", _STRIP, "").contains(" ").alias("multiword"),
    )


def term_scores(lexicon: DataFrame) -> DataFrame:
    """Score a token gets for each exact term: identical rows count once and
    a term listed with several scores adds them all."""
    return lexicon.select("term", "score").distinct().groupBy("term").agg(F.sum("score").cast("bigint").alias("_score"))


def score_records(records: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Per record: sum of the scores of its tokens that equal a term exactly,
    and the number of tokens with a match; records without matches score 0.

    Tokens are matched by a broadcast hash join to the (checked-size) term
    table; tokens of one record stay in one task, so the regrouping by
    record is combined map-side."""
    lex = checked_broadcast(term_scores(lexicon))
    toks = records.select("stream", "pos", F.explode_outer(space_tokens(text)).alias("word"))
    joined = toks.join(lex, toks["word"] == lex["term"], "left")
    return joined.groupBy("stream", "pos").agg(
        F.coalesce(F.sum("_score"), F.lit(0)).cast("bigint").alias("score"),
        F.count("_score").alias("matched"),
    )


def sentiment_by_stream(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy("stream")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("matched") >= 1, 1)).alias("scored"),
            F.sum("score").cast("bigint").alias("total_score"),
        )
        .withColumn("mean_score", F.col("total_score").cast("double") / F.col("records"))
    )
