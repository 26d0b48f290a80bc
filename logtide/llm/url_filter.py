"""Judge URLs by rules, and by character models where no rule fits.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give each character a probability after the three before it, smoothed with
the shorter contexts. A URL's score is the mean over its characters of the
difference of the two log-probabilities, so long URLs are not favoured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import PART, ROW, stage_for_numbering
from logtide.operators.joins import checked_broadcast
from logtide.session import cut_lineage

ORDER = 3
SMOOTHING = 4.0
ALPHABET = 256
#: ``(rule, verdict)``: a host with all its subdomains, then the start of the path.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path. Both are empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda pair: len(pair[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _characters(urls: DataFrame, keep: list[str]) -> DataFrame:
    """One row for each character of ``url``: the character behind the three before it, as ``gram``.

    Three marks stand before a URL and one after it.
    """
    marked = F.concat(F.lit("\u0002" * ORDER), F.coalesce("url", F.lit("")), F.lit("\u0003"))
    at = urls.select(*keep, marked.alias("_text")).withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("_text") - ORDER)))
    return at.select(*keep, F.substring("_text", F.col("_at"), F.lit(ORDER + 1)).alias("gram"))


def learn_characters(urls: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Two tables for each context length ``k``.

    ``g<k>, r<k>`` is the log-ratio, accepted to rejected, of a character (the last of ``g<k>``) after its context. For
    characters that neither model saw there, ``c<k>, b<k>`` is the log-ratio of the weights with which the models fall
    back to the shorter context. ``urls`` has ``url`` and a boolean ``accepted``.
    """
    characters = _characters(urls.filter(F.col("accepted").isNotNull()), ["accepted"])
    counts = characters.groupBy("accepted", "gram").count()  # the shorter ones are sums of these
    models: list[tuple[DataFrame, DataFrame]] = []
    for k in range(ORDER + 1):
        seen = [F.sum(F.when(F.col("accepted") == side, F.col("count")).otherwise(0)) for side in (True, False)]
        own = counts.groupBy(F.expr(f"right(gram, {k + 1})").alias(f"g{k}")).agg(seen[0].alias("_yes"), seen[1].alias("_no"))
        own = own.withColumn(f"c{k}", F.substring(f"g{k}", 1, k))
        sums = own.groupBy(f"c{k}").agg(F.sum("_yes").alias("_all_yes"), F.sum("_no").alias("_all_no"))
        own = own.join(checked_broadcast(sums), f"c{k}")
        if k:
            shorter = models[-1][0].select(f"g{k - 1}", F.col("_p_yes").alias("_q_yes"), F.col("_p_no").alias("_q_no"))
            own = own.withColumn(f"g{k - 1}", F.substring(f"g{k}", 2, k)).join(checked_broadcast(shorter), f"g{k - 1}")
        else:
            own = own.withColumns({"_q_yes": F.lit(1 / ALPHABET), "_q_no": F.lit(1 / ALPHABET)})
        chance = {
            f"_p_{side}": (F.col(f"_{side}") + SMOOTHING * F.col(f"_q_{side}")) / (F.col(f"_all_{side}") + SMOOTHING)
            for side in ("yes", "no")
        }
        own = own.withColumns(chance).withColumn(f"r{k}", F.log("_p_yes") - F.log("_p_no"))
        fall_back = F.log(F.col("_all_no") + SMOOTHING) - F.log(F.col("_all_yes") + SMOOTHING)
        models.append((own.select(f"g{k}", f"r{k}", "_p_yes", "_p_no"), sums.select(f"c{k}", fall_back.alias(f"b{k}"))))
    return [(model.drop("_p_yes", "_p_no"), contexts) for model, contexts in models]


def character_ratios(characters: DataFrame, models: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``gram, ratio`` for each different ``gram``: the difference of the two models' log-probabilities of its last character."""
    grams = characters.select("gram").distinct()
    ratio = F.lit(0.0)
    for k, (model, contexts) in enumerate(models):
        grams = grams.withColumn(f"g{k}", F.expr(f"right(gram, {k + 1})")).withColumn(f"c{k}", F.substring(f"g{k}", 1, k))
        grams = grams.join(checked_broadcast(model), f"g{k}", "left").join(checked_broadcast(contexts), f"c{k}", "left")
        ratio = F.coalesce(F.col(f"r{k}"), F.coalesce(f"b{k}", F.lit(0.0)) + ratio)
    return grams.select("gram", ratio.alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    URLs that a rule allows or blocks are what the models learn from. The
    others are allowed if their score reaches the threshold, which lies
    between the two groups' mean scores, each as many of its standard
    deviations away. Where a group has no URL, all others are allowed.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, ruled = longest_rule(F.col("host"), F.col("path"), rules)
    urls = stage_for_numbering(
        parts.select("*", rule.alias("rule"), ruled.alias("ruled")).withColumn("accepted", F.col("ruled") == "allow")
    ).drop(PART)
    rows = _characters(urls, [ROW])
    ratios = cut_lineage(character_ratios(rows, learn_characters(urls)))
    scores = rows.join(checked_broadcast(ratios), "gram").groupBy(ROW).agg(F.avg("ratio").alias("score"))
    scored = stage_for_numbering(urls.join(scores, ROW).drop(ROW, "url"))
    means = {row[0]: row[1:] for row in scored.groupBy("accepted").agg(F.avg("score"), F.stddev_pop("score")).collect()}
    threshold = float("-inf")
    if True in means and False in means:
        (high, wide), (low, narrow) = means[True], means[False]
        threshold = (high * narrow + low * wide) / (wide + narrow) if wide + narrow else (high + low) / 2
    method = F.when(F.col("score") >= F.lit(threshold), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "score")
