"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept. ``run`` writes
its result as Parquet in the shared work folder and reads it again, so a lost
executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.llm import near_duplicates, packing, quality, rules, secret_scan
from logtide.llm.common import key_fold
from logtide.llm.queries import tokenizer_path
from logtide.session import cut_lineage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return rules.keep_good(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, as learned from the labelled ones among them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    learned = quality.learn_quality(docs, labels, key_fold("doc_id", 3) != 1)
    return quality.keep_likely(docs, *learned)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their places in sequences of a fixed length."""
    return packing.place_pieces(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
