"""The corpus operators applied to whole tables.

Each function takes ``(spark, tables_dir)`` and returns one row for each row
of its table, with digests of the operator's results where those are large.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm import (
    centroids,
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    rules,
    secret_scan,
    sharding,
    tokens,
    top_k,
    url_filter,
)
from logtide.llm.common import key_fold
from logtide.session import cut_lineage


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the packed sequences, with its ids' crc32."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    encoded = cut_lineage(tokens.encode_texts(_table(spark, tables_dir, "documents"), tokenizer))
    return tokens.decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans as text, and a digest of the fixed patterns' spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda span: span["kind"] != "literal")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("literal").alias("n_literal"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = _table(spark, tables_dir, "documents")
    held_out = key_fold("doc_id", 4) == 2
    learned = language.learn_languages(docs, ~held_out)
    return language.identify_languages(docs, *learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure on every document, and whether it is kept."""
    return rules.judge_documents(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from labels of two of three folds."""
    docs, held_out = _table(spark, tables_dir, "documents"), key_fold("doc_id", 3) == 1
    learned = quality.learn_quality(docs, _table(spark, tables_dir, "labels"), ~held_out)
    return quality.score_documents(docs, *learned).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, in whole 256ths."""
    embeddings = _table(spark, tables_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return top_k.exact_top_k(
        embeddings.filter(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, k=5
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its characters."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document by the similarity of its five-word shingles."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components in whole 1024ths, with the inertia and a digest of the centroid."""
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, tables_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    assigned, moved = centroids.cluster_vectors(vectors, dimensions=64, clusters=8, rounds=10, seed=3)
    assigned = cut_lineage(assigned)
    digests = [(k, hashlib.sha256(",".join(map(str, one)).encode()).hexdigest()) for k, one in enumerate(moved.tolist())]
    # At most one row for each of the eight clusters.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    inertia = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and a digest of the items they come from."""
    documents, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = decontamination.find_test_passages(documents, benchmark)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
