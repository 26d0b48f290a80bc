"""Encode texts into token ids and decode them again."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.bpe import Encoder, byte_characters
from logtide.llm.common import hash_words, slices
from logtide.llm.transducer import Lexicon, compile_lexicon

LEXICON_WORDS = 32_768
LONGEST_WORD = 64


def frequent_words(docs: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``words`` of up to 64 bytes.

    Each task counts its texts about 2 MB at a time and passes on what occurs
    there at least twice. Its table holds ``8 * words`` entries after each
    such run; the rarest go first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            text = b"\n".join([b"", *(text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()), b""])
            starts, ends, hashes = hash_words(np.frombuffer(text, np.uint8))
            _, first, times = np.unique(hashes, return_index=True, return_counts=True)
            often = (times > 1) & (ends[first] - starts[first] <= LONGEST_WORD)
            at = zip(starts[first[often]].tolist(), ends[first[often]].tolist())
            counts.update(dict(zip((text[start:end] for start, end in at), times[often].tolist())))
            if len(counts) > 8 * words:
                counts = Counter(dict(counts.most_common(8 * words)))
        kept = counts.most_common(2 * words)
        yield pa.RecordBatch.from_arrays(
            [pa.array([word for word, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row["word"]).decode() for row in counted.orderBy(F.desc("n"), "word").limit(words).collect()]


@lru_cache(maxsize=2)
def lexicon_encoder(spec: bytes, file: str) -> Encoder:
    return Encoder(spec, Lexicon(np.load(SparkFiles.get(file), mmap_mode="r")))


def encode_texts(docs: DataFrame, tokenizer: str, words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every whole ``text`` with a byte-level BPE tokenizer file.

    The frequent words of the corpus are compiled with their ids into an
    automaton, which Spark hands to every executor as a file and workers map
    into memory. All other words are merged from their bytes. Returns
    ``doc_id, ids`` with little-endian unsigned 32-bit ids; a null text counts
    as empty. The result equals the ``tokenizers`` library's for any ``words``.
    """
    spec = Path(tokenizer).read_bytes()
    own = Encoder(spec)
    # Within a line, the space before a word belongs to it.
    frequent = [f" {word}" for word in frequent_words(docs, words)]
    plain = [word for word in frequent if own.split(word) == [word] and not any(mark in word for mark in own.special)]
    entries = dict(zip((word.encode() for word in plain), own.merge_words(plain)))
    file = f"lexicon-{uuid.uuid4().hex}.npy"
    path = Path(tempfile.mkdtemp(prefix="lexicon-"), file)
    np.save(path, compile_lexicon(entries))
    context = docs.sparkSession.sparkContext
    context.addFile(str(path))
    shared = context.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon_encoder(shared.value, file)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids = known.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


@lru_cache(maxsize=2)
def token_bytes(spec: bytes) -> list[bytes]:
    """The bytes that each token id stands for; ids without a token stand for none."""
    parsed = json.loads(spec)
    byte_of = {character: bytes([byte]) for byte, character in enumerate(byte_characters())}
    vocab = parsed["model"]["vocab"] | {token["content"]: token["id"] for token in parsed["added_tokens"]}
    table = [b""] * (max(vocab.values()) + 1)
    for token, number in vocab.items():
        table[number] = b"".join([byte_of.get(character, character.encode()) for character in token])
    return table


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text`` to ``doc_id, ids``: the ids' bytes read as UTF-8, malformed ones as U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = token_bytes(shared.value).__getitem__
        for batch in (part for whole in batches for part in slices(whole, "ids")):
            texts = [
                b"".join(map(find, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
                for ids in batch.column("ids").to_pylist()
            ]
            columns = [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
