"""The whole pipeline over a table of documents with rows made up for the test: copies, a credential and rubbish."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

FOLDER = os.environ.get("TOKENIZER_DIR", "")
MADE_UP_KEY = "AKIA" + "Q7" * 8


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
def test_pipeline_keeps_one_clean_copy(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    docs, labels = (pq.read_table(os.path.join(source, f"{name}.parquet")) for name in ("documents", "labels"))
    good = {row["doc_id"] for row in labels.to_pylist() if row["quality"] == 1}
    texts = {row["doc_id"]: row["text"] for row in docs.to_pylist()}
    chosen = max((key for key in good if texts[key] and len(texts[key]) < 4000), key=lambda key: len(texts[key]))
    spoilt = texts[chosen] + f"\nThe old key {MADE_UP_KEY} no longer works."
    first = max(texts) + 1
    planted = [(first + k, spoilt) for k in range(40)] + [(first + 50, None), (first + 51, ""), (first + 52, "buy now " * 90)]
    rows = [dict.fromkeys(docs.column_names) | {"doc_id": key, "text": text} for key, text in planted]
    without = docs.filter(pc.not_equal(docs["doc_id"], chosen))
    pq.write_table(pa.concat_tables([without, pa.Table.from_pylist(rows, docs.schema)]), tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    kept = {row["doc_id"] for row in pieces}
    assert len(kept & set(range(first, first + 40))) == 1
    assert not kept & {first + 50, first + 51, first + 52}
    assert len(kept) > docs.num_rows / 2

    filled = {}
    for row in pieces:  # no gaps, no overlaps
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 2048

    own = sorted((row["start"], bytes(row["ids"])) for row in pieces if first <= row["doc_id"] < first + 40)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
    text = "".join(map(tokenizer.id_to_token, ids[:-1])).replace("</w>", " ")
    assert "the old key [ redacted ] no longer works" in text and MADE_UP_KEY.lower() not in text
