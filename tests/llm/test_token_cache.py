"""Pieces that are forgotten and learned again encode the same."""

import os
from pathlib import Path

import pyarrow as pa

from showpulse.llm import token_codec


def test_a_full_cache_changes_nothing(monkeypatch):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    texts = [" ".join(f"Item{(i * j) % 97}, the same words; row {j}." for j in range(20)) for i in range(60)] + [None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])

    def encoded():
        token_codec._codec.cache_clear()
        return pa.Table.from_batches(token_codec._encode_texts(definition)(iter([batch]))).to_pylist()

    at_once = encoded()
    monkeypatch.setattr(token_codec, "CACHED_PIECES", 150)
    monkeypatch.setattr(token_codec, "OUTPUT_BYTES", 4 * 2000)
    assert encoded() == at_once
    codec = token_codec._codec(definition)[0]
    for row, text in zip(at_once, texts):
        ids = codec.whole.encode(text or "", add_special_tokens=False).ids
        assert row["ids"] == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row["decoded"] == codec.whole.decode(ids, skip_special_tokens=False)
