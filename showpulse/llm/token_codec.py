"""Encode whole texts into the token ids of a byte-pair vocabulary, and decode them again.

The vocabulary splits text at white space and drops it, so the pieces between
white space are encoded on their own, each distinct piece of a batch once.
What stays unsplit and long (a key, a table without spaces, text in a script
that has none) is encoded as a tree: halves of halves are encoded in parallel
and joined upwards.  At each join a window around the cut is encoded again and
grows until its first token is one that the left half had there, and its last
one that the right half had.

That is exact.  Byte-pair merges run in a fixed order, so a row of tokens is the
encoding of its text if each two neighbours are the encoding of theirs, and
every two neighbours of the joined row come from a finished encoding.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Characters that a leaf of the tree has at most, and pieces and bytes of output that are kept at a time.
LEAF = 2048
CACHED_PIECES = 250_000
OUTPUT_BYTES = 8 << 20

Token = tuple[int, int, int]  # id, start, end


class PieceCodec:
    """Encodes and decodes pieces of text that hold no ASCII white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        if parts["decoder"] or '"Removed"' not in json.dumps(parts["pre_tokenizer"]):
            raise ValueError("the vocabulary must drop white space and have no decoder of its own")
        if '"Lowercase"' not in json.dumps(parts["normalizer"]):
            raise ValueError("the vocabulary must be one of lower-cased text")
        parts |= {"truncation": None, "padding": None}
        self.whole = Tokenizer.from_str(json.dumps(parts))
        self.special = [t["content"] for t in parts["added_tokens"]]
        bare = parts | {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": []}
        self.ending = Tokenizer.from_str(json.dumps(bare))
        self.inner = Tokenizer.from_str(json.dumps(bare | {"model": parts["model"] | {"end_of_word_suffix": None}}))

    def encode(self, pieces: list[str]) -> list[list[int]]:
        short = [p for p in pieces if len(p) <= LEAF]
        found = iter(self.whole.encode_batch_fast(short, add_special_tokens=False))
        return [next(found).ids if len(p) <= LEAF else self.encode_long(p) for p in pieces]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.whole.decode_batch(ids, skip_special_tokens=False)

    def encode_long(self, piece: str) -> list[int]:
        ids: list[int] = []
        for part in re.split(f"({'|'.join(map(re.escape, self.special))})" if self.special else "$^", piece):
            if part in self.special:
                ids.append(self.whole.token_to_id(part))
            elif part:
                words = self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(part))
                for word, _ in words:
                    ids += [t[0] for t in self.tree(word)]
        return ids

    def tree(self, word: str) -> list[Token]:
        """Encode one unsplit word from leaves of at most LEAF characters."""
        leaves = max(1, 1 << (max(0, len(word) - 1) // LEAF).bit_length())
        cuts = [len(word) * k // leaves for k in range(leaves + 1)]
        parts = [word[a:b] for a, b in zip(cuts, cuts[1:])]
        encoded = [*self.inner.encode_batch(parts[:-1]), self.ending.encode(parts[-1])]
        rows = [[(i, at + a, at + b) for i, (a, b) in zip(e.ids, e.offsets)] for e, at in zip(encoded, cuts)]
        while len(rows) > 1:
            rows = [self.join(word, left, right) for left, right in zip(rows[::2], rows[1::2])]
        return rows[0]

    def join(self, word: str, left: list[Token], right: list[Token]) -> list[Token]:
        width = 4
        while True:
            before, after = left[-width:], right[:width]
            start, end = before[0][1], after[-1][2]
            codec = self.ending if end == len(word) else self.inner
            e = codec.encode(word[start:end])
            window = [(i, start + a, start + b) for i, (a, b) in zip(e.ids, e.offsets)]
            if ((width >= len(left) or window[0] == before[0]) and (width >= len(right) or window[-1] == after[-1])):
                return left[:-width] + window + right[width:]
            width *= 2


def _learn(codec: PieceCodec, known: dict[bytes, bytes], texts: dict[bytes, str], pieces: set[bytes]) -> None:
    """Add the ids and the decoded text (with a space after it) of pieces.

    Closing marks after plain letters are a word of their own.
    """
    cores = {p: p.rstrip(b".,;:!?") for p in pieces}
    cut = [(p, c) for p, c in cores.items() if len(c) < len(p) and c.isalnum()]
    new = list({*(pieces - {p for p, _ in cut}), *(c for _, c in cut), *(p[len(c):] for p, c in cut)} - known.keys())
    for at in range(0, len(new), 50_000):
        part = new[at:at + 50_000]
        ids = codec.encode([p.decode("utf-8", "replace") for p in part])
        known.update(zip(part, (struct.pack(f"<{len(i)}I", *i) for i in ids)))
        texts.update(zip(part, (d + " " if d else d for d in codec.decode(ids))))
    for p, c in cut:
        known[p] = known[c] + known[p[len(c):]]
        texts[p] = texts[c] + texts[p[len(c):]]


@lru_cache(maxsize=1)
def _codec(definition: str) -> tuple[PieceCodec, dict[bytes, bytes], dict[bytes, str], set[bytes]]:
    return PieceCodec(definition), {}, {}, set()


def _forget(known: dict[bytes, bytes], texts: dict[bytes, str], again: set[bytes]) -> None:
    """Make room: keep only pieces that came up again since the last time, half of the room at most."""
    kept = list(islice((p for p in again if p in known), CACHED_PIECES // 2))
    for held in (known, texts):
        values = [held[p] for p in kept]
        held.clear()
        held.update(zip(kept, values))
    again.clear()


def _encode_texts(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, known, decoded, again = _codec(definition)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
            first = 0
            while first < len(texts):
                reach = (sizes[first - 1] if first else 0) + OUTPUT_BYTES // 4
                end = max(first + 1, int(np.searchsorted(sizes, reach)))
                # Upper case does not matter, but to the names of special tokens.
                rows = [t if b"<|" in t else t.lower() for t in texts[first:end].fill_null(b"").to_pylist()]
                pieces = [t.split() for t in rows]
                distinct = set().union(*pieces)
                new = distinct.difference(known)
                again |= distinct - new
                if len(known) + len(new) > CACHED_PIECES:
                    _forget(known, decoded, again)
                    new = distinct.difference(known)
                _learn(codec, known, decoded, new)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c)[first:end] for c in batch.schema.names if c != "text"),
                    pa.array([b"".join(map(known.__getitem__, row)) for row in pieces], pa.binary()),
                    pa.array(["".join(map(decoded.__getitem__, row))[:-1] for row in pieces], pa.string())],
                    [*(c for c in batch.schema.names if c != "text"), "ids", "decoded"])
                first = end
    return run


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and decode the result.

    ``vocabulary`` is a tokenizer file; ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names by default.  Returns, for every row, ``doc_id, ids``
    (little-endian unsigned 32-bit integers) and ``decoded`` (the text those ids
    stand for).  Null texts, empty ones and ones of white space have no ids.
    Columns besides ``doc_id`` and ``text`` are left out; repeated rows stay.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_encode_texts(Path(vocabulary).read_text()), "doc_id long, ids binary, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of its decoded text."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark, tables: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(encode_texts(spark.read.parquet(f"{tables}/documents.parquet")))
