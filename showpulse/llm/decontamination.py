"""Find short benchmark items inside long documents.

An item is in a document when the document holds at least 80 % of the item's
five-word shingles.  If an item has n shingles, a fifth of them may be missing.
So of the item's n / 5 + 1 smallest hashes (its bottom-k MinHash), at least one
must be among the document's shingles.  Items are partitioned by size, since
their size sets the length of the MinHash and which documents are long enough.
Documents look up all their shingles in each partition's index; items with a hit
are then compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from showpulse.llm.shingles import PLAIN_WORDS, shingle_hashes, text_chunks, word_hashes

WIDTH = 5
PERCENT = 80
# Bytes of benchmark text that are indexed at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20


class ItemIndex:
    """MinHash indexes of benchmark items, by shingle width and size class."""

    def __init__(self, texts: list[str], width: int, percent: int):
        self.percent, self.sets, self.parts = percent, [], {}
        for item, text in enumerate(texts):
            words = np.concatenate([np.zeros(0, np.uint64), *(
                word_hashes(data, offsets, PLAIN_WORDS)[0] for _, _, data, offsets in text_chunks(pa.array([text])))])
            own = np.unique(shingle_hashes(words, width))
            self.sets.append(own)
            if len(own):
                part = min(width, len(words)), len(own).bit_length()
                least = own[:len(own) * (100 - percent) // 100 + 1]
                self.parts.setdefault(part, []).append((least, np.full(len(least), item)))
        for part, entries in self.parts.items():
            hashes, items = (np.concatenate(x) for x in zip(*entries))
            order = np.argsort(hashes, kind="stable")
            self.parts[part] = hashes[order], items[order]

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Row, item and containment of every item found in a text."""
        for first, _, data, offsets in text_chunks(texts):
            words, before = word_hashes(data, offsets, PLAIN_WORDS)
            for width in sorted({w for w, _ in self.parts}):
                if len(words) < width:
                    continue
                runs = shingle_hashes(words, width)
                candidates = set()
                for (own_width, size_class), (hashes, items) in self.parts.items():
                    if own_width == width:
                        low = np.searchsorted(hashes, runs)
                        hits = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
                        rows = np.searchsorted(before, hits, "right") - 1
                        fits = (hits + width <= before[rows + 1]) & (
                            100 * (before[rows + 1] - before[rows]) >= self.percent << (size_class - 1))
                        for hit, row in zip(hits[fits].tolist(), rows[fits].tolist()):
                            end = np.searchsorted(hashes, runs[hit], "right")
                            candidates.update((row, item) for item in items[low[hit]:end].tolist())
                for row, item in sorted(candidates):
                    held = runs[before[row]:before[row + 1] - width + 1]
                    shared = int(np.isin(self.sets[item], held).sum())
                    if 100 * shared >= self.percent * len(self.sets[item]):
                        yield first + row, item, shared / len(self.sets[item])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Which items of ``benchmark(item_id, text)`` stand in which of ``docs(doc_id, text)``.

    Returns ``doc_id, text_hash, item_id, containment``.  An item of fewer words
    than ``width`` has its whole sequence as its one shingle; items and texts
    that are null or without words match nothing.  Repeated rows give repeated
    results.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text"))
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index, ids = ItemIndex([r.text for r in part], width, percent), np.array([r.item_id for r in part], object)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.find(batch.column("text")))
                at = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(at), batch.column("text_hash").take(at),
                    pa.array([ids[f[1]] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64())],
                    ["doc_id", "text_hash", "item_id", "containment"])
        return rows.mapInArrow(run, "doc_id long, text_hash long, item_id long, containment double")

    return reduce(DataFrame.unionAll, map(search, range(blocks)))


def contaminated_documents(spark, tables: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the share of it that does."""
    found = benchmark_overlaps(spark.read.parquet(f"{tables}/documents.parquet"),
                               spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "containment")
