"""Exact ranked search of many texts (items) in all documents, with two trees.

A document's score for an item adds up, over the item's terms, the term's
weight times its impact in the document.  Items form one hierarchy and the
documents of a batch another.  Every node holds, term by term, the largest
weight or impact below it, so one product of two nodes bounds the score of every
pair below them.  A pair of nodes is dropped once its bound falls short of the
weakest score that still counts for any of its items.

Weights and impacts are whole numbers whose sums stay far below 2**53, so sums
in double precision are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from showpulse.llm.components import stored
from showpulse.llm.shingles import PLAIN_WORDS, text_chunks, word_hashes

TOP = 50
# About how many terms, with repeats across items, one pass over the documents looks for.
BLOCK_TERMS = 16_000
ITEM_LEAF, DOCUMENT_LEAF, FANOUT = 4, 8, 4


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of texts: in how many each term stands; a null term carries the number of texts and of all terms."""
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            words, before = word_hashes(data, offsets, PLAIN_WORDS)
            held = [np.unique(words[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist()) if b > a]
            terms, df = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), pa.array(np.append(len(held), df)),
                 pa.array(np.append(len(words), np.zeros(len(df), np.int64)))], ["term", "df", "total"])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_chunks(batch.column("text")):
            words, before = word_hashes(data, offsets, PLAIN_WORDS)
            owner = np.repeat(np.arange(low, high), np.diff(before))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(words.view(np.int64))],
                                             ["item_id", "term"])


def _maxima(rows: np.ndarray, size: int) -> np.ndarray:
    """The largest value of each column in every run of ``size`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0) if len(rows) else rows


def hierarchy(rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Coordinate maxima of a tree over the rows, from the root's level down to the leaves."""
    levels = [_maxima(rows, leaf)]
    while len(levels[-1]) > 1:
        levels.append(_maxima(levels[-1], FANOUT))
    return levels[::-1]


def item_weights(items: list[list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """From ``(term, weight)`` lists, one per item: the sorted terms of all, and a row of weights for each item."""
    terms = np.unique(np.array([t for item in items for t, _ in item], np.int64).view(np.uint64))
    weights = np.zeros((len(items), len(terms)))
    for i, item in enumerate(items):
        own, weight = np.array(item, np.int64).T
        weights[i, np.searchsorted(terms, own.copy().view(np.uint64))] = weight
    return terms, weights


def impacts(words: np.ndarray, before: np.ndarray, terms: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Impact of every one of ``terms`` in every text, a row per text."""
    out = np.zeros((len(before) - 1, len(terms)))
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = terms[at] == words
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    cell, tf = np.unique(owner[known] * len(terms) + at[known], return_counts=True)
    m = 50 + 50 * np.diff(before) * n_docs // n_terms
    out.flat[cell] = 1_000_000_000 * tf // (1000 * tf + 20 * m[cell // len(terms)])
    return out


def surviving(items: list[np.ndarray], docs: list[np.ndarray], weakest: np.ndarray) -> np.ndarray:
    """Walk down both trees together; which pairs of leaves may hold a score that counts.

    ``weakest`` is the least score that counts in each leaf of the items' tree.
    The shallower tree waits at its root.
    """
    needed = [weakest]
    while len(needed[-1]) > 1:
        needed.append(np.minimum.reduceat(needed[-1], np.arange(0, len(needed[-1]), FANOUT)))
    depth = max(len(items), len(docs))
    padded = [[levels[0]] * (depth - len(levels)) + levels for levels in (items, docs)]
    needed = [needed[-1]] * (depth - len(needed)) + needed[::-1]
    alive = np.ones((1, 1), bool)
    for high, low, least in zip(*padded, needed):
        if len(high) > len(alive):
            alive = np.repeat(alive, FANOUT, axis=0)[:len(high)]
        if len(low) > alive.shape[1]:
            alive = np.repeat(alive, FANOUT, axis=1)[:, :len(low)]
        a, b = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(a):
            return np.zeros((len(items[-1]), len(docs[-1])), bool)
        alive[np.ix_(a, b)] &= high[a] @ low[b].T >= least[a][:, None]
    return alive


def _search(items: list[list[tuple[int, int]]], n_docs: int, n_terms: int, top: int):
    """Rank the texts of a partition for each item of a block: ``item`` (its place), ``doc_id, score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights = item_weights(items)
        tree = hierarchy(weights, ITEM_LEAF)
        leaves = [(first, np.flatnonzero(weights[first:first + ITEM_LEAF].any(axis=0)))
                  for first in range(0, len(items), ITEM_LEAF)]
        leaf_weights = [weights[first:first + ITEM_LEAF, columns] for first, columns in leaves]
        weakest = np.ones(len(items))
        best = np.zeros((3, 0), np.int64)  # item, score, place in ids
        ids = np.zeros(0, np.int64)
        absent = np.zeros(0, bool)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for low, high, data, offsets in text_chunks(batch.column("text")):
                words, before = word_hashes(data, offsets, PLAIN_WORDS)
                step = max(DOCUMENT_LEAF, (4 << 20) // len(terms))  # texts whose impacts take 32 MB
                for first in range(0, high - low, step):
                    part = before[first:first + step + 1]
                    rows = impacts(words[part[0]:part[-1]], part - part[0], terms, n_docs, max(n_terms, 1))
                    # Texts that share their weightiest term and are about as long become neighbours.
                    order = np.lexsort((np.diff(part), rows.argmax(axis=1)))
                    order = order[rows[order].any(axis=1)]
                    if not len(order):
                        continue
                    rows = rows[order]
                    alive = surviving(tree, hierarchy(rows, DOCUMENT_LEAF),
                                      np.minimum.reduceat(weakest, np.arange(0, len(weakest), ITEM_LEAF)))
                    found = []
                    for leaf in np.flatnonzero(alive.any(axis=1)).tolist():
                        at, columns = leaves[leaf]
                        near = np.flatnonzero(np.repeat(alive[leaf], DOCUMENT_LEAF)[:len(rows)])
                        scores = leaf_weights[leaf] @ rows[np.ix_(near, columns)].T
                        item, doc = np.nonzero(scores >= weakest[at:at + len(scores), None])
                        found.append(np.stack([item + at, scores[item, doc].astype(np.int64), order[near[doc]] + len(ids)]))
                    if found:
                        own = doc_ids.slice(low + first, len(part) - 1)
                        ids = np.concatenate([ids, own.fill_null(0).to_numpy()])
                        absent = np.concatenate([absent, own.is_null().to_numpy(zero_copy_only=False)])
                        best = np.concatenate([best, *found], axis=1)
                        best = best[:, np.lexsort((ids[best[2]], absent[best[2]], -best[1], best[0]))]
                        starts = np.searchsorted(best[0], np.arange(len(items) + 1))
                        place = np.arange(best.shape[1]) - starts[best[0]]
                        full = np.flatnonzero(np.diff(starts) >= top)
                        weakest[full] = best[1, starts[full] + top - 1]
                        best = best[:, place < top]
                        kept, best[2] = np.unique(best[2], return_inverse=True)
                        ids, absent = ids[kept], absent[kept]
        yield pa.RecordBatch.from_arrays([pa.array(best[0].astype(np.int32)), pa.array(ids[best[2]], mask=absent[best[2]]),
                                          pa.array(best[1])], ["item", "doc_id", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id, text`` and ``items`` needs ``item_id, text``; other
    columns are ignored.  Whole texts count.  Equal scores rank by ascending
    ``doc_id``, a null one last.  Rows that repeat a ``doc_id`` are documents of
    their own.  Rows that repeat an ``item_id``, null included, are one item
    with the terms of all.  Null texts and texts without terms find nothing and
    are not found.

    The documents are read once for each block of items.  Items are dealt to
    blocks of about ``block_terms`` terms, and only one block is in the driver
    at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = stored(texts.select("text").mapInArrow(_count_terms, "term long, df long, total long")
                    .groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total")), "term-counts")
    whole = counts.where("term IS NULL").first()
    n_docs, n_terms = (whole.df, whole.total) if whole else (0, 0)
    terms = (items.select("item_id", F.col("text").cast("string").alias("text"))
             .mapInArrow(_item_terms, items.select("item_id", F.lit(0).cast("long").alias("term")).schema)
             .distinct().join(counts.where("term IS NOT NULL").select("term", "df"), "term"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    grouped = stored(terms.groupBy("item_id").agg(F.collect_list(F.struct("term", "df", weight.alias("weight"))).alias("terms")),
                     "item-terms")
    blocks = -(-(grouped.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    found = None
    for number in range(blocks):
        rows = grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        if not rows:
            continue
        # Items with the same frequent terms become neighbours in the tree.
        rows.sort(key=lambda r: sorted((-t.df, t.term) for t in r.terms))
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                                  items.select(F.lit(0).alias("item"), "item_id").schema)
        wanted = [[(t.term, t.weight) for t in r.terms] for r in rows]
        ranked = texts.mapInArrow(_search(wanted, n_docs, n_terms, top), "item int, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        part = stored(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked")
        found = part if found is None else found.unionAll(part)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return found


def benchmark_matches(spark, tables: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
