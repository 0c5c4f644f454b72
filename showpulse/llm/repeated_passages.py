"""Find passages that repeat across documents by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where its lowest
bits are zero.  Whether it ends depends on the last bytes alone, so an insertion
moves the chunks after it but leaves them the same.  Chunks are compared by
digest.  Neighbouring chunks that other documents have too make up a passage.
The chunks at its ends differ, so the bytes next to it are compared with those
of another copy until they differ, which gives its exact ends.  Letters that
the next, different words happen to share do not belong to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from showpulse.llm.components import stored
from showpulse.llm.shingles import text_chunks

# A chunk ends at a byte with a chance of 1 in 2 ** CUT_BITS once it has LEAST_BYTES; LONGEST_BYTES end it anyway.
CUT_BITS = 5
LEAST_BYTES = 24
LONGEST_BYTES = 256
# Bytes that a repeated passage has at least: less is a phrase or a notice.
PASSAGE_BYTES = 120
# Bytes next to a passage that are compared first; where all agree, GROWTH times as many follow.
FIRST_REACH = 128
GROWTH = 8

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: every step shifts the hash left and adds the byte's number.

    After 32 steps a byte has left the hash, so it is a sum of 32 terms, made
    here by doubling the number of terms five times.
    """
    hashes = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] = hashes[shift:] + (hashes[:-shift] << np.uint32(shift))
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of one text end."""
    # The top bits depend on all of the last 32 bytes.
    marks = np.flatnonzero(gear_hashes(data) >> np.uint32(32 - CUT_BITS) == 0) + 1
    ends, start = [], 0
    for mark in [*marks.tolist(), len(data)]:
        while mark - start > LONGEST_BYTES:
            start += LONGEST_BYTES
            ends.append(start)
        if mark - start >= LEAST_BYTES or mark == len(data) > start:
            ends.append(mark)
            start = mark
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = batch.column("doc_id").to_pylist(), batch.column("row_key").to_pylist()
        for first, end, data, offsets in text_chunks(batch.column("text")):
            owner, key, nth, starts, sizes, digests = [], [], [], [], [], []
            whole = data.tobytes()
            for row in range(first, end):
                begin, stop = int(offsets[row - first]), int(offsets[row - first + 1])
                at = 0
                for n, cut in enumerate(chunk_ends(data[begin:stop])):
                    owner.append(ids[row])
                    key.append(keys[row])
                    nth.append(n)
                    starts.append(at)
                    sizes.append(cut - at)
                    digests.append(hashlib.blake2b(whole[begin + at:begin + cut], digest_size=16).digest())
                    at = cut
            yield pa.RecordBatch.from_arrays([
                pa.array(owner, pa.int64()), pa.array(key, pa.int64()), pa.array(nth, pa.int32()), pa.array(starts, pa.int32()),
                pa.array(sizes, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "row_key", "nth", "start", "size", "digest"])


def _whole_words(near: bytes, same: int, forward: bool) -> int:
    """Shorten ``same`` so that it ends between two words, or between two characters of scripts without spaces."""
    letter = lambda b: b >= 0x80 or chr(b).isalnum()
    while 0 < same < len(near):
        x, y = (near[same - 1], near[same]) if forward else (near[same], near[same - 1])
        if not 0x80 <= y < 0xC0 and (y >= 0xE0 or not letter(x) or not letter(y)):
            break
        same -= 1
    return same


def _equal_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``near, other_near`` by how many bytes agree, counted from the passage outwards."""
    for batch in batches:
        same = []
        for forward, a, b in zip(*(batch.column(c).to_pylist() for c in ("forward", "near", "other_near"))):
            n = min(len(a), len(b))
            a, b = (a, b) if forward else (a[::-1], b[::-1])
            differ = np.flatnonzero(np.frombuffer(a[:n], np.uint8) != np.frombuffer(b[:n], np.uint8)) if n else []
            same.append(_whole_words(a, int(differ[0]) if len(differ) else n, forward))
        kept = [c for c in batch.schema.names if c not in ("near", "other_near")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(same, pa.int32())], [*kept, "same"])


def _extensions(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """How far the text goes on as in another copy: ``row_key, edge, forward, more``.

    ``pairs(row_key, edge, forward, other_key, other_edge)`` name two texts of
    ``texts(doc_id, row_key, text)`` and the places from which they are compared.
    Equal texts share a key and are read from the document of the smallest id, so
    that the copies of one text don't meet in one task.
    """
    readers = stored(texts.groupBy("row_key").agg(F.min("doc_id").alias("doc_id")), "read-texts")
    left, reach, done = pairs.withColumn("seen", F.lit(0)), FIRST_REACH, None
    while True:
        step = F.when(F.col("forward"), F.col("seen")).otherwise(-F.col("seen"))
        left = left.withColumn("at", F.col("edge") + step).withColumn("other_at", F.col("other_edge") + step)
        wanted = left.select("row_key", "at", "forward").unionAll(left.select("other_key", "other_at", "forward")).distinct()
        near = F.expr(f"IF(forward, substring(CAST(text AS BINARY), at + 1, {reach}), "
                      f"substring(CAST(text AS BINARY), greatest(at - {reach}, 0) + 1, least(at, {reach})))")
        near = stored(wanted.join(readers, "row_key").join(texts, ["doc_id", "row_key"]).select("row_key", "at", "forward", near.alias("near"))
                      .dropDuplicates(["row_key", "at", "forward"]), "edges-of-passages")
        other = near.select(F.col("row_key").alias("other_key"), F.col("at").alias("other_at"), "forward",
                            F.col("near").alias("other_near"))
        compared = stored(left.join(near, ["row_key", "at", "forward"]).join(other, ["other_key", "other_at", "forward"])
                          .select("row_key", "edge", "forward", "other_key", "other_edge", "seen", "near", "other_near")
                          .mapInArrow(_equal_bytes, "row_key long, edge int, forward boolean, other_key long, "
                                      "other_edge int, seen int, same int"), "extensions")
        found = compared.select("row_key", "edge", "forward", (F.col("seen") + F.col("same")).alias("more"))
        done = found if done is None else done.unionAll(found)
        left = compared.where(F.col("same") == reach).withColumn("seen", F.col("seen") + reach).drop("same")
        if left.isEmpty():
            return done.groupBy("row_key", "edge", "forward").agg(F.max("more").alias("more"))
        reach *= GROWTH


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that stand in other documents too.

    Returns ``doc_id, start, end`` (UTF-8 bytes, end exclusive), ``copies`` (the
    most times that one of its chunks occurs) and ``kept``: whether this is the
    document with the smallest id among those that share the passage's chunks,
    which keeps its copy when the others lose theirs.  The ends are compared
    with the copies in the documents of the smallest and the largest id.  A
    passage is found by a whole chunk inside it, which short ones may lack.

    Null and empty texts have no passages.  Rows without an id take no part, and
    rows that repeat an id count as one document.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                   F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("text"))
    chunks = rows.mapInArrow(_chunks, "doc_id long, row_key long, nth int, start int, size int, digest binary")
    place = F.struct("doc_id", "row_key", "start")
    shared = (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                           F.count(F.lit(1)).alias("copies"))
              .where("first.doc_id < last.doc_id"))
    found = stored(chunks.join(shared, "digest").drop("digest").dropDuplicates(["doc_id", "row_key", "nth"]), "shared-chunks")
    text = ["doc_id", "row_key"]
    runs = found.withColumn("run", F.col("nth") - F.row_number().over(Window.partitionBy(*text).orderBy("nth")))
    copies = F.struct("first", "last", "size")
    runs = stored(runs.groupBy(*text, "run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"), F.max("copies").alias("copies"),
        F.min(F.col("first.doc_id") == F.col("doc_id")).alias("kept"),
        F.min_by(copies, "nth").alias("head"), F.max_by(copies, "nth").alias("tail")), "runs")
    edges = [f"struct({edge} AS edge, {forward} AS forward, {end}.{copy}.doc_id AS other, {end}.{copy}.row_key AS other_key, "
             f"{end}.{copy}.start + {size} AS other_edge)" for copy in ("first", "last")
             for edge, forward, end, size in (("start", "false", "head", "0"), ("end", "true", "tail", "tail.size"))]
    pairs = runs.select(*text, F.explode(F.expr(f"array({', '.join(edges)})")).alias("e")).select(*text, "e.*")
    pairs = pairs.where("other != doc_id").drop("doc_id", "other").distinct()
    more = _extensions(pairs, rows)
    before = more.where("NOT forward").select("row_key", F.col("edge").alias("start"), F.col("more").alias("before"))
    after = more.where("forward").select("row_key", F.col("edge").alias("end"), F.col("more").alias("after"))
    exact = runs.join(before, ["row_key", "start"]).join(after, ["row_key", "end"]).select(
        *text, (F.col("start") - F.col("before")).alias("start"), (F.col("end") + F.col("after")).alias("end"), "copies", "kept")
    # Extended passages that meet are one.
    earlier = Window.partitionBy(*text).orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    joined = exact.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "passage", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return (joined.groupBy(*text, "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                 F.max("copies").alias("copies"), F.min("kept").alias("kept"))
            .where(F.col("end") - F.col("start") >= PASSAGE_BYTES).select("doc_id", "start", "end", "copies", "kept").distinct())


def document_passages(spark, tables: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
