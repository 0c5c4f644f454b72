"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  The universe of shingles is hashed into segments.  Sets that link
differ in at most H shingles, so if a set falls into more than H segments, at
least one of them is equal in both.  A segment may also be indexed with all its
subsets that lack one shingle, which then tolerates one difference and counts
twice.  :func:`allocation` weighs both kinds for each band of sizes.

Sets that share an index entry are gathered into clusters.  Within a cluster,
sets are compared exactly, in blocks of bounded size, so no list of candidate
pairs is ever made and a large group of near copies is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from showpulse.llm.components import components, stored
from showpulse.llm.shingles import SPACE_WORDS, mix, shingle_sets

WIDTH = 4
PERCENT = 85
# Documents and shingles that one comparison block holds at most (a longer text is a block of its own).
BLOCK_SETS = 512
BLOCK_BYTES = 4 << 20
# Bits of the sketch of a small set; a larger set has at least two for each shingle.
SKETCH_BITS = 2048
# Words of the bitmap that tells which texts may be needed.
FILTER_WORDS = 1 << 20


@lru_cache
def bands(percent: int, largest: int) -> list[int]:
    """First size of each band; sets that can link lie in the same or in neighbouring bands."""
    firsts = [1, 2]
    while firsts[-1] <= largest:
        firsts.append(max(firsts[-1] + 1, (firsts[-1] - 1) * 100 // percent + 1))
    return firsts


@lru_cache
def allocation(top: int, percent: int) -> tuple[int, int, int]:
    """Differences to tolerate, segments, and how many of these are indexed with one deletion.

    ``top`` is the largest size that meets in this band.  The cost of a choice
    is the number of index entries of a set plus a price for entries of few
    shingles, which unrelated sets would share.  Spare segments make up for
    those that happen to be empty.
    """
    differences = 2 * top * (100 - percent) // (100 + percent)
    best = None
    for deletions in range((differences + 1) // 2 + 1):
        for spare in range(8 + differences // 50):
            segments = differences + 1 - deletions + spare
            size = top / segments
            empty = segments * math.exp(-size) if segments > 1 else 0.0
            short = math.exp((spare + 1) * math.log(empty) - math.lgamma(spare + 2)) if empty else 0.0
            alike = deletions * math.exp(-0.6 * (size - 1)) + (segments - deletions) * math.exp(-0.6 * size)
            cost = segments + deletions * size + 40 * alike + 1e6 * short
            if best is None or cost < best[0]:
                best = cost, segments, deletions
    return differences, best[1], best[2]


def index_entries(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of non-empty sets: the entry's hash and the number of its set."""
    sizes = np.array([len(s) for s in sets])
    if not len(sizes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    firsts = bands(percent, int(sizes.max()))
    own_band = np.searchsorted(firsts, sizes, "right") - 1
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    entries, owners = [], []
    for step in (0, 1):  # each set meets its own band and, in the next one's segments, larger sets
        band = own_band + step
        tops = [bands(percent, 4 * int(sizes.max()) + 8)[b + 1] - 1 for b in band.tolist()]
        differences, segments, deletions = np.array([allocation(t, percent) for t in tops]).T
        salt = mix(band.astype(np.uint64))
        coded = mix(tokens + salt[owner])
        place = (coded >> np.uint64(33)).astype(np.int64) % segments[owner]
        slot = (np.cumsum(segments) - segments)[owner] + place
        order = np.argsort(slot, kind="stable")
        slot_sorted = slot[order]
        starts = np.flatnonzero(np.append(True, slot_sorted[1:] != slot_sorted[:-1]))
        terms = mix(coded)[order]
        sums = np.add.reduceat(terms, starts)
        slot_owner, slot_place = owner[order][starts], place[order][starts]
        label = mix(salt[slot_owner] + slot_place.astype(np.uint64) + np.uint64(1))
        entries.append(mix(sums + label))
        owners.append(slot_owner)
        loose = slot_place < deletions[slot_owner]
        if loose.any():  # the same segment without one of its shingles
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(terms))))
            chosen = loose[group]
            group = group[chosen]
            entries.append(mix(sums[group] - terms[chosen] + label[group]))
            owners.append(slot_owner[group])
        filled = np.bincount(slot_owner, weights=1 + loose, minlength=len(sets))
        for i in np.flatnonzero(filled <= differences):  # rare: then equal empty segments count as well
            gone = np.setdiff1d(np.arange(segments[i]), slot_place[slot_owner == i]).astype(np.uint64)
            entries.append(mix(mix(salt[i] + gone + np.uint64(1))))
            owners.append(np.full(len(gone), i))
    return np.concatenate(entries), np.concatenate(owners)


def set_key(shingles: np.ndarray) -> int:
    """One hash for a whole set; equal sets share it."""
    with np.errstate(over="ignore"):
        return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each bin, one bit per bin.

    The sketches of two sets differ in at most as many bits as the sets differ
    in shingles, so they can rule a link out but never lose one.  The number of
    bins is a power of two that grows with the set, else the sketches of any
    two long texts would look alike.
    """
    bits = max(SKETCH_BITS, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(20)) % np.uint64(bits), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches (rows of 64-bit words) as they would be with fewer bins."""
    while sketches.shape[-1] > words:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] ^ sketches[..., half:]
    return sketches


def describe_sets(width: int):
    """Per text: its length and the key, size and sketch of its set (null key and sketch when it is empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width, SPACE_WORDS))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                pc.binary_length(batch.column("text")).cast(pa.int64())],
                ["doc_id", "text_hash", "set_key", "n_shingles", "sketch", "n_bytes"])
    return run


def index_sets(width: int, percent: int):
    """Index a batch of texts: ``entry, set_key`` for each distinct set of the batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            for s in shingle_sets(batch.column("text"), width, SPACE_WORDS):
                if len(s):
                    known.setdefault(set_key(s), s)
            keys, sets = np.array(list(known), np.int64), list(known.values())
            for at in range(0, len(sets), 256):
                entry, owner = index_entries(sets[at:at + 256], percent)
                yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), pa.array(keys[at + owner])],
                                                 ["entry", "set_key"])
    return run


def tie_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by entry, tie every set to the first one (``head``) of its entry, across all batches."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entry, key = batch.column("entry").to_numpy(), batch.column("set_key").to_numpy()
        begins = np.append(True, entry[1:] != entry[:-1])
        head = key[np.maximum.accumulate(np.where(begins, np.arange(len(key)), 0))]
        if last and last[0] == entry[0]:
            head = np.where(entry == last[0], last[1], head)
        last = entry[-1], head[-1]
        tied = head != key
        yield pa.RecordBatch.from_arrays([pa.array(x[tied]) for x in (entry, key, head)], ["entry", "set_key", "head"])


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted rows into runs with equal keys."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if kept and any(kept[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.Table.from_batches(kept)
            kept = []
        for a, b in zip([0, *change.tolist()], [*change.tolist(), batch.num_rows]):
            kept.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(kept)
                kept = []
    if kept:
        yield pa.Table.from_batches(kept)


def _forest(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Ties (key, first key of its component) for a symmetric matrix of links."""
    label = np.arange(len(keys))
    while True:
        low = np.where(linked, label, len(keys)).min(axis=1, initial=len(keys))
        new = np.minimum(label, low)
        new = new[new]
        if (new == label).all():
            return np.stack([keys, keys[label]], 1)[label != np.arange(len(keys))]
        label = new


def _sketch_links(group: pa.Table, percent: int) -> np.ndarray:
    """Which sets may be similar enough, by their sketches and sizes."""
    bits = [np.frombuffer(x, np.uint64) for x in group.column("payload").to_pylist()]
    shortest = min(map(len, bits))
    bits = np.stack([folded(x, shortest) for x in bits])
    size = group.column("n_shingles").to_numpy()
    linked = np.zeros((len(size), len(size)), bool)
    for i in range(len(size)):
        apart = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
        linked[i] = apart * (100 + percent) <= (100 - percent) * (size + size[i])
    return linked


def _exact_links(width: int):
    def run(group: pa.Table, percent: int) -> np.ndarray:
        """Which sets reach the similarity, by counting the shingles they share."""
        sets = list(shingle_sets(group.column("payload").combine_chunks(), width, SPACE_WORDS))
        size = np.array([len(s) for s in sets], np.int64)
        _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared_by_several = times > 1
        owner = np.repeat(np.arange(len(sets)), size)[shared_by_several[token]]
        column = (np.cumsum(shared_by_several) - 1)[token[shared_by_several[token]]]
        shared = np.zeros((len(sets), len(sets)), np.float64)
        for first in range(0, int(shared_by_several.sum()), 8192):
            part = (column >= first) & (column < first + 8192)
            held = np.zeros((len(sets), 8192), np.float32)
            held[owner[part], column[part] - first] = 1
            shared += held @ held.T
        return 100 * shared >= percent * (size[:, None] + size - shared)
    return run


def with_blocks(members: DataFrame) -> DataFrame:
    """Add to ``members(grp, n_bytes)`` the number of blocks of their group; members that are alone go.

    This takes place before texts or sketches are attached, so they need not be
    moved for it.
    """
    blocks = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_bytes") / BLOCK_BYTES)
    sizes = members.groupBy("grp").agg(F.count(F.lit(1)).alias("size"), F.ceil(blocks).cast("int").alias("blocks"))
    return members.join(sizes.where("size > 1").select("grp", "blocks"), "grp")


def compare_in_blocks(rows: DataFrame, links, percent: int) -> DataFrame:
    """Compare all sets of each group, without listing pairs.

    ``rows(grp, blocks, set_key, n_shingles, payload)`` are dealt into the
    group's blocks by a hash of their key.  One task step holds two blocks of a
    group and returns, as edges ``a, b``, a forest that joins the sets it found
    linked.
    """
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    dealt = (rows.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("grp", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"),
                     "set_key", "n_shingles", "payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["grp", "lo", "hi"]):
            if group.num_rows > 1:
                ties = _forest(links(group, percent), group.column("set_key").to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(ties[:, 0]), pa.array(ties[:, 1])], ["a", "b"])

    return (dealt.repartition("grp", "lo", "hi").sortWithinPartitions("grp", "lo", "hi")
            .mapInArrow(run, "a long, b long"))


def candidate_edges(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that put any two sets which link into one component.

    Each set is tied to the first set of every index entry it shares.  By their
    sketches, a tie is kept (near), and a set that is not close to the first one
    stays to be compared with the entry's other sets that stay.  With r the most
    differences that a link of a set allows, two linked sets are either both
    near the first one, or both stay.
    """
    tied = stored(texts.mapInArrow(index_sets(width, percent), "entry long, set_key long")
                  .repartition("entry").sortWithinPartitions("entry")
                  .mapInArrow(tie_entries, "entry long, set_key long, head long"), "entries")
    first = sets.select(F.col("set_key").alias("head"), F.col("sketch").alias("head_sketch"))
    pairs = tied.select("set_key", "head").distinct().join(sets, "set_key").join(first, "head")
    judged = stored(pairs.mapInArrow(_apart, "set_key long, head long, n_shingles long, apart long"), "ties")
    reach = F.col("n_shingles") * F.lit((100 - percent) / percent)
    near = judged.where(F.col("apart") <= 2 * reach * 100 / percent + 1).select(
        F.col("set_key").alias("a"), F.col("head").alias("b"))
    sketch_bytes = F.greatest(F.lit(SKETCH_BITS), F.pow(F.lit(2), F.ceil(F.log2(2 * F.col("n_shingles"))))) / 8
    staying = (tied.join(judged.where(F.col("apart") > reach).select("set_key", "head", sketch_bytes.alias("n_bytes")), ["set_key", "head"])
               .select(F.col("entry").alias("grp"), "set_key", "n_bytes").distinct())
    rest = with_blocks(staying).join(sets.withColumnRenamed("sketch", "payload"), "set_key")
    return near.unionAll(compare_in_blocks(rest, _sketch_links, percent))


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            columns = [batch.column(c) for c in ("sketch", "head_sketch")]
            sizes, apart = np.stack([pc.binary_length(c).to_numpy() for c in columns], 1), np.zeros(batch.num_rows, np.int64)
            for pair in np.unique(sizes, axis=0):
                rows = np.flatnonzero((sizes == pair).all(axis=1))
                a, b = (folded(np.frombuffer(b"".join(c.take(pa.array(rows)).to_pylist()), np.uint64).reshape(len(rows), -1),
                               int(pair.min()) // 8) for c in columns)
                apart[rows] = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("set_key", "head", "n_shingles")),
                                              pa.array(apart)], ["set_key", "head", "n_shingles", "apart"])


def likely_needed(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most of ``rows`` whose ``key`` no row of ``wanted`` has, before they are moved for a join.

    The wanted keys set bits in a bitmap of fixed size, which goes to all
    tasks.  Rows that meet a bit by chance stay.
    """
    word, bit = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {FILTER_WORDS})"), F.expr(f"CAST(xxhash64({key}) & 63 AS INT)")
    bitmap = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(bitmap), "_word")
    return marked.where(F.getbit("_bits", bit) == 1).drop("_word", "_bits")


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id, text_hash`` with one row per input row.
    ``component_id`` is the smallest id of the group.  A text with fewer words
    than ``width`` has its whole sequence as its one shingle.  Null texts and
    texts without words have no shingles and link with nothing.  Rows that
    repeat an id are rows of their own; a null id never names a group that has
    another one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.xxhash64("text").alias("text_hash"))
    keyed = stored(texts.mapInArrow(describe_sets(width), "doc_id long, text_hash long, set_key long, n_shingles long, "
                                    "sketch binary, n_bytes long"), "sets")
    sets = keyed.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.min("doc_id").alias("doc_id"),
        F.max("n_bytes").alias("n_bytes"), F.min(F.struct("doc_id", "text_hash")).alias("sample"))
    sets = stored(sets, "distinct-sets")
    clusters = components(candidate_edges(texts, sets.select("set_key", "n_shingles", "sketch"), width, percent))
    members = stored(clusters.join(sets, clusters.node == sets.set_key)
                     .select("sample", F.col("component").alias("grp"), "set_key", "n_shingles", "n_bytes"), "clusters")
    payload = texts.select(F.struct("doc_id", "text_hash").alias("sample"), F.col("text").alias("payload"))
    # Each set has one sample, so the rows lie where the join put them when repeated ones are dropped.
    sampled = with_blocks(members).join(likely_needed(payload, members, "sample"), "sample").dropDuplicates(["sample"])
    links = compare_in_blocks(sampled, _exact_links(width), percent)
    groups = components(links)
    found = groups.join(sets.select(F.col("set_key").alias("node"), "doc_id"), "node")
    lowest = found.groupBy("component").agg(F.min("doc_id").alias("low"))
    labels = sets.select("set_key", F.col("doc_id").alias("alone")).join(
        groups.join(lowest, "component").select(F.col("node").alias("set_key"), "low"), "set_key", "left")
    labels = labels.select("set_key", F.coalesce("low", "alone").alias("component_id"))
    return (keyed.drop("sketch", "n_bytes").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"))


def similar_document_groups(spark, tables: str) -> DataFrame:
    """Groups of near-copies among all documents, by exact similarity of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
