"""Near-copies by SimHash: fingerprints of 64 bits and a join of a binary trie with itself.

A fingerprint is a path in a binary trie.  The join walks over pairs of nodes
together, from the root down, and drops a pair once the bits in which the two
paths differ exceed the budget.

To spread the work, the trie is rooted in several places.  Cut into one more
block of bits than the budget, two fingerprints that link agree in a whole
block.  So every fingerprint goes to one subtree for each of its blocks, and
only subtrees are joined.  One that holds too many fingerprints is itself cut
into nodes, by those bits that divide it best, and each task takes one pair of
nodes within the budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from showpulse.llm.components import components, stored
from showpulse.llm.shingles import text_chunks

WIDTH = 3
SEED = 42
BUDGET = 3
# Fingerprints in one subtree or pair of nodes, and the share of all that may always be in one.
SUBTREE = 4096
SUBTREE_SHARE = 0.001
# Fingerprints that one join step in a task holds, and node pairs that it opens at once.
ROWS = 100_000
PAIRS = 1 << 19
# Node pairs with so few pairs of fingerprints are compared at once.
LEAF = 32

# A byte spread over eight lanes of eight bits, the highest bit first: up to 255 bytes can be added up.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def _majority(digests: bytes, lengths: list[int]) -> np.ndarray:
    """Per text, the bits set in over half its shingles' hashes; ``digests`` holds them all, eight bytes each."""
    counts = np.zeros((len(lengths), 64), np.int64)
    filled = np.flatnonzero(lengths)
    if len(filled):
        sizes = np.array(lengths)[filled]
        runs = -(-sizes // 255)
        inside = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        starts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * inside
        spread = _SPREAD[np.frombuffer(digests, np.uint8)].reshape(-1, 8)
        lanes = np.add.reduceat(spread, starts, axis=0).view(np.uint8).reshape(-1, 64)
        counts[filled] = np.add.reduceat(lanes, np.cumsum(runs) - runs, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > np.array(lengths)[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64)


def fingerprint_texts(width: int, seed: int):
    """Add to ``doc_id, text`` the fingerprint as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import repeat

        from xxhash import xxh64_digest

        for batch in batches:
            prints = [np.zeros(0, np.uint64)]
            for _, _, data, offsets in text_chunks(batch.column("text")):
                lowered, digests, lengths = data.tobytes().lower(), [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    words = lowered[a:b].split()
                    runs = max(min(len(words), 1), len(words) - width + 1)
                    shingles = zip(*(words[k:k + runs] for k in range(min(width, len(words)))))
                    digests.append(b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(seed))))
                    lengths.append(runs)
                prints.append(_majority(b"".join(digests), lengths))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(prints).view(np.int64))],
                                             ["doc_id", "code"])
    return run


def _open_pairs(low_a, high_a, low_b, high_b, spent, ones, budget):
    """The pairs of children of node pairs, without empty ones and those beyond the budget."""
    middle_a, middle_b = high_a - (ones[high_a] - ones[low_a]), high_b - (ones[high_b] - ones[low_b])
    same = low_a == low_b
    children = [(low_a, middle_a, low_b, middle_b, spent), (middle_a, high_a, middle_b, high_b, spent),
                (low_a, middle_a, middle_b, high_b, spent + 1),
                tuple(x[~same] for x in (middle_a, high_a, low_b, middle_b, spent + 1))]
    out = [np.concatenate(x) for x in zip(*children)]
    keep = (out[0] < out[1]) & (out[2] < out[3]) & (out[4] <= budget) & ((out[0] != out[2]) | (out[1] > out[0] + 1))
    return [x[keep] for x in out]


def trie_links(prints: np.ndarray, nodes: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all linked fingerprints, for pairs of nodes.

    ``nodes`` holds a row ``low, high, low, high`` per pair, which delimits two
    runs of ``prints``.  Each run is sorted and free of repetitions; a node may
    be paired with itself.
    """
    ones: dict[int, np.ndarray] = {}
    waiting = [(0, [*nodes.T, np.zeros(len(nodes), np.int64)])]
    while waiting:
        level, pairs = waiting.pop()
        if len(pairs[0]) > PAIRS:
            half = len(pairs[0]) // 2
            waiting += [(level, [x[:half] for x in pairs]), (level, [x[half:] for x in pairs])]
            continue
        size_b = pairs[3] - pairs[2]
        few = (pairs[1] - pairs[0]) * size_b
        leaf = few <= LEAF
        if leaf.any():
            few = few[leaf]
            which = np.repeat(np.flatnonzero(leaf), few)
            inside = np.arange(len(which)) - np.repeat(np.cumsum(few) - few, few)
            a, b = pairs[0][which] + inside // size_b[which], pairs[2][which] + inside % size_b[which]
            linked = (np.bitwise_count(prints[a] ^ prints[b]) <= budget) & ((pairs[0][which] != pairs[2][which]) | (a < b))
            yield a[linked], b[linked]
        if not leaf.all():
            if level not in ones:
                ones[level] = np.append(0, np.cumsum((prints >> np.uint64(63 - level)) & np.uint64(1), dtype=np.int64))
            waiting.append((level + 1, _open_pairs(*(x[~leaf] for x in pairs), ones[level], budget)))


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For links between n places, the smallest place that each can reach."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _join_nodes(budget: int):
    """From rows sorted by node pair, side and fingerprint: edges that join all linked ones."""
    def join(table: pa.Table) -> pa.RecordBatch:
        key, side, codes = (table.column(c).to_numpy() for c in ("pair", "side", "code"))
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (side[1:] != side[:-1])))
        ends = np.append(starts[1:], len(key))
        second = np.append(key[starts][1:] == key[starts][:-1], False)  # followed by the other node of the pair
        alone = (side[starts] == 0) & (ends - starts > 1)  # a node paired with itself
        here = np.flatnonzero(second)
        nodes = np.concatenate([np.stack([starts[here], ends[here], starts[here + 1], ends[here + 1]], 1),
                                np.stack([starts, ends, starts, ends], 1)[alone]])
        label = np.arange(len(key))
        # Signed numbers lie in the order of the trie once their first bit is turned over.
        for a, b in trie_links(codes.view(np.uint64) ^ np.uint64(1 << 63), nodes, budget):
            label = forest(np.append(a, np.arange(len(key))), np.append(b, label), len(key))
        tied = label != np.arange(len(key))
        return pa.RecordBatch.from_arrays([pa.array(codes[tied]), pa.array(codes[label[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                key = table.column("pair").to_numpy()
                whole = int(np.searchsorted(key, key[-1]))  # the last pair may go on in the next batch
                if whole:
                    yield join(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield join(pa.Table.from_batches(held))
    return run


def subtree_rows(codes: DataFrame, budget: int = BUDGET, subtree: int = SUBTREE) -> DataFrame:
    """Deal distinct fingerprints (``code``) to pairs of trie nodes: ``pair, side, code``.

    Any two that link share a pair.  ``side`` is 0 in a node that is paired
    with itself, else 1 or 2.
    """
    width = math.ceil(64 / (budget + 1))
    blocks = [F.shiftrightunsigned(F.shiftleft("code", i * width), 64 - min(width, 64 - i * width))
              for i in range(budget + 1)]
    entries = codes.select("code", F.posexplode(F.array(*blocks)).alias("block", "value")).select(
        "code", F.xxhash64("block", "value").alias("root"))
    limit = max(subtree, int(SUBTREE_SHARE * (budget + 1) * codes.count()))
    bits = [F.sum(F.shiftrightunsigned("code", i).bitwiseAND(F.lit(1))) for i in range(64)]
    crowded = entries.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
    crowded = stored(crowded, "crowded-subtrees")
    # No more than 1 / SUBTREE_SHARE subtrees can hold that share of all entries, so their list is small.
    evenness = F.array_sort(F.array(*[F.struct(F.abs(bit / F.count(F.lit(1)) - 0.5).alias("off"), F.lit(i).alias("bit"))
                                      for i, bit in enumerate(bits)]))
    depth = F.least(F.ceil(F.log2(F.first("n") / limit)) + 1, F.lit(12)).cast("int")
    cuts = stored(entries.join(F.broadcast(crowded), "root").groupBy("root")
                  .agg(F.slice(evenness, F.lit(1), depth).alias("cuts")), "subtree-cuts")
    node = F.expr("aggregate(cuts, 0L, (path, cut) -> path * 2 + (shiftrightunsigned(code, cut.bit) & 1L))")
    others = F.expr(f"filter(sequence(0L, shiftleft(1L, size(cuts)) - 1L), apart -> bit_count(apart) <= {budget})")
    dealt = entries.join(F.broadcast(cuts), "root").select("root", "code", node.alias("node"), F.explode(others).alias("apart"))
    other = F.col("node").bitwiseXOR(F.col("apart"))
    side = F.when(F.col("apart") == 0, 0).when(F.col("node") < other, 1).otherwise(2)
    whole = entries.join(F.broadcast(cuts), "root", "left_anti").select(F.col("root").alias("pair"), F.lit(0).alias("side"), "code")
    return whole.unionAll(dealt.select(F.xxhash64("root", F.least("node", other), F.greatest("node", other)).alias("pair"),
                                       side.alias("side"), "code"))


def linked_codes(codes: DataFrame, budget: int = BUDGET, subtree: int = SUBTREE) -> DataFrame:
    """Edges ``a, b`` that put all distinct fingerprints which link into one component."""
    return (subtree_rows(codes, budget, subtree).repartition("pair").sortWithinPartitions("pair", "side", "code")
            .mapInArrow(_join_nodes(budget), "a long, b long"))


def near_copies(docs: DataFrame, width: int = WIDTH, budget: int = BUDGET, subtree: int = SUBTREE) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``budget`` bits, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, fingerprint, component_id`` with one row per input row.  A text
    with fewer words than ``width`` has its whole sequence as its one shingle.
    Texts without words, null ones too, have the fingerprint zero and link like
    any other.  ``component_id`` is the smallest id of the group; a null id
    names only groups that have no other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    coded = stored(rows.mapInArrow(fingerprint_texts(width, SEED), "doc_id long, code long"), "fingerprints")
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    groups = components(linked_codes(codes.select("code"), budget, subtree))
    found = groups.withColumnRenamed("node", "code").join(codes.select("code", "low"), "code")
    lowest = found.groupBy("component").agg(F.min("low").alias("group_low"))
    labels = codes.join(found.select("code", "component").join(lowest, "component"), "code", "left").select(
        "code", "n", F.coalesce("group_low", "low").alias("component_id"))
    labels = stored(labels, "fingerprint-groups")
    # A fingerprint that very many documents share would send them all to one task, so its label goes to them.
    # There are at most 1 / SUBTREE_SHARE of these.
    common = labels.where(F.col("n") > int(SUBTREE_SHARE * coded.count())).drop("n")
    labelled = coded.join(F.broadcast(common), "code").unionByName(
        coded.join(F.broadcast(common), "code", "left_anti").join(labels.drop("n"), "code"))
    return labelled.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark, tables: str) -> DataFrame:
    """Groups of near-copies among all documents, by the fingerprints of their three-word shingles."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
