"""Fingerprints and their groups against plain versions."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from showpulse.llm import fingerprints
from showpulse.llm.fingerprints import linked_codes, near_copies, trie_links


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _groups(codes, budget=3):
    """The first place that each code can reach."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= budget and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"Word{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 30, 300]))) for _ in range(60)]
    texts += [t + " more" for t in texts[:30]] + texts[:10] + ["", None, " \n ", "É é", "é É", "a " * 60_000]
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "found nowhere else", "clash")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    codes = [_fingerprint(r[1]) for r in rows]
    ids = [r[0] for r in rows]
    group = _groups(codes)
    lowest = [min((i for i, g in zip(ids, group) if g == own and i is not None), default=None) for own in group]
    expected = [(i, f"{c:016x}", low) for i, c, low in zip(ids, codes, lowest)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_crowded_subtrees_lose_no_link(spark):
    """Codes around one centre crowd the same subtrees, which are cut into pairs of nodes."""
    rng = np.random.default_rng(3)
    flips = (np.uint64(1) << rng.integers(0, 64, (600, 6)).astype(np.uint64))
    codes = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ np.uint64(0xF0F0_1234_5678_9ABC))
    edges = linked_codes(spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long"), subtree=20).collect()
    place = {int(c): i for i, c in enumerate(codes.view(np.int64))}
    joined = fingerprints.forest(np.array([place[e.a] for e in edges]), np.array([place[e.b] for e in edges]), len(codes))
    assert joined.tolist() == _groups([int(c) for c in codes])


def test_trie_finds_each_link_once(monkeypatch):
    monkeypatch.setattr(fingerprints, "PAIRS", 64)
    rng = np.random.default_rng(4)
    codes = np.unique(rng.integers(0, 1 << 14, 900).astype(np.uint64) << np.uint64(25))
    whole, cut = len(codes), len(codes) // 3
    nodes = np.array([[0, cut, 0, cut], [0, cut, cut, whole]])
    found = [pair for a, b in trie_links(codes, nodes, 2) for pair in zip(a.tolist(), b.tolist())]
    expected = {(i, j) for i in range(cut) for j in range(i + 1, whole) if int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert len(found) == len(set(found)) and set(found) == expected


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
