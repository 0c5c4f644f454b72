"""Long texts that have nothing to do with each other do not crowd one cluster."""

import random

import numpy as np

from showpulse.llm import similar_sets


def test_sketches_tell_long_sets_apart():
    rng = np.random.default_rng(1)
    for size in (50, 1024, 1025, 30_000):
        a, b = rng.integers(0, 1 << 63, (2, size)).astype(np.uint64)
        near = np.concatenate([a[:-size // 20], b[:size // 20]])
        sketches = [np.frombuffer(similar_sets.sketch(s), np.uint64) for s in (a, b, near)]
        shortest = min(map(len, sketches))
        x, y, z = (similar_sets.folded(s, shortest) for s in sketches)
        assert np.bitwise_count(x ^ y).sum() > 0.625 * size  # further apart than any two that are kept together
        assert np.bitwise_count(x ^ z).sum() <= 2 * -(-size // 20)


def test_long_texts_and_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 3)
    rng = random.Random(4)
    texts = []
    for length in [40] * 8 + [2500] * 8:
        words = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(4):
            texts.append(" ".join(words))
            for _ in range(max(1, length // 80)):
                words[rng.randrange(length)] = "new"
    sets = [{tuple(t.split()[i:i + 4]) for i in range(len(t.split()) - 3)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in similar_sets.similar_groups(docs).collect()} == dict(enumerate(group))
    assert len(set(group)) < len(texts)
