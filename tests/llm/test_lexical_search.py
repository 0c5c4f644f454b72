"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from showpulse.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _rank(docs, items, top):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    df = Counter(t for _, terms in counted for t in terms)
    n_docs, total = len(counted), sum(sum(terms.values()) for _, terms in counted)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(_terms(text))
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, tf in counted:
            m = 50 + 50 * sum(tf.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
                        for t in terms if t in tf)
            if score:
                scores.append((-score, doc_id is None, doc_id))
        yield from ((item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:top]))


def _check(spark, docs, items, top=5, **options):
    found = search(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3),
                   spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, term string"), top, **options).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_rank(docs, items, top), key=repr)
    return found


def test_ranks_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(200)] + ["É", "é", "Ab-Cd"]
    share = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, share, k=rng.choice([1, 5, 40, 400])))) for i in range(400)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "--"), (None, "w5 w6 w7 w190"), (2003, "w1 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(40)] + [(50, None), (51, "unheard"), (52, "w3"), (52, "w4"), (None, "w190 w191")]
    found = _check(spark, docs, items)
    assert {r.item_id for r in found} == {i for i, _ in items} - {50, 51}
    _check(spark, docs, items, top=70, block_terms=60)


def test_empty_tables(spark):
    docs, items = [(1, "some words")], [(1, "some")]
    assert len(_check(spark, docs, items)) == 1
    assert _check(spark, docs, []) == _check(spark, [], items) == []
