"""Document operators against brute force on small rows made up for these tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from showpulse.llm import (decontamination, licences, personal_data, quality, repeated_passages, sharding, similar_sets,
                           token_codec, toxicity)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mir", "sten", "vu") for b in ("ra", "to", "nel", "dis", "é", "qu")]
SCHEMA = "doc_id long, text string, score string, email string"


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Near copies in several degrees, odd texts, repeated rows and a null id."""
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One two"), (6, "x" * 5000), (7, "x" * 5000), (None, "one two")]
    for base in range(6):
        words = _prose(rng, 60 + 40 * base).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            rows.append((100 * (base + 1) + copy, " ".join(changed)))
    return rows + rows[-3:]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "e") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def _shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_groups_are_the_components_of_all_pairs(docs, no_docs, texts):
    sets = [_shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((i for (i, _), own in zip(texts, group) if own == g and i is not None), default=None) for g in group}
    want = sorted(((i, len(s), ids[g]) for (i, _), s, g in zip(texts, sets, group)), key=repr)
    got = [tuple(r)[:3] for r in similar_sets.similar_groups(docs).collect()]
    assert sorted(got, key=repr) == want
    assert similar_sets.similar_groups(no_docs).count() == 0


def test_linked_sets_always_share_an_index_entry():
    rng = np.random.default_rng(2)
    for size in (1, 3, 7, 12, 13, 30, 77, 150, 400, 2500):
        for _ in range(20):
            base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            gone = int(rng.integers(0, size * 15 // 100 + 1))
            other = np.unique(base[gone:])
            base = np.unique(base)
            if 100 * len(other) >= 85 * len(base):
                a, b = (set(similar_sets.index_entries([s], 85)[0].tolist()) for s in (base, other))
                assert a & b, (size, gone)


def test_benchmark_items_are_found_by_exact_containment(spark, docs, no_docs, texts):
    items = [(1, texts[20][1][:180]), (2, "one two"), (3, None), (4, ""), (5, "never seen words stand in here"),
             (6, " ".join(texts[30][1].split()[:40] + ["odd"]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    want = []
    for doc_id, text in texts:
        for item, passage in items:
            width = min(5, len(words(passage)))
            a, b = ({tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if width else set()
                    for w in (words(passage), words(text)))
            if a and 100 * len(a & b) >= 80 * len(a):
                want.append((doc_id, item))
    found = decontamination.benchmark_overlaps(docs, benchmark)
    assert sorted(((r.doc_id, r.item_id) for r in found.collect()), key=repr) == sorted(want, key=repr) != []
    assert decontamination.benchmark_overlaps(no_docs, benchmark).count() == 0


def test_licence_phrases_stand_word_by_word(spark, no_docs):
    rows = [(1, None), (2, ""), (3, "Under the MIT License, under the mit license"), (4, "CC BY-NC 4.0; cc by"),
            (5, "the mit license"), (6, "GNU General Public License, version 3"), (None, "Apache License, Version 2.0"),
            (8, "under the mit license " * 3000)]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[3].last_word, got[3].base_labels) == (8, 2, 0, 4, "mit")
    assert (got[4].n_base, got[4].first_word, got[4].labels) == (1, 0, "cc-by-nc")
    assert (got[5].n_base, got[5].first_word, got[5].score, got[1].n_words) == (0, None, 0.0, 0)
    assert (got[6].base_labels, got[6].labels, got[None].labels, got[8].n_base) == ("", "gpl-3", "apache-2", 3000)
    assert licences.scan_licences(no_docs).count() == 0


def test_personal_data_by_form_and_by_introduction(spark, no_docs):
    rows = [(1, None), (2, "a@b.c_d@e.f x@y"), (3, "1.2.3.4.5.6.7.8 1.2.3.256"), (4, "4111 1111 1111 1111, +1 (212) 555-0100"),
            (5, "9" * 20000)]
    rows += [(10 + i, f"contact: user{i}@mail.example. contact: {v} size: 1234567") for i, v in
             enumerate(["m1@mail.example", "m2@mail.example", "ID-20417"])]
    found = {r.doc_id: r for r in personal_data.personal_data_report(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[2].spans == "email:0:5,email:5:11"
    assert (found[3].n_ip, found[4].n_card, found[4].n_phone, found[5].n_card) == (2, 1, 1, 0)
    assert found[12].spans == "email:9:27,other:38:46"
    assert personal_data.personal_data_report(no_docs).count() == 0


def test_repeated_passages_survive_insertions(spark, no_docs):
    rng = random.Random(8)
    shared = _prose(rng, 60)
    rows = [(i, f"{_prose(rng, 50 + 7 * i)} {shared} {_prose(rng, 40)}") for i in range(4)]
    rows += [(9, _prose(rng, 300)), (10, None), (11, ""), (None, shared)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(frame).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3}
    text = dict(rows)
    assert all(text[r.doc_id].encode()[r.start:r.end].decode("utf-8", "ignore").strip() in shared for r in found)
    assert {r.doc_id for r in found if r.kept} == {0}
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def test_shards_are_even_and_a_rebalance_moves_little(docs, no_docs, texts):
    rows = sharding.in_slots(docs)
    first = sharding.slot_map(rows, 4)
    placed = sharding.place(rows, first).collect()
    assert len(placed) == len(texts)
    sizes = [sum(r["size"] for r in placed if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in placed)
    for s in range(4):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    grown = sharding.slot_map(rows, 5, first)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, grown))
    assert {r.version for r in grown.collect()} == {2}
    assert sum(old[s] != new[s] for s in old) < len(old) / 2
    assert sharding.place(sharding.in_slots(no_docs), sharding.slot_map(sharding.in_slots(no_docs), 4)).count() == 0


def test_tokens_equal_the_library(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rng = random.Random(3)
    odd = ["a\x1cb\xa0c", "<|endoftext|> <|ENDOFTEXT|>.", "It's x!? 12. é.", "Σ ΑΣ", "".join(rng.choice("abéか1-") for _ in range(9000)),
           "".join(rng.choice(["tion", "the", "<|endoftext|>", "er"]) for _ in range(3000))]
    more = docs.sparkSession.createDataFrame([(900 + i, t, "", "") for i, t in enumerate(odd)], SCHEMA)
    rows = docs.unionAll(more)
    got = sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in token_codec.encode_texts(rows).collect()), key=repr)
    want = []
    for r in rows.collect():
        ids = whole.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id, ids, whole.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want, key=repr)
    assert token_codec.encode_texts(no_docs).count() == 0


def test_classifiers_tell_held_out_documents_apart(spark, docs, no_docs):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        junk, toxic = i % 4 == 0, i % 3 == 0
        words = _prose(rng, 80).split()
        if toxic:  # invented insults
            for w in ("grobnik", "smurt", "vlaxo", "drekkel"):
                words[rng.randrange(80)] = w
        rows.append((i, " ".join(w + "$$" if junk else w for w in words)))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(1000, None), (1001, ""), (None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (q, t) for i, q, t in labels}
    for at, scores in ((0, quality.quality_scores(frame, known)), (1, toxicity.toxicity_scores(frame, known))):
        found = scores.withColumn("own", F.crc32(F.col("doc_id").cast("string")) % 5).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
        held = [r for r in found if r.own == 0 and r.doc_id in truth]
        assert sum(r.predicted == truth[r.doc_id][at] for r in held) >= 0.95 * len(held)
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        assert scores(no_docs, known).count() == 0
        assert {r.score for r in scores(docs, known.limit(0)).collect()} == {0.5}
