"""Fill-in-the-middle texts against a plain version, and restored from their output."""

import hashlib
import re

from showpulse.llm.fill_in_middle import fill_in_middle, restore_texts

SCHEMA = "doc_id long, text string, output string, form string"


def _plain(doc_id, text, sentinels=("<P>", "<S>", "<M>"), rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    hexed = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(hexed[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in sentinels) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    p, s, m = sentinels
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return len(lines), "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


def _check(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)
    found = restore_texts(fill_in_middle(docs, **options), options.get("sentinels", ("<P>", "<S>", "<M>"))).collect()
    assert len(found) == len(rows)
    texts = sorted((r.doc_id is None, r.doc_id or 0, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in found)
    assert texts == sorted((i is None, i or 0, *_plain(i, t, **options), t or "") for i, t in rows)
    for r in found:
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest()
    return found


def test_forms_and_round_trip(spark):
    texts = ["", None, "\n", "\n\n\n", "one line", "é\nü𝄞\nlast", "ends\n", "a <S> inside\nb\nc", "x<\nP>\ny", "<\nS\n>\n" * 5,
             "line of some length\n" * 120_000]
    found = _check(spark, [(i, t) for i, t in enumerate(texts * 6)] + [(3, texts[3]), (3, texts[3]), (None, "p\nq\nr")])
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_other_rate_and_sentinels(spark):
    rows = [(i, f"{i}\n<P>\nz\n") for i in range(60)]
    found = _check(spark, rows, rate=50, suffix_first=0, sentinels=("[pre]", "[suf]", "[mid]"))
    assert {r.form for r in found} == {"plain", "psm"}


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0
