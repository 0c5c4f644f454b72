"""Repeated passages are reported from their first to their last byte; the texts are made up for this test."""

import random

from showpulse.llm.repeated_passages import repeated_passages


def test_passages_run_to_the_exact_ends_of_the_match(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    rows, wanted = [], set()
    for i in range(0, 80, 2):
        passage = f" {letters(330 if i else 3000)} "
        for doc, (before, after) in ((i, "QR"), (i + 1, "ST")):  # letters that differ next to the passage
            start = rng.randrange(100, 400)
            rows.append((doc, letters(start - 1) + before + passage + after + letters(200)))
            wanted.add((doc, start, start + len(passage), doc == i))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.start, r.end, r.kept) for r in repeated_passages(frame).collect()} == wanted
