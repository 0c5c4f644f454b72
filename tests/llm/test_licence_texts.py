"""Licences in full, file headers and identifiers, and a comparison with plain search for every key phrase."""

import re

import numpy as np

from showpulse.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software"""
GPL = """it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def labels(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licences.scan_licences(rows).collect()}


def test_full_texts_headers_and_identifiers(spark):
    texts = {MIT: "mit", GPL: "gpl-3", "# SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3",
             "SPDX-License-Identifier: BSD-3-Clause": "bsd", "spdx license": "", "permission is hereby granted": ""}
    got = labels(spark, texts)
    assert [got[i].labels for i in range(len(texts))] == list(texts.values())
    assert all(r.n_base == 0 and r.base_labels == "" and r.first_word is None for r in got.values())
    assert got[0].score == got[1].score == 1.0


def test_places_equal_plain_search(spark):
    """Texts are made up of whole and broken key phrases in random order."""
    rng = np.random.default_rng(2)
    phrases = [phrase for _, _, phrase in licences.TEMPLATES]
    parts = [*phrases, *(p.rsplit(" ", 1)[0] for p in phrases), "a file", "the", "license"]
    texts = [" ".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(150)]
    got = labels(spark, texts)
    for i, text in enumerate(texts):
        held = {label for label, _, phrase in licences.TEMPLATES if f" {phrase} " in f" {text} "}
        starts = [text[:m.start()].count(" ") for phrase in licences.BASE_PHRASES
                  for m in re.finditer(rf"(?<![^ ])(?={phrase}(?: |$))", text)]
        assert got[i].labels == ",".join(sorted(held))
        assert (got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(starts), min(starts, default=None), max(starts, default=None))
