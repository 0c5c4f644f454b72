"""Find licence notices in whole texts by their rarest words and where these stand.

A template is a notice as a list of words, a part of which is its key phrase.
The index holds, for each template, the two words of its key phrase that fewest
documents contain, with their places in the phrase.  A file's words are looked
up in the index; where both words of a template agree on a start, the key phrase
is compared word by word.  Everything happens within a row, so the
only shuffle is the count of documents for each licence word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Label, notice, and the key phrase that must stand in it word by word.
TEMPLATES = [
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    # The opening words of licences that files carry in full.
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the rights "
     "to use copy modify merge publish distribute sublicense and or sell copies of the software",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software released into the public domain"),
    # The notices that the GNU licences ask for at the top of each file.
    *((f"{short}-{version}", f"under the terms of the {name} as published by the free software foundation either version {version} of "
       "the license or at your option any later version",
       f"{name} as published by the free software foundation either version {version}")
      for short, name, version in (("gpl", "gnu general public license", 2), ("gpl", "gnu general public license", 3),
                                   ("lgpl", "gnu lesser general public license", 3),
                                   ("agpl", "gnu affero general public license", 3))),
]
# SPDX identifiers as words, and the label that each stands for.
IDENTIFIERS = {
    "mit": "mit", "apache 2 0": "apache-2", "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 3 0": "lgpl-3", "agpl 3 0": "agpl-3",
    "mpl 2 0": "mpl-2", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "isc": "isc", "unlicense": "unlicense",
    "cc by nc 4 0": "cc-by-nc", "cc by sa 4 0": "cc-by-sa",
}
TEMPLATES += [(label, *[f"spdx license identifier {name}"] * 2) for name, label in IDENTIFIERS.items()]
# Key phrases whose places are counted and reported.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """The words of a text: runs of a-z, 0-9 and all characters beyond ASCII, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD), F.lit(0))


def document_counts(docs: DataFrame) -> dict[str, int]:
    """In how many documents each word of a key phrase stands."""
    vocabulary = sorted({w for _, _, phrase in TEMPLATES for w in phrase.split()})
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), text_words(F.col("text")))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict.fromkeys(vocabulary, 0) | {r.word: r.n for r in counts}


def rare_postings(counts: dict[str, int]) -> list[tuple[str, int, int, str, int]]:
    """For each template the rarest word of its key phrase, the template's number, the word's place, and
    the second rarest word with its place."""
    postings = []
    for number, (_, _, phrase) in enumerate(TEMPLATES):
        places = {w: i for i, w in reversed(list(enumerate(phrase.split())))}
        first, second = sorted(places, key=lambda w: (counts[w], w))[:2]
        postings.append((first, number, places[first], second, places[second]))
    return postings


def _quoted(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def licence_places(docs: DataFrame) -> DataFrame:
    """Add ``words`` and ``places`` (label, start, whether a base phrase, share of the notice found) to ``doc_id`` of each row."""
    postings = rare_postings(document_counts(docs))
    rare = sorted({p[0] for p in postings})
    lists = [[f"struct({t} AS t, {at} AS at, '{second}' AS second, {second_at} AS second_at)"
              for w, t, at, second, second_at in postings if w == word] for word in rare]
    index = "map(" + ", ".join(f"'{w}', array({', '.join(entries)})" for w, entries in zip(rare, lists)) + ")"
    templates = "array(" + ", ".join(
        f"struct('{label}' AS label, {_quoted(phrase.split())} AS phrase, {_quoted(notice.split())} AS notice, "
        f"{notice[:notice.index(phrase)].count(' ')} AS lead, {phrase in BASE_PHRASES} AS base)" for label, notice, phrase in TEMPLATES) + ")"
    steps = {
        "seen": f"filter(transform(words, (w, i) -> struct(w, i)), x -> array_contains({_quoted(rare)}, x.w))",
        "votes": f"flatten(transform(seen, x -> transform({index}[x.w], p -> struct(x.i - p.at AS start, p AS p))))",
        "agreed": "filter(votes, v -> v.start >= 0 AND get(words, v.start + v.p.second_at) <=> v.p.second)",
        "whole": "filter(transform(agreed, v -> struct(v.start AS start, templates[v.p.t] AS m)), "
                 "c -> slice(words, c.start + 1, size(c.m.phrase)) = c.m.phrase)",
        "places": "transform(whole, c -> struct(c.m.label AS label, CAST(c.start AS BIGINT) AS start, c.m.base AS base, "
                  "size(filter(transform(c.m.notice, (w, i) -> get(words, c.start - c.m.lead + i)"
                  " <=> w), same -> same)) / size(c.m.notice) AS share))",
    }
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_words(F.col("text")).alias("words"))
    has_rare = f"arrays_overlap(words, {_quoted(rare)})"
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    rows = rows.withColumn("words", F.expr(f"IF({has_rare}, words, array())")).withColumn("templates", F.expr(templates))
    for name, step in steps.items():
        rows = rows.withColumn(name, F.expr(step))
    return rows.select("doc_id", "n_words", "places")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs(doc_id, text)``.

    Returns the number of words, the places of the base phrases (``n_base``,
    ``first_word``, ``last_word``, ``base_labels``), all ``labels``, and a
    ``score``: the largest share of a notice's words that stand around a key
    phrase as the template has them, 0 without a notice.  Null and empty texts
    have no words; repeated rows and null ids stay as they are.
    """
    base = "filter(places, p -> p.base)"
    labels = "array_join(array_sort(array_distinct(transform({}, p -> p.label))), ',')"
    return licence_places(docs).withColumn("base", F.expr(base)).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.expr("array_min(transform(base, p -> p.start))").alias("first_word"),
        F.expr("array_max(transform(base, p -> p.start))").alias("last_word"),
        F.expr(labels.format("base")).alias("base_labels"), F.expr(labels.format("places")).alias("labels"),
        F.expr("coalesce(array_max(transform(places, p -> p.share)), 0D)").cast("double").alias("score"))


def document_licences(spark, tables: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(spark.read.parquet(f"{tables}/documents.parquet"))
