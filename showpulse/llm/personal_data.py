"""Find personal data in whole texts, and more of it by the words that introduce it.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They seed a search for identifiers of unknown form: what stands after a name
and a colon or equals sign ("contact: ...") is an instance of the pattern that
the name makes.  Patterns and instances form a graph.  A pattern is as reliable
as its instances are on average, an instance as its patterns, and seeds are
certain.  After a few rounds, patterns with enough seeds and a high score turn
all their instances into personal data.

A match's place is the length of what lies before it, which ``split`` gives
with the same expression.  Expressions take runs whole (``++``) and begin where
a run or the previous match ends, so time stays linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from showpulse.llm.components import stored

_LOCAL = r"A-Za-z0-9._%+-"
# Kind, expression, a character every match holds, and what a match must fulfil.
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
KINDS = [
    ("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".",
     "forall(split(m, '[.]'), p -> lpad(trim(LEADING '0' FROM p), greatest(3, length(trim(LEADING '0' FROM p))), '0')"
     " <= '255' AND length(trim(LEADING '0' FROM p)) <= 3)"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", "",
     f"length({_DIGITS}) BETWEEN 13 AND 19 AND luhn_check({_DIGITS})"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", f"length({_DIGITS}) BETWEEN 9 AND 15"),
]
# A name, a colon or equals sign, and a value with a digit or @ near its start.  The value goes on over spaces and
# brackets while groups with digits follow that do not introduce a value themselves.
_VALUE = r"A-Za-z0-9@._%+/~#&-"
_LEAD = r"\x20?[:=]\x20?[\x22'(<\[]?"
INTRODUCED = (rf"(?<![A-Za-z])[A-Za-z]{{2,24}}+{_LEAD}(?=[A-Za-z._%+-][A-Za-z._%+/~#&-]*+[0-9@]|[0-9@]|[A-Z]{{1,4}}\x20[0-9])"
              rf"[{_VALUE}]++(?:[\x20()\[\]]{{1,3}}+(?:[A-Z]{{1,4}}\x20)?(?=[A-Za-z+.-]*+[0-9])[{_VALUE}]++(?!\x20?[:=]))*+")
INTRODUCTION = rf"^[A-Za-z]+{_LEAD}"
LEAST_VALUE = 6
ROUNDS = 3
LEAST_SEEDS = 3
RELIABLE = 0.6


def _spans(kind: str, pattern: str, valid: str) -> str:
    """Spans (start, end, match) of all matches of ``text`` that are valid, as SQL."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return (f"aggregate(arrays_zip(regexp_extract_all(text, '{quoted}', 0), "
            f"transform(split(text, '{quoted}', -1), p -> length(p))), "
            "struct(0 AS at, CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, m: STRING>>) AS found), "
            "(a, x) -> struct(a.at + x.`1` + coalesce(length(x.`0`), 0) AS at, "
            f"IF(x.`0` IS NULL OR NOT exists(array(x.`0`), m -> {valid}), a.found, array_append(a.found, "
            "struct(a.at + x.`1` AS start, a.at + x.`1` + length(x.`0`) AS end, x.`0` AS m))) AS found), a -> a.found)")


def _text(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("text", text)


def base_spans(docs: DataFrame) -> DataFrame:
    """Add one column of spans for each kind to rows with a ``text``."""
    for kind, pattern, mark, valid in KINDS:
        empty = "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, m: STRING>>)"
        there = f"contains(text, '{mark}')" if mark else "text RLIKE '[0-9][ -]?[0-9]'"
        docs = docs.withColumn(kind, F.expr(f"IF({there}, {_spans(kind, pattern, valid)}, {empty})"))
    return docs


def introduced_values(docs: DataFrame) -> DataFrame:
    """Values that a name introduces: the row's key, ``pattern``, ``value``, ``start``, ``end``, ``seed``."""
    found = docs.where("text RLIKE '[:=]'").select("row_key", F.explode(F.expr(_spans("", INTRODUCED, "true"))).alias("s"))
    lead = F.regexp_extract("s.m", INTRODUCTION, 0)
    rows = found.select("row_key", F.lower(F.regexp_extract("s.m", "^[A-Za-z]+", 0)).alias("pattern"),
                        F.expr("s.m").alias("m"), F.length(lead).alias("lead"), "s.start", "s.end")
    # A full stop or the like after the value is not part of it.
    rows = rows.select("row_key", "pattern", F.expr("trim(TRAILING '._%+/~#&-' FROM substring(m, lead + 1))").alias("value"),
                       (F.col("start") + F.col("lead")).alias("start"))
    rows = rows.withColumn("end", F.col("start") + F.length("value")).where(F.length("value") >= LEAST_VALUE)
    forms = [f"exists(array(regexp_extract(value, '^(?:{p.replace(chr(92), chr(92) * 2)})', 0)), m -> m != '' AND {v})"
             for _, p, _, v in KINDS]
    return rows.withColumn("seed", F.expr(" OR ".join(forms)))


def reliable_patterns(values: DataFrame) -> DataFrame:
    """Score the graph of patterns and values; return the patterns that can be relied on."""
    links = stored(values.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "patterns")
    scored = links.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("trust").alias("score"), F.count_if("seed").alias("seeds"))
        trust = (links.join(patterns, "pattern").groupBy("value")
                 .agg(F.max("seed").alias("known"), F.avg("score").alias("score"))
                 .select("value", F.when(F.col("known"), 1.0).otherwise(F.col("score")).alias("trust")))
        scored = links.join(trust, "value")
    return patterns.where((F.col("score") >= RELIABLE) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``email, ip, card, phone, other``: arrays of spans (start, end, m) in code points, end exclusive.

    ``other`` holds identifiers found by their introduction alone.  A null text
    counts as empty.  All columns of ``docs`` stay but for ones of these names;
    rows that repeat stay repeated.
    """
    keyed = _text(docs).withColumn("row_key", F.xxhash64("text"))
    values = stored(introduced_values(keyed.select("row_key", "text")), "introduced")
    found = (values.where("NOT seed").join(reliable_patterns(values), "pattern").groupBy("row_key")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end", F.col("value").alias("m")))).alias("other")))
    return base_spans(keyed).join(found, "row_key", "left").drop("row_key")


def _joined(kinds: list[str]) -> Column:
    parts = [f"transform({k}, s -> concat_ws(':', '{k}', s.start, s.end))" for k in kinds]
    return F.expr(f"array_join(concat({', '.join(f'coalesce({p}, array())' for p in parts)}), ',')")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the personal data of each row of ``docs(doc_id, text)``."""
    kinds = [k[0] for k in KINDS]
    found = find_personal_data(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(_joined(kinds).cast("binary"), 256).alias("base_sha256"),
                        _joined([*kinds, "other"]).alias("spans"))


def masked_text() -> Column:
    """The text with every span that :func:`find_personal_data` added replaced by its kind in brackets."""
    kinds = [*(k[0] for k in KINDS), "other"]
    spans = ", ".join(f"transform(coalesce({k}, array()), s -> struct(s.start AS start, s.end AS end, '{k}' AS kind))"
                      for k in kinds)
    return F.expr(
        f"aggregate(array_sort(concat({spans})), struct('' AS done, 0 AS at), (a, s) -> IF(s.end <= a.at, a, "
        "struct(concat(a.done, substring(text, a.at + 1, greatest(s.start - a.at, 0)), '[', s.kind, ']') AS done, "
        "s.end AS at)), a -> concat(a.done, substring(text, a.at + 1)))")


def document_personal_data(spark, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(spark.read.parquet(f"{tables}/documents.parquet"))
