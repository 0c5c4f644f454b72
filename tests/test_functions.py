"""Column expressions and small operators against brute-force Python versions."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from showpulse.functions import glob, periods
from showpulse.functions.payloads import payload_elements


def _glob_match(text, pattern):
    """Brute force: * any run, ? one character, everything else literal."""
    if pattern is None:
        return True
    regex = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern)
    return re.fullmatch(regex, text, flags=re.S) is not None


def test_glob_matches_case_sensitively_and_literally(spark):
    week = "recsvc:popularity:curated:2024-01-08:2024-01-14"
    keys = [f"{week}:global", f"{week}:501", f"{week}:50", f"{week.upper()}:501", "task-meta-7f", "task_meta_7f",
            "session:100%", "session:100x", "session:[ab]", "session:a", "session:!", ""]
    patterns = [f"{week}:*", f"{week}:5??", "*:global", "task?meta?7f", "task_meta_7f", "session:100%", "session:[ab]",
                "session:?", "TASK*", "*", "", None]
    df = spark.createDataFrame([(k, p) for k in keys for p in patterns], "k string, p string")
    got = {(r.k, r.p): r.m for r in df.select("k", "p", glob.matches_glob(F.col("k"), F.col("p")).alias("m")).collect()}
    for k in keys:
        for p in patterns:
            assert got[(k, p)] == _glob_match(k, p), (k, p)
    for p in patterns[:-1]:
        lit = {r.k for r in df.where(glob.matches_glob(F.col("k"), p)).select("k").distinct().collect()}
        assert lit == {k for k in keys if got[(k, p)]}


@pytest.mark.parametrize("text,valid", [
    ("2024-01-08", True), ("2024-01-08 00:00:00", True), ("2024-01-08T23:59:59", True),
    ("2024-02-30 00:00:00", False), ("last week", False), ("01/08/2024", False), ("2024-1-8", False),
    ("2024-01-08 24:00:00", False), ("", False), (None, False), ("2024-02-29", True), ("2023-02-29", False),
])
def test_bound_validation(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(periods.is_valid_bound("t").alias("v")).first()
    assert row.v is valid


def test_result_key_and_default_week(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", "2024-01-07 23:59:59", None),
                                ("2024-01-01T00:00:00", "2024-01-07", 0),
                                ("2024-01-01", None, 501)], "s string, e string, m int")
    keys = [r.k for r in df.select(periods.result_key("s", "e", "m").alias("k")).collect()]
    assert keys == ["recsvc:popularity:curated:2024-01-01:2024-01-07:global",
                    "recsvc:popularity:curated:2024-01-01T00:00:00:2024-01-07:global", None]
    req = spark.createDataFrame([(None, "", dt.datetime(2024, 1, 14, 23, 0)),
                                 ("2023-12-01 00:00:00", None, dt.datetime(2024, 1, 8, 0, 0))],
                                "s string, e string, at timestamp_ntz")
    start, end = periods.default_week_bounds("s", "e", "at")
    assert [tuple(r) for r in req.select(start, end).collect()] == [
        ("2024-01-08 00:00:00", "2024-01-14 23:59:59"), ("2023-12-01 00:00:00", "2024-01-14 23:59:59")]


def test_week_membership_excludes_the_last_fraction_of_sunday(spark):
    ts = [dt.datetime(2024, 1, 14, 23, 59, 59), dt.datetime(2024, 1, 14, 23, 59, 59, 500000),
          dt.datetime(2024, 1, 13, 23, 59, 59, 500000), dt.datetime(2024, 1, 8)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp_ntz")
    got = [(r.w, r.i) for r in df.select(periods.week_start("ts").alias("w"), periods.in_week("ts").alias("i")).collect()]
    monday = dt.date(2024, 1, 8)
    assert got == [(monday, True), (monday, False), (monday, True), (monday, True)]


def test_glob_translation_property(spark):
    from hypothesis import given, settings, strategies as st

    alphabet = st.sampled_from(list("ab:%_!*?"))
    cases = []

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from(list("ab:%_!")), max_size=6), st.text(alphabet=alphabet, max_size=5))
    def collect(text, pattern):
        cases.append((text, pattern))

    collect()
    df = spark.createDataFrame(cases, "k string, p string")
    got = df.select("k", "p", glob.matches_glob(F.col("k"), F.col("p")).alias("m")).collect()
    for r in got:
        assert r.m == _glob_match(r.k, r.p), (r.k, r.p)


def test_first_delivery_ties_break_by_columns_nulls_first(spark):
    from showpulse import schemas
    from showpulse.plans.log_quality import first_deliveries

    t = dt.datetime(2024, 1, 1)
    late = dt.datetime(2024, 1, 2)
    rows = [
        (1, "b", "s", 5, 1, 1000, t, "ip", 1, t),
        (1, None, "s", 9, 1, 1000, t, "ip", 1, t),      # same arrival, NULL device sorts first
        (1, "a", "s", 1, 1, 1000, t, "ip", 1, late),    # later re-delivery
        (2, "x", None, 1, 1, 1000, t, "ip", 1, late),
        (2, "x", "s", 1, 1, 1000, t, "ip", 1, t),       # earliest copy wins
        (3, "y", "s", 1, 1, 1000, t, None, None, t),
        (3, "y", "s", 1, 1, 1000, t, None, None, t),    # exact copy
    ]
    got = {r.event_id: tuple(r) for r in first_deliveries(spark.createDataFrame(rows, schemas.PLAY_LOG)).collect()}
    assert got == {1: rows[1], 2: rows[4], 3: rows[5]}


@pytest.mark.parametrize("text,elements", [
    ("[1]]", None), ("[1]] junk", None), ("[1]}", None), ("[1],[2]", None), ('[1],"x":[2]', None), (" [1, 2]\n", 2), ("[]", 0),
    ('[{"a": 1, "a": 2}]', 1), ("null", None), ("", None), (None, None),
])
def test_only_whole_json_arrays_have_elements(spark, text, elements):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row = spark.createDataFrame([(text,)], "payload string").select(payload_elements("payload").alias("e"))
    assert row.select(F.when(F.col("e").isNotNull(), F.size("e"))).first()[0] == elements
