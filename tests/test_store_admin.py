"""Store administration commands against a step-by-step simulation.

The keys and values below are made up for the test.
"""

import datetime as dt
import fnmatch
import re

from pyspark.sql import functions as F

from showpulse import schemas
from showpulse.plans import store_admin
from showpulse.sources import result_store
from tests.conftest import data_dir

T = dt.datetime(2024, 1, 1)


def _simulate(entries, commands):
    store = dict(entries)
    out = {}
    for cmd_id, op, arg, max_keys in sorted(commands):
        if op == "keys":
            if max_keys is not None and not 1 <= max_keys <= 10000:
                out[cmd_id] = ("invalid", None, None, None, None)
                continue
            regex = None if arg is None else "".join(
                ".*" if c == "*" else "." if c == "?" else re.escape(c) for c in arg)
            keys = sorted(k for k in store if regex is None or re.fullmatch(regex, k, re.S))
            out[cmd_id] = ("ok", keys[:max_keys] if max_keys else keys, None, None, None)
        elif op == "get":
            out[cmd_id] = ("ok", None, store[arg], None, None) if arg in store else ("not_found", None, None, None, None)
        elif op == "delete":
            out[cmd_id] = ("ok" if store.pop(arg, None) is not None else "not_found", None, None, None, None)
        elif op == "stats":
            size = sum(len(v.encode()) for v in store.values())
            out[cmd_id] = ("ok", None, None, len(store), round(size / 1048576, 2))
    return out, store


def test_commands_match_simulation(spark, tmp_path):
    # Made-up values under keys of the store's own forms.
    week = "recsvc:popularity:curated:2024-01-{:02d}:2024-01-{:02d}:{}"
    weeks = [week.format(d, d + 6, "global") for d in (1, 8, 15, 22)]
    entries = [(k, "x" * (n * 1500)) for n, k in enumerate(weeks, 1)] + [("task-meta-1a", "é" * 90), ("session:9", "v")]
    commands = [(1, "stats", None, None), (2, "keys", "recsvc:popularity:*", None), (3, "get", weeks[1], None),
                (4, "delete", weeks[1], None), (5, "get", weeks[1], None), (6, "delete", weeks[1], None),
                (7, "keys", "*:global", 2), (8, "keys", "task-meta-??", None), (9, "keys", "RECSVC:*", None),
                (10, "delete", "session:10", None), (11, "keys", None, 0), (12, "stats", None, None)]
    tables = tmp_path / "tables"
    tables.mkdir()
    spark.createDataFrame([(k, v, T) for k, v in entries], schemas.CACHE_ENTRIES).write.parquet(
        str(tables / "cache_entries.parquet"))
    spark.createDataFrame([(c, o, a, m, T) for c, o, a, m in commands], schemas.CACHE_COMMANDS).write.parquet(
        str(tables / "cache_commands.parquet"))
    store = result_store.create_store(spark, spark.read.parquet(str(tables / "cache_entries.parquet")))
    got = {r.cmd_id: (r.status, r["keys"], r.value, r.key_count, r.size_mib)
           for r in store_admin.run_cache_commands(spark, str(tables), store_dir=store).collect()}
    want, final = _simulate(entries, commands)
    assert got == want
    assert sorted(r.cache_key for r in result_store.read_store(spark, store).collect()) == sorted(final)


def test_pattern_join_equals_comparing_every_pair(spark):
    """Patterns with whole literal parts anywhere, only cut ones, none, empty parts and repeated rows."""
    keys = ["a:b:c", "a:b", "b", "ab:c", "a::c", ":", "", "b:b:b", "a:B:c", "a%:b_:c", "x:a:b:c:y"]
    patterns = ["*:b:*", "*:b:*", "a:*", "*:c", "?:b", "*b*", "*", "?", "a:?:c", "a::*", "*::*", "b", ":", "", "a%:*", "*:b_:c", "x*:b:c:?", "a*:c", None]
    asked = spark.createDataFrame(list(enumerate(patterns)), "cmd_id long, arg string")
    found = store_admin.glob_matches(asked, spark.createDataFrame([(k,) for k in keys], "cache_key string"))
    pairs = [(n, k) for n, p in enumerate(patterns) for k in keys if p is None or fnmatch.fnmatchcase(k, p)]
    assert sorted((r.cmd_id, r.cache_key) for r in found.collect()) == sorted(pairs)


def test_decoded_elements_and_validation(spark):
    tables = data_dir("sf0.01")
    decoded = store_admin.decode_payloads(spark, tables)
    entries = spark.read.parquet(f"{tables}/cache_entries.parquet")
    arrays = entries.where(F.expr("try_variant_get(try_parse_json(payload), '$', 'array<variant>') IS NOT NULL"))
    assert decoded.select("cache_key").distinct().count() <= arrays.count()
    total = arrays.select(F.sum(F.json_array_length("payload"))).first()[0]
    assert decoded.count() == total
    valid = {r.cache_key: r.valid for r in store_admin.validate_items(spark, tables).collect()}
    bad = {r.cache_key for r in entries.where(F.col("payload").isin("", "{bad", "[]", "null", "[1, 2]")).collect()}
    assert bad and not any(valid[k] for k in bad)


def test_commands_on_the_given_tables_match_simulation(spark):
    for scale in ("sf0.01", "odd"):
        tables = data_dir(scale)
        entries = [(r.cache_key, r.payload) for r in spark.read.parquet(f"{tables}/cache_entries.parquet").collect()]
        commands = [(r.cmd_id, r.op, r.arg, r.max_keys)
                    for r in spark.read.parquet(f"{tables}/cache_commands.parquet").collect()]
        got = {r.cmd_id: (r.status, r["keys"], r.value, r.key_count, r.size_mib)
               for r in store_admin.run_cache_commands(spark, tables).collect()}
        assert got == _simulate(entries, commands)[0]
