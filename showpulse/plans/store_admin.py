"""Reading, checking and administering the result store.

The store maps keys to text values, normally JSON arrays of content items or
of ranking rows.  These jobs decode and check stored values, list and count
keys, apply administration commands in order, and compare what is published
with the plays behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from showpulse.functions.glob import matches_glob
from showpulse.functions.payloads import (is_ranking_row, is_valid_item, json_field, payload_elements,
                                          ranking_row_item)
from showpulse.functions.periods import DEFAULT_NAMESPACE, day_end, in_week, week_start
from showpulse.operators.plays import qualifying_plays, filter_playback_events
from showpulse.operators.metrics import cut_before_exchange
from showpulse.operators.running import global_row_number, running_totals
from showpulse.plans.popularity import market_slices
from showpulse.plans.jobs import open_store
from showpulse.session import fresh_dir
from showpulse.sources import result_store
from showpulse.sources.tables import Tables

MIB = 1048576
# Largest key count a ``keys`` command may ask for.
MAX_LISTED_KEYS = 10000


def _elements(entries: DataFrame) -> DataFrame:
    return entries.select("cache_key", F.posexplode(payload_elements("payload")).alias("pos0", "element"))


def decode_payloads(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every element of every stored JSON array, with its 1-based position, as JSON text."""
    elements = _elements(Tables(spark, tables_dir, store_dir).cache_entries)
    return elements.select("cache_key", (F.col("pos0") + 1).cast("int").alias("pos"),
                           F.to_json("element").alias("element"))


def to_content_items(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored ranking rows shaped as show items; other elements give no rows."""
    elements = _elements(Tables(spark, tables_dir, store_dir).cache_entries)
    return (elements.where(is_ranking_row(F.col("element")))
            .select("cache_key", (F.col("pos0") + 1).cast("int").alias("pos"),
                    ranking_row_item(F.col("element")).alias("item")))


def validate_items(spark: SparkSession, tables_dir: str, n: int = 10, store_dir: str | None = None) -> DataFrame:
    """Whether each stored value's first n elements may all be served."""
    elements = payload_elements("payload")

    def ok(e):
        row_ok = (is_ranking_row(e) & F.coalesce(~F.is_variant_null(json_field(e, "show_id")), F.lit(False))
                  & F.coalesce(~F.is_variant_null(json_field(e, "show_title")), F.lit(False)))
        return F.coalesce(row_ok, F.lit(False)) | is_valid_item(e)

    valid = (F.coalesce(F.size(elements), F.lit(0)) > 0) & F.forall(F.slice(elements, 1, n), ok)
    return Tables(spark, tables_dir, store_dir).cache_entries.select(
        "cache_key", F.coalesce(valid, F.lit(False)).alias("valid"))


def list_results(spark: SparkSession, tables_dir: str,
                 pattern: str | None = "recsvc:popularity:curated:*:global", limit: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Keys matching a glob, sorted by code point, numbered from 1, cut to ``limit``."""
    entries = Tables(spark, tables_dir, store_dir).cache_entries
    keys = entries.where(matches_glob(F.col("cache_key"), pattern)).select("cache_key")
    if limit is not None:
        # A bounded listing keeps only the first ``limit`` keys of every partition.
        cut_before_exchange(keys, limit)
        numbered = keys.select(F.row_number().over(Window.orderBy("cache_key")).alias("pos"), "cache_key")
        numbered = numbered.where(F.col("pos") <= limit)
    else:
        numbered = global_row_number(keys, "cache_key")
    return numbered.select(F.col("pos").cast("int").alias("pos"), "cache_key")


def store_size(entries: DataFrame) -> DataFrame:
    return entries.agg(F.count(F.lit(1)).alias("keys"),
                       F.bround(F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)) / F.lit(MIB), 2)
                       .alias("size_mib"))


def result_stats(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Number of stored values and their total UTF-8 size in MiB (two decimals, half even)."""
    return store_size(Tables(spark, tables_dir, store_dir).cache_entries)


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written out and read back, so that they describe the store as it was before it changes."""
    path = f"{fresh_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def drop_results(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Delete the keys named by delete commands; report whether each existed."""
    t = Tables(spark, tables_dir)
    gone = (t.cache_commands.where((F.col("op") == "delete") & F.col("arg").isNotNull())
            .select(F.col("arg").alias("cache_key")).distinct())
    store = open_store(spark, t, store_dir)
    held = result_store.read_store(spark, store).select("cache_key", F.lit(True).alias("found"))
    existed = gone.join(held, "cache_key", "left")
    report = _written(existed.select("cache_key", F.coalesce("found", F.lit(False)).alias("existed")), "drop-report")
    result_store.delete(spark, store, gone)
    return report


def glob_matches(patterns: DataFrame, keys: DataFrame, pattern_col: str = "arg") -> DataFrame:
    """Pairs of a pattern row and a key row whose ``cache_key`` matches the glob.

    Patterns without wildcards join on the whole key.  A part between colons (or
    the ends) that has no wildcard must stand in the key as a whole part, too, so
    other patterns join on the longest of these.  Only patterns without any such
    part (or NULL, matching everything) are compared with every key.
    """
    pat = F.col(pattern_col)
    literal = F.filter(F.split(pat, ":"), lambda part: (part != "") & ~part.rlike("[*?]"))
    longest = F.array_max(F.transform(literal, lambda part: F.struct(F.length(part).alias("length"), part.alias("part"))))
    tagged = patterns.withColumn("_exact", F.coalesce(~pat.rlike("[*?]"), F.lit(False))).withColumn("_part", longest["part"])
    matching = matches_glob(F.col("cache_key"), pat)
    exact = tagged.where("_exact").join(keys, pat == keys["cache_key"])
    key_parts = keys.withColumn("_part", F.explode(F.array_distinct(F.split("cache_key", ":"))))
    by_part = tagged.where("NOT _exact AND _part IS NOT NULL").join(key_parts, "_part").where(matching)
    scan = tagged.where("NOT _exact AND _part IS NULL").join(keys, matching)
    cols = patterns.columns + [c for c in keys.columns if c not in patterns.columns]
    return exact.select(*cols).unionByName(by_part.select(*cols)).unionByName(scan.select(*cols))


def run_cache_commands(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply ``keys``, ``get``, ``delete`` and ``stats`` commands in command order.

    A key is present for command c unless a delete of it came before c, so
    every command is answered from the first delete of each key: no command
    waits for the previous one.  Deletions are persisted to the store.
    """
    t = Tables(spark, tables_dir)
    store = open_store(spark, t, store_dir)
    cmds = t.cache_commands
    entries = result_store.read_store(spark, store)
    first_delete = (cmds.where((F.col("op") == "delete") & F.col("arg").isNotNull())
                    .groupBy(F.col("arg").alias("cache_key")).agg(F.min("cmd_id").alias("deleted_at")))
    state = entries.join(first_delete, "cache_key", "left").withColumn("bytes", F.octet_length("payload"))

    def present_at(cmd_col):
        return F.col("deleted_at").isNull() | (F.col("deleted_at") >= F.col(cmd_col))

    # get and delete: one key each.
    single = cmds.where(F.col("op").isin("get", "delete")).alias("c").join(
        state.alias("s"), F.col("c.arg") == F.col("s.cache_key"), "left")
    get_ok = F.col("s.cache_key").isNotNull() & (F.col("s.deleted_at").isNull() | (F.col("s.deleted_at") > F.col("c.cmd_id")))
    delete_ok = F.col("s.cache_key").isNotNull() & (F.col("s.deleted_at") == F.col("c.cmd_id"))
    single_out = single.select(
        "c.cmd_id",
        F.when(F.col("c.op") == "get", F.when(get_ok, "ok").otherwise("not_found"))
        .otherwise(F.when(delete_ok, "ok").otherwise("not_found")).alias("status"),
        F.lit(None).cast("array<string>").alias("keys"),
        F.when((F.col("c.op") == "get") & get_ok, F.col("s.payload")).alias("value"),
        F.lit(None).cast("long").alias("key_count"), F.lit(None).cast("double").alias("size_mib"))

    # stats: totals minus everything deleted before the command.
    deletions = state.where(F.col("deleted_at").isNotNull()).select(
        F.col("deleted_at").alias("cmd_id"), F.lit(1).cast("long").alias("n"), F.col("bytes").cast("long").alias("b"))
    stats_cmds = cmds.where(F.col("op") == "stats").select("cmd_id", F.lit(0).cast("long").alias("n"),
                                                          F.lit(0).cast("long").alias("b"))
    running = running_totals(deletions.unionByName(stats_cmds), "cmd_id", ["n", "b"])
    totals = entries.agg(F.count(F.lit(1)).alias("total_keys"),
                         F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("total_bytes"))
    stats_out = (running.join(stats_cmds.select("cmd_id"), "cmd_id", "left_semi")
                 .crossJoin(totals)
                 .select("cmd_id", F.lit("ok").alias("status"), F.lit(None).cast("array<string>").alias("keys"),
                         F.lit(None).cast("string").alias("value"),
                         (F.col("total_keys") - F.col("running_n")).alias("key_count"),
                         F.bround((F.col("total_bytes") - F.col("running_b")) / F.lit(MIB), 2).alias("size_mib")))

    # keys: present keys matching the glob, sorted, cut to the limit.
    keys_cmds = cmds.where(F.col("op") == "keys")
    valid_limit = F.col("max_keys").isNull() | F.col("max_keys").between(1, MAX_LISTED_KEYS)
    listing = glob_matches(keys_cmds.where(valid_limit), state).where(
        F.col("deleted_at").isNull() | (F.col("deleted_at") > F.col("cmd_id")))
    by_cmd = Window.partitionBy("cmd_id").orderBy("cache_key")
    # Limited listings keep at most MAX_LISTED_KEYS rows per command in every
    # partition before the exchange; only unlimited ones need all their keys.
    cut_before_exchange(listing, MAX_LISTED_KEYS)
    limited = (listing.where(F.col("max_keys").isNotNull())
               .select("cmd_id", "max_keys", "cache_key", F.row_number().over(by_cmd).alias("pos"))
               .where(F.col("pos") <= MAX_LISTED_KEYS).where(F.col("pos") <= F.col("max_keys")))
    unlimited = listing.where(F.col("max_keys").isNull()).select("cmd_id", "max_keys", "cache_key")
    cut = limited.drop("pos").unionByName(unlimited)
    lists = cut.groupBy("cmd_id").agg(F.array_sort(F.collect_list("cache_key")).alias("found_keys"))
    keys_out = keys_cmds.join(lists, "cmd_id", "left").select(
        "cmd_id", F.when(valid_limit, "ok").otherwise("invalid").alias("status"),
        F.when(valid_limit, F.coalesce("found_keys", F.array().cast("array<string>"))).alias("keys"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("long").alias("key_count"), F.lit(None).cast("double").alias("size_mib"))

    other = cmds.where(~F.col("op").isin("get", "delete", "stats", "keys")).select(
        "cmd_id", F.lit("invalid").alias("status"), F.lit(None).cast("array<string>").alias("keys"),
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("long").alias("key_count"),
        F.lit(None).cast("double").alias("size_mib"))

    answers = _written(single_out.unionByName(stats_out).unionByName(keys_out).unionByName(other), "command-answers")
    result_store.delete(spark, store, first_delete.select("cache_key"))
    return answers


_POPULARITY_KEY = (r"\A{ns}:popularity:curated:([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?:"
                   r"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?:([0-9]+|global)\z")


def popularity_keys(entries: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Rows whose ``cache_key`` is a popularity key, with the first and last date and the market it names.

    ``market`` is the market id without leading zeros, or ``global`` where the key says so or names market 0.
    """
    pattern = _POPULARITY_KEY.format(ns=namespace)
    key = F.col("cache_key")
    first = F.try_to_date(F.regexp_extract(key, pattern, 1), "yyyy-MM-dd")
    last = F.try_to_date(F.regexp_extract(key, pattern, 3), "yyyy-MM-dd")
    digits = F.regexp_replace(F.regexp_extract(key, pattern, 5), "^0+", "")
    return (entries.where(key.rlike(pattern))
            .select("*", first.alias("first_day"), last.alias("last_day"),
                    F.coalesce(F.nullif(digits, F.lit("")), F.lit("global")).alias("market"))
            .where(F.col("first_day").isNotNull() & F.col("last_day").isNotNull()))


def _hour_number(ts: str):
    """Whole hours since 1970, the same in every session time zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)


def stale_results(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Published rankings written before some plays of their period and market had arrived.

    Plays are counted per day, market and hour of arrival before they meet the
    keys.  A running sum gives each key the plays of all later hours; only
    those that arrived in the very hour of writing are compared one by one.
    """
    t = Tables(spark, tables_dir, store_dir)
    cell = ["play_date", "after_end", "market"]
    # A play in the last fraction of a day's last second lies in a period only if the period goes on.
    keys = (popularity_keys(t.cache_entries).where(F.col("first_day") <= F.col("last_day"))
            .select("cache_key", "written_at", "market", "last_day", _hour_number("written_at").alias("hour"),
                    F.explode(F.sequence("first_day", "last_day")).alias("play_date"))
            .withColumn("after_end", F.explode(F.array(F.lit(False), F.lit(True))))
            .where(~F.col("after_end") | (F.col("play_date") < F.col("last_day"))).drop("last_day"))
    played_on = F.to_date("playback_start")
    plays = market_slices(filter_playback_events(t.play_log).where(F.col("playback_start").isNotNull()).select(
        played_on.alias("play_date"), (F.col("playback_start") > day_end(played_on)).alias("after_end"),
        "dma_id", "received_at", _hour_number("received_at").alias("hour")))
    hourly = plays.groupBy(*cell, "hour").agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy(*cell).orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, -1)
    whole_hours = (hourly.unionByName(keys, allowMissingColumns=True)
                   .select("cache_key", "written_at", F.sum("n").over(later).alias("n"))
                   .where(F.col("cache_key").isNotNull() & (F.col("n") > 0)))
    same_hour = (keys.join(plays, [*cell, "hour"]).where(F.col("received_at") > F.col("written_at"))
                 .select("cache_key", "written_at", F.lit(1).cast("long").alias("n")))
    return whole_hours.unionByName(same_hour).groupBy("cache_key", "written_at").agg(F.sum("n").alias("late_events"))


def market_coverage(spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE, store_dir: str | None = None) -> DataFrame:
    """Week-and-market slices with plays, and whether the store has their ranking."""
    t = Tables(spark, tables_dir, store_dir)
    plays = qualifying_plays(t.play_log, t.internal_traffic).where(in_week("playback_start"))
    weekly = market_slices(plays.withColumn("week_start", week_start("playback_start")))
    counts = weekly.groupBy("week_start", "market").agg(F.count(F.lit(1)).alias("plays"))
    key = F.concat(F.lit(f"{namespace}:popularity:curated:"), F.date_format("week_start", "yyyy-MM-dd"), F.lit(":"),
                   F.date_format(F.date_add("week_start", 6), "yyyy-MM-dd"), F.lit(":"), F.col("market"))
    stored = t.cache_entries.select("cache_key", F.lit(True).alias("stored"))
    return (counts.withColumn("cache_key", key).join(stored, "cache_key", "left")
            .select("week_start", "market", "plays", F.coalesce("stored", F.lit(False)).alias("published")))


# Reference SQL (DuckDB) of the jobs above.
LIST_RESULTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cache_key) AS INTEGER) AS pos, cache_key
FROM cache_entries WHERE cache_key GLOB 'recsvc:popularity:curated:*:global'
"""

RESULT_STATS_SQL = """
SELECT count(*) AS keys, round_even(coalesce(sum(octet_length(encode(payload))), 0) / 1048576, 2) AS size_mib
FROM cache_entries
"""

DROP_RESULTS_SQL = """
SELECT d.arg AS cache_key, bool_or(c.cache_key IS NOT NULL) AS existed
FROM (SELECT DISTINCT arg FROM cache_commands WHERE op = 'delete' AND arg IS NOT NULL) d
LEFT JOIN cache_entries c ON c.cache_key = d.arg GROUP BY d.arg
"""

STALE_RESULTS_SQL = r"""
WITH k AS (
  SELECT cache_key, written_at,
         try_strptime(regexp_extract(cache_key, '^recsvc:popularity:curated:([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?:([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?:([0-9]+|global)$', 1), '%Y-%m-%d') AS s,
         try_strptime(regexp_extract(cache_key, '^recsvc:popularity:curated:([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?:([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?:([0-9]+|global)$', 3), '%Y-%m-%d') AS e,
         try_cast(regexp_extract(cache_key, '[0-9]+$') AS BIGINT) AS m
  FROM cache_entries
  WHERE regexp_matches(cache_key, '^recsvc:popularity:curated:([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?:([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}:[0-9]{2})?:([0-9]+|global)$')
)
SELECT k.cache_key, k.written_at, count(*) AS late_events
FROM k JOIN play_log l ON l.event_type_id = 1000
   AND l.playback_start BETWEEN k.s AND k.e + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND
   AND l.received_at > k.written_at
   AND (k.cache_key LIKE '%:global' OR k.m = 0 OR l.dma_id = k.m)
WHERE k.s IS NOT NULL AND k.e IS NOT NULL
GROUP BY k.cache_key, k.written_at
"""

MARKET_COVERAGE_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('week', playback_start) AS DATE) AS week_start, * FROM play_log l
  WHERE event_type_id = 1000
    AND playback_start <= CAST(date_trunc('week', playback_start) AS TIMESTAMP) + INTERVAL 7 DAY - INTERVAL 1 SECOND
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
s AS (
  SELECT week_start, 'global' AS market FROM p
  UNION ALL
  SELECT week_start, CAST(dma_id AS VARCHAR) FROM p WHERE dma_id IS NOT NULL AND dma_id <> 0
),
c AS (SELECT week_start, market, count(*) AS plays FROM s GROUP BY ALL)
SELECT c.week_start, c.market, c.plays,
       EXISTS (SELECT 1 FROM cache_entries e WHERE e.cache_key = 'recsvc:popularity:curated:'
               || strftime(c.week_start, '%Y-%m-%d') || ':' || strftime(c.week_start + INTERVAL 6 DAY, '%Y-%m-%d')
               || ':' || c.market) AS published
FROM c
"""

VALIDATE_ITEMS_SQL = """
WITH arr AS (
  SELECT cache_key, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN json_array_length(payload) END AS n
  FROM cache_entries
),
idx AS (SELECT cache_key, payload, n, unnest(range(CAST(least(coalesce(n, 0), 10) AS BIGINT))) AS i FROM arr),
el AS (SELECT cache_key, json_extract(payload, '$[' || i || ']') AS e FROM idx),
checked AS (
  SELECT cache_key,
         (json_type(e) = 'OBJECT' AND json_type(e, '$.show_id') IS NOT NULL AND json_type(e, '$.show_title') IS NOT NULL
          AND json_type(e, '$.show_id') <> 'NULL' AND json_type(e, '$.show_title') <> 'NULL')
         OR (json_type(e) = 'OBJECT' AND json_type(e, '$.id') = 'VARCHAR' AND json_type(e, '$.title') = 'VARCHAR'
             AND json_type(e, '$.type') = 'VARCHAR'
             AND json_extract_string(e, '$.type') IN ('channel', 'show', 'vod', 'clip', 'live_event')
             AND coalesce(json_type(e, '$.description'), 'NULL') IN ('VARCHAR', 'NULL')
             AND coalesce(json_type(e, '$.image_url'), 'NULL') IN ('VARCHAR', 'NULL')) AS ok
  FROM el
)
SELECT a.cache_key, coalesce(a.n > 0 AND bool_and(coalesce(c.ok, false)), false) AS valid
FROM arr a LEFT JOIN checked c USING (cache_key)
GROUP BY a.cache_key, a.n
"""
