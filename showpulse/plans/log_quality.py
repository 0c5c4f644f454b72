"""Health of the raw inputs: duplicates, unmatched content, catalogue conflicts,
internal traffic, late arrivals and unusually heavy devices.

The log is delivered as devices send it, so it carries exact copies,
re-deliveries, late events and shared or test devices.  These jobs measure
that dirt instead of hiding it; :func:`dedupe_play_log` writes a clean copy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse import schemas
from showpulse.functions.periods import week_start
from showpulse.operators import metrics as m
from showpulse.operators.plays import PLAYBACK_EVENT, filter_playback_events
from showpulse.session import fresh_dir
from showpulse.sources.tables import Tables

# Weeks counted by the late-arrival report when none are given: the 13 weeks
# from Monday 2024-01-01 to Monday 2024-03-25.
FIRST_REPORTED_WEEK = "2024-01-01"
LAST_REPORTED_WEEK = "2024-03-25"


def internal_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per play date: playback rows, rows from internal addresses, their devices, share."""
    t = Tables(spark, tables_dir)
    plays = filter_playback_events(t.play_log).where(F.col("playback_start").isNotNull())
    listed = (t.internal_traffic.where(F.col("ip_address").isNotNull())
              .select(F.col("ip_address").alias("device_ip"), F.lit(True).alias("internal")).distinct())
    flagged = plays.join(listed, "device_ip", "left")
    internal = F.coalesce(F.col("internal"), F.lit(False))
    return (flagged.groupBy(F.to_date("playback_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count(F.when(internal, True)).alias("internal"),
                 F.count_distinct(F.when(internal, F.col("device_id"))).alias("internal_devices"))
            .withColumn("share", F.col("internal") / F.col("plays")))


def unmatched_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content ids named by plays but missing from the catalogue, with their volume."""
    t = Tables(spark, tables_dir)
    missing = (t.play_log.where(F.col("content_id").isNotNull())
               .join(t.show_content.select("content_id"), "content_id", "left_anti"))
    return missing.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("event_type_id") == PLAYBACK_EVENT, True)).alias("playback_plays"),
        F.count_distinct("device_id").alias("devices"),
        F.min("playback_start").alias("first_seen"),
        F.max("playback_start").alias("last_seen"))


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content ids listed more than once, and shows carrying several titles."""
    shows = Tables(spark, tables_dir).show_content
    content = (shows.groupBy("content_id")
               .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_set("show_title")).alias("titles"))
               .where(F.col("variants") > 1)
               .select(F.lit("content").alias("kind"), F.col("content_id").alias("id"), "variants", "titles"))
    titles = (shows.where(F.col("show_id").isNotNull() & F.col("show_title").isNotNull())
              .select("show_id", "show_title").distinct())
    show = (titles.groupBy("show_id")
            .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("show_title")).alias("titles"))
            .where(F.col("variants") > 1)
            .select(F.lit("show").alias("kind"), F.col("show_id").alias("id"), "variants", "titles"))
    return content.unionByName(show)


def duplicate_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once: copies, distinct variants, first and last arrival.

    Rows are first collapsed to distinct full rows with their counts, so the
    per-event step sees each variant once whatever the number of copies.
    """
    log = Tables(spark, tables_dir).play_log
    variants = log.groupBy(*schemas.PLAY_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy("event_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .where(F.col("copies") > 1))


def first_deliveries(log: DataFrame) -> DataFrame:
    """One row per event id: the earliest received copy.

    Ties on arrival time go to the least row by the remaining columns in table
    order, NULLs first.  ``min`` over a struct gives exactly that order and
    aggregates partially before the shuffle, so an event delivered many times
    costs no more than one delivered once.
    """
    rest = [c for c in schemas.PLAY_LOG_COLUMNS if c not in ("event_id", "received_at")]
    best = F.min(F.struct("received_at", *rest)).alias("first")
    return (log.groupBy("event_id").agg(best)
            .select("event_id", *[F.col(f"first.{c}").alias(c) for c in rest], F.col("first.received_at").alias("received_at")))


def dedupe_play_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with one row per event (its first delivery) and return it."""
    out = out_dir or fresh_dir(spark, "play-log-deduped")
    first_deliveries(Tables(spark, tables_dir).play_log).write.mode("overwrite").parquet(out)
    return spark.read.schema(schemas.PLAY_LOG).parquet(out)


def late_plays(spark: SparkSession, tables_dir: str, first_week: str = FIRST_REPORTED_WEEK,
               last_week: str = LAST_REPORTED_WEEK, grace_days: int = 1) -> DataFrame:
    """Per week: playback rows, rows received after the week closed plus a grace, their devices."""
    plays = filter_playback_events(Tables(spark, tables_dir).play_log)
    first = _dt.datetime.fromisoformat(first_week)
    after_last = _dt.datetime.fromisoformat(last_week) + _dt.timedelta(days=7)
    in_range = F.col("playback_start").between(
        F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz"),
        F.lit(after_last.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND"))
    weekly = plays.where(in_range & (F.col("playback_start") <=
                                     F.date_add(week_start("playback_start"), 7).cast("timestamp_ntz")
                                     - F.expr("INTERVAL 1 SECOND")))
    weekly = weekly.withColumn("week_start", week_start("playback_start"))
    closes = F.date_add("week_start", 7 + grace_days).cast("timestamp_ntz")
    late = F.col("received_at") > closes
    return weekly.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(late, True)).alias("late"),
        F.count_distinct(F.when(late, F.col("device_id"))).alias("late_devices"))


def heavy_devices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k devices with most playback events, with their sessions, contents and seconds."""
    plays = filter_playback_events(Tables(spark, tables_dir).play_log).where(F.col("device_id").isNotNull())
    agg = plays.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("content_id").alias("contents"), F.sum("duration_s").alias("seconds"))
    ranked = m.top_k(agg, [F.desc("events"), F.asc("device_id")], k)
    return ranked.select("rank", "device_id", "events", "sessions", "contents", "seconds")


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view session: devices, contents, events, time span and seconds played."""
    log = Tables(spark, tables_dir).play_log.where(F.col("session_id").isNotNull())
    playback = F.col("event_type_id") == PLAYBACK_EVENT
    return log.groupBy("session_id").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("content_id").alias("contents"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(playback, True)).alias("playback_events"),
        F.min("playback_start").alias("first_start"),
        F.max("playback_start").alias("last_start"),
        F.sum(F.when(playback, F.col("duration_s"))).alias("duration_s"))


# Reference SQL (DuckDB) of the jobs above.
INTERNAL_TRAFFIC_REPORT_SQL = """
WITH p AS (
  SELECT l.*, EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip) AS internal
  FROM play_log l WHERE event_type_id = 1000 AND playback_start IS NOT NULL
)
SELECT CAST(playback_start AS DATE) AS day, count(*) AS plays, count(*) FILTER (WHERE internal) AS internal,
       count(DISTINCT device_id) FILTER (WHERE internal) AS internal_devices,
       count(*) FILTER (WHERE internal) / count(*) AS share
FROM p GROUP BY 1
"""

UNMATCHED_CONTENT_SQL = """
SELECT content_id, count(*) AS plays, count(*) FILTER (WHERE event_type_id = 1000) AS playback_plays,
       count(DISTINCT device_id) AS devices, min(playback_start) AS first_seen, max(playback_start) AS last_seen
FROM play_log l
WHERE content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM show_content s WHERE s.content_id = l.content_id)
GROUP BY content_id
"""

CATALOG_CONFLICTS_SQL = """
SELECT 'content' AS kind, content_id AS id, count(*) AS variants,
       list_sort(list_distinct(list(show_title) FILTER (WHERE show_title IS NOT NULL))) AS titles
FROM show_content GROUP BY content_id HAVING count(*) > 1
UNION ALL
SELECT 'show', show_id, count(DISTINCT show_title), list_sort(list(DISTINCT show_title))
FROM show_content WHERE show_id IS NOT NULL AND show_title IS NOT NULL
GROUP BY show_id HAVING count(DISTINCT show_title) > 1
"""

DUPLICATE_PLAYS_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT (device_id, session_id, duration_s, content_id, event_type_id, playback_start, device_ip,
                       dma_id, received_at)) AS distinct_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM play_log GROUP BY event_id HAVING count(*) > 1
"""

DEDUPE_PLAY_LOG_SQL = """
SELECT event_id, device_id, session_id, duration_s, content_id, event_type_id, playback_start, device_ip, dma_id,
       received_at
FROM play_log
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at ASC NULLS FIRST, device_id ASC NULLS FIRST,
        session_id ASC NULLS FIRST, duration_s ASC NULLS FIRST, content_id ASC NULLS FIRST,
        event_type_id ASC NULLS FIRST, playback_start ASC NULLS FIRST, device_ip ASC NULLS FIRST,
        dma_id ASC NULLS FIRST) = 1
"""

LATE_PLAYS_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', playback_start) AS DATE) AS week_start, * FROM play_log
  WHERE event_type_id = 1000
    AND playback_start <= CAST(date_trunc('week', playback_start) AS TIMESTAMP) + INTERVAL 7 DAY - INTERVAL 1 SECOND
)
SELECT week_start, count(*) AS plays,
       count(*) FILTER (WHERE received_at > CAST(week_start AS TIMESTAMP) + INTERVAL 8 DAY) AS late,
       count(DISTINCT device_id) FILTER (WHERE received_at > CAST(week_start AS TIMESTAMP) + INTERVAL 8 DAY)
         AS late_devices
FROM w WHERE week_start BETWEEN DATE '2024-01-01' AND DATE '2024-03-25' GROUP BY week_start
"""

HEAVY_DEVICES_SQL = """
WITH agg AS (
  SELECT device_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
         count(DISTINCT content_id) AS contents, sum(duration_s) AS seconds
  FROM play_log WHERE event_type_id = 1000 AND device_id IS NOT NULL GROUP BY device_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, device_id) AS INTEGER) AS rank, device_id, events, sessions,
       contents, CAST(seconds AS BIGINT) AS seconds
FROM agg QUALIFY rank <= 20
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, count(DISTINCT device_id) AS devices, count(DISTINCT content_id) AS contents,
       count(*) AS events, count(*) FILTER (WHERE event_type_id = 1000) AS playback_events,
       min(playback_start) AS first_start, max(playback_start) AS last_start,
       CAST(sum(duration_s) FILTER (WHERE event_type_id = 1000) AS BIGINT) AS duration_s
FROM play_log WHERE session_id IS NOT NULL GROUP BY session_id
"""
