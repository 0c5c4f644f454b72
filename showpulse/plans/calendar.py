"""Rankings and audiences over calendar buckets: days, weeks and months.

Every bucket runs from 00:00:00 of its first day to 23:59:59 of its last, both
ends inclusive, so a play in the final fractional second of a bucket (for
example Sunday 23:59:59.5) lies in no bucket.  Each bucket's numbers are
computed from its own plays: distinct counts are never added across buckets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from showpulse.functions.periods import day_end, in_month, in_week, month_start, week_start
from showpulse.operators import metrics as m
from showpulse.operators.running import rank_in_groups
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.plans.popularity import market_slices, rank_shows, show_plays
from showpulse.session import fresh_dir
from showpulse.sources.tables import Tables

# Weeks reported by the week-over-week jobs when none are given: those of the
# first quarter of 2024 that have a previous week inside the quarter.
FIRST_COMPARED_WEEK = "2024-01-08"
LAST_COMPARED_WEEK = "2024-03-25"
# Week reported by the cumulative reach job when none is given.
DEFAULT_WEEK = "2024-01-08"


def weekly_show_plays(t: Tables) -> DataFrame:
    """Qualifying catalogue-matched plays tagged with the Monday of their week."""
    joined = show_plays(t, None, None)
    return (joined.where(in_week("playback_start"))
            .withColumn("week_start", week_start("playback_start")))


def weekly_rankings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k shows of every week, globally and in every known market."""
    plays = market_slices(weekly_show_plays(Tables(spark, tables_dir)))
    return rank_shows(plays, k, by=["week_start", "market"])


def monthly_rankings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k shows of every calendar month, all markets together."""
    joined = show_plays(Tables(spark, tables_dir), None, None)
    plays = joined.where(in_month("playback_start")).withColumn("month_start", month_start("playback_start"))
    return rank_shows(plays, k, by=["month_start"])


def daily_show_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, sessions and minutes of every show on every play date."""
    joined = show_plays(Tables(spark, tables_dir), None, None).where(F.col("playback_start").isNotNull())
    daily = joined.withColumn("day", F.to_date("playback_start"))
    return daily.groupBy("day", *m.SHOW_KEY).agg(*m.audience())


def _null_safe(left: str, right: str, cols: list[str]):
    """Join condition on columns of two aliased sides, NULL matching NULL."""
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def cumulative_reach(spark: SparkSession, tables_dir: str, week: str = DEFAULT_WEEK) -> DataFrame:
    """Running distinct viewers of every show through each day of one week.

    Each device counts from the first day it watched the show, so the running
    count is a cumulative sum of first-seen devices: exact, without re-counting
    the week's plays once per day.
    """
    monday = _dt.date.fromisoformat(week)
    if monday.weekday() != 0:
        raise ValueError("week must be given by its Monday")
    sunday = monday + _dt.timedelta(days=6)
    start = f"{monday.isoformat()} 00:00:00"
    end = f"{sunday.isoformat()} 23:59:59"
    joined = show_plays(Tables(spark, tables_dir), start, end)
    day = F.to_date("playback_start")
    # A play after 23:59:59 of its date first counts on the next day's cut.
    reach_day = F.when(F.col("playback_start") > day_end(day), F.date_add(day, 1)).otherwise(day)
    firsts = (joined.where(F.col("device_id").isNotNull())
              .groupBy(*m.SHOW_KEY, "device_id").agg(F.min(reach_day).alias("day")))
    new = firsts.groupBy(*m.SHOW_KEY, "day").agg(F.count(F.lit(1)).alias("new_viewers"))
    days = (new.groupBy(*m.SHOW_KEY).agg(F.min("day").alias("first_day"))
            .select(*m.SHOW_KEY, F.explode(F.sequence("first_day", F.lit(sunday))).alias("day")))
    filled = days.alias("d").join(new.alias("n"), _null_safe("d", "n", m.SHOW_KEY + ["day"]), "left").select(
        "d.day", "d.show_title", "d.show_id", F.coalesce(F.col("n.new_viewers"), F.lit(0)).alias("new"))
    running = Window.partitionBy(*m.SHOW_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("day", *m.SHOW_KEY, F.sum("new").over(running).alias("viewers"))


def _weekly_viewers(t: Tables) -> DataFrame:
    """Distinct viewers per week and show: all the global weekly order needs."""
    return weekly_show_plays(t).groupBy("week_start", *m.SHOW_KEY).agg(m.viewers().alias("viewers"))


def _global_weekly_ranking(t: Tables) -> DataFrame:
    """Every show of every week with its rank: most viewers first, then show id and title, NULLs last.

    Weeks can hold very many shows, so ranks come from a range-partitioned
    numbering rather than one sorted window partition per week.
    """
    return rank_in_groups(_weekly_viewers(t), ["week_start"], m.show_sort_key(["week_start"]))


def _week_range(first_week: str, last_week: str):
    return F.col("week_start").between(F.lit(first_week).cast("date"), F.lit(last_week).cast("date"))


def rank_changes(spark: SparkSession, tables_dir: str, first_week: str = FIRST_COMPARED_WEEK,
                 last_week: str = LAST_COMPARED_WEEK, k: int = 10) -> DataFrame:
    """Each week's global top k with the rank each show held the week before."""
    ranked = _global_weekly_ranking(Tables(spark, tables_dir))
    current = ranked.where(_week_range(first_week, last_week) & (F.col("rank") <= k))
    previous = ranked.select(F.date_add("week_start", 7).alias("week_start"), *m.SHOW_KEY,
                             F.col("rank").alias("prev_rank"))
    cond = _null_safe("c", "p", ["week_start"] + m.SHOW_KEY)
    return current.alias("c").join(previous.alias("p"), cond, "left").select(
        "c.week_start", F.col("c.rank").cast("int").alias("rank"), "c.show_id", "c.show_title",
        F.col("p.prev_rank").cast("int").alias("prev_rank"))


def chart_entries(spark: SparkSession, tables_dir: str, first_week: str = FIRST_COMPARED_WEEK,
                  last_week: str = LAST_COMPARED_WEEK, k: int = 10) -> DataFrame:
    """Shows in a week's global top k that were not in the previous week's top k."""
    top = m.top_k(_weekly_viewers(Tables(spark, tables_dir)), m.show_order(), k, by=["week_start"])
    current = top.where(_week_range(first_week, last_week))
    previous = top.select(F.date_add("week_start", 7).alias("week_start"), *m.SHOW_KEY)
    cond = _null_safe("c", "p", ["week_start"] + m.SHOW_KEY)
    return current.alias("c").join(previous.alias("p"), cond, "left_anti").select(
        "week_start", F.col("rank").cast("int").alias("rank"), *m.SHOW_KEY, "viewers")


def backtest_rankings(spark: SparkSession, tables_dir: str, first_week: str = FIRST_COMPARED_WEEK,
                      last_week: str = LAST_COMPARED_WEEK, k: int = 10) -> DataFrame:
    """How much of each week's audience watches a show that the week before ranked in its top k.

    Per week and market: the distinct viewers, those reached by the market's
    own previous list and those reached by the previous global list.  The short
    lists are joined to the plays by week and show, so plays are not compared
    with every list.
    """
    t = Tables(spark, tables_dir)
    plays = weekly_show_plays(t)
    charts = m.top_k(market_slices(plays).groupBy("week_start", "market", *m.SHOW_KEY)
                     .agg(m.viewers().alias("viewers")), m.show_order(), k, by=["week_start", "market"])
    listed = (charts.groupBy(F.date_add("week_start", 7).alias("week_start"), *m.SHOW_KEY)
              .agg(F.collect_set("market").alias("listed_in")))
    watched = plays.where(F.col("device_id").isNotNull() & _week_range(first_week, last_week))
    cond = _null_safe("p", "l", ["week_start"] + m.SHOW_KEY)
    tagged = market_slices(watched.alias("p").join(listed.alias("l"), cond, "left")
                           .select("p.week_start", "p.device_id", "p.dma_id", "l.listed_in"))

    def on_list(market):
        return F.coalesce(F.array_contains("listed_in", market), F.lit(False))

    devices = tagged.groupBy("week_start", "market", "device_id").agg(
        F.bool_or(on_list(F.col("market"))).alias("own"), F.bool_or(on_list(F.lit("global"))).alias("everywhere"))
    return (devices.groupBy("week_start", "market")
            .agg(F.count(F.lit(1)).alias("audience"), F.count_if("own").alias("reached"),
                 F.count_if("everywhere").alias("reached_global"))
            .withColumn("hit_rate", F.col("reached") / F.col("audience")))


def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, market and show: its viewers, the market's viewers and the show's share.

    The market's viewers are the distinct devices with any qualifying play in
    that market and week, catalogued or not; ``global`` counts every market.
    Both counts are exact distinct counts of their own, never sums.
    """
    t = Tables(spark, tables_dir)
    plays = qualifying_plays(t.play_log, t.internal_traffic).where(in_week("playback_start"))
    plays = plays.withColumn("week_start", week_start("playback_start"))
    totals = market_slices(plays).groupBy("week_start", "market").agg(m.viewers().alias("market_viewers"))
    shows = market_slices(join_show_catalog(plays, t.show_content))
    per_show = shows.groupBy("week_start", "market", *m.SHOW_KEY).agg(m.viewers().alias("viewers"))
    return (per_show.join(totals, ["week_start", "market"])
            .withColumn("share", F.when(F.col("market_viewers") > 0, F.col("viewers") / F.col("market_viewers")))
            .select("week_start", "market", *m.SHOW_KEY, "viewers", "market_viewers", "share"))


def daily_viewer_sketches(t: Tables, lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of viewing devices per (day, show).

    Days are cut like weeks (a Sunday play after 23:59:59 is left out), so the
    sketches of a week's seven days merge into that week's sketch.
    """
    plays = weekly_show_plays(t).withColumn("day", F.to_date("playback_start"))
    return plays.groupBy("day", "week_start", *m.SHOW_KEY).agg(
        F.hll_sketch_agg("device_id", lg_k).alias("viewers_sketch"))


def weekly_viewers_from_sketches(spark: SparkSession, tables_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Approximate weekly viewers per show, merged from stored daily sketches.

    The daily sketches are written once (to ``sketch_dir``, a new folder by
    default); any longer period is then estimated by a union of a few
    kilobytes per day and show instead of a pass over the plays, without
    counting a device twice.
    """
    out = sketch_dir or fresh_dir(spark, "daily-viewer-sketches")
    daily_viewer_sketches(Tables(spark, tables_dir)).write.mode("overwrite").partitionBy("week_start").parquet(out)
    daily = spark.read.parquet(out)
    return (daily.groupBy("week_start", *m.SHOW_KEY)
            .agg(F.hll_union_agg("viewers_sketch").alias("viewers_sketch"))
            .select("week_start", *m.SHOW_KEY,
                    F.hll_sketch_estimate("viewers_sketch").cast("double").alias("viewers_est")))


# Reference SQL (DuckDB) of the jobs above.
_MINUTES = "CAST(sign(sum(duration_s)) * ((abs(sum(duration_s)) * 10 + 30) // 60) / 10.0 AS DOUBLE)"
_ORDER = "viewers DESC, show_id ASC NULLS LAST, show_title ASC NULLS LAST"
_JOINED = """
joined AS (
  SELECT l.*, s.show_id, s.show_title FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
)"""
_WEEKLY = f"""{_JOINED},
weekly AS (
  SELECT CAST(date_trunc('week', playback_start) AS DATE) AS week_start, * FROM joined
  WHERE playback_start <= CAST(date_trunc('week', playback_start) AS TIMESTAMP)
                          + INTERVAL 6 DAY + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND
)"""

WEEKLY_RANKINGS_SQL = f"""
WITH {_WEEKLY},
sliced AS (
  SELECT 'global' AS market, * FROM weekly
  UNION ALL
  SELECT CAST(dma_id AS VARCHAR) AS market, * FROM weekly WHERE dma_id IS NOT NULL AND dma_id <> 0
),
agg AS (
  SELECT week_start, market, show_title, show_id, count(DISTINCT device_id) AS viewers,
         count(DISTINCT session_id) AS sessions, {_MINUTES} AS duration_minutes
  FROM sliced GROUP BY ALL
)
SELECT week_start, market,
       CAST(row_number() OVER (PARTITION BY week_start, market ORDER BY {_ORDER}) AS INTEGER) AS rank,
       show_title, show_id, viewers, sessions, duration_minutes
FROM agg QUALIFY rank <= 10
"""

MONTHLY_RANKINGS_SQL = f"""
WITH {_JOINED},
monthly AS (
  SELECT CAST(date_trunc('month', playback_start) AS DATE) AS month_start, * FROM joined
  WHERE playback_start <= CAST(last_day(playback_start) AS TIMESTAMP)
                          + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND
),
agg AS (
  SELECT month_start, show_title, show_id, count(DISTINCT device_id) AS viewers,
         count(DISTINCT session_id) AS sessions, {_MINUTES} AS duration_minutes
  FROM monthly GROUP BY ALL
)
SELECT month_start, CAST(row_number() OVER (PARTITION BY month_start ORDER BY {_ORDER}) AS INTEGER) AS rank,
       show_title, show_id, viewers, sessions, duration_minutes
FROM agg QUALIFY rank <= 10
"""

DAILY_SHOW_VIEWERS_SQL = f"""
WITH {_JOINED}
SELECT CAST(playback_start AS DATE) AS day, show_title, show_id, count(DISTINCT device_id) AS viewers,
       count(DISTINCT session_id) AS sessions, {_MINUTES} AS duration_minutes
FROM joined WHERE playback_start IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_REACH_SQL = f"""
WITH {_JOINED},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-08', DATE '2024-01-15', INTERVAL 1 DAY) t(d))
SELECT d.day, j.show_title, j.show_id, count(DISTINCT j.device_id) AS viewers
FROM days d JOIN joined j
  ON j.playback_start BETWEEN TIMESTAMP '2024-01-08 00:00:00'
                          AND CAST(d.day AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND
GROUP BY ALL HAVING count(DISTINCT j.device_id) > 0
"""

_RANKED = f"""{_WEEKLY},
agg AS (SELECT week_start, show_title, show_id, count(DISTINCT device_id) AS viewers FROM weekly GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY {_ORDER}) AS INTEGER) AS rank FROM agg)"""

RANK_CHANGES_SQL = f"""
WITH {_RANKED}
SELECT c.week_start, c.rank, c.show_id, c.show_title, p.rank AS prev_rank
FROM ranked c LEFT JOIN ranked p
  ON p.week_start = c.week_start - INTERVAL 7 DAY
 AND p.show_id IS NOT DISTINCT FROM c.show_id AND p.show_title IS NOT DISTINCT FROM c.show_title
WHERE c.rank <= 10 AND c.week_start BETWEEN DATE '2024-01-08' AND DATE '2024-03-25'
"""

CHART_ENTRIES_SQL = f"""
WITH {_RANKED}
SELECT c.week_start, c.rank, c.show_title, c.show_id, c.viewers
FROM ranked c
WHERE c.rank <= 10 AND c.week_start BETWEEN DATE '2024-01-08' AND DATE '2024-03-25'
  AND NOT EXISTS (SELECT 1 FROM ranked p WHERE p.rank <= 10 AND p.week_start = c.week_start - INTERVAL 7 DAY
                  AND p.show_id IS NOT DISTINCT FROM c.show_id AND p.show_title IS NOT DISTINCT FROM c.show_title)
"""


def show_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and show: viewers, how many watch it again the next week, and their share.

    Each (show, device, week) is kept once, then matched to the same show and
    device one week later: an equi-join, exact at any audience size.  While the
    log does not reach beyond the next week, that week is incomplete, and
    ``returning`` and ``retention`` are null.
    """
    t = Tables(spark, tables_dir)
    plays = weekly_show_plays(t).where(F.col("device_id").isNotNull())
    log_end = t.play_log.agg(F.max("playback_start")).scalar()
    seen = plays.select("week_start", *m.SHOW_KEY, "device_id").distinct()
    later = seen.select(F.date_sub("week_start", 7).alias("week_start"), *m.SHOW_KEY, "device_id",
                        F.lit(True).alias("returned"))
    cond = _null_safe("a", "b", ["week_start", "device_id"] + m.SHOW_KEY)
    matched = seen.alias("a").join(later.alias("b"), cond, "left").select(
        "a.week_start", "a.show_title", "a.show_id", F.coalesce("b.returned", F.lit(False)).alias("returned"))
    return (matched.groupBy("week_start", *m.SHOW_KEY)
            .agg(F.count(F.lit(1)).alias("viewers"), F.count(F.when(F.col("returned"), True)).alias("returning"))
            .withColumn("returning", F.when(F.date_add("week_start", 14) <= log_end, F.col("returning")))
            .withColumn("retention", F.col("returning") / F.col("viewers")))


SHOW_RETENTION_SQL = f"""
WITH {_WEEKLY},
seen AS (SELECT DISTINCT week_start, show_title, show_id, device_id FROM weekly WHERE device_id IS NOT NULL)
SELECT week_start, show_title, show_id, viewers, came_back AS "returning", came_back / viewers AS retention
FROM (
  SELECT week_start, show_title, show_id, viewers,
         CASE WHEN week_start + INTERVAL 14 DAY <= (SELECT max(playback_start) FROM play_log) THEN returned END AS came_back
  FROM (
    SELECT a.week_start, a.show_title, a.show_id, count(*) AS viewers, count(b.device_id) AS returned
    FROM seen a LEFT JOIN seen b
      ON b.week_start = a.week_start + INTERVAL 7 DAY AND b.device_id = a.device_id
     AND b.show_id IS NOT DISTINCT FROM a.show_id AND b.show_title IS NOT DISTINCT FROM a.show_title
    GROUP BY ALL))
"""

MARKET_SHARE_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('week', playback_start) AS DATE) AS week_start, * FROM play_log l
  WHERE event_type_id = 1000
    AND playback_start <= CAST(date_trunc('week', playback_start) AS TIMESTAMP) + INTERVAL 7 DAY - INTERVAL 1 SECOND
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
s AS (
  SELECT 'global' AS market, * FROM p
  UNION ALL
  SELECT CAST(dma_id AS VARCHAR), * FROM p WHERE dma_id IS NOT NULL AND dma_id <> 0
),
totals AS (SELECT week_start, market, count(DISTINCT device_id) AS market_viewers FROM s GROUP BY ALL),
per_show AS (
  SELECT s.week_start, s.market, c.show_title, c.show_id, count(DISTINCT s.device_id) AS viewers
  FROM s JOIN show_content c ON s.content_id = c.content_id GROUP BY ALL
)
SELECT p.week_start, p.market, p.show_title, p.show_id, p.viewers, t.market_viewers,
       CASE WHEN t.market_viewers > 0 THEN p.viewers / t.market_viewers END AS share
FROM per_show p JOIN totals t USING (week_start, market)
"""

BACKTEST_RANKINGS_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('week', l.playback_start) AS DATE) AS week_start, l.device_id, l.dma_id, s.show_id, s.show_title
  FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000
    AND l.playback_start <= CAST(date_trunc('week', l.playback_start) AS TIMESTAMP) + INTERVAL 7 DAY - INTERVAL 1 SECOND
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
s AS (
  SELECT *, 'global' AS market FROM p
  UNION ALL
  SELECT *, CAST(dma_id AS VARCHAR) FROM p WHERE dma_id IS NOT NULL AND dma_id <> 0
),
top AS (
  SELECT week_start, market, show_id, show_title FROM s GROUP BY week_start, market, show_id, show_title
  QUALIFY row_number() OVER (PARTITION BY week_start, market ORDER BY count(DISTINCT device_id) DESC,
                             show_id ASC NULLS LAST, show_title ASC NULLS LAST) <= 10
),
d AS (
  SELECT DISTINCT week_start, market, device_id, show_id, show_title FROM s
  WHERE device_id IS NOT NULL AND week_start BETWEEN DATE '2024-01-08' AND DATE '2024-03-25'
),
f AS (
  SELECT d.week_start, d.market, d.device_id, o.week_start IS NOT NULL AS own, g.week_start IS NOT NULL AS everywhere
  FROM d
  LEFT JOIN top o ON o.week_start = d.week_start - 7 AND o.market = d.market
        AND o.show_id IS NOT DISTINCT FROM d.show_id AND o.show_title IS NOT DISTINCT FROM d.show_title
  LEFT JOIN top g ON g.week_start = d.week_start - 7 AND g.market = 'global'
        AND g.show_id IS NOT DISTINCT FROM d.show_id AND g.show_title IS NOT DISTINCT FROM d.show_title
)
SELECT week_start, market, count(DISTINCT device_id) AS audience, count(DISTINCT device_id) FILTER (own) AS reached,
       count(DISTINCT device_id) FILTER (everywhere) AS reached_global,
       count(DISTINCT device_id) FILTER (own) / count(DISTINCT device_id) AS hit_rate
FROM f GROUP BY ALL
"""
