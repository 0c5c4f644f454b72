"""Show rankings over one period: the curated popularity chart and its parts.

The flagship job is :func:`curated_popularity`: qualifying plays (playback
events of the period and market, internal addresses excluded) are joined to
the catalogue and grouped per (show_title, show_id); shows are ranked by
distinct viewing devices and the top k kept.  The other jobs expose single
metrics, market slices or approximations of the same computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.functions.periods import slice_label
from showpulse.operators import metrics as m
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.sources.tables import Tables

# Example period used when a job is run without one: the second week of 2024.
DEFAULT_START = "2024-01-08 00:00:00"
DEFAULT_END = "2024-01-14 23:59:59"

RANKING_COLUMNS = ["rank", "show_title", "show_id", "viewers", "sessions", "duration_minutes"]


def show_plays(t: Tables, start: str | None, end: str | None, market: int | None = None) -> DataFrame:
    """Qualifying plays of a period joined to their catalogue rows."""
    plays = qualifying_plays(t.play_log, t.internal_traffic, start, end, market)
    return join_show_catalog(plays, t.show_content)


def rank_shows(joined: DataFrame, k: int, by: list[str] | None = None) -> DataFrame:
    """Top k shows by viewers (per ``by`` slice) with sessions and minutes."""
    ranked = m.top_k(m.show_audience(joined, by), m.show_order(), k, by)
    return ranked.select(*(by or []), *RANKING_COLUMNS)


def curated_popularity(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END, market: int | None = None, k: int = 10) -> DataFrame:
    """Top k shows by distinct viewers of one period and optional market."""
    if k < 0:
        raise ValueError("k must be 0 or more")
    return rank_shows(show_plays(Tables(spark, tables_dir), start, end, market), k)


def show_viewers(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Exact distinct viewing devices of every show over a period."""
    joined = show_plays(Tables(spark, tables_dir), start, end)
    return joined.groupBy(*m.SHOW_KEY).agg(m.viewers().alias("viewers"))


def show_sessions(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Exact distinct view sessions of every show over a period."""
    joined = show_plays(Tables(spark, tables_dir), start, end)
    return joined.groupBy(*m.SHOW_KEY).agg(F.count_distinct("session_id").alias("sessions"))


def show_duration_minutes(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Minutes watched of every show over a period, at one decimal."""
    joined = show_plays(Tables(spark, tables_dir), start, end)
    return joined.groupBy(*m.SHOW_KEY).agg(m.minutes().alias("duration_minutes"))


def top_shows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k shows with most distinct viewers over the whole log, unfiltered."""
    t = Tables(spark, tables_dir)
    joined = join_show_catalog(t.play_log, t.show_content)
    agg = joined.groupBy(*m.SHOW_KEY).agg(m.viewers().alias("viewers"))
    return m.top_k(agg, m.show_order(), k).select("rank", "show_title", "show_id", "viewers")


def market_slices(plays: DataFrame) -> DataFrame:
    """Each play once in the ``global`` slice and once in its own market, if known."""
    slices = F.array_compact(F.array(F.lit("global"), slice_label("dma_id")))
    return plays.withColumn("market", F.explode(slices))


def market_rankings(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, k: int = 10) -> DataFrame:
    """Top k shows of one period in every market and globally, in one pass."""
    joined = show_plays(Tables(spark, tables_dir), start, end)
    return rank_shows(market_slices(joined), k, by=["market"])


def period_totals(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Audience of a period across all shows, globally and per market."""
    t = Tables(spark, tables_dir)
    plays = qualifying_plays(t.play_log, t.internal_traffic, start, end)
    return market_slices(plays).groupBy("market").agg(*m.audience("minutes"))


def content_popularity(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                       end: str = DEFAULT_END, k: int = 20) -> DataFrame:
    """Top k individual content ids (episodes, channels) by viewers over a period."""
    t = Tables(spark, tables_dir)
    plays = qualifying_plays(t.play_log, t.internal_traffic, start, end)
    agg = plays.where(F.col("content_id").isNotNull()).groupBy("content_id").agg(*m.audience())
    ranked = m.top_k(agg, [F.desc("viewers"), F.asc("content_id")], k)
    return ranked.select("rank", "content_id", "viewers", "sessions", "duration_minutes")


def show_market_reach(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Markets each show was watched in, its viewers there and its strongest market."""
    joined = show_plays(Tables(spark, tables_dir), start, end)
    in_market = joined.where(F.col("dma_id").isNotNull() & (F.col("dma_id") != 0))
    per_market = in_market.groupBy(*m.SHOW_KEY, "dma_id").agg(m.viewers().alias("devices"))
    watched = F.col("devices") > 0
    reach = per_market.groupBy(*m.SHOW_KEY).agg(
        F.count(F.when(watched, True)).alias("markets"),
        F.max_by(F.when(watched, F.col("dma_id")),
                 F.when(watched, F.struct(F.col("devices"), -F.col("dma_id")))).alias("top_market"),
    )
    audience = in_market.groupBy(*m.SHOW_KEY).agg(m.viewers().alias("viewers"))
    r, a = reach.alias("r"), audience.alias("a")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in m.SHOW_KEY]
    return r.join(a, cond).select("r.show_title", "r.show_id", "r.markets", "a.viewers", "r.top_market")


def viewer_sketches(joined: DataFrame, by: list[str], lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of viewing devices per group.

    Sketches of days or markets can be unioned (``hll_union_agg``) into the
    sketch of a longer period without counting a device twice.
    """
    return joined.groupBy(*by).agg(F.hll_sketch_agg("device_id", lg_k).alias("viewers_sketch"))


def approx_show_viewers(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, lg_k: int = 14) -> DataFrame:
    """Distinct viewers per show estimated from a HyperLogLog sketch.

    With ``lg_k`` 14 the relative standard error is about 0.8%, so 5% is six
    standard errors; small groups are counted exactly by the sketch's list mode.
    """
    sketches = viewer_sketches(show_plays(Tables(spark, tables_dir), start, end), m.SHOW_KEY, lg_k)
    return sketches.select(*m.SHOW_KEY, F.hll_sketch_estimate("viewers_sketch").cast("double").alias("viewers_est"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of seconds played per show, from a quantile sketch."""
    joined = show_plays(Tables(spark, tables_dir), start, end).where(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return (joined.groupBy(*m.SHOW_KEY)
            .agg(F.count("duration_s").alias("n"), q.alias("q"))
            .select(*m.SHOW_KEY, "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


# Reference SQL (DuckDB) of the jobs above, over views named after the tables.
# Minutes are rounded half up exactly from the integer total of seconds.
_MINUTES = "CAST(sign(sum({d})) * ((abs(sum({d})) * 10 + 30) // 60) / 10.0 AS DOUBLE)"
_QUALIFYING = """
plays AS (
  SELECT l.* FROM play_log l
  WHERE l.event_type_id = 1000
    AND l.playback_start BETWEEN TIMESTAMP '2024-01-08 00:00:00' AND TIMESTAMP '2024-01-14 23:59:59'
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
joined AS (
  SELECT p.*, s.show_id, s.show_title FROM plays p JOIN show_content s ON p.content_id = s.content_id
)"""
_ORDER = "viewers DESC, show_id ASC NULLS LAST, show_title ASC NULLS LAST"

CURATED_POPULARITY_SQL = f"""
WITH {_QUALIFYING},
agg AS (
  SELECT show_title, show_id, count(DISTINCT device_id) AS viewers, count(DISTINCT session_id) AS sessions,
         {_MINUTES.format(d="duration_s")} AS duration_minutes
  FROM joined GROUP BY show_title, show_id
)
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank, show_title, show_id, viewers, sessions,
       duration_minutes
FROM agg QUALIFY rank <= 10
"""

SHOW_VIEWERS_SQL = f"""
WITH {_QUALIFYING}
SELECT show_title, show_id, count(DISTINCT device_id) AS viewers FROM joined GROUP BY show_title, show_id
"""

SHOW_SESSIONS_SQL = f"""
WITH {_QUALIFYING}
SELECT show_title, show_id, count(DISTINCT session_id) AS sessions FROM joined GROUP BY show_title, show_id
"""

SHOW_DURATION_MINUTES_SQL = f"""
WITH {_QUALIFYING}
SELECT show_title, show_id, {_MINUTES.format(d="duration_s")} AS duration_minutes
FROM joined GROUP BY show_title, show_id
"""

TOP_SHOWS_SQL = f"""
WITH agg AS (
  SELECT s.show_title, s.show_id, count(DISTINCT l.device_id) AS viewers
  FROM play_log l JOIN show_content s ON l.content_id = s.content_id GROUP BY s.show_title, s.show_id
)
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank, show_title, show_id, viewers
FROM agg QUALIFY rank <= 10
"""

MARKET_RANKINGS_SQL = f"""
WITH {_QUALIFYING},
sliced AS (
  SELECT 'global' AS market, * FROM joined
  UNION ALL
  SELECT CAST(dma_id AS VARCHAR) AS market, * FROM joined WHERE dma_id IS NOT NULL AND dma_id <> 0
),
agg AS (
  SELECT market, show_title, show_id, count(DISTINCT device_id) AS viewers, count(DISTINCT session_id) AS sessions,
         {_MINUTES.format(d="duration_s")} AS duration_minutes
  FROM sliced GROUP BY market, show_title, show_id
)
SELECT market, CAST(row_number() OVER (PARTITION BY market ORDER BY {_ORDER}) AS INTEGER) AS rank,
       show_title, show_id, viewers, sessions, duration_minutes
FROM agg QUALIFY rank <= 10
"""

PERIOD_TOTALS_SQL = f"""
WITH {_QUALIFYING},
sliced AS (
  SELECT 'global' AS market, * FROM plays
  UNION ALL
  SELECT CAST(dma_id AS VARCHAR) AS market, * FROM plays WHERE dma_id IS NOT NULL AND dma_id <> 0
)
SELECT market, count(DISTINCT device_id) AS viewers, count(DISTINCT session_id) AS sessions,
       {_MINUTES.format(d="duration_s")} AS minutes
FROM sliced GROUP BY market
"""

CONTENT_POPULARITY_SQL = f"""
WITH {_QUALIFYING},
agg AS (
  SELECT content_id, count(DISTINCT device_id) AS viewers, count(DISTINCT session_id) AS sessions,
         {_MINUTES.format(d="duration_s")} AS duration_minutes
  FROM plays WHERE content_id IS NOT NULL GROUP BY content_id
)
SELECT CAST(row_number() OVER (ORDER BY viewers DESC, content_id) AS INTEGER) AS rank, content_id, viewers,
       sessions, duration_minutes
FROM agg QUALIFY rank <= 20
"""

SHOW_MARKET_REACH_SQL = f"""
WITH {_QUALIFYING},
m AS (SELECT * FROM joined WHERE dma_id IS NOT NULL AND dma_id <> 0),
pm AS (SELECT show_title, show_id, dma_id, count(DISTINCT device_id) AS devices FROM m
       GROUP BY show_title, show_id, dma_id),
best AS (SELECT show_title, show_id, dma_id FROM pm WHERE devices > 0
         QUALIFY row_number() OVER (PARTITION BY show_title, show_id ORDER BY devices DESC, dma_id) = 1),
agg AS (SELECT show_title, show_id, count(DISTINCT CASE WHEN device_id IS NOT NULL THEN dma_id END) AS markets,
               count(DISTINCT device_id) AS viewers FROM m GROUP BY show_title, show_id)
SELECT a.show_title, a.show_id, a.markets, a.viewers, b.dma_id AS top_market
FROM agg a LEFT JOIN best b ON a.show_title IS NOT DISTINCT FROM b.show_title
                           AND a.show_id IS NOT DISTINCT FROM b.show_id
"""
