"""Whether devices that ask for recommendations then watch what a fresh list would have offered.

The store is imagined to be refreshed every full hour.  A request is given the
chart of its week and market as it stood at the last full hour, made of the plays
received by then.  The shows of that list which the device watches within the
next seven days are counted.

No chart is counted anew for each hour.  A device counts for a show from the
first full hour after one of its plays was received, so the viewers at any hour
are a running sum over the hours in which the show gained some.  What devices
watch is kept as the first and last start per show and week: seven days touch two
weeks, and in each of them one of these two bounds decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from showpulse.functions.periods import hour_start, in_week, market_label, week_start
from showpulse.operators import metrics as m
from showpulse.plans.popularity import market_slices, show_plays
from showpulse.sources.tables import Tables

SLICE = ["week_start", "market"]
LIST_LENGTH = 10


def charts_at(plays: DataFrame, hours: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """The k leading shows of each ``hours(week_start, market, as_of)``, from plays received before ``as_of``.

    ``plays`` has a ``market`` and the show's columns.  ``as_of`` are full hours
    within their week.  Hours at which nothing was known yet have no rows.
    """
    wanted = hours.groupBy(*SLICE).agg(F.collect_set("as_of").alias("wanted"))
    in_time = F.col("received_at") < F.date_add("week_start", 7).cast("timestamp_ntz")
    asked = (plays.where(in_week("playback_start")).withColumn("week_start", week_start("playback_start")).where(in_time)
             .join(wanted.select(*SLICE), SLICE, "left_semi"))
    show = [*SLICE, *m.SHOW_KEY]
    known = asked.groupBy(*show, "device_id").agg(F.min("received_at").alias("received_at"))
    gains = known.groupBy(*show, (hour_start("received_at") + F.expr("INTERVAL 1 HOUR")).alias("since")).agg(
        F.count("device_id").alias("gained"))
    in_order = Window.partitionBy(*show).orderBy("since")
    reach = gains.select(*show, "since", F.lead("since").over(in_order).alias("until"), F.sum("gained").over(in_order).alias("viewers"))
    standing = F.filter("wanted", lambda hour: (hour >= F.col("since")) & (F.col("until").isNull() | (hour < F.col("until"))))
    at_hours = reach.join(wanted, SLICE).select(*show, "viewers", F.explode(standing).alias("as_of"))
    return m.top_k(at_hours, m.show_order(), k, by=[*SLICE, "as_of"]).select(*SLICE, "as_of", "rank", *m.SHOW_KEY)


def request_uptake(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Per request: the length of its list, how many of the shows were watched, and the best rank of these.

    A market without plays has an empty list; the global one does not stand in.
    """
    t = Tables(spark, tables_dir)
    plays = show_plays(t, None, None)
    requests = t.context_requests.select(
        "request_id", "device_id", "requested_at", week_start("requested_at").alias("week_start"),
        market_label("dma_id").alias("market"), hour_start("requested_at").alias("as_of"))
    hour = [*SLICE, "as_of"]
    charts = charts_at(market_slices(plays), requests.select(*hour), k)
    weeks = F.explode(F.array("week_start", F.date_add("week_start", 7)))
    offered = requests.join(charts, hour, "left").withColumn("played", weeks).alias("o")
    watched = plays.groupBy("device_id", *m.SHOW_KEY, week_start("playback_start").alias("played")).agg(
        F.min("playback_start").alias("first"), F.max("playback_start").alias("last")).alias("w")
    same = [F.col(f"o.{c}") == F.col(f"w.{c}") for c in ("device_id", "played")]
    same += [F.col(f"o.{c}").eqNullSafe(F.col(f"w.{c}")) for c in m.SHOW_KEY]
    soon = (F.col("last") >= F.col("requested_at")) & (F.col("first") < F.col("requested_at") + F.expr("INTERVAL 7 DAYS"))
    hit = F.when(soon, F.col("rank"))
    return offered.join(watched, same, "left").groupBy("request_id").agg(
        F.coalesce(F.max("rank"), F.lit(0)).alias("listed"), F.size(F.collect_set(hit)).alias("watched"), F.min(hit).alias("best_rank"))


# Reference SQL (DuckDB): every chart counted from the plays themselves.
REQUEST_UPTAKE_SQL = """
WITH joined AS (
  SELECT l.*, s.show_id, s.show_title FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000 AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
requests AS (
  SELECT *, date_trunc('hour', requested_at) AS as_of, date_trunc('week', requested_at) AS monday, coalesce(dma_id, 0) AS market
  FROM context_requests
),
viewed AS (
  SELECT h.as_of, h.market, show_title, show_id, count(DISTINCT j.device_id) AS viewers
  FROM (SELECT DISTINCT as_of, monday, market FROM requests) h JOIN joined j
    ON j.playback_start BETWEEN h.monday AND h.monday + INTERVAL 7 DAYS - INTERVAL 1 SECOND
    AND (h.market = 0 OR j.dma_id = h.market) AND j.received_at < h.as_of
  GROUP BY ALL
),
charts AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, market
                               ORDER BY viewers DESC, show_id ASC NULLS LAST, show_title ASC NULLS LAST) AS rank
  FROM viewed QUALIFY rank <= 10
),
offered AS (
  SELECT r.request_id, c.rank, EXISTS (
    SELECT 1 FROM joined j WHERE j.device_id = r.device_id AND j.show_id IS NOT DISTINCT FROM c.show_id
      AND j.show_title IS NOT DISTINCT FROM c.show_title
      AND j.playback_start >= r.requested_at AND j.playback_start < r.requested_at + INTERVAL 7 DAYS) AS hit
  FROM requests r LEFT JOIN charts c ON c.as_of = r.as_of AND c.market = r.market
)
SELECT request_id, CAST(count(rank) AS INTEGER) AS listed, CAST(count(rank) FILTER (hit) AS INTEGER) AS watched,
       CAST(min(rank) FILTER (hit) AS INTEGER) AS best_rank
FROM offered GROUP BY request_id
"""
