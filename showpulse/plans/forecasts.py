"""Expected rankings of coming weeks, published before the weeks begin.

A request early in a week finds no ranking of it yet.  What a show is expected
to reach is a running mean of its weekly viewers, in which each earlier week
weighs less.  Only plays received before the week count, as they would have when
the list was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.functions.payloads import encode_ranking
from showpulse.functions.periods import DEFAULT_NAMESPACE, week_result_key, week_start
from showpulse.operators import metrics as m
from showpulse.plans.jobs import open_store
from showpulse.plans.popularity import market_slices, show_plays
from showpulse.session import fresh_dir
from showpulse.sources import result_store
from showpulse.sources.tables import Tables

FIRST_WEEK, LAST_WEEK = "2024-01-08", "2024-04-01"
# The weight of a week next to that of the week after it.
FADING = 0.8
SLICE = ["week_start", "market"]


def expected_viewers(plays: DataFrame, first_week: str, last_week: str, fading: float = FADING) -> DataFrame:
    """Expected viewers of every (week, market, show) from ``plays`` of all earlier weeks received by then.

    ``plays`` has a ``market`` and the show's columns.  A device counts for a
    week of plays from the first Monday after it was known, so its viewers are
    counted once and added up for all later weeks.
    """
    played = week_start("playback_start").alias("played")
    known = (plays.where("playback_start IS NOT NULL").groupBy("market", *m.SHOW_KEY, played, "device_id")
             .agg(F.min("received_at").alias("received_at")))
    since = F.greatest(F.date_add(week_start("received_at"), 7), F.date_add("played", 7), F.lit(first_week).cast("date"))
    counts = known.groupBy("market", *m.SHOW_KEY, "played", since.alias("since")).agg(F.count("device_id").alias("viewers"))
    weeks = F.sequence("since", F.lit(last_week).cast("date"), F.expr("INTERVAL 7 DAYS"))
    later = counts.where(F.col("since") <= F.lit(last_week).cast("date")).withColumn("week_start", F.explode(weeks))
    weight = (1 - fading) * F.pow(F.lit(fading), F.date_diff("week_start", "played") / 7 - 1)
    return later.groupBy(*SLICE, *m.SHOW_KEY).agg(F.sum(weight * F.col("viewers")).alias("expected_viewers"))


def publish_week_ahead(spark: SparkSession, tables_dir: str, store_dir: str | None = None, first_week: str = FIRST_WEEK,
                       last_week: str = LAST_WEEK, k: int = 10) -> DataFrame:
    """Publish the k shows expected to lead each coming week, globally and per market, and return them.

    Both weeks are Mondays.  Other keys of the store stay as they are.
    """
    t = Tables(spark, tables_dir)
    expected = expected_viewers(market_slices(show_plays(t, None, None)), first_week, last_week)
    order = [F.desc("expected_viewers"), F.asc_nulls_last("show_id"), F.asc_nulls_last("show_title")]
    path = f"{fresh_dir(spark, 'week-ahead')}/rows"
    (m.top_k(expected, order, k, by=SLICE).select(*SLICE, F.col("rank").cast("int").alias("rank"), *m.SHOW_KEY, "expected_viewers")
     .write.parquet(path))
    ranked = spark.read.parquet(path)
    payloads = ranked.groupBy(week_result_key("week_start", "market", DEFAULT_NAMESPACE).alias("cache_key")).agg(
        encode_ranking("rank", [*m.SHOW_KEY, "expected_viewers"]).alias("payload"))
    result_store.upsert(spark, open_store(spark, t, store_dir), payloads)
    return ranked
