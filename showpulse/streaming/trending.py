"""Hourly top shows by distinct viewers, kept current as plays arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from showpulse.functions.periods import hour_start
from showpulse.operators import metrics as m
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.session import fresh_dir, parquet_exists
from showpulse.sources.tables import Tables
from showpulse.streaming.common import (distinct_values, job_dirs, overwrite_partitions,
                                        log_stream, run_until_caught_up)

VIEWS_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("show_title", T.StringType()),
    T.StructField("show_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("play_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
GAINS_SCHEMA = T.StructType([f for f in VIEWS_SCHEMA.fields if f.name != "device_id"] + [T.StructField("viewers", T.LongType())])
# A batch that touches no more hours than this reads only their part of the stored days.
FEW_HOURS = 500
RESULT_COLUMNS = ["hour_start", "rank", "show_title", "show_id", "viewers"]


def hourly_views(plays: DataFrame, shows: DataFrame, internal: DataFrame) -> DataFrame:
    """Distinct (hour, show, device) rows of the qualifying plays, tagged with their play date."""
    joined = join_show_catalog(qualifying_plays(plays, internal), shows).where(F.col("playback_start").isNotNull())
    return (joined.select(hour_start("playback_start").alias("hour_start"), *m.SHOW_KEY, "device_id")
            .distinct().withColumn("play_date", F.to_date("hour_start")))


def unseen_views(views: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that the stored ones lack."""
    keys = ["hour_start", *m.SHOW_KEY, "device_id"]
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in keys]
    return views.alias("new").join(stored.select(*keys).alias("old"), same, "left_anti")


def hourly_top_shows(gains: DataFrame, k: int = 5) -> DataFrame:
    """Top k shows by distinct viewers of every hour, from the viewers that each batch added."""
    agg = gains.groupBy("hour_start", *m.SHOW_KEY).agg(F.sum("viewers").alias("viewers"))
    ranked = m.top_k(agg, m.show_order(), k, by=["hour_start"])
    return ranked.select(*RESULT_COLUMNS, F.to_date("hour_start").alias("play_date"))


def live_trending_shows(spark: SparkSession, tables_dir: str, source: str | None = None,
                        state_dir: str | None = None, k: int = 5, files_per_batch: int | None = None) -> DataFrame:
    """Stream the log and keep each hour's top k current; return every hour's result.

    A device counts for an hour and show in the first batch that brings it
    there.  Each batch looks up its own rows among those stored for its hours,
    stores the new ones and their number, and the days it touches are ranked
    from these numbers.  So late plays update their hour, and a repeated batch
    replaces its own rows.
    """
    t = Tables(spark, tables_dir)
    root = job_dirs(spark, "live-trending", state_dir)
    views_dir, gains_dir, out_dir = f"{root}/views", f"{root}/gains", f"{root}/hourly"
    shows, internal = t.show_content, t.internal_traffic

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        work = fresh_dir(spark, "hourly-views")
        hourly_views(batch, shows, internal).write.parquet(f"{work}/views")
        views = spark.read.parquet(f"{work}/views")
        days = distinct_values(views, "play_date")
        if not days:
            return
        if parquet_exists(spark, views_dir):
            stored = spark.read.schema(VIEWS_SCHEMA).parquet(views_dir).where(F.col("play_date").isin(days) & (F.col("batch_id") < batch_id))
            hours = distinct_values(views, "hour_start")
            views = unseen_views(views, stored.where(F.col("hour_start").isin(hours)) if len(hours) <= FEW_HOURS else stored)
        overwrite_partitions(views.select("*", number).sortWithinPartitions("play_date", "hour_start"), views_dir, ["play_date", "batch_id"])
        added = spark.read.schema(VIEWS_SCHEMA).parquet(views_dir).where(F.col("play_date").isin(days) & (F.col("batch_id") == batch_id))
        gains = added.groupBy("play_date", "hour_start", *m.SHOW_KEY).agg(F.count("device_id").alias("viewers"))
        overwrite_partitions(gains.select("*", number), gains_dir, ["play_date", "batch_id"])
        gains = spark.read.schema(GAINS_SCHEMA).parquet(gains_dir).where(F.col("play_date").isin(days) & (F.col("batch_id") <= batch_id))
        overwrite_partitions(hourly_top_shows(gains, k), out_dir, ["play_date"])

    run_until_caught_up(log_stream(spark, tables_dir, source, files_per_batch),
                        f"{root}/checkpoint", handle)
    if not parquet_exists(spark, out_dir):
        return spark.createDataFrame([], "hour_start timestamp_ntz, rank int, show_title string, show_id bigint, "
                                         "viewers bigint")
    return spark.read.parquet(out_dir).select(*RESULT_COLUMNS)


# Reference SQL (DuckDB) of the final hourly result.
LIVE_TRENDING_SHOWS_SQL = """
WITH joined AS (
  SELECT l.*, s.show_id, s.show_title FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000 AND l.playback_start IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
agg AS (
  SELECT date_trunc('hour', playback_start) AS hour_start, show_title, show_id,
         count(DISTINCT device_id) AS viewers
  FROM joined GROUP BY ALL
)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start
            ORDER BY viewers DESC, show_id ASC NULLS LAST, show_title ASC NULLS LAST) AS INTEGER) AS rank,
       show_title, show_id, viewers
FROM agg QUALIFY rank <= 5
"""
