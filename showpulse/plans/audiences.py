"""Stored daily audiences that answer the exact viewers of any period.

Every device gets a number once, and the audience of a show on one day and in
one market is a bitmap over these numbers.  A bitmap is stored as rows of 64
bits, without the empty ones, so small audiences stay small.  Devices are
numbered market by market, which keeps the bits of a market's audience close
together.  The audience of a period is the union of its days' bits: no play is
read again, and a device that watched on several days counts once.

Setting a bit twice changes nothing.  So late plays are added to their day as
further rows, and plays that are added again after a failure do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from showpulse.functions.periods import bound_timestamp, day_end, market_label, month_start
from showpulse.operators import metrics as m
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.operators.running import global_row_number
from showpulse.plans.jobs import CHECKED_RUNS_SQL
from showpulse.plans.popularity import market_slices
from showpulse.session import fresh_dir, parquet_exists
from showpulse.sources.tables import Tables

DEVICES = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("number", T.LongType())])
# ``after_end`` marks plays in the last second's fraction of a day, which a period that ends on this day leaves out.
AUDIENCES = T.StructType([
    T.StructField("after_end", T.BooleanType()),
    T.StructField("market", T.StringType()),
    T.StructField("show_title", T.StringType()),
    T.StructField("show_id", T.LongType()),
    T.StructField("word", T.LongType()),
    T.StructField("bits", T.LongType()),
    T.StructField("play_date", T.DateType()),
    T.StructField("play_month", T.DateType()),
])
LOADS = T.StructType([T.StructField("received_until", T.TimestampNTZType())])


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, empty if nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if parquet_exists(spark, path) else spark.createDataFrame([], schema)


def number_devices(spark: SparkSession, seen: DataFrame, path: str) -> DataFrame:
    """Give devices of ``seen(device_id, market)`` that have no number yet the next ones; return all numbers."""
    known = read_stored(spark, path, DEVICES)
    new = (seen.join(known, "device_id", "left_anti").groupBy("device_id").agg(F.min("market").alias("market"))
           .select("device_id", F.struct("market", "device_id").alias("place")))
    first = known.agg(F.max("number")).first()[0]
    numbered = global_row_number(new, "place", "number")
    numbered.select("device_id", (F.col("number") + (-1 if first is None else first)).alias("number")).write.mode("append").parquet(path)
    return spark.read.schema(DEVICES).parquet(path)


def add_audiences(spark: SparkSession, plays: DataFrame, shows: DataFrame, internal: DataFrame, root: str) -> None:
    """Add qualifying plays to the stored audiences of their days, whenever they arrive."""
    started = F.col("playback_start")
    joined = join_show_catalog(qualifying_plays(plays, internal), shows).where(F.col("device_id").isNotNull() & started.isNotNull())
    path = f"{fresh_dir(spark, 'watched')}/rows"
    (joined.select(F.to_date(started).alias("play_date"), (started > day_end(F.to_date(started))).alias("after_end"), "dma_id",
                   *m.SHOW_KEY, "device_id").distinct().write.parquet(path))
    watched = spark.read.parquet(path)
    numbers = number_devices(spark, watched.select("device_id", F.col("dma_id").alias("market")), f"{root}/devices")
    bit = F.expr("shiftleft(1L, CAST(number % 64 AS INT))")
    words = (market_slices(watched.join(numbers, "device_id")).withColumn("word", F.floor(F.col("number") / 64))
             .groupBy("play_date", "after_end", "market", *m.SHOW_KEY, "word").agg(F.bit_or(bit).alias("bits")))
    (words.withColumn("play_month", month_start("play_date")).hint("rebalance", "play_month")
     .sortWithinPartitions("play_month", "play_date", "market", "show_id", "word").write.mode("append").partitionBy("play_month").parquet(f"{root}/audiences"))


def period_viewers(audiences: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact viewers of every show in each of ``periods(start_date, end_date, market)``, from stored audiences alone."""
    spec = ["start_date", "end_date", "market"]
    days = (periods.where("start_date <= end_date")
            .withColumn("play_date", F.explode(F.sequence("start_date", "end_date")))
            .withColumn("play_month", month_start("play_date")))
    inside = days.join(audiences, ["play_month", "play_date", "market"]).where(~F.col("after_end") | (F.col("play_date") < F.col("end_date")))
    return (inside.groupBy(*spec, *m.SHOW_KEY, "word").agg(F.bit_or("bits").alias("bits"))
            .groupBy(*spec, *m.SHOW_KEY).agg(F.sum(F.bit_count("bits")).cast("long").alias("viewers")))


def requested_periods(runs: DataFrame) -> DataFrame:
    """The distinct dates and markets of requested runs whose bounds are valid."""
    start, end = bound_timestamp("start_date"), bound_timestamp("end_date")
    return runs.where(start.isNotNull() & end.isNotNull()).select(
        F.to_date(start).alias("start_date"), F.to_date(end).alias("end_date"), market_label("dma_id").alias("market")).distinct()


def viewer_bitmaps(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Viewers of every requested period, market and show, answered from stored daily audiences.

    Plays received since the last run with the same ``state_dir`` are added
    first: those that arrived by the day after they began, then the late ones.
    """
    t = Tables(spark, tables_dir)
    root = state_dir or fresh_dir(spark, "viewer-bitmaps")
    until = read_stored(spark, f"{root}/loads", LOADS).agg(F.max("received_until")).first()[0]
    new = t.play_log if until is None else t.play_log.where(F.col("received_at") >= F.lit(until).cast("timestamp_ntz"))
    late = F.coalesce(F.to_date("received_at") > F.date_add(F.to_date("playback_start"), 1), F.lit(False))
    for plays in (new.where(~late), new.where(late)):
        add_audiences(spark, plays, t.show_content, t.internal_traffic, root)
    new.agg(F.max("received_at").alias("received_until")).write.mode("append").parquet(f"{root}/loads")
    return period_viewers(read_stored(spark, f"{root}/audiences", AUDIENCES), requested_periods(t.job_runs))


# Reference SQL (DuckDB): the viewers of each period counted from its plays.
VIEWER_BITMAPS_SQL = f"""
WITH {CHECKED_RUNS_SQL},
periods AS (
  SELECT DISTINCT CAST(start_ts AS DATE) AS start_date, CAST(end_ts AS DATE) AS end_date, market
  FROM reasoned WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
),
joined AS (
  SELECT l.*, s.show_id, s.show_title FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000 AND l.device_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
)
SELECT p.start_date, p.end_date, p.market, j.show_title, j.show_id, count(DISTINCT j.device_id) AS viewers
FROM periods p JOIN joined j ON j.playback_start >= p.start_date AND j.playback_start <= p.end_date + INTERVAL 86399 SECOND
                            AND (p.market = 'global' OR CAST(j.dma_id AS VARCHAR) = p.market)
GROUP BY ALL
"""
