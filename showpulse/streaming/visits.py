"""Visits of devices, kept current as plays arrive.

A visit is a run of one device's events with less than half an hour from one
start to the next.  Events arrive late, so a visit that was reported may still
grow, or two may become one.  Every micro-batch therefore stores its events,
finds the stored visits that its events touch, and counts only these again.
What changed is added to a log of visits, in which the latest entry counts.

Events and visits are stored by month, and by the batch they came with.  A
batch that is repeated after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from showpulse.operators.running import earlier
from showpulse.session import fresh_dir, parquet_exists
from showpulse.streaming.common import distinct_values, job_dirs, log_stream, overwrite_partitions, run_until_caught_up

SECOND = 1_000_000
SILENCE = 30 * 60 * SECOND
DAY = 24 * 3600 * SECOND
EPOCH = "1970-01-01"

EVENTS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("content_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
# One entry per change and month that the visit touches; ``events`` is null once a visit has become part of another.
VISITS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("begin", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("contents", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


def _moment(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))


def _months(begin: str, end: str) -> Column:
    """First days of all months between two moments."""
    first, last = (F.trunc(F.to_date(_moment(F.col(c))), "month") for c in (begin, end))
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def _days(begin: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.floor(begin / DAY), F.floor(end / DAY)))


def daily_spans(moments: DataFrame) -> DataFrame:
    """Spans of ``moments(device_id, begin)`` with less than the silence between them, cut at midnight."""
    day = Window.partitionBy("device_id", "day").orderBy("begin")
    silent = F.col("begin") - F.lag("begin").over(day) >= SILENCE
    opened = moments.withColumn("day", F.floor(F.col("begin") / DAY)).withColumn("opens", F.when(silent, 1).otherwise(0))
    numbered = opened.withColumn("span", F.sum("opens").over(day))
    return numbered.groupBy("device_id", "day", "span").agg(F.min("begin").alias("begin"), F.max("begin").alias("end")).drop("day", "span")


def joined_spans(spans: DataFrame) -> DataFrame:
    """Join ``spans(device_id, begin, end)`` of a device with less than the silence between them."""
    spans = spans.groupBy("device_id", "begin").agg(F.max("end").alias("end"))
    seen = earlier(spans, ["device_id"], "begin", "end", F.max, "until", DAY)
    silent = F.col("begin") - F.col("until") >= SILENCE
    opened = seen.select("device_id", "begin", "end", F.when(F.coalesce(silent, F.lit(True)), 1).otherwise(0).alias("opens"))
    counted = earlier(opened, ["device_id"], "begin", "opens", F.sum, "before", DAY)
    visit = F.col("opens") + F.coalesce("before", F.lit(0))
    return counted.groupBy("device_id", visit.alias("visit")).agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("visit")


def touched_visits(visits: DataFrame, spans: DataFrame) -> DataFrame:
    """Stored visits with less than the silence between them and some new span of the same device."""
    new = spans.select("device_id", F.col("begin").alias("new_begin"), F.col("end").alias("new_end"),
                       _days(F.col("begin") - SILENCE, F.col("end") + SILENCE).alias("day"))
    held = visits.select("device_id", "begin", "end", _days(F.col("begin"), F.col("end")).alias("day"))
    near = (F.col("new_begin") - F.col("end") < SILENCE) & (F.col("begin") - F.col("new_end") < SILENCE)
    return held.join(new, ["device_id", "day"]).where(near).select("device_id", "begin", "end").distinct()


def count_visits(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Add to every visit how many events and contents it holds."""
    daily = visits.withColumn("day", _days(F.col("begin"), F.col("end")))
    held = events.select("device_id", "start", "event_id", "content_id", F.floor(F.col("start") / DAY).alias("day"))
    inside = daily.join(held, ["device_id", "day"]).where("start BETWEEN begin AND end")
    return inside.groupBy("device_id", "begin", "end").agg(F.count_distinct("event_id").alias("events"),
                                                           F.count_distinct("content_id").alias("contents"))


def latest_visits(log: DataFrame) -> DataFrame:
    """The visits that a log, or some whole months of it, ends with."""
    last = F.max_by(F.struct("end", "events", "contents"), "batch_id").alias("last")
    return log.groupBy("device_id", "begin").agg(last).select("device_id", "begin", "last.*").where("events IS NOT NULL")


def reported_visits(spark: SparkSession, state_dir: str, ended_by: str | None = None) -> DataFrame:
    """Visits in a stream's folder; with ``ended_by``, those whose device had then been silent for half an hour."""
    log = spark.read.schema(VISITS).parquet(f"{state_dir}/visits")
    visits = latest_visits(log.where(F.col("month") == F.trunc(F.to_date(_moment(F.col("begin"))), "month")))
    if ended_by is not None:
        visits = visits.where(_moment(F.col("end") + SILENCE) <= F.lit(ended_by).cast("timestamp_ntz"))
    return visits.select("device_id", _moment(F.col("begin")).alias("visit_start"), _moment(F.col("end")).alias("visit_end"),
                         "events", "contents")


def stream_session_ends(spark: SparkSession, tables_dir: str, source: str | None = None, state_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream the log and keep each device's visits current; return all visits once the input has ended.

    While the stream runs, :func:`reported_visits` gives the visits that are
    over at a moment.  Run again with the same ``state_dir`` to go on.
    """
    root = job_dirs(spark, "visits", state_dir)
    events_dir, visits_dir = f"{root}/events", f"{root}/visits"

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        start = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), "playback_start")
        rows = batch.where("device_id IS NOT NULL AND playback_start IS NOT NULL").select(
            "device_id", start.alias("start"), "event_id", "content_id",
            F.trunc(F.to_date("playback_start"), "month").alias("month"), number).distinct()
        overwrite_partitions(rows, events_dir, ["month", "batch_id"])
        if not parquet_exists(spark, events_dir):
            return
        events = spark.read.schema(EVENTS).parquet(events_dir).where(F.col("batch_id") <= batch_id)
        work = fresh_dir(spark, "visit-changes")
        new = events.where(F.col("batch_id") == batch_id).select("device_id", F.col("start").alias("begin"))
        joined_spans(daily_spans(new)).write.parquet(f"{work}/spans")
        spans = spark.read.parquet(f"{work}/spans")
        touched = spans.limit(0)
        if parquet_exists(spark, visits_dir):
            around = spans.select((F.col("begin") - SILENCE).alias("begin"), (F.col("end") + SILENCE).alias("end"))
            months = distinct_values(around.select(_months("begin", "end").alias("month")), "month")
            log = spark.read.schema(VISITS).parquet(visits_dir).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
            touched = touched_visits(latest_visits(log), spans)
        touched.write.parquet(f"{work}/touched")
        touched = spark.read.parquet(f"{work}/touched")
        joined_spans(spans.unionByName(touched)).write.parquet(f"{work}/visits")
        visits = spark.read.parquet(f"{work}/visits")
        months = distinct_values(visits.select(_months("begin", "end").alias("month")), "month")
        counted = count_visits(visits, events.where(F.col("month").isin(months)))
        gone = touched.join(visits, ["device_id", "begin"], "left_anti").select(
            "*", F.lit(None).cast("long").alias("events"), F.lit(None).cast("long").alias("contents"))
        changes = counted.unionByName(gone).select("*", _months("begin", "end").alias("month"), number)
        overwrite_partitions(changes, visits_dir, ["month", "batch_id"])

    run_until_caught_up(log_stream(spark, tables_dir, source, files_per_batch), f"{root}/checkpoint", handle)
    if not parquet_exists(spark, visits_dir):
        return spark.createDataFrame([], "device_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, events bigint, contents bigint")
    return reported_visits(spark, root)


# Reference SQL (DuckDB): the visits of the whole log at once.
STREAM_SESSION_ENDS_SQL = """
WITH starts AS (
  SELECT *, lag(playback_start) OVER (PARTITION BY device_id ORDER BY playback_start) AS before
  FROM play_log WHERE device_id IS NOT NULL AND playback_start IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR playback_start - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY playback_start) AS visit
  FROM starts
)
SELECT device_id, min(playback_start) AS visit_start, max(playback_start) AS visit_end,
       count(DISTINCT event_id) AS events, count(DISTINCT content_id) AS contents
FROM numbered GROUP BY device_id, visit
"""
