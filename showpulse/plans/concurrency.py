"""The most devices that watched a show at the same moment.

A play is an interval of time.  Overlapping plays of one device are cut so that
the device counts once, and every start and end becomes a step up or down.  The
sum of all steps so far is the number of devices that watch.

Both passes go through time in order.  To spread a show that everybody watches,
or a device that never stops, time is cut into slices: each slice is passed
through on its own and begins with what earlier slices left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.operators import metrics as m
from showpulse.operators.running import earlier
from showpulse.plans.popularity import market_slices, show_plays
from showpulse.sources.tables import Tables

SECOND = 1_000_000
SLICE_HOURS = 6
# The end of plays that go on beyond the last timestamp (in microseconds).
NEVER = (1 << 63) - 1
AUDIENCE = ["market", *m.SHOW_KEY]


def peak_audiences(plays: DataFrame, by: list[str], slice_hours: int = SLICE_HOURS) -> DataFrame:
    """The greatest number of devices with a play under way, and the first moment it was reached.

    ``plays`` needs ``device_id, playback_start, duration_s`` and the columns
    ``by``.  A play includes its start and excludes its end.  Plays without a
    device, a start or a positive duration are dropped.
    """
    length = slice_hours * 3600 * SECOND
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timed = plays.where("device_id IS NOT NULL AND playback_start IS NOT NULL AND duration_s > 0").withColumn(
        "start", F.timestamp_diff("MICROSECOND", epoch, "playback_start"))
    end = F.expr(f"CASE WHEN duration_s >= {NEVER // SECOND} - start div {SECOND} THEN {NEVER} ELSE start + duration_s * {SECOND} END")
    # Plays with the same start need no grouping: the later one in line keeps only what goes on beyond the others.
    spans = timed.select(*by, "device_id", "start", end.alias("end"))
    covered = earlier(spans, [*by, "device_id"], "start", "end", F.max, "until", length)
    pieces = covered.where("until IS NULL OR end > until").withColumn("start", F.greatest("start", "until"))
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    steps = (pieces.select(*by, F.explode(steps).alias("s")).where(f"s.at < {NEVER}").groupBy(*by, F.col("s.at").alias("at"))
             .agg(F.sum("s.step").alias("step")).where("step != 0"))
    watching = earlier(steps, by, "at", "step", F.sum, "open", length).withColumn(
        "watching", F.col("step") + F.coalesce("open", F.lit(0)))
    first = F.expr("max(struct(watching, -at AS sooner))")
    return watching.groupBy(*by).agg(first.alias("peak")).select(
        *by, F.col("peak.watching").alias("peak_viewers"), F.timestamp_add("MICROSECOND", -F.col("peak.sooner"), epoch).alias("peak_start"))


def concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most devices that watched each show at the same moment, globally and per market."""
    return peak_audiences(market_slices(show_plays(Tables(spark, tables_dir), None, None)), AUDIENCE)


# Reference SQL (DuckDB): the devices under way at every start of a play.
CONCURRENT_VIEWERS_SQL = """
WITH joined AS (
  SELECT DISTINCT l.device_id, l.playback_start, l.playback_start + to_seconds(l.duration_s) AS playback_end, l.dma_id, s.show_id, s.show_title
  FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000 AND l.device_id IS NOT NULL AND l.playback_start IS NOT NULL AND l.duration_s > 0
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
sliced AS (
  SELECT 'global' AS market, * FROM joined UNION ALL
  SELECT CAST(dma_id AS VARCHAR), * FROM joined WHERE dma_id <> 0
),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY market, show_title, show_id) AS g FROM sliced),
moments AS (SELECT DISTINCT g, playback_start AS moment FROM numbered),
counted AS (
  SELECT m.g, m.moment, count(DISTINCT n.device_id) AS watching
  FROM moments m JOIN numbered n ON n.g = m.g AND n.playback_start <= m.moment AND n.playback_end > m.moment GROUP BY ALL
),
peaks AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY g ORDER BY watching DESC, moment) = 1)
SELECT DISTINCT n.market, n.show_title, n.show_id, p.watching AS peak_viewers, p.moment AS peak_start FROM peaks p JOIN numbered n USING (g)
"""
