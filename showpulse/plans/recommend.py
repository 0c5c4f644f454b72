"""Per-device show recommendations from viewing history, market and platform.

Each device is recommended the most watched shows of its home market (the
market most of its plays come from, or all markets when it has none) that it
has not watched yet: first those that devices on its own platform watch there,
then those of the whole market, then those of all markets.  Candidates are exact: a device that watched w
shows needs at most a chart's top k + w shows, so each device is joined
to exactly those ranks by an equi-join on (chart, rank) — no pairing of every
device with every show, and no cap that could leave a device short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from showpulse.operators import metrics as m
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.operators.running import rank_in_groups
from showpulse.plans.categories import single_values
from showpulse.plans.popularity import market_slices
from showpulse.session import fresh_dir
from showpulse.sources.tables import Tables

# Copies of the chart rows that many devices ask for, and the rank down to which that is so.
CHART_COPIES = 16
COPIED_RANKS = 100


def home_markets(plays: DataFrame) -> DataFrame:
    """Each device's most frequent known market (ties to the smaller id), else ``global``.

    ``plays`` counts the plays of each row.
    """
    known = F.col("dma_id").isNotNull() & (F.col("dma_id") != 0)
    counts = (plays.where(F.col("device_id").isNotNull())
              .groupBy("device_id", F.when(known, F.col("dma_id")).alias("dma_id"))
              .agg(F.sum("plays").alias("n")))
    best = counts.groupBy("device_id").agg(
        F.max_by(F.col("dma_id"), F.when(F.col("dma_id").isNotNull(),
                                         F.struct(F.col("n"), -F.col("dma_id")))).alias("dma_id"))
    return best.select("device_id", F.coalesce(F.col("dma_id").cast("string"), F.lit("global")).alias("market"))


def platform_chart(market: str = "market") -> Column:
    """Name of a market's chart on one platform; null where the platform is unknown."""
    return F.concat(F.col(market), F.lit("@"), F.col("platform_id"))


def recommend_for_devices(joined: DataFrame, platforms: DataFrame, k: int = 10) -> DataFrame:
    """Top k unwatched shows of each device's platform in its home market, topped up from wider charts.

    ``platforms`` has ``device_id, platform_id``, one row per device.  The
    column ``chart`` names the chart a show comes from: a market or ``global``,
    followed by ``@`` and the platform if only devices on it count.
    """
    path = f"{fresh_dir(joined.sparkSession, 'device-shows')}/rows"
    joined.groupBy("device_id", "dma_id", *m.SHOW_KEY).agg(F.count(F.lit(1)).alias("plays")).write.parquet(path)
    joined = joined.sparkSession.read.parquet(path)
    charted = market_slices(joined.join(platforms, "device_id", "left"))
    charted = charted.withColumn("market", F.explode(F.array_compact(F.array("market", platform_chart()))))
    audience = charted.groupBy("market", *m.SHOW_KEY).agg(m.viewers().alias("viewers"))
    charts = rank_in_groups(audience, ["market"], m.show_sort_key(["market"]))
    charts = charts.select("market", F.col("rank").alias("chart_rank"), *m.SHOW_KEY, "viewers")
    watched = joined.where(F.col("device_id").isNotNull()).select("device_id", *m.SHOW_KEY).distinct()
    seen = watched.groupBy("device_id").agg(F.count(F.lit(1)).alias("w"))
    devices = home_markets(joined).join(seen, "device_id", "left").join(platforms, "device_id", "left")
    depth = F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("w"), F.lit(0)))
    # The narrowest chart first; wider ones top up small markets.
    charts_of = F.array_distinct(F.array_compact(F.array(platform_chart(), F.col("market"), F.lit("global"))))
    sources = F.transform(charts_of, lambda chart, i: F.struct(chart.alias("market"), i.alias("priority")))
    wanted = (devices.select("device_id", F.explode(sources).alias("src"), depth.alias("depth"))
              .select("device_id", "src.market", "src.priority", F.explode("depth").alias("chart_rank")))
    # Every device asks for the first ranks of a chart, so these rows are repeated and devices dealt among them.
    parts = F.when(F.col("chart_rank") <= COPIED_RANKS, CHART_COPIES).otherwise(1)
    wanted = wanted.withColumn("part", F.pmod(F.hash("device_id"), parts))
    copies = charts.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    candidates = wanted.join(copies, ["market", "chart_rank", "part"]).drop("part")
    c, s = candidates.alias("c"), watched.alias("s")
    seen_cond = [F.col("c.device_id") == F.col("s.device_id")] + [
        F.col(f"c.{x}").eqNullSafe(F.col(f"s.{x}")) for x in m.SHOW_KEY]
    fresh = c.join(s, seen_cond, "left_anti")
    once = Window.partitionBy("device_id", *m.SHOW_KEY).orderBy("priority", "chart_rank")
    fresh = fresh.withColumn("_n", F.row_number().over(once)).where(F.col("_n") == 1)
    order = Window.partitionBy("device_id").orderBy("priority", "chart_rank")
    return (fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("device_id", F.col("rank").cast("int").alias("rank"), "show_title", "show_id",
                    F.col("market").alias("chart"), F.col("viewers").alias("chart_viewers")))


def device_recommendations(spark: SparkSession, tables_dir: str, start: str | None = None,
                           end: str | None = None, k: int = 10) -> DataFrame:
    """Recommendations for every device seen in the period (the whole log by default)."""
    t = Tables(spark, tables_dir)
    joined = join_show_catalog(qualifying_plays(t.play_log, t.internal_traffic, start, end), t.show_content)
    return recommend_for_devices(joined, single_values(t.device_platforms, "device_id", "platform_id"), k)
