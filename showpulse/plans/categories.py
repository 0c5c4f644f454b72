"""Popular content by category for the context of a request.

A context is a market and a client platform, either of which a request may
leave open.  Each request gets five lists: channels, shows, vods, clips and
live events, most viewers first.  A list comes from the narrowest audience
that has one: the market on that platform, the whole market, the platform in
all markets, and at last everybody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.functions.payloads import ITEM_TYPES
from showpulse.functions.periods import market_label, slice_label
from showpulse.operators import metrics as m
from showpulse.plans.markets import request_markets
from showpulse.plans.popularity import show_plays
from showpulse.sources.tables import Tables

# The context part that stands for every platform, as ``global`` does for every market.
ANY_PLATFORM = "any"


def single_values(rows: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key, with its smallest value where it is listed with several."""
    return rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def category_charts(plays: DataFrame, types: DataFrame, platforms: DataFrame, k: int) -> DataFrame:
    """The k most viewed items of every market, platform and category as one ordered list each.

    Episodes count for their show; all other content stands for itself.
    ``plays`` are joined to the catalogue; content without a known type is left out.
    """
    typed = plays.where(F.col("device_id").isNotNull()).join(
        single_values(types.where(F.col("content_type").isin(ITEM_TYPES)), "content_id", "content_type"), "content_id")
    item = F.when(F.col("content_type") == "show", F.col("show_id")).otherwise(F.col("content_id"))
    views = (typed.select("device_id", "dma_id", F.col("content_type").alias("category"), item.alias("id"), "show_title")
             .where(F.col("id").isNotNull())
             .groupBy("device_id", "dma_id", "category", "id").agg(F.min("show_title").alias("title")))
    views = views.join(single_values(platforms, "device_id", "platform_id"), "device_id", "left")
    views = (views.withColumn("market", F.explode(F.array_compact(F.array(F.lit("global"), slice_label("dma_id")))))
             .withColumn("platform", F.explode(F.array_compact(F.array(F.lit(ANY_PLATFORM), slice_label("platform_id"))))))
    by = ["market", "platform", "category"]
    audience = views.groupBy(*by, "id").agg(m.viewers().alias("viewers"), F.min("title").alias("title"))
    top = m.top_k(audience, [F.desc("viewers"), F.asc("id")], k, by=by)
    items = F.array_sort(F.collect_list(F.struct("rank", F.col("id").cast("string").alias("id"), "title", "viewers")))
    return top.groupBy(*by).agg(F.transform(items, lambda x: x.dropFields("rank")).alias("items"))


def category_recommendations(spark: SparkSession, tables_dir: str, start: str | None = None,
                             end: str | None = None, k: int = 10) -> DataFrame:
    """Five lists of popular content for every context request, over the whole log by default.

    A request that names no market but carries coordinates gets the market of
    the nearest request that does.  A list is empty only where nobody watched
    content of its category.
    """
    t = Tables(spark, tables_dir)
    charts = category_charts(show_plays(t, start, end), t.content_types, t.device_platforms, k)
    nearest = request_markets(spark, tables_dir).select("request_id", F.col("dma_id").alias("nearest_dma"))
    requests = t.context_requests.join(nearest, "request_id", "left").select(
        "request_id", "device_id", market_label(F.coalesce(F.nullif("dma_id", F.lit(0)), "nearest_dma")).alias("asked_market"),
        F.coalesce(slice_label("client_platform_id"), F.lit(ANY_PLATFORM)).alias("asked_platform"))
    context = ["asked_market", "asked_platform"]
    wider = [(0, F.col("asked_market"), F.col("asked_platform")), (1, F.col("asked_market"), F.lit(ANY_PLATFORM)),
             (2, F.lit("global"), F.col("asked_platform")), (3, F.lit("global"), F.lit(ANY_PLATFORM))]
    tried = F.array(*[F.struct(F.lit(i).alias("step"), market.alias("market"), platform.alias("platform"))
                      for i, market, platform in wider])
    found = (requests.select(*context).distinct().select(*context, F.explode(tried).alias("tried"))
             .select(*context, "tried.*").join(charts, ["market", "platform"]))
    lists = found.groupBy(*context).agg(*[
        F.min_by("items", F.when(F.col("category") == c, F.col("step"))).alias(f"{c}s") for c in ITEM_TYPES])
    empty = F.array().cast("array<struct<id:string,title:string,viewers:bigint>>")
    return requests.join(lists, context, "left").select(
        "request_id", "device_id", F.col("asked_market").alias("market"), F.col("asked_platform").alias("platform"),
        *[F.coalesce(f"{c}s", empty).alias(f"{c}s") for c in ITEM_TYPES])
