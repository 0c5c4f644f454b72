"""Markets of requests that only carry coordinates.

A request without a market gets that of the nearest request with one.  Places
are points on the unit sphere in three dimensions, where the date line and the
poles are nothing special, and a grid of cubes holds them.  All requests search
the cubes around them at once, in rings that grow until the nearest one found
lies within what was searched.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from showpulse.session import fresh_dir
from showpulse.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0
SURFACE_KM2 = 4 * math.pi * EARTH_RADIUS_KM**2
# The first ring, as a share of the distance that sources would have if they lay evenly.
FIRST_RING = 0.25
RING_GROWTH = 4
PLACE = ["latitude", "longitude"]


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in km, rounded to the metre."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    h = (F.pow(F.sin((b - a) / 2), 2)
         + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2))
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h))), 3)


def _cubes(edge: float) -> list[Column]:
    """Numbers of the cube that holds a place, along each axis."""
    a, b = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / edge) for x in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]


def nearest_sources(places: DataFrame, sources: DataFrame) -> DataFrame:
    """For distinct ``places(latitude, longitude)``, the nearest of ``sources``, equally near ones by smaller ``request_id``.

    ``sources`` needs ``latitude, longitude, request_id, dma_id``.  Returns the
    places with ``nearest(distance_km, request_id, dma_id)``.  Each round
    writes its answers; places whose ring was too small go on to the next.
    """
    spark = places.sparkSession
    root = fresh_dir(spark, "nearest-sources")
    # Of several sources in one place only the first can win.
    sources = sources.groupBy(*PLACE).agg(F.min(F.struct("request_id", "dma_id")).alias("source"))
    sources.write.parquet(f"{root}/sources")
    sources = spark.read.parquet(f"{root}/sources")
    ring = FIRST_RING * math.sqrt(SURFACE_KM2 / max(1, sources.count()))
    places.write.parquet(f"{root}/places")
    waiting, number, found = spark.read.parquet(f"{root}/places"), 0, None
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    while True:
        if waiting.isEmpty():
            return found if found is not None else waiting.select(*PLACE, F.lit(None).cast(
                "struct<distance_km:double,request_id:bigint,dma_id:int>").alias("nearest"))
        edge = ring / EARTH_RADIUS_KM
        names = ["x", "y", "z"]
        here = waiting.select(*PLACE, *[c.alias(n) for c, n in zip(_cubes(edge), names)])
        for name in names:
            here = here.withColumn("step", around).withColumn(name, F.col(name) + F.col("step")).drop("step")
        held = sources.select(F.col("latitude").alias("source_latitude"), F.col("longitude").alias("source_longitude"), "source",
                              *[c.alias(n) for c, n in zip(_cubes(edge), names)])
        away = distance_km(F.col("latitude"), F.col("longitude"), F.col("source_latitude"), F.col("source_longitude"))
        best = here.join(held, names).groupBy(*PLACE).agg(
            F.min(F.struct(away.alias("distance_km"), "source.request_id", "source.dma_id")).alias("nearest"))
        # All places on the sphere lie in the cubes around once these are as long as its diameter.
        sure = F.lit(True) if edge >= 2 else F.coalesce(F.col("nearest.distance_km") + 0.001 <= ring, F.lit(False))
        waiting.join(best, PLACE, "left").withColumn("sure", sure).write.parquet(f"{root}/round-{number}")
        done = spark.read.parquet(f"{root}/round-{number}")
        answers = done.where("sure").drop("sure")
        found = answers if found is None else found.unionAll(answers)
        waiting, number, ring = done.where("NOT sure").select(*PLACE), number + 1, ring * RING_GROWTH


def request_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market of every context request with coordinates but no market, from the nearest request that has one."""
    requests = Tables(spark, tables_dir).context_requests
    # NaN lies outside both ranges.  Adding zero turns -0.0 into 0.0.
    located = (requests.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
               .select("request_id", "dma_id", *[(F.col(c) + F.lit(0.0)).alias(c) for c in PLACE]))
    has_market = F.coalesce(F.col("dma_id") != 0, F.lit(False))
    asking = located.where(~has_market)
    nearest = nearest_sources(asking.select(*PLACE).distinct(), located.where(has_market))
    return asking.select("request_id", *PLACE).join(nearest, PLACE).select(
        "request_id", F.col("nearest.dma_id").alias("dma_id"), F.col("nearest.request_id").alias("source_request_id"),
        F.col("nearest.distance_km").alias("distance_km"))


# Reference SQL (DuckDB): every request compared with every source.
REQUEST_MARKETS_SQL = """
WITH located AS (
  SELECT * FROM context_requests WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.request_id, b.dma_id, b.request_id AS source_request_id,
         round(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))), 3)
           AS distance_km
  FROM located a LEFT JOIN (SELECT * FROM located WHERE dma_id <> 0) b ON true
  WHERE coalesce(a.dma_id, 0) = 0
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_km, source_request_id) = 1
"""
