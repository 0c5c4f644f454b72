"""Orders in which many devices come to watch shows.

Frequent sequences grow by one show at a time.  For every device and sequence
only the earliest moment is kept at which the device had followed it, since
whatever can follow a later moment can follow that one too.  A sequence is only
counted if it is frequent without its first show and without its last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.plans.also_watched import show_pairs
from showpulse.plans.popularity import show_plays
from showpulse.session import fresh_dir
from showpulse.sources.tables import Tables

LEAST_DEVICES = 10
LEAST_PER_MILLE = 2


def frequent_sequences(plays: DataFrame, least_devices: int = LEAST_DEVICES, least_per_mille: int = LEAST_PER_MILLE) -> DataFrame:
    """Sequences of two or more different shows that enough devices follow: ``shows, devices, share``.

    ``plays`` needs ``device_id, show_id, playback_start``, none of them null.
    A device follows a sequence if it started its shows one after another, with
    any other plays between.  Each length is written before the next one is
    tried.
    """
    spark, root = plays.sparkSession, fresh_dir(plays.sparkSession, "viewing-sequences")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    plays = written(plays.select("device_id", "show_id", "playback_start").distinct(), "plays")
    watched = written(plays.groupBy("device_id", "show_id").agg(F.min("playback_start").alias("first"), F.max("playback_start").alias("last")), "watched")
    total = watched.select("device_id").distinct().count()
    least = max(least_devices, -(-least_per_mille * total // 1000), 1)
    # Two shows are followed in order if the second was started after the first start of the first one.
    common = watched.groupBy("show_id").agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") >= least)
    pairs = show_pairs(watched.join(common, "show_id", "left_semi")).where("show_id != other_show_id AND first < other_last")
    frequent = written(pairs.groupBy(F.array("show_id", "other_show_id").alias("shows")).agg(F.count(F.lit(1)).alias("devices"))
                       .where(F.col("devices") >= least), "frequent-2")
    followed = watched.select("device_id", F.array("show_id").alias("shows"), F.col("first").alias("until"))
    found, length = frequent, 2
    while not frequent.isEmpty():
        # Move on to the devices that follow the frequent sequences of this length.
        longer = frequent.select(F.expr("slice(shows, 1, size(shows) - 1)").alias("shows"), F.element_at("shows", -1).alias("show_id"))
        later = (followed.join(longer, "shows").join(plays, ["device_id", "show_id"]).where(F.col("playback_start") > F.col("until"))
                 .groupBy("device_id", "shows", "show_id").agg(F.min("playback_start").alias("until")))
        followed = written(later.select("device_id", F.concat("shows", F.array("show_id")).alias("shows"), "until"), f"followed-{length}")
        # Sequences one show longer whose first and last shows can be left out.
        ends = frequent.select(F.expr("slice(shows, 2, size(shows) - 1)").alias("middle"), F.element_at("shows", 1).alias("head"))
        begins = frequent.select(F.expr("slice(shows, 1, size(shows) - 1)").alias("middle"), F.element_at("shows", -1).alias("show_id"))
        tried = ends.join(begins, "middle").where("head != show_id").select(
            F.concat(F.array("head"), "middle").alias("shows"), "show_id")
        last = watched.select("device_id", "show_id", "last")
        counted = (followed.join(tried, "shows").join(last, ["device_id", "show_id"]).where(F.col("last") > F.col("until"))
                   .groupBy(F.concat("shows", F.array("show_id")).alias("shows")).agg(F.count(F.lit(1)).alias("devices")))
        length += 1
        frequent = written(counted.where(F.col("devices") >= least), f"frequent-{length}")
        found = found.unionAll(frequent)
    return found.select("shows", "devices", (F.col("devices") / total).alias("share"))


def viewing_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show sequences that at least ten devices, and two in a thousand, watch in order."""
    joined = show_plays(Tables(spark, tables_dir), None, None)
    return frequent_sequences(joined.where("device_id IS NOT NULL AND show_id IS NOT NULL AND playback_start IS NOT NULL"))
