"""Weekly show rankings kept current as plays arrive, late plays included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from showpulse.functions.payloads import encode_ranking
from showpulse.functions.periods import DEFAULT_NAMESPACE, in_week, slice_label, week_result_key, week_start
from showpulse.operators import metrics as m
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.plans.calendar import WEEKLY_RANKINGS_SQL
from showpulse.plans.jobs import open_store
from showpulse.plans.popularity import RANKING_COLUMNS, market_slices
from showpulse.session import fresh_dir, parquet_exists
from showpulse.sources import result_store
from showpulse.sources.tables import Tables
from showpulse.streaming.common import (distinct_values, job_dirs, overwrite_partitions,
                                        log_stream, run_until_caught_up)

SLICE = ["week_start", "market"]
GROUP = [*SLICE, *m.SHOW_KEY]
# Members are stored in the order of their slot, so a few late plays only read the parts that hold their slots.
SLOTS = 1024

_GROUP_FIELDS = [T.StructField("market", T.StringType()), T.StructField("show_title", T.StringType()),
                 T.StructField("show_id", T.LongType())]
_BATCH_FIELDS = [T.StructField("week_start", T.DateType()), T.StructField("batch_id", T.LongType())]
# Devices and sessions that watched a show in a week and market, each with the first batch that held it.
MEMBERS = T.StructType(_GROUP_FIELDS + [T.StructField("kind", T.StringType()), T.StructField("member", T.StringType()),
                                        T.StructField("slot", T.IntegerType())] + _BATCH_FIELDS)
# What each batch adds to the audience of a show.
GAINS = T.StructType(_GROUP_FIELDS + [T.StructField("viewers", T.LongType()), T.StructField("sessions", T.LongType()),
                                      T.StructField("duration_s", T.DecimalType(28, 0))] + _BATCH_FIELDS)


def weekly_plays(plays: DataFrame, shows: DataFrame, internal: DataFrame) -> DataFrame:
    """Qualifying plays joined to their shows, with the week they count in."""
    joined = join_show_catalog(qualifying_plays(plays, internal), shows)
    return joined.where(in_week("playback_start")).withColumn("week_start", week_start("playback_start"))


def group_members(plays: DataFrame) -> DataFrame:
    """Devices and sessions of every play, each with its slot and the market of the play, if known."""
    both = F.array(F.struct(F.lit("viewers").alias("kind"), F.col("device_id").alias("member")),
                   F.struct(F.lit("sessions").alias("kind"), F.col("session_id").alias("member")))
    members = plays.select("week_start", *m.SHOW_KEY, slice_label("dma_id").alias("market"), F.explode(both).alias("m")).select("*", "m.*")
    return members.drop("m").where("member IS NOT NULL").withColumn("slot", F.pmod(F.xxhash64("member"), F.lit(SLOTS)).cast("int"))


def unseen(members: DataFrame, stored: DataFrame) -> DataFrame:
    """Members of each group, the global ones included, that the stored ones lack.

    All markets of a member travel together, so it is shuffled once.
    """
    key = ["week_start", *m.SHOW_KEY, "kind", "member", "slot"]
    both = members.select(*key, "market", F.lit(True).alias("new")).unionByName(
        stored.select(*key, F.col("market").alias("held"), F.lit(False).alias("new")), allowMissingColumns=True)
    seen = both.groupBy(*key).agg(F.collect_set("market").alias("markets"), F.collect_set("held").alias("held"), F.max("new").alias("new"))
    fresh = F.array_except(F.concat(F.array(F.lit("global")), F.col("markets")), F.col("held"))
    return seen.where("new").select(*key, F.explode(fresh).alias("market"))


def gained_audience(seconds: DataFrame, members: DataFrame) -> DataFrame:
    """Viewers, sessions and seconds that a batch adds, from its seconds per group and the members it brings in."""
    counts = members.groupBy(*GROUP).agg(*[F.count(F.when(F.col("kind") == k, True)).alias(k) for k in ("viewers", "sessions")])
    return counts.unionByName(seconds, allowMissingColumns=True)


def week_rankings(gains: DataFrame, k: int = 10) -> DataFrame:
    """Top k shows of each (week, market) from what all batches added."""
    totals = gains.groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("viewers", "sessions")],
                                       m.minutes().alias("duration_minutes"))
    return m.top_k(totals, m.show_order(), k, by=SLICE).select(*SLICE, *RANKING_COLUMNS)


def week_payloads(rankings: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One store value per (week, market): the ranking as a JSON array."""
    return rankings.groupBy(week_result_key("week_start", "market", namespace).alias("cache_key")).agg(encode_ranking("rank").alias("payload"))


def refresh_popularity(spark: SparkSession, tables_dir: str, source: str | None = None,
                       state_dir: str | None = None, store_dir: str | None = None, k: int = 10,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream the log, add each batch to the weeks it touches, publish them; return all rankings.

    A device or session counts in the first batch that brings it to a week,
    market and show, so counts stay exact however late a play arrives.  Each
    batch looks up its own devices and sessions among the stored ones, stores
    the new ones and how much they add, and the weeks it touches are ranked
    from these sums.  A batch repeated after a failure replaces its own rows.

    ``state_dir`` holds the stream checkpoint, the stored rows and the rankings
    table; running again with the same folder resumes where the last run
    stopped.  ``store_dir`` is the result store to publish to (a new one, seeded
    from ``cache_entries``, by default).
    """
    t = Tables(spark, tables_dir)
    root = job_dirs(spark, "refresh-popularity", state_dir)
    members_dir, gains_dir, rankings_dir = f"{root}/members", f"{root}/gains", f"{root}/rankings"
    store = open_store(spark, t, store_dir or f"{root}/store")
    shows, internal = t.show_content, t.internal_traffic

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        work = fresh_dir(spark, "weekly-seconds")
        plays = weekly_plays(batch, shows, internal)
        (market_slices(plays).groupBy(*GROUP).agg(F.sum(F.col("duration_s").cast("decimal(20,0)")).cast("decimal(28,0)").alias("duration_s"))
         .write.parquet(f"{work}/seconds"))
        seconds = spark.read.parquet(f"{work}/seconds")
        weeks = distinct_values(seconds, "week_start")
        if not weeks:
            return
        members = group_members(plays)
        stored = spark.createDataFrame([], MEMBERS)
        if parquet_exists(spark, members_dir):
            stored = spark.read.schema(MEMBERS).parquet(members_dir).where(F.col("week_start").isin(weeks) & (F.col("batch_id") < batch_id))
            slots = distinct_values(members, "slot")
            stored = stored.where(F.col("slot").isin(slots)) if len(slots) < SLOTS // 2 else stored
        overwrite_partitions(unseen(members, stored).select("*", number).sortWithinPartitions("week_start", "slot"), members_dir,
                             ["week_start", "batch_id"])
        added = spark.read.schema(MEMBERS).parquet(members_dir).where(F.col("week_start").isin(weeks) & (F.col("batch_id") == batch_id))
        overwrite_partitions(gained_audience(seconds, added).select("*", number), gains_dir, ["week_start", "batch_id"])
        gains = spark.read.schema(GAINS).parquet(gains_dir).where(F.col("week_start").isin(weeks) & (F.col("batch_id") <= batch_id))
        overwrite_partitions(week_rankings(gains, k), rankings_dir, ["week_start"])
        fresh = spark.read.parquet(rankings_dir).where(F.col("week_start").isin(weeks))
        result_store.upsert(spark, store, week_payloads(fresh))

    run_until_caught_up(log_stream(spark, tables_dir, source, files_per_batch),
                        f"{root}/checkpoint", handle)
    if not parquet_exists(spark, rankings_dir):
        return spark.createDataFrame([], "week_start date, market string, rank int, show_title string, "
                                         "show_id bigint, viewers bigint, sessions bigint, duration_minutes double")
    return spark.read.parquet(rankings_dir).select(
        "week_start", "market", "rank", "show_title", "show_id", "viewers", "sessions", "duration_minutes")


# Reference SQL (DuckDB): once every file is consumed the stream holds the
# batch weekly rankings.
REFRESH_POPULARITY_SQL = WEEKLY_RANKINGS_SQL
