"""Ranking jobs: checking requested runs, computing and publishing their
rankings, and reporting each run.

A requested run names a period (start and end text), an optional market and
the number of shows wanted.  Its result goes to the store under
``NS:popularity:curated:S:E:M``.  Instead of one query per run, all runs are
computed in one pass: plays are reduced to what each part of time adds to the
audience of a show and market, and every period adds up the parts it is made
of.  A device counts in the part of its first play in the period, so counts
are exact for each period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from showpulse.functions.payloads import RANKING_FIELDS, encode_ranking, payload_elements
from showpulse.functions.periods import bound_timestamp, market_label, result_key
from showpulse.operators import metrics as m
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.plans.popularity import DEFAULT_END, DEFAULT_START, market_slices, show_plays, rank_shows
from showpulse.session import fresh_dir, parquet_exists
from showpulse.sources import result_store
from showpulse.sources.tables import Tables

SPEC = ["start_ts", "end_ts", "market"]


def checked_runs(runs: DataFrame) -> DataFrame:
    """Requested runs with parsed bounds, their result key and why they fail, if they do."""
    start_ts = bound_timestamp("start_date")
    end_ts = bound_timestamp("end_date")
    reason = (F.when(start_ts.isNull(), "bad_start")
              .when(end_ts.isNull(), "bad_end")
              .when(F.col("item_count").isNull() | (F.col("item_count") < 0), "bad_item_count"))
    return runs.select(
        "*",
        start_ts.alias("start_ts"), end_ts.alias("end_ts"),
        market_label("dma_id").alias("market"),
        result_key("start_date", "end_date", "dma_id").alias("result_key"),
        reason.alias("reason"),
    )


def result_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result key every requested run writes to."""
    runs = Tables(spark, tables_dir).job_runs
    return runs.select("run_id", result_key("start_date", "end_date", "dma_id").alias("result_key"))


def validate_job_runs(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Runs that can run and those that must fail, with the first failing check.

    Failing runs are also written, with their reason, to a quarantine table.
    """
    checked = checked_runs(Tables(spark, tables_dir).job_runs)
    quarantine = quarantine_dir or fresh_dir(spark, "job-runs-quarantine")
    (checked.where(F.col("reason").isNotNull())
     .select("run_id", "start_date", "end_date", "dma_id", "item_count", "requested_at", "reason")
     .write.mode("overwrite").parquet(quarantine))
    return checked.select("run_id", F.col("reason").isNull().alias("valid"), "reason")


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result keys written by several runs, how their arguments differ and who writes last."""
    keyed = Tables(spark, tables_dir).job_runs.withColumn("result_key", result_key("start_date", "end_date", "dma_id"))
    return (keyed.where(F.col("result_key").isNotNull()).groupBy("result_key")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_distinct(F.struct("start_date", "end_date", "item_count")).alias("variants"),
                 F.max_by("run_id", F.struct("requested_at", "run_id")).alias("last_run_id"))
            .where(F.col("runs") > 1))


def run_summary(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each requested run with its key and the number of rows stored under that key."""
    t = Tables(spark, tables_dir, store_dir)
    runs = t.job_runs.withColumn("result_key", result_key("start_date", "end_date", "dma_id"))
    stored = t.cache_entries.select(F.col("cache_key").alias("result_key"),
                                    F.size(payload_elements("payload")).alias("stored_rows"))
    return runs.join(stored, "result_key", "left").select(
        "run_id", F.lit("success").alias("status"), "start_date", "end_date", "dma_id", "item_count",
        "result_key", F.greatest(F.col("stored_rows"), F.lit(0)).cast("long").alias("rows_count"))


def new_members(plays: DataFrame) -> DataFrame:
    """Viewers and sessions of every show and market, each with its part of time and the one it was last seen in.

    ``plays`` are cut into parts of time (column ``part``).  A device has its
    first play of a period in the one part that lies in the period while
    ``since`` does not.  So adding up such rows counts it once in any period.
    """
    both = F.array(F.struct(F.lit("viewers").alias("kind"), F.col("device_id").alias("member")),
                   F.struct(F.lit("sessions").alias("kind"), F.col("session_id").alias("member")))
    # Everything about one member and show travels once; markets are told apart where it arrives.
    seen = (plays.select(*m.SHOW_KEY, "dma_id", "part", F.explode(both).alias("m")).select("*", "m.*").where("member IS NOT NULL")
            .groupBy(*m.SHOW_KEY, "kind", "member").agg(F.collect_set(F.struct("dma_id", "part")).alias("seen")))
    sliced = market_slices(seen.select(*m.SHOW_KEY, "kind", "member", F.explode("seen").alias("s")).select("*", "s.*"))
    before = Window.partitionBy("market", *m.SHOW_KEY, "kind", "member").orderBy("part")
    return sliced.select("market", *m.SHOW_KEY, "part", F.lag("part").over(before).alias("since"),
                         *[F.when(F.col("kind") == k, 1).alias(k) for k in ("viewers", "sessions")])


def period_audience(t: Tables, specs: DataFrame) -> DataFrame:
    """Show audience of every (start_ts, end_ts, market) period at once.

    ``market`` is ``global`` or a market id as text.  Days are cut where a
    period starts or ends, so every period is made of whole parts.  Plays are
    reduced to what each part adds to the audience of a show and market, and
    the periods add up these rows, so no play is copied for the periods it
    lies in.
    """
    asked = specs.where(F.col("start_ts") <= F.col("end_ts"))
    days = asked.select(*SPEC, F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("play_date"))
    cut = F.explode(F.array("start_ts", F.col("end_ts") + F.expr("INTERVAL 1 MICROSECOND"))).alias("cut")
    cuts = asked.select(cut).groupBy(F.to_date("cut").alias("play_date")).agg(F.collect_set("cut").alias("cuts"))
    covered = days.select("play_date").distinct().join(cuts, "play_date", "left")
    plays = join_show_catalog(qualifying_plays(t.play_log, t.internal_traffic), t.show_content)
    # On a log stored by play date, joining on the partition column lets Spark
    # prune the days no period covers.
    play_date = F.col("play_date") if "play_date" in plays.columns else F.to_date("playback_start")
    last_cut = F.array_max(F.filter("cuts", lambda c: c <= F.col("playback_start")))
    plays = plays.withColumn("play_date", play_date).join(covered, "play_date").select(
        *m.SHOW_KEY, "dma_id", "device_id", "session_id", "duration_s",
        F.coalesce(last_cut, F.col("play_date").cast("timestamp_ntz")).alias("part"))
    seconds = market_slices(plays).select("market", *m.SHOW_KEY, "part", F.col("duration_s").cast("decimal(20,0)").alias("duration_s"))
    added = (new_members(plays).unionByName(seconds, allowMissingColumns=True).groupBy("market", *m.SHOW_KEY, "part", "since")
             .agg(*[F.sum(c).alias(c) for c in ("viewers", "sessions", "duration_s")]))
    inside = F.col("part").between(F.col("start_ts"), F.col("end_ts")) & (F.col("since").isNull() | (F.col("since") < F.col("start_ts")))
    # All rows of a show and market meet, so a period is added up where they are.
    tagged = (added.repartition("market", *m.SHOW_KEY).withColumn("play_date", F.to_date("part"))
              .join(days, ["market", "play_date"]).where(inside))
    return tagged.groupBy(*SPEC, *m.SHOW_KEY).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("viewers", "sessions")],
                                                  m.minutes().alias("duration_minutes"))


def _plan_runs(t: Tables):
    """Checked runs with their ranking sizes, and the ranking of every period as deep as its runs ask for.

    The plays are aggregated once: the rankings are written to the working
    folder, and the sizes are read from there, too.
    """
    runs = checked_runs(t.job_runs)
    valid = runs.where(F.col("reason").isNull())
    # Per period, the most rows any of its runs can ask for.
    needed = valid.where(F.col("item_count") > 0).groupBy(*SPEC).agg(F.max("item_count").alias("k_needed"))
    # No run needs more rows than the largest item count, so a top-k with that
    # bound lets every partition keep only that many rows per period before
    # the final sort.
    k_max = needed.agg(F.max("k_needed")).first()[0] or 0
    path = f"{fresh_dir(t.spark, 'period-rankings')}/rows"
    (m.top_k(period_audience(t, needed.select(*SPEC)), m.show_order(), k_max, by=SPEC).join(needed, SPEC)
     .where(F.col("rank") <= F.col("k_needed")).drop("k_needed").write.parquet(path))
    ranked = t.spark.read.parquet(path)
    groups = ranked.groupBy(*SPEC).agg(F.count(F.lit(1)).alias("groups"))
    sized = runs.join(groups, SPEC, "left").withColumn(
        "rows_count",
        F.when(F.col("reason").isNull(),
               F.least(F.col("item_count"), F.coalesce(F.col("groups"), F.lit(0))).cast("long")))
    return sized, ranked


def _chosen_runs(sized: DataFrame) -> DataFrame:
    """Per result key, the latest successful run whose ranking is not empty."""
    latest = Window.partitionBy("result_key").orderBy(F.desc("requested_at"), F.desc("run_id"))
    return (sized.where(F.col("rows_count") > 0)
            .withColumn("pick", F.row_number().over(latest)).where(F.col("pick") == 1)
            .select("result_key", "run_id", "item_count", *SPEC))


def _backfill(t: Tables) -> tuple[DataFrame, DataFrame]:
    sized, ranked = _plan_runs(t)
    chosen = _chosen_runs(sized)
    rows = (chosen.join(ranked, SPEC)
            .where(F.col("rank") <= F.col("item_count"))
            .select("result_key", F.col("rank").cast("int").alias("rank"), *RANKING_FIELDS))
    return sized, rows


def popularity_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rankings all requested runs would publish, one per result key, in one pass."""
    return _backfill(Tables(spark, tables_dir))[1]


def encode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each backfilled ranking as one ordered JSON array text per result key."""
    return encoded_rankings(popularity_backfill(spark, tables_dir))


def encoded_rankings(rows: DataFrame, key: str = "result_key") -> DataFrame:
    return rows.groupBy(key).agg(encode_ranking("rank").alias("payload"))


def open_store(spark: SparkSession, t: Tables, store_dir: str | None) -> str:
    """The store at ``store_dir``; one seeded from ``cache_entries`` if there is none yet.

    Without a folder, a new store is seeded under the working folder.
    """
    if store_dir and parquet_exists(spark, store_dir):
        return store_dir
    return result_store.create_store(spark, t.cache_entries, store_dir)


def publish_results(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert every backfilled ranking into the store; report each key and whether it changed."""
    t = Tables(spark, tables_dir)
    store = open_store(spark, t, store_dir)
    staged = fresh_dir(spark, "published-payloads")
    encoded_rankings(popularity_backfill(spark, tables_dir)).write.mode("overwrite").parquet(staged)
    new = spark.read.parquet(staged).withColumnRenamed("result_key", "cache_key")
    result_store.upsert(spark, store, new)
    replaced = new.select("cache_key", F.lit(True).alias("replaced"))
    return (result_store.read_store(spark, store).join(replaced, "cache_key", "left")
            .select("cache_key", "payload", F.coalesce("replaced", F.lit(False)).alias("replaced")))


def popularity_job(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START,
                   end_date: str = DEFAULT_END, dma_id: int | None = None, item_count: int = 10,
                   run_id: str = "run-1", store_dir: str | None = None) -> DataFrame:
    """Compute one ranking, publish it under its key and report the run.

    An empty ranking leaves any older value of the key in place.
    """
    if item_count is None or item_count < 0:
        raise ValueError("item_count must be 0 or more")
    t = Tables(spark, tables_dir)
    store = open_store(spark, t, store_dir)
    ranking = rank_shows(show_plays(t, start_date, end_date, dma_id), item_count)
    staged = fresh_dir(spark, "ranking")
    ranking.write.mode("overwrite").parquet(staged)
    ranking = spark.read.parquet(staged)
    rows_count = ranking.count()
    key_df = spark.range(1).select(result_key(F.lit(start_date), F.lit(end_date),
                                              F.lit(dma_id).cast("int")).alias("result_key"))
    key = key_df.first()["result_key"]
    if rows_count:
        result_store.upsert(spark, store, encoded_rankings(ranking.withColumn("result_key", F.lit(key)))
                            .withColumnRenamed("result_key", "cache_key"))
    summary = [("success", start_date, end_date, dma_id, item_count, run_id, rows_count, key)]
    return spark.createDataFrame(summary, "status string, start_date string, end_date string, dma_id int, "
                                          "item_count int, run_id string, rows_count bigint, result_key string")


def run_job_queue(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run every requested job, publish what succeeds and report each run.

    Runs take effect in request order, so the store ends with each key's
    latest successful non-empty ranking (or its old value).  The whole queue
    is computed declaratively and written once, so a re-run after a stop
    leaves the same store.
    """
    t = Tables(spark, tables_dir)
    store = open_store(spark, t, store_dir)
    staged = fresh_dir(spark, "job-queue")
    sized, rows = _backfill(t)
    sized.select("run_id", "reason", "rows_count", "result_key").write.mode("overwrite").parquet(f"{staged}/runs")
    encoded_rankings(rows).write.mode("overwrite").parquet(f"{staged}/payloads")
    new = spark.read.parquet(f"{staged}/payloads").withColumnRenamed("result_key", "cache_key")
    result_store.upsert(spark, store, new)
    runs = spark.read.parquet(f"{staged}/runs")
    ok = F.col("reason").isNull()
    return runs.select("run_id", F.when(ok, "success").otherwise("failed").alias("status"),
                       F.when(ok, F.col("rows_count")).alias("rows_count"),
                       F.when(ok, F.col("result_key")).alias("result_key"))


# Reference SQL (DuckDB) of the jobs above.
_KEY = ("'recsvc:popularity:curated:' || split_part({s}, ' ', 1) || ':' || split_part({e}, ' ', 1) || ':' "
        "|| coalesce(CAST(nullif({m}, 0) AS VARCHAR), 'global')")
_BOUND = ("CASE WHEN regexp_full_match({b}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
          "THEN try_cast(replace({b}, 'T', ' ') AS TIMESTAMP) END")
CHECKED_RUNS_SQL = f"""
checked AS (
  SELECT *, {_BOUND.format(b="start_date")} AS start_ts, {_BOUND.format(b="end_date")} AS end_ts,
         {_KEY.format(s="start_date", e="end_date", m="dma_id")} AS result_key,
         coalesce(CAST(nullif(dma_id, 0) AS VARCHAR), 'global') AS market
  FROM job_runs
),
reasoned AS (
  SELECT *, CASE WHEN start_ts IS NULL THEN 'bad_start' WHEN end_ts IS NULL THEN 'bad_end'
                 WHEN item_count IS NULL OR item_count < 0 THEN 'bad_item_count' END AS reason
  FROM checked
)"""

RESULT_KEYS_SQL = f"SELECT run_id, {_KEY.format(s='start_date', e='end_date', m='dma_id')} AS result_key FROM job_runs"

VALIDATE_JOB_RUNS_SQL = f"WITH {CHECKED_RUNS_SQL} SELECT run_id, reason IS NULL AS valid, reason FROM reasoned"

KEY_COLLISIONS_SQL = f"""
WITH k AS (SELECT *, {_KEY.format(s="start_date", e="end_date", m="dma_id")} AS result_key FROM job_runs)
SELECT result_key, count(*) AS runs, count(DISTINCT (start_date, end_date, item_count)) AS variants,
       arg_max(run_id, (requested_at, run_id)) AS last_run_id
FROM k WHERE result_key IS NOT NULL GROUP BY result_key HAVING count(*) > 1
"""

RUN_SUMMARY_SQL = f"""
WITH k AS (SELECT *, {_KEY.format(s="start_date", e="end_date", m="dma_id")} AS result_key FROM job_runs)
SELECT k.run_id, 'success' AS status, k.start_date, k.end_date, k.dma_id, k.item_count, k.result_key,
       CAST(coalesce(CASE WHEN json_valid(c.payload) AND json_type(c.payload) = 'ARRAY'
                          THEN json_array_length(c.payload) END, 0) AS BIGINT) AS rows_count
FROM k LEFT JOIN cache_entries c ON c.cache_key = k.result_key
"""

_RANKED_RUNS = f"""WITH {CHECKED_RUNS_SQL},
valid AS (SELECT * FROM reasoned WHERE reason IS NULL),
specs AS (SELECT DISTINCT start_ts, end_ts, market FROM valid WHERE item_count > 0),
joined AS (
  SELECT l.*, s.show_id, s.show_title FROM play_log l JOIN show_content s ON l.content_id = s.content_id
  WHERE l.event_type_id = 1000
    AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
),
agg AS (
  SELECT p.start_ts, p.end_ts, p.market, j.show_title, j.show_id, count(DISTINCT j.device_id) AS viewers,
         count(DISTINCT j.session_id) AS sessions,
         CAST(sign(sum(j.duration_s)) * ((abs(sum(j.duration_s)) * 10 + 30) // 60) / 10.0 AS DOUBLE)
           AS duration_minutes
  FROM specs p JOIN joined j ON j.playback_start BETWEEN p.start_ts AND p.end_ts
                            AND (p.market = 'global' OR CAST(j.dma_id AS VARCHAR) = p.market)
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY start_ts, end_ts, market
                 ORDER BY viewers DESC, show_id ASC NULLS LAST, show_title ASC NULLS LAST) AS INTEGER) AS rank
  FROM agg
),
groups AS (SELECT start_ts, end_ts, market, count(*) AS groups FROM agg GROUP BY ALL),
sized AS (
  SELECT r.*, CASE WHEN r.reason IS NULL THEN least(r.item_count, coalesce(g.groups, 0)) END AS rows_count
  FROM reasoned r LEFT JOIN groups g USING (start_ts, end_ts, market)
),
chosen AS (
  SELECT * FROM sized WHERE rows_count > 0
  QUALIFY row_number() OVER (PARTITION BY result_key ORDER BY requested_at DESC, run_id DESC) = 1
)"""

POPULARITY_BACKFILL_SQL = f"""
{_RANKED_RUNS}
SELECT c.result_key, r.rank, r.show_title, r.show_id, r.viewers, r.sessions, r.duration_minutes
FROM chosen c JOIN ranked r USING (start_ts, end_ts, market) WHERE r.rank <= c.item_count
"""

RUN_JOB_QUEUE_SQL = f"""
{_RANKED_RUNS}
SELECT run_id, CASE WHEN reason IS NULL THEN 'success' ELSE 'failed' END AS status, CAST(rows_count AS BIGINT) AS rows_count,
       CASE WHEN reason IS NULL THEN result_key END AS result_key
FROM sized
"""

POPULARITY_JOB_SQL = f"""
WITH groups AS (
  SELECT count(*) AS n FROM (
    SELECT s.show_title, s.show_id
    FROM play_log l JOIN show_content s ON l.content_id = s.content_id
    WHERE l.event_type_id = 1000
      AND l.playback_start BETWEEN TIMESTAMP '2024-01-08 00:00:00' AND TIMESTAMP '2024-01-14 23:59:59'
      AND NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
    GROUP BY ALL
  )
)
SELECT 'success' AS status, '2024-01-08 00:00:00' AS start_date, '2024-01-14 23:59:59' AS end_date,
       CAST(NULL AS INTEGER) AS dma_id, 10 AS item_count, 'run-1' AS run_id, CAST(least(n, 10) AS BIGINT) AS rows_count,
       {_KEY.format(s="'2024-01-08 00:00:00'", e="'2024-01-14 23:59:59'", m="CAST(NULL AS INTEGER)")} AS result_key
FROM groups
"""
