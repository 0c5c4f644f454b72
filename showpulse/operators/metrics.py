"""Audience metrics and top-k ranking.

Distinct counts are always computed from plays, never added up from smaller
slices: a device watching in two markets or on two days is one viewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SHOW_KEY = ["show_title", "show_id"]
GROUP_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def minutes(seconds: str = "duration_s") -> Column:
    """Aggregate: seconds summed exactly, in minutes rounded half up to one decimal."""
    total = F.sum(F.col(seconds).cast("decimal(28,0)"))
    return F.round(total / F.lit(60), 1).cast("double")


def viewers(device: str = "device_id") -> Column:
    return F.count_distinct(device)


def audience(minutes_name: str = "duration_minutes") -> list[Column]:
    """Viewers, sessions and minutes watched of a group of plays."""
    return [
        viewers().alias("viewers"),
        F.count_distinct("session_id").alias("sessions"),
        minutes().alias(minutes_name),
    ]


def show_order() -> list[Column]:
    """Most viewers first, ties broken by show id then title, NULLs last."""
    return [F.desc("viewers"), F.asc_nulls_last("show_id"), F.asc_nulls_last("show_title")]


def per_session(plays: DataFrame, keys: list[str]) -> DataFrame:
    """Plays collapsed to one row per (group, device, session) with their summed seconds.

    Viewers, sessions and minutes of any union of such rows are still exact
    (distinct devices, distinct sessions, summed seconds), so stored
    per-session rows can stand in for the raw events they came from.
    """
    return plays.groupBy(*keys, "device_id", "session_id").agg(
        F.sum(F.col("duration_s").cast("decimal(20,0)")).cast("decimal(28,0)").alias("duration_s"))


def show_sort_key(by: list[str] | None = None) -> Column:
    """The show order as one sortable struct, led by the ``by`` slice columns.

    Most viewers first, then show id and title ascending with NULLs last;
    used to rank large slices without sorting each slice in one task.
    """
    return F.struct(*[F.col(c) for c in (by or [])], (-F.col("viewers")).alias("fewer_viewers"),
                    F.col("show_id").isNull().alias("no_id"), F.col("show_id").alias("id"),
                    F.col("show_title").isNull().alias("no_title"), F.col("show_title").alias("title"))


def show_audience(plays: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Viewers, sessions and minutes per show (and per ``by`` slice columns)."""
    keys = list(by or []) + SHOW_KEY
    return plays.groupBy(*keys).agg(*audience())


def cut_before_exchange(rows: DataFrame, k: int) -> None:
    """Have Spark keep only k rows per slice in every partition for this k, too.

    It does so up to a threshold (1,000 by default), which is raised for the
    session if k is larger.
    """
    conf = rows.sparkSession.conf
    if int(k) > int(conf.get(GROUP_LIMIT)):
        conf.set(GROUP_LIMIT, str(int(k)))


def top_k(ranked: DataFrame, order: list[Column], k: int, by: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """Number rows by ``order`` within each ``by`` slice and keep the first k.

    A ``row_number`` filter lets Spark keep only k rows per slice in every
    partition before the final exchange, so hot slices do not shuffle whole.
    """
    cut_before_exchange(ranked, k)
    window = Window.partitionBy(*(by or [])).orderBy(*order)
    numbered = ranked.withColumn(rank_col, F.row_number().over(window))
    return numbered.where(F.col(rank_col) <= F.lit(int(k)))


def rank_all(ranked: DataFrame, order: list[Column], by: list[str] | None = None,
             rank_col: str = "rank") -> DataFrame:
    """Number every row of each slice, without a cut."""
    window = Window.partitionBy(*(by or [])).orderBy(*order)
    return ranked.withColumn(rank_col, F.row_number().over(window))
