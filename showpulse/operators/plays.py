"""Filters and joins that turn the raw playback log into qualifying plays.

All of them are plain DataFrame operations, so Catalyst pushes the event and
period predicates into the Parquet scan and prunes unused columns.  The two
joins carry no broadcast hint: the catalogue and the address list grow with
the data, so the optimizer decides from their measured size (adaptive
execution re-plans at runtime) and splits skewed keys such as a live channel
holding a large share of all plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from showpulse.functions.periods import bound_literal

# Event type of a playback in the log.
PLAYBACK_EVENT = 1000


def filter_playback_events(plays: DataFrame, code: int = PLAYBACK_EVENT) -> DataFrame:
    """Keep events of one type code; a NULL type is dropped."""
    return plays.where(F.col("event_type_id") == F.lit(code))


def filter_period(plays: DataFrame, start: str, end: str) -> DataFrame:
    """Keep plays that start inside ``[start, end]``; durations are not clipped.

    On a log stored by play date the same bounds also prune whole days.
    """
    lo, hi = bound_literal(start), bound_literal(end)
    kept = plays.where(F.col("playback_start").between(lo, hi))
    if "play_date" in plays.columns:
        kept = kept.where(F.col("play_date").between(F.to_date(lo), F.to_date(hi)))
    return kept


def filter_market(plays: DataFrame, market: int | None = None) -> DataFrame:
    """Keep one market; NULL or 0 keeps every row, unknown markets included."""
    if not market:
        return plays
    return plays.where(F.col("dma_id") == F.lit(int(market)))


def exclude_internal_traffic(plays: DataFrame, internal: DataFrame) -> DataFrame:
    """Drop plays whose address equals a listed one exactly; NULL addresses stay."""
    addresses = internal.select(F.col("ip_address").alias("device_ip"))
    return plays.join(addresses, on="device_ip", how="left_anti").select(*plays.columns)


def join_show_catalog(plays: DataFrame, shows: DataFrame) -> DataFrame:
    """Attach show id and title; unknown or NULL content drops, repeated rows repeat."""
    catalogue = shows.select("content_id", "show_id", "show_title")
    columns = [c for c in plays.columns if c not in ("show_id", "show_title")]
    return plays.join(catalogue, on="content_id", how="inner").select(*columns, "show_id", "show_title")


def qualifying_plays(plays: DataFrame, internal: DataFrame, start: str | None = None,
                     end: str | None = None, market: int | None = None,
                     code: int = PLAYBACK_EVENT) -> DataFrame:
    """Playback events of a period and market that do not come from internal addresses."""
    out = filter_playback_events(plays, code)
    if start is not None or end is not None:
        out = filter_period(out, start, end)
    out = filter_market(out, market)
    return exclude_internal_traffic(out, internal)
