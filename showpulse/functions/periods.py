"""Period bounds, calendar buckets and result keys as column expressions.

Bounds arrive as text in three forms: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``
and ``YYYY-MM-DDTHH:MM:SS``.  Both ends of a period are inclusive and compared
as timestamps without a time zone, so a date alone means midnight and a play at
``23:59:59.5`` lies after an end of ``23:59:59``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, functions as F

# Accepted spellings of a period bound.
BOUND_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_BOUND_RE = re.compile(BOUND_PATTERN)

# Namespace that starts every published result key.
DEFAULT_NAMESPACE = "recsvc"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound_timestamp(text) -> Column:
    """Timestamp of a bound given as text, NULL unless well formed and a real date."""
    text = _col(text)
    return F.when(text.rlike(rf"\A{BOUND_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def is_valid_bound(text) -> Column:
    return bound_timestamp(text).isNotNull()


def parse_bound(text: str) -> _dt.datetime:
    """Check a bound passed as a parameter and return it as a naive datetime."""
    if text is None or not _BOUND_RE.fullmatch(text):
        raise ValueError(f"period bound must be YYYY-MM-DD[ HH:MM:SS], got {text!r}")
    return _dt.datetime.fromisoformat(text.replace("T", " "))


def bound_literal(text: str) -> Column:
    """A checked bound parameter as a ``timestamp_ntz`` literal."""
    parse_bound(text)
    return F.lit(text).cast("timestamp_ntz")


def day_end(day) -> Column:
    """The last whole second of a date, ``23:59:59``."""
    return F.date_add(_col(day), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")


def hour_start(ts) -> Column:
    """Start of the clock hour holding a naive timestamp."""
    return F.to_date(_col(ts)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_col(ts)))


def week_start(ts) -> Column:
    """Monday of the week holding a timestamp or date."""
    day = F.to_date(_col(ts))
    return F.date_sub(day, F.weekday(day))


def month_start(ts) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def in_week(ts) -> Column:
    """True when a play lies inside its Monday 00:00:00 to Sunday 23:59:59 week."""
    return _col(ts) <= day_end(F.date_add(week_start(ts), 6))


def in_month(ts) -> Column:
    return _col(ts) <= day_end(F.last_day(F.to_date(_col(ts))))


def market_label(dma_id) -> Column:
    """Market part of a result key: the id as digits, or ``global`` for NULL or 0."""
    dma = _col(dma_id)
    return F.coalesce(F.nullif(dma, F.lit(0)).cast("string"), F.lit("global"))


def slice_label(dma_id) -> Column:
    """Market slice of one play: its id as text, NULL when unknown (NULL or 0)."""
    return F.nullif(_col(dma_id), F.lit(0)).cast("string")


def result_key(start_text, end_text, dma_id, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """``NS:popularity:curated:S:E:M`` from the bound texts up to their first space.

    The time of day after a space is dropped; a ``T``-separated time stays.
    Any NULL bound gives a NULL key.
    """
    return F.concat(
        F.lit(f"{namespace}:popularity:curated:"),
        F.substring_index(_col(start_text), " ", 1), F.lit(":"),
        F.substring_index(_col(end_text), " ", 1), F.lit(":"),
        market_label(dma_id),
    )


def week_result_key(monday, market, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """Result key of a whole week and a market given as text."""
    days = [F.date_format(day, "yyyy-MM-dd") for day in (_col(monday), F.date_add(monday, 6))]
    return F.concat(F.lit(f"{namespace}:popularity:curated:"), days[0], F.lit(":"), days[1], F.lit(":"), _col(market))


def default_week_bounds(start_text, end_text, as_of) -> tuple[Column, Column]:
    """Fill a NULL or empty start with Monday 00:00:00 and end with Sunday 23:59:59.

    The week is the one holding ``as_of``; each bound is filled on its own.
    """
    monday = week_start(as_of)
    start_default = F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit(" 00:00:00"))
    end_default = F.concat(F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"), F.lit(" 23:59:59"))
    start = F.coalesce(F.nullif(_col(start_text), F.lit("")), start_default)
    end = F.coalesce(F.nullif(_col(end_text), F.lit("")), end_default)
    return start, end
