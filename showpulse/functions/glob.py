"""Glob patterns (``*`` any run, ``?`` one character, all else literal) as LIKE."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ESCAPE = "!"


def glob_to_like(pattern: str) -> str:
    """Translate a glob to a LIKE pattern that uses ``!`` as its escape character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", ESCAPE):
            out.append(ESCAPE + ch)
        else:
            out.append(ch)
    return "".join(out)


def glob_to_like_column(pattern: Column) -> Column:
    """The same translation for a column of patterns."""
    escaped = F.regexp_replace(pattern, r"([%_!])", r"!$1")
    return F.translate(escaped, "*?", "%_")


def matches_glob(text: Column, pattern) -> Column:
    """True when text matches the glob; a NULL pattern matches everything."""
    if pattern is None:
        return F.lit(True)
    if isinstance(pattern, str):
        return F.like(text, F.lit(glob_to_like(pattern)), F.lit(ESCAPE))
    return F.coalesce(F.like(text, glob_to_like_column(pattern), F.lit(ESCAPE)), pattern.isNull())
