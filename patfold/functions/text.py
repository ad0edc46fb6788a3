"""Text helpers: search patterns, request cleaning and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(q: str) -> str:
    """Substring pattern for a company search text.

    The text is upper-cased and wrapped in ``%``; ``%`` and ``_`` typed by the
    user stay wildcards, while a backslash is an ordinary character.
    """
    return "%" + q.upper().replace("\\", "\\\\") + "%"


def like_pattern_col(q: Column) -> Column:
    """Column form of :func:`like_pattern`, for batches of requests."""
    return F.concat(F.lit("%"), F.replace(F.upper(q), F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def clean_int(text: Column, lo: int, hi: int) -> Column:
    """Integer typed as text: trimmed, 0 unless it is a whole number, clamped to [lo, hi] however long it is."""
    t = strip_ws(text)
    digits = F.regexp_replace(t, "^[+-]?0*", "")
    size = F.when(F.length(digits) > 9, F.lit(10**9)).otherwise(F.coalesce(digits.try_cast("int"), F.lit(0)))
    n = F.when(t.rlike(r"^[+-]?[0-9]+$"), F.when(t.startswith("-"), -size).otherwise(size)).otherwise(F.lit(0))
    return F.least(F.greatest(n, F.lit(lo)), F.lit(hi)).cast("int")


def ascii_only(text: Column, allowed: str, n: int) -> Column:
    """Keep only the given ASCII character class, cut to n characters, upper-case."""
    kept = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{allowed}]", "")
    return F.upper(F.substring(kept, 1, n))
