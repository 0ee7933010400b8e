"""Column expressions used across the plans.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    For zone-less timestamps this is plain clock arithmetic in any session
    time zone, with no daylight-saving adjustment. NULL when either side is NULL.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds (fraction included) from ``start`` to ``end`` as a double."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_SECOND))


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def whole_hours(start: str | Column, end: str | Column, half_even: bool = False) -> Column:
    """Hours from ``start`` to ``end`` rounded to a whole number, as BIGINT.

    Rounds half away from zero (1.5 -> 2, -1.5 -> -2) by default, or half to
    even with ``half_even``. The quotient of whole microseconds by 3.6e9 is
    exact at every half hour, so the rounding never drifts.
    """
    hours = elapsed_hours(start, end)
    rounded = F.bround(hours, 0) if half_even else F.round(hours, 0)
    return rounded.cast("bigint")


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward negative infinity, as BIGINT."""
    return F.floor(numerator / F.lit(float(denominator))).cast("bigint")


def hour_start(ts: str) -> Column:
    """A zone-less timestamp without its minutes and seconds, in any session time zone."""
    return F.expr(f"{ts} - make_dt_interval(0, 0, minute({ts}), extract(SECOND FROM {ts}))")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def collapse_whitespace(text: str | Column) -> Column:
    """Trim outer Unicode white space and turn inner runs of it into one space."""
    inner = F.regexp_replace(_col(text), r"(?U)\s+", " ")
    return F.regexp_replace(inner, r"^ | $", "")


def trim_unicode(text: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def matches_any(text: str | Column, patterns: tuple[str, ...]) -> Column:
    """SQL ``LIKE`` against any of ``patterns`` (case-sensitive); a row counts once."""
    c = _col(text)
    cond = None
    for p in patterns:
        term = c.like(p)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def money(c: str | Column) -> Column:
    """Exact money total type used by every revenue column."""
    return _col(c).cast("decimal(38,2)")
