"""Exact time arithmetic as Column expressions.

Intervals are measured in whole microseconds, independent of the session
time zone, and the two-decimal day and year figures the eligibility rules
compare against are rounded with integer arithmetic, halves away from zero.  That keeps a gap of
29.995 days at 30.00 and an age of 14.995 years at 15.00 exactly, with no
floating-point drift at the rounding boundary, across spans of 300 years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# A year of 365.242 days, as the age rule defines it, in hundredths of microseconds:
# 365.242 * 86400 s * 1e6 us / 100 = 315569088000 us per hundredth of a year.
MICROS_PER_HUNDREDTH_YEAR = 315_569_088_000
MICROS_PER_HUNDREDTH_DAY = MICROS_PER_DAY // 100


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    Subtracting two zone-less timestamps gives a day-time interval without
    passing through the session time zone (``timestamp_diff`` would convert
    both ends to instants first and gain or lose an hour across a daylight
    saving change); the interval is then read out as exact seconds.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(38,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("long")


def rounded_ratio(micros: Column, unit_hundredths: int) -> Column:
    """``micros / (unit_hundredths * 100)`` rounded to two places, halves away from zero."""
    half = unit_hundredths // 2
    # Integer division keeps every digit; a double would lose exactness past 2**53 us.
    magnitude = F.call_function("div", F.abs(micros) + F.lit(half), F.lit(unit_hundredths))
    hundredths = F.when(micros < 0, -magnitude).otherwise(magnitude)
    return (hundredths / F.lit(100.0)).cast("double")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end``, rounded to two decimal places."""
    return rounded_ratio(micros_between(start, end), MICROS_PER_HUNDREDTH_DAY)


def age_years(birth: str | Column, at: str | Column) -> Column:
    """Age in years of 365.242 days at ``at``, rounded to two decimal places, no cap."""
    return rounded_ratio(micros_between(birth, at), MICROS_PER_HUNDREDTH_YEAR)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` as a double, unrounded."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` as a double, unrounded."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double, unrounded."""
    return micros_between(start, end) / F.lit(60.0 * MICROS_PER_SECOND)


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``: the floor of the hour count."""
    micros = micros_between(start, end)
    down = F.call_function("div", micros, F.lit(MICROS_PER_HOUR))
    # div truncates toward zero; step negative non-whole values down to the floor.
    floor = F.when((micros < 0) & (F.pmod(micros, F.lit(MICROS_PER_HOUR)) != 0), down - 1)
    return floor.otherwise(down).cast("int")
