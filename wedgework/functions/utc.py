"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

from wedgework.functions.arithmetic import integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    micros = unix_micros(timestamp)
    return integer_divide(
        micros - pmod(micros, lit(MICROS_PER_DAY)), MICROS_PER_DAY
    ).cast("int")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(date_from_unix_date(day_number(timestamp)), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later timestamp ``end``."""
    return integer_divide(micros_between(start, end), MICROS_PER_SECOND)
