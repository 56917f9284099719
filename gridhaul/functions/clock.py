"""Epoch time arithmetic. All calculations use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_seconds,
)

HOUR_S = 3600
DAY_S = 86400


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_to(value: Column, step: int) -> Column:
    return value - pmod(value, step)


def ceil_to(value: Column, step: int) -> Column:
    return value + pmod(-value, step)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries crossed between two timestamps, e.g. 1 from 0.9 s to 1.1 s."""
    return unix_seconds(end) - unix_seconds(start)


def epoch_to_date(epoch_s: Column) -> Column:
    return date_from_unix_date(int_div(floor_to(epoch_s, DAY_S), DAY_S).try_cast("int"))


def week(epoch_s: Column) -> Column:
    """Return the first day of the week (Monday)."""
    return trunc(epoch_to_date(epoch_s), "week")


def month(epoch_s: Column) -> Column:
    """Return the first day of the month."""
    return trunc(epoch_to_date(epoch_s), "month")
