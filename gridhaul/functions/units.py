"""Unit conversions for speeds, durations and bandwidths. All rounding is half-to-even."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    greatest,
    lit,
    rint,
    rlike,
    try_divide,
    try_multiply,
    when,
)

from gridhaul.functions.text import extract_or_null

# Assume the first second of every transfer is setup latency, with no data transferred.
LATENCY_MS = 1000
LATENCY_CS = LATENCY_MS // 10
# Reports subtract slightly less, so transfers of exactly one second have a non-null bandwidth.
REPORT_LATENCY_MS = 990
# Fraction of link capacity available for payload, and the minimum capacity allowed in a model.
PAYLOAD_FRACTION = 0.97
MIN_CAPACITY_BPS = 1000.0
# About 1e-7, and a power of two so that scaling by it is exact.
SUM_TOLERANCE_BPS = 2.0**-23


def mips(text: Column | str, step: int) -> Column:
    """Parse a speed such as ``4805.00Mf``, rounded to the nearest multiple of an even `step`."""
    integer_part = extract_or_null(text, r"([0-9]+)(\.[0-9]+)?Mf").try_cast("double")
    # The fractional part only breaks rounding ties, so any non-zero fraction is treated as 0.5.
    fraction = when(rlike(text, lit(r"\.0*[1-9]")), 0.5).otherwise(0.0)
    return (rint((integer_part + fraction) / step) * step).try_cast("bigint")


def megabits(text: Column | str) -> Column:
    """Parse a network speed such as ``100Mbps`` or ``10Gbps`` into Mbit/s."""
    number = extract_or_null(text, "(-?[0-9]+)[MG]bps").try_cast("bigint")
    return try_multiply(number, when(endswith(text, lit("Gbps")), 1000).otherwise(1))


def centiseconds(time_ms: Column) -> Column:
    return rint(time_ms / 10).cast("bigint")


def whole_seconds(time_ms: Column) -> Column:
    return rint(time_ms / 1000).cast("bigint")


def bits_per_second(file_size: Column, duration_cs: Column) -> Column:
    """Compute bandwidth excluding latency, clamping the net duration to at least 1 ms."""
    return file_size * 800.0 / greatest(duration_cs - LATENCY_CS, lit(0.1))


def bytes_per_second(file_size: Column, time_ms: Column) -> Column:
    """Compute bandwidth excluding latency, clamping the net duration to at least 0.1 s."""
    return file_size / greatest(time_ms / 1000 - LATENCY_MS / 1000, lit(0.1))


def kilobytes_per_second(file_size: Column, time_ms: Column) -> Column:
    """Compute bandwidth excluding the report latency, without clamping.

    The result is negative if the duration is below that latency and null if it is equal.
    """
    return try_divide(file_size, time_ms - float(REPORT_LATENCY_MS))


def whole_bps(bandwidth: Column) -> Column:
    """Round a computed bandwidth to a whole number.

    The low-order digits of a floating-point sum depend on row order. They are rounded off first
    so that they cannot affect tie-breaking.
    """
    return rint(rint(bandwidth / SUM_TOLERANCE_BPS) * SUM_TOLERANCE_BPS)


def capacity(bandwidth: Column) -> Column:
    """Compute the nominal link capacity required to deliver a measured bandwidth."""
    return greatest(rint(bandwidth / PAYLOAD_FRACTION), lit(MIN_CAPACITY_BPS))
