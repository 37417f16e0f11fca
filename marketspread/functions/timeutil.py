"""Epoch-aligned windows and UTC text for instants, independent of the session zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    width = F.lit(seconds * MICROS_PER_SECOND)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def minute_start(ts: Column) -> Column:
    return window_start(ts, 60)


def plus_seconds(ts: Column, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds * MICROS_PER_SECOND)))


def utc_wall_clock(ts: Column) -> Column:
    """The instant as a UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone."""
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(utc_wall_clock(ts), pattern)


def record_time_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``: the fraction only when non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(utc_text(ts), F.coalesce(fraction, F.lit("")), F.lit("+00:00"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
