"""Column expressions shared by the jobs.  All are built-in Spark functions, so
they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value below this many kelvin, or humidity outside 0..100 percent, is impossible.
MIN_KELVIN = 0.0
MIN_HUMIDITY = 0.0
MAX_HUMIDITY = 100.0

_TWO_POW_32 = 4294967296.0


def keyed_uniform(salt: str, seed: int, key: Column | str) -> Column:
    """A reproducible uniform number in [0, 1) for each row.

    It is the first 8 hex digits of ``md5("<salt>:<seed>:<key>")`` over 2^32, so it
    depends only on the row's key, never on partitioning or input order.  Use a
    different ``salt`` for every random step so the steps are independent.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def hour_floor(ts: Column | str) -> Column:
    """Truncate a zone-less timestamp to its hour, without any time-zone step."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Wall-clock hour arithmetic on zone-less timestamps (no daylight-saving shift)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hours = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", hours, ts)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, both zone-less."""
    gap = _gap(start, end)
    return (F.date_part(F.lit("DAY"), gap) * 24 + F.date_part(F.lit("HOUR"), gap)).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end``, both zone-less."""
    gap = _gap(start, end)
    return (F.date_part(F.lit("DAY"), gap) * 86400.0 + F.date_part(F.lit("HOUR"), gap) * 3600
            + F.date_part(F.lit("MINUTE"), gap) * 60 + F.date_part(F.lit("SECOND"), gap))


def _gap(start: Column | str, end: Column | str) -> Column:
    # Subtraction leaves zone-less timestamps alone; timestamp_diff reads them in the session's zone.
    start = F.col(start) if isinstance(start, str) else start
    return (F.col(end) if isinstance(end, str) else end) - start


def hour_label(ts: Column | str) -> Column:
    """Render an hour as ``yyyy-MM-dd HH:mm``, the forecast service's label."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(ts.cast("string"), 1, 16)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_missing(c: Column | str) -> Column:
    """Null or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def present(c: Column | str) -> Column:
    """Neither null nor NaN."""
    return ~is_missing(c)


# An optionally signed decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
_INT_MIN = -2147483648
_INT_MAX = 2147483647


def text_to_int(c: Column | str) -> Column:
    """Cast text to a 32-bit integer the lenient way.

    Trims white space, reads the text as a decimal number and truncates toward
    zero: ``'3.7'`` gives 3, ``'-3.7'`` gives -3, ``' 4 '`` gives 4.  Null, empty or
    non-numeric text and values outside the 32-bit range give null.
    """
    t = strip_ws(c)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    magnitude = F.when(digits == "", F.lit(0).cast("decimal(38,0)")).otherwise(
        digits.try_cast("decimal(38,0)"))
    value = F.when(t.startswith("-"), -magnitude).otherwise(magnitude)
    in_range = (value >= F.lit(_INT_MIN)) & (value <= F.lit(_INT_MAX))
    return F.when(t.rlike(DECIMAL_PATTERN) & in_range, value.cast("int"))


def cast_outcome(c: Column | str) -> Column:
    """Classify what :func:`text_to_int` does to one value.

    First that applies: ``null``, ``empty`` (nothing left after trimming),
    ``not_numeric``, ``out_of_range``, ``padded`` (digits surrounded by white
    space), ``truncated`` (has a decimal point), ``integer``.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = strip_ws(c)
    return (F.when(c.isNull(), "null")
            .when(t == "", "empty")
            .when(~t.rlike(DECIMAL_PATTERN), "not_numeric")
            .when(text_to_int(c).isNull(), "out_of_range")
            .when(t.rlike(INTEGER_PATTERN) & (t != c), "padded")
            .when(t.contains("."), "truncated")
            .otherwise("integer"))


# Incident times are written 'M/D/YY H:MM': month, day and hour with one or two
# digits, minutes with two, a 24-hour clock and a two-digit year meaning 20YY.
INCIDENT_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$"


def parse_incident_time(c: Column | str) -> Column:
    """Parse an incident log time; null when missing, malformed or impossible."""
    t = strip_ws(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, INCIDENT_TIME_PATTERN, i).cast("int")

    ok = t.rlike(INCIDENT_TIME_PATTERN)
    ts = F.try_make_timestamp_ntz(F.lit(2000) + part(3), part(1), part(2), part(4), part(5),
                                  F.lit(0))
    return F.when(ok, ts)


def normalise_category(c: Column | str) -> Column:
    """Trim white space and upper-case; empty becomes null.  Inner characters stay."""
    t = F.upper(strip_ws(c))
    return F.when(t != "", t)
