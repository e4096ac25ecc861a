"""Mixed-format booking times: parsing to UTC, shape profiling and weekday names.

Exports write booking times in several layouts.  Accepted, after trimming:

* ``yyyy``, ``yyyy-MM``, ``yyyy-MM-dd`` and ``yyyyMMdd``, with '/' allowed in
  place of '-'; a missing month or day is 01;
* a full date followed by ' ' or 'T' and ``HH:mm``, ``HH:mm:ss`` or
  ``HH:mm:ss.fraction``;
* then optionally ``Z`` or a signed ``HH:mm`` offset.  Values without a zone
  are UTC.

Everything else, including impossible months, days or times, is unparseable.
The work is done with JVM-side expressions only (an anchored regex, a cast and
integer arithmetic), so it stays inside whole-stage code generation and never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.text import strip_space

_CLOCK = r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?"
# The accepted grammar; separators may be '-' or '/', or be missing from a full date.
_ACCEPTED = rf"^[0-9]{{4}}(?:[-/][0-9]{{2}}(?:[-/][0-9]{{2}}(?:{_CLOCK})?)?|[0-9]{{4}}(?:{_CLOCK})?)?$"
# Completes a partial date: missing month or day is 01, missing time 00:00:00.
_TEMPLATE = "0000-01-01 00:00:00Z"

_MICROS_PER_DAY = 86_400_000_000
# The greatest length a string can have, so ``substring`` reads to the end.
_TO_END = 2**31 - 1

# Shapes for profiling, by digits and separators only.
_D = r"[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})"
_T = r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?"
_SHAPES = (
    ("date", rf"^{_D}$"),
    ("month", r"^[0-9]{4}-[0-9]{2}$"),
    ("compact", r"^[0-9]{8}$"),
    ("datetime", rf"^{_D}{_T}$"),
    ("datetime_zone", rf"^{_D}{_T}(Z|[+-][0-9]{{2}}:[0-9]{{2}})$"),
)


def _two_digits(c: Column, pos: int) -> Column:
    # The accepted text holds ASCII digits at fixed places; reading them by
    # code point avoids a string-to-number parse per field.
    return (F.ascii(F.substring(c, pos, 1)) - 48) * 10 + (F.ascii(F.substring(c, pos + 1, 1)) - 48)


_TEMP = ("_bt_raw", "_bt", "_bt_iso", "_bt_zone", "_bt_clock")


def with_booking_time(df: DataFrame, source: str, target: str = "created_utc") -> DataFrame:
    """Add ``target``, the UTC instant of the raw booking time in column ``source`` (null if unparseable).

    One regex checks the grammar.  The wall-clock part is then read as a UTC
    timestamp, which rejects impossible days and times, and a signed offset is
    taken off in integer arithmetic.  Every text that is used more than once
    is a column of its own, so that it is made once per row.  The session time
    zone plays no part.
    """
    raw, text, iso, zone, clock = (F.col(c) for c in _TEMP)
    # In accepted text, only a compact date has a digit in fifth place.
    dashed = F.when(
        F.substring(text, 5, 1) >= "0",
        F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, _TO_END)),
    ).otherwise(F.replace(text, F.lit("/"), F.lit("-")))
    n = F.length(iso)
    bare = F.when(zone.isNotNull(), F.substring(iso, F.lit(1), n - 6)).when(iso.endswith("Z"), F.substring(iso, F.lit(1), n - 1)).otherwise(iso)
    wall = F.when(F.length(clock) < 19, F.overlay(F.lit(_TEMPLATE), clock, 1)).otherwise(F.concat(clock, F.lit("Z")))
    hours, minutes = _two_digits(zone, 2), _two_digits(zone, 5)
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(zone.isNull(), F.lit(0)).when((hours <= 23) & (minutes <= 59), sign * (hours * 60 + minutes))
    return (
        df.withColumn("_bt_raw", strip_space(source))
        .withColumn("_bt", F.when(raw.rlike(_ACCEPTED), raw))
        .withColumn("_bt_iso", dashed)
        .withColumn("_bt_zone", F.when((n > 16) & F.substring(iso, -6, 1).isin("+", "-"), F.substring(iso, -6, 6)))
        .withColumn("_bt_clock", bare)
        .withColumn(target, F.timestamp_micros(F.unix_micros(wall.try_cast("timestamp")) - offset.cast("long") * 60_000_000))
        .drop(*_TEMP)
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def timestamp_shape(c: Column | str) -> Column:
    """Classify a trimmed booking time as date, month, compact, datetime, datetime_zone or other."""
    t = strip_space(F.col(c) if isinstance(c, str) else c)
    expr = None
    for name, pattern in _SHAPES:
        expr = F.when(t.rlike(pattern), F.lit(name)) if expr is None else expr.when(t.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name (Monday .. Sunday) of a date."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "EEEE")


def calendar_month(date: str) -> Column:
    """The month of a date column as ``yyyy-MM``."""
    return F.date_format(F.col(date), "yyyy-MM")
