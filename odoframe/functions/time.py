"""Time expressions.

The library keeps instants as ``timestamp`` and wall-clock times as
``timestamp_ntz``.  Ordering, de-duplication and durations always use the
instant, so a clock change cannot reorder a track; calendar fields use the
local wall clock.  Sessions run with ``spark.sql.session.timeZone=UTC``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
UTC_TEXT_SHAPE = "____-__-__ __:__:__"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _read_text(text, cast: Column, parsed: Column) -> Column:
    """Text of the usual shape is cast, which is faster; the format decides about any other."""
    return F.when(_col(text).like(UTC_TEXT_SHAPE), cast).otherwise(parsed)


def utc_instant(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session zone."""
    marked = F.concat(_col(text), F.lit("Z"))
    return _read_text(text, marked.cast("timestamp"), F.to_timestamp(marked, UTC_TEXT_FORMAT + "X"))


def utc_text_to_local(text, tz: str) -> Column:
    """UTC wall-clock text to the wall-clock time of ``tz`` (``timestamp_ntz``)."""
    clock = _read_text(text, _col(text).cast("timestamp_ntz"), F.to_timestamp_ntz(_col(text), F.lit(UTC_TEXT_FORMAT)))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), clock)


def to_local(instant, tz: str) -> Column:
    """Instant to the wall-clock time of ``tz``; both fall-back hours map to the same 01:xx."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(instant).cast("timestamp_ntz"))


def local_date(instant, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(to_local(instant, tz))


def local_midnight_instant(day, tz: str) -> Column:
    """The instant at which local date ``day`` begins in ``tz``."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(day).cast("timestamp_ntz")).cast("timestamp")


def epoch_to_text(seconds) -> Column:
    """Whole epoch seconds as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(F.timestamp_seconds(_col(seconds).cast("long")), UTC_TEXT_FORMAT)


def day_label(day) -> Column:
    """Two-digit day of month and English weekday, such as ``02 (Sat)``."""
    return F.date_format(_col(day), "dd (EEE)")
