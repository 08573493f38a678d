"""Timestamp parsing, flooring and ISO formatting for zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, time, optional 1-6 digit fraction, optional zone offset.
ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"([.][0-9]{1,6})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)


def parse_iso_timestamp(col: Column | str) -> Column:
    """Parse ISO-like text to ``timestamp_ntz``; the zone offset is ignored.

    Anything that is not exactly date, separator, time, optional fraction and
    optional offset, or names an impossible date or time, gives null.  The
    wall-clock value is kept as written: no rounding, no zone shift.
    """
    c = F.col(col) if isinstance(col, str) else col
    canonical = F.concat(
        F.regexp_extract(c, ISO_TIMESTAMP, 1), F.lit(" "),
        F.regexp_extract(c, ISO_TIMESTAMP, 2), F.regexp_extract(c, ISO_TIMESTAMP, 3))
    return F.when(c.rlike(ISO_TIMESTAMP), canonical.try_cast("timestamp_ntz"))


def floor_minute(col: Column | str) -> Column:
    """Floor a ``timestamp_ntz`` to its minute; null stays null (no row filter)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def floor_hour(col: Column | str) -> Column:
    """Floor a ``timestamp_ntz`` to its hour."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def iso_seconds(col: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def iso_micros(col: Column | str) -> Column:
    """ISO text with six fraction digits only when the microseconds are non-zero."""
    c = F.col(col) if isinstance(col, str) else col
    frac = F.date_format(c, "SSSSSS")
    return F.when(frac == "000000", iso_seconds(c)).otherwise(F.concat(iso_seconds(c), F.lit("."), frac))


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, zone-independent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
