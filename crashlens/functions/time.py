"""Column expressions on accident times.

Times arrive as wall-clock text without a zone. They are parsed to
``timestamp_ntz`` so that no session time zone is applied: a time written
inside a daylight-saving gap keeps its written hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wall-clock time: date, a space or `T`, time, and an optional fraction of
# up to nine digits. Anything else (blanks, other layouts, bare dates) is not a
# time.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# The same, with a space as the only separator (event message timestamps).
SPACED_WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text, allow_t: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f]`` text to ``timestamp_ntz``; NULL otherwise.

    The layout is checked first so that partial or padded text is rejected;
    the checked text is then cast, which turns impossible dates (Feb 30,
    hour 24) into NULL without raising. Fractions beyond microseconds are
    truncated.
    """
    c = _col(text)
    pattern = WALL_CLOCK_PATTERN if allow_t else SPACED_WALL_CLOCK_PATTERN
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def hour_of_day(ts) -> Column:
    """Hour 0-23 of a timestamp, NULL for NULL."""
    return F.hour(_col(ts))


def iso_weekday(ts) -> Column:
    """Day of week, 1 for Monday to 7 for Sunday."""
    return (F.dayofweek(_col(ts)) + 5) % 7 + 1


def year_month(ts) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


_DAY_MICROS = 86_400_000_000


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free wall-clock time.

    Built from the date and the time-of-day fields, which no time zone
    touches, so a time written inside a daylight-saving gap keeps its value.
    """
    c = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), c)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(_DAY_MICROS)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def minutes_between(start, end) -> Column:
    """Wall-clock minutes from ``start`` to ``end`` as a double, microsecond exact.

    Both sides are zone-free, so a daylight-saving change between them does
    not add or remove an hour.
    """
    return (wall_micros(end) - wall_micros(start)) / F.lit(60_000_000.0)


def as_instant(ts) -> Column:
    """A zone-free wall-clock time as a ``timestamp`` instant, reading the wall clock as UTC.

    Event-time watermarks need ``timestamp``; this conversion never applies
    the session time zone, so no time moves across a daylight-saving change.
    """
    return F.timestamp_micros(wall_micros(ts))


def as_wall_clock(instant) -> Column:
    """Inverse of ``as_instant``: a ``timestamp`` instant back to zone-free wall-clock time."""
    micros = F.unix_micros(_col(instant))
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("long")
    rest = micros - days * F.lit(_DAY_MICROS)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=(rest / F.lit(1_000_000)).cast("decimal(18,6)"))
