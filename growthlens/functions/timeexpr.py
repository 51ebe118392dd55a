"""Time arithmetic on zoneless timestamps.

Event and order times carry no zone.  Every expression here works on
``timestamp_ntz`` values without consulting the session time zone:
``unix_timestamp`` reads a zoneless value as if it were UTC, so a DST change in
the session zone can neither shorten nor lengthen a gap.  (``timestamp_diff``
and casts to a zoned timestamp do consult the session zone and would move
times that fall into a DST gap.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zoneless time: the time truncated to the second, as a number."""
    return F.unix_timestamp(_col(ts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless time."""
    c = _col(ts)
    fraction = (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long") % F.lit(1_000_000)
    return epoch_second(c) * F.lit(1_000_000) + fraction


def epoch_minute(ts: str | Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zoneless time: the time truncated to the minute, as a number."""
    return F.floor(epoch_second(ts) / F.lit(60))


def minute_gap(earlier: str | Column, later: str | Column) -> Column:
    """Minute boundaries crossed between two times (both truncated to the minute first).

    10:00:00 to 10:30:59 is 30, while the shorter 10:00:59 to 10:31:00 is 31.
    """
    return epoch_minute(later) - epoch_minute(earlier)


def second_gap(earlier: str | Column, later: str | Column) -> Column:
    """Second boundaries crossed between two times (both truncated to the second first)."""
    return epoch_second(later) - epoch_second(earlier)


def day_of(ts: str | Column) -> Column:
    """Calendar date of a zoneless timestamp."""
    return _col(ts).cast("date")


def day_gap(earlier: str | Column, later: str | Column) -> Column:
    """Calendar days crossed between two zoneless times or dates (date of ``later`` minus date of ``earlier``)."""
    return F.datediff(day_of(later), day_of(earlier)).cast("long")


def month_of(d: str | Column) -> Column:
    """First day of the month of a date or zoneless timestamp."""
    return F.trunc(_col(d).cast("date"), "month")


def parse_timestamp_text(text: str | Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a zoneless timestamp.

    Null, empty or blank text and text that does not parse (wrong shape or an
    impossible calendar value) give NULL; see ``timestamp_text_is_bad`` to tell
    the two apart.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def timestamp_text_is_bad(text: str | Column) -> Column:
    """True when the text is non-blank but is not a valid ``yyyy-MM-dd HH:mm:ss`` time."""
    t = F.trim(_col(text))
    return F.coalesce((F.length(t) > 0) & parse_timestamp_text(t).isNull(), F.lit(False))
