"""Clock-text repair and transaction timestamps, as built-in column expressions.

Source systems write the transaction clock as free text and sometimes let the
seconds or minutes overflow (``10:15:60``). Repair carries the surplus upward
and zero-pads, never wrapping the hour, so ``23:59:60`` becomes ``24:00:00``.
Everything here is a JVM expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three parts of 1-9 ASCII digits separated by colons; spaces or tabs may
# surround each part. ``\z`` anchors at the very end, so a trailing newline
# does not slip through as it would with ``$``.
CLOCK_PATTERN = r"^[ \t]*([0-9]{1,9})[ \t]*:[ \t]*([0-9]{1,9})[ \t]*:[ \t]*([0-9]{1,9})[ \t]*\z"

# A business day written as four digits, dash, two digits, dash, two digits.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_parts(clock: str | Column) -> Column:
    """``array(h, m, s)`` of a well-formed clock, else null.

    One pattern test and one split per row; the cast drops the spaces and
    tabs around each part.
    """
    c = _col(clock)
    return F.when(c.rlike(CLOCK_PATTERN), F.transform(F.split(c, ":"), lambda p: p.try_cast("long")))


def clock_part(clock: str | Column, index: int) -> Column:
    """Hours (1), minutes (2) or seconds (3) of a well-formed clock, else null."""
    return clock_parts(clock)[index - 1]


def seconds_of_parts(parts: Column) -> Column:
    """Total seconds ``3600*h + 60*m + s`` of a clock-parts array."""
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def clock_seconds(clock: str | Column) -> Column:
    """Total seconds ``3600*h + 60*m + s`` of a well-formed clock, else null."""
    return seconds_of_parts(clock_parts(clock))


def format_clock(total_seconds: Column) -> Column:
    """``HH:MM:SS`` of a second count; hours keep growing past 23.

    ``format_string`` would print a null as the text ``null``, so nulls are
    guarded; ``lpad`` would truncate three-digit hours, so it is not used.
    """
    return F.when(
        total_seconds.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(total_seconds / 3600).cast("long"),
            F.floor((total_seconds % 3600) / 60).cast("long"),
            total_seconds % 60,
        ),
    )


def repair_clock(clock: str | Column, strict: bool = False) -> Column:
    """Repaired clock text, or null when the text is not a well-formed clock.

    With ``strict`` a malformed non-null clock fails the query instead.
    """
    repaired = format_clock(clock_seconds(clock))
    if not strict:
        return repaired
    c = _col(clock)
    return F.when(
        c.isNotNull() & repaired.isNull(),
        F.raise_error(F.concat(F.lit("malformed clock text: "), c)),
    ).otherwise(repaired)


def business_day(date_text: str | Column) -> Column:
    """The calendar day named by strict ``yyyy-MM-dd`` text, else null.

    Unpadded or slash-separated dates and impossible days are null.
    """
    d = _col(date_text)
    return F.when(d.rlike(DATE_TEXT_PATTERN), F.try_to_date(d, "yyyy-MM-dd"))


def day_at_seconds(day: Column, seconds: Column) -> Column:
    """UTC midnight of ``day`` plus a number of seconds, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY + seconds)


def timestamp_at(day: Column, seconds: Column, roll: bool = False) -> Column:
    """Instant (UTC wall clock) of a day at a number of clock seconds.

    By default a clock of 24 hours or more gives null, as parsing the text
    ``yyyy-MM-dd HH:mm:ss`` would. With ``roll`` the surplus rolls into the
    following days instead.
    """
    ts = day_at_seconds(day, seconds)
    if roll:
        return ts
    return F.when(seconds < SECONDS_PER_DAY, ts)


def transaction_timestamp(date_text: str | Column, clock: str | Column, roll: bool = False) -> Column:
    """Instant (UTC wall clock) of a business-day text at a clock text."""
    return timestamp_at(business_day(date_text), clock_seconds(clock), roll)
