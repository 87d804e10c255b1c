"""Parsing of the text times found in the study inputs.

All parsers read wall-clock text without any zone shift: they produce
``timestamp_ntz`` values, so durations never cross a daylight-saving jump.
Callers cast to ``timestamp`` for output if they need that type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nth(text: Column, separator: str, n: int) -> Column:
    return F.substring_index(F.substring_index(text, separator, n), separator, -1)


def _wall_clock(text: Column, pattern: str, date: tuple[Column, Column, Column], clock: Column) -> Column:
    """The time made of ``date`` (year, month, day) and ``clock`` if the text fits the pattern.

    Built from its parts, so an hour that the session's zone skips stays as
    written. Only the pattern is a regular expression: those cost far more
    than cutting the text at its separators.
    """
    year, month, day = (part.try_cast("int") for part in date)
    # Missing seconds are zero.
    hour, minute, second = (_nth(F.concat(clock, F.lit(":0")), ":", n).try_cast("int") for n in (1, 2, 3))
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)"))
    return F.when(text.rlike(pattern), made)


def parse_month_first(col: Column) -> Column:
    """``M/D/YYYY H:MM`` on a 24-hour clock, e.g. ``2/1/2019 7:48``; null if it does not fit."""
    text = F.trim(col)
    date = F.substring_index(text, " ", 1)
    parts = (_nth(date, "/", 3), _nth(date, "/", 1), _nth(date, "/", 2))
    return _wall_clock(text, r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", parts, F.substring_index(text, " ", -1))


def parse_day_first(col: Column) -> Column:
    """Day-first times in either ride style; null if neither fits.

    ``D/M/YYYY H:MM`` (no padding, no seconds) or ``DD-MM-YYYY HH:MM:SS``.
    Missing seconds are zero.
    """
    text = F.trim(col)
    date, clock = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    return F.coalesce(
        *[
            _wall_clock(
                text, rf"^\d{{1,2}}{sep}\d{{1,2}}{sep}\d{{4}} \d{{1,2}}:\d{{2}}(?::\d{{2}})?$",
                (_nth(date, sep, 3), _nth(date, sep, 2), _nth(date, sep, 1)), clock,
            )
            for sep in "/-"
        ]
    )


def parse_ymd_hms(col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` badge times; null if it does not fit."""
    date = (F.substring(col, 1, 4), F.substring(col, 6, 2), F.substring(col, 9, 2))
    return _wall_clock(col, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", date, F.substring(col, 12, 8))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, seconds kept as a fraction."""
    return F.timestamp_diff("SECOND", start, end).cast("double") / 60.0


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end).cast("double") / 3600.0


def days_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end).cast("double") / 86400.0
