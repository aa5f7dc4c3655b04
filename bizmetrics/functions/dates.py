"""Date parsing and calendar periods without time zones.

Periods are derived with ``trunc`` and date arithmetic on ``DateType``,
never ``date_trunc`` on timestamps, so the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: str | Column) -> Column:
    """A YYYY-MM-DD text as a date; NULL when it is not a valid calendar date."""
    s = _c(col)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def parse_game_date(col: str | Column) -> Column:
    """Trimmed YYYY-MM-DD or DD.MM.YYYY text as a date; NULL when invalid."""
    s = F.trim(_c(col))
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    dotted = F.when(s.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date(s, "dd.MM.yyyy"))
    return F.coalesce(iso, dotted)


def at_time(day: Column, time_text: str | Column) -> Column:
    """``day`` plus an HH:MM:SS text as timestamp_ntz; NULL when the time is invalid."""
    t = _c(time_text)
    ok = t.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$") & day.isNotNull()
    return F.when(ok, F.concat(day.cast("string"), F.lit(" "), t).try_cast("timestamp_ntz"))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp_ntz (no time zone shift)."""
    return F.to_date(_c(ts))


def hour_start(ts: str | Column) -> Column:
    """A timestamp_ntz without its minutes and seconds."""
    return F.to_date(_c(ts)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(_c(ts)))


def month_start(d: str | Column) -> Column:
    return F.trunc(_c(d), "month")


def week_start(d: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(_c(d), F.weekday(_c(d)))


def month_index(d: str | Column) -> Column:
    """year * 12 + month, so month ages are plain differences."""
    c = _c(d)
    return F.year(c) * 12 + F.month(c)


def iso_weekday(d: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(_c(d)) + 1
