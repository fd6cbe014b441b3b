"""Time bucket keys.

Series are bucketed by ``point`` (raw time, no aggregation), ``exact``
(group rows sharing one raw time), ``day`` (a date), ``week`` (text
``yyyy-WW``: the *calendar* year joined to the *ISO* week number, so
2024-12-30 falls in ``2024-01``), ``iso_week`` (the Monday of the true ISO
week, a date that keeps time order across years) and ``month`` (text
``yyyy-MM``).

Week and month keys are derived from the date, never through
``date_trunc`` on a timestamp, so no session time zone can move a reading
into another bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FREQUENCIES = ("point", "exact", "day", "week", "iso_week", "month")

# A leading year-month-day in text: four digits, then one or two, then one or two.
LEADING_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})"


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def to_day(t: Column) -> Column:
    """Date of a timestamp or date column (timestamp_ntz casts exactly)."""
    return t.cast("date")


def week_key(day: Column) -> Column:
    """``yyyy-WW``: calendar year, hyphen, two-digit ISO-8601 week number."""
    return F.concat(_pad(F.year(day), 4), F.lit("-"), _pad(F.weekofyear(day), 2))


def month_key(day: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.concat(_pad(F.year(day), 4), F.lit("-"), _pad(F.month(day), 2))


def iso_week_start(day: Column) -> Column:
    """Monday on or before the date (dayofweek: Sunday=1 .. Saturday=7)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def week_to_day(key: Column) -> Column:
    """Week key to a plotting date: 1 January of its year plus 7 x week days.

    This is deliberately not the start of the week: ``2024-01`` gives
    2024-01-08.
    """
    year = F.substring(key, 1, 4).try_cast("int")
    week = F.substring(key, 6, 3).try_cast("int")
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), week * F.lit(7))


def month_to_day(key: Column) -> Column:
    """Month key to the first day of that month; an invalid key gives null."""
    return F.try_to_date(F.concat(key, F.lit("-01")), "yyyy-MM-dd")


def day_from_text(text: Column) -> Column:
    """Date from text that starts with ``yyyy-M-d``; trailing text is ignored.

    Anything else (a bare year, day-first dates, junk) and impossible dates
    such as 2024-02-30 give null.
    """
    y = F.regexp_extract(text, LEADING_DATE_PATTERN, 1)
    m = F.regexp_extract(text, LEADING_DATE_PATTERN, 2)
    d = F.regexp_extract(text, LEADING_DATE_PATTERN, 3)
    iso = F.concat(y, F.lit("-"), F.lpad(m, 2, "0"), F.lit("-"), F.lpad(d, 2, "0"))
    return F.when(y != F.lit(""), F.try_to_date(iso, "yyyy-MM-dd"))


def bucket(t: Column, freq: str) -> Column:
    """Bucket key of a time column for one of :data:`FREQUENCIES`."""
    if freq in ("point", "exact"):
        return t
    if freq == "day":
        return to_day(t)
    if freq == "week":
        return week_key(to_day(t))
    if freq == "iso_week":
        return iso_week_start(to_day(t))
    if freq == "month":
        return month_key(to_day(t))
    raise ValueError(f"unknown frequency {freq!r}; expected one of {FREQUENCIES}")
