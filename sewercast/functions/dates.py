"""Date parsing and epidemiological calendar columns.

All functions return Columns built from Spark built-ins, so they stay inside
whole-stage code generation.  Parsing uses ``try_to_date`` so a bad cell gives
null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sewercast.functions.text import trimmed_text

# Formats the lab feed's collection dates come in, in the order they are tried:
# month-first, day-first, ISO.  "M" and "d" accept one or two digits.
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"
ISO = "yyyy-MM-dd"
MIXED_DATE_FORMATS = (MONTH_FIRST, DAY_FIRST, ISO)

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(c: Column | str) -> Column:
    """The trimmed text before its first space (drops a trailing `` 0:00``)."""
    return F.substring_index(trimmed_text(c), " ", 1)


def parse_mdy(c: Column | str) -> Column:
    """Month-first ``M/d/yyyy`` text to a date; null when it does not parse."""
    return F.try_to_date(date_text(c), MONTH_FIRST)


def parse_mixed_dates(c: Column | str, formats: tuple[str, ...] = MIXED_DATE_FORMATS) -> Column:
    """First format of ``formats`` that parses the text, else null.

    Impossible dates such as ``2/30/2024`` do not parse in any format.
    """
    text = date_text(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def rank_date_formats(df: DataFrame, column: str,
                      formats: tuple[str, ...] = MIXED_DATE_FORMATS) -> tuple[str, ...]:
    """``formats`` ordered by how many values of ``column`` each one parses,
    most first; ties keep their listed order.

    One aggregate pass with a count per format, combined map-side; only
    those few counts reach the driver.
    """
    text = date_text(column)
    hits = df.agg(*[F.count(F.try_to_date(text, fmt)).alias(f"_f{i}") for i, fmt in enumerate(formats)]).first()
    order = sorted(range(len(formats)), key=lambda i: (-hits[i], i))
    return tuple(formats[i] for i in order)


def parse_iso_date(c: Column | str) -> Column:
    """ISO date, or ISO date-time text such as ``2024-07-21T00:00:00Z``, to a
    date.  Only the first ten characters are read, so no time-zone shift."""
    return F.try_to_date(F.substring(trimmed_text(c), 1, 10), ISO)


def yearday(d: Column | str) -> Column:
    """Day of the year, 1 to 366."""
    return F.dayofyear(_col(d))


def _epi_wednesday(d: Column | str) -> Column:
    # Epidemiological weeks run Sunday to Saturday; dayofweek is 1 on Sunday,
    # so this is the Wednesday of the date's week.  The week belongs to the
    # year of its Wednesday.
    d = _col(d)
    return F.date_add(d, F.lit(4) - F.dayofweek(d))


def epiweek(d: Column | str) -> Column:
    """US epidemiological (MMWR) week: week 1 holds 4 January.  Not ISO."""
    return (F.floor((F.dayofyear(_epi_wednesday(d)) - 1) / 7) + 1).cast("int")


def epiyear(d: Column | str) -> Column:
    """Year of the epidemiological week, which differs from the calendar year
    around the new year (2024-12-29 is in week 1 of 2025)."""
    return F.year(_epi_wednesday(d))


def relative_week(t: Column | str) -> Column:
    """Week number of a 1-based day number: days 1 to 7 are week 1."""
    return F.ceil(_col(t) / 7).cast("int")


def start_of_day_micros(d: Column | str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date, independent of the
    session time zone."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)
