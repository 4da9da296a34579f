"""Column expressions shared by the operators: text cleaning, date parsing,
calendar arithmetic, number parsing and null-propagating aggregates."""

from sewercast.functions.text import clean_text
from sewercast.functions.dates import (
    epiweek,
    epiyear,
    parse_iso_date,
    parse_mdy,
    parse_mixed_dates,
    relative_week,
    start_of_day_micros,
    yearday,
)
from sewercast.functions.numbers import log_positive, to_count, try_parse_int
from sewercast.functions.aggregates import all_present, strict_sum

__all__ = [
    "clean_text",
    "epiweek",
    "epiyear",
    "parse_iso_date",
    "parse_mdy",
    "parse_mixed_dates",
    "relative_week",
    "start_of_day_micros",
    "yearday",
    "log_positive",
    "to_count",
    "try_parse_int",
    "all_present",
    "strict_sum",
]
