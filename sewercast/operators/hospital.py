"""Hospital census operators: the cleaned hand-off table, daily sums and
checks on repeated reports and count parsing.  The census feed grows with the
number of counties and days, not with laboratory volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewercast.functions.aggregates import strict_sum
from sewercast.functions.dates import parse_mdy
from sewercast.functions.numbers import to_count, try_parse_int
from sewercast.functions.text import clean_text


def drop_first_row(df: DataFrame, order_key: str = "row_no") -> DataFrame:
    """Drop the row with the smallest ``order_key`` (the feed's first row).

    The minimum is a scalar subquery evaluated once by the engine, so no row
    is gathered to one partition and no cross join is planned.
    """
    first = df.select(F.min(order_key)).scalar()
    return df.where(F.col(order_key) != first)


def hospital_table(raw: DataFrame, drop_first: bool = True) -> DataFrame:
    """Raw census feed to dated county counts (the hospital hand-off table).

    The date is month-first text before any space; the count is read as a
    decimal and truncated toward zero.  Repeats, null dates and null counts
    all stay.  The feed's first data row, a stray summary, is dropped.
    """
    feed = drop_first_row(raw) if drop_first else raw
    return feed.select(
        "row_no",
        parse_mdy("todays_date").alias("date"),
        to_count(clean_text("hospitalized_covid_confirmed_patients")).alias("hospitalized_covid_patients"),
        clean_text("county").alias("county"),
    )


def daily_hospitalizations(hosp: DataFrame) -> DataFrame:
    """Census per county and day over the whole table, summing repeats; a day
    with any missing count is missing."""
    keyed = hosp.where(F.col("county").isNotNull() & F.col("date").isNotNull())
    return keyed.groupBy("county", "date").agg(
        F.count(F.lit(1)).alias("reports"),
        strict_sum(F.col("hospitalized_covid_patients").cast("long")).alias("hospitalizations"),
    )


def hospital_duplicate_reports(hosp: DataFrame) -> DataFrame:
    """County-days reported more than once, telling identical resends from
    conflicting reports."""
    keyed = hosp.where(F.col("county").isNotNull() & F.col("date").isNotNull())
    count = F.col("hospitalized_covid_patients")
    grouped = keyed.groupBy("county", "date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(count).alias("distinct_counts"),
        F.count_if(count.isNull()).alias("null_counts"),
        F.min("row_no").alias("min_row_no"),
    )
    return grouped.where(F.col("reports") > 1).select(
        "county", "date", "reports", "distinct_counts", "null_counts",
        (F.col("distinct_counts") > 1).alias("conflicting"), "min_row_no",
    )


def hospital_count_parsing(raw: DataFrame) -> DataFrame:
    """The confirmed count read two ways: truncating a decimal, and a strict
    integer read."""
    c = F.col("hospitalized_covid_confirmed_patients")
    return raw.select(
        "row_no",
        c.alias("raw"),
        to_count(clean_text(c)).alias("count_trunc"),
        try_parse_int(clean_text(c)).alias("count_strict"),
    )
