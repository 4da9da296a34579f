"""Windowed, day-indexed series per county, ready for model inputs.

A day index is ``datediff(date, start) + 1``: arithmetic instead of a
calendar lookup, and gaps stay gaps.  Default bounds are scalar subqueries
over the whole table, evaluated once by the engine rather than collected.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sewercast.functions.aggregates import correlation, strict_sum

DateLike = str | _dt.date | Column | None


def _bound(value: DateLike, default: Column) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value)[:10]))


def _county_filter(df: DataFrame, counties: Iterable[str] | None) -> DataFrame:
    if counties is None:
        return df
    return df.where(F.col("county").isin(*list(counties)))


def day_index(date: Column | str, start: Column) -> Column:
    """1-based index of ``date`` counted from ``start``."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.datediff(d, start) + 1).cast("int")


def hospital_date_bounds(hosp: DataFrame) -> tuple[Column, Column]:
    """Smallest and largest non-null date of the whole hospital table, as
    scalar subqueries (taken before any county filter)."""
    return (hosp.select(F.min("date")).scalar(), hosp.select(F.max("date")).scalar())


def hospital_daily(hosp: DataFrame) -> DataFrame:
    """One row per county and day: the sum of all that day's reports,
    identical repeats included; null when any report lacks a count."""
    keyed = hosp.where(F.col("county").isNotNull() & F.col("date").isNotNull())
    return keyed.groupBy("county", "date").agg(
        strict_sum(F.col("hospitalized_covid_patients").cast("long")).alias("hospitalizations")
    )


def prepare_hospital(hosp: DataFrame, counties: Iterable[str] | None = None,
                     start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Window the hospital hand-off table and index days from the window start.

    ``counties`` of None keeps all.  Absent bounds are the whole table's
    first and last dates, taken before the county filter, so day 1 is the
    earliest date of any county.
    """
    lo, hi = hospital_date_bounds(hosp)
    start_c, end_c = _bound(start, lo), _bound(end, hi)
    daily = _county_filter(hospital_daily(hosp), counties)
    windowed = daily.where(F.col("date").between(start_c, end_c))
    return windowed.select("county", day_index("date", start_c).alias("obstimes_hosp"), "date", "hospitalizations")


def prepare_wastewater(ww: DataFrame, counties: Iterable[str] | None = None,
                       start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Window the wastewater hand-off table and index days from the window
    start.  Nothing is aggregated; every column passes on."""
    lo, hi = ww.select(F.min("date")).scalar(), ww.select(F.max("date")).scalar()
    start_c, end_c = _bound(start, lo), _bound(end, hi)
    kept = _county_filter(ww, counties).where(F.col("date").between(start_c, end_c))
    return kept.withColumn("obstimes_wastewater", day_index("date", start_c))


def default_date_bounds(hosp: DataFrame, ww: DataFrame) -> DataFrame:
    """The bounds used when a run gives none: first and last date of each
    whole hand-off table."""
    h = hosp.agg(F.lit("hospital").alias("source"), F.min("date").alias("start_date"),
                 F.max("date").alias("end_date"))
    w = ww.agg(F.lit("wastewater").alias("source"), F.min("date").alias("start_date"),
               F.max("date").alias("end_date"))
    return h.unionByName(w)


def observed_bounds(prepared_hosp: DataFrame) -> DataFrame:
    """Each county's first and last hospital date and its number of days."""
    return prepared_hosp.groupBy("county").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )


def last_obstime(prepared_hosp: DataFrame) -> DataFrame:
    """Each county's last observed day index and its date."""
    return prepared_hosp.groupBy("county").agg(
        F.max("obstimes_hosp").alias("last_obstime"), F.max("date").alias("last_date"),
    )


def first_observation(prepared_hosp: DataFrame) -> DataFrame:
    """Each county's earliest row and its count (which may be null)."""
    return prepared_hosp.groupBy("county").agg(
        F.min("date").alias("first_date"),
        F.min_by("hospitalizations", "date").alias("H"),
    )


# Longest delay, in days, tried between a wastewater reading and the
# hospital census it is paired with.
LEAD_LAG_MAX_DAYS = 21
# Fewest pairs for which a correlation is reported.
LEAD_LAG_MIN_PAIRS = 3


def signal_lead_lag(hosp_daily: DataFrame, ww: DataFrame, max_lag: int = LEAD_LAG_MAX_DAYS,
                    min_pairs: int = LEAD_LAG_MIN_PAIRS) -> DataFrame:
    """Per county and delay ``lag_days`` from 0 to ``max_lag``: the number of
    days paired and the correlation of the wastewater ``log_conc`` on a day
    with ``ln(1 + hospitalizations)`` ``lag_days`` later.

    Each wastewater day is fanned out once per delay with the hospital date
    it pairs with, then equi-joined on ``(county, date)``, so the join is a
    shuffle over counties-by-days rows times the delays, never a cross join.
    Correlation is null below ``min_pairs`` pairs or when either side does
    not vary.
    """
    h = hosp_daily.where(F.col("hospitalizations").isNotNull()).select(
        "county", F.col("date").alias("h_date"), F.log1p(F.col("hospitalizations").cast("double")).alias("y"))
    w = ww.where(F.col("log_conc").isNotNull()).select(
        "county", "log_conc", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"), "date")
    w = w.select("county", "log_conc", "lag_days", F.date_add("date", F.col("lag_days")).alias("h_date"))
    pairs = w.join(h, ["county", "h_date"], "inner")
    stats = pairs.groupBy("county", "lag_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        correlation("log_conc", "y").alias("_r"),
        F.stddev_pop("log_conc").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
    )
    usable = (F.col("pairs") >= min_pairs) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return stats.select("county", F.col("lag_days").cast("int").alias("lag_days"), "pairs",
                        F.when(usable, F.col("_r")).alias("correlation"))
