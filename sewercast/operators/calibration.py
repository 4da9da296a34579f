"""Hospital forecasts whose bands are as wide as earlier forecasts were wrong.

The forecast for each of the next days is the median count of the last week.
Its errors on the scale ``ln(1 + count)`` are measured on every day of the
past two years in all counties, apart for each day ahead and size of census,
and their quantiles are added to the forecast (split conformal prediction,
Vovk et al. 2005).  The bands therefore hold what they claim however the
counts behave, and follow when that changes.

Errors are counted per week and rounded size before they meet the later weeks
they inform, so the work grows with counties times days, not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewercast.operators.forecast import whole_count
from sewercast.operators.joins import materialized_rows

HORIZON = 7
# A county's first forecast is made on this day and then every week.
FIRST_ORIGIN = 56
BASE_DAYS = 7
# Weeks of errors that inform a forecast.
ERROR_WEEKS = 104
# Errors are rounded to this step on the log scale before they are counted.
ERROR_STEP = 0.01
# Fewest errors of a day ahead and size of census; with fewer, all sizes count together.
MIN_ERRORS = 200
# Below that, a forecast can't learn from others and spans half to double the count.
DEFAULT_ERROR = 0.6931471805599453
LEVELS = (0.025, 0.5, 0.975)


def daily_levels(hosp_daily: DataFrame) -> DataFrame:
    """Every day from a county's first to its last count: ``day`` from 1 on, ``y`` = ln(1 + count)
    if there is one, and ``base``, the median ``y`` of the last week or, without one, the latest before."""
    counts = hosp_daily.where("hospitalizations is not null")
    days = counts.groupBy("county").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "county", "first", F.explode(F.sequence("first", "last")).alias("date"))
    joined = days.join(counts, ["county", "date"], "left").select(
        "county", "date", (F.datediff("date", "first") + 1).alias("day"), F.col("hospitalizations").cast("long").alias("count"),
        F.when(F.col("hospitalizations") >= 0, F.log1p(F.col("hospitalizations").cast("double"))).alias("y"))
    by_day = Window.partitionBy("county").orderBy("day")
    recent = F.percentile("y", 0.5).over(by_day.rangeBetween(1 - BASE_DAYS, 0))
    known = F.last("_recent", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumn("_recent", recent).withColumn("base", F.coalesce(known, F.lit(0.0))).drop("_recent")


def _week(date: Column) -> Column:
    return F.floor(F.datediff(date, F.lit("1970-01-01").cast("date")) / 7).cast("int")


def _size(base: Column) -> Column:
    """Size of census whose errors are alike: a number that rises by one as the count grows e-fold, from 0 to 7."""
    return F.least(F.floor(base), F.lit(7)).cast("int")


def _ahead(days: DataFrame, *columns: str | Column) -> DataFrame:
    """Each day of ``days`` with its next seven: ``ahead``, and ``target``, their date."""
    fanned = days.select("county", "date", "base", *columns, F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    return fanned.withColumn("target", F.date_add("date", F.col("ahead")))


def error_quantiles(levels: DataFrame) -> DataFrame:
    """Quantiles of the errors known before each week (``week``, counted from 1970), by ``ahead`` and
    ``size`` of census; size -1 takes all sizes together.

    An error belongs to the week of the day it was made on, and informs the 104 weeks after it."""
    seen = levels.where("y is not null").select("county", F.col("date").alias("target"), F.col("y").alias("seen"))
    errors = _ahead(levels).join(seen, ["county", "target"]).select(
        _week(F.col("target")).alias("made"), "ahead", F.explode(F.array(F.lit(-1), _size(F.col("base")))).alias("size"),
        F.round((F.col("seen") - F.col("base")) / ERROR_STEP).cast("int").alias("error"))
    counted = errors.groupBy("made", "ahead", "size", "error").agg(F.count(F.lit(1)).alias("n"))
    informed = counted.select("*", F.explode(F.sequence(F.col("made") + 1, F.col("made") + ERROR_WEEKS)).alias("week"))
    pooled = informed.groupBy("week", "ahead", "size", "error").agg(F.sum("n").alias("n"))
    return pooled.groupBy("week", "ahead", "size").agg(
        F.sum("n").alias("n"), F.percentile("error", list(LEVELS), F.col("n")).alias("errors")).where(
        F.col("n") >= MIN_ERRORS).select("week", "ahead", "size", F.transform("errors", lambda e: e * ERROR_STEP).alias("errors"))


def calibrated_forecast(hosp_daily: DataFrame) -> DataFrame:
    """Forecasts of the next seven days' counts per county, now and every week since day 56.

    ``low``, ``mid`` and ``high`` are the 0.025, 0.5 and 0.975 quantiles; ``observed`` is the count that
    came, if any.  Nothing dated after ``origin``, in any county, influences them.  Days without a count
    are skipped, so counties need not report daily."""
    levels = materialized_rows(daily_levels(hosp_daily))
    last = F.max("day").over(Window.partitionBy("county"))
    due = (F.col("day") >= FIRST_ORIGIN) & (((F.col("day") - FIRST_ORIGIN) % 7 == 0) | (F.col("day") == F.col("last")))
    origins = _ahead(levels.withColumn("last", last).where(due)).withColumn("week", _week(F.col("date")))
    quantiles = error_quantiles(levels)
    alike = quantiles.where("size >= 0").select("week", "ahead", "size", F.col("errors").alias("alike"))
    overall = quantiles.where("size = -1").select("week", "ahead", F.col("errors").alias("overall"))
    seen = levels.select("county", F.col("date").alias("target"), F.col("count").alias("observed"))
    joined = (origins.withColumn("size", _size(F.col("base"))).join(alike, ["week", "ahead", "size"], "left")
              .join(overall, ["week", "ahead"], "left").join(seen, ["county", "target"], "left"))
    errors = F.coalesce("alike", "overall", F.array(*[F.lit(e) for e in (-DEFAULT_ERROR, 0.0, DEFAULT_ERROR)]))
    low, mid, high = (whole_count(F.col("base") + errors[i]).cast("double") for i in range(3))
    return joined.select("county", F.col("date").alias("origin"), "ahead", F.col("target").alias("date"), "observed",
                         low.alias("low"), mid.alias("mid"), high.alias("high"))


def forecast_coverage(forecasts: DataFrame) -> DataFrame:
    """Per county and day ahead: how many past forecasts met a count, how many counts lay inside the
    95 percent band, and how far the middle was off on average.  Only origins whose whole horizon has passed count."""
    seen = forecasts.where("observed is not null")
    last = F.max("date").over(Window.partitionBy("county"))
    due = seen.withColumn("_last", last).where(F.date_add("origin", HORIZON) <= F.col("_last"))
    inside = F.col("observed").between(F.col("low"), F.col("high"))
    return due.groupBy("county", F.col("ahead").alias("horizon_day")).agg(
        F.count(F.lit(1)).alias("origins"), F.count_if(inside).alias("inside_95"),
        (F.count_if(inside) / F.count(F.lit(1))).alias("coverage"),
        F.avg(F.abs(F.col("observed") - F.col("mid"))).alias("mean_abs_error"))
