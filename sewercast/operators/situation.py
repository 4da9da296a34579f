"""One line per county: latest signals, reproduction number and where the census is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _last_values(draws: DataFrame) -> DataFrame:
    """All draws at each run's largest index that are numbers."""
    last = draws.groupBy("run_id").agg(F.max("idx").alias("idx"))
    return draws.join(last, ["run_id", "idx"]).where(~F.isnan("value"))


def county_situation_report(latest: DataFrame, windows: DataFrame, hosp_daily: DataFrame, ww: DataFrame,
                            forecast: DataFrame, nowcast: DataFrame) -> DataFrame:
    """The standing run of each county (``latest``) with its latest count and concentration inside the run's
    window, the last week's reproduction number and the last forecast day.

    ``forecast`` and ``nowcast`` are draws of the forecast days and of the weekly reproduction number, each
    draw once.  What has no data is null; the county stays."""
    runs = latest.select("county", "run_id").join(windows.drop("county"), "run_id", "left")
    counts = runs.join(hosp_daily.where("hospitalizations is not null"), "county").where(
        F.col("date").between(F.col("hosp_start"), F.col("hosp_end"))).groupBy("run_id").agg(
        F.max("date").alias("last_date"), F.max_by("hospitalizations", "date").alias("last_count"))
    levels = runs.join(ww, "county").where(F.col("date").between(F.col("ww_start"), F.col("ww_end"))).groupBy("run_id").agg(
        F.max("date").alias("ww_date"), F.max_by("log_conc", "date").alias("log_conc"))
    rt = _last_values(nowcast).groupBy("run_id").agg(
        F.percentile("value", 0.5).alias("rt"), F.avg((F.col("value") > 1).cast("double")).alias("prob_growing"))
    known = runs.join(counts, "run_id", "left")
    last_day = forecast.groupBy("run_id").agg(F.max("idx").alias("last_idx"))
    ahead = _last_values(forecast).join(known.select("run_id", "last_count"), "run_id").groupBy("run_id").agg(
        F.percentile("value", [0.025, 0.5, 0.975]).alias("q"),
        F.avg((F.col("value") > F.col("last_count")).cast("double")).alias("prob_rise"))
    joined = known
    for part in (levels, rt, last_day, ahead):
        joined = joined.join(part, "run_id", "left")
    return joined.select(
        "county", "run_id", "last_date", F.col("last_count").cast("long").alias("last_count"), "ww_date", "log_conc", "rt", "prob_growing",
        F.date_add("hosp_start", F.col("last_idx") - 1).alias("forecast_date"),
        *[F.col("q")[i].alias(name) for i, name in enumerate(("low", "mid", "high"))], "prob_rise")
