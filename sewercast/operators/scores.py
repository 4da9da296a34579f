"""Scores of forecast draws against the hospital counts reported later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSIDE_TOLERANCE = 1e-6


def forecast_scores(forecast: DataFrame, runs: DataFrame, windows: DataFrame, daily: DataFrame) -> DataFrame:
    """Each run's forecast days with their error, band coverage and continuous ranked probability score.

    ``forecast`` has the draws of the forecast days, ``windows`` each run's
    ``hosp_start`` and ``daily`` the counts by county and day.  The last count
    before the forecast, simply repeated, is scored beside it.  A day's draws
    are sorted once, which gives their mean distance from each other without
    forming pairs.
    """
    value = F.when(~F.isnan("value"), F.col("value"))
    q = F.percentile(value, [0.025, 0.5, 0.975])
    days = forecast.groupBy("run_id", "county", "idx").agg(
        F.sort_array(F.collect_list(value)).alias("x"), q[0].alias("q025"), q[1].alias("median"), q[2].alias("q975"))
    ends = forecast.groupBy("run_id").agg(F.max("idx").alias("end")).join(runs.select("run_id", "county", "forecast_horizon"), "run_id")
    starts = ends.join(windows.select("run_id", "hosp_start"), "run_id").select(
        "run_id", "county", "hosp_start", (F.col("end") - F.col("forecast_horizon")).alias("t"))
    known = daily.where(F.col("hospitalizations").isNotNull()).select("county", "date", "hospitalizations")
    seen = known.join(starts, "county").where(F.col("date").between(F.col("hosp_start"), F.date_add("hosp_start", F.col("t") - 1)))
    last = seen.groupBy("run_id").agg(F.max_by("hospitalizations", "date").alias("last"))
    rows = (days.join(starts.drop("county"), "run_id").withColumn("date", F.date_add("hosp_start", F.col("idx") - 1))
            .join(known.withColumnRenamed("hospitalizations", "observed"), ["county", "date"], "left")
            .join(last, "run_id", "left").withColumn("n", F.size("x").cast("long")))
    off = F.expr("aggregate(x, 0D, (total, v) -> total + abs(v - observed))") / F.col("n")
    spread = F.expr("aggregate(transform(x, (v, i) -> (2 * i + 1 - n) * v), 0D, (total, v) -> total + v)") / (F.col("n") * F.col("n"))
    scored = (F.col("n") > 0) & F.col("observed").isNotNull()
    inside = F.col("observed").between(F.col("q025") - INSIDE_TOLERANCE, F.col("q975") + INSIDE_TOLERANCE)
    return rows.select(
        "run_id", "idx", "county", (F.col("idx") - F.col("t")).alias("ahead"), "date", "n", "observed", "median", "q025", "q975",
        F.abs(F.col("median") - F.col("observed")).alias("abs_error"), F.when(scored, inside).alias("inside_95"),
        F.when(scored, F.greatest(off - spread, F.lit(0.0))).alias("crps"),
        F.abs(F.col("last") - F.col("observed")).cast("double").alias("last_error"))
