"""How many days each county's hospital census follows its wastewater, and trend fits that allow for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewercast.functions.aggregates import correlation

MAX_DELAY = 21
MIN_PAIRS = 3
# Scores closer than this are ties.
TIE = 1e-9


def county_delays(points: DataFrame, spans: DataFrame) -> DataFrame:
    """``delay`` of every county in ``spans``: the days by which wastewater has to move for its level to go
    best with the hospital census.

    For each delay from 0 to 21, wastewater is correlated with the median census within three days of the day
    it would move to.  A county's correlations count as much as it has pairs, and the average over all
    counties is added, so a county with few points follows the others.  Ties go to the smaller delay."""
    spread = points.where("signal = 'hosp'").select("county", "y", F.explode(F.sequence(F.col("t") - 3, F.col("t") + 3)).alias("at"))
    census = spread.groupBy("county", "at").agg(F.percentile("y", 0.5).alias("s"))
    delays = F.sequence(F.lit(0), F.lit(MAX_DELAY))
    waste = points.where("signal = 'ww'").join(spans.select("county", "last_t"), "county").where(
        F.col("t") <= F.col("last_t") - MAX_DELAY).select("county", "t", "y", F.explode(delays).alias("delay"))
    pairs = waste.withColumn("at", F.col("t") + F.col("delay")).join(census, ["county", "at"])
    varies = (F.min("y") < F.max("y")) & (F.min("s") < F.max("s"))
    fits = pairs.groupBy("county", "delay").agg(
        F.count(F.lit(1)).alias("n"), F.when(varies, F.coalesce(correlation("y", "s"), F.lit(0.0))).otherwise(0.0).alias("r"))
    complete = fits.groupBy("county").agg(F.min("n").alias("m"), F.count(F.lit(1)).alias("delays")).where(
        (F.col("delays") == MAX_DELAY + 1) & (F.col("m") >= MIN_PAIRS))
    scores = fits.join(complete, "county").select("county", "delay", (F.col("m") * F.col("r")).alias("own"))
    shared = scores.groupBy("delay").agg(F.avg("own").alias("shared"))
    every = spans.select("county").distinct().select("county", F.explode(delays).alias("delay"))
    summed = every.join(scores, ["county", "delay"], "left").join(shared, "delay", "left").select(
        "county", F.struct(F.col("delay"), (F.coalesce("own", F.lit(0.0)) + F.coalesce("shared", F.lit(0.0))).alias("score")).alias("d"))
    ranked = summed.groupBy("county").agg(F.collect_list("d").alias("d"), F.max("d.score").alias("best"))
    close = F.filter("d", lambda d: d["score"] >= F.col("best") - TIE)
    return ranked.select("county", F.array_min(F.transform(close, lambda d: d["delay"])).alias("delay"))


def moved_points(points: DataFrame, delays: DataFrame) -> DataFrame:
    """``points`` with each county's wastewater moved later by its delay."""
    t = F.when(F.col("signal") == "ww", F.col("t") + F.col("delay")).otherwise(F.col("t"))
    return points.join(delays, "county").select("county", "signal", t.cast("int").alias("t"), "y")
