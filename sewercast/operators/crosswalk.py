"""Gaps in the plant-to-county crosswalk and the county each missing plant most likely belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewercast.operators.wastewater import is_covid_sample

SAME_SCORE = 1e-9


def name_words(name: str) -> Column:
    """Distinct lower-case runs of letters and decimal digits in a plant's name."""
    return F.array_distinct(F.transform(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))


def crosswalk_gap_counties(lab: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Reporting plants that the crosswalk lacks, the rows lost by it, and the likeliest county.

    Plants are compared with counties by the words of their names; a word
    that names plants in several counties counts for less in each.  The lab
    feed is counted by plant before anything is joined, so all joins are
    between plants and counties.
    """
    counts = lab.where(F.col("wwtp_name").isNotNull()).groupBy("wwtp_name").agg(
        F.count(F.lit(1)).alias("lost_rows"),
        F.count_if(is_covid_sample() & F.col("date").isNotNull()).alias("lost_samples"))
    lost = counts.join(crosswalk.select("wwtp_name"), "wwtp_name", "left_anti")
    county_words = crosswalk.where(F.col("county").isNotNull()).select("county", F.explode(name_words("wwtp_name")).alias("word")).distinct()
    weights = county_words.groupBy("word").agg((1 / F.count(F.lit(1))).alias("weight"))
    scores = (lost.select("wwtp_name", F.explode(name_words("wwtp_name")).alias("word"))
              .join(weights, "word").join(county_words, "word")
              .groupBy("wwtp_name", "county").agg(F.sum("weight").alias("score")))
    top = F.max("score").over(Window.partitionBy("wwtp_name"))
    best = (scores.withColumn("top", top).where(F.col("score") >= F.col("top") - SAME_SCORE)
            .groupBy("wwtp_name").agg(F.min("county").alias("county"), F.max("score").alias("score")))
    return lost.join(best, "wwtp_name", "left").select(
        "wwtp_name", "lost_rows", "lost_samples", "county", F.coalesce("score", F.lit(0.0)).alias("score"))
