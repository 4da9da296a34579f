"""The wastewater series as each launch could see it, beside today's.

Every sample is numbered by the first of its county's launches that came
after it arrived.  Sums per county, day and that number, added up in order,
give the day's mean at every launch in one pass over the lab results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewercast.operators.joins import broadcast_if_bounded, materialized_rows
from sewercast.operators.wastewater import STATEWIDE_LABEL, attach_county, is_covid_sample

SUMS = ("rows", "present", "sum_cp", "sum_pop")
# Share of today's value by which two versions of a day must differ to count as revised.
REVISED_SHARE = 1e-6


def _mean(prefix: str) -> Column:
    """A day's weighted mean where the wastewater table would have one, else null."""
    rows, present, cp, population = (F.col(f"{prefix}_{name}") for name in SUMS)
    mean = F.when(rows == present, F.try_divide(cp, population))
    return F.when((mean > 0) & ~F.isnan(mean), mean)


def sums_by_launch(lab: DataFrame, crosswalk: DataFrame, runs: DataFrame) -> DataFrame:
    """Per county (or the whole state) and day the sums known to its launches from number ``since`` to
    ``until``, and those known ``now``.  Only counties with launches are returned."""
    times = runs.groupBy("county").agg(F.sort_array(F.collect_set("submitted_at")).alias("times"))
    samples = attach_county(lab.where(is_covid_sample() & F.col("date").isNotNull()), crosswalk)
    levels = samples.select(F.explode(F.array("county", F.lit(STATEWIDE_LABEL))).alias("county"), "date", "ingested_at",
                            "pcr_target_avg_conc", "population_served")
    cp = F.col("pcr_target_avg_conc") * F.col("population_served")
    since = F.size(F.filter("times", lambda t: t < F.col("ingested_at")))
    sums = levels.join(broadcast_if_bounded(times), "county").groupBy("county", "date", since.alias("since")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(cp).alias("present"), F.sum(cp).alias("sum_cp"), F.sum("population_served").alias("sum_pop"))
    day = Window.partitionBy("county", "date")
    in_order = day.orderBy("since")
    return sums.select(
        "county", "date", "since", (F.lead("since", 1, 2**31 - 1).over(in_order) - 1).alias("until"),
        *[F.sum(name).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"then_{name}") for name in SUMS],
        *[F.sum(name).over(day).alias(f"now_{name}") for name in SUMS])


def launch_data_vintages(lab: DataFrame, crosswalk: DataFrame, runs: DataFrame, windows: DataFrame) -> DataFrame:
    """Daily mean concentrations in each run's wastewater window, as known at its launch and now.

    ``lab`` is the cleaned feed and ``windows`` has each run's ``ww_start`` and ``ww_end``."""
    known = materialized_rows(sums_by_launch(lab, crosswalk, runs))
    numbered = runs.select("run_id", "county", (F.dense_rank().over(
        Window.partitionBy("county").orderBy("submitted_at")) - 1).alias("launch"))
    asked = numbered.join(windows.select("run_id", "ww_start", "ww_end"), "run_id")
    today = known.groupBy("county", "date").agg(*[F.max(f"now_{name}").alias(f"now_{name}") for name in SUMS])
    days = today.join(asked, "county").where(F.col("date").between(F.col("ww_start"), F.col("ww_end")))
    then = known.select("county", "date", "since", "until", _mean("then").alias("conc_then"))
    seen = days.join(then, ["county", "date"]).where(F.col("launch").between(F.col("since"), F.col("until")))
    both = days.select("run_id", "date", "county", _mean("now").alias("conc_now")).join(
        seen.select("run_id", "date", "conc_then"), ["run_id", "date"], "left")
    change = F.abs(F.col("conc_then") - F.col("conc_now")) > REVISED_SHARE * F.col("conc_now")
    return both.where("conc_then is not null or conc_now is not null").select(
        "run_id", "date", "county", "conc_then", "conc_now", F.coalesce(change, F.lit(True)).alias("revised"))
