"""Forecasts of launches: every row of a run table names a county, a window,
the number of draws and the days to forecast, and gets its own draws and
result files.

Launches with the same county and window share one forecast, made with the
most draws and the longest horizon any of them asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from sewercast.operators import forecast as fc
from sewercast.operators.draws import index_of, variable_of
from sewercast.operators.inputs import run_windows
from sewercast.operators.joins import broadcast_if_bounded
from sewercast.operators.runs import run_restarts
from sewercast.operators.series import hospital_daily
from sewercast.plans import common
from sewercast.plans.datapull import wastewater_frame
from sewercast.plans.exports import write_results
from sewercast.plans.forecast import fitted
from sewercast.session import output_root
from sewercast.sources.tables import read_table
from sewercast.streaming.kept import merge_rows, read_merged, stream_location

WINDOW = ("county", "hosp_start", "hosp_end", "ww_start", "ww_end")


def launch_series(hosp: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs that have hospital data, with their windows and ``series``, a name that equal windows share."""
    options = runs.select("run_id", "n_samples", "forecast_horizon", "result_path")
    windows = run_windows(hosp, runs).where(F.col("last_obs").isNotNull())
    return windows.join(options, "run_id").withColumn("series", F.concat_ws("|", *WINDOW))


def launch_draws(hosp: DataFrame, ww: DataFrame, launches: DataFrame, seed: int = 0) -> DataFrame:
    """Draws of all three model outputs per run (``run_id, output, draw, name, value``) for ``launch_series`` rows.

    Day 1 is the run's ``hosp_start`` in both signals.  Only data inside a run's window are used."""
    spans = common.stored(launches.groupBy("series", *WINDOW, "last_obs", "last_obstime").agg(
        F.max("n_samples").alias("n_samples"), F.max("forecast_horizon").alias("horizon")))
    windows = broadcast_if_bounded(spans)
    census = hospital_daily(hosp).join(windows, "county").where(F.col("date").between(F.col("hosp_start"), F.col("hosp_end")))
    levels = ww.join(windows, "county").where(F.col("date").between(F.col("ww_start"), F.col("ww_end")))
    named = F.col("series").alias("county")
    days = spans.select(named, F.col("hosp_start").alias("first_date"), F.col("last_obs").alias("last_date"),
                        F.col("last_obstime").alias("last_t"), "n_samples", "horizon")
    fits = fitted(census.select(named, "date", "hospitalizations"), levels.select(named, "date", "log_conc"), days)
    fits.resid = common.stored(fits.resid)
    resid = fits.resid.join(broadcast_if_bounded(days.select("county", "n_samples")), "county")
    boot = common.stored(fc.bootstrap_fits(resid, fits.fits, F.col("n_samples"), seed))
    draws = fc.forecast_draws(boot, fits.resid, days, F.col("horizon"), seed).withColumnRenamed("county", "series")
    last_day = F.col("last_obstime") + F.col("forecast_horizon")
    own = (F.col("draw") <= F.col("n_samples")) & ((F.col("output") != "pp") | (index_of("name") <= last_day))
    return draws.join(launches.select("run_id", "series", "n_samples", "forecast_horizon", "last_obstime"), "series").where(
        own).select("run_id", "output", "draw", "name", "value")


def forecast_launches(hosp: DataFrame, ww: DataFrame, runs: DataFrame, out_dir: str, seed: int = 0) -> DataFrame:
    """Forecast all launches in ``runs``, write their result files below ``out_dir`` at the run's ``result_path``,
    and return the hospital counts drawn for the days after each run's last count.

    A count is null only if the window's last 28 days hold fewer than three counts.  A run whose county has
    no hospital data in its window has no rows and an empty folder."""
    launches = common.stored(launch_series(hosp, runs))
    draws = common.stored(launch_draws(hosp, ww, launches, seed))
    write_results(draws, launches, runs.select("run_id", F.concat(F.lit(out_dir.rstrip("/") + "/"), "result_path").alias("path")))
    counts = draws.where((F.col("output") == "pp") & (variable_of("name") == "data_hosp")).select(
        "run_id", "draw", index_of("name").alias("idx"), "value")
    asked = launches.where("n_samples >= 1 and forecast_horizon >= 1").select(
        "run_id", "county", "hosp_start", "last_obstime", "forecast_horizon", fc.draw_numbers(F.col("n_samples")))
    asked = asked.select("run_id", "county", "draw", "hosp_start", F.explode(
        F.sequence(F.col("last_obstime") + 1, F.col("last_obstime") + F.col("forecast_horizon"))).alias("idx"))
    return asked.join(counts, ["run_id", "draw", "idx"], "left").select(
        "run_id", "county", "draw", "idx", F.date_add("hosp_start", F.col("idx") - 1).alias("date"), "value")


def forecast_launches_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hospital forecast of every launch in the run table, with all its result files."""
    return forecast_launches(common.hospital(spark, table_dir), wastewater_frame(spark, table_dir),
                             read_table(spark, table_dir, "model_runs"), f"{output_root(spark)}/launches")


RELAUNCHED = StructType([StructField("run_id", LongType()), StructField("finished_at", TimestampType())])


def relaunch_failed(spark: SparkSession, table_dir: str, out_dir: str, log_path: str) -> None:
    """Forecast every failed run again, with its own options, that no later run has finished.

    Those whose result files are written are kept in a list at ``log_path`` and left alone by the next call, so
    a call that was cut short goes on where it stopped and one with nothing to do reads only the run table.
    Runs without hospital data stay failed until there are some."""
    runs = read_table(spark, table_dir, "model_runs")
    waiting = run_restarts(runs).where("restart_run_id is null").select(F.col("failed_run_id").alias("run_id"))
    waiting = waiting.join(read_merged(spark, log_path, RELAUNCHED), "run_id", "left_anti")
    again = common.stored(runs.join(waiting, "run_id", "left_semi"))
    if again.isEmpty():
        return
    draws = forecast_launches(common.hospital(spark, table_dir), wastewater_frame(spark, table_dir), again, out_dir)
    finished = draws.where("value is not null").select("run_id").distinct().withColumn("finished_at", F.current_timestamp())
    merge_rows(finished, log_path, ["run_id"], ["finished_at"], buckets=1)


def run_restarts_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each failed launch with the launch that restarted it, if any.  Those without one are launched again."""
    relaunch_failed(spark, table_dir, f"{output_root(spark)}/launches", f"{stream_location(spark, 'relaunched', table_dir)}/runs")
    return run_restarts(read_table(spark, table_dir, "model_runs"))


RUN_RESTARTS_SQL = """
WITH f AS (SELECT * FROM model_runs WHERE status = 'failed'),
d AS (SELECT * FROM model_runs WHERE status = 'finished'),
p AS (
  SELECT f.run_id AS failed_run_id, d.run_id, d.submitted_at,
         row_number() OVER (PARTITION BY f.run_id ORDER BY d.submitted_at, d.run_id) AS rk
  FROM f JOIN d ON f.county IS NOT DISTINCT FROM d.county
   AND f.start_date IS NOT DISTINCT FROM d.start_date AND f.end_date IS NOT DISTINCT FROM d.end_date
   AND f.n_samples IS NOT DISTINCT FROM d.n_samples AND f.n_discard_initial IS NOT DISTINCT FROM d.n_discard_initial
   AND f.forecast_horizon IS NOT DISTINCT FROM d.forecast_horizon AND d.submitted_at > f.submitted_at
)
SELECT f.run_id AS failed_run_id, f.county, f.submitted_at AS failed_at,
       p.run_id AS restart_run_id, p.submitted_at AS restarted_at
FROM f LEFT JOIN p ON p.failed_run_id = f.run_id AND p.rk = 1
"""
