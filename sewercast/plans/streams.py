"""Streaming and incremental jobs over a landing folder.

Each job reads the feed files that have landed in ``table_dir`` as a stream,
folds everything not yet seen into its stored table, stops when caught up,
and returns the stored table.  Progress is kept in a checkpoint per job and
landing folder under the output folder, so running a job again processes
only files that landed since, and a batch cut short by a failure is redone
without counting its rows twice.  Once every file has landed, each table
equals the batch job named in its reference SQL below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sewercast.plans.datapull import (
    COUNTY_WEIGHTED_CONC_SQL,
    DAILY_HOSPITALIZATIONS_SQL,
    STATEWIDE_WEIGHTED_CONC_SQL,
    WASTEWATER_TABLE_SQL,
)
from sewercast.plans.quality import LAB_RESULTS_LATEST_SQL
from sewercast.streaming import hospital as hosp_stream
from sewercast.streaming import lab as lab_stream
from sewercast.streaming import wastewater as ww_stream
from sewercast.streaming.kept import stream_location


def stream_lab_results_clean_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current, deduplicated lab-result table: latest arrival per result id."""
    location = stream_location(spark, "lab_results_clean", table_dir)
    lab_stream.update_lab_results_clean(spark, table_dir, location)
    return lab_stream.read_lab_results_clean(spark, location)


STREAM_LAB_RESULTS_CLEAN_SQL = LAB_RESULTS_LATEST_SQL


def stream_county_daily_conc_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted concentration per county-day and statewide, late results
    included."""
    location = stream_location(spark, "county_daily_conc", table_dir)
    ww_stream.update_daily_conc(spark, table_dir, location)
    return ww_stream.read_daily_conc(spark, location)


STREAM_COUNTY_DAILY_CONC_SQL = f"""
SELECT * FROM ({COUNTY_WEIGHTED_CONC_SQL})
UNION ALL
SELECT * FROM ({STATEWIDE_WEIGHTED_CONC_SQL})
"""


def stream_hospital_daily_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily census per county over every census row landed so far."""
    location = stream_location(spark, "hospital_daily", table_dir)
    hosp_stream.update_hospital_daily(spark, table_dir, location)
    return hosp_stream.read_hospital_daily(spark, location)


STREAM_HOSPITAL_DAILY_SQL = DAILY_HOSPITALIZATIONS_SQL


def wastewater_table_incremental_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The wastewater hand-off table, kept current batch by batch."""
    location = stream_location(spark, "wastewater_table", table_dir)
    ww_stream.update_wastewater_table(spark, table_dir, location)
    return ww_stream.read_wastewater_table(spark, location)


WASTEWATER_TABLE_INCREMENTAL_SQL = WASTEWATER_TABLE_SQL
