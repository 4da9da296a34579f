"""Shared building blocks of the job functions: reading the raw tables and
the cleaned intermediate tables every job starts from.

Each job function takes ``(spark, table_dir)``, where ``table_dir`` holds one
Parquet file per raw table, and returns a DataFrame.  The intermediate tables
below are plain lazy DataFrames; jobs that reuse one several times
materialize it in the checkpoint folder rather than recompute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sewercast.operators.hospital import hospital_table
from sewercast.operators.wastewater import covid_samples, covid_scan_filter, daily_weighted_conc
from sewercast.session import checkpoint_root
from sewercast.sources.feeds import read_crosswalk, read_wastewater_feed
from sewercast.sources.tables import read_table

# Files a county's draws are dealt over, so no county is one task's work.
DRAW_FILES = 8


def lab_feed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lab feed, trimmed, null markers removed, date parsed."""
    return read_wastewater_feed(read_table(spark, table_dir, "lab_results"))


def crosswalk(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trimmed plant-to-county crosswalk with its ``county`` column."""
    return read_crosswalk(read_table(spark, table_dir, "sewershed_map"))


def hospital(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned hospital hand-off table (first feed row dropped)."""
    return hospital_table(read_table(spark, table_dir, "hosp_reports"))


def samples(spark: SparkSession, table_dir: str) -> DataFrame:
    """SARS-CoV-2 N-gene samples with county and date."""
    lab = read_wastewater_feed(covid_scan_filter(read_table(spark, table_dir, "lab_results")))
    return covid_samples(lab, crosswalk(spark, table_dir))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder (lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """County-day and statewide-day weighted means, before any value filter,
    stored once because ids, relative days and the hand-off table all read
    it.  Its size is counties times days, independent of lab volume."""
    return stored(daily_weighted_conc(samples(spark, table_dir)))
