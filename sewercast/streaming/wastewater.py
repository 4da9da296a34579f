"""Weighted concentration per county-day and statewide, kept current while
lab results land, and the wastewater hand-off table refreshed after each
micro-batch.

The lab stream meets the fixed crosswalk in a stream-static broadcast join
and is aggregated per ``(level, county, date)`` into running sums: rows, rows
with both numbers, the sum of concentration times population and the sum of
population.  These sums are the whole state of a day, so a result arriving
months after its date simply adds to that day's sums.  No watermark is set:
nothing may be dropped for lateness, and the state holds one row per
county-day, a size set by the calendar and the number of counties rather
than by lab volume.

The aggregation runs in update mode; each micro-batch hands the days it
changed, with their full sums, to be merged into the stored sums.  The
hand-off table depends on all of them (county ids shift when a county appears,
relative days when an earlier date arrives, and a day can stop passing the
value filter), so after each batch it is worked out anew from the stored sums,
which are few, and readers are switched to it in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from sewercast.functions.numbers import log_positive
from sewercast.operators.joins import materialized_rows
from sewercast.operators.wastewater import (
    DAILY_COLUMNS,
    STATEWIDE_LABEL,
    covid_samples,
    covid_scan_filter,
    wastewater_table,
)
from sewercast.sources.feeds import read_crosswalk, read_wastewater_feed
from sewercast.sources.tables import read_table, stream_table
from sewercast.streaming.kept import BATCH, merge_rows, read_merged, read_replaced, replace_rows, run_until_caught_up

DAY_KEYS = ["is_statewide", "county", "date"]
# County-days are few, so a few files hold them.
DAY_BUCKETS = 4

DAY_SUMS = StructType([
    StructField("is_statewide", BooleanType(), True),
    StructField("county", StringType(), True),
    StructField("date", DateType(), True),
    StructField("rows", LongType(), True),
    StructField("present", LongType(), True),
    StructField("sum_cp", DoubleType(), True),
    StructField("sum_pop", DoubleType(), True),
])


def daily_sums(samples: DataFrame, statewide_label: str = STATEWIDE_LABEL) -> DataFrame:
    """Running sums per county-day and per statewide day.

    Each sample is counted once at its county and once statewide; the
    statewide level is taken over samples, not over county means.  Works on
    a stream (as a streaming aggregation) or on a table.
    """
    levels = F.explode(F.array(
        F.struct(F.lit(False).alias("is_statewide"), F.col("county").alias("county")),
        F.struct(F.lit(True).alias("is_statewide"), F.lit(statewide_label).alias("county")),
    ))
    expanded = samples.select(levels.alias("_l"), "date", "pcr_target_avg_conc", "population_served")
    cp = F.col("pcr_target_avg_conc") * F.col("population_served")
    return expanded.groupBy(F.col("_l.is_statewide").alias("is_statewide"), F.col("_l.county").alias("county"), "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(cp).alias("present"),
        F.sum(cp).alias("sum_cp"),
        F.sum("population_served").alias("sum_pop"),
    )


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """Daily weighted means from the sums: null when any sample of the day
    lacks a number or the population sums to zero."""
    mean = F.when(F.col("rows") == F.col("present"), F.try_divide(F.col("sum_cp"), F.col("sum_pop")))
    return sums.select("county", "date", mean.alias("avg_weighted_conc"),
                       log_positive(mean).alias("log_conc"), "is_statewide")


def _sample_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    lab = read_wastewater_feed(covid_scan_filter(stream_table(spark, landing_dir, "lab_results", max_files_per_trigger)))
    crosswalk = read_crosswalk(read_table(spark, landing_dir, "sewershed_map"))
    return covid_samples(lab, crosswalk)


def read_daily(spark: SparkSession, location: str) -> DataFrame:
    """The daily table (with ``is_statewide``) over all batches merged so far."""
    return daily_from_sums(read_merged(spark, f"{location}/sums", StructType([*DAY_SUMS, BATCH])))


def merge_daily_sums(batch: DataFrame, batch_id: int, location: str) -> None:
    """Merge the full sums of the county-days that a micro-batch changed."""
    merge_rows(materialized_rows(batch.withColumn("batch", F.lit(batch_id).cast("long"))), f"{location}/sums", DAY_KEYS, ["batch"], DAY_BUCKETS)


def update_daily_conc(spark: SparkSession, landing_dir: str, location: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Merge every lab file landed in ``landing_dir`` into the daily sums."""
    sums = daily_sums(_sample_stream(spark, landing_dir, max_files_per_trigger))
    writer = sums.writeStream.outputMode("update").foreachBatch(lambda batch, n: merge_daily_sums(batch, n, location))
    run_until_caught_up(writer, f"{location}/checkpoint")


def read_daily_conc(spark: SparkSession, location: str) -> DataFrame:
    """County-day and statewide-day weighted means kept by the stream."""
    return read_daily(spark, location).select(*DAILY_COLUMNS)


def update_wastewater_table(spark: SparkSession, landing_dir: str, location: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Keep the wastewater hand-off table current as lab files land.

    Per micro-batch: the changed county-days are merged into the daily sums,
    then the hand-off table is worked out from all of them, which drops days
    that no longer pass the value filter.  A replayed batch changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_daily_sums(batch, batch_id, location)
        replace_rows(wastewater_table(read_daily(batch.sparkSession, location)), f"{location}/wastewater_table")

    sums = daily_sums(_sample_stream(spark, landing_dir, max_files_per_trigger))
    run_until_caught_up(sums.writeStream.outputMode("update").foreachBatch(merge), f"{location}/checkpoint")


def read_wastewater_table(spark: SparkSession, location: str) -> DataFrame:
    """The stored hand-off table; empty when no lab file has landed yet."""
    table = read_replaced(spark, f"{location}/wastewater_table")
    return wastewater_table(read_daily(spark, location)) if table is None else table
