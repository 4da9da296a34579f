"""Daily hospital census per county kept current as census rows land.

The census stream is cleaned row by row and aggregated per county-day into
running figures: reports, reports with a count, the sum of counts, and the
day's earliest feed row.  The feed's very first row is a stray summary that
the batch table drops; the stream cannot know which row is first until it
has seen them all, so the figures keep every row and the first one is taken
back out when the table is read: it is the smallest earliest-row over all
days, and sums and counts are exact to subtract.  Rows with no county or
date are aggregated too (under a null key) so that the first row is found
wherever it lies, and are left out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sewercast.operators.hospital import hospital_table
from sewercast.operators.joins import materialized_rows
from sewercast.sources.tables import stream_table
from sewercast.streaming.kept import BATCH, merge_rows, read_merged, run_until_caught_up

DAY_KEYS = ["county", "date"]
# County-days are few, so a few files hold them.
DAY_BUCKETS = 4

FIRST_ROW = StructType([
    StructField("row_no", LongType(), True),
    StructField("has_count", BooleanType(), True),
    StructField("count", LongType(), True),
])

DAY_FIGURES = StructType([
    StructField("county", StringType(), True),
    StructField("date", DateType(), True),
    StructField("reports", LongType(), True),
    StructField("present", LongType(), True),
    StructField("total", LongType(), True),
    StructField("first_row", FIRST_ROW, True),
])


def daily_figures(hosp: DataFrame) -> DataFrame:
    """Running figures per county-day of the cleaned census rows (first feed
    row included)."""
    count = F.col("hospitalized_covid_patients").cast("long")
    first = F.struct(
        F.col("row_no").alias("row_no"),
        count.isNotNull().alias("has_count"),
        F.coalesce(count, F.lit(0).cast("long")).alias("count"),
    )
    return hosp.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(count).alias("present"),
        F.sum(count).alias("total"),
        F.min(first).alias("first_row"),
    )


def daily_without_first_row(figures: DataFrame) -> DataFrame:
    """Daily census from the figures with the feed's first row taken out;
    a day with any missing count is missing."""
    first_no = figures.select(F.min("first_row.row_no")).scalar()
    is_first = F.coalesce(F.col("first_row.row_no") == first_no, F.lit(False))
    reports = F.col("reports") - F.when(is_first, 1).otherwise(0)
    present = F.col("present") - F.when(is_first & F.col("first_row.has_count"), 1).otherwise(0)
    total = F.coalesce(F.col("total"), F.lit(0)) - F.when(is_first, F.col("first_row.count")).otherwise(0)
    adjusted = figures.select(
        "county", "date",
        reports.cast("long").alias("reports"),
        present.cast("long").alias("present"),
        total.cast("long").alias("total"),
    )
    kept = adjusted.where(F.col("county").isNotNull() & F.col("date").isNotNull() & (F.col("reports") > 0))
    return kept.select("county", "date", "reports",
                       F.when(F.col("present") == F.col("reports"), F.col("total")).alias("hospitalizations"))


def update_hospital_daily(spark: SparkSession, landing_dir: str, location: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Fold every census file landed in ``landing_dir`` into the figures."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(materialized_rows(batch.withColumn("batch", F.lit(batch_id).cast("long"))), f"{location}/figures", DAY_KEYS, ["batch"], DAY_BUCKETS)

    raw = stream_table(spark, landing_dir, "hosp_reports", max_files_per_trigger)
    figures = daily_figures(hospital_table(raw, drop_first=False))
    run_until_caught_up(figures.writeStream.outputMode("update").foreachBatch(merge), f"{location}/checkpoint")


def read_hospital_daily(spark: SparkSession, location: str) -> DataFrame:
    """Census per county and day over every row landed so far."""
    return daily_without_first_row(read_merged(spark, f"{location}/figures", StructType([*DAY_FIGURES, BATCH])))
