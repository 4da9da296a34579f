"""Declared schemas of the raw input tables and their readers.

Every read declares its schema instead of inferring it and selects columns by
name, so a feed that adds or reorders columns still binds correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LAB_RESULTS = _schema(
    ("result_id", LongType()),
    ("wwtp_name", StringType()),
    ("lab_id", StringType()),
    ("sample_collect_date", StringType()),
    ("sample_matrix", StringType()),
    ("pcr_target", StringType()),
    ("pcr_gene_target", StringType()),
    ("pcr_target_avg_conc", DoubleType()),
    ("pcr_target_units", StringType()),
    ("population_served", DoubleType()),
    ("flow_rate", DoubleType()),
    ("qc_comment", StringType()),
    ("ingested_at", TimestampType()),
)

SEWERSHED_MAP = _schema(
    ("row_label", StringType()),
    ("wwtp_name", StringType()),
    ("sewershed_code", StringType()),
    ("county_address", StringType()),
)

HOSP_REPORTS = _schema(
    ("row_no", LongType()),
    ("todays_date", StringType()),
    ("county", StringType()),
    ("hospitalized_covid_confirmed_patients", StringType()),
    ("hospitalized_suspected_covid_patients", StringType()),
    ("icu_covid_confirmed_patients", StringType()),
    ("all_hospital_beds", LongType()),
)

PORTAL_CATALOG = _schema(
    ("id", StringType()),
    ("name", StringType()),
    ("url", StringType()),
    ("format", StringType()),
    ("last_modified", TimestampType()),
    ("size_bytes", LongType()),
)

MODEL_RUNS = _schema(
    ("run_id", LongType()),
    ("county", StringType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
    ("n_samples", IntegerType()),
    ("n_discard_initial", IntegerType()),
    ("forecast_horizon", IntegerType()),
    ("result_path", StringType()),
    ("plot_result_path", StringType()),
    ("submitted_at", TimestampType()),
    ("status", StringType()),
)

MODEL_DRAWS = _schema(
    ("run_id", LongType()),
    ("output", StringType()),
    ("draw", IntegerType()),
    ("name", StringType()),
    ("value", DoubleType()),
)

SCHEMAS = {
    "lab_results": LAB_RESULTS,
    "sewershed_map": SEWERSHED_MAP,
    "hosp_reports": HOSP_REPORTS,
    "portal_catalog": PORTAL_CATALOG,
    "model_runs": MODEL_RUNS,
    "model_draws": MODEL_DRAWS,
}


# Beyond the age of any file that a backfill may land.
ANY_AGE = "36500d"


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def table_glob(table_dir: str, name: str) -> str:
    """File pattern of a table's arriving files in a landing folder: the
    table file itself and any ``name-<batch>.parquet`` files beside it."""
    return f"{table_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, columns selected by name."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(table_dir, name)).select(*schema.fieldNames())


def stream_table(spark: SparkSession, table_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table's landing files as a stream with its declared schema.

    Files count however old they are: by default, a stream skips files that
    were last changed a week or more before the newest one it has seen.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(table_dir, name)).select(*SCHEMAS[name].fieldNames())
