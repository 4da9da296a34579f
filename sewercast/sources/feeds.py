"""Typed, cleaned reads of the three raw feeds and a report of unparsable cells.

Each function takes the raw DataFrame (read with a declared schema by
:mod:`sewercast.sources.tables`) and returns a DataFrame, so the same cleaning
applies to a batch table, a stream, or a CSV download read as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewercast.functions.dates import MIXED_DATE_FORMATS, parse_mdy, parse_mixed_dates, rank_date_formats
from sewercast.functions.numbers import to_decimal
from sewercast.functions.text import clean_text

LAB_COLUMNS = (
    "result_id",
    "wwtp_name",
    "sample_collect_date",
    "date",
    "pcr_target",
    "pcr_gene_target",
    "pcr_target_avg_conc",
    "population_served",
    "ingested_at",
)


def read_hospital_feed(raw: DataFrame) -> DataFrame:
    """Trim every text column and turn empty text and ``NA`` into null.

    Nothing is parsed and no row is dropped; bed counts pass unchanged.
    """
    return raw.select(
        "row_no",
        clean_text("todays_date").alias("todays_date"),
        clean_text("county").alias("county"),
        clean_text("hospitalized_covid_confirmed_patients").alias("hospitalized_covid_confirmed_patients"),
        clean_text("hospitalized_suspected_covid_patients").alias("hospitalized_suspected_covid_patients"),
        clean_text("icu_covid_confirmed_patients").alias("icu_covid_confirmed_patients"),
        "all_hospital_beds",
    )


def clean_lab_results(raw: DataFrame, formats: tuple[str, ...] | str = MIXED_DATE_FORMATS) -> DataFrame:
    """All lab-result columns with text trimmed and missing markers nulled,
    plus ``date`` parsed from the collection date's mixed formats.

    ``formats`` are tried in order; ``"auto"`` orders the standard formats
    by how many collection dates each parses (one extra aggregate over the
    feed, so not for streams).
    """
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    cols = [clean_text(c).alias(c) if c in text_cols else F.col(c) for c in raw.columns]
    cleaned = raw.select(*cols)
    if formats == "auto":
        formats = rank_date_formats(cleaned, "sample_collect_date")
    return cleaned.withColumn("date", parse_mixed_dates("sample_collect_date", tuple(formats)))


def read_wastewater_feed(raw: DataFrame, formats: tuple[str, ...] | str = MIXED_DATE_FORMATS) -> DataFrame:
    """Typed read of the lab feed: trimmed text, null markers, parsed date.

    The date is read month-first, else day-first, else ISO; a trailing time
    is ignored and impossible dates give null.  Numbers pass unchanged and
    every row, including repeats and corrections, is kept.
    """
    return clean_lab_results(raw, formats).select(*LAB_COLUMNS)


def read_crosswalk(raw: DataFrame) -> DataFrame:
    """Trim the plant-to-county crosswalk and name its county column.

    No row is dropped or merged: a plant listed twice and the county
    ``Imperial`` both stay, so callers decide what to exclude.
    """
    return raw.select(
        clean_text("row_label").alias("row_label"),
        clean_text("wwtp_name").alias("wwtp_name"),
        clean_text("sewershed_code").alias("sewershed_code"),
        clean_text("county_address").alias("county"),
    )


def parse_problems(lab_raw: DataFrame, hosp_raw: DataFrame) -> DataFrame:
    """Cells whose text is present but cannot be parsed into its type.

    Checked: the lab collection date (mixed formats), the hospital report
    date (month-first only) and the confirmed-patient count (a decimal
    number).  ``actual`` is the untrimmed text as the feed sent it.
    """

    def problems(df: DataFrame, source: str, key: str, column: str, parsed) -> DataFrame:
        present = clean_text(column).isNotNull()
        return df.where(present & parsed.isNull()).select(
            F.lit(source).alias("source"),
            F.col(key).alias("row_key"),
            F.lit(column).alias("column"),
            F.col(column).alias("actual"),
        )

    lab = problems(lab_raw, "lab_results", "result_id", "sample_collect_date",
                   parse_mixed_dates("sample_collect_date"))
    hosp_date = problems(hosp_raw, "hosp_reports", "row_no", "todays_date", parse_mdy("todays_date"))
    hosp_count = problems(hosp_raw, "hosp_reports", "row_no", "hospitalized_covid_confirmed_patients",
                          to_decimal("hospitalized_covid_confirmed_patients"))
    return lab.unionByName(hosp_date).unionByName(hosp_count)
