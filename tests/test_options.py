"""Optional behaviours of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from compare import RAW_TABLES, diff_rows, duck
from sewercast.functions.dates import DAY_FIRST, ISO, MONTH_FIRST, parse_mixed_dates, rank_date_formats
from sewercast.operators.inputs import series_length
from sewercast.operators.wastewater import county_weighted_conc, daily_weighted_conc, relative_day, wastewater_table
from sewercast.plans import datapull
from sewercast.sources.feeds import clean_lab_results
from sewercast.sources.tables import LAB_RESULTS

D = dt.date


def _daily(spark, rows):
    return spark.createDataFrame(rows, "county string, date date, avg_weighted_conc double, log_conc double, "
                                       "is_statewide boolean")


def test_relative_day_modes_across_new_year(spark):
    daily = _daily(spark, [("A", D(2023, 12, 30), 1.0, 0.0, False), ("A", D(2024, 1, 2), 2.0, 0.7, False),
                           ("B", D(2024, 3, 1), 1.0, 0.0, False)])
    by_year = {(r.county, r.date): r.new_time for r in relative_day(daily).collect()}
    elapsed = {(r.county, r.date): (r.new_time, r.new_week) for r in relative_day(daily, mode="elapsed").collect()}
    assert by_year[("A", D(2023, 12, 30))] == 363 and by_year[("A", D(2024, 1, 2))] == 1
    assert elapsed[("A", D(2023, 12, 30))] == (1, 1) and elapsed[("A", D(2024, 1, 2))] == (4, 1)
    assert elapsed[("B", D(2024, 3, 1))] == (1, 1)
    table = {r.date: r.new_time for r in wastewater_table(daily, mode="elapsed").where("county = 'A'").collect()}
    assert table == {D(2023, 12, 30): 1, D(2024, 1, 2): 4}
    with pytest.raises(ValueError):
        relative_day(daily, mode="weeks")


def test_skip_nulls_keeps_days_with_a_missing_number(spark):
    samples = spark.createDataFrame(
        [("A", D(2024, 1, 1), 10.0, 100.0), ("A", D(2024, 1, 1), None, 300.0), ("A", D(2024, 1, 1), 30.0, 100.0),
         ("B", D(2024, 1, 1), 5.0, None)],
        "county string, date date, pcr_target_avg_conc double, population_served double")
    strict = {r.county: r.avg_weighted_conc for r in county_weighted_conc(samples).collect()}
    lenient = {r.county: r.avg_weighted_conc for r in county_weighted_conc(samples, skip_nulls=True).collect()}
    assert strict == {"A": None, "B": None}
    assert lenient["A"] == pytest.approx(20.0) and lenient["B"] is None
    state = {r.county: r.avg_weighted_conc for r in daily_weighted_conc(samples, skip_nulls=True).collect()}
    assert state["California"] == pytest.approx(20.0)


def test_series_length_by_index_counts_gaps(spark):
    inputs = spark.createDataFrame(
        [("A", [1, 2], [1, 5], [0.1, 0.2, 0.3], [1, 2, 9]), ("B", [], [], [], [])],
        "county string, data_hosp array<bigint>, obstimes_hosp array<int>, data_wastewater array<double>, "
        "obstimes_wastewater array<int>")
    rows = {r.county: r.max_obstime for r in series_length(inputs).collect()}
    index = {r.county: r.max_obstime for r in series_length(inputs, span="index").collect()}
    assert rows == {"A": 3, "B": 0}
    assert index == {"A": 9, "B": 0}


def test_auto_formats_rank_by_hits(spark):
    texts = ["13/01/2024", "25/02/2024", "1/2/2024", "2024-03-04", None]
    raw = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "result_id long, sample_collect_date string")
    assert rank_date_formats(raw, "sample_collect_date") == (DAY_FIRST, MONTH_FIRST, ISO)
    full = spark.createDataFrame(
        [(i, None, None, t, None, None, None, None, None, None, None, None, None) for i, t in enumerate(texts)],
        LAB_RESULTS)
    default = {r.result_id: r.date for r in clean_lab_results(full).collect()}
    auto = {r.result_id: r.date for r in clean_lab_results(full, "auto").collect()}
    assert default[2] == D(2024, 1, 2) and auto[2] == D(2024, 2, 1)
    assert auto[0] == D(2024, 1, 13) and auto[3] == D(2024, 3, 4) and auto[4] is None


def test_shared_origin_and_index_span(spark):
    from sewercast.operators.inputs import model_inputs

    # Made-up census rows: county A starts later than county B, and A has a gap.
    hosp = spark.createDataFrame(
        [(1, D(2024, 1, 3), 10, "A"), (2, D(2024, 1, 4), 12, "A"), (3, D(2024, 1, 20), 9, "A"),
         (4, D(2024, 1, 1), 5, "B"), (5, D(2024, 1, 2), 6, "B")],
        "row_no long, date date, hospitalized_covid_patients int, county string")
    ww = spark.createDataFrame([("A", D(2024, 1, 4), 1.5)], "county string, date date, log_conc double")
    default = {r.county: r for r in model_inputs(hosp, ww).collect()}
    shared = {r.county: r for r in model_inputs(hosp, ww, shared_origin=True, span="index").collect()}
    assert default["A"].obstimes_hosp == [3, 4, 20] and default["A"].obstimes_wastewater == [2]
    assert shared["A"].obstimes_hosp == [1, 2, 18] and shared["A"].obstimes_wastewater == [2]
    assert default["A"].param_change_times == [1]
    assert shared["A"].param_change_times == [1, 8, 15]
    assert shared["B"].obstimes_hosp == [1, 2]


def test_auto_formats_job_reads_day_first_when_the_feed_favours_it(spark, small_dir, tmp_path):
    # The small lab table with every parsable collection date rewritten as
    # day-first text: made up for the test, so that day-first wins the ranking.
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in set(RAW_TABLES) - {"lab_results"}:
        shutil.copyfile(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    raw = spark.read.parquet(f"{small_dir}/lab_results.parquet")
    day_first = F.date_format(parse_mixed_dates("sample_collect_date"), "d/M/yyyy")
    rewritten = raw.withColumn("sample_collect_date", F.coalesce(day_first, F.col("sample_collect_date")))
    staged = tmp_path / "staged"
    rewritten.coalesce(1).write.parquet(str(staged))
    (part,) = staged.glob("part-*.parquet")
    shutil.copyfile(part, folder / "lab_results.parquet")
    assert datapull.ranked_date_formats(spark, str(folder))[0] == DAY_FIRST
    got = datapull.wastewater_table_auto_formats_job(spark, str(folder))
    assert not diff_rows(got.collect(), datapull.wastewater_frame(spark, small_dir).collect())
    want = duck(str(folder)).execute(datapull.WASTEWATER_TABLE_AUTO_FORMATS_SQL).fetchall()
    assert not diff_rows(got.collect(), want)
