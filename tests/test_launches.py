"""Forecasts of launches on made-up county series."""

import csv
import datetime as dt
import math
import shutil
from pathlib import Path
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from sewercast.operators.calibration import calibrated_forecast, forecast_coverage
from sewercast.plans.launches import RELAUNCHED, forecast_launches, relaunch_failed
from sewercast.sources.tables import MODEL_RUNS
from sewercast.streaming.kept import read_merged

START = dt.date(2024, 3, 1)
RUNS = ("run_id long, county string, start_date string, end_date string, n_samples int, n_discard_initial int, "
        "forecast_horizon int, result_path string")
FILES = {"model-output-pp", "model-output-gq", "model-output-samples", "forecast-obj-full", "forecast-obj-forecast-only",
         "nowcast-obj-full", "nowcast-obj-wo-init-rt"}


def _day(i):
    return START + dt.timedelta(days=i)


def _tables(spark, later):
    # Made-up counts: Flat stays at 40, Rise grows by 3 % a day; both change wildly after day 60.
    hosp = [(i, _day(i), int(later if i >= 60 else 40), "Flat") for i in range(80)]
    hosp += [(100 + i, _day(i), int(later if i >= 60 else round(20 * math.exp(0.03 * i))), "Rise") for i in range(80)]
    hosp += [(300, _day(2), 5, "Rare")]
    ww = [(c, _day(i), float(later if i >= 60 else 9.0 + (0.03 * i if c == "Rise" else 0))) for c in ("Flat", "Rise") for i in range(0, 80, 2)]
    return (spark.createDataFrame(hosp, "row_no long, date date, hospitalized_covid_patients int, county string"),
            spark.createDataFrame(ww, "county string, date date, log_conc double"))


def test_each_launch_gets_its_own_window_draws_and_files(spark, tmp_path):
    start, end = str(_day(0)), str(_day(59))
    runs = spark.createDataFrame([
        (1, "Flat", start, end, 30, 5, 7, "a/"), (2, "Flat", start, end, 10, 5, 3, "b/"), (3, "Rise", None, end, 20, 5, 7, "c/"),
        (4, "Rare", start, end, 5, 5, 2, "d/"), (5, "Nowhere", None, None, 5, 5, 2, "e/")], RUNS)
    results = []
    for later in (1, 5000):
        rows = forecast_launches(*_tables(spark, later), runs, str(tmp_path / str(later))).collect()
        results.append({(r.run_id, r.draw, r.idx): (r.county, r.date, r.value) for r in rows})
        assert len(rows) == len(results[-1])
    # Nothing after the end of a window counts, and equal windows have equal draws.
    assert results[0] == results[1]
    got = results[0]
    assert {k[0]: max(x[1] for x in got if x[0] == k[0]) for k in got} == {1: 30, 2: 10, 3: 20, 4: 5}
    assert {got[k] == got[(1, *k[1:])] for k in got if k[0] == 2} == {True}
    assert {v for k, v in got.items() if k[:2] == (2, 1)} == {("Flat", _day(59 + h), 40.0) for h in (1, 2, 3)}
    assert {v[2] for k, v in got.items() if k[0] == 4} == {None}
    for h in range(1, 8):
        ahead = [v[2] for k, v in got.items() if k[0] == 3 and k[2] == 60 + h]
        assert median(ahead) == pytest.approx(20 * math.exp(0.03 * (59 + h)), rel=0.05)
    for run, folder, draws in ((1, "a", 30), (2, "b", 10), (3, "c", 20)):
        files = {p.stem: list(csv.reader(p.open())) for p in (tmp_path / "1" / folder).glob("*.csv")}
        assert set(files) == FILES and {len(lines) for lines in files.values()} == {draws + 1}
        only = files["forecast-obj-forecast-only"]
        assert only[0] == [f"data_hosp[{i}]" for i in sorted({k[2] for k in got if k[0] == run})]
        assert [float(x) for x in only[3]] == [got[run, 3, int(name[10:-1])][2] for name in only[0]]
        assert len(files["nowcast-obj-full"][0]) == len(files["nowcast-obj-wo-init-rt"][0]) + 1
    assert Path(tmp_path, "1", "e").is_dir() and not any(Path(tmp_path, "1", "e").iterdir())


def test_failed_runs_are_launched_again_once(spark, tmp_path, small_dir):
    for name in ("hosp_reports", "lab_results", "sewershed_map"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    runs = spark.read.schema(MODEL_RUNS).parquet(f"{small_dir}/model_runs.parquet").orderBy("run_id").limit(1)
    failed = runs.withColumn("status", F.lit("failed"))
    nowhere = failed.withColumns({"run_id": F.lit(900).cast("long"), "county": F.lit("Nowhere")})
    failed.unionByName(nowhere).write.parquet(f"{tmp_path}/model_runs.parquet")
    kept, written = str(tmp_path / "kept"), []
    for _ in range(2):
        relaunch_failed(spark, str(tmp_path), str(tmp_path / "out"), kept)
        written.append({p: p.stat().st_mtime_ns for p in (tmp_path / "out").rglob("*.csv")})
        assert [r.run_id for r in read_merged(spark, kept, RELAUNCHED).collect()] == [runs.first().run_id]
    assert len(written[0]) == len(FILES) and {p.stem for p in written[0]} == FILES and written[0] == written[1]


def test_calibrated_bands_hold_what_they_claim(spark):
    # Made-up counts wandering at random, with some days missing.
    rng = np.random.default_rng(8)
    rows = []
    for c in range(12):
        level = 3 + np.cumsum(rng.normal(size=500) * 0.08)
        rows += [(f"c{c}", _day(i), int(rng.poisson(math.exp(x)))) for i, x in enumerate(level) if rng.random() > 0.03]
    rows += [("Short", _day(i), 4) for i in range(55)] + [("Late", _day(499), 7), ("Gap", _day(0), 3), ("Gap", _day(90), None), ("Gap", _day(99), 3)]
    counts = spark.createDataFrame(rows, "county string, date date, hospitalizations long")
    got = calibrated_forecast(counts)
    table = got.toPandas()
    assert not {"Short", "Late"} & set(table.county) and not table.duplicated(["county", "origin", "ahead"]).any()
    assert ((0 <= table.low) & (table.low <= table.mid) & (table.mid <= table.high)).all()
    assert sorted((o - START).days + 1 for o in set(table[table.county == "Gap"].origin)) == [56, 63, 70, 77, 84, 91, 98, 100]
    seen = table[table.observed.notna()]
    assert 0.93 <= ((seen.low <= seen.observed) & (seen.observed <= seen.high)).mean() <= 0.97
    # What comes after an origin changes nothing up to it.
    cut = calibrated_forecast(counts.where(F.col("date") <= _day(300))).where(F.col("origin") < _day(294))
    same = got.where(F.col("origin") < _day(294))
    columns = ["county", "origin", "ahead", "low", "mid", "high"]
    assert cut.count() > 0 and cut.select(columns).exceptAll(same.select(columns)).isEmpty()
    whole = forecast_coverage(got).toPandas()
    assert set(whole.horizon_day) == set(range(1, 8)) and ((whole.coverage >= 0) & (whole.coverage <= 1)).all()
    assert 0.93 <= whole.inside_95.sum() / whole.origins.sum() <= 0.97
