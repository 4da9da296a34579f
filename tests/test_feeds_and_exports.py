"""Feed text, late files, forecast windows and export files on rows and folders made up for the test."""

import os
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sewercast.functions.numbers import to_count, to_decimal
from sewercast.functions.text import clean_text
from sewercast.plans.streams import stream_hospital_daily_job
from sewercast.session import checkpoint_root


def test_tabs_are_trimmed_and_only_decimal_numbers_count(spark):
    texts = ["\t 12.9\r\n", "12d", "0x1p3", "1e2", ".5", "-3.", "NaN", "Infinity", "\tNA\n", "99999999999", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_count("t"), to_decimal("t"), clean_text("t")).collect()
    assert [r[0] for r in rows] == [12, None, None, 100, 0, -3, None, None, None, None, None]
    assert rows[9][1] == 99999999999.0 and rows[0][2] == "12.9" and rows[8][2] is None


def test_streams_read_files_that_are_older_than_the_newest(spark, small_dir, tmp_path):
    whole, landing = tmp_path / "whole", tmp_path / "landing"
    landing.mkdir()
    whole.mkdir()
    shutil.copyfile(f"{small_dir}/hosp_reports.parquet", whole / "hosp_reports.parquet")
    rows = spark.read.parquet(f"{small_dir}/hosp_reports.parquet")
    middle = rows.approxQuantile("row_no", [0.5], 0.01)[0]
    for i, part in enumerate((rows.where(F.col("row_no") <= middle), rows.where(F.col("row_no") > middle))):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        (file,) = (tmp_path / f"part{i}").glob("part-*.parquet")
        shutil.copyfile(file, landing / f"hosp_reports-{i}.parquet")
        if i:
            age = os.stat(landing / "hosp_reports-0.parquet").st_mtime - 30 * 86400
            os.utime(landing / f"hosp_reports-{i}.parquet", (age, age))
        got = stream_hospital_daily_job(spark, str(landing)).collect()
    want = stream_hospital_daily_job(spark, str(whole)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_a_cluster_without_a_shared_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
