"""Streaming jobs checked batch by batch against the batch operators.

Feed files are split into several landing files and landed one at a time;
after each run the stored table must equal the batch result over the files
landed so far.  The odd table copy supplies nulls, repeated rows and
repeated keys.  A replay is forced by removing the last commit record from
the stream's own checkpoint, the state a crash between a batch's write and
its commit leaves behind.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from sewercast.operators.hospital import daily_hospitalizations, hospital_table
from sewercast.operators.wastewater import covid_samples, daily_weighted_conc, wastewater_table
from sewercast.sources.feeds import read_crosswalk, read_wastewater_feed
from sewercast.sources.tables import HOSP_REPORTS, LAB_RESULTS, SEWERSHED_MAP
from sewercast.streaming import hospital as hosp_stream
from sewercast.streaming import kept
from sewercast.streaming import wastewater as ww_stream


def _split(table_dir: str, name: str, order: str, parts: int) -> list:
    """The table's rows in ``order``, cut into ``parts`` consecutive pieces."""
    table = pq.read_table(f"{table_dir}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _land(landing: str, name: str, piece, index: int) -> str:
    path = f"{landing}/{name}-{index:03d}.parquet"
    pq.write_table(piece, path)
    return path


def _drop_last_commit(location: str) -> None:
    commits = f"{location}/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    # The local file system keeps a checksum file beside each record.
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def _assert_same(got, want):
    assert got.columns == want.columns, (got.columns, want.columns)
    problems = diff_rows(got.collect(), want.collect())
    assert not problems, "\n".join(problems)


@pytest.fixture()
def landing(tmp_path, odd_dir):
    path = tmp_path / "landing"
    path.mkdir()
    shutil.copy(f"{odd_dir}/sewershed_map.parquet", path / "sewershed_map.parquet")
    return str(path)


def _batch_wastewater(spark, files, landing):
    lab = read_wastewater_feed(spark.read.schema(LAB_RESULTS).parquet(*files))
    xw = read_crosswalk(spark.read.schema(SEWERSHED_MAP).parquet(f"{landing}/sewershed_map.parquet"))
    return daily_weighted_conc(covid_samples(lab, xw))


def test_wastewater_table_after_every_batch(spark, odd_dir, landing, tmp_path):
    location = str(tmp_path / "state")
    pieces = _split(odd_dir, "lab_results", "ingested_at", 3)
    landed = []
    for i, piece in enumerate(pieces):
        landed.append(_land(landing, "lab_results", piece, i))
        ww_stream.update_wastewater_table(spark, landing, location)
        want = wastewater_table(_batch_wastewater(spark, landed, landing))
        _assert_same(ww_stream.read_wastewater_table(spark, location), want)
        if i == 1:
            _drop_last_commit(location)
            ww_stream.update_wastewater_table(spark, landing, location)
            _assert_same(ww_stream.read_wastewater_table(spark, location), want)


def test_daily_conc_counts_late_results(spark, odd_dir, landing, tmp_path):
    location = str(tmp_path / "state")
    pieces = _split(odd_dir, "lab_results", "ingested_at", 3)
    landed = []
    # Newest arrivals first, so the older ones land late.
    for i, piece in enumerate(reversed(pieces)):
        landed.append(_land(landing, "lab_results", piece, i))
        ww_stream.update_daily_conc(spark, landing, location)
    want = _batch_wastewater(spark, landed, landing).drop("is_statewide")
    _assert_same(ww_stream.read_daily_conc(spark, location), want)


@pytest.mark.parametrize("order", ["arrival", "first_row_last"])
def test_hospital_daily_after_every_batch(spark, odd_dir, landing, tmp_path, order):
    location = str(tmp_path / "state")
    pieces = _split(odd_dir, "hosp_reports", "row_no", 3)
    if order == "first_row_last":
        pieces = pieces[1:] + pieces[:1]
    landed = []
    for i, piece in enumerate(pieces):
        landed.append(_land(landing, "hosp_reports", piece, i))
        hosp_stream.update_hospital_daily(spark, landing, location)
        raw = spark.read.schema(HOSP_REPORTS).parquet(*landed)
        want = daily_hospitalizations(hospital_table(raw))
        _assert_same(hosp_stream.read_hospital_daily(spark, location), want)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path, schema = str(tmp_path / "kept"), "id long, version long, text string"

    def files():
        return set(spark.read.parquet(*kept._buckets(spark, path).values()).inputFiles())

    rows = spark.range(1000).selectExpr("id", "1L as version", "'a' as text")
    kept.merge_rows(rows, path, ["id"], ["version"])
    before, reader = files(), kept.read_merged(spark, path, rows.schema)
    kept.merge_rows(spark.createDataFrame([(5, 2, "b"), (6, 0, "b"), (7, 2, None), (None, 1, "c")], schema), path, ["id"], ["version"])
    after = files()
    assert len(before) == 64 and 1 <= len(after - before) <= 4 and len(before - after) == len(after - before)
    got = {r.id: r.text for r in kept.read_merged(spark, path, rows.schema).where("text is null or text <> 'a' or id = 6").collect()}
    assert got == {5: "b", 6: "a", 7: None, None: "c"}
    # A reader from before the merge still sees the table as it was.
    assert reader.count() == 1000 and reader.where("text = 'a'").count() == 1000
    # A version that was cut short does not count, and the next merge passes it over.
    spark.range(1).selectExpr("id", "9L as version", "'x' as text").write.parquet(f"{path}/version=3/bucket=0")
    kept.merge_rows(spark.createDataFrame([], schema), path, ["id"], ["version"])
    kept.merge_rows(spark.createDataFrame([(8, 3, "d")], schema), path, ["id"], ["version"])
    assert kept.read_merged(spark, path, rows.schema).where("text in ('x', 'd')").select("id").collect() == [(8,)]


def test_the_first_merge_reads_its_rows_once(spark, tmp_path):
    path, read, schema = str(tmp_path / "kept"), spark.sparkContext.accumulator(0), "id long, version long"

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    kept.merge_rows(spark.createDataFrame([], schema), path, ["id"], ["version"])
    assert kept.read_merged(spark, path, spark.createDataFrame([], schema).schema).isEmpty()
    rows = spark.createDataFrame([(i % 90 or None, i) for i in range(100)], schema).mapInPandas(counted, schema)
    kept.merge_rows(rows, path, ["id"], ["version"])
    assert read.value == 100
    got = {r.id: r.version for r in kept.read_merged(spark, path, rows.schema).collect()}
    assert got == {i % 90 or None: i for i in range(100)}


def test_a_merge_sends_every_row_once(spark):
    rows = spark.range(1000).selectExpr("id", "1L as version", "'a' as text", "cast(id % 64 as int) as bucket")
    merged = kept.newest_in_bucket(rows.unionByName(rows.withColumn("version", F.lit(2))), ["id"], ["version"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert merged.where("version = 2").count() == merged.count() == 1000


def test_a_replaced_table_can_become_empty(spark, tmp_path):
    path = str(tmp_path / "kept")
    assert kept.read_replaced(spark, path) is None
    for n in (3, 0, 2):
        kept.replace_rows(spark.range(n), path)
        assert kept.read_replaced(spark, path).count() == n
