"""Forecast-side preparation as jobs: windowed and indexed series, date
bounds, initial state, priors and model-ready input rows, for every county
or every launch at once.

The inputs here are the two hand-off tables, whose size is counties times
days.  Launch and county tables are a few rows per county and are broadcast
after a size check; the series arrays are one aggregation keyed by county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.functions.dates import epiweek, epiyear
from sewercast.operators import inputs as inp
from sewercast.operators import series as ser
from sewercast.plans import common
from sewercast.plans.datapull import wastewater_frame
from sewercast.plans.sql_fragments import DAILY_CTE, HOSPITAL_CTE, epiweek as sql_epiweek, epiyear as sql_epiyear
from sewercast.session import output_root
from sewercast.sources.handoff import read_prepared, write_prepared
from sewercast.sources.tables import read_table


def prepare_hospital_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hospital series of all counties, default window, indexed from day 1."""
    return ser.prepare_hospital(common.hospital(spark, table_dir))


PREPARE_HOSPITAL_SQL = f"""
WITH {HOSPITAL_CTE}
SELECT county, obstimes_hosp, date, hospitalizations FROM prep_hosp
"""


def prepare_wastewater_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wastewater series of all counties, default window, indexed."""
    return ser.prepare_wastewater(wastewater_frame(spark, table_dir))


PREPARE_WASTEWATER_SQL = f"""
WITH {DAILY_CTE},
wb AS (SELECT min(date) AS lo, max(date) AS hi FROM wwt)
SELECT wwt.*, CAST(date_diff('day', wb.lo, wwt.date) + 1 AS INTEGER) AS obstimes_wastewater
FROM wwt, wb WHERE wwt.date BETWEEN wb.lo AND wb.hi
"""


def _prepared_hospital(spark: SparkSession, table_dir: str) -> DataFrame:
    return ser.prepare_hospital(common.hospital(spark, table_dir))


def observed_bounds_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each county's first and last hospital date and its number of days."""
    return ser.observed_bounds(_prepared_hospital(spark, table_dir))


OBSERVED_BOUNDS_SQL = f"""
WITH {HOSPITAL_CTE}
SELECT county, min(date) AS first_date, max(date) AS last_date, count(*) AS days
FROM prep_hosp GROUP BY county
"""


def initial_state_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Initial compartment log means from each county's first count."""
    return inp.initial_state_table(ser.first_observation(_prepared_hospital(spark, table_dir)))


INITIAL_STATE_SQL = f"""
WITH {HOSPITAL_CTE},
first AS (
  SELECT county, date AS first_date, hospitalizations AS H
  FROM (SELECT *, row_number() OVER (PARTITION BY county ORDER BY date) AS rn FROM prep_hosp) WHERE rn = 1
)
SELECT county, first_date, H,
       CASE WHEN H > 0 THEN ln(H / 1.5 * 5 - H / 1.5 * 5 / 4) END AS log_E_init_mean,
       CASE WHEN H > 0 THEN ln(H / 1.5 * 5 / 4) END AS log_I_init_mean,
       CASE WHEN H > 0 THEN ln(H) END AS log_H_init_mean
FROM first
"""


def last_obstime_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each county's last observed hospital day index and date."""
    return ser.last_obstime(_prepared_hospital(spark, table_dir))


LAST_OBSTIME_SQL = f"""
WITH {HOSPITAL_CTE}
SELECT county, max(obstimes_hosp) AS last_obstime, max(date) AS last_date FROM prep_hosp GROUP BY county
"""


def prior_table_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The thirteen priors of every county."""
    return inp.prior_table(initial_state_job(spark, table_dir))


PRIOR_TABLE_SQL = f"""
WITH init AS ({INITIAL_STATE_SQL}),
fixed(param, mean, sd, pos) AS (VALUES
  ('gamma', ln(1 / 2), 0.04, 4), ('nu', ln(1 / 6), 0.04, 5), ('epsilon', ln(1 / 6), 0.04, 6),
  ('rho_gene', ln(50), 0.5, 7), ('sigma_ww', ln(0.44), 0.05, 8), ('sigma_hosp', ln(130), 0.01, 9),
  ('Rt_init', ln(1.1), 0.1, 10), ('sigma_Rt', -3.0, 0.2, 11), ('w_init', ln(0.03 / 0.97), 0.5, 12),
  ('sigma_w', -3.5, 0.2, 13))
SELECT county, 'E_init' AS param, log_E_init_mean AS mean, 0.2 AS sd FROM init
UNION ALL SELECT county, 'I_init', log_I_init_mean, 0.2 FROM init
UNION ALL SELECT county, 'H_init', log_H_init_mean, 0.2 FROM init
UNION ALL SELECT init.county, fixed.param, fixed.mean, fixed.sd FROM init, fixed
"""


def model_inputs_frame(spark: SparkSession, table_dir: str) -> DataFrame:
    return inp.model_inputs(common.hospital(spark, table_dir), wastewater_frame(spark, table_dir))


def model_inputs_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """One model-ready row per county with default bounds."""
    return model_inputs_frame(spark, table_dir)


MODEL_INPUTS_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE},
hb AS (SELECT county, min(date) AS f, max(date) AS l FROM prep_hosp GROUP BY county),
ha AS (
  SELECT county, list(hospitalizations ORDER BY date) AS data_hosp,
         list(obstimes_hosp ORDER BY date) AS obstimes_hosp
  FROM prep_hosp GROUP BY county
),
wa AS (
  SELECT hb.county, list(wwt.log_conc ORDER BY wwt.date) AS data_wastewater,
         list(CAST(date_diff('day', hb.f, wwt.date) + 1 AS INTEGER) ORDER BY wwt.date) AS obstimes_wastewater
  FROM hb JOIN wwt ON wwt.county = hb.county AND wwt.date BETWEEN hb.f AND hb.l
  GROUP BY hb.county
),
j AS (
  SELECT ha.county, ha.data_hosp, ha.obstimes_hosp,
         coalesce(wa.data_wastewater, CAST([] AS DOUBLE[])) AS data_wastewater,
         coalesce(wa.obstimes_wastewater, CAST([] AS INTEGER[])) AS obstimes_wastewater,
         ha.data_hosp[1] AS H
  FROM ha LEFT JOIN wa USING (county)
)
SELECT county, data_hosp, obstimes_hosp, data_wastewater, obstimes_wastewater,
       CAST(range(1, greatest(len(data_hosp), len(data_wastewater)) + 1, 7) AS INTEGER[]) AS param_change_times,
       CASE WHEN H > 0 THEN ln(H / 1.5 * 5 - H / 1.5 * 5 / 4) END AS log_E_init_mean,
       CASE WHEN H > 0 THEN ln(H / 1.5 * 5 / 4) END AS log_I_init_mean,
       CASE WHEN H > 0 THEN ln(H) END AS log_H_init_mean
FROM j
"""


def series_arrays_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four date-ordered vectors of each county."""
    return inp.series_arrays(model_inputs_frame(spark, table_dir))


SERIES_ARRAYS_SQL = f"""
SELECT county, data_hosp, obstimes_hosp, data_wastewater, obstimes_wastewater FROM ({MODEL_INPUTS_SQL})
"""


def series_length_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row counts of each county's two series and the larger one."""
    return inp.series_length(model_inputs_frame(spark, table_dir))


SERIES_LENGTH_SQL = f"""
SELECT county, CAST(len(data_hosp) AS INTEGER) AS hosp_rows, CAST(len(data_wastewater) AS INTEGER) AS ww_rows,
       CAST(greatest(len(data_hosp), len(data_wastewater)) AS INTEGER) AS max_obstime
FROM ({MODEL_INPUTS_SQL})
"""


def change_points_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weekly change times from the row count and from the last index."""
    return inp.change_point_table(model_inputs_frame(spark, table_dir))


CHANGE_POINTS_SQL = f"""
SELECT county, param_change_times AS by_rows,
       CAST(range(1, coalesce(list_max(obstimes_hosp), 0) + 1, 7) AS INTEGER[]) AS by_index
FROM ({MODEL_INPUTS_SQL})
"""


def _handoff_tables(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write both hand-off tables as text, the way the forecast side reads
    them, and read them back: dates cut from ``...T00:00:00Z`` text, counts
    read strictly as integers."""
    root = output_root(spark)
    hosp_path, ww_path = f"{root}/handoff-text/hospital", f"{root}/handoff-text/wastewater"
    write_prepared(common.hospital(spark, table_dir), hosp_path, fmt="csv")
    write_prepared(wastewater_frame(spark, table_dir), ww_path, fmt="csv")
    return (read_prepared(spark, hosp_path, "hospital", fmt="csv"),
            read_prepared(spark, ww_path, "wastewater", fmt="csv"))


def run_model_inputs_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model inputs for every launch of the run table in a single job, read
    from the text hand-off tables as each launch would read them."""
    hosp, ww = _handoff_tables(spark, table_dir)
    runs = read_table(spark, table_dir, "model_runs")
    return inp.run_model_inputs(common.stored(hosp), common.stored(ww), runs)


RUN_MODEL_INPUTS_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE},
r AS (
  SELECT run_id, county, TRY_CAST(substr(start_date, 1, 10) AS DATE) AS gs, TRY_CAST(substr(end_date, 1, 10) AS DATE) AS ge
  FROM model_runs
),
rr AS (SELECT r.*, coalesce(gs, hbounds.lo) AS hosp_start, coalesce(ge, hbounds.hi) AS hosp_end FROM r, hbounds),
ha AS (
  SELECT rr.run_id, rr.county, list(h.hospitalizations ORDER BY h.date) AS data_hosp,
         list(CAST(date_diff('day', rr.hosp_start, h.date) + 1 AS INTEGER) ORDER BY h.date) AS obstimes_hosp,
         min(h.date) AS f, max(h.date) AS l
  FROM rr JOIN hday h ON h.county = rr.county AND h.date BETWEEN rr.hosp_start AND rr.hosp_end
  GROUP BY rr.run_id, rr.county
),
win AS (SELECT ha.run_id, ha.county, coalesce(rr.gs, ha.f) AS ws, coalesce(rr.ge, ha.l) AS we FROM ha JOIN rr USING (run_id)),
wa AS (
  SELECT win.run_id, list(wwt.log_conc ORDER BY wwt.date) AS data_wastewater,
         list(CAST(date_diff('day', win.ws, wwt.date) + 1 AS INTEGER) ORDER BY wwt.date) AS obstimes_wastewater
  FROM win JOIN wwt ON wwt.county = win.county AND wwt.date BETWEEN win.ws AND win.we
  GROUP BY win.run_id
),
j AS (
  SELECT ha.run_id, ha.county, ha.data_hosp, ha.obstimes_hosp,
         coalesce(wa.data_wastewater, CAST([] AS DOUBLE[])) AS data_wastewater,
         coalesce(wa.obstimes_wastewater, CAST([] AS INTEGER[])) AS obstimes_wastewater,
         ha.data_hosp[1] AS H
  FROM ha LEFT JOIN wa USING (run_id)
)
SELECT run_id, county, data_hosp, obstimes_hosp, data_wastewater, obstimes_wastewater,
       CAST(range(1, greatest(len(data_hosp), len(data_wastewater)) + 1, 7) AS INTEGER[]) AS param_change_times,
       CASE WHEN H > 0 THEN ln(H / 1.5 * 5 - H / 1.5 * 5 / 4) END AS log_E_init_mean,
       CASE WHEN H > 0 THEN ln(H / 1.5 * 5 / 4) END AS log_I_init_mean,
       CASE WHEN H > 0 THEN ln(H) END AS log_H_init_mean
FROM j
"""


def run_window_resolution_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each launch's resolved hospital and wastewater windows."""
    return inp.run_windows(common.hospital(spark, table_dir), read_table(spark, table_dir, "model_runs"))


RUN_WINDOW_RESOLUTION_SQL = f"""
WITH {HOSPITAL_CTE},
r AS (
  SELECT run_id, county, TRY_CAST(substr(start_date, 1, 10) AS DATE) AS gs, TRY_CAST(substr(end_date, 1, 10) AS DATE) AS ge
  FROM model_runs
),
rr AS (SELECT r.*, coalesce(gs, hbounds.lo) AS hosp_start, coalesce(ge, hbounds.hi) AS hosp_end FROM r, hbounds),
agg AS (
  SELECT rr.run_id, count(*) AS n, min(h.date) AS first_obs, max(h.date) AS last_obs
  FROM rr JOIN hday h ON h.county = rr.county AND h.date BETWEEN rr.hosp_start AND rr.hosp_end
  GROUP BY rr.run_id
)
SELECT rr.run_id, rr.county, rr.hosp_start, rr.hosp_end, coalesce(agg.n, 0) AS hosp_days, agg.first_obs, agg.last_obs,
       coalesce(rr.gs, agg.first_obs) AS ww_start, coalesce(rr.ge, agg.last_obs) AS ww_end,
       CAST(date_diff('day', rr.hosp_start, agg.last_obs) + 1 AS INTEGER) AS last_obstime
FROM rr LEFT JOIN agg USING (run_id)
"""


def county_weekly_signals_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both signals side by side per county and epidemiological week."""
    keys = ["county", "epiyear", "epiweek"]
    ww = wastewater_frame(spark, table_dir)
    ww_weeks = ww.groupBy("county", epiyear("date").cast("int").alias("epiyear"), epiweek("date").alias("epiweek")).agg(
        F.count(F.lit(1)).alias("ww_days"), F.avg("log_conc").alias("ww_mean_log_conc"))
    hosp = _prepared_hospital(spark, table_dir).where(F.col("hospitalizations").isNotNull())
    h_weeks = hosp.groupBy("county", epiyear("date").cast("int").alias("epiyear"), epiweek("date").alias("epiweek")).agg(
        F.count(F.lit(1)).alias("hosp_days"), F.sum("hospitalizations").alias("hosp_total"))
    both = ww_weeks.join(h_weeks, keys, "full_outer")
    return both.select(
        *keys, F.coalesce("ww_days", F.lit(0)).alias("ww_days"), "ww_mean_log_conc",
        F.coalesce("hosp_days", F.lit(0)).alias("hosp_days"), "hosp_total")


COUNTY_WEEKLY_SIGNALS_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE},
w AS (SELECT county, {sql_epiyear('date')} AS epiyear, {sql_epiweek('date')} AS epiweek,
             count(*) AS ww_days, avg(log_conc) AS ww_mean_log_conc FROM wwt GROUP BY ALL),
h AS (SELECT county, {sql_epiyear('date')} AS epiyear, {sql_epiweek('date')} AS epiweek,
             count(*) AS hosp_days, CAST(sum(hospitalizations) AS BIGINT) AS hosp_total
      FROM prep_hosp WHERE hospitalizations IS NOT NULL GROUP BY ALL)
SELECT coalesce(w.county, h.county) AS county, coalesce(w.epiyear, h.epiyear) AS epiyear,
       coalesce(w.epiweek, h.epiweek) AS epiweek, coalesce(w.ww_days, 0) AS ww_days, w.ww_mean_log_conc,
       coalesce(h.hosp_days, 0) AS hosp_days, h.hosp_total
FROM w FULL OUTER JOIN h ON w.county = h.county AND w.epiyear = h.epiyear AND w.epiweek = h.epiweek
"""


def statewide_daily_signals_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Statewide wastewater level beside total hospital census per day."""
    from sewercast.operators.wastewater import STATEWIDE_LABEL

    ww = wastewater_frame(spark, table_dir).where(F.col("county") == STATEWIDE_LABEL).select(
        "date", F.col("avg_weighted_conc").alias("statewide_conc"))
    hosp = _prepared_hospital(spark, table_dir).where(F.col("hospitalizations").isNotNull())
    h = hosp.groupBy("date").agg(F.sum("hospitalizations").alias("hosp_total"),
                                 F.count(F.lit(1)).alias("counties_reporting"))
    both = ww.join(h, "date", "full_outer")
    return both.select("date", "statewide_conc", "hosp_total",
                       F.coalesce("counties_reporting", F.lit(0)).alias("counties_reporting"))


STATEWIDE_DAILY_SIGNALS_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE},
w AS (SELECT date, avg_weighted_conc AS statewide_conc FROM wwt WHERE county = 'California'),
h AS (SELECT date, CAST(sum(hospitalizations) AS BIGINT) AS hosp_total, count(*) AS counties_reporting
      FROM prep_hosp WHERE hospitalizations IS NOT NULL GROUP BY date)
SELECT coalesce(w.date, h.date) AS date, w.statewide_conc, h.hosp_total, coalesce(h.counties_reporting, 0) AS counties_reporting
FROM w FULL OUTER JOIN h ON w.date = h.date
"""


def handoff_roundtrip_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write both hand-off tables as text and read them back.

    The hospital table must read back equal to what was written (strict
    integer counts); a mismatch fails the job.  Returns the wastewater table
    as read back from its text file.
    """
    hosp_text, ww_text = _handoff_tables(spark, table_dir)
    expected = common.hospital(spark, table_dir)
    diff = expected.exceptAll(hosp_text).limit(1).count() + hosp_text.exceptAll(expected).limit(1).count()
    if diff:
        raise ValueError("hospital hand-off table did not read back unchanged from text")
    return ww_text


HANDOFF_ROUNDTRIP_SQL = f"""
WITH {DAILY_CTE}
SELECT * FROM wwt
"""


def signal_lead_lag_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """How closely wastewater tracks the hospital census 0 to 21 days later,
    per county: pairs and correlation for each delay."""
    hosp = ser.hospital_daily(common.hospital(spark, table_dir))
    return ser.signal_lead_lag(hosp, wastewater_frame(spark, table_dir))


SIGNAL_LEAD_LAG_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE},
h AS (SELECT county, date, ln(1 + hospitalizations) AS y FROM hday WHERE hospitalizations IS NOT NULL),
lags AS (SELECT CAST(range AS INTEGER) AS lag_days FROM range(0, {ser.LEAD_LAG_MAX_DAYS + 1})),
p AS (
  SELECT wwt.county, lags.lag_days, wwt.log_conc, h.y
  FROM wwt, lags, h
  WHERE wwt.log_conc IS NOT NULL AND h.county = wwt.county AND h.date = wwt.date + lags.lag_days
)
SELECT county, lag_days, count(*) AS pairs,
       CASE WHEN count(*) >= {ser.LEAD_LAG_MIN_PAIRS} AND stddev_pop(log_conc) > 0 AND stddev_pop(y) > 0
            THEN corr(log_conc, y) END AS correlation
FROM p GROUP BY county, lag_days
"""
