"""Where each county stands: the standing run in one line, the waves' turning
points, the growth rate that allows for the census' delay, and the data that
each launch could see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sewercast.operators import draws as dr
from sewercast.operators import forecast as fc
from sewercast.operators.delays import MAX_DELAY, county_delays, moved_points
from sewercast.operators.inputs import run_windows
from sewercast.operators.phases import smoothed_signals, turning_points
from sewercast.operators.runs import latest_run_per_county
from sewercast.operators.series import hospital_daily
from sewercast.operators.situation import county_situation_report
from sewercast.operators.vintages import launch_data_vintages
from sewercast.operators.wastewater import covid_scan_filter
from sewercast.plans import common, outputs
from sewercast.plans.datapull import wastewater_frame
from sewercast.plans.forecast import TREND_CTE
from sewercast.plans.series import RUN_WINDOW_RESOLUTION_SQL
from sewercast.plans.sql_fragments import DAILY_CTE, HOSPITAL_CTE, WEIGHTED_MEAN
from sewercast.sources.feeds import read_wastewater_feed
from sewercast.sources.tables import read_table


def county_situation_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """One line per county with a standing run."""
    runs, draws = read_table(spark, table_dir, "model_runs"), read_table(spark, table_dir, "model_draws")
    hosp = common.hospital(spark, table_dir)
    return county_situation_report(
        latest_run_per_county(runs), common.stored(run_windows(hosp, runs)), hospital_daily(hosp), wastewater_frame(spark, table_dir),
        common.stored(dr.forecast_only(draws, runs)), common.stored(dr.drop_initial_rt(draws, runs)))


COUNTY_SITUATION_REPORT_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE},
l AS ({outputs.LATEST_RUN_PER_COUNTY_SQL}),
w AS ({RUN_WINDOW_RESOLUTION_SQL}),
f AS ({outputs.FORECAST_ONLY_SQL}),
n AS ({outputs.DROP_INITIAL_RT_SQL}),
b AS (SELECT l.county, l.run_id, w.hosp_start, w.hosp_end, w.ww_start, w.ww_end FROM l JOIN w USING (run_id)),
h AS (
  SELECT run_id, max(date) AS last_date, arg_max(hospitalizations, date) AS last_count
  FROM b JOIN hday USING (county) WHERE hospitalizations IS NOT NULL AND date BETWEEN hosp_start AND hosp_end GROUP BY run_id
),
c AS (
  SELECT run_id, max(date) AS ww_date, arg_max(log_conc, date) AS log_conc
  FROM b JOIN wwt USING (county) WHERE date BETWEEN ww_start AND ww_end GROUP BY run_id
),
r AS (
  SELECT run_id, quantile_cont(value, 0.5) AS rt, avg(CAST(value > 1 AS INTEGER)) AS prob_growing
  FROM n JOIN (SELECT run_id, max(idx) AS idx FROM n GROUP BY run_id) USING (run_id, idx) WHERE NOT isnan(value) GROUP BY run_id
),
m AS (SELECT run_id, max(idx) AS idx FROM f GROUP BY run_id),
q AS (
  SELECT run_id, quantile_cont(value, [0.025, 0.5, 0.975]) AS q, avg(CAST(value > last_count AS INTEGER)) AS prob_rise
  FROM f JOIN m USING (run_id, idx) LEFT JOIN h USING (run_id) WHERE NOT isnan(value) GROUP BY run_id
)
SELECT b.county, run_id, last_date, last_count, ww_date, log_conc, rt, prob_growing, hosp_start + m.idx - 1 AS forecast_date,
       q[1] AS low, q[2] AS mid, q[3] AS high, prob_rise
FROM b LEFT JOIN h USING (run_id) LEFT JOIN c USING (run_id) LEFT JOIN r USING (run_id) LEFT JOIN m USING (run_id) LEFT JOIN q USING (run_id)
"""


def launch_data_vintages_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The wastewater series each launch could see, beside today's."""
    runs = read_table(spark, table_dir, "model_runs")
    lab = read_wastewater_feed(covid_scan_filter(read_table(spark, table_dir, "lab_results")))
    return launch_data_vintages(lab, common.crosswalk(spark, table_dir), runs, run_windows(common.hospital(spark, table_dir), runs))


LAUNCH_DATA_VINTAGES_SQL = f"""
WITH {DAILY_CTE},
w AS (SELECT r.run_id, r.county, submitted_at, ww_start, ww_end FROM ({RUN_WINDOW_RESOLUTION_SQL}) r JOIN model_runs USING (run_id)),
s AS (SELECT county, date, ingested_at, pcr_target_avg_conc, population_served FROM cs
      UNION ALL SELECT 'California', date, ingested_at, pcr_target_avg_conc, population_served FROM cs),
t AS (
  SELECT w.run_id, w.county, s.date, {WEIGHTED_MEAN} AS mean FROM w JOIN s USING (county)
  WHERE s.ingested_at <= w.submitted_at AND s.date BETWEEN ww_start AND ww_end GROUP BY ALL
),
a AS (SELECT run_id, date, county, mean AS conc_then FROM t WHERE mean > 0 AND NOT isnan(mean)),
b AS (SELECT run_id, date, county, avg_weighted_conc AS conc_now FROM w JOIN wwt USING (county) WHERE date BETWEEN ww_start AND ww_end)
SELECT run_id, date, county, conc_then, conc_now, coalesce(abs(conc_then - conc_now) > 1e-6 * conc_now, true) AS revised
FROM a FULL JOIN b USING (run_id, date, county)
"""


def lag_aware_trend_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """One growth rate per county and week, after moving wastewater later by the county's own delay."""
    daily = hospital_daily(common.hospital(spark, table_dir))
    spans = common.stored(fc.county_spans(daily))
    points = common.stored(fc.trend_points(daily, wastewater_frame(spark, table_dir), spans))
    delays = common.stored(county_delays(points, spans))
    weeks = fc.fit_weeks(spans)
    trend = fc.fit_trend(weeks, fc.signal_fits(fc.window_points(moved_points(points, delays), weeks)))
    return trend.join(delays, "county").select(
        "county", "week", "change_time", "window_end", "delay", "signals", "n_points", "growth_rate")


LAG_AWARE_TREND_SQL = f"""
WITH {TREND_CTE},
near AS (SELECT county, t + range AS at, median(y) AS s FROM pts, range(-3, 4) WHERE signal = 'hosp' GROUP BY ALL),
pair AS (
  SELECT pts.county, range AS lag, y, s FROM pts JOIN span USING (county), range(0, {MAX_DELAY + 1}), near
  WHERE signal = 'ww' AND pts.t <= span.T - {MAX_DELAY} AND near.county = pts.county AND near.at = pts.t + range
),
cor AS (
  SELECT county, lag, count(*) AS n, CASE WHEN min(y) < max(y) AND min(s) < max(s) THEN corr(y, s) ELSE 0 END AS r
  FROM pair GROUP BY ALL
),
least AS (SELECT county, min(n) AS m FROM cor GROUP BY county HAVING count(*) = {MAX_DELAY + 1} AND min(n) >= 3),
own AS (SELECT county, lag, m * r AS score FROM cor JOIN least USING (county)),
shared AS (SELECT lag, avg(score) AS score FROM own GROUP BY lag),
total AS (
  SELECT span.county, range AS lag, coalesce(own.score, 0) + coalesce(shared.score, 0) AS score
  FROM span CROSS JOIN range(0, {MAX_DELAY + 1}) LEFT JOIN own ON own.county = span.county AND own.lag = range
  LEFT JOIN shared ON shared.lag = range
),
delays AS (
  SELECT county, CAST(min(lag) AS INTEGER) AS delay FROM total JOIN (SELECT county, max(score) AS best FROM total GROUP BY county) USING (county)
  WHERE score >= best - 1e-9 GROUP BY county
),
moved AS (SELECT county, signal, CASE WHEN signal = 'ww' THEN t + delay ELSE t END AS t, y FROM pts JOIN delays USING (county)),
fits AS (
  SELECT wk.county, wk.week, p.signal, count(*) AS n, regr_sxx(p.y, p.t) AS sxx, regr_sxy(p.y, p.t) AS sxy
  FROM wk JOIN moved p ON p.county = wk.county AND p.t BETWEEN wk.window_end - 27 AND wk.window_end GROUP BY ALL
),
joint AS (
  SELECT county, week, CAST(count(*) AS INTEGER) AS signals, CAST(sum(n) AS INTEGER) AS n_points, sum(sxx) AS sxx, sum(sxy) AS sxy
  FROM fits WHERE n >= 3 GROUP BY ALL
)
SELECT wk.county, wk.week, wk.change_time, wk.window_end, delay, coalesce(signals, 0) AS signals, coalesce(n_points, 0) AS n_points,
       CASE WHEN sxx <> 0 THEN sxy / sxx END AS growth_rate
FROM wk JOIN delays USING (county) LEFT JOIN joint USING (county, week)
"""


def turning_points_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Phases of steady growth or decline of both signals per county, with the peaks and troughs between them."""
    return turning_points(smoothed_signals(hospital_daily(common.hospital(spark, table_dir)), wastewater_frame(spark, table_dir)))
