"""Model output and launch bookkeeping as jobs: long and wide draw layouts,
forecast and nowcast slices, diagnostic tables, completeness checks and the
run table's latest and restarted launches.

Draws are read in long form, one row per run, output, draw and name.  Every
job aggregates per run (and name or index), so work grows with the number
of runs and draws and no run is gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sewercast.operators import draws as dr
from sewercast.operators import runs as rn
from sewercast.operators.scores import forecast_scores
from sewercast.plans.common import stored
from sewercast.plans.datapull import DAILY_HOSPITALIZATIONS_SQL, daily_hospitalizations_job
from sewercast.plans.series import (
    RUN_MODEL_INPUTS_SQL, RUN_WINDOW_RESOLUTION_SQL, run_model_inputs_job, run_window_resolution_job,
)
from sewercast.sources.tables import read_table


def _draws(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "model_draws")


def _runs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "model_runs")


# Unique draw rows of finished runs, with the run's county and horizon.
FINISHED_DRAWS_CTE = """
fd AS (
  SELECT d.*, r.county, r.forecast_horizon,
         split_part(d.name, '[', 1) AS variable,
         TRY_CAST(regexp_extract(d.name, '\\[([0-9]+)\\]', 1) AS INTEGER) AS idx
  FROM (SELECT DISTINCT run_id, output, draw, name, value FROM model_draws) d
  JOIN model_runs r ON r.run_id = d.run_id
  WHERE r.status = 'finished'
)"""


def draws_to_long_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every draw row with its name split into a variable and an index."""
    return dr.draws_to_long(_draws(spark, table_dir))


DRAWS_TO_LONG_SQL = """
SELECT run_id, output, draw, split_part(name, '[', 1) AS variable,
       TRY_CAST(regexp_extract(name, '\\[([0-9]+)\\]', 1) AS INTEGER) AS idx, value
FROM model_draws
"""


def draws_to_wide_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per run, output and draw with names in numeric index order."""
    return dr.draws_to_wide(_draws(spark, table_dir))


DRAWS_TO_WIDE_SQL = """
WITH u AS (SELECT DISTINCT run_id, output, draw, name, value FROM model_draws),
nm AS (
  SELECT run_id, output, name, split_part(name, '[', 1) AS v,
         TRY_CAST(regexp_extract(name, '\\[([0-9]+)\\]', 1) AS INTEGER) AS i
  FROM (SELECT DISTINCT run_id, output, name FROM u)
),
pos AS (
  SELECT run_id, output, name,
         row_number() OVER (PARTITION BY run_id, output ORDER BY v, i NULLS FIRST, name) AS p
  FROM nm
),
dn AS (SELECT DISTINCT run_id, output, draw FROM u),
cell AS (SELECT run_id, output, draw, name, min(value) AS value FROM u GROUP BY ALL),
grid AS (
  SELECT dn.run_id, dn.output, dn.draw, pos.name, pos.p, cell.value
  FROM dn JOIN pos ON dn.run_id = pos.run_id AND dn.output = pos.output
  LEFT JOIN cell ON cell.run_id = dn.run_id AND cell.output = dn.output AND cell.draw = dn.draw
                AND cell.name = pos.name
)
SELECT run_id, output, draw, list(name ORDER BY p) AS names, list(value ORDER BY p) AS "values"
FROM grid GROUP BY run_id, output, draw
"""


def select_variable_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Draw rows whose name contains ``data_hosp``."""
    return dr.select_variable(_draws(spark, table_dir), "data_hosp")


SELECT_VARIABLE_SQL = """
SELECT run_id, output, draw, name, value FROM model_draws WHERE contains(name, 'data_hosp')
"""


def forecast_only_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Finished runs' hospitalization draws of the forecast days only."""
    return dr.forecast_only(_draws(spark, table_dir), _runs(spark, table_dir))


FORECAST_ONLY_SQL = f"""
WITH {FINISHED_DRAWS_CTE},
h AS (SELECT * FROM fd WHERE output = 'pp' AND variable = 'data_hosp' AND idx IS NOT NULL),
t AS (SELECT run_id, max(idx) - any_value(forecast_horizon) AS t FROM h GROUP BY run_id)
SELECT h.run_id, h.county, h.draw, h.idx, h.value
FROM h JOIN t USING (run_id)
WHERE h.idx > t.t AND h.idx <= t.t + h.forecast_horizon
"""


def drop_initial_rt_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Finished runs' weekly reproduction-number draws without the first week."""
    return dr.drop_initial_rt(_draws(spark, table_dir), _runs(spark, table_dir))


DROP_INITIAL_RT_SQL = f"""
WITH {FINISHED_DRAWS_CTE},
g AS (SELECT * FROM fd WHERE output = 'gq' AND variable = 'rt_vals' AND idx IS NOT NULL),
m AS (SELECT run_id, min(idx) AS m FROM g GROUP BY run_id)
SELECT g.run_id, g.county, g.draw, g.idx, g.value FROM g JOIN m USING (run_id) WHERE g.idx <> m.m
"""


def quantile_bands_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median and 80 and 95 percent bands per run, variable and index."""
    return dr.quantile_bands(_draws(spark, table_dir), _runs(spark, table_dir))


QUANTILE_BANDS_SQL = f"""
WITH {FINISHED_DRAWS_CTE},
q AS (
  SELECT run_id, variable, idx, count(*) AS n,
         quantile_cont(value, [0.025, 0.1, 0.5, 0.9, 0.975]) AS qs
  FROM fd WHERE idx IS NOT NULL AND NOT isnan(value) GROUP BY run_id, variable, idx
)
SELECT run_id, variable, idx, n, qs[1] AS q025, qs[2] AS q10, qs[3] AS q50, qs[4] AS q90, qs[5] AS q975 FROM q
"""


def predicted_vs_observed_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hospitalization bands beside each run's observed counts."""
    bands = quantile_bands_job(spark, table_dir)
    return dr.predicted_vs_observed(bands, run_model_inputs_job(spark, table_dir))


PREDICTED_VS_OBSERVED_SQL = f"""
WITH b AS ({QUANTILE_BANDS_SQL}),
mi AS ({RUN_MODEL_INPUTS_SQL}),
obs AS (
  SELECT run_id, unnest(obstimes_hosp) AS idx, unnest(data_hosp) AS observed FROM mi
)
SELECT b.run_id, b.idx, CAST(obs.observed AS BIGINT) AS observed, b.q025, b.q50, b.q975,
       (b.q025 <= obs.observed AND obs.observed <= b.q975) AS inside_95
FROM b LEFT JOIN obs ON obs.run_id = b.run_id AND obs.idx = b.idx
WHERE b.variable = 'data_hosp'
"""


def parameter_summary_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean, spread and quantiles of each scalar parameter per run."""
    return dr.parameter_summary(_draws(spark, table_dir), _runs(spark, table_dir))


PARAMETER_SUMMARY_SQL = f"""
WITH {FINISHED_DRAWS_CTE},
q AS (
  SELECT run_id, name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
         quantile_cont(value, [0.025, 0.5, 0.975]) AS qs
  FROM fd WHERE output = 'samples' AND NOT isnan(value) GROUP BY run_id, name
)
SELECT run_id, name, n, mean, sd, qs[1] AS q025, qs[2] AS q50, qs[3] AS q975 FROM q
"""


def trace_table_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each parameter's value by draw and its running mean."""
    return dr.trace_table(_draws(spark, table_dir), _runs(spark, table_dir))


TRACE_TABLE_SQL = f"""
WITH {FINISHED_DRAWS_CTE}
SELECT run_id, name, draw, value,
       avg(CASE WHEN NOT isnan(value) THEN value END)
         OVER (PARTITION BY run_id, name ORDER BY draw ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_mean
FROM fd WHERE output = 'samples'
"""


def draw_completeness_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and output, whether all draws and names were written once."""
    return rn.draw_completeness(_draws(spark, table_dir), _runs(spark, table_dir))


DRAW_COMPLETENESS_SQL = """
WITH o(output) AS (VALUES ('pp'), ('gq'), ('samples')),
d AS (
  SELECT run_id, output, count(*) AS rows,
         count(DISTINCT (draw, name, value)) AS distinct_rows,
         CAST(count(DISTINCT draw) AS INTEGER) AS draws, CAST(count(DISTINCT name) AS INTEGER) AS names
  FROM model_draws GROUP BY run_id, output
)
SELECT r.run_id, o.output, coalesce(d.rows, 0) AS rows,
       coalesce(d.rows, 0) - coalesce(d.distinct_rows, 0) AS repeated_rows,
       coalesce(d.draws, 0) AS draws, coalesce(d.names, 0) AS names,
       (r.status = 'finished' AND coalesce(d.draws, 0) = r.n_samples AND coalesce(d.names, 0) > 0
        AND coalesce(d.distinct_rows, 0) = coalesce(d.draws, 0) * coalesce(d.names, 0)) AS complete
FROM model_runs r CROSS JOIN o
LEFT JOIN d ON d.run_id = r.run_id AND d.output = o.output
"""


def latest_run_per_county_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each county's most recent finished launch."""
    return rn.latest_run_per_county(_runs(spark, table_dir))


LATEST_RUN_PER_COUNTY_SQL = """
WITH f AS (
  SELECT county, run_id, submitted_at, start_date, end_date,
         row_number() OVER (PARTITION BY county ORDER BY submitted_at DESC, run_id DESC) AS rk
  FROM model_runs WHERE status = 'finished'
),
c AS (SELECT county, count(*) AS runs FROM model_runs GROUP BY county)
SELECT c.county, c.runs, f.run_id, f.submitted_at, f.start_date, f.end_date
FROM c JOIN f ON f.county = c.county AND f.rk = 1
"""


def forecast_scores_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each finished run's forecast days scored against the counts reported later."""
    return forecast_scores(stored(forecast_only_job(spark, table_dir)), _runs(spark, table_dir),
                           run_window_resolution_job(spark, table_dir), daily_hospitalizations_job(spark, table_dir))


FORECAST_SCORES_SQL = f"""
WITH f AS ({FORECAST_ONLY_SQL}), w AS ({RUN_WINDOW_RESOLUTION_SQL}), h AS ({DAILY_HOSPITALIZATIONS_SQL}),
t AS (
  SELECT run_id, w.county, hosp_start, max(idx) - any_value(forecast_horizon) AS t
  FROM f JOIN model_runs r USING (run_id) JOIN w USING (run_id) GROUP BY run_id, w.county, hosp_start
),
l AS (
  SELECT run_id, arg_max(hospitalizations, date) AS last FROM t JOIN h ON h.county = t.county
  WHERE hospitalizations IS NOT NULL AND date BETWEEN hosp_start AND hosp_start + CAST(t - 1 AS INTEGER) GROUP BY run_id
),
x AS (SELECT run_id, idx, value FROM f WHERE NOT isnan(value)),
p AS (SELECT a.run_id, a.idx, avg(abs(a.value - b.value)) / 2 AS spread FROM x a JOIN x b USING (run_id, idx) GROUP BY a.run_id, a.idx),
d AS (SELECT DISTINCT run_id, county, idx FROM f),
o AS (
  SELECT d.*, CAST(idx - t AS INTEGER) AS ahead, hosp_start + idx - 1 AS date, h.hospitalizations AS observed, last
  FROM d JOIN t USING (run_id) LEFT JOIN h ON h.county = d.county AND h.date = hosp_start + idx - 1 LEFT JOIN l USING (run_id)
),
s AS (
  SELECT run_id, idx, count(*) AS n, quantile_cont(value, [0.025, 0.5, 0.975]) AS q, avg(abs(value - observed)) AS off
  FROM x JOIN o USING (run_id, idx) GROUP BY run_id, idx
)
SELECT run_id, idx, county, ahead, date, coalesce(n, 0) AS n, observed, q[2] AS median, q[1] AS q025, q[3] AS q975,
       abs(q[2] - observed) AS abs_error, observed BETWEEN q[1] - 1e-6 AND q[3] + 1e-6 AS inside_95,
       off - spread AS crps, abs(last - observed) AS last_error
FROM o LEFT JOIN s USING (run_id, idx) LEFT JOIN p USING (run_id, idx)
"""
