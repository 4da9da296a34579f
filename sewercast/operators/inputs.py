"""Model inputs for every county or launch in one job.

A launch is a county with an optional date window.  Where the original
workflow started one process per county, here ``county`` (or a launch key) is
a grouping key: each county's series become date-ordered arrays in one
aggregation.  An array holds one element per observed day, so its size is
bounded by the calendar, not by data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sewercast.functions.dates import parse_iso_date
from sewercast.operators.joins import broadcast_if_bounded, materialized_rows
from sewercast.operators.series import hospital_daily, hospital_date_bounds

# Initial-state rule: from the first hospital count H, the total infected is
# H / 1.5 * 5, a quarter of it infectious and the rest exposed.
INFECTIOUS_SHARE = 1 / 4
CHANGE_POINT_STEP = 7

# Prior (mean, sd) pairs of the model parameters that do not depend on the
# data, in the model's order.  Means are on the log or logit scale.
FIXED_PRIORS = (
    ("gamma", math.log(1 / 2), 0.04),
    ("nu", math.log(1 / 6), 0.04),
    ("epsilon", math.log(1 / 6), 0.04),
    ("rho_gene", math.log(50), 0.5),
    ("sigma_ww", math.log(0.44), 0.05),
    ("sigma_hosp", math.log(130.0), 0.01),
    ("Rt_init", math.log(1.1), 0.1),
    ("sigma_Rt", -3.0, 0.2),
    ("w_init", math.log(0.03 / 0.97), 0.5),
    ("sigma_w", -3.5, 0.2),
)
# Standard deviation of the three data-based initial-state priors.
INIT_PRIOR_SD = 0.2

INPUT_ARRAYS = ("data_hosp", "obstimes_hosp", "data_wastewater", "obstimes_wastewater")
INIT_COLUMNS = ("log_E_init_mean", "log_I_init_mean", "log_H_init_mean")


def change_points(n: Column, step: int = CHANGE_POINT_STEP) -> Column:
    """Indices 1, 1 + step, ... up to ``n``; empty when ``n`` is below 1."""
    return F.when(n >= 1, F.sequence(F.lit(1), n.cast("int"), F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def initial_state(h: Column) -> list[Column]:
    """Log means of the exposed, infectious and hospitalized compartments
    from the first count ``h``; all null when ``h`` is null or not above 0."""
    total = h / 1.5 * 5
    infectious = total * INFECTIOUS_SHARE
    exposed = total - infectious
    ok = h.isNotNull() & (h > 0)
    return [
        F.when(ok, F.ln(exposed)).alias("log_E_init_mean"),
        F.when(ok, F.ln(infectious)).alias("log_I_init_mean"),
        F.when(ok, F.ln(h.cast("double"))).alias("log_H_init_mean"),
    ]


def _sorted_values(date: str, value: str, index: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(F.col(date), F.col(value).alias("v"), F.col(index).alias("t"))))


def resolve_launches(hosp: DataFrame, launches: DataFrame) -> DataFrame:
    """Resolve each launch's hospital window.

    ``launches`` has ``launch_id``, ``county``, ``start_date`` and
    ``end_date`` (ISO text or dates, null for absent).  Absent bounds take
    the whole hospital table's first and last dates.
    """
    lo, hi = hospital_date_bounds(hosp)
    return launches.select(
        "launch_id", "county",
        parse_iso_date(F.col("start_date").cast("string")).alias("given_start"),
        parse_iso_date(F.col("end_date").cast("string")).alias("given_end"),
    ).withColumn("hosp_start", F.coalesce("given_start", lo)).withColumn("hosp_end", F.coalesce("given_end", hi))


def run_windows(hosp: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's hospital and wastewater windows, absent bounds filled from
    the data, with the hospital days found there and ``last_obstime``, the
    day index of the last one.  What has no data is null; the run stays."""
    launches = runs.select(F.col("run_id").alias("launch_id"), "county", "start_date", "end_date")
    resolved = resolve_launches(hosp, launches)
    in_window = hospital_daily(hosp).join(broadcast_if_bounded(resolved), "county", "inner").where(
        F.col("date").between(F.col("hosp_start"), F.col("hosp_end")))
    per_run = in_window.groupBy("launch_id").agg(
        F.count(F.lit(1)).alias("hosp_days"), F.min("date").alias("first_obs"), F.max("date").alias("last_obs"))
    return resolved.join(per_run, "launch_id", "left").select(
        F.col("launch_id").alias("run_id"), "county", "hosp_start", "hosp_end",
        F.coalesce("hosp_days", F.lit(0)).alias("hosp_days"), "first_obs", "last_obs",
        F.coalesce("given_start", "first_obs").alias("ww_start"),
        F.coalesce("given_end", "last_obs").alias("ww_end"),
        (F.datediff("last_obs", "hosp_start") + 1).cast("int").alias("last_obstime"),
    )


def launch_hospital_series(hosp: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each launch's windowed, day-indexed hospital rows.

    Equi-join on county with the window as a range condition; a county's
    days meet only its own launches.
    """
    daily = hospital_daily(hosp)
    joined = daily.join(broadcast_if_bounded(resolved), "county", "inner").where(
        F.col("date").between(F.col("hosp_start"), F.col("hosp_end")))
    return joined.select(
        "launch_id", "county", "date", "hospitalizations", "given_start", "given_end",
        (F.datediff("date", "hosp_start") + 1).cast("int").alias("obstimes_hosp"),
    )


def launch_inputs(hosp: DataFrame, ww: DataFrame, launches: DataFrame,
                  shared_origin: bool = False, span: str = "rows") -> DataFrame:
    """Model inputs per launch: arrays, change points and initial state.

    The hospital series is windowed by the launch's bounds.  The wastewater
    series runs from the given start (else the county's first hospital date
    in the window) to the given end (else its last), indexed from that start.
    A launch whose county has no hospital rows in its window gives no row.

    ``shared_origin`` indexes the hospital series from that same start, so a
    date has one index in both series.  ``span`` bounds the weekly change
    points by the larger row count (``"rows"``) or the larger last index
    (``"index"``).
    """
    if span not in ("rows", "index"):
        raise ValueError(f"span must be 'rows' or 'index', not {span!r}")
    resolved = resolve_launches(hosp, launches)
    hs = launch_hospital_series(hosp, resolved)
    # One row per launch, read three times (size check, window join, final
    # join): stored once so the hospital side is computed once.
    hosp_arrays = materialized_rows(hs.groupBy("launch_id", "county", "given_start", "given_end").agg(
        _sorted_values("date", "hospitalizations", "obstimes_hosp").alias("_h"),
        F.min("date").alias("first_obs"),
        F.max("date").alias("last_obs"),
    ))
    windows = hosp_arrays.select(
        "launch_id", "county",
        F.coalesce("given_start", "first_obs").alias("ww_start"),
        F.coalesce("given_end", "last_obs").alias("ww_end"),
    )
    ww_rows = ww.select("county", "date", "log_conc").join(broadcast_if_bounded(windows), "county", "inner").where(
        F.col("date").between(F.col("ww_start"), F.col("ww_end")))
    ww_arrays = ww_rows.withColumn("obstimes_wastewater", (F.datediff("date", "ww_start") + 1).cast("int")).groupBy(
        "launch_id").agg(_sorted_values("date", "log_conc", "obstimes_wastewater").alias("_w"))
    both = hosp_arrays.join(ww_arrays, "launch_id", "left")
    if shared_origin:
        origin = F.coalesce(F.col("given_start"), F.col("first_obs"))
        both = both.withColumn("_h", F.transform("_h", lambda s: s.withField(
            "t", (F.datediff(s["date"], origin) + 1).cast("int"))))
    w = F.coalesce(F.col("_w"), F.array().cast("array<struct<date:date,v:double,t:int>>"))
    arrays = both.select(
        "launch_id", "county",
        F.transform("_h", lambda s: s["v"]).alias("data_hosp"),
        F.transform("_h", lambda s: s["t"]).alias("obstimes_hosp"),
        F.transform(w, lambda s: s["v"]).alias("data_wastewater"),
        F.transform(w, lambda s: s["t"]).alias("obstimes_wastewater"),
    )
    if span == "rows":
        max_len = F.greatest(F.size("data_hosp"), F.size("data_wastewater"))
    else:
        max_len = F.coalesce(F.greatest(F.array_max("obstimes_hosp"), F.array_max("obstimes_wastewater")), F.lit(0))
    return arrays.select(
        "launch_id", "county", *INPUT_ARRAYS,
        change_points(max_len).alias("param_change_times"),
        *initial_state(F.col("data_hosp")[0]),
    )


def county_launches(hosp: DataFrame) -> DataFrame:
    """One launch per county of the hospital table, with no given bounds."""
    counties = hosp.where(F.col("county").isNotNull() & F.col("date").isNotNull()).select("county").distinct()
    return counties.select(
        F.col("county").alias("launch_id"), "county",
        F.lit(None).cast("string").alias("start_date"), F.lit(None).cast("string").alias("end_date"),
    )


def model_inputs(hosp: DataFrame, ww: DataFrame, shared_origin: bool = False, span: str = "rows") -> DataFrame:
    """One model-ready row per county with default bounds.

    Hospital day 1 is the earliest date of any county; each county's
    wastewater series runs between its own first and last hospital dates
    and is indexed from its first, so one date can carry two indices.
    """
    return launch_inputs(hosp, ww, county_launches(hosp), shared_origin, span).drop("launch_id")


def run_model_inputs(hosp: DataFrame, ww: DataFrame, runs: DataFrame,
                     shared_origin: bool = False, span: str = "rows") -> DataFrame:
    """Model inputs for every launch in the run table, each with its own
    county and window, in a single job."""
    launches = runs.select(F.col("run_id").alias("launch_id"), "county", "start_date", "end_date")
    return launch_inputs(hosp, ww, launches, shared_origin, span).withColumnRenamed("launch_id", "run_id")


def series_arrays(inputs: DataFrame) -> DataFrame:
    """The four date-ordered vectors of each county."""
    return inputs.select("county", *INPUT_ARRAYS)


def series_length(inputs: DataFrame, span: str = "rows") -> DataFrame:
    """Lengths of the two series and the span that bounds the change points.

    ``span="rows"``: the larger row count, which stops early when days are
    missing.  ``span="index"``: the larger last day index of either series.
    """
    if span == "rows":
        longest = F.greatest(F.size("data_hosp"), F.size("data_wastewater"))
    elif span == "index":
        longest = F.coalesce(F.greatest(F.array_max("obstimes_hosp"), F.array_max("obstimes_wastewater")), F.lit(0))
    else:
        raise ValueError(f"span must be 'rows' or 'index', not {span!r}")
    return inputs.select(
        "county",
        F.size("data_hosp").alias("hosp_rows"),
        F.size("data_wastewater").alias("ww_rows"),
        longest.cast("int").alias("max_obstime"),
    )


def change_point_table(inputs: DataFrame) -> DataFrame:
    """Change times from the row count and, alternatively, from the last index."""
    max_rows = F.greatest(F.size("data_hosp"), F.size("data_wastewater"))
    last_index = F.array_max("obstimes_hosp")
    return inputs.select(
        "county",
        change_points(max_rows).alias("by_rows"),
        change_points(F.coalesce(last_index, F.lit(0))).alias("by_index"),
    )


def initial_state_table(first_obs: DataFrame) -> DataFrame:
    """Initial-state log means from each county's first count ``H``."""
    h = F.col("H")
    return first_obs.select("county", "first_date", h.cast("long").alias("H"), *initial_state(h))


def prior_table(init: DataFrame) -> DataFrame:
    """The thirteen prior (mean, sd) pairs per county, three from its data."""
    entries = [
        F.struct(F.lit("E_init").alias("param"), F.col("log_E_init_mean").alias("mean"), F.lit(INIT_PRIOR_SD).alias("sd")),
        F.struct(F.lit("I_init").alias("param"), F.col("log_I_init_mean").alias("mean"), F.lit(INIT_PRIOR_SD).alias("sd")),
        F.struct(F.lit("H_init").alias("param"), F.col("log_H_init_mean").alias("mean"), F.lit(INIT_PRIOR_SD).alias("sd")),
    ] + [
        F.struct(F.lit(name).alias("param"), F.lit(mean).alias("mean"), F.lit(sd).alias("sd"))
        for name, mean, sd in FIXED_PRIORS
    ]
    return init.select("county", F.inline(F.array(*entries)))
