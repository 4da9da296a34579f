"""Model output in long form: one row per run, output table, draw and name.

Names look like ``data_hosp[65]`` (a variable and a day or week index) or
are scalar parameter names.  Everything here keeps the long layout and only
pivots at the very end, so the width of a run (days plus horizon) never
becomes a schema.  Aggregates group by run and name, whose size is the
number of draws a run keeps; per-run figures are small aggregates joined
back with a checked broadcast, never windows over a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DRAW_COLUMNS = ("run_id", "output", "draw", "name", "value")
BAND_LEVELS = (0.025, 0.1, 0.5, 0.9, 0.975)
BAND_COLUMNS = ("q025", "q10", "q50", "q90", "q975")


def variable_of(name: Column | str) -> Column:
    """Text before the first ``[``, or the whole scalar name."""
    n = F.col(name) if isinstance(name, str) else name
    return F.substring_index(n, "[", 1)


def index_of(name: Column | str) -> Column:
    """The whole number between ``[`` and ``]``; null for a scalar name."""
    n = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(n, r"\[([0-9]+)\]", 1).try_cast("int")


def draws_to_long(draws: DataFrame) -> DataFrame:
    """Split each name into ``variable`` and a numeric ``idx``."""
    return draws.select("run_id", "output", "draw", variable_of("name").alias("variable"),
                        index_of("name").alias("idx"), "value")


def unique_draws(draws: DataFrame) -> DataFrame:
    """Model output with exact repeated rows counted once."""
    return draws.select(*DRAW_COLUMNS).distinct()


def finished_run_draws(draws: DataFrame, runs: DataFrame) -> DataFrame:
    """Unique draw rows of finished runs, with the run's county and horizon.

    Rows of other runs go before repeats are looked for."""
    finished = runs.where(F.col("status") == "finished").select("run_id", "county", "forecast_horizon")
    return draws.select(*DRAW_COLUMNS).join(finished, "run_id", "inner").distinct()


def select_variable(draws: DataFrame, text: str) -> DataFrame:
    """Rows whose name contains ``text`` (case-sensitive); none if no match."""
    return draws.where(F.col("name").contains(text))


def indexed(draws: DataFrame, output: str, variable: str) -> DataFrame:
    """Rows of one output and variable, with their numeric index."""
    return (draws.where((F.col("output") == output) & (variable_of("name") == variable))
            .withColumn("idx", index_of("name")).where(F.col("idx").isNotNull()))


def forecast_only(draws: DataFrame, runs: DataFrame, variable: str = "data_hosp") -> DataFrame:
    """Predictive draws of the forecast days: index above ``T`` and at most
    ``T + horizon``, where ``T`` is the run's largest index minus its horizon.
    Chosen by the number, not by column position."""
    rows = indexed(finished_run_draws(draws, runs), "pp", variable)
    last = rows.groupBy("run_id").agg(F.max("idx").alias("_max_idx"))
    with_t = rows.join(last, "run_id", "inner").withColumn(
        "_t", F.col("_max_idx") - F.col("forecast_horizon"))
    kept = with_t.where((F.col("idx") > F.col("_t")) & (F.col("idx") <= F.col("_t") + F.col("forecast_horizon")))
    return kept.select("run_id", "county", "draw", "idx", "value")


def drop_initial_rt(draws: DataFrame, runs: DataFrame, variable: str = "rt_vals") -> DataFrame:
    """Weekly reproduction-number draws without each run's smallest index."""
    rows = indexed(finished_run_draws(draws, runs), "gq", variable)
    first = rows.groupBy("run_id").agg(F.min("idx").alias("_min_idx"))
    kept = rows.join(first, "run_id", "inner").where(F.col("idx") != F.col("_min_idx"))
    return kept.select("run_id", "county", "draw", "idx", "value")


def _quantiles(value: str, levels: tuple[float, ...], names: tuple[str, ...]) -> list[Column]:
    # Exact quantiles with linear interpolation at position p * (n - 1).  A
    # group holds one value per draw of one run, bounded by the draws kept.
    qs = F.percentile(F.col(value), list(levels))
    return [qs[i].alias(n) for i, n in enumerate(names)]


def quantile_bands(draws: DataFrame, runs: DataFrame) -> DataFrame:
    """Median and central 80 and 95 percent bands per run, variable and index.
    NaN values are left out."""
    rows = finished_run_draws(draws, runs).where(~F.isnan("value"))
    long = rows.select("run_id", variable_of("name").alias("variable"), index_of("name").alias("idx"), "value")
    return long.where(F.col("idx").isNotNull()).groupBy("run_id", "variable", "idx").agg(
        F.count(F.lit(1)).alias("n"), *_quantiles("value", BAND_LEVELS, BAND_COLUMNS))


def parameter_summary(draws: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and quantiles of scalar parameters."""
    rows = finished_run_draws(draws, runs).where((F.col("output") == "samples") & ~F.isnan("value"))
    return rows.groupBy("run_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        *_quantiles("value", (0.025, 0.5, 0.975), ("q025", "q50", "q975")))


def trace_table(draws: DataFrame, runs: DataFrame) -> DataFrame:
    """Each parameter's value by draw with the running mean of its non-NaN
    values.  The window holds one run's draws of one parameter."""
    rows = finished_run_draws(draws, runs).where(F.col("output") == "samples")
    upto = Window.partitionBy("run_id", "name").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    clean = F.when(~F.isnan("value"), F.col("value"))
    return rows.select("run_id", "name", "draw", "value", F.avg(clean).over(upto).alias("running_mean"))


def predicted_vs_observed(bands: DataFrame, inputs: DataFrame) -> DataFrame:
    """Hospital bands beside the observed counts of the same run and index.

    ``inputs`` has ``run_id`` with the ``data_hosp`` and ``obstimes_hosp``
    arrays; they are exploded back to rows, one per observed day.
    """
    observed = inputs.select("run_id", F.inline(F.arrays_zip(
        F.col("obstimes_hosp").alias("idx"), F.col("data_hosp").alias("observed"))))
    hosp = bands.where(F.col("variable") == "data_hosp")
    joined = hosp.join(observed, ["run_id", "idx"], "left")
    inside = (F.col("q025") <= F.col("observed")) & (F.col("observed") <= F.col("q975"))
    return joined.select("run_id", "idx", F.col("observed").cast("bigint").alias("observed"),
                         "q025", "q50", "q975", inside.alias("inside_95"))


def draws_to_wide(draws: DataFrame) -> DataFrame:
    """One row per run, output and draw: ``names`` (all names of that run and
    output, by variable and then numeric index) and aligned ``values``, null
    where the draw lacks a name.

    The draw rows are hash-partitioned once by ``(run_id, output, draw)``;
    both aggregations after it reuse that partitioning.  The name list is a
    small aggregate per run and output.
    """
    unique = unique_draws(draws)
    names = unique.select("run_id", "output", "name").distinct().groupBy("run_id", "output").agg(
        F.sort_array(F.collect_list(F.struct(variable_of("name").alias("v"), index_of("name").alias("i"),
                                             F.col("name").alias("n")))).alias("_names"))
    names = names.select("run_id", "output", F.transform("_names", lambda s: s["n"]).alias("names"))
    per_name = (unique.repartition("run_id", "output", "draw")
                .groupBy("run_id", "output", "draw", "name").agg(F.min("value").alias("value")))
    per_draw = per_name.groupBy("run_id", "output", "draw").agg(
        F.sort_array(F.collect_list(F.struct(variable_of("name").alias("v"), index_of("name").alias("i"),
                                             F.col("name").alias("n"), "value"))).alias("_sorted"))
    wide = per_draw.join(names, ["run_id", "output"], "inner")
    # A complete draw is in the order of the names already; only one that lacks some is looked up by name.
    by_name = F.map_from_entries(F.transform("_sorted", lambda s: F.struct(s["n"], s["value"])))
    values = F.when(F.size("_sorted") == F.size("names"), F.transform("_sorted", lambda s: s["value"])).otherwise(
        F.transform("names", lambda n: by_name[n]))
    return wide.select("run_id", "output", "draw", "names", values.alias("values"))
