"""Wastewater operators: crosswalk join, sample selection, population
weighting at county and statewide level, county ids and calendar columns.

Scale notes.  Lab results are the only large input.  They meet the plant
crosswalk in a broadcast hash join (no shuffle of the facts), and the county
and statewide levels are computed in one grouping-sets aggregation whose
partial aggregates are combined map-side, so only one small shuffle of
``(level, county, date)`` partial sums crosses the network however skewed the
plants are.  Everything after that works on the daily table, whose size is
counties times days and does not grow with the number of lab results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sewercast.functions.aggregates import all_present
from sewercast.functions.dates import epiweek, relative_week, yearday
from sewercast.functions.numbers import log_positive
from sewercast.operators.joins import broadcast_if_bounded, materialized_dimension

# Pathogen and gene names kept for the SARS-CoV-2 series, compared exactly
# after trimming: "N1", "n" and "SARS-CoV-2" are not kept.
COVID_TARGET = "sars-cov-2"
COVID_GENES = ("N", "n1")
# County removed from the crosswalk before joining, so it is also left out of
# the statewide mean.
EXCLUDED_COUNTIES = ("Imperial",)
# Pseudo-county label of the statewide rows.
STATEWIDE_LABEL = "California"

DAILY_COLUMNS = ("county", "date", "avg_weighted_conc", "log_conc")
HANDOFF_COLUMNS = ("county", "date", "avg_weighted_conc", "log_conc", "id",
                   "yearday", "new_time", "epiweek", "new_week")


def exclude_counties(crosswalk: DataFrame, names: tuple[str, ...] = EXCLUDED_COUNTIES) -> DataFrame:
    """Crosswalk rows with a county that is not excluded."""
    return crosswalk.where(F.col("county").isNotNull() & ~F.col("county").isin(*names))


def attach_county(samples: DataFrame, crosswalk: DataFrame,
                  excluded: tuple[str, ...] = EXCLUDED_COUNTIES) -> DataFrame:
    """Join each sample to every crosswalk row with exactly its plant name.

    Excluded and null counties are removed from the crosswalk first; samples
    from unmapped plants are dropped.  A plant listed twice yields two rows.
    The crosswalk is broadcast after a size check, so the sample side is
    never shuffled, and a hot plant costs nothing extra.
    """
    xw = exclude_counties(crosswalk, excluded).select("wwtp_name", "sewershed_code", "county")
    return samples.join(broadcast_if_bounded(xw), "wwtp_name", "inner")


def is_covid_sample(target: Column | str = "pcr_target", gene: Column | str = "pcr_gene_target") -> Column:
    """Pathogen exactly ``sars-cov-2`` and gene exactly ``N`` or ``n1``."""
    t = F.col(target) if isinstance(target, str) else target
    g = F.col(gene) if isinstance(gene, str) else gene
    return (t == COVID_TARGET) & g.isin(*COVID_GENES)


def covid_scan_filter(lab_raw: DataFrame) -> DataFrame:
    """Raw lab rows that can still be SARS-CoV-2 samples, before cleaning.

    Implied by the exact test on trimmed text, so it drops nothing the
    sample filter would keep; stated on the raw columns it reaches the
    Parquet scan, which can skip row groups whose dictionary lacks the
    pathogen name.
    """
    return lab_raw.where(F.col("pcr_target").contains(COVID_TARGET) & F.col("pcr_gene_target").isNotNull())


def covid_samples(lab: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """SARS-CoV-2 N-gene samples with county and a parsed date.

    ``lab`` is the output of ``read_wastewater_feed``.  Rows with no date are
    dropped; repeats, corrections and missing numbers all stay.
    """
    kept = lab.where(is_covid_sample() & F.col("date").isNotNull())
    joined = attach_county(kept, crosswalk)
    return joined.select("result_id", "wwtp_name", "county", "date", "pcr_target",
                         "pcr_gene_target", "pcr_target_avg_conc", "population_served")


def _weights(samples: DataFrame, keys: list[str]) -> DataFrame:
    # Group totals by aggregation (partial sums combined map-side), then a
    # broadcast join back to the samples: the large side is not shuffled, and
    # a busy county-day is not gathered into one window partition.
    totals = samples.groupBy(*keys).agg(
        F.when(all_present("population_served"), F.sum("population_served")).alias("total_pop")
    )
    weighted = samples.join(materialized_dimension(totals), keys, "inner")
    pop_weight = F.try_divide(F.col("population_served"), F.col("total_pop"))
    return weighted.select(
        "result_id", "county", "date", "population_served", "total_pop",
        pop_weight.alias("pop_weight"),
        (F.col("pcr_target_avg_conc") * pop_weight).alias("weighted_conc"),
    )


def county_pop_weights(samples: DataFrame) -> DataFrame:
    """Each sample's share of its county-day population and weighted value."""
    return _weights(samples, ["county", "date"])


def statewide_pop_weights(samples: DataFrame) -> DataFrame:
    """Each sample's share of the whole day's population, all counties."""
    return _weights(samples, ["date"])


def _weighted_mean_aggs(skip_nulls: bool = False) -> list[Column]:
    cp = F.col("pcr_target_avg_conc") * F.col("population_served")
    if skip_nulls:
        # Rows lacking either number leave both sums.
        mean = F.try_divide(F.sum(cp), F.sum(F.when(cp.isNotNull(), F.col("population_served"))))
        return [mean.alias("avg_weighted_conc")]
    # Null when any row lacks a concentration or a population, or the
    # population sums to zero.  Every piece is a partial aggregate.
    mean = F.when(all_present(cp), F.try_divide(F.sum(cp), F.sum("population_served")))
    return [mean.alias("avg_weighted_conc")]


def daily_weighted_conc(samples: DataFrame, statewide_label: str = STATEWIDE_LABEL,
                        skip_nulls: bool = False) -> DataFrame:
    """County-day and statewide-day weighted means in one aggregation.

    Grouping sets ``(county, date)`` and ``(date)`` expand each sample twice
    before the partial aggregate, so both levels share one scan and one
    shuffle.  The statewide level is taken over samples, not over county
    means.  Adds ``is_statewide``; no row is dropped for its value.  With
    ``skip_nulls`` a sample lacking a number is left out instead of making
    its day missing.
    """
    grouped = samples.groupingSets([["county", "date"], ["date"]], "county", "date").agg(
        *_weighted_mean_aggs(skip_nulls), F.grouping("county").alias("_state")
    )
    is_state = F.col("_state") == 1
    return grouped.select(
        F.when(is_state, F.lit(statewide_label)).otherwise(F.col("county")).alias("county"),
        "date",
        "avg_weighted_conc",
        log_positive("avg_weighted_conc").alias("log_conc"),
        is_state.alias("is_statewide"),
    )


def county_weighted_conc(samples: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Population-weighted mean concentration per county and day, with log."""
    daily = samples.groupBy("county", "date").agg(*_weighted_mean_aggs(skip_nulls))
    return daily.select("county", "date", "avg_weighted_conc",
                        log_positive("avg_weighted_conc").alias("log_conc"))


def statewide_weighted_conc(samples: DataFrame, label: str = STATEWIDE_LABEL,
                            skip_nulls: bool = False) -> DataFrame:
    """Population-weighted mean per day over all samples, as county ``label``."""
    daily = samples.groupBy("date").agg(*_weighted_mean_aggs(skip_nulls))
    return daily.select(F.lit(label).alias("county"), "date", "avg_weighted_conc",
                        log_positive("avg_weighted_conc").alias("log_conc"))


def county_ids(daily: DataFrame) -> DataFrame:
    """Number the counties from 1 in binary text order, statewide label last.

    ``daily`` carries ``is_statewide``.  The window runs over the distinct
    county labels only, a few dozen rows.
    """
    labels = daily.select("county", "is_statewide").distinct()
    order = Window.orderBy(F.col("is_statewide").asc(), F.col("county").asc())
    return labels.select("county", F.row_number().over(order).cast("int").alias("id"))


RELATIVE_DAY_MODES = ("yearday", "elapsed")


def relative_day_column(mode: str = "yearday") -> Column:
    """``new_time`` of each row within its county.

    ``yearday``: the day of the year minus the county's smallest day of the
    year, plus one; it restarts each January and may be zero or negative.
    ``elapsed``: days since the county's first date, plus one.  The window
    holds one county's days, a size set by the calendar.
    """
    by_county = Window.partitionBy("county")
    if mode == "yearday":
        yd = yearday("date")
        return (yd - F.min(yd).over(by_county) + 1).cast("int")
    if mode == "elapsed":
        return (F.datediff(F.col("date"), F.min("date").over(by_county)) + 1).cast("int")
    raise ValueError(f"mode must be one of {RELATIVE_DAY_MODES}, not {mode!r}")


def relative_day(daily: DataFrame, mode: str = "yearday") -> DataFrame:
    """Relative day and week per county, counted as ``mode`` says."""
    return daily.select(
        "county", "date",
        yearday("date").cast("int").alias("yearday"),
        relative_day_column(mode).alias("new_time"),
    ).withColumn("new_week", relative_week("new_time"))


def wastewater_table(daily: DataFrame, mode: str = "yearday") -> DataFrame:
    """The wastewater hand-off table from the daily county and statewide rows.

    Ids and the relative day (counted as ``mode`` says) are taken over all
    daily rows first; only then are days whose mean is null, NaN or not above
    zero dropped.
    """
    ids = county_ids(daily)
    enriched = (
        daily.join(broadcast_if_bounded(ids), "county", "left")
        .withColumn("yearday", yearday("date").cast("int"))
        .withColumn("new_time", relative_day_column(mode))
        .withColumn("epiweek", epiweek("date"))
        .withColumn("new_week", relative_week("new_time"))
    )
    mean = F.col("avg_weighted_conc")
    return enriched.where(mean.isNotNull() & ~F.isnan(mean) & (mean > 0)).select(*HANDOFF_COLUMNS)
