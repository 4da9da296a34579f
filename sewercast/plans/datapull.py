"""The data pull: raw feeds to the two hand-off tables, and the tables in
between, each as a job over a folder of raw tables.

The flagship job is :func:`wastewater_table_job`.  Its plan is one scan of
the lab feed with the pathogen and gene filters pushed into it, a broadcast
hash join to the plant crosswalk, one grouping-sets aggregation that yields
both the county and the statewide level with map-side partial sums, then
small windows over the counties-by-days table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.functions.dates import DAY_FIRST, ISO, MONTH_FIRST, epiweek, epiyear, rank_date_formats, yearday
from sewercast.operators import catalog as catalog_ops
from sewercast.operators import hospital as hosp_ops
from sewercast.operators import wastewater as ww_ops
from sewercast.plans import common
from sewercast.plans.sql_fragments import (
    CROSSWALK_CTE,
    DAILY_CTE,
    HOSPITAL_CTE,
    LAB_CTE,
    SAMPLES_CTE,
    WEIGHTED_MEAN,
    clean,
    dmy,
    epiweek as sql_epiweek,
    epiyear as sql_epiyear,
    log_positive,
    mdy,
    mixed_date,
    ranked_date,
    strict_int,
    decimal,
    to_count,
)
from sewercast.session import output_root
from sewercast.sources import feeds
from sewercast.sources.handoff import read_prepared, write_prepared
from sewercast.sources.tables import read_table


# ---------------------------------------------------------------- feed reads

def read_hospital_feed_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed read of the hospital feed with trimmed text and nulls."""
    return feeds.read_hospital_feed(read_table(spark, table_dir, "hosp_reports"))


READ_HOSPITAL_FEED_SQL = f"""
SELECT row_no, {clean('todays_date')} AS todays_date, {clean('county')} AS county,
       {clean('hospitalized_covid_confirmed_patients')} AS hospitalized_covid_confirmed_patients,
       {clean('hospitalized_suspected_covid_patients')} AS hospitalized_suspected_covid_patients,
       {clean('icu_covid_confirmed_patients')} AS icu_covid_confirmed_patients,
       all_hospital_beds
FROM hosp_reports
"""


def read_wastewater_feed_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed read of the lab feed with the collection date parsed."""
    return common.lab_feed(spark, table_dir)


READ_WASTEWATER_FEED_SQL = f"""
WITH {LAB_CTE}
SELECT result_id, wwtp_name, sample_collect_date, date, pcr_target, pcr_gene_target,
       pcr_target_avg_conc, population_served, ingested_at
FROM lab
"""


def read_crosswalk_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trimmed crosswalk with its county column named ``county``."""
    return common.crosswalk(spark, table_dir)


READ_CROSSWALK_SQL = f"""
WITH {CROSSWALK_CTE}
SELECT row_label, wwtp_name, sewershed_code, county FROM xw
"""


def parse_problems_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cells of both feeds whose text does not parse into its type."""
    return feeds.parse_problems(read_table(spark, table_dir, "lab_results"),
                                read_table(spark, table_dir, "hosp_reports"))


PARSE_PROBLEMS_SQL = f"""
SELECT 'lab_results' AS source, result_id AS row_key, 'sample_collect_date' AS "column",
       sample_collect_date AS actual
FROM lab_results
WHERE {clean('sample_collect_date')} IS NOT NULL AND {mixed_date('sample_collect_date')} IS NULL
UNION ALL
SELECT 'hosp_reports', row_no, 'todays_date', todays_date
FROM hosp_reports
WHERE {clean('todays_date')} IS NOT NULL AND {mdy('todays_date')} IS NULL
UNION ALL
SELECT 'hosp_reports', row_no, 'hospitalized_covid_confirmed_patients', hospitalized_covid_confirmed_patients
FROM hosp_reports
WHERE {clean('hospitalized_covid_confirmed_patients')} IS NOT NULL
  AND {decimal('hospitalized_covid_confirmed_patients')} IS NULL
"""


# ---------------------------------------------------------------- hospital

def hospital_table_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean the census feed, write the hospital hand-off table (replacing
    earlier output) and return it as written."""
    path = f"{output_root(spark)}/handoff/hospital"
    write_prepared(common.hospital(spark, table_dir), path)
    return read_prepared(spark, path, "hospital")


HOSPITAL_TABLE_SQL = f"""
WITH {HOSPITAL_CTE}
SELECT row_no, date, hospitalized_covid_patients, county FROM hosp
"""


def daily_hospitalizations_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Census per county and day, repeated reports summed."""
    return hosp_ops.daily_hospitalizations(common.hospital(spark, table_dir))


DAILY_HOSPITALIZATIONS_SQL = f"""
WITH {HOSPITAL_CTE}
SELECT county, date, reports, hospitalizations FROM hday
"""


def hospital_duplicate_reports_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """County-days reported more than once, resends told from conflicts."""
    return hosp_ops.hospital_duplicate_reports(common.hospital(spark, table_dir))


HOSPITAL_DUPLICATE_REPORTS_SQL = f"""
WITH {HOSPITAL_CTE}
SELECT county, date, count(*) AS reports,
       count(DISTINCT hospitalized_covid_patients) AS distinct_counts,
       count(*) FILTER (WHERE hospitalized_covid_patients IS NULL) AS null_counts,
       count(DISTINCT hospitalized_covid_patients) > 1 AS conflicting,
       min(row_no) AS min_row_no
FROM hosp WHERE county IS NOT NULL AND date IS NOT NULL
GROUP BY county, date HAVING count(*) > 1
"""


def hospital_count_parsing_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The confirmed count read by truncation and by a strict integer read."""
    return hosp_ops.hospital_count_parsing(read_table(spark, table_dir, "hosp_reports"))


HOSPITAL_COUNT_PARSING_SQL = f"""
SELECT row_no, hospitalized_covid_confirmed_patients AS raw,
       {to_count(clean('hospitalized_covid_confirmed_patients'))} AS count_trunc,
       {strict_int(clean('hospitalized_covid_confirmed_patients'))} AS count_strict
FROM hosp_reports
"""


# ---------------------------------------------------------------- wastewater

def attach_county_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each lab result with every county its plant maps to."""
    joined = ww_ops.attach_county(common.lab_feed(spark, table_dir), common.crosswalk(spark, table_dir))
    return joined.select("result_id", "wwtp_name", "sewershed_code", "county")


ATTACH_COUNTY_SQL = f"""
WITH {SAMPLES_CTE}
SELECT result_id, wwtp_name, sewershed_code, county FROM att
"""


def covid_samples_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """SARS-CoV-2 N-gene samples with county and date."""
    return common.samples(spark, table_dir)


COVID_SAMPLES_SQL = f"""
WITH {SAMPLES_CTE}
SELECT result_id, wwtp_name, county, date, pcr_target, pcr_gene_target,
       pcr_target_avg_conc, population_served
FROM cs
"""


def county_pop_weights_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each sample's share of its county-day population."""
    return ww_ops.county_pop_weights(common.samples(spark, table_dir))


def _pop_weights_sql(keys: str) -> str:
    return f"""
WITH {SAMPLES_CTE},
tot AS (
  SELECT {keys}, CASE WHEN count(*) = count(population_served) THEN sum(population_served) END AS total_pop
  FROM cs GROUP BY {keys}
)
SELECT cs.result_id, cs.county, cs.date, cs.population_served, tot.total_pop,
       CASE WHEN tot.total_pop <> 0 THEN cs.population_served / tot.total_pop END AS pop_weight,
       cs.pcr_target_avg_conc * (CASE WHEN tot.total_pop <> 0 THEN cs.population_served / tot.total_pop END)
         AS weighted_conc
FROM cs JOIN tot USING ({keys})
"""


COUNTY_POP_WEIGHTS_SQL = _pop_weights_sql("county, date")


def statewide_pop_weights_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each sample's share of the whole day's population, all counties."""
    return ww_ops.statewide_pop_weights(common.samples(spark, table_dir))


STATEWIDE_POP_WEIGHTS_SQL = _pop_weights_sql("date")


def county_weighted_conc_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population-weighted mean concentration per county-day, with its log."""
    return ww_ops.county_weighted_conc(common.samples(spark, table_dir))


COUNTY_WEIGHTED_CONC_SQL = f"""
WITH {SAMPLES_CTE},
cw AS (SELECT county, date, {WEIGHTED_MEAN} AS avg_weighted_conc FROM cs GROUP BY county, date)
SELECT county, date, avg_weighted_conc, {log_positive('avg_weighted_conc')} AS log_conc FROM cw
"""


def statewide_weighted_conc_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population-weighted mean per day over all samples, as ``California``."""
    return ww_ops.statewide_weighted_conc(common.samples(spark, table_dir))


STATEWIDE_WEIGHTED_CONC_SQL = f"""
WITH {SAMPLES_CTE},
sw AS (SELECT 'California' AS county, date, {WEIGHTED_MEAN} AS avg_weighted_conc FROM cs GROUP BY date)
SELECT county, date, avg_weighted_conc, {log_positive('avg_weighted_conc')} AS log_conc FROM sw
"""


def county_ids_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """County ids in binary text order, the statewide label last."""
    return ww_ops.county_ids(common.daily(spark, table_dir))


COUNTY_IDS_SQL = f"""
WITH {DAILY_CTE}
SELECT county, id FROM ids
"""


def relative_day_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Day-of-year based relative day and week per county."""
    return ww_ops.relative_day(common.daily(spark, table_dir))


RELATIVE_DAY_SQL = f"""
WITH {DAILY_CTE}
SELECT county, date, yearday, new_time, CAST(ceil(new_time / 7) AS INTEGER) AS new_week FROM ww
"""


def relative_day_elapsed_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Relative day and week per county counted in elapsed days from the
    county's first date, so a series that crosses New Year keeps counting
    up instead of restarting at the new year's first day."""
    return ww_ops.relative_day(common.daily(spark, table_dir), mode="elapsed")


RELATIVE_DAY_ELAPSED_SQL = f"""
WITH {DAILY_CTE},
el AS (
  SELECT county, date, yearday,
         CAST(date_diff('day', min(date) OVER (PARTITION BY county), date) + 1 AS INTEGER) AS new_time
  FROM ww
)
SELECT county, date, yearday, new_time, CAST(ceil(new_time / 7) AS INTEGER) AS new_week FROM el
"""


def epiweek_calendar_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Epidemiological week and year of every sample date."""
    dates = common.samples(spark, table_dir).select("date").distinct()
    return dates.select(
        "date", yearday("date").cast("int").alias("yearday"),
        epiweek("date").alias("epiweek"), epiyear("date").cast("int").alias("epiyear"),
    )


EPIWEEK_CALENDAR_SQL = f"""
WITH {SAMPLES_CTE}
SELECT date, CAST(dayofyear(date) AS INTEGER) AS yearday, {sql_epiweek('date')} AS epiweek,
       {sql_epiyear('date')} AS epiyear
FROM (SELECT DISTINCT date FROM cs)
"""


def wastewater_frame(spark: SparkSession, table_dir: str) -> DataFrame:
    """The wastewater hand-off table as a lazy DataFrame (nothing written)."""
    return ww_ops.wastewater_table(common.daily(spark, table_dir))


def wastewater_table_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flagship: the wastewater hand-off table.

    Writes the unparsable-cell report beside it, replaces any earlier
    hand-off output, and returns the table as written.
    """
    root = output_root(spark)
    parse_problems_job(spark, table_dir).write.mode("overwrite").parquet(f"{root}/parse_problems")
    path = f"{root}/handoff/wastewater"
    write_prepared(wastewater_frame(spark, table_dir), path)
    return read_prepared(spark, path, "wastewater")


WASTEWATER_TABLE_SQL = f"""
WITH {DAILY_CTE}
SELECT * FROM wwt
"""


# Collection-date formats in the order the lab feed's source reader lists
# them, which settles ties: day-first, month-first, ISO.
LISTED_DATE_FORMATS = (DAY_FIRST, MONTH_FIRST, ISO)


def ranked_date_formats(spark: SparkSession, table_dir: str) -> tuple[str, ...]:
    """The listed collection-date formats ordered by how many dates each
    parses among the lab rows of mapped plants, every pathogen included.

    One aggregate over the feed with a count per format; only the counts
    reach the driver."""
    attached = ww_ops.attach_county(common.lab_feed(spark, table_dir), common.crosswalk(spark, table_dir))
    return rank_date_formats(attached, "sample_collect_date", LISTED_DATE_FORMATS)


def wastewater_table_auto_formats_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The wastewater hand-off table with collection dates read in the format
    order the data itself favours: a date such as ``1/2/2024`` is read
    day-first when day-first fits more of the feed's dates, month-first
    otherwise, as a format-training date reader would read it.

    Lazy like ``wastewater_frame``; nothing is written."""
    formats = ranked_date_formats(spark, table_dir)
    lab = feeds.read_wastewater_feed(ww_ops.covid_scan_filter(read_table(spark, table_dir, "lab_results")), formats)
    samples = ww_ops.covid_samples(lab, common.crosswalk(spark, table_dir))
    return ww_ops.wastewater_table(common.stored(ww_ops.daily_weighted_conc(samples)))


_DAY_FIRST_WINS = "(SELECT day_first FROM format_rank)"

WASTEWATER_TABLE_AUTO_FORMATS_SQL = f"""
WITH format_rank AS (
  SELECT count({dmy('l.sample_collect_date')}) >= count({mdy('l.sample_collect_date')}) AS day_first
  FROM lab_results l JOIN sewershed_map m ON {clean('l.wwtp_name')} = {clean('m.wwtp_name')}
  WHERE {clean('m.county_address')} IS NOT NULL AND {clean('m.county_address')} <> 'Imperial'
),
{DAILY_CTE.replace(mixed_date('sample_collect_date'), ranked_date('sample_collect_date', _DAY_FIRST_WINS), 1)}
SELECT * FROM wwt
"""


def default_date_bounds_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """First and last date of each whole hand-off table."""
    from sewercast.operators.series import default_date_bounds

    return default_date_bounds(common.hospital(spark, table_dir), wastewater_frame(spark, table_dir))


DEFAULT_DATE_BOUNDS_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE}
SELECT 'hospital' AS source, min(date) AS start_date, max(date) AS end_date FROM hosp
UNION ALL
SELECT 'wastewater', min(date), max(date) FROM wwt
"""


# ---------------------------------------------------------------- catalog

def search_catalog_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hospital feed's two catalog searches, stacked."""
    return catalog_ops.search_catalog(read_table(spark, table_dir, "portal_catalog"),
                                      catalog_ops.HOSPITAL_SEARCH_TERMS)


SEARCH_CATALOG_SQL = """
SELECT t.term, c.id, c.name, c.url
FROM portal_catalog c, (VALUES ('covid-19'), ('hospitals by county')) t(term)
WHERE contains(lower(c.name), t.term)
"""


def resolve_resource_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Download addresses of the hospital and wastewater feeds."""
    return catalog_ops.resolve_feeds(read_table(spark, table_dir, "portal_catalog"))


RESOLVE_RESOURCE_SQL = """
WITH wanted(dataset, term, title) AS (VALUES
  ('hospital', 'covid-19', 'Statewide Covid-19 Hospital County Data'),
  ('hospital', 'hospitals by county', 'Statewide Covid-19 Hospital County Data'),
  ('wastewater', 'covid-19', 'Wastewater Surveillance, California'),
  ('wastewater', 'wastewater', 'Wastewater Surveillance, California'))
SELECT w.dataset, c.id, c.url
FROM portal_catalog c JOIN wanted w ON contains(lower(c.name), w.term) AND c.name = w.title
"""


def data_pull_refresh_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole data pull: resolve both feeds in the catalog, clean them,
    replace both hand-off tables, and report what was written."""
    resources = resolve_resource_job(spark, table_dir)
    hosp = hospital_table_job(spark, table_dir)
    ww = wastewater_table_job(spark, table_dir)
    counts = (hosp.agg(F.lit("hospital").alias("dataset"), F.count(F.lit(1)).alias("rows"))
              .unionByName(ww.agg(F.lit("wastewater").alias("dataset"), F.count(F.lit(1)).alias("rows"))))
    return resources.join(counts, "dataset", "inner").select(
        "dataset", F.col("id").alias("resource_id"), "url", "rows")


DATA_PULL_REFRESH_SQL = f"""
WITH {DAILY_CTE},{HOSPITAL_CTE},
res AS ({RESOLVE_RESOURCE_SQL}),
counts AS (
  SELECT 'hospital' AS dataset, count(*) AS rows FROM hosp
  UNION ALL SELECT 'wastewater', count(*) FROM wwt)
SELECT res.dataset, res.id AS resource_id, res.url, counts.rows
FROM res JOIN counts USING (dataset)
"""
