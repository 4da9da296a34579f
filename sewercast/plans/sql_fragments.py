"""Shared pieces of the plain SQL that the jobs' tests compare against.

Each job module states, as top-level constants, plain SQL over the raw tables
(registered as views under their table names) that computes the same result
by a different route.  The pieces below spell out the cleaning rules once:
trimming, missing-value markers, date formats and count parsing, in a dialect
DuckDB runs.
"""

from __future__ import annotations

MONTH_FIRST_RE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trimmed(c: str) -> str:
    """Text without outer spaces, tabs and line breaks."""
    return f"trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def clean(c: str) -> str:
    """Trimmed text, null for empty text and ``NA``."""
    return f"(CASE WHEN {trimmed(c)} IN ('', 'NA') THEN NULL ELSE {trimmed(c)} END)"


def _date_text(c: str) -> str:
    return f"split_part({trimmed(c)}, ' ', 1)"


def mdy(c: str) -> str:
    """Month-first text to a date."""
    t = _date_text(c)
    return f"(CASE WHEN regexp_matches({t}, '{MONTH_FIRST_RE}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"


def dmy(c: str) -> str:
    """Day-first text to a date."""
    t = _date_text(c)
    return f"(CASE WHEN regexp_matches({t}, '{MONTH_FIRST_RE}') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)"


def iso_date(c: str) -> str:
    """ISO text to a date."""
    t = _date_text(c)
    return f"(CASE WHEN regexp_matches({t}, '{ISO_RE}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def ranked_date(c: str, day_first: str) -> str:
    """Day-first before month-first when the boolean SQL ``day_first`` holds,
    else month-first before day-first; ISO text matches neither."""
    return (f"(CASE WHEN {day_first} THEN coalesce({dmy(c)}, {mdy(c)}, {iso_date(c)}) "
            f"ELSE coalesce({mdy(c)}, {dmy(c)}, {iso_date(c)}) END)")


def mixed_date(c: str) -> str:
    """Month-first, else day-first, else ISO text to a date."""
    t = _date_text(c)
    return (
        f"(CAST(CASE WHEN regexp_matches({t}, '{MONTH_FIRST_RE}') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%d/%m/%Y')) "
        f"WHEN regexp_matches({t}, '{ISO_RE}') THEN try_strptime({t}, '%Y-%m-%d') END AS DATE))"
    )


def decimal(c: str) -> str:
    """Decimal text to a double."""
    return (f"(CASE WHEN regexp_matches({trimmed(c)}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({trimmed(c)} AS DOUBLE) END)")


def to_count(c: str) -> str:
    """Decimal text truncated toward zero to a 32-bit integer."""
    d = decimal(c)
    return (f"(CASE WHEN {d} >= -2147483648 AND {d} < 2147483648 "
            f"THEN CAST(trunc({d}) AS INTEGER) END)")


def strict_int(c: str) -> str:
    """Optional sign and digits only, to a 32-bit integer."""
    return (f"(CASE WHEN regexp_matches({trimmed(c)}, '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST({trimmed(c)} AS INTEGER) END)")


def epi_wednesday(d: str) -> str:
    # DuckDB numbers Sunday 0, so the Wednesday of the Sunday-first week is
    # three days after the week's Sunday.
    return f"(CAST({d} AS DATE) + CAST(3 - dayofweek({d}) AS INTEGER))"


def epiweek(d: str) -> str:
    return f"(CAST((dayofyear({epi_wednesday(d)}) - 1) // 7 + 1 AS INTEGER))"


def epiyear(d: str) -> str:
    return f"(CAST(year({epi_wednesday(d)}) AS INTEGER))"


def log_positive(x: str) -> str:
    return f"(CASE WHEN {x} > 0 AND NOT isnan({x}) THEN ln({x}) END)"


LAB_CTE = f"""
lab AS (
  SELECT result_id, {clean('wwtp_name')} AS wwtp_name, {clean('lab_id')} AS lab_id,
         {clean('sample_collect_date')} AS sample_collect_date,
         {mixed_date('sample_collect_date')} AS date,
         {clean('pcr_target')} AS pcr_target, {clean('pcr_gene_target')} AS pcr_gene_target,
         pcr_target_avg_conc, population_served, ingested_at
  FROM lab_results
)"""

CROSSWALK_CTE = f"""
xw AS (
  SELECT {clean('row_label')} AS row_label, {clean('wwtp_name')} AS wwtp_name,
         {clean('sewershed_code')} AS sewershed_code, {clean('county_address')} AS county
  FROM sewershed_map
)"""

SAMPLES_CTE = f"""{LAB_CTE},{CROSSWALK_CTE},
att AS (
  SELECT lab.*, xw.sewershed_code, xw.county
  FROM lab JOIN xw ON lab.wwtp_name = xw.wwtp_name
  WHERE xw.county IS NOT NULL AND xw.county <> 'Imperial'
),
cs AS (
  SELECT * FROM att
  WHERE pcr_target = 'sars-cov-2' AND pcr_gene_target IN ('N', 'n1') AND date IS NOT NULL
)"""

WEIGHTED_MEAN = (
    "CASE WHEN count(*) = count(pcr_target_avg_conc * population_served) AND sum(population_served) <> 0 "
    "THEN sum(pcr_target_avg_conc * population_served) / sum(population_served) END"
)

DAILY_CTE = f"""{SAMPLES_CTE},
cw AS (SELECT county, date, {WEIGHTED_MEAN} AS avg_weighted_conc FROM cs GROUP BY county, date),
sw AS (SELECT 'California' AS county, date, {WEIGHTED_MEAN} AS avg_weighted_conc FROM cs GROUP BY date),
daily AS (
  SELECT county, date, avg_weighted_conc, FALSE AS is_statewide FROM cw
  UNION ALL SELECT county, date, avg_weighted_conc, TRUE FROM sw
),
ids AS (
  SELECT county, CAST(row_number() OVER (ORDER BY is_statewide, county) AS INTEGER) AS id
  FROM (SELECT DISTINCT county, is_statewide FROM daily)
),
ww AS (
  SELECT d.county, d.date, d.avg_weighted_conc, {log_positive('d.avg_weighted_conc')} AS log_conc, ids.id,
         CAST(dayofyear(d.date) AS INTEGER) AS yearday,
         CAST(dayofyear(d.date) - min(dayofyear(d.date)) OVER (PARTITION BY d.county) + 1 AS INTEGER) AS new_time,
         {epiweek('d.date')} AS epiweek
  FROM daily d LEFT JOIN ids ON d.county = ids.county
),
wwt AS (
  SELECT county, date, avg_weighted_conc, log_conc, id, yearday, new_time, epiweek,
         CAST(ceil(new_time / 7) AS INTEGER) AS new_week
  FROM ww
  WHERE avg_weighted_conc IS NOT NULL AND NOT isnan(avg_weighted_conc) AND avg_weighted_conc > 0
)"""

HOSPITAL_CTE = f"""
hosp AS (
  SELECT row_no, {mdy('todays_date')} AS date,
         {to_count(clean('hospitalized_covid_confirmed_patients'))} AS hospitalized_covid_patients,
         {clean('county')} AS county
  FROM hosp_reports
  WHERE row_no <> (SELECT min(row_no) FROM hosp_reports)
),
hday AS (
  SELECT county, date, count(*) AS reports,
         CASE WHEN count(*) = count(hospitalized_covid_patients)
              THEN CAST(sum(hospitalized_covid_patients) AS BIGINT) END AS hospitalizations
  FROM hosp WHERE county IS NOT NULL AND date IS NOT NULL GROUP BY county, date
),
hbounds AS (SELECT min(date) AS lo, max(date) AS hi FROM hosp),
prep_hosp AS (
  SELECT county, CAST(date_diff('day', hbounds.lo, date) + 1 AS INTEGER) AS obstimes_hosp, date, hospitalizations
  FROM hday, hbounds WHERE date BETWEEN hbounds.lo AND hbounds.hi
)"""
