"""Reference SQL (DuckDB dialect) for the lean model jobs, used by the test suite."""

from __future__ import annotations

from patfold.plans.families_sql import CLASSIFY, PUB, RULES, _with

LEAN = """
lean_base AS (
  SELECT family_id, count(*) AS n_publications,
    min(CASE WHEN filing_date > 0 THEN filing_date END) AS earliest_filing_date
  FROM pub GROUP BY family_id
),
lean AS (
  SELECT family_id, CAST(earliest_filing_date // 10000 AS INTEGER) AS earliest_filing_year,
    earliest_filing_date, CAST(n_publications AS BIGINT) AS n_publications
  FROM lean_base
  WHERE earliest_filing_date IS NOT NULL AND earliest_filing_date // 10000 BETWEEN 2000 AND 2026
),
lean_codes AS (
  SELECT DISTINCT p.family_id, u.c.code AS code FROM pub p, unnest(p.ipc) AS u(c)
  WHERE u.c.code IS NOT NULL AND p.family_id IN (SELECT family_id FROM lean)
),
app_countries AS (
  SELECT DISTINCT p.family_id, u.a.country_code AS country_code FROM pub p, unnest(p.assignee_harmonized) AS u(a)
  WHERE u.a.country_code IS NOT NULL AND u.a.country_code <> '' AND p.family_id IN (SELECT family_id FROM lean)
),
inv_countries AS (
  SELECT DISTINCT p.family_id, u.a.country_code AS country_code FROM pub p, unnest(p.inventor_harmonized) AS u(a)
  WHERE u.a.country_code IS NOT NULL AND u.a.country_code <> '' AND p.family_id IN (SELECT family_id FROM lean)
),
app_weights AS (
  SELECT family_id, country_code, 1.0 / count(*) OVER (PARTITION BY family_id) AS weight FROM app_countries
),
inv_weights AS (
  SELECT family_id, country_code, 1.0 / count(*) OVER (PARTITION BY family_id) AS weight FROM inv_countries
)"""

_CLASSIFY_LEAN = CLASSIFY.format(codes="SELECT DISTINCT code FROM lean_codes")

FIELD_WEIGHTS = """
lean_fields AS (
  SELECT DISTINCT l.family_id, k.field_number FROM lean_codes l JOIN classified k USING (code)
  WHERE k.field_number IS NOT NULL
),
field_weights AS (
  SELECT family_id, field_number, 1.0 / count(*) OVER (PARTITION BY family_id) AS weight FROM lean_fields
)"""

ROLLUP_FAMILIES_LEAN_SQL = _with(PUB, LEAN) + """
SELECT l.family_id, l.earliest_filing_year, l.earliest_filing_date, l.n_publications,
  coalesce((SELECT list(code ORDER BY code) FROM lean_codes c WHERE c.family_id = l.family_id), []) AS ipc_codes,
  coalesce((SELECT list(country_code ORDER BY country_code) FROM app_countries c WHERE c.family_id = l.family_id), [])
    AS applicant_countries,
  coalesce((SELECT list(country_code ORDER BY country_code) FROM inv_countries c WHERE c.family_id = l.family_id), [])
    AS inventor_countries
FROM lean l"""

APPLICANT_COUNTRY_WEIGHTS_SQL = _with(PUB, LEAN) + "\nSELECT family_id, country_code, weight FROM app_weights"

INVENTOR_COUNTRY_WEIGHTS_SQL = _with(PUB, LEAN) + "\nSELECT family_id, country_code, weight FROM inv_weights"

FRACTIONAL_CUBE_SQL = _with(PUB, LEAN, RULES, _CLASSIFY_LEAN, FIELD_WEIGHTS) + """
SELECT l.earliest_filing_year, CAST(f.field_number AS INTEGER) AS field_number, a.country_code AS applicant_country,
  sum(f.weight * a.weight) AS families_fractional, CAST(count(DISTINCT l.family_id) AS BIGINT) AS families_whole
FROM lean l JOIN field_weights f USING (family_id) JOIN app_weights a USING (family_id)
GROUP BY ALL"""

TOP_FIELDS_FRACTIONAL_SQL = _with(PUB, LEAN, RULES, _CLASSIFY_LEAN, FIELD_WEIGHTS) + """
, sums AS (SELECT field_number, round(sum(weight), 0) AS n FROM field_weights GROUP BY field_number)
SELECT CAST(s.field_number AS INTEGER) AS field_number, d.field_name, CAST(s.n AS DOUBLE) AS n
FROM sums s LEFT JOIN field_dim d USING (field_number)
ORDER BY n DESC, field_name, field_number LIMIT 8"""

BUILD_LEAN_DATASET_SQL = _with(PUB, LEAN, RULES, _CLASSIFY_LEAN, FIELD_WEIGHTS) + """
SELECT l.family_id, l.earliest_filing_year, l.earliest_filing_date, l.n_publications,
  CAST((SELECT count(*) FROM lean_fields f WHERE f.family_id = l.family_id) AS INTEGER) AS n_fields
FROM lean l"""

LEAN_SQL = {
    "rollup_families_lean": ROLLUP_FAMILIES_LEAN_SQL,
    "applicant_country_weights": APPLICANT_COUNTRY_WEIGHTS_SQL,
    "inventor_country_weights": INVENTOR_COUNTRY_WEIGHTS_SQL,
    "fractional_cube": FRACTIONAL_CUBE_SQL,
    "top_fields_fractional": TOP_FIELDS_FRACTIONAL_SQL,
    "build_lean_dataset": BUILD_LEAN_DATASET_SQL,
    "lean_append_load": BUILD_LEAN_DATASET_SQL,
}

FIELD_TREND_FRACTIONAL_SQL = _with(PUB, LEAN, RULES, _CLASSIFY_LEAN, FIELD_WEIGHTS) + """
SELECT l.earliest_filing_year, CAST(f.field_number AS INTEGER) AS field_number,
  sum(f.weight) AS families_fractional
FROM lean l JOIN field_weights f USING (family_id)
GROUP BY ALL"""

LEAN_SQL["field_trend_fractional"] = FIELD_TREND_FRACTIONAL_SQL

COUNTRY_FIELD_SPECIALISATION_SQL = _with(PUB, LEAN, RULES, _CLASSIFY_LEAN, FIELD_WEIGHTS) + """
, cells AS (
  SELECT a.country_code AS applicant_country, CAST(f.field_number AS INTEGER) AS field_number,
    sum(f.weight * a.weight) AS families_fractional
  FROM lean l JOIN field_weights f USING (family_id) JOIN app_weights a USING (family_id)
  GROUP BY ALL
)
SELECT applicant_country, field_number, families_fractional,
  (families_fractional / sum(families_fractional) OVER (PARTITION BY applicant_country))
  / (sum(families_fractional) OVER (PARTITION BY field_number) / sum(families_fractional) OVER ()) AS rta
FROM cells"""

LEAN_SQL["country_field_specialisation"] = COUNTRY_FIELD_SPECIALISATION_SQL
