"""Reference SQL (DuckDB dialect) for the family jobs, used by the test suite.

Each constant states, independently of the Spark code, what one job
returns over the input tables registered as views under their own names.
"""

from __future__ import annotations

from patfold.operators.families import US_EU

_US_EU_LIST = ", ".join(f"'{c}'" for c in US_EU)

# Distinct publications that belong to a family (copies share a publication number).
PUB = """
pub AS (
  SELECT * FROM publications
  WHERE family_id IS NOT NULL AND family_id <> '-1'
  QUALIFY row_number() OVER (PARTITION BY publication_number ORDER BY publication_number) = 1
)"""

# Per family scalar values.
FAM = f"""
fam AS (
  SELECT family_id,
    min(CASE WHEN priority_date > 0 THEN priority_date END) AS priority_date,
    min(CASE WHEN filing_date > 0 THEN filing_date END) AS filing_date,
    min(CASE WHEN publication_date > 0 THEN publication_date END) AS publication_date,
    min(CASE WHEN grant_date > 0 THEN grant_date END) AS grant_date,
    max(CASE WHEN grant_date > 0 THEN 1 ELSE 0 END) AS granted,
    count(*) AS n_publications,
    sum(coalesce(len(citation), 0)) AS n_bwd_citations,
    min(publication_number) AS rep_publication,
    arg_min_null(application_number, publication_number) AS rep_application,
    string_agg(publication_number, '; ' ORDER BY publication_number) AS member_publications,
    bool_or(coalesce(len(list_filter(assignee_harmonized, lambda a: a.name IS NOT NULL AND a.name <> '')), 0) > 0) AS named,
    bool_or(coalesce(len(list_filter(assignee_harmonized, lambda a: a.country_code IN ({_US_EU_LIST}))), 0) > 0) AS us_eu
  FROM pub GROUP BY family_id
)"""

# Distinct code texts per family with their first appearance.
CODES = """
code_rows AS (
  SELECT family_id, 'ipc' AS scheme, u.c.code AS code, publication_number, u.pos AS pos
  FROM pub, unnest(ipc) WITH ORDINALITY AS u(c, pos)
  UNION ALL
  SELECT family_id, 'cpc' AS scheme, u.c.code AS code, publication_number, u.pos AS pos
  FROM pub, unnest(cpc) WITH ORDINALITY AS u(c, pos)
),
codes AS (
  SELECT family_id, scheme, code, min((publication_number, pos)) AS first_seen
  FROM code_rows WHERE code IS NOT NULL GROUP BY family_id, scheme, code
),
code_lists AS (
  SELECT family_id,
    string_agg(CASE WHEN scheme = 'ipc' THEN code END, '; ' ORDER BY first_seen) AS ipc_codes,
    string_agg(CASE WHEN scheme = 'cpc' THEN code END, '; ' ORDER BY first_seen) AS cpc_codes,
    arg_min(CASE WHEN scheme = 'ipc' THEN code END, CASE WHEN scheme = 'ipc' THEN first_seen END) AS ipc_main
  FROM codes GROUP BY family_id
)"""

ROLLUP = """
rollup AS (
  SELECT f.family_id, rep_publication, rep_application, priority_date, filing_date, publication_date,
    grant_date, CAST(floor(coalesce(priority_date, filing_date) / 10000) AS INTEGER) AS filing_year,
    CAST(granted AS INTEGER) AS granted, CAST(n_publications AS BIGINT) AS n_publications,
    CAST(n_bwd_citations AS BIGINT) AS n_bwd_citations, ipc_main,
    coalesce(ipc_codes, '') AS ipc_codes, coalesce(cpc_codes, '') AS cpc_codes, member_publications,
    named, us_eu
  FROM fam f LEFT JOIN code_lists c USING (family_id)
)"""

# Families of the enriched dataset: 2000-2026, worldwide, a named applicant.
SCOPED = """
scoped AS (
  SELECT * FROM rollup WHERE filing_year BETWEEN 2000 AND 2026 AND named
)"""

# Rules: last rule per key; field dimension from the last rule naming each field.
RULES = """
rules AS (
  SELECT match_type, match_value, CASE WHEN match_type = 'maingroup' THEN maingroup END AS maingroup,
    arg_max(field_number, rule_no) AS field_number
  FROM tech_rules GROUP BY ALL
),
field_dim AS (
  SELECT field_number, arg_max(field_name, rule_no) AS field_name,
    arg_max(sector_number, rule_no) AS sector_number, arg_max(sector_name, rule_no) AS sector_name
  FROM tech_rules GROUP BY field_number
)"""

# Subclass and main group of a normalised code text; field by the most specific rule.
CLASSIFY = """
norm AS (
  SELECT code, upper(replace(code, ' ', '')) AS t FROM ({codes})
),
parsed AS (
  SELECT code,
    CASE WHEN regexp_matches(t, '^[A-H][0-9]{{2}}[A-Z]') THEN substr(t, 1, 4) END AS subclass,
    CASE WHEN regexp_matches(t, '^[A-H][0-9]{{2}}[A-Z]0*[0-9]')
      THEN TRY_CAST(regexp_extract(t, '^[A-H][0-9]{{2}}[A-Z]0*([0-9]+)', 1) AS INTEGER) END AS maingroup
  FROM norm
),
classified AS (
  SELECT p.code, p.subclass, p.maingroup,
    CASE WHEN p.subclass IS NOT NULL THEN coalesce(mg.field_number, sc.field_number, p3.field_number) END AS field_number
  FROM parsed p
  LEFT JOIN rules mg ON mg.match_type = 'maingroup' AND mg.match_value = p.subclass AND mg.maingroup = p.maingroup
  LEFT JOIN rules sc ON sc.match_type = 'subclass' AND sc.match_value = p.subclass
  LEFT JOIN rules p3 ON p3.match_type = 'prefix3' AND p3.match_value = substr(p.subclass, 1, 3)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ROLLUP_FAMILIES_SQL = _with(PUB, FAM, CODES, ROLLUP) + """
SELECT family_id, rep_publication, rep_application, priority_date, filing_date, publication_date, grant_date,
  filing_year, granted, n_publications, n_bwd_citations, ipc_main, ipc_codes, cpc_codes, member_publications
FROM rollup"""

SCOPE_YEARS_SQL = _with(PUB, FAM, CODES, ROLLUP) + """
SELECT family_id, filing_year FROM rollup WHERE filing_year BETWEEN 2000 AND 2026"""

SCOPE_ORIGINS_SQL = _with(PUB, FAM, CODES, ROLLUP) + """
SELECT family_id FROM rollup WHERE named"""

FAMILY_ASSIGNEES_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED) + """
SELECT DISTINCT p.family_id, a.name, a.country_code
FROM pub p, unnest(p.assignee_harmonized) AS u(a)
WHERE a.name IS NOT NULL AND a.name <> '' AND p.family_id IN (SELECT family_id FROM scoped)"""

FAMILY_INVENTOR_COUNTRIES_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED) + """
SELECT DISTINCT p.family_id, i.country_code
FROM pub p, unnest(p.inventor_harmonized) AS u(i)
WHERE i.country_code IS NOT NULL AND i.country_code <> '' AND p.family_id IN (SELECT family_id FROM scoped)"""

_CLASS_ROWS = """
class_rows AS (
  SELECT DISTINCT family_id, scheme, substr(upper(replace(code, ' ', '')), 1, 4) AS code
  FROM codes
  WHERE regexp_matches(upper(replace(code, ' ', '')), '^\\p{L}[0-9]{2}\\p{L}')
    AND family_id IN (SELECT family_id FROM scoped)
)"""

FAMILY_CLASSES_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, _CLASS_ROWS) + """
SELECT family_id, scheme, code FROM class_rows"""

CLASS_INDEX_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, _CLASS_ROWS) + """
SELECT DISTINCT scheme, code FROM class_rows"""

_ASSIGNEES = """
assignees AS (
  SELECT DISTINCT p.family_id, a.name, a.country_code
  FROM pub p, unnest(p.assignee_harmonized) AS u(a)
  WHERE a.name IS NOT NULL AND a.name <> '' AND p.family_id IN (SELECT family_id FROM scoped)
)"""

FAMILY_COUNTRY_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, _ASSIGNEES) + """
SELECT DISTINCT a.country_code, s.granted, s.filing_year, a.family_id
FROM assignees a JOIN scoped s USING (family_id)
WHERE a.country_code IS NOT NULL AND a.country_code <> ''"""

COMPANY_STATS_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, _ASSIGNEES) + """
SELECT name, country_code, CAST(count(DISTINCT family_id) AS BIGINT) AS n_families
FROM assignees GROUP BY name, country_code"""

COUNTRY_STATS_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, _ASSIGNEES) + """
SELECT country_code, CAST(count(DISTINCT family_id) AS BIGINT) AS n_families
FROM assignees WHERE country_code IS NOT NULL AND country_code <> '' GROUP BY country_code"""

YEAR_STATS_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED) + """
SELECT filing_year, CAST(sum(granted) AS BIGINT) AS granted, CAST(sum(1 - granted) AS BIGINT) AS pending
FROM scoped GROUP BY filing_year"""

META_STATS_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, _ASSIGNEES) + """
SELECT CAST((SELECT count(*) FROM scoped) AS BIGINT) AS total_families,
  CAST((SELECT count(DISTINCT name) FROM assignees) AS BIGINT) AS total_companies,
  (SELECT min(filing_year) FROM scoped) AS year_min, (SELECT max(filing_year) FROM scoped) AS year_max"""

# Primary field and field count of every dataset family.
_PRIMARY = """
ipc_codes_of AS (
  SELECT c.family_id, c.code, c.first_seen, k.field_number
  FROM codes c JOIN classified k USING (code)
  WHERE c.scheme = 'ipc' AND c.family_id IN (SELECT family_id FROM scoped)
),
primary_of AS (
  SELECT s.family_id,
    coalesce(arg_min_null(i.field_number, i.first_seen), min(i.field_number)) AS primary_field_number,
    CAST(count(DISTINCT i.field_number) AS INTEGER) AS n_fields
  FROM scoped s LEFT JOIN ipc_codes_of i USING (family_id) GROUP BY s.family_id
)"""

_CLASSIFY_FAMILY_CODES = CLASSIFY.format(codes="SELECT DISTINCT code FROM codes WHERE scheme = 'ipc'")

PRIMARY_FIELD_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY) + """
SELECT family_id, CAST(primary_field_number AS INTEGER) AS primary_field_number, n_fields FROM primary_of"""

FAMILY_FIELDS_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY) + """
, f AS (SELECT DISTINCT family_id, field_number FROM ipc_codes_of WHERE field_number IS NOT NULL)
SELECT family_id, CAST(field_number AS INTEGER) AS field_number,
  1.0 / count(*) OVER (PARTITION BY family_id) AS weight FROM f"""

FIELD_STATS_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY) + """
SELECT CAST(p.primary_field_number AS INTEGER) AS field_number, d.field_name, CAST(count(*) AS BIGINT) AS n
FROM primary_of p JOIN field_dim d ON d.field_number = p.primary_field_number
GROUP BY ALL"""

NORMALIZE_CODES_SQL = _with(
    CLASSIFY.split("classified AS")[0].rstrip().rstrip(",").format(
        codes="SELECT DISTINCT u.c.code AS code FROM publications, unnest(ipc) AS u(c) WHERE u.c.code IS NOT NULL"
    )
) + """
SELECT code, subclass, maingroup FROM parsed"""

CLASSIFY_CODES_SQL = _with(
    RULES,
    CLASSIFY.format(
        codes="SELECT DISTINCT u.c.code AS code FROM publications, unnest(ipc) AS u(c) WHERE u.c.code IS NOT NULL"
    ),
) + """
SELECT code, CAST(field_number AS INTEGER) AS field_number FROM classified"""

LOAD_CONCORDANCE_SQL = _with(RULES) + """
SELECT CAST(field_number AS INTEGER) AS field_number, field_name, CAST(sector_number AS INTEGER) AS sector_number,
  sector_name FROM field_dim"""

COUNT_FAMILIES_BY_YEAR_SQL = _with(PUB, FAM) + """
, y AS (SELECT CAST(floor(filing_date / 10000) AS INTEGER) AS filing_year FROM fam
        WHERE filing_date IS NOT NULL AND floor(filing_date / 10000) BETWEEN 2000 AND 2026)
SELECT filing_year, CAST(count(*) AS BIGINT) AS families FROM y GROUP BY ROLLUP (filing_year)"""

FORMAT_DATES_SQL = _with(PUB.replace("WHERE family_id IS NOT NULL AND family_id <> '-1'", "")) + """
SELECT publication_number,
""" + ",\n".join(
    f"""  CASE WHEN coalesce({c}, 0) = 0 THEN '' ELSE
    lpad(CAST({c} // 10000 AS VARCHAR), 4, '0') || '-' || lpad(CAST(({c} // 100) % 100 AS VARCHAR), 2, '0')
    || '-' || lpad(CAST({c} % 100 AS VARCHAR), 2, '0') END AS {c}"""
    for c in ("filing_date", "priority_date", "publication_date", "grant_date")
) + "\nFROM pub"

DATASET_SQL = {
    "rollup_families": ROLLUP_FAMILIES_SQL,
    "scope_years": SCOPE_YEARS_SQL,
    "scope_origins": SCOPE_ORIGINS_SQL,
    "family_assignees": FAMILY_ASSIGNEES_SQL,
    "family_inventor_countries": FAMILY_INVENTOR_COUNTRIES_SQL,
    "family_classes": FAMILY_CLASSES_SQL,
    "class_index": CLASS_INDEX_SQL,
    "family_country": FAMILY_COUNTRY_SQL,
    "company_stats": COMPANY_STATS_SQL,
    "country_stats": COUNTRY_STATS_SQL,
    "year_stats": YEAR_STATS_SQL,
    "meta_stats": META_STATS_SQL,
    "primary_field": PRIMARY_FIELD_SQL,
    "family_fields": FAMILY_FIELDS_SQL,
    "field_stats": FIELD_STATS_SQL,
    "normalize_codes": NORMALIZE_CODES_SQL,
    "classify_codes": CLASSIFY_CODES_SQL,
    "load_concordance": LOAD_CONCORDANCE_SQL,
    "count_families_by_year": COUNT_FAMILIES_BY_YEAR_SQL,
    "format_dates": FORMAT_DATES_SQL,
}

FAMILY_SIZE_PROFILE_SQL = _with(PUB, FAM, CODES, ROLLUP) + """
SELECT filing_year, n_publications, CAST(count(*) AS BIGINT) AS families,
  count(*) * n_publications / (SELECT sum(n_publications) FROM rollup) AS publication_share
FROM rollup GROUP BY filing_year, n_publications"""

DATASET_SQL["family_size_profile"] = FAMILY_SIZE_PROFILE_SQL

SCAN_PUBLICATIONS_SQL = _with(PUB) + """
SELECT publication_number, application_number, country_code, kind_code, family_id, filing_date, priority_date,
  publication_date, grant_date, coalesce(ipc, []) AS ipc, coalesce(cpc, []) AS cpc,
  coalesce(assignee_harmonized, []) AS assignee_harmonized, coalesce(inventor_harmonized, []) AS inventor_harmonized,
  coalesce(citation, []) AS citation
FROM pub"""

DATASET_SQL["scan_publications"] = SCAN_PUBLICATIONS_SQL
