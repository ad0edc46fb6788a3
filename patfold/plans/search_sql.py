"""Reference SQL (DuckDB dialect) for search, request and export jobs, used by the test suite.

Search jobs are stated for their default (empty) filter; request batches
state every filter part explicitly.
"""

from __future__ import annotations

from patfold.operators.export import ALLOWED_COLUMNS, STANDARD_COLUMNS
from patfold.plans.citations_sql import EDGES, FORWARD
from patfold.plans.families_sql import (
    _ASSIGNEES, _CLASS_ROWS, _CLASSIFY_FAMILY_CODES, _PRIMARY, CODES, FAM, PUB, RULES, ROLLUP, SCOPED, _with,
)

_BASE = (PUB, FAM, CODES, ROLLUP, SCOPED)
_DATASET = _BASE + (_ASSIGNEES, _CLASS_ROWS, RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY)

# patent_family rows of the dataset with their primary field name.
FAMILY = """
family AS (
  SELECT s.*, p.primary_field_number, d.field_name AS primary_field_name, p.n_fields
  FROM scoped s JOIN primary_of p USING (family_id) LEFT JOIN field_dim d ON d.field_number = p.primary_field_number
),
bridge AS (
  SELECT DISTINCT a.family_id, a.country_code, f.granted, f.filing_year FROM assignees a JOIN family f USING (family_id)
  WHERE a.country_code IS NOT NULL AND a.country_code <> ''
),
applicant_text AS (
  SELECT family_id, string_agg(name || ' (' || coalesce(country_code, '') || ')', '; '
    ORDER BY name, country_code NULLS FIRST) AS applicants
  FROM assignees GROUP BY family_id
)"""

_ALL = _DATASET + (FAMILY,)

TREND_YEAR_SQL = _with(*_ALL) + """
SELECT filing_year AS label, CAST(sum(granted) AS BIGINT) AS granted, CAST(sum(1 - granted) AS BIGINT) AS pending
FROM family GROUP BY filing_year ORDER BY label"""

TREND_FIELD_SQL = _with(*_ALL) + """
SELECT primary_field_name AS label, CAST(count(*) AS BIGINT) AS n FROM family
WHERE primary_field_number IS NOT NULL GROUP BY primary_field_name ORDER BY n DESC, label LIMIT 15"""

TREND_COUNTRY_SQL = _with(*_ALL) + """
SELECT country_code AS label, CAST(count(DISTINCT family_id) AS BIGINT) AS n FROM bridge
GROUP BY country_code ORDER BY n DESC, label LIMIT 15"""

COUNT_MATCHES_SQL = _with(*_ALL) + "\nSELECT CAST(count(*) AS BIGINT) AS total FROM family"

TOP_COMPANIES_SQL = _with(*_ALL) + """
SELECT name, country_code, CAST(count(DISTINCT family_id) AS BIGINT) AS families FROM assignees
GROUP BY name, country_code ORDER BY families DESC, name, country_code NULLS FIRST LIMIT 25"""

ALL_FAMILY_IDS_SQL = _with(*_ALL) + "\nSELECT family_id FROM family"

ATTACH_APPLICANTS_SQL = _with(*_ALL) + """
SELECT f.family_id, coalesce(a.applicants, '') AS applicants FROM family f LEFT JOIN applicant_text a USING (family_id)"""

LIST_FAMILIES_SQL = _with(*_ALL) + """
SELECT f.family_id, f.rep_publication, f.filing_year, f.primary_field_name, f.granted, f.n_bwd_citations,
  f.n_publications, f.ipc_main, f.cpc_codes,
  coalesce((SELECT list({'name': a.name, 'country_code': a.country_code} ORDER BY a.name, a.country_code NULLS FIRST)
            FROM assignees a WHERE a.family_id = f.family_id), []) AS applicants
FROM family f ORDER BY filing_year DESC, family_id LIMIT 50"""

FAMILY_DETAIL_SQL = _with(*_ALL) + """
SELECT f.family_id, f.rep_publication, f.filing_year, f.granted, f.n_publications, f.n_bwd_citations,
  CAST(f.primary_field_number AS INTEGER) AS primary_field_number, f.primary_field_name, f.ipc_codes, f.cpc_codes,
  f.member_publications,
  coalesce((SELECT list({'name': a.name, 'country_code': a.country_code} ORDER BY a.name, a.country_code NULLS FIRST)
            FROM assignees a WHERE a.family_id = f.family_id), []) AS assignees,
  coalesce((SELECT list({'field_number': CAST(i.field_number AS INTEGER), 'field_name': d.field_name,
                         'sector_name': d.sector_name} ORDER BY i.field_number)
            FROM (SELECT DISTINCT family_id, field_number FROM ipc_codes_of WHERE field_number IS NOT NULL) i
            JOIN field_dim d USING (field_number) WHERE i.family_id = f.family_id), []) AS fields,
  coalesce((SELECT list(DISTINCT u.i.country_code ORDER BY u.i.country_code)
            FROM pub p, unnest(p.inventor_harmonized) AS u(i)
            WHERE p.family_id = f.family_id AND u.i.country_code IS NOT NULL AND u.i.country_code <> ''), [])
    AS inventor_countries
FROM family f"""

ENTRY_COMPUTING_DE_TREND_SQL = _with(PUB, FAM, CODES, ROLLUP) + """
, fams AS (SELECT * FROM rollup WHERE filing_year BETWEEN 1930 AND 2026 AND named),
g06 AS (SELECT DISTINCT family_id FROM codes WHERE scheme = 'ipc'
        AND regexp_matches(upper(replace(code, ' ', '')), '^\\p{L}[0-9]{2}\\p{L}')
        AND starts_with(upper(replace(code, ' ', '')), 'G06')),
de AS (SELECT DISTINCT p.family_id FROM pub p, unnest(p.assignee_harmonized) AS u(a)
       WHERE u.a.name IS NOT NULL AND u.a.name <> '' AND u.a.country_code = 'DE')
SELECT filing_year AS label, CAST(sum(granted) AS BIGINT) AS granted, CAST(sum(1 - granted) AS BIGINT) AS pending
FROM fams WHERE family_id IN (SELECT family_id FROM g06) AND family_id IN (SELECT family_id FROM de)
GROUP BY filing_year ORDER BY label"""

NEW_FAMILIES_SQL = _with(*_ALL) + """
SELECT family_id FROM family WHERE family_id NOT IN (SELECT family_id FROM mirror_families)"""

_ALLOWED = ", ".join(f"'{c}'" for c in ALLOWED_COLUMNS)


def _clean_int(col: str, lo: int, hi: int) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    n = f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS DECIMAL(38,0)) END"
    return f"CAST(least(greatest(coalesce({n}, 0), {lo}), {hi}) AS INTEGER)"


def _ascii(col: str, allowed: str, n: int) -> str:
    return f"upper(substr(regexp_replace(coalesce({col}, ''), '[^{allowed}]', '', 'g'), 1, {n}))"


_LIMIT_T = "regexp_replace(row_limit, '^\\s+|\\s+$', '', 'g')"
_LIMIT_N = f"CASE WHEN regexp_matches({_LIMIT_T}, '^[+-]?[0-9]+$') THEN TRY_CAST({_LIMIT_T} AS DECIMAL(38,0)) END"

CLEANED = f"""
cleaned AS (
  SELECT request_id,
    list_filter(columns, lambda x, i: list_position(columns, x) = i) AS cols,
    {_clean_int('field', 0, 99)} AS field,
    {_ascii('country', 'A-Za-z', 3)} AS country,
    substr(coalesce(q, ''), 1, 200) AS q,
    {_clean_int('y0', 0, 2100)} AS y0,
    {_clean_int('y1', 0, 2100)} AS y1,
    CASE WHEN status IN ('granted', 'application') THEN status ELSE '' END AS status,
    {_ascii('ipc', 'A-Za-z0-9', 20)} AS ipc,
    {_ascii('cpc', 'A-Za-z0-9', 20)} AS cpc,
    CAST(CASE WHEN {_LIMIT_N} IS NULL OR {_LIMIT_N} = 0 THEN 500000
         ELSE least(greatest({_LIMIT_N}, 1), 500000) END AS INTEGER) AS row_limit,
    columns IS NOT NULL AS is_export
  FROM search_requests
)"""

VALIDATE_EXPORT_REQUESTS_SQL = _with(CLEANED) + f"""
, checked AS (
  SELECT *, coalesce(len(cols) > 0 AND list_bool_and(list_transform(cols, lambda c: coalesce(c IN ({_ALLOWED}), false))),
                     false) AS accepted
  FROM cleaned WHERE is_export
)
SELECT request_id, accepted, CASE WHEN accepted THEN cols END AS columns, field, country, q, y0, y1, status, ipc, cpc,
  row_limit
FROM checked"""

ANSWER_SEARCH_REQUESTS_SQL = _with(*_ALL, CLEANED) + """
, matches AS (
  SELECT r.request_id, f.family_id, f.granted
  FROM cleaned r, family f
  WHERE (r.field = 0 OR f.primary_field_number = r.field)
    AND (r.status <> 'granted' OR f.granted = 1) AND (r.status <> 'application' OR f.granted = 0)
    AND (r.y0 = 0 OR f.filing_year >= r.y0) AND (r.y1 = 0 OR f.filing_year <= r.y1)
    AND (r.ipc = '' OR EXISTS (SELECT 1 FROM class_rows c WHERE c.family_id = f.family_id AND c.scheme = 'ipc'
                               AND starts_with(c.code, r.ipc)))
    AND (r.cpc = '' OR EXISTS (SELECT 1 FROM class_rows c WHERE c.family_id = f.family_id AND c.scheme = 'cpc'
                               AND starts_with(c.code, r.cpc)))
    AND (r.country = '' OR EXISTS (SELECT 1 FROM bridge b WHERE b.family_id = f.family_id
                                   AND b.country_code = r.country))
    AND (r.q = '' OR EXISTS (SELECT 1 FROM assignees a WHERE a.family_id = f.family_id
         AND a.name LIKE '%' || upper(replace(r.q, '\\', '\\\\')) || '%' ESCAPE '\\'))
)
SELECT r.request_id, CAST(count(m.family_id) AS BIGINT) AS total, CAST(coalesce(sum(m.granted), 0) AS BIGINT) AS granted,
  CAST(count(m.family_id) - coalesce(sum(m.granted), 0) AS BIGINT) AS pending
FROM cleaned r LEFT JOIN matches m USING (request_id) GROUP BY r.request_id"""


def _iso(col: str) -> str:
    return (f"CASE WHEN coalesce({col}, 0) = 0 THEN '' ELSE lpad(CAST({col} // 10000 AS VARCHAR), 4, '0') || '-' || "
            f"lpad(CAST(({col} // 100) % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST({col} % 100 AS VARCHAR), 2, '0') END")


EXPORT_COLUMNS = f"""
export_rows AS (
  SELECT f.family_id, f.rep_publication AS publication_number, coalesce(f.rep_application, '') AS application_number,
    {_iso('f.priority_date')} AS priority_date, {_iso('f.filing_date')} AS filing_date,
    {_iso('f.publication_date')} AS publication_date, {_iso('f.grant_date')} AS grant_date,
    f.filing_year, f.granted, CAST(f.primary_field_number AS INTEGER) AS tech_field_number,
    coalesce(f.primary_field_name, '') AS tech_field, coalesce(f.ipc_main, '') AS ipc_main, f.ipc_codes, f.cpc_codes,
    f.n_publications AS n_family_members, f.member_publications AS family_member_publications,
    f.n_bwd_citations AS n_backward_citations, coalesce(fw.n_forward_citations, 0) AS n_forward_citations,
    coalesce(a.applicants, '') AS applicants
  FROM family f LEFT JOIN applicant_text a USING (family_id) LEFT JOIN forward fw USING (family_id)
)"""

EXPORT_STANDARD_CSV_SQL = _with(*_ALL, EDGES, FORWARD, EXPORT_COLUMNS) + f"""
SELECT {', '.join(STANDARD_COLUMNS)} FROM export_rows ORDER BY filing_year DESC, family_id LIMIT 50000"""

EXPORT_CUSTOM_CSV_SQL = _with(*_ALL, EDGES, FORWARD, EXPORT_COLUMNS) + f"""
SELECT {', '.join(ALLOWED_COLUMNS)} FROM export_rows"""

SEARCH_SQL = {
    "trend_year": TREND_YEAR_SQL,
    "trend_field": TREND_FIELD_SQL,
    "trend_country": TREND_COUNTRY_SQL,
    "count_matches": COUNT_MATCHES_SQL,
    "top_companies": TOP_COMPANIES_SQL,
    "filter_families": ALL_FAMILY_IDS_SQL,
    "filter_attributes": ALL_FAMILY_IDS_SQL,
    "filter_ipc": ALL_FAMILY_IDS_SQL,
    "filter_cpc": ALL_FAMILY_IDS_SQL,
    "filter_country": ALL_FAMILY_IDS_SQL,
    "filter_company": ALL_FAMILY_IDS_SQL,
    "candidate_families": ALL_FAMILY_IDS_SQL,
    "attach_applicants": ATTACH_APPLICANTS_SQL,
    "list_families": LIST_FAMILIES_SQL,
    "family_detail": FAMILY_DETAIL_SQL,
    "entry_computing_de_trend": ENTRY_COMPUTING_DE_TREND_SQL,
    "new_families": NEW_FAMILIES_SQL,
    "validate_export_requests": VALIDATE_EXPORT_REQUESTS_SQL,
    "answer_search_requests": ANSWER_SEARCH_REQUESTS_SQL,
    "export_standard_csv": EXPORT_STANDARD_CSV_SQL,
    "export_custom_csv": EXPORT_CUSTOM_CSV_SQL,
}

# Bulk extract: granted families of 1930-2026 with a US or European applicant entry.
_BULK_SCOPED = """
scoped AS (
  SELECT * FROM rollup WHERE filing_year BETWEEN 1930 AND 2026 AND us_eu AND granted = 1
)"""

EXPORT_BULK_CSV_SQL = _with(
    PUB, FAM, CODES, ROLLUP, _BULK_SCOPED, _ASSIGNEES, _CLASS_ROWS, RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY, FAMILY,
    EDGES, FORWARD, EXPORT_COLUMNS,
) + f"""
SELECT {', '.join(ALLOWED_COLUMNS)} FROM export_rows"""

MIRROR_FULL_SQL = _with(*_ALL) + """
SELECT family_id, rep_publication, filing_year, granted, n_publications FROM family"""

MIRROR_INCREMENTAL_SQL = _with(*_ALL) + """
, added AS (SELECT family_id FROM family WHERE family_id NOT IN (SELECT family_id FROM mirror_families))
SELECT m.family_id, 'kept' AS status,
  CAST((SELECT count(*) FROM mirror_assignees a WHERE a.family_id = m.family_id) AS BIGINT) AS n_assignee_rows
FROM mirror_families m
UNION ALL
SELECT d.family_id, 'added' AS status,
  CAST((SELECT count(*) FROM assignees a WHERE a.family_id = d.family_id) AS BIGINT) AS n_assignee_rows
FROM added d"""

STREAM_MIRROR_SYNC_SQL = _with(*_ALL) + """
SELECT family_id FROM family UNION SELECT family_id FROM mirror_families"""

SEARCH_SQL.update({
    "export_bulk_csv": EXPORT_BULK_CSV_SQL,
    "mirror_full": MIRROR_FULL_SQL,
    "mirror_incremental": MIRROR_INCREMENTAL_SQL,
    "stream_mirror_sync": STREAM_MIRROR_SYNC_SQL,
})

_PATENT_FAMILY_COLUMNS = """family_id, rep_publication, rep_application, priority_date, filing_date, publication_date,
  grant_date, filing_year, granted, n_publications, n_bwd_citations,
  CAST(primary_field_number AS INTEGER) AS primary_field_number, primary_field_name, n_fields, ipc_main, ipc_codes,
  cpc_codes, member_publications"""

BUILD_FAMILY_DATASET_SQL = _with(*_ALL) + f"\nSELECT {_PATENT_FAMILY_COLUMNS} FROM family"

_US_EU_SCOPED = """
scoped AS (
  SELECT * FROM rollup WHERE filing_year BETWEEN 2000 AND 2026 AND us_eu
)"""

BUILD_US_EUROPE_DATASET_SQL = _with(
    PUB, FAM, CODES, ROLLUP, _US_EU_SCOPED, _ASSIGNEES, _CLASS_ROWS, RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY, FAMILY
) + f"\nSELECT {_PATENT_FAMILY_COLUMNS} FROM family"

LOAD_AUDIT_SQL = _with(*_ALL) + """
SELECT 'families' AS metric, CAST(count(*) AS BIGINT) AS value FROM family
UNION ALL SELECT 'granted', CAST(count(*) FILTER (WHERE granted = 1) AS BIGINT) FROM family
UNION ALL SELECT 'applications', CAST(count(*) FILTER (WHERE granted = 0) AS BIGINT) FROM family
UNION ALL SELECT 'with_cpc', CAST(count(*) FILTER (WHERE cpc_codes <> '') AS BIGINT) FROM family
UNION ALL SELECT 'unmapped', CAST(count(*) FILTER (WHERE primary_field_number IS NULL) AS BIGINT) FROM family
UNION ALL SELECT 'applicant_rows', CAST(count(*) AS BIGINT) FROM assignees
UNION ALL SELECT 'class_rows', CAST(count(*) AS BIGINT) FROM class_rows
UNION ALL SELECT 'country_rows', CAST(count(*) AS BIGINT) FROM bridge
UNION ALL SELECT 'ipc_subclasses', CAST(count(DISTINCT code) FILTER (WHERE scheme = 'ipc') AS BIGINT) FROM class_rows
UNION ALL SELECT 'companies', CAST(count(DISTINCT name) AS BIGINT) FROM assignees"""

FACETS_SQL = _with(*_ALL) + """
, countries AS (SELECT country_code, count(DISTINCT family_id) AS n FROM bridge GROUP BY country_code),
classes AS (SELECT DISTINCT scheme, code FROM class_rows),
meta AS (
  SELECT 'total_families' AS label, CAST(count(*) AS VARCHAR) AS value, 1 AS position FROM family
  UNION ALL SELECT 'total_companies', CAST(count(DISTINCT name) AS VARCHAR), 2 FROM assignees
  UNION ALL SELECT 'year_min', CAST(min(filing_year) AS VARCHAR), 3 FROM family
  UNION ALL SELECT 'year_max', CAST(max(filing_year) AS VARCHAR), 4 FROM family
)
SELECT 'field' AS facet, CAST(field_number AS VARCHAR) AS value, field_name AS label,
  CAST(row_number() OVER (ORDER BY field_number) AS INTEGER) AS position FROM field_dim
UNION ALL
SELECT 'country', country_code, NULL, CAST(row_number() OVER (ORDER BY n DESC, country_code) AS INTEGER) FROM countries
UNION ALL
SELECT scheme, code, NULL, CAST(row_number() OVER (PARTITION BY scheme ORDER BY code) AS INTEGER) FROM classes
UNION ALL
SELECT 'meta', value, label, position FROM meta"""

SEARCH_SQL.update({
    "build_family_dataset": BUILD_FAMILY_DATASET_SQL,
    "build_us_europe_dataset": BUILD_US_EUROPE_DATASET_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "facets": FACETS_SQL,
})

_CITED_SCOPED = """
scoped AS (
  SELECT * FROM rollup WHERE filing_year BETWEEN 1930 AND 2026 AND us_eu
)"""

TOP_CITED_FAMILIES_SQL = _with(
    PUB, FAM, CODES, ROLLUP, _CITED_SCOPED, _ASSIGNEES, _CLASS_ROWS, RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY, FAMILY,
    EDGES, FORWARD,
) + """
SELECT f.family_id, f.rep_publication, f.filing_year, f.primary_field_name, w.n_forward_citations
FROM forward w JOIN family f USING (family_id)
ORDER BY w.n_forward_citations DESC, f.family_id LIMIT 25"""

SEARCH_SQL["top_cited_families"] = TOP_CITED_FAMILIES_SQL

EXPORT_REGISTER_SQL = ANSWER_SEARCH_REQUESTS_SQL.split("SELECT r.request_id, CAST(count(m.family_id)")[0] + f"""
, checked AS (
  SELECT *, coalesce(len(cols) > 0 AND list_bool_and(list_transform(cols, lambda c: coalesce(c IN ({_ALLOWED}), false))), false) AS accepted
  FROM cleaned WHERE is_export
),
totals AS (SELECT request_id, count(*) AS n FROM matches GROUP BY request_id)
SELECT request_id, CASE WHEN accepted THEN 'done' ELSE 'rejected' END AS status, CASE WHEN accepted THEN cols END AS columns,
  CASE WHEN accepted THEN row_limit END AS row_limit, CASE WHEN accepted THEN least(row_limit, coalesce(n, 0)) END AS n_rows
FROM checked LEFT JOIN totals USING (request_id)"""
