"""Reference SQL (DuckDB dialect) for indicators, mirrors, the search store and linked vendor patents, used by the test suite."""

from __future__ import annotations

from patfold.plans.citations_sql import EDGES, FORWARD
from patfold.plans.families_sql import _CLASSIFY_FAMILY_CODES, _PRIMARY, CLASSIFY, CODES, FAM, PUB, ROLLUP, RULES, SCOPED, _with
from patfold.plans.lean_sql import _CLASSIFY_LEAN, FIELD_WEIGHTS, LEAN
from patfold.plans.search_sql import _ALL

TECHNOLOGY_SPILLOVER_SQL = _with(*_ALL) + """,
profile AS (
  SELECT a.name, f.primary_field_number AS field, count(DISTINCT a.family_id) AS n
  FROM assignees a JOIN family f USING (family_id) WHERE f.primary_field_number IS NOT NULL GROUP BY ALL
),
company AS (SELECT name, sum(n) AS n, sqrt(sum(n * n)) AS length FROM profile GROUP BY name),
pairs AS (
  SELECT p.name, q.name AS other, sum(p.n * q.n) AS product FROM profile p JOIN profile q USING (field)
  WHERE p.name <> q.name GROUP BY ALL
)
SELECT c.name AS company, CAST(c.n AS BIGINT) AS n_families,
  round(coalesce((SELECT sum(product / c.length / o.length * o.n) FROM pairs JOIN company o ON o.name = other WHERE pairs.name = c.name), 0), 6) AS spillover
FROM company c"""

CITATION_BREADTH_SQL = _with(*_ALL, EDGES) + """,
neighbours AS (
  SELECT cited_family AS family_id, true AS citing, citing_family AS other FROM edges
  UNION ALL SELECT citing_family, false, cited_family FROM edges
),
counted AS (
  SELECT n.family_id, n.citing, o.primary_field_number AS field, count(*) AS n
  FROM neighbours n JOIN family f ON f.family_id = n.family_id JOIN family o ON o.family_id = n.other
  WHERE o.primary_field_number IS NOT NULL GROUP BY ALL
),
spread AS (SELECT family_id, citing, sum(n) AS n, 1 - sum(n * n) / (sum(n) * sum(n)) AS breadth FROM counted GROUP BY ALL)
SELECT family_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_citing, c.breadth AS generality,
  CAST(coalesce(d.n, 0) AS BIGINT) AS n_cited, d.breadth AS originality
FROM (SELECT * FROM spread WHERE citing) c FULL JOIN (SELECT * FROM spread WHERE NOT citing) d USING (family_id)"""

KNOWLEDGE_FLOWS_SQL = _with(*_ALL, EDGES) + """,
share AS (SELECT *, 1.0 / count(*) OVER (PARTITION BY family_id) AS part FROM bridge)
SELECT a.filing_year, a.country_code AS citing_country, b.country_code AS cited_country,
  CAST(sum(a.part * b.part) AS DOUBLE) AS citations, CAST(count(*) AS BIGINT) AS edges
FROM edges e JOIN share a ON a.family_id = e.citing_family JOIN share b ON b.family_id = e.cited_family GROUP BY ALL"""

MIRROR_DRIFT_SQL = _with(*_ALL) + """,
mirrored AS (SELECT DISTINCT family_id, rep_publication, filing_year, granted, n_publications FROM mirror_families),
applicants AS (
  SELECT family_id, count(*) FILTER (WHERE there = 1) AS missing, count(*) FILTER (WHERE there = 2) AS extra
  FROM (
    SELECT family_id, name, country_code, bit_or(side) AS there FROM (
      SELECT family_id, name, country_code, 1 AS side FROM assignees
      UNION ALL SELECT family_id, name, country_code, 2 FROM mirror_assignees
    ) GROUP BY ALL
  ) GROUP BY family_id
),
ids AS (SELECT family_id FROM family UNION SELECT family_id FROM mirrored UNION SELECT family_id FROM applicants),
compared AS (
  SELECT i.family_id, f.family_id IS NOT NULL AS here, m.family_id IS NOT NULL AS there,
    list_filter([
      CASE WHEN f.rep_publication IS DISTINCT FROM m.rep_publication THEN 'rep_publication' END,
      CASE WHEN f.filing_year IS DISTINCT FROM m.filing_year THEN 'filing_year' END,
      CASE WHEN f.granted IS DISTINCT FROM m.granted THEN 'granted' END,
      CASE WHEN f.n_publications IS DISTINCT FROM m.n_publications THEN 'n_publications' END
    ], lambda x: x IS NOT NULL) AS changed
  FROM ids i LEFT JOIN family f USING (family_id) LEFT JOIN mirrored m USING (family_id)
)
SELECT family_id,
  CASE WHEN here AND NOT there THEN 'missing' WHEN there AND NOT here THEN 'gone' WHEN NOT here THEN 'orphan'
    WHEN len(changed) > 0 THEN 'stale' ELSE 'current' END AS state,
  CASE WHEN here AND there THEN changed ELSE [] END AS stale_columns,
  coalesce(missing, 0) AS missing_applicants, coalesce(extra, 0) AS extra_applicants
FROM compared LEFT JOIN applicants USING (family_id)"""

DATASET_PROVENANCE_SQL = _with(PUB, LEAN, RULES, _CLASSIFY_LEAN, FIELD_WEIGHTS) + """,
counts AS (
  SELECT (SELECT count(DISTINCT publication_number) FROM publications) AS publications,
    (SELECT count(DISTINCT publication_number) FROM publications WHERE family_id IS NULL OR family_id = '-1') AS without_family,
    (SELECT count(*) FROM lean_base) AS families,
    (SELECT count(*) FROM lean_base WHERE earliest_filing_date IS NULL) AS undated,
    (SELECT count(*) FROM lean_base WHERE earliest_filing_date // 10000 NOT BETWEEN 2000 AND 2026) AS out_of_range,
    (SELECT count(*) FROM lean) AS kept,
    (SELECT count(*) FROM lean WHERE family_id NOT IN (SELECT family_id FROM lean_fields)) AS unmapped
)
SELECT 'source' AS key, 'publications' AS value UNION ALL SELECT 'unit', 'DOCDB family, earliest filing year'
UNION ALL SELECT 'year_range', '2000-2026' UNION ALL SELECT 'concordance', 'tech_rules'
UNION ALL SELECT name, CAST(n AS VARCHAR) FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME name VALUE n)"""

# The view ``patent`` holds loaded vendor patents: publication_number and owner.
LINK_VENDOR_PATENTS_SQL = _with(PUB, FAM, CODES, ROLLUP, EDGES, FORWARD) + """,
hit AS (
  SELECT v.publication_number AS vendor_number, min(p.publication_number) AS publication_number
  FROM patent v JOIN publications p ON replace(p.publication_number, '-', '') = v.publication_number GROUP BY ALL
)
SELECT v.publication_number AS vendor_number, h.publication_number, r.family_id, r.filing_year, r.granted,
  CASE WHEN r.family_id IS NOT NULL THEN coalesce(f.n_forward_citations, 0) END AS n_forward_citations, v.owner
FROM patent v LEFT JOIN hit h ON h.vendor_number = v.publication_number LEFT JOIN pub p ON p.publication_number = h.publication_number
LEFT JOIN rollup r ON r.family_id = p.family_id LEFT JOIN forward f ON f.family_id = p.family_id"""

FIRM_PATENT_PANEL_SQL = _with(*_ALL, EDGES, FORWARD) + r""",
company AS (
  SELECT DISTINCT trim(regexp_replace(upper(replace(owner, 'ß', 'SS')), '\s+', ' ', 'g')) AS company FROM patent
),
named AS (
  SELECT DISTINCT family_id, trim(regexp_replace(upper(replace(name, 'ß', 'SS')), '\s+', ' ', 'g')) AS company FROM assignees
)
SELECT company, f.filing_year, CAST(count(f.family_id) AS BIGINT) AS families, CAST(coalesce(sum(f.granted), 0) AS BIGINT) AS granted,
  CAST(coalesce(sum(w.n_forward_citations), 0) AS BIGINT) AS forward_citations
FROM company LEFT JOIN named n USING (company) LEFT JOIN family f ON f.family_id = n.family_id LEFT JOIN forward w ON w.family_id = n.family_id
WHERE company <> '' GROUP BY ALL"""

MAINTAIN_MIRROR_SQL = _with(*_ALL) + """
SELECT family_id, rep_publication, filing_year, granted, n_publications, CASE WHEN filing_year <= 2012 THEN 1 ELSE 2 END AS added_by_run,
  (SELECT count(*) FROM assignees a WHERE a.family_id = f.family_id) AS n_assignee_rows
FROM family f"""

BUILD_SEARCH_STORE_SQL = _with(*_ALL) + """,
stored AS (
  SELECT 'patent_family' AS table_name, family_id FROM family
  UNION ALL SELECT 'family_assignee', family_id FROM assignees
  UNION ALL SELECT 'family_country', family_id FROM bridge
  UNION ALL SELECT 'family_class', family_id FROM class_rows
  UNION ALL SELECT 'family_field', family_id FROM (SELECT DISTINCT family_id, field_number FROM ipc_codes_of WHERE field_number IS NOT NULL)
  UNION ALL SELECT 'family_inventor_country', family_id FROM (
    SELECT DISTINCT p.family_id, u.i.country_code FROM pub p, unnest(p.inventor_harmonized) AS u(i)
    WHERE u.i.country_code IS NOT NULL AND u.i.country_code <> '')
)
SELECT table_name, filing_year, count(*) AS n_rows, count(DISTINCT family_id) AS n_families
FROM stored JOIN family USING (family_id) GROUP BY ALL"""

CITATION_IMPACT_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED.replace("AND named", "AND us_eu"), RULES, _CLASSIFY_FAMILY_CODES, _PRIMARY, EDGES, FORWARD) + """,
rated AS (
  SELECT s.family_id, s.filing_year, p.primary_field_number, coalesce(w.n_forward_citations, 0) AS n
  FROM scoped s JOIN primary_of p USING (family_id) LEFT JOIN forward w USING (family_id)
  WHERE s.granted = 1 AND p.primary_field_number IS NOT NULL
)
SELECT family_id, filing_year, primary_field_number, n AS n_forward_citations, count(*) OVER cohort AS cohort_families,
  n / nullif(avg(n) OVER cohort, 0) AS relative_citations, rank() OVER (cohort ORDER BY n DESC) AS cohort_rank
FROM rated WINDOW cohort AS (PARTITION BY filing_year, primary_field_number)"""

GRANT_TIMING_SQL = _with(*_ALL) + """,
ending AS (SELECT greatest(max(publication_date), max(grant_date)) AS last FROM publications),
watched AS (
  SELECT primary_field_number AS field, granted,
    coalesce(grant_date, last) // 10000 * 12 + coalesce(grant_date, last) // 100 % 100 - filing_date // 10000 * 12 - filing_date // 100 % 100 AS months
  FROM family, ending WHERE primary_field_number IS NOT NULL AND filing_date IS NOT NULL
),
steps AS (
  SELECT w.field, w.months, count(*) FILTER (WHERE granted = 1) AS granted,
    (SELECT count(*) FROM watched a WHERE a.field = w.field AND a.months >= w.months) AS at_risk
  FROM watched w WHERE months >= 0 GROUP BY ALL HAVING count(*) FILTER (WHERE granted = 1) > 0
)
SELECT s.field AS primary_field_number, CAST(s.months AS INTEGER) AS months, s.at_risk, s.granted,
  1 - (SELECT product(1 - t.granted / t.at_risk) FROM steps t WHERE t.field = s.field AND t.months <= s.months) AS share_granted
FROM steps s"""

COMPLETE_APPLICANT_COUNTRIES_SQL = _with(*_ALL) + r""",
listed AS (
  SELECT DISTINCT family_id, trim(regexp_replace(upper(replace(name, 'ß', 'SS')), '\s+', ' ', 'g')) AS company, nullif(upper(trim(country_code)), '') AS code
  FROM assignees
),
usual AS (
  SELECT company, code FROM listed WHERE code IS NOT NULL GROUP BY company, code
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, code) = 1
)
SELECT family_id, company, code AS country_code, 'given' AS origin FROM listed WHERE code IS NOT NULL AND company <> ''
UNION ALL
SELECT family_id, company, coalesce(max(u.code), ''), CASE WHEN max(u.code) IS NULL THEN 'unknown' ELSE 'filled' END
FROM listed l LEFT JOIN usual u USING (company) WHERE company <> '' GROUP BY family_id, company HAVING count(l.code) = 0"""

CITATION_LOCALIZATION_SQL = _with(*_ALL, EDGES) + """,
place AS (SELECT DISTINCT family_id, country_code FROM bridge),
located AS (SELECT family_id, filing_year, primary_field_number AS field FROM family WHERE family_id IN (SELECT family_id FROM place)),
control AS (
  SELECT e.citing_family, e.cited_family, o.family_id FROM edges e JOIN located c ON c.family_id = e.citing_family
  JOIN located d ON d.family_id = e.cited_family JOIN located o ON o.filing_year = c.filing_year AND o.field = c.field
  WHERE o.family_id NOT IN (e.citing_family, e.cited_family)
),
share AS (
  SELECT c.citing_family, k.country_code, avg(CASE WHEN h.family_id IS NULL THEN 0 ELSE 1 END) AS expected
  FROM control c JOIN place k ON k.family_id = c.cited_family
  LEFT JOIN place h ON h.family_id = c.family_id AND h.country_code = k.country_code GROUP BY c.citing_family, c.cited_family, k.country_code
)
SELECT s.country_code, count(*) AS citations, count(h.family_id) AS domestic, sum(expected) AS expected_domestic
FROM share s LEFT JOIN place h ON h.family_id = s.citing_family AND h.country_code = s.country_code GROUP BY s.country_code"""

SOURCE_COVERAGE_SQL = _with(RULES, CLASSIFY.format(
    codes="SELECT DISTINCT u.c.code AS code FROM publications, unnest(ipc) AS u(c) WHERE u.c.code IS NOT NULL"
)) + """,
document AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY publication_number) = 1),
fielded AS (
  SELECT DISTINCT publication_number FROM (SELECT publication_number, unnest(ipc).code AS code FROM document)
  JOIN classified USING (code) WHERE field_number IS NOT NULL
),
cited AS (
  SELECT p.publication_number, count(*) AS n, count(d.publication_number) AS found
  FROM (SELECT DISTINCT publication_number, unnest(citation).publication_number AS cited FROM document) p
  LEFT JOIN document d ON d.publication_number = p.cited WHERE p.cited <> '' GROUP BY ALL
)
SELECT country_code, CAST(nullif(publication_date, 0) // 10000 AS INTEGER) AS publication_year, count(*) AS publications,
  count(*) FILTER (WHERE family_id <> '-1') AS with_family, count(f.publication_number) AS with_field,
  count(*) FILTER (WHERE len(list_filter(assignee_harmonized, lambda a: a.name <> '')) > 0) AS with_applicant,
  count(*) FILTER (WHERE len(list_filter(assignee_harmonized, lambda a: a.name <> '' AND a.country_code <> '')) > 0) AS with_applicant_country,
  count(*) FILTER (WHERE len(list_filter(inventor_harmonized, lambda i: i.country_code <> '')) > 0) AS with_inventor_country,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS citations, CAST(coalesce(sum(c.found), 0) AS BIGINT) AS citations_found
FROM document d LEFT JOIN fielded f USING (publication_number) LEFT JOIN cited c USING (publication_number) GROUP BY ALL"""

INDICATORS_SQL = {
    "maintain_mirror": MAINTAIN_MIRROR_SQL,
    "build_search_store": BUILD_SEARCH_STORE_SQL,
    "mirror_drift": MIRROR_DRIFT_SQL,
    "dataset_provenance": DATASET_PROVENANCE_SQL,
}
