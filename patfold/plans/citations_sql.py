"""Reference SQL (DuckDB dialect) for the citation jobs, used by the test suite."""

from __future__ import annotations

from patfold.plans.families_sql import CODES, FAM, PUB, ROLLUP, SCOPED, _with

EDGES = """
edges AS (
  SELECT DISTINCT p.family_id AS citing_family, t.family_id AS cited_family
  FROM pub p, unnest(p.citation) AS u(c)
  JOIN pub t ON t.publication_number = u.c.publication_number
  WHERE u.c.publication_number IS NOT NULL AND u.c.publication_number <> ''
    AND p.family_id <> t.family_id
)"""

# Cited scope: granted families of 1930-2026 with a US or European applicant entry.
FORWARD = """
forward AS (
  SELECT e.cited_family AS family_id, CAST(count(DISTINCT e.citing_family) AS BIGINT) AS n_forward_citations
  FROM edges e JOIN rollup r ON r.family_id = e.cited_family
  WHERE r.granted = 1 AND r.filing_year BETWEEN 1930 AND 2026 AND r.us_eu
  GROUP BY e.cited_family
)"""

CITATION_EDGES_SQL = _with(PUB, EDGES) + "\nSELECT citing_family, cited_family FROM edges"

BUILD_FORWARD_CITATIONS_SQL = _with(PUB, FAM, CODES, ROLLUP, EDGES, FORWARD) + """
SELECT family_id, n_forward_citations FROM forward"""

ATTACH_FORWARD_CITATIONS_SQL = _with(PUB, FAM, CODES, ROLLUP, SCOPED, EDGES, FORWARD) + """
SELECT s.family_id, coalesce(f.n_forward_citations, 0) AS n_forward_citations
FROM scoped s LEFT JOIN forward f USING (family_id)"""

CITATIONS_SQL = {
}
