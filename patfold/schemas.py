"""Explicit schemas of every input and stored table.  Types are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

CODE = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("first", T.BooleanType()),
        T.StructField("inventive", T.BooleanType()),
    ]
)
PARTY = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("country_code", T.StringType())]
)
CITATION = T.StructType(
    [
        T.StructField("publication_number", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

PUBLICATIONS = T.StructType(
    [
        T.StructField("publication_number", T.StringType()),
        T.StructField("application_number", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("kind_code", T.StringType()),
        T.StructField("family_id", T.StringType()),
        T.StructField("filing_date", T.IntegerType()),
        T.StructField("priority_date", T.IntegerType()),
        T.StructField("publication_date", T.IntegerType()),
        T.StructField("grant_date", T.IntegerType()),
        T.StructField("ipc", T.ArrayType(CODE)),
        T.StructField("cpc", T.ArrayType(CODE)),
        T.StructField("assignee_harmonized", T.ArrayType(PARTY)),
        T.StructField("inventor_harmonized", T.ArrayType(PARTY)),
        T.StructField("citation", T.ArrayType(CITATION)),
    ]
)

TECH_RULES = T.StructType(
    [
        T.StructField("rule_no", T.LongType()),
        T.StructField("field_number", T.IntegerType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("sector_number", T.IntegerType()),
        T.StructField("sector_name", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("match_value", T.StringType()),
        T.StructField("maingroup", T.IntegerType()),
        T.StructField("note", T.StringType()),
        T.StructField("source_token", T.StringType()),
    ]
)

WORKBOOK_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MIRROR_FAMILIES = T.StructType(
    [
        T.StructField("family_id", T.StringType()),
        T.StructField("rep_publication", T.StringType()),
        T.StructField("filing_year", T.IntegerType()),
        T.StructField("granted", T.IntegerType()),
        T.StructField("n_publications", T.IntegerType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

MIRROR_ASSIGNEES = T.StructType(
    [
        T.StructField("family_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

SYNC_LOG = T.StructType(
    [
        T.StructField("sync_id", T.LongType()),
        T.StructField("synced_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("families", T.LongType()),
        T.StructField("rows_pushed", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("field", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("q", T.StringType()),
        T.StructField("y0", T.StringType()),
        T.StructField("y1", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ipc", T.StringType()),
        T.StructField("cpc", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("row_limit", T.StringType()),
    ]
)

# Columns of the enriched family table, in stored order.
PATENT_FAMILY_COLUMNS = [
    "family_id",
    "rep_publication",
    "rep_application",
    "priority_date",
    "filing_date",
    "publication_date",
    "grant_date",
    "filing_year",
    "granted",
    "n_publications",
    "n_bwd_citations",
    "primary_field_number",
    "primary_field_name",
    "n_fields",
    "ipc_main",
    "ipc_codes",
    "cpc_codes",
    "member_publications",
]

# Types of the enriched family table.
PATENT_FAMILY = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("family_id", T.StringType()), ("rep_publication", T.StringType()),
            ("rep_application", T.StringType()), ("priority_date", T.IntegerType()),
            ("filing_date", T.IntegerType()), ("publication_date", T.IntegerType()),
            ("grant_date", T.IntegerType()), ("filing_year", T.IntegerType()), ("granted", T.IntegerType()),
            ("n_publications", T.LongType()), ("n_bwd_citations", T.LongType()),
            ("primary_field_number", T.IntegerType()), ("primary_field_name", T.StringType()),
            ("n_fields", T.IntegerType()), ("ipc_main", T.StringType()), ("ipc_codes", T.StringType()),
            ("cpc_codes", T.StringType()), ("member_publications", T.StringType()),
        ]
    ]
)
