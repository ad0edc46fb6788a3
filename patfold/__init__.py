"""patfold: patent-family analytics on Spark.

Rolls nested patent publications up into families, classifies them into
technology fields, counts them whole and fractionally, counts forward
citations, answers faceted search requests, exports CSV extracts, mirrors
the built dataset and loads vendor spreadsheet exports, all as DataFrame
jobs that Catalyst plans and Spark distributes.

Layout:

* ``sources``   - readers with explicit schemas (publications, rules,
  workbooks, search requests).
* ``functions`` - column expressions (code parsing, date printing, text
  cleaning) that stay inside whole-stage code generation.
* ``operators`` - DataFrame-to-DataFrame building blocks (roll-ups,
  classification, citations, search, statistics, workbook records).
* ``plans``     - end-to-end jobs that take ``(spark, source_dir)``, build or
  reuse stored datasets and return result DataFrames.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
