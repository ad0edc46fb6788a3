"""End-to-end jobs over a source folder of input tables.

Every public job takes ``(spark, source_dir)`` plus keyword parameters and
returns a DataFrame.  Jobs that store tables write below the session's
shared work folder (``spark.checkpoint.dir``).
"""
