"""Structured Streaming versions of the incremental jobs.

Each job takes in the files that have arrived since its last run.  Spark's
checkpoint holds its progress and its state store what earlier files
contributed, so a restart neither loses rows nor counts them twice.
"""
