"""Ready-made jobs over the project's tables.

Each job is a function ``(spark, data_dir)`` returning a DataFrame.  ``data_dir``
is a folder of Parquet tables (``person_records.parquet``, ``uploads.parquet``,
...).  Jobs that write files put them in a fresh folder under the session's
shared checkpoint folder.  Where a job's result is fully determined by its
input tables, a module-level ``*_SQL`` constant states the same result in
plain SQL over those tables, as an independent check.
"""
