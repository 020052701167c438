"""Batch jobs, grouped by subject area.

Each module provides reusable functions that operate on DataFrames or a warehouse, and ready-made jobs with the signature
`job(spark, inputs)`. `inputs` is a directory of Parquet tables or a mapping of table names to DataFrames. Jobs that write
also take `work_dir`. When rerun with the same `work_dir`, they resume from the tables stored there; jobs that write
a plain directory, such as an export, refuse to overwrite it.
The `.sql` file named after a job defines its expected result in plain SQL; the tests validate the job against it.
"""
