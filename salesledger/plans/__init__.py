"""Runnable reports and jobs.

Every public function here takes ``(spark, tables_dir)`` (plus keyword
parameters with the default values of the report) and returns a DataFrame.
``tables_dir`` is the folder holding one Parquet table per input name.
"""
