"""Whole jobs: functions of ``(spark, data_dir)`` that read the named tables
of a data folder and return the job's result as a DataFrame."""
