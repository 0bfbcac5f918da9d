"""Jobs and reports, organized into one package per domain.

In each package, ``queries`` defines the reports. Every report is a function that takes ``(spark, data_dir)`` and
returns a DataFrame. Where possible, ``sql`` provides independent reference implementations in DuckDB SQL, and the
tests compare the results.
"""
