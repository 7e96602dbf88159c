"""Predefined jobs and reports over a data directory.

Each is a function ``(spark, data_dir)`` that returns a DataFrame. Those that write tables also
accept an ``output`` directory, which defaults to a new scratch directory. The companion ``*_sql``
modules compute the same results in DuckDB SQL, as an independent reference for the tests.
"""
