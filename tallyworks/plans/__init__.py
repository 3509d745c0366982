"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and optional parameters and returns a DataFrame. Each
module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
