"""Batch jobs and reports, grouped by domain.

A function that takes ``(spark, data_dir)`` is a standalone query over a directory of input tables.
Queries that write data use a fresh scratch warehouse and return what they wrote. Each package's
``sql`` module provides equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
