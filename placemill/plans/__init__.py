"""Batch jobs, grouped by domain.

In every package the modules transform DataFrames, and ``jobs`` binds them to a directory of input
tables. An accompanying ``.sql`` file defines a job's expected result in DuckDB SQL, for the tests.
"""
