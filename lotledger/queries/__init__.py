"""Predefined queries: functions that take a SparkSession and data directory and return a DataFrame.

Each query reads its input tables, runs a job with default parameters, and returns monetary amounts
as doubles. Jobs that write output use a scratch store; call the job directly or use the CLI to
choose the output location. Equivalent SQL statements, where possible, are in ``sql/``.
"""
