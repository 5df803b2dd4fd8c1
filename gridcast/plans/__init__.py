"""Predefined jobs and reports. Each takes a session and a table directory and returns a DataFrame.

A module's ``<module>_sql`` counterpart holds the DuckDB reference queries that the tests use to
verify its exact results.
"""
