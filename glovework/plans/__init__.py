"""Loads and reports, organized by domain.

In each package, `queries` binds the DataFrame functions to a directory of input tables, and `sql` provides
equivalent DuckDB queries to verify the results independently.
"""
