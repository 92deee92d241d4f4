"""Readers for the raw input tables and the pages and files stored in them.

Pages and files are stored one per row and decoded in parallel into rows of strings. Column naming, casting and
cleaning are left to Spark expressions.
"""
