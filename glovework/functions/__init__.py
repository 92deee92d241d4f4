"""Column expressions for parsing raw cell text.

All use built-in Spark expressions. Malformed input returns null regardless of the session's ANSI mode.
"""
