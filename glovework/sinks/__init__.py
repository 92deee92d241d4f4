"""Data sinks: catalog tables with idempotent load modes, CSV archives and relational databases."""
