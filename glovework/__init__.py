"""Spark jobs that turn scraped pages and uploaded files about goalkeeping into structured tables."""

__version__ = "0.2.0"
