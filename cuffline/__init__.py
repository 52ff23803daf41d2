"""Spark jobs that build ML tables and reports from an insurer's hypertension visit records."""

__version__ = "0.1.0"
