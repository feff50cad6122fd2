"""Ingestion, serving tables and analytics for 5v5 match logs on Apache Spark."""

__version__ = "0.1.0"
