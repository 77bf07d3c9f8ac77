"""Spark jobs for ingestion, alerting, rollups and reporting on a network of city sensors."""

__version__ = "0.1.0"
