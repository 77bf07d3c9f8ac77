"""Data sources and sinks: schemas, stored tables, JSON input and JSON exports."""
