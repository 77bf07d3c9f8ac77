"""Structured Streaming versions of the ingest, rollup and alerting jobs.

Readings can arrive days late and must not be dropped. A watermark would either drop late rows or require
unbounded state, so most streams here keep their state in warehouse tables instead: each micro-batch reads
only the affected days and is applied to each table exactly once.
"""
