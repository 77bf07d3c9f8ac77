"""DuckDB reference queries used to test the corpus jobs that have a single correct result."""

from __future__ import annotations

from importlib import resources


def load_statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
