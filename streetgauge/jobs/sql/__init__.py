"""Independent reference implementations of the jobs in DuckDB SQL.

Each statement gives a job's expected output for its default arguments, or for those used in ``streetgauge.examples``.
The statements are written for clarity, not speed, and the tests compare job output against them. A ``${name}``
placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def load_statement(name: str) -> str:
    """Load the statement in ``name.sql`` and recursively expand its references to other statements."""
    return expand_references(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_references(text: str) -> str:
    template = Template(text)
    return template.safe_substitute(
        {name: f"({load_statement(name)})" for name in template.get_identifiers()}
    )
