"""String helpers for code normalization, blank checks and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, rtrim, upper


def normalize_code(code: Column | str) -> Column:
    """Normalize a code for comparison by trimming trailing spaces and converting to uppercase."""
    return upper(rtrim(code))


def matches_code(column: Column | str, code: str) -> Column:
    return normalize_code(column) == normalize_code(lit(code))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
