"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

# Token patterns: runs of digits, a-z and non-ASCII characters (lowercase A-Z first), or runs of non-whitespace.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE_SEPARATED = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def cast_id(column: str = "doc_id") -> Column:
    return col(column).cast("bigint").alias(column)


def document_key() -> Column:
    """Build a composite key from the id and text hash, to distinguish documents with null or duplicate ids.

    Only rows with the same id and text share a key.
    """
    return struct(cast_id(), xxhash64(text_or_empty()).alias("text_hash"))


def alphanumeric_words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(ALPHANUMERIC), 0
    )


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(SPACE_SEPARATED)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced directly in a higher-order function's lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
