"""Strict parsers for raw device input. Malformed values return null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    substring_index,
    translate,
    unix_micros,
    weekday,
    weekofyear,
    when,
)

from streetgauge.functions.decimals import MEASUREMENT_TYPE

_JSON_NUMBER = r"\A[ \t\r\n]*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?[ \t\r\n]*\z"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
# The format used by nearly all devices, which Spark can parse without normalization.
_CANONICAL_TIMESTAMP = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
# A calendar, ordinal or week date followed by a time. Both must use the same format, either extended or basic.
_ISO_8601_TIMESTAMP = (
    r"\A\d{4}(-(\d\d-\d\d|\d{3}|W\d\d-[1-7])T\d\d(:\d\d(:\d\d([.,]\d+)?)?)?"
    rf"|(\d{{3,4}}|W\d\d[1-7])T\d\d(\d\d(\d\d([.,]\d+)?)?)?){_OFFSET}?\z"
)

# Valid range in epoch microseconds, from the start of year 1 to the end of year 9999.
_TIMESTAMP_RANGE_MICROS = (-62_135_596_800_000_000, 253_402_300_799_999_999)


def parse_measurement(text: Column) -> Column:
    """Parse a JSON number at full precision and round to 4 decimal places. Return null if invalid or out of range."""
    # Check the magnitude first because rescaling a decimal such as 1e-999999999 crashes the task.
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = when(magnitude < 1e-5, lit(0).cast(MEASUREMENT_TYPE)).when(
        magnitude < 1e15, text.try_cast(MEASUREMENT_TYPE)
    )
    return when(text.rlike(_JSON_NUMBER), decimal_value)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid.

    Values are truncated to microseconds and assumed to be UTC unless they include an offset.
    """
    normalized = (
        when(text.rlike(rf"{_CANONICAL_TIMESTAMP}{_OFFSET}\z"), text)
        .when(text.rlike(rf"{_CANONICAL_TIMESTAMP}\z"), concat(text, lit("Z")))
        .when(text.rlike(_ISO_8601_TIMESTAMP), _normalize_iso_timestamp(text))
    )
    parsed = normalized.try_cast("timestamp")
    is_in_range = ~substring(text, 1, 4).isin("0000", "0001", "9999") | unix_micros(
        parsed
    ).between(*_TIMESTAMP_RANGE_MICROS)
    return when(is_in_range, parsed)


def _normalize_iso_timestamp(text: Column) -> Column:
    date_part = _parse_basic_iso_date(translate(substring_index(text, "T", 1), "-", ""))
    hhmmss = rpad(translate(regexp_extract(text, r"T([\d:]+)", 1), ":", ""), 6, "0")
    fraction = translate(regexp_extract(text, r"[.,]\d+", 0), ",", ".")
    offset = regexp_extract(concat(text, lit("Z")), rf"T[\d:.,]+{_OFFSET}", 1)
    return concat(
        date_part.cast("string"),
        regexp_replace(hhmmss, "(..)(..)(..)", "T$1:$2:$3"),
        fraction,
        offset,
    )


def _parse_basic_iso_date(text: Column) -> Column:
    """Parse a basic-format ISO date (``20240131``, ``2024031`` or ``2024W053``). Return null for nonexistent dates."""

    def extract_int(start: int, length: int) -> Column:
        return substring(text, start, length).try_cast("int")

    year = extract_int(1, 4)
    ordinal_date = date_add(make_date(year, lit(1), lit(1)), extract_int(5, 3) - 1)
    week_one_anchor = make_date(year, lit(1), lit(4))
    week_date = date_add(
        week_one_anchor,
        7 * extract_int(6, 2) + extract_int(8, 1) - 8 - weekday(week_one_anchor),
    )
    return (
        when(
            text.contains("W"),
            when(weekofyear(week_date) == extract_int(6, 2), week_date),
        )
        .when(F.length(text) == 7, when(F.year(ordinal_date) == year, ordinal_date))
        .otherwise(regexp_replace(text, "(....)(..)(..)", "$1-$2-$3").try_cast("date"))
    )
