"""Parsers for device input: one JSON object per queue message, or one JSON array per gateway payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    lower,
    map_values,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from streetgauge.functions.fence import with_pushdown_barrier
from streetgauge.functions.parsing import parse_timestamp, parse_measurement
from streetgauge.functions.text import is_blank
from streetgauge.plans.sizes import repartition_if_small

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The format that nearly all devices send: the three fields in order, with no escapes and a plain number.
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_STANDARD_MESSAGE_PATTERN = rf'(?i)\A\{{"sensor_?code":{_UNESCAPED_STRING_PATTERN},"value":-?(?:0|[1-9]\d*+)(?:\.\d++)?,"timestamp":{_UNESCAPED_STRING_PATTERN}\}}\z'

# A value with an exponent or a very long fraction, which Spark's JSON parser would read as a lossy double.
_INEXACT_VALUE_PATTERN = (
    r'("value"\s*:\s*)(-?(?:0|[1-9]\d*)(?:(?:\.\d+)?[eE][+-]?\d+|\.\d{24,}))'
)


def parse_messages(messages: DataFrame, body_column: str = "body") -> DataFrame:
    """Add ``outcome``, ``sensor_code``, ``reading_value`` and ``device_at`` to each queue message.

    Field names are case-insensitive, ``sensorcode`` is accepted as an alias of ``sensor_code``, and only
    top-level fields are read. The outcome is

    * ``ok`` for a string code, a number that fits the measurement type, and a missing or valid timestamp;
    * ``dropped`` for JSON null or a missing or blank code, as there is no device to report the error to;
    * ``malformed`` otherwise, and whenever the code, value or timestamp field is duplicated.

    The other three columns are null unless the outcome is ``ok``.
    """
    body = col(body_column)
    # Fast path: splitting a standard message on quotes is several times faster. Only the rest are parsed as JSON.
    parsed = repartition_if_small(messages).withColumn(
        "_cut", when(body.rlike(_STANDARD_MESSAGE_PATTERN), split(body, '"'))
    )
    is_standard = col("_cut").isNotNull()
    nonstandard_body = when(~is_standard, body)
    parsed = _with_json_types(
        _with_json_fields(parsed, nonstandard_body), nonstandard_body
    )

    def get_field(name: str) -> Column:
        return get("_texts", array_position("_names", name).cast("int") - 1)

    parsed = parsed.withColumns(
        {
            "_code": coalesce(get("_cut", 3), get_field("sensor_code")),
            "_digits": coalesce(btrim(get("_cut", 6), lit(":,")), "_digits"),
            "_time_text": coalesce(get("_cut", 9), get_field("timestamp")),
        }
    ).withColumns(
        {
            "_value": parse_measurement(col("_digits")),
            "_time": parse_timestamp(col("_time_text")),
        }
    )

    known_fields_sql = (
        "filter(_names, name -> name IN ('sensor_code', 'value', 'timestamp'))"
    )
    is_well_formed = is_standard | expr(
        f"coalesce(array_distinct({known_fields_sql}) = {known_fields_sql}, false)"
    )
    is_json_null = btrim(body, lit(" \t\r\n")) == "null"
    code_is_string = is_standard | (col("_code_type") == "STRING")
    outcome = (
        when(~is_well_formed, when(is_json_null, "dropped").otherwise("malformed"))
        .when(is_blank(col("_code")), "dropped")
        .when(
            code_is_string
            & expr("_value IS NOT NULL AND (_time IS NOT NULL OR _time_text IS NULL)"),
            "ok",
        )
        .otherwise("malformed")
    )
    is_ok = col("_outcome") == "ok"
    output_columns = {
        "outcome": col("_outcome"),
        "sensor_code": when(is_ok, col("_code")),
        "reading_value": when(is_ok, col("_value")),
        "device_at": when(is_ok, col("_time")),
    }
    return with_pushdown_barrier(
        parsed.withColumn("_outcome", outcome), **output_columns
    ).select(*messages.columns, *output_columns)


def parse_payloads(payloads: DataFrame, body_column: str = "body") -> DataFrame:
    """Explode each gateway payload into one row per array element and drop the body column.

    The added columns are ``element_index``, ``sensor_code``, ``reading_value`` (a number, quoted or not),
    ``device_at`` and ``raw_payload``. Field names are case-sensitive, and an invalid field becomes null.
    A body that is not a JSON array produces one row with a null index, whose ``refusal`` is ``blank`` or
    ``malformed`` and whose ``raw_payload`` is the body. An empty array produces no rows.
    """
    body = col(body_column)
    parsed = with_pushdown_barrier(
        repartition_if_small(payloads),
        _sealed=try_parse_json(_wrap_with_checksum(body)).try_cast("array<variant>"),
        _quoted=when(
            body.rlike(_INEXACT_VALUE_PATTERN),
            try_parse_json(_quote_inexact_values(body)),
        ),
    )
    has_valid_checksum = _checksum_matches(
        try_variant_get(get("_sealed", 1), "$.seal", "string"), body
    )
    parsed = with_pushdown_barrier(
        parsed,
        _elements=when(
            has_valid_checksum, get("_sealed", 0).try_cast("array<variant>")
        ),
    )

    is_rejected = col("_elements").isNull()
    exact_elements = coalesce(
        when(~is_rejected, col("_quoted").try_cast("array<variant>")), "_elements"
    )
    passthrough_columns = [name for name in payloads.columns if name != body_column]
    exploded = (
        parsed.filter(is_rejected | (size("_elements") > 0))
        .select(
            *passthrough_columns,
            when(
                is_rejected, when(is_blank(body), "blank").otherwise("malformed")
            ).alias("refusal"),
            when(is_rejected, body).alias("_refused_body"),
            arrays_zip(
                col("_elements").alias("sent"), exact_elements.alias("exact")
            ).alias("_elements"),
        )
        .select("*", posexplode_outer("_elements").alias("element_index", "_element"))
    )

    def get_field(name: str, data_type: str = "string") -> Column:
        return try_variant_get("_element.exact", f"$.{name}", data_type)

    code_is_string = schema_of_variant(get_field("sensor_code", "variant")) == "STRING"
    return with_pushdown_barrier(
        exploded,
        sensor_code=when(code_is_string, get_field("sensor_code")),
        reading_value=parse_measurement(get_field("value")),
        device_at=parse_timestamp(get_field("timestamp")),
    ).select(
        *passthrough_columns,
        "refusal",
        "element_index",
        "sensor_code",
        "reading_value",
        "device_at",
        coalesce(to_json("_element.sent"), "_refused_body").alias("raw_payload"),
    )


def _with_json_fields(messages: DataFrame, json_text: Column) -> DataFrame:
    """Add the top-level keys (``_names``) and values (``_texts``), with duplicates; null unless a single JSON object."""
    checksum = get("_sealed", 1)["seal"]
    normalized_names_sql = "transform(map_keys(_members), name -> IF(lower(name) = 'sensorcode', 'sensor_code', lower(name)))"
    return (
        messages.withColumn(
            "_sealed",
            from_json(
                _wrap_with_checksum(json_text),
                "array<map<string,string>>",
                _STRICT_JSON,
            ),
        )
        .withColumn(
            "_members", when(_checksum_matches(checksum, json_text), get("_sealed", 0))
        )
        .withColumns(
            {"_names": expr(normalized_names_sql), "_texts": map_values("_members")}
        )
    )


def _with_json_types(messages: DataFrame, json_text: Column) -> DataFrame:
    """Add the columns that depend on JSON types: ``_code_type``, and the value's ``_digits`` if it is a number."""

    def parse_variants(text: Column) -> Column:
        return from_json(
            text, "sensor_code variant, sensorcode variant, value variant", _STRICT_JSON
        )

    value_type = col("_value_type")
    quoted = parse_variants(_quote_inexact_values(_lowercase_json(json_text)))
    numeric_value = when(value_type == "DOUBLE", quoted["value"]).when(
        value_type != "STRING", col("_typed.value")
    )
    return (
        messages.withColumn("_typed", parse_variants(_lowercase_json(json_text)))
        .withColumn(
            "_code_type",
            schema_of_variant(coalesce("_typed.sensor_code", "_typed.sensorcode")),
        )
        .withColumn("_value_type", schema_of_variant("_typed.value"))
        .withColumn("_digits", numeric_value.try_cast("string"))
    )


def _lowercase_json(json_text: Column) -> Column:
    """Lowercase JSON text, including the Unicode escapes for A to Z (hex 41 to 5a)."""
    lowered_a_to_o = regexp_replace(lower(json_text), r"(\\u00)4(?=[1-9a-f])", r"$1\6")
    return regexp_replace(lowered_a_to_o, r"(\\u00)5(?=[0-9a])", r"$1\7")


def _wrap_with_checksum(json_text: Column) -> Column:
    """Wrap the text in a two-element JSON array whose second element holds its checksum.

    Spark stops parsing after the first JSON value and would accept trailing content. The checksum is parsed
    as the second element only if the text is exactly one value.
    """
    return concat(
        lit("["),
        json_text,
        lit(',{"seal":"'),
        xxhash64(json_text).cast("string"),
        lit('"}]'),
    )


def _checksum_matches(checksum: Column, json_text: Column) -> Column:
    return (size("_sealed") == 2) & (checksum == xxhash64(json_text).cast("string"))


def _quote_inexact_values(json_text: Column) -> Column:
    return regexp_replace(json_text, _INEXACT_VALUE_PATTERN, '$1"$2"')
