"""Tests for device message parsing. All bodies are synthetic, and most are deliberately malformed."""

import json
from decimal import Decimal

from streetgauge.sources.messages import parse_messages, parse_payloads
from streetgauge.sources.schemas import BULK_PAYLOAD, QUEUE_MESSAGE
from tests.support import utc_timestamp, make_df, values

OUTCOME_CASES = {
    '{"sensor_code":"A","value":1}': "ok",
    ' {\n "VALUE": 1, "SENSORCODE": "A", "timestamp": null }\n': "ok",
    '{"sensor_code":"A","value":1,"link":{"value":"x","sensor_code":null,"n":1,"n":2}}': "ok",
    '{"sensor_code":"A","value":1,"extra":1,"Extra":2,"extra":3}': "ok",
    '{"\\u0053ensor\\u005FC\\u004Fde":"A","\\u0056alue":1e0}': "ok",
    "null": "dropped",
    " null\n": "dropped",
    "{}": "dropped",
    '{"value":"ERR"}': "dropped",
    '{"sensor_code":null,"value":1}': "dropped",
    '{"sensor_code":" \\t\\u00a0","value":1}': "dropped",
    '{"link":{"sensor_code":"A"},"value":1}': "dropped",
    None: "malformed",
    "": "malformed",
    "NULL": "malformed",
    "12": "malformed",
    '"A"': "malformed",
    "{bad": "malformed",
    '[{"sensor_code":"A","value":1}]': "malformed",
    '{"sensor_code":"A","value":1} and more': "malformed",
    '{"sensor_code":"A","value":1},{"sensor_code":"B","value":2}': "malformed",
    '{"sensor_code":"A","value":1}]': "malformed",
    "{'sensor_code':'A','value':1}": "malformed",
    '{"sensor_code":"A"}': "malformed",
    '{"sensor_code":"A","value":null}': "malformed",
    '{"sensor_code":"A","value":"1"}': "malformed",
    '{"sensor_code":"A","value":true}': "malformed",
    '{"sensor_code":"A","value":[1]}': "malformed",
    '{"sensor_code":"A","value":NaN}': "malformed",
    '{"sensor_code":4711,"value":1}': "malformed",
    '{"sensor_code":{},"value":1}': "malformed",
    '{"sensor_code":"A","SensorCode":"A","value":1}': "malformed",
    '{"sensor_code":"A","value":1,"Value":1}': "malformed",
    '{"value":1,"value":1}': "malformed",
    '{"sensor_code":"A","value":1,"\\u0056alue":1}': "malformed",
    '{"sensor_code":"A","value":1,"timestamp":null,"Timestamp":null}': "malformed",
    '{"sensor_code":"A","value":1,"timestamp":1706700000}': "malformed",
}

NUMBER_CASES = {
    "12.5": "12.5",
    "-0.0": "0",
    "0.00005": "0.0001",
    "-0.00005": "-0.0001",
    "0.000049999999999999999999999999999999999999999": "0",
    "8.03E+0": "8.03",
    "1.23456789012345678e13": "12345678901234.5678",
    "99999999999999.9999": "99999999999999.9999",
    "99999999999999.99995": None,
    "100000000000000": None,
    "3.4e38": None,
    "1e999999999": None,
    "1e-999999999": "0",
    "0e99": "0",
}

TIMESTAMP_CASES = {
    "2024-01-30T09:45:00Z": utc_timestamp("09:45"),
    "2024-01-30T09:45:00": utc_timestamp("09:45"),
    "2024-01-30T09:45Z": utc_timestamp("09:45"),
    "2024-01-30T11:45:00+02:00": utc_timestamp("09:45"),
    "2024-01-30T06:15:00-0330": utc_timestamp("09:45"),
    "2024-01-30T09:45:00.1234569Z": utc_timestamp("09:45:00.123456"),
    "2024-01-30T09:45:00,5Z": utc_timestamp("09:45:00.5"),
    "20240130T094500Z": utc_timestamp("09:45"),
    "20240130T1145+02": utc_timestamp("09:45"),
    "2024-01-30T09": utc_timestamp("09:00"),
    "2024-030T09:45:00Z": utc_timestamp("09:45"),
    "2024-W05-2T09:45:00Z": utc_timestamp("09:45"),
    "2020W537T094500.25-0100": utc_timestamp("2021-01-03 10:45:00.25"),
    "2024-W53-1T09:45:00Z": None,
    "2023-366T09:45:00Z": None,
    "20240230T094500Z": None,
    "20240130T09:45:00Z": None,
    "0001-01-01T00:00:00Z": utc_timestamp("0001-01-01"),
    "0001-01-01T00:00:00+01:00": None,
    "2024-02-30T09:45:00Z": None,
    "2024-01-30T25:00:00Z": None,
    "2024-01-30T09:45:00Z\n": None,
    "2024-01-30": None,
    "now": None,
    "": None,
}


def parse_queue_bodies(spark, bodies, *columns):
    return values(
        parse_messages(
            make_df(spark, QUEUE_MESSAGE, [{"body": body} for body in bodies])
        ),
        *columns,
        by="message_id",
    )


def parse_gateway_bodies(spark, bodies, *columns):
    elements = parse_payloads(
        make_df(spark, BULK_PAYLOAD, [{"body": body} for body in bodies])
    )
    return values(elements.orderBy("payload_id", "element_index"), *columns)


def test_classifies_message_outcomes(spark):
    assert (
        dict(parse_queue_bodies(spark, OUTCOME_CASES, "body", "outcome"))
        == OUTCOME_CASES
    )


def test_extracts_fields_only_from_valid_messages_and_preserves_codes(spark):
    bodies = [
        '{"SensorCode":" aÉ ","value":2}',
        '{"sensor_code":"A","value":2,"timestamp":"never"}',
    ]
    assert parse_queue_bodies(
        spark, bodies, "sensor_code", "reading_value", "device_at"
    ) == [(" aÉ ", 2, None), (None, None, None)]


def test_preserves_decimal_precision_in_both_formats(spark):
    bodies = [f'{{"sensor_code":"A","value":{number}}}' for number in NUMBER_CASES]
    expected = [text and Decimal(text) for text in NUMBER_CASES.values()]
    assert parse_queue_bodies(spark, bodies, "reading_value") == expected
    assert (
        parse_gateway_bodies(spark, [f"[{','.join(bodies)}]"], "reading_value")
        == expected
    )
    assert (
        parse_gateway_bodies(
            spark,
            [json.dumps([{"value": number} for number in NUMBER_CASES])],
            "reading_value",
        )
        == expected
    )


def test_quoted_value_must_be_json_number(spark):
    cases = {
        "+5": None,
        ".5": None,
        "5.": None,
        "007": None,
        "0x5": None,
        "-0.5e1": -5,
        " 5 ": 5,
    }
    assert parse_gateway_bodies(
        spark, [json.dumps([{"value": text} for text in cases])], "reading_value"
    ) == list(cases.values())


def test_timestamps_must_be_iso_8601_in_both_formats(spark):
    messages = [
        {"sensor_code": "A", "value": 1, "timestamp": text} for text in TIMESTAMP_CASES
    ]
    assert parse_queue_bodies(spark, map(json.dumps, messages), "device_at") == list(
        TIMESTAMP_CASES.values()
    )
    assert parse_gateway_bodies(spark, [json.dumps(messages)], "device_at") == list(
        TIMESTAMP_CASES.values()
    )


def test_fast_path_matches_full_parsing(spark):
    cases = [
        (code, "1", "2024-01-30T09:45:00Z")
        for code in ("", " ", "é:,{}", "a\\u0041", 'a\\"b', "a\tb")
    ]
    cases += [
        ("A", number, "2024-01-30T09:45:00Z")
        for number in [*NUMBER_CASES, "01", "1.", "-"]
    ]
    cases += [("A", "1", time) for time in TIMESTAMP_CASES]
    bodies = [
        f'{{"SensorCode":"{code}","value":{number},"timestamp":"{time}"}}'
        for code, number, time in cases
    ]
    columns = ("outcome", "sensor_code", "reading_value", "device_at")
    assert parse_queue_bodies(spark, bodies, *columns) == parse_queue_bodies(
        spark, [f" {body}" for body in bodies], *columns
    )


def test_invalid_elements_preserve_array_index(spark):
    body = '[null, 3, [], {"sensor_code":"","value":true}, {"SensorCode":"A","Value":1}, {"sensor_code":7,"value":"2"}]'
    assert parse_gateway_bodies(
        spark, [body], "element_index", "sensor_code", "reading_value"
    ) == [
        (0, None, None),
        (1, None, None),
        (2, None, None),
        (3, "", None),
        (4, None, None),
        (5, None, 2),
    ]


def test_rejects_entire_payload_unless_valid_json_array(spark):
    rejection_reasons = {
        None: "blank",
        " \n": "blank",
        "null": "malformed",
        '{"value":1}': "malformed",
        '[{"value":1}': "malformed",
        "[1] [2]": "malformed",
        '[{"value":1,"value":2}]': "malformed",
    }
    assert (
        dict(
            parse_gateway_bodies(
                spark, [*rejection_reasons, "[]"], "raw_payload", "refusal"
            )
        )
        == rejection_reasons
    )


def test_preserves_element_as_raw_payload(spark):
    [payload] = parse_gateway_bodies(
        spark, ['[{"value": 1.5e1, "link": {"note": "ü"}}]'], "raw_payload"
    )
    assert json.loads(payload) == {"value": 15, "link": {"note": "ü"}}
