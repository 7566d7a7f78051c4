"""Typed JSON records against Python's own parser. The lines, broken ones too, are made up for the tests."""

import json
from itertools import product

import pytest
from pyspark.sql.functions import lit, when

from priceloom.functions.json_records import is_json_object, parse_object, parse_record
from tests.comparison import assert_rows

SCHEMA = "s string, n bigint, d double, b boolean, o struct<s string>"
VALUES = [
    *(
        '"text"',
        '""',
        '"12"',
        '"-1.5e3"',
        '"true"',
        '"[a]"',
        '"{}"',
        '"NaN"',
        '"null"',
        '"\\"Infinity\\""',
    ),
    *("12", "-1.5", "1.0", "1e3", "1e400", "99999999999999999999", "true", "null"),
    *(
        "[]",
        '["a"]',
        '[{"s":"x"}]',
        "{}",
        '{"s":"x"}',
        '{"s":5}',
        '{"s":"5"}',
        '{"S":"x"}',
    ),
]
MALFORMED_LINES = [
    *(
        "",
        " ",
        "null",
        "1",
        '"s"',
        "[{}]",
        "{},{}",
        "{},null",
        "{}{}",
        "{} x",
        "{}]",
        "{}]}",
        '{}],"x":[{}',
        "{},",
    ),
    *(
        "{'s':'x'}",
        '{s:"x"}',
        '{"d":NaN}',
        '{"n":01}',
        '{"s":"x",}',
        '{"s":"cut',
        '{"z":"\\q"}',
        '{"s":"a\t,"n":1}',
    ),
]


def expected_record(line: str) -> tuple:
    parsed = json.loads(line)

    def get_typed(obj: dict, key: str, *types: type):
        return obj.get(key) if type(obj.get(key)) in types else None

    integer = get_typed(parsed, "n", int)
    number = get_typed(parsed, "d", int, float)
    nested = get_typed(parsed, "o", dict)
    fields = {
        "s": get_typed(parsed, "s", str),
        "n": integer if integer is not None and abs(integer) < 2**63 else None,
        "d": None if number is None else float(number),
        "b": get_typed(parsed, "b", bool),
        "o": None if nested is None else (get_typed(nested, "s", str),),
    }
    return *fields.values(), [
        key
        for key, value in fields.items()
        if value is None and parsed.get(key) is not None
    ]


def test_parse_record_handles_all_value_and_field_type_combinations(frame):
    lines = [
        f' {{"s":"first","n":7,"{key}": {value},"other":[1]}}\n'
        for key, value in product("sndboS", VALUES)
    ]
    df = frame([(line,) for line in [*lines, "{}"]], "line string")
    records = df.select("line", parse_record(df.line, SCHEMA).alias("record"))
    assert_rows(records, [(line, expected_record(line)) for line in [*lines, "{}"]])


def test_rejects_malformed_and_non_object_json(frame):
    df = frame([(line,) for line in [*MALFORMED_LINES, None]], "line string")
    for result_col in (
        parse_record(df.line, SCHEMA),
        parse_object(df.line),
        when(is_json_object(df.line), 1),
    ):
        assert_rows(df.where(result_col.isNotNull()), [])


def test_unsupported_field_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="date"):
        parse_record(lit("{}"), "day date")
