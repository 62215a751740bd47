"""Tests for typed JSON parsing. The malformed inputs are synthetic."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wicketworks.functions import json_text
from wicketworks.functions.dates import parse_iso_date
from wicketworks.functions.json_text import ANY_KEY, INTEGER, NUMBER, TEXT


def evaluate(spark, expression: str, texts) -> list:
    df = spark.sql("SELECT explode(?) AS text", [list(texts)]).selectExpr(
        f"{expression} AS value"
    )
    return [row.asDict(recursive=True)["value"] for row in df.collect()]


def assert_reads(spark, shape, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, json_text.read("text", shape), cases))) == cases
    )


def test_text_accepts_strings_and_integers(spark):
    valid = {
        '" a "': " a ",
        "2023": "2023",
        "-5": "-5",
        '"NULL"': "NULL",
        r'"\n"': "\n",
        r'"é"': "é",
    }
    quoted_literals = {
        json.dumps(text): text
        for text in ("true", "1.5", "[]", '{"a": 1}', "-", "1" * 25)
    }
    invalid = dict.fromkeys(["true", "1.5", "1e3", "[]", '{"a": 1}', "null", "1" * 25])
    null_tokens = dict.fromkeys(['""', '"null"', r'"\\n"'])
    assert_reads(spark, TEXT, valid | quoted_literals | invalid | null_tokens)


def test_integer_accepts_digit_strings(spark):
    invalid = [
        "1.5",
        "2.0",
        "true",
        '"x"',
        '" 7"',
        r'"7\n"',
        '"+7"',
        '"٧"',
        '""',
        "[7]",
        str(2**63),
        f'"{2**63}"',
    ]
    assert_reads(
        spark,
        INTEGER,
        {"7": 7, '"007"': 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys(invalid),
    )


def test_number_accepts_decimals(spark):
    assert_reads(
        spark,
        NUMBER,
        {
            "5.6": 5.6,
            "20": 20.0,
            '"20"': 20.0,
            "1e2": 100.0,
            '"NaN"': None,
            "true": None,
        },
    )


def test_invalid_array_element_does_not_affect_other_elements(spark):
    cases = {
        '[{"a": 1}, 7, {"a": [2]}, {"A": 3}, {"a": 4}]': [
            {"a": 1},
            *[{"a": None}] * 3,
            {"a": 4},
        ]
    }
    assert_reads(spark, [{"a": INTEGER}], cases)


def test_duplicate_key_keeps_last_value(spark):
    assert_reads(spark, {ANY_KEY: INTEGER}, {'{"a": 1, "a": 2}': {"a": 2}})
    assert evaluate(
        spark,
        f"size({json_text.read('text', {ANY_KEY: INTEGER})})",
        ['{"a": 1, "a": 2}'],
    ) == [1]


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = ["{}", " [1]\r\n", "null", '"x"', '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        '{}],"x":[{}',
        "{}]}}",
        "[1,]",
        "{'a': 1}",
        '{"a": NaN}',
        '"a\tb"',
    ]
    assert evaluate(spark, json_text.is_json("text"), valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_parse_iso_date_requires_valid_complete_date(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2023",
        "2023-1-05",
        "2023-01-05T10",
        " 2023-01-05",
        "0000-01-01",
    ]
    assert [
        day and str(day) for day in evaluate(spark, parse_iso_date("text"), texts)
    ] == ["2024-02-29"] + [None] * 6


SHAPE = {"a": TEXT, "b": [{"a": INTEGER, "b": [TEXT]}], "c": {ANY_KEY: TEXT}}
SCALARS = st.sampled_from(
    [None, True, 0, -3, 2**63, 1.5, "", "null", "\\n", "12", "true", "[x", "é"]
)
VALUES = st.recursive(
    SCALARS,
    lambda item: st.lists(item, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), item),
)


def reference_read(value, shape):
    is_integer = type(value) is int and -(2**63) <= value < 2**63
    if shape == TEXT:
        return (
            str(value)
            if is_integer or isinstance(value, str) and value not in ("", "null", "\\n")
            else None
        )
    if shape == INTEGER:
        return (
            int(value)
            if is_integer or isinstance(value, str) and value.isdigit()
            else None
        )
    if isinstance(shape, list):
        return (
            [reference_read(item, shape[0]) for item in value]
            if isinstance(value, list)
            else []
        )
    fields = value if isinstance(value, dict) else {}
    shapes = dict.fromkeys(fields, shape[ANY_KEY]) if ANY_KEY in shape else shape
    return {
        name: reference_read(fields.get(name), field_shape)
        for name, field_shape in shapes.items()
    }


def fill_missing_containers(value, shape):
    """Normalize null arrays and objects so they compare equal to empty ones."""
    if isinstance(shape, str):
        return value
    if isinstance(shape, list):
        return [fill_missing_containers(item, shape[0]) for item in value or []]
    shapes = dict.fromkeys(value or {}, shape[ANY_KEY]) if ANY_KEY in shape else shape
    return {
        name: fill_missing_containers((value or {}).get(name), field_shape)
        for name, field_shape in shapes.items()
    }


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.dictionaries(st.sampled_from("abc"), VALUES), min_size=50, max_size=50)
)
def test_read_matches_python_reference(spark, documents):
    actual = evaluate(spark, json_text.read("text", SHAPE), map(json.dumps, documents))
    assert [fill_missing_containers(value, SHAPE) for value in actual] == [
        reference_read(doc, SHAPE) for doc in documents
    ]
