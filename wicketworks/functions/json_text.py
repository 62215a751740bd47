"""Parse JSON text into a typed shape, returning null for missing values, type mismatches and null tokens.

A shape is a schema that mirrors the JSON it describes: `{"over": INTEGER, "balls": [{"batter": TEXT}]}`. It should
list only the fields that are used. `{ANY_KEY: shape}` describes an object with dynamic keys.

The fast path uses `from_json`, which fails on a type mismatch and coerces any value in a string field to a string.
If it fails or returns an ambiguous string, the text is reparsed strictly as a variant.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from wicketworks.functions import variants
from wicketworks.functions.expressions import first_matching_label, let, literal, struct
from wicketworks.functions.measures import only_if

type Shape = str | list[Shape] | dict[str, Shape]

TEXT = "string"
INTEGER = "bigint"
NUMBER = "double"
ANY_KEY = "*"

_READERS = {TEXT: variants.text, INTEGER: variants.integer, NUMBER: variants.number}
# Accept only standard JSON, and lift the parser's size limits.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
# Matches arrays, objects, decimals and very large integers that `from_json` has coerced to strings.
_NON_STRING_PATTERN = r"[\[{-]|[0-9]+[.eE][-+0-9eE]+\z|[0-9]{19}"


def read(
    json_text: str, shape: Shape, null_tokens: Sequence[str] = variants.NULL_TOKENS
) -> str:
    """Parse JSON text as `shape`. No values are extracted unless the text is exactly one JSON value."""
    token_pattern = "|".join(map(re.escape, (*null_tokens, "true", "false")))
    is_ambiguous = _needs_strict_parse(
        "_quick", shape, literal(rf"\A(?:(?:{token_pattern})\z|{_NON_STRING_PATTERN})")
    )
    use_fast_path = f"_quick IS NOT NULL AND ({is_ambiguous or 'false'}) IS NOT TRUE"
    variant_result = variants.parse(json_text, data_type(shape, "variant"))
    strict_result = let(
        "_loose", variant_result, _apply_strict_readers("_loose", shape, null_tokens)
    )
    return let(
        "_quick",
        try_from_json(json_text, data_type(shape)),
        f"IF({use_fast_path}, _quick, {strict_result})",
    )


def from_json(json_text: str, spark_type: str) -> str:
    options = ", ".join(
        literal(text) for option in _PARSER_OPTIONS.items() for text in option
    )
    return f"from_json({json_text}, '{spark_type}', map({options}))"


def try_from_json(json_text: str, spark_type: str) -> str:
    """Parse with `from_json`, returning null unless the text is exactly one value that fully matches `spark_type`.

    The text's hash is appended as a sentinel key to detect trailing content after the value.
    """
    sentinel = f"string(xxhash64({json_text}))"
    wrapped = f"""concat('{{"sealed":{{"values":[', {json_text}, '],"', {sentinel}, '":null}}}}')"""
    wrapper_schema = f"struct<sealed:map<string,array<{spark_type}>>,corrupt:string>"
    is_valid = f"_parsed.corrupt IS NULL AND map_keys(_parsed.sealed) = array('values', {sentinel})"
    value = only_if(
        f"{is_valid} AND array_size(_parsed.sealed['values']) = 1",
        "_parsed.sealed['values'][0]",
    )
    return let("_parsed", from_json(wrapped, wrapper_schema), value)


def elements(json_text: str) -> str:
    """Return a JSON array's elements as strings, treating any other value as a single-element array.

    Returns null unless the text is exactly one JSON value. As with `from_json`, strings are unquoted and a JSON
    null becomes SQL null.
    """
    is_array = f"{json_text} RLIKE {literal(r'\A[ \t\r\n]*\[')}"
    parsed_array = try_from_json(
        f"IF({is_array}, {json_text}, concat('[', {json_text}, ']'))", "array<string>"
    )
    return let(
        "_listed",
        parsed_array,
        only_if(f"array_size(_listed) = 1 OR {is_array}", "_listed"),
    )


def to_json_string(string_expr: str) -> str:
    """Serialize a string as JSON."""
    return let(
        "_listed",
        f"to_json(array({string_expr}))",
        "substr(_listed, 2, length(_listed) - 2)",
    )


def is_json(json_text: str) -> str:
    """Check whether the text is exactly one JSON value, ignoring surrounding whitespace."""
    shallow_parses = (
        try_from_json(json_text, spark_type)
        for spark_type in (variants.ANY_OBJECT, f"array<{variants.ANY_OBJECT}>")
    )
    return "({})".format(
        " OR ".join(
            f"{value} IS NOT NULL" for value in (*shallow_parses, elements(json_text))
        )
    )


def kind(json_value: str) -> str:
    """Return the JSON type of a well-formed value with no leading whitespace, or `absent` for SQL null."""
    prefixes_by_type = {
        "object": "'{'",
        "array": "'['",
        "string": "'\"'",
        "boolean": "'t', 'f'",
        "null": "'n'",
    }
    type_conditions = {
        name: f"left({json_value}, 1) IN ({prefixes})"
        for name, prefixes in prefixes_by_type.items()
    }
    return first_matching_label(
        {"absent": f"{json_value} IS NULL", **type_conditions}, otherwise="'number'"
    )


def data_type(shape: Shape, leaf_type: str | None = None) -> str:
    """Convert a shape to a Spark type string, optionally overriding the type of every leaf."""
    if isinstance(shape, str):
        return leaf_type or shape
    if isinstance(shape, list):
        return f"array<{data_type(shape[0], leaf_type)}>"
    if ANY_KEY in shape:
        return f"map<string,{data_type(shape[ANY_KEY], leaf_type)}>"
    return "struct<{}>".format(
        ",".join(
            f"`{name}`:{data_type(field_shape, leaf_type)}"
            for name, field_shape in shape.items()
        )
    )


def _apply_strict_readers(value: str, shape: Shape, null_tokens: Sequence[str]) -> str:
    """Recursively apply the strict readers to the variant leaves of a value structured like `shape`."""
    if isinstance(shape, str):
        return _READERS[shape](value, null_tokens)
    if isinstance(shape, list):
        return f"transform({value}, _each -> {_apply_strict_readers('_each', shape[0], null_tokens)})"
    if ANY_KEY in shape:
        return f"transform_values({value}, (_key, _each) -> {_apply_strict_readers('_each', shape[ANY_KEY], null_tokens)})"
    return struct(
        **{
            name: _apply_strict_readers(f"{value}.`{name}`", field_shape, null_tokens)
            for name, field_shape in shape.items()
        }
    )


def _needs_strict_parse(value: str, shape: Shape, pattern: str) -> str:
    """Build a predicate that detects ambiguous strings and duplicate keys; empty if the shape can contain neither."""
    if isinstance(shape, str):
        return f"{value} RLIKE {pattern}" if shape == TEXT else ""
    if isinstance(shape, list):
        predicate = _needs_strict_parse("_each", shape[0], pattern)
        return predicate and f"exists({value}, _each -> {predicate})"
    if ANY_KEY in shape:
        has_duplicate_keys = f"array_distinct(map_keys({value})) <> map_keys({value})"
        predicates = [
            has_duplicate_keys,
            _needs_strict_parse(f"map_values({value})", [shape[ANY_KEY]], pattern),
        ]
    else:
        predicates = [
            _needs_strict_parse(f"{value}.`{name}`", field_shape, pattern)
            for name, field_shape in shape.items()
        ]
    return " OR ".join(filter(None, predicates))
