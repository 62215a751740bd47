"""Strict, typed readers for JSON values stored as Spark variants.

Spark's built-in casts are permissive: they coerce 1.5 or true to an integer, and an object to a string. These
readers return null for a value of the wrong JSON type, and never raise.
"""

from __future__ import annotations

from collections.abc import Sequence

from wicketworks.functions.expressions import first_matching_label, let, literal, is_in
from wicketworks.functions.measures import only_if

# Strings that represent null in the documents: a literal backslash-n, the word null, and the empty string.
NULL_TOKENS = ("\\n", "null", "")

# Casting to this type distinguishes objects from other JSON types without decoding their contents.
ANY_OBJECT = "struct<`_`:boolean>"

_DIGITS = literal(r"\A[0-9]+\z")


def parse(json_text: str, data_type: str = "variant") -> str:
    """Parse JSON text as `data_type`, with null for type mismatches. Return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its hash appended as a sentinel, which must parse as the second element.
    """
    sentinel = f"xxhash64({json_text})"
    is_valid = f"try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}"
    value = only_if(is_valid, f"try_variant_get(_sealed, '$[0]', '{data_type}')")
    return let(
        "_sealed",
        f"try_parse_json(concat('[', {json_text}, ',', {sentinel}, ']'))",
        value,
    )


def nullify_tokens(string_expr: str, null_tokens: Sequence[str]) -> str:
    return (
        only_if(f"NOT {is_in(string_expr, null_tokens)}", string_expr)
        if null_tokens
        else string_expr
    )


def text(value: str, null_tokens: Sequence[str]) -> str:
    """Read a JSON string or integer as a string, converting null tokens to null."""
    string_expr = only_if(
        f"schema_of_variant({value}) IN ('STRING', 'BIGINT')", f"string({value})"
    )
    return let("_written", string_expr, nullify_tokens("_written", null_tokens))


def integer(value: str, null_tokens: Sequence[str]) -> str:
    """Read a JSON integer, or a digit string that is not a null token, as a bigint. Return null on overflow."""
    string_expr = nullify_tokens(
        f"string({value})", list(filter(str.isdigit, null_tokens))
    )
    return (
        f"CASE schema_of_variant({value}) WHEN 'BIGINT' THEN try_cast({value} AS bigint) "
        f"WHEN 'STRING' THEN try_cast(regexp_extract({string_expr}, {_DIGITS}, 0) AS bigint) END"
    )


def number(value: str, null_tokens: Sequence[str]) -> str:
    """Read any JSON number, or a digit string that is not a null token, as a double."""
    is_fractional = f"schema_of_variant({value}) RLIKE '^(DECIMAL|DOUBLE)'"
    return f"IF({is_fractional}, try_cast({value} AS double), {integer(value, null_tokens)})"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS {ANY_OBJECT}) IS NOT NULL)"


def is_array(value: str) -> str:
    return f"(try_cast({value} AS array<{ANY_OBJECT}>) IS NOT NULL)"


def kind(value: str) -> str:
    """Return the JSON type of a value: object, array, string, number, boolean or null."""
    type_conditions = {
        "object": is_object(value),
        "array": is_array(value),
        "string": f"schema_of_variant({value}) = 'STRING'",
        "boolean": f"schema_of_variant({value}) = 'BOOLEAN'",
        "null": f"is_variant_null({value})",
    }
    return first_matching_label(type_conditions, otherwise="'number'")
