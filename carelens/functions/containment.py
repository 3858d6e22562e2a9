"""JSON containment checks, built as a single column expression over a variant."""

import json
import re
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    exists,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    schema_of_variant,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from carelens.functions.json import as_array, as_object, bind, json_text, json_type


def parse_pattern(text: str) -> object:
    """Parse strict JSON, reading numbers as exact decimals. Raise `ValueError` on invalid input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except (ValueError, ArithmeticError) as exc:
        raise ValueError(f"Malformed pattern {text!r}: {exc}") from None


def child_of(value: Column, step: str | int) -> Column:
    """Return the variant at an object key or array index. A missing child is SQL null, distinct from JSON null."""
    if isinstance(step, int):
        return try_variant_get(value, f"$[{step}]", "variant")
    if re.fullmatch(r"[\w ]+", step):
        return try_variant_get(value, f'$["{step}"]', "variant")
    return try_element_at(as_object(value), lit(step))


def contains(value: Column, pattern: object, marker: str) -> Column:
    """Return true if a variant with `marker`-tagged numbers contains a parsed pattern, and false or null otherwise.

    An object must have every key in the pattern, with a value that contains the pattern's value. An array must have
    an element containing each pattern element. Scalars must be equal and have the same JSON type.
    """
    if isinstance(pattern, dict):
        conditions = [
            contains(child_of(value, key), subpattern, marker)
            for key, subpattern in pattern.items()
        ]
        return reduce(and_, conditions) if conditions else as_object(value).isNotNull()
    if isinstance(pattern, list):
        conditions = [
            _any_contains(as_array(value), subpattern, marker) for subpattern in pattern
        ]
        return reduce(and_, conditions) if conditions else as_array(value).isNotNull()
    if isinstance(pattern, Decimal):
        is_equal = bind(
            json_text(value, mark=marker),
            lambda number: _number_equals(number, pattern),
        )
        return when(json_type(value, marker) == "number", is_equal)
    if isinstance(pattern, str):
        return (value.try_cast("string") == pattern) & (
            schema_of_variant(value) == "STRING"
        )
    return to_json(value) == json.dumps(pattern)


def _any_contains(values: Column, pattern: object, marker: str) -> Column:
    return exists(values, lambda value: contains(value, pattern, marker))


def _number_equals(number: Column, expected: Decimal) -> Column:
    """Compare by sign, significant digits and magnitude, which is exact for any precision or notation."""
    integer_part, fraction, exponent = (
        regexp_extract(number, r"(\d+)\.?(\d*)[eE]?([-+]?\d*)", group)
        for group in (1, 2, 3)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    if not expected:
        return digits == ""
    exponent_value = when(exponent == "", 0).otherwise(
        exponent.try_cast("decimal(30,0)")
    )
    return (
        (
            rtrim(digits, lit("0"))
            == "".join(map(str, expected.as_tuple().digits)).rstrip("0")
        )
        & (
            length(digits) - length(fraction) - 1 + exponent_value
            == expected.adjusted()
        )
        & (number.startswith("-") == expected.is_signed())
    )
