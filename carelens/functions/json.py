"""Strict JSON parsing that preserves number formatting, and path updates that leave all other values unchanged.

All jobs share one definition of valid JSON: exactly one standard-compliant value, where the last duplicate key wins.
This module works around three limitations of Spark's parsers. They ignore trailing content, so the input is wrapped
with sentinels. They reformat numbers, so affected numbers are encoded as marker-prefixed strings. And they reject very
deep nesting, which `parse_failure_reason` reports.
"""

import secrets
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    is_variant_null,
    length,
    lit,
    lower,
    map_filter,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    substring_index,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from carelens.session import require_settings

# Spark's parser limits on nesting depth and key length. The depth excludes the levels added by the sentinel wrapper.
MAX_DEPTH = 999
MAX_KEY_LENGTH = 50_000
MALFORMED = "malformed"
BEYOND_LIMITS = "beyond_parser_limits"


def generate_marker() -> str:
    """Generate a random prefix for string-encoded numbers. It is created after the input, so no input contains it."""
    return secrets.token_hex(12)


# This marker is never persisted. Persisted variants are stored with their own marker.
_NUMBER_MARKER = generate_marker()

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_PLAIN_INTEGER_PATTERN = r"(?:0|-?+[1-9]\d{0,18}+)(?![\d.eE])"
_REFORMATTED_NUMBER_PATTERN = (
    rf"(?!{_PLAIN_INTEGER_PATTERN})({_NUMBER_PATTERN})(?=\s*+(?:[,\]}}]|\z))"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


@dataclass(frozen=True)
class EachElement:
    """A path step that matches all array elements, or only the objects whose `key` has a value in `texts`."""

    key: str | None = None
    texts: tuple[str, ...] = ()


@dataclass(frozen=True)
class EachValue:
    """A path step that matches all values of an object."""


Step = str | int | EachElement | EachValue
JsonPath = tuple[Step, ...]
Replacement = Column | Callable[[Column], Column]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _may_have_reformatted_number(text: Column) -> Column:
    """Run a cheap pre-check that lets most inputs skip the more expensive number-marking pass."""
    return text.rlike(
        rf"[:,\[]\s*+(?=[-\d]){_REFORMATTED_NUMBER_PATTERN}"
    ) | ~text.startswith("{")


def _mark_numbers(
    text: Column, mark: str, needs_marking: Column | None = None
) -> Column:
    """Encode the numbers that Spark would reformat as marker-prefixed strings."""
    prefix_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)'
    marked = regexp_replace(
        text, prefix_pattern + _REFORMATTED_NUMBER_PATTERN, f'$1"{mark}$2"'
    )
    return when(
        _may_have_reformatted_number(text) if needs_marking is None else needs_marking,
        marked,
    ).otherwise(text)


def restore_numbers(text: Column, mark: str = _NUMBER_MARKER) -> Column:
    """Restore the marked numbers in a string or JSON fragment to their original literals."""
    return regexp_replace(text, f'"{mark}([^"]*+)"|{mark}', "$1")


def _parse_marked_variant(marked: Column) -> Column:
    def unwrap(sealed: Column) -> Column:
        is_single_value = try_variant_get(sealed, "$[1]", "string") == _NUMBER_MARKER
        return when(is_single_value, try_variant_get(sealed, "$[0]", "variant"))

    require_settings(SparkSession.active())
    return bind(
        try_parse_json(concat(lit("["), marked, lit(f',"{_NUMBER_MARKER}"]'))), unwrap
    )


def parse_variant(text: Column, mark: str = _NUMBER_MARKER) -> Column:
    """Parse any strict JSON value into a variant, or return null if the input is invalid.

    Some numbers are encoded as marked strings, so read the result with `json_text` and `json_type`, and serialise it
    with `to_text`.
    """
    return _parse_marked_variant(_mark_numbers(text, mark))


def parse_unmarked(text: Column) -> Column:
    """Parse like `parse_variant` without marking numbers. They may be reformatted, and a very long one yields null."""
    return _parse_marked_variant(text)


def _parse_with_sentinels(text: Column, schema: str) -> Column:
    """Parse the input between two sentinel objects, with a `has_marks` flag for whether number marking was applied."""

    def wrap(has_marks: str, payload: Column) -> Column:
        return concat(
            lit(f'{{"has_marks":{has_marks},"value":[{sentinel},'),
            payload,
            lit(f",{sentinel}]}}"),
        )

    sentinel = f'{{"_seal":"{_NUMBER_MARKER}"}}'
    marked = _mark_numbers(text, _NUMBER_MARKER, lit(True))
    wrapped_json = when(
        _may_have_reformatted_number(text), wrap("true", marked)
    ).otherwise(wrap("false", text))
    element_schema = schema.replace("struct<", "struct<_seal: string, ", 1)
    return from_json(
        wrapped_json,
        f"has_marks boolean, value array<{element_schema}>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_struct(sealed: Column) -> Column:
    is_single_value = sealed["value"]["_seal"][0].eqNullSafe(_NUMBER_MARKER) & sealed[
        "value"
    ]["_seal"][2].eqNullSafe(_NUMBER_MARKER)
    matches_schema = sealed["misfit"].isNull() & (size(sealed["value"]) == 3)
    return when(
        matches_schema, when(is_single_value, sealed["value"][1].dropFields("_seal"))
    )


def parse_exactly(text: Column, schema: str) -> Column:
    """Parse a strict JSON object into a struct, or return null for any other input or any field type mismatch.

    Apply `restore_numbers` to string fields afterwards.
    """
    return bind(_parse_with_sentinels(text, schema), _unwrap_struct)


def parse_leniently(text: Column, schema: str) -> Column:
    """Parse strict JSON with a schema, setting mismatched fields to null and keeping the rest.

    Any value can be read as a string, but boolean and integer fields require a value of that type. Objects fall back to
    the slower variant path only if they do not match the schema.
    """
    data_type = DataType.fromDDL(schema)

    def parse_with_fallback(*candidates: Column) -> Column:
        def parse(has_marks: Column) -> Column:
            loosely_typed = _parse_marked_variant(
                _mark_numbers(text, _NUMBER_MARKER, has_marks)
            ).try_cast(_relax_schema(data_type))
            return bind(
                coalesce(*candidates, _cast_strictly(loosely_typed, data_type)),
                lambda value: when(
                    has_marks, _with_numbers_restored(value, data_type)
                ).otherwise(value),
            )

        return bind(_may_have_reformatted_number(text), parse)

    def unwrap_or_fall_back(sealed: Column) -> Column:
        # Each `bind` copies its entire result, so avoid further binds for unmarked objects that match the schema.
        unwrapped = _unwrap_struct(sealed)
        return coalesce(
            when(~sealed["has_marks"], unwrapped), parse_with_fallback(unwrapped)
        )

    return (
        bind(_parse_with_sentinels(text, schema), unwrap_or_fall_back)
        if isinstance(data_type, StructType)
        else parse_with_fallback()
    )


def _with_numbers_restored(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _with_numbers_restored(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _with_numbers_restored(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, entry: _with_numbers_restored(entry, data_type.valueType)
        )
    return restore_numbers(value) if isinstance(data_type, StringType) else value


def _relax_schema(data_type: DataType) -> DataType:
    """Replace boolean and integer types with variants, since a cast would coerce "no" to false and 7 to true."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _relax_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_relax_schema(data_type.elementType))
    return (
        VariantType()
        if isinstance(data_type, BooleanType | IntegralType)
        else data_type
    )


def _cast_strictly(value: Column, data_type: DataType) -> Column:
    def cast_struct(struct: Column) -> Column:
        fields = [
            _cast_strictly(struct[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(struct.isNotNull(), F.struct(*fields))

    if _relax_schema(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        return bind(value, cast_struct)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_strictly(element, data_type.elementType)
        )
    return when(
        json_type(value) == ("boolean" if data_type == BooleanType() else "number"),
        value.try_cast(data_type),
    )


def parse_failure_reason(text: Column) -> Column:
    """Classify a parse failure as `BEYOND_LIMITS` (the input may still be valid JSON) or `MALFORMED`."""

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["depth"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), greatest(depth, acc["deepest"]).alias("deepest")
        )

    brackets = split(
        regexp_replace(text, rf'(?s){_STRING_PATTERN}?+|[^"\[\]{{}}]++', ""), ""
    )
    initial = F.struct(lit(0).alias("depth"), lit(0).alias("deepest"))
    is_too_deep = aggregate(
        brackets,
        initial,
        track_depth,
        lambda acc: (acc["depth"] == 0) & (acc["deepest"] > MAX_DEPTH),
    )
    strings = regexp_extract_all(text, lit(rf"(?s){_STRING_PATTERN}?+\s*+:?"), 0)
    has_long_key = exists(
        strings, lambda string: string.endswith(":") & (length(string) > MAX_KEY_LENGTH)
    )
    return when(is_too_deep | has_long_key, BEYOND_LIMITS).otherwise(MALFORMED)


def as_object(value: Column) -> Column:
    """Cast a variant object to a map of variants, or return null for any other value."""
    return value.try_cast("map<string,variant>")


def is_object(value: Column) -> Column:
    """Check whether a variant is an object. Unlike `as_object`, this does not copy its values."""
    return value.try_cast(StructType()).isNotNull()


def as_array(value: Column) -> Column:
    """Cast a variant array to an array of variants, or return null for any other value."""
    return value.try_cast("array<variant>")


def json_text(
    value: Column, path: Column | str = "$", mark: str = _NUMBER_MARKER
) -> Column:
    """Extract a path such as `$.a[0].b` as a string; null if a step is missing, JSON null or of the wrong type."""
    return restore_numbers(try_variant_get(value, path, "string"), mark)


def to_text(value: Column) -> Column:
    """Serialise a variant to JSON with sorted keys and the original number formatting."""
    return restore_numbers(to_json(value))


def json_type(value: Column, mark: str = _NUMBER_MARKER) -> Column:
    """Return a variant's JSON type name: "object", "array", "string", "boolean", "number" or "null"."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return bind(
        lower(coalesce(sql_type, lit("void"))),
        lambda name: when(
            (name == "string") & value.try_cast("string").startswith(mark), "number"
        )
        .when(name.isin("object", "array", "string", "boolean"), name)
        .when(name == "void", "null")
        .otherwise("number"),
    )


def has_value(value: Column) -> Column:
    """Check that a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def key_count(value: Column) -> Column:
    """Count the keys of a variant object, or return null for any other value."""
    return array_size(map_keys(as_object(value)))


def _is_array_step(step: Step) -> bool:
    return isinstance(step, int | EachElement)


def _matches_step(step: Step, key_or_index: Column, child: Column) -> Column:
    if isinstance(step, EachElement) and step.key:
        return json_text(try_element_at(as_object(child), lit(step.key))).isin(
            *step.texts
        )
    return (
        lit(True) if isinstance(step, EachElement | EachValue) else key_or_index == step
    )


def values_at(value: Column, path: JsonPath) -> Column:
    """Return an array of the variants that match a path. A step applied to the wrong type matches nothing."""
    if not path:
        return array(value)
    step, *rest = path
    if _is_array_step(step):
        children = F.filter(
            as_array(value), lambda child, index: _matches_step(step, index, child)
        )
    else:
        children = map_values(
            map_filter(
                as_object(value), lambda key, child: _matches_step(step, key, child)
            )
        )
    return coalesce(
        flatten(transform(children, lambda child: values_at(child, tuple(rest)))),
        array(),
    )


def replace_paths(
    value: Column, replacements: Mapping[JsonPath, Replacement]
) -> Column:
    """Replace the values at existing paths in a variant. Missing paths are not created.

    A path is a tuple of steps. Its replacement is a column, or a function from the old variant to the new value. All
    other values keep their JSON type, and each container is rebuilt once for all its explicitly listed keys or indices.
    """
    if () in replacements:
        replacement = replacements[()]
        return (
            replacement if isinstance(replacement, Column) else replacement(value)
        ).cast("variant")

    # Steps that may match the same child need separate passes, otherwise only the first would be applied.
    passes = defaultdict(lambda: defaultdict(dict))
    for (step, *rest), replacement in replacements.items():
        passes[type(step) if isinstance(step, str | int) else step][step][
            tuple(rest)
        ] = replacement
    for pass_index, replacements_by_step in enumerate(passes.values()):
        value = (
            bind(
                value, lambda updated: _replace_children(updated, replacements_by_step)
            )
            if pass_index
            else _replace_children(value, replacements_by_step)
        )
    return value


def _replace_children(
    value: Column, replacements_by_step: Mapping[Step, Mapping[JsonPath, Replacement]]
) -> Column:
    def update_child(key_or_index: Column, child: Column) -> Column:
        updated = when(lit(False), child)
        for step, replacements in replacements_by_step.items():
            updated = updated.when(
                _matches_step(step, key_or_index, child),
                replace_paths(child, replacements),
            )
        return updated.otherwise(child)

    if _is_array_step(next(iter(replacements_by_step))):
        rebuilt = transform(
            as_array(value), lambda child, index: update_child(index, child)
        )
    else:
        rebuilt = transform_values(as_object(value), update_child)
    return coalesce(to_variant_object(rebuilt), value)


def rewrite_json(text: Column, replacements: Mapping[JsonPath, Replacement]) -> Column:
    """Apply `replace_paths` to a JSON string. Output keys are sorted, and unparseable input yields null."""
    return bind(
        parse_variant(text), lambda value: to_text(replace_paths(value, replacements))
    )
