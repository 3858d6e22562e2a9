"""Parsing and normalisation of string values from forms and dictionaries."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from carelens.codes import FEMALE_SPELLINGS, MALE_SPELLINGS

# The choice that means "see the free-text field".
OTHER = "Other"

DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*|\.\d+) *\z"


def to_number(text: Column) -> Column:
    """Parse a plain decimal as a double, or return null for anything else, such as `7,5`, `7kg` or `NaN`."""
    return when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and null (never 0) otherwise, following the reports' flag convention."""
    return when(condition, 1)


def recode(value: Column, mapping: Mapping, default=None) -> Column:
    """Look up a value in a small static mapping."""
    mapped = try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), value
    )
    return mapped if default is None else coalesce(mapped, lit(default))


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return lower(trim(text))


def strip_prefix(
    name: Column | str, prefixes: Sequence[str], ignore_case: bool = False
) -> Column:
    """Remove the first matching prefix from the name, if any."""
    pattern = "^(?:" + "|".join(map(re.escape, prefixes)) + ")"
    return regexp_replace(name, f"(?i){pattern}" if ignore_case else pattern, "")


def full_name(given_name: Column, family_name: Column) -> Column:
    """Concatenate the given and family names with a space. A null name is treated as empty and the space is kept."""
    return concat_ws("", given_name, lit(" "), family_name)


def padded_code(concept_id: int) -> str:
    """Right-pad a concept id to the 36-character code used in forms."""
    return str(concept_id).ljust(36, "A")


def concept_of_code(code: Column) -> Column:
    """Extract the concept id from a padded code, or return null if no padding follows the digits."""
    return regexp_extract(code, r"^(\d+)A", 1).try_cast("bigint")


def resolve_other(
    choice: Column, free_text: Column, ignore_case: bool = False
) -> Column:
    """Return the selected choice, or the free-text value if the choice is `Other`."""
    is_other = lower(choice) == OTHER.lower() if ignore_case else choice == OTHER
    return when(is_other, free_text).otherwise(choice)


def normalise_sex(gender: Column | str) -> Column:
    """Normalise known spellings to `male` or `female`, and anything else to null."""
    spelling = lower(gender)
    return when(spelling.isin(*MALE_SPELLINGS), "male").when(
        spelling.isin(*FEMALE_SPELLINGS), "female"
    )
