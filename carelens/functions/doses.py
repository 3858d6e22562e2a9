"""Column expressions for dose names and dose bitmasks.

A set of doses is encoded as an integer bitmask with one bit per dose. `bit_or` merges bitmasks inside a hash
aggregate, so a shuffle moves four bytes instead of 19 flags or an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, coalesce, concat, lit, when

from carelens.functions.text import recode
from carelens.schedule import DOSES, VACCINES

_DOSE_BITS = {name: 1 << position for position, name in enumerate(DOSES)}


def vaccine_of_concept(concept_id: Column) -> Column:
    """Map a concept ID to its vaccine name, or null if there is no match."""
    return recode(
        concept_id, {vaccine.concept_id: vaccine.name for vaccine in VACCINES}
    )


def dose_of_number(vaccine: Column, dose_number: Column) -> Column:
    """Build a dose name from a vaccine name and dose number; null if the dose is not in the schedule."""
    valid_numbers = sorted({dose.number for dose in DOSES.values()})
    name = concat(
        vaccine,
        lit("_"),
        when(dose_number.isin(valid_numbers), dose_number).cast("int").cast("string"),
    )
    return when(name.isin(*DOSES), name)


def dose_of_field(field: Column) -> Column:
    """Map a form field to the dose it records, or null if there is no match."""
    return recode(field, {dose.form_field: name for name, dose in DOSES.items()})


def dose_set(dose: Column) -> Column:
    """Return the bitmask for a single dose name, or 0 for null."""
    return recode(dose, _DOSE_BITS, default=0)


def dose_set_of_fields(fields: Column) -> Column:
    """Return the bitmask of the doses recorded by an array of form fields."""
    field_bits = {dose.form_field: _DOSE_BITS[name] for name, dose in DOSES.items()}
    dose_mask = aggregate(
        fields,
        lit(0),
        lambda acc, field: acc.bitwiseOR(recode(field, field_bits, default=0)),
    )
    return coalesce(dose_mask, lit(0))


def count_doses(dose_mask: Column, *names: str) -> Column:
    """Count how many of the named doses are set in the bitmask."""
    return bit_count(dose_mask.bitwiseAND(sum(_DOSE_BITS[name] for name in set(names))))


def has_dose(dose_mask: Column, *names: str) -> Column:
    """Check whether any of the named doses is set in the bitmask."""
    return count_doses(dose_mask, *names) > 0


def dose_names(dose_mask: Column) -> Column:
    """Decode a bitmask into an alphabetically sorted array of dose names."""
    return F.filter(
        lit(sorted(DOSES)), lambda name: dose_mask.bitwiseAND(dose_set(name)) != 0
    )
