"""Helpers for extracting person details from the array columns of the `persons` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_max, col, size, struct, transform

from carelens.codes import AttributeType, IdentifierType
from carelens.functions.lists import entries, last_entry


def register_ids() -> Column:
    """Return a person's child register identifiers, including voided ones."""
    return entries(
        "identifiers",
        lambda entry: entry["identifier_type"] == IdentifierType.CHILD_REGISTER,
    )


def register_id() -> Column:
    """Return the last-entered register id."""
    return last_entry(register_ids())["identifier"]


def is_registered_child() -> Column:
    return size(register_ids()) > 0


def card_numbers() -> Column:
    """Return the attributes that hold a person's paper card number."""
    return entries(
        "attributes", lambda entry: entry["attribute_type"] == AttributeType.CARD_NUMBER
    )


def relative_ids() -> Column:
    return array_compact(entries("relatives")["person_a"])


def home_facility_name() -> Column:
    """Return the facility name from the most recently created address.

    An address with a null creation date is treated as the oldest. Ties go to the later array entry.
    """
    sortable_addresses = transform(
        entries("addresses"),
        lambda address, position: struct(
            address["date_created"], position, address["address4"].alias("facility")
        ),
    )
    return array_max(sortable_addresses)["facility"]


def get_active_children(persons: DataFrame) -> DataFrame:
    return persons.filter((col("voided") == 0) & is_registered_child())
