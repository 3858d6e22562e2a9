"""Extract form answers by field name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from carelens.codes import Concept
from carelens.documents.parsing import read_documents, recency_key
from carelens.documents.views import forms
from carelens.functions.dates import wall_date
from carelens.functions.doses import dose_set_of_fields
from carelens.functions.lists import last_entry
from carelens.functions.text import (
    concept_of_code,
    padded_code,
    resolve_other,
    to_number,
)
from carelens.operators.rows import latest_where, with_column_once


class Field:
    """The form fields that jobs read by name."""

    FIRST_CONTACT = "First_Health_Facility_Contact"
    BIRTH_WEIGHT = "Birth_Weight"
    PLACE_OF_BIRTH = "Place_Birth"
    BIRTH_FACILITY = "Birth_Facility_Name"
    OTHER_BIRTH_FACILITY = "Birth_Facility_Name_Other"
    HOME_FACILITY = "Home_Facility"
    HIV_STATUS = "PMTCT_Status"
    WEIGHT = "Weight_Kgs"
    Z_SCORE = "Z_Score_Weight_Age"
    REACTION = "Reaction"


def last_answer(field: str) -> Column:
    """Return a form's last `(field, value)` answer for the given field, or null if there is none."""
    return last_entry("answers", lambda answer: answer["field"] == field)


def get_latest_answers(
    forms_df: DataFrame, fields: Mapping[str, str], carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per person with a `forms` count and a string column for each `{column: field}` entry.

    Each value comes from the latest form that answers the field, even if that answer is null. Each `carried`
    column takes its latest non-null value.
    """
    answers = forms_df.filter(col("base_entity_id").isNotNull()).select(
        "base_entity_id",
        *carried,
        recency_key("event_id").alias("recency"),
        *[last_answer(field).alias(name) for name, field in fields.items()],
    )
    return answers.groupBy("base_entity_id").agg(
        count("*").alias("forms"),
        *[
            latest_where(col(name).isNotNull(), f"{name}.value", "recency").alias(name)
            for name in fields
        ],
        *[
            latest_where(col(name).isNotNull(), name, "recency").alias(name)
            for name in carried
        ],
    )


def get_birth_answers(forms_df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Merge each child's birth forms into one typed row, taking each field from the latest form that has it."""
    fields = {
        "first_contact": Field.FIRST_CONTACT,
        "birth_weight": Field.BIRTH_WEIGHT,
        "place_concept": Field.PLACE_OF_BIRTH,
        "birth_facility": Field.BIRTH_FACILITY,
        "other_birth_facility": Field.OTHER_BIRTH_FACILITY,
        "home_facility": Field.HOME_FACILITY,
        "hiv_exposed": Field.HIV_STATUS,
    }
    is_exposed = col("hiv_exposed") == padded_code(Concept.HIV_POSITIVE)
    typed_cols = {
        "first_contact": wall_date("first_contact"),
        "birth_weight": to_number(col("birth_weight")),
        "place_concept": concept_of_code(col("place_concept")),
        "hiv_exposed": when(is_exposed, "YES").when(~is_exposed, "NO"),
    }
    raw_answers = get_latest_answers(
        forms_df.filter(col("kind") == "birth"), fields, carried
    )
    return raw_answers.withColumns(typed_cols).withColumnRenamed(
        "forms", "birth_events"
    )


def with_doses(documents: DataFrame) -> DataFrame:
    """Add each document's event `day` and, for vaccination forms, the set of recorded `doses`.

    A dose is counted whenever its field is present, regardless of the answer's value.
    """
    doses = when(
        col("kind") == "vaccination", dose_set_of_fields(col("answers.field"))
    ).otherwise(0)
    day_and_doses = struct(wall_date("event_date").alias("day"), doses.alias("doses"))
    return with_column_once(documents, "_given", day_and_doses).select(
        *documents.columns, "_given.*"
    )


def get_vaccination_forms(documents: DataFrame) -> DataFrame:
    """Return the vaccination forms that have a child id, a valid `day` and at least one dose."""
    vaccination_forms = documents.filter(
        (col("kind") == "vaccination") & (col("base_entity_id") != "")
    )
    return with_doses(vaccination_forms).filter(
        col("day").isNotNull() & (col("doses") != 0)
    )


def birth_form_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot birth registration form answers into one typed row per child."""
    answers = get_birth_answers(forms(read_documents(spark, data_dir, "birth")))
    facility = resolve_other(col("birth_facility"), col("other_birth_facility"))
    return answers.withColumn("birth_facility", facility).drop("other_birth_facility")
