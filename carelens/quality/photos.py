"""Match photo files to patients and upsert their photo attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)

from carelens.codes import SYSTEM_USER_ID, AttributeType
from carelens.functions.lists import entries
from carelens.operators.joins import skew_join
from carelens.sources.files import list_photo_folder
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_table

# A photo must be at the top level of the directory and named after one of the patient's identifiers.
_PHOTO_NAME = r"(?i)^([^/]*)\.(?:jpg|png)\z"


def get_latest_photos(files: DataFrame, persons: DataFrame) -> DataFrame:
    """Return `(person_id, photo)` with the most recently modified file that matches any of the person's identifiers."""
    latest_files = (
        files.filter(col("file_path").rlike(_PHOTO_NAME))
        .groupBy(regexp_extract("file_path", _PHOTO_NAME, 1).alias("identifier"))
        .agg(F.max(struct("modified_at", "file_path")).alias("file"))
    )
    person_identifiers = persons.select(
        "person_id", explode("identifiers.identifier").alias("identifier")
    )
    matches = skew_join(person_identifiers, latest_files, "identifier", "inner")
    return matches.groupBy("person_id").agg(F.max("file")["file_path"].alias("photo"))


def upsert_photos(persons: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert the photo attribute of each person with a matching file, and add an `outcome` field to all attributes."""

    def build_attribute(
        attribute_type: Column, value: Column, creator: Column, outcome: str
    ) -> Column:
        fields = {
            "attribute_type": attribute_type,
            "value": value,
            "creator": creator,
            "outcome": lit(outcome),
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    photo = col("photo")
    existing_attributes = entries("attributes")
    photo_position = array_max(
        transform(
            existing_attributes,
            lambda attribute, position: when(
                attribute["attribute_type"] == AttributeType.PHOTO, position
            ),
        )
    )
    updated_attributes = transform(
        existing_attributes,
        lambda attribute, position: when(
            photo.isNotNull() & (position == col("photo_position")),
            build_attribute(
                attribute["attribute_type"], photo, attribute["creator"], "updated"
            ),
        ).otherwise(
            build_attribute(
                attribute["attribute_type"],
                attribute["value"],
                attribute["creator"],
                "kept",
            )
        ),
    )
    new_attribute = when(
        photo.isNotNull() & col("photo_position").isNull(),
        build_attribute(
            lit(AttributeType.PHOTO), photo, lit(SYSTEM_USER_ID), "inserted"
        ),
    )
    return (
        persons.join(get_latest_photos(files, persons), "person_id", "left")
        .withColumn("photo_position", photo_position)
        .withColumn(
            "attributes",
            concat(updated_attributes, array_compact(array(new_attribute))),
        )
        .select(persons.columns)
    )


@stage_scope()
def upsert_photo_attributes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photo_dir: str | None = None,
) -> DataFrame:
    """Match photo files to patients by identifier, and write the persons with their photo attributes upserted.

    Files are listed from `photo_dir` if it is given, otherwise from the `photo_files` table.
    """
    files = (
        list_photo_folder(spark, photo_dir)
        if photo_dir
        else read_table(spark, data_dir, "photo_files")
    )
    persons = read_table(spark, data_dir, "persons")
    updated = materialize(upsert_photos(persons, files))
    attributes = updated.select(
        "person_id", posexplode("attributes").alias("position", "attribute")
    ).select("person_id", (col("position") + 1).alias("attribute_no"), "attribute.*")
    tables = {"persons": updated.to(persons.schema), "person_attributes": attributes}
    return replace_tables(tables, resolve_output_dir(spark, output_dir))[
        "person_attributes"
    ]
