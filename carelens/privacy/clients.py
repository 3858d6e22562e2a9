"""Mask client names, birth dates, identifiers and attributes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, try_variant_get, when

from carelens.functions.dates import format_iso
from carelens.functions.json import (
    JsonPath,
    as_object,
    json_text,
    json_type,
    parse_variant,
    rewrite_json,
)
from carelens.functions.keyed import KeyedRandom
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.numbering import number_rows
from carelens.privacy.mapping import (
    REGISTER_NUMBER_DIGITS,
    build_id_mapping,
    filter_client_records,
    entity_key,
)
from carelens.privacy.secret import resolve_secret
from carelens.sources.files import read_name_file
from carelens.sources.sinks import replace_table
from carelens.sources.storage import resolve_output_dir, stage_scope
from carelens.sources.tables import read_table

# Start date and length in days of the range for masked birth dates.
BIRTH_DATE_START = date(2014, 1, 10)
BIRTH_DATE_DAYS = 1546

# Identifying attributes replaced with a number, as (prefix, lower bound, upper bound).
NUMBER_ATTRIBUTES = {
    "Child_Register_Card_Number": ("", 10000000, 99999999),
    "Child_Birth_Certificate": ("", 10000, 99999),
    "Father_NRC_Number": ("", 100000000, 999099999),
    "NRC_Number": ("", 100000000, 999099999),
    "CHW_Phone_Number": ("0", 10000000, 99999999),
}
# Identifying attributes replaced with a UUID.
UUID_ATTRIBUTES = ("Patient Image", "Home_Facility", "CHW_Name")

# JSON paths in a client's body, mapped to the masked columns they duplicate.
IDENTITY_PATHS = {
    ("baseEntityId",): "base_entity_id",
    ("firstName",): "first_name",
    ("middleName",): "middle_name",
    ("lastName",): "last_name",
    ("birthdate",): "birth_date",
    ("identifiers", "ZEIR_ID"): "unique_id",
    ("identifiers", "M_ZEIR_ID"): "unique_id",
    ("identifiers", "MRS_UUID"): "mrs_uuid",
    ("relationships", "mother", 0): "relational_id",
}


def read_name_pool(
    spark: SparkSession, data_dir: str, name_file: str | None = None
) -> DataFrame:
    """Read substitute names from a CSV file if one is given, otherwise from the `name_pool` table."""
    return (
        read_name_file(spark, name_file)
        if name_file
        else read_table(spark, data_dir, "name_pool")
    )


def attribute_masks(rng: KeyedRandom) -> dict[JsonPath, Column]:
    """Return correctly formatted replacements for the identifying attributes, independent of the original values."""
    numbers = {
        name: concat(lit(prefix), rng.between(name, low, high).cast("string"))
        for name, (prefix, low, high) in NUMBER_ATTRIBUTES.items()
    }
    uuids = {name: rng.uuid(name) for name in UUID_ATTRIBUTES}
    return {("attributes", name): value for name, value in (numbers | uuids).items()}


def mask_identities(
    records: DataFrame,
    mapping: DataFrame,
    name_pool: DataFrame,
    secret: str,
    with_attributes: bool = False,
) -> DataFrame:
    """Return client records with identities masked consistently across columns and existing JSON body paths.

    `mapping` comes from `build_id_mapping`. A reference to a mother who is not a client is set to null, as is a
    malformed body, which cannot be masked. `with_attributes` also masks the attributes in the same pass.
    """
    rng = KeyedRandom(secret, col("entity"))
    mothers = mapping.select(
        col("original_id").alias("relational_id"),
        col("generated_id").alias("new_mother"),
    )
    clients = filter_client_records(records).select(
        "record_id", "kind", "relational_id", "body", entity_key().alias("entity")
    )
    clients = skew_join(
        clients, mapping.select("entity", "generated_id", "unique_id"), "entity"
    )
    clients = _with_pool_names(
        skew_join(clients, mothers, "relational_id"), name_pool, rng
    )
    identities = {
        "base_entity_id": col("generated_id"),
        "relational_id": col("new_mother"),
        "mrs_uuid": rng.uuid("record system id"),
        "birth_date": format_iso(
            rng.time("birth date", BIRTH_DATE_START, BIRTH_DATE_DAYS)
        ),
    }
    edits = {path: col(column) for path, column in IDENTITY_PATHS.items()}
    if with_attributes:
        edits |= attribute_masks(rng)
    masked = clients.withColumns(identities).withColumn(
        "body", rewrite_json(col("body"), edits)
    )
    return masked.select(records.columns)


def _with_pool_names(
    clients: DataFrame, name_pool: DataFrame, rng: KeyedRandom
) -> DataFrame:
    """Add a first, middle and last name, each sampled uniformly from the rows of the name pool."""
    pool = number_rows(
        name_pool.select("name").dropna(), order=["name"], row_number="line"
    )
    pool_size = name_pool.dropna(subset=["name"]).count()
    if pool_size == 0 and not clients.isEmpty():
        raise ValueError("The name pool is empty.")
    for column in ("first_name", "middle_name", "last_name"):
        with_pool_index = clients.withColumn(
            "line", rng.between(column, 1, max(pool_size, 1))
        )
        clients = join_dimension(
            with_pool_index, pool.withColumnRenamed("name", column), "line"
        ).drop("line")
    return clients


def mask_attributes(records: DataFrame, secret: str) -> DataFrame:
    """Return `(record_id, body)` for client records, with only the identifying attributes replaced."""
    edits = attribute_masks(KeyedRandom(secret, entity_key()))
    return filter_client_records(records).select(
        "record_id", rewrite_json(col("body"), edits).alias("body")
    )


def list_attributes(bodies: DataFrame) -> DataFrame:
    """Return one row per record and attribute, showing which values were masked and which were kept."""
    attributes = as_object(
        try_variant_get(parse_variant(col("body")), "$.attributes", "variant")
    )
    is_masked = col("attribute").isin(*NUMBER_ATTRIBUTES, *UUID_ATTRIBUTES)
    text = json_text(col("value"))
    return bodies.select(
        "record_id", explode(attributes).alias("attribute", "value")
    ).select(
        "record_id",
        "attribute",
        when(is_masked, text).alias("masked_value"),
        when(~is_masked, text).alias("kept_value"),
        json_type(col("value")).alias("json_type"),
    )


@stage_scope()
def mask_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    name_file: str | None = None,
    digits: int = REGISTER_NUMBER_DIGITS,
) -> DataFrame:
    """Mask each client's names, birth date and identifiers in both columns and JSON, preserving mother links."""
    secret = resolve_secret(secret, output_dir)
    records = read_table(spark, data_dir, "core_records")
    mapping = build_id_mapping(records, secret, digits)
    masked = mask_identities(
        records, mapping, read_name_pool(spark, data_dir, name_file), secret
    ).drop("kind")
    return replace_table(
        masked, resolve_output_dir(spark, output_dir), "masked_clients"
    )


def mask_client_attributes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write the client bodies with identifying attributes masked, and return a listing of all attributes."""
    masked = mask_attributes(
        read_table(spark, data_dir, "core_records"), resolve_secret(secret, output_dir)
    )
    return list_attributes(
        replace_table(
            masked, resolve_output_dir(spark, output_dir), "masked_client_bodies"
        )
    )
