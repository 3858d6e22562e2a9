"""Generate pseudonymous entity ids and register numbers for clients."""

import hmac
import math
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    raise_error,
    when,
)

from carelens.functions.keyed import KeyedRandom
from carelens.operators.numbering import number_rows
from carelens.privacy.secret import resolve_secret
from carelens.sources.sinks import replace_table
from carelens.sources.storage import stage_scope
from carelens.sources.tables import read_table

REGISTER_NUMBER_DIGITS = 8


def filter_client_records(records: DataFrame) -> DataFrame:
    return records.filter(col("kind") == "client")


def entity_key() -> Column:
    """Return the key used to derive a client record's pseudonyms: its entity id, falling back to its record id."""
    return coalesce(
        concat(lit("entity "), "base_entity_id"), concat(lit("record "), "record_id")
    )


def build_id_mapping(
    records: DataFrame, secret: str, digits: int = REGISTER_NUMBER_DIGITS
) -> DataFrame:
    """Return `(entity, original_id, generated_id, unique_id, records)` for each distinct client `entity_key`.

    Records without an entity id get no `generated_id`, and are numbered last so they do not shift the others.
    """
    rng = KeyedRandom(secret, col("entity"))
    entities = (
        filter_client_records(records)
        .groupBy(
            entity_key().alias("entity"), col("base_entity_id").alias("original_id")
        )
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "lacks_id": col("original_id").isNull(),
                "lot": rng.between("order", 0, 2**60),
            }
        )
    )
    return number_rows(
        entities, order=["lacks_id", "lot", "entity"], row_number="position"
    ).select(
        "entity",
        "original_id",
        when(~col("lacks_id"), rng.uuid("entity id")).alias("generated_id"),
        _generate_register_number(col("position"), secret, digits).alias("unique_id"),
        "records",
    )


def _generate_register_number(position: Column, secret: str, digits: int) -> Column:
    """Map positions 1, 2, ... to unique numbers with `digits` digits using an affine permutation.

    Independent random draws would collide about 55 times among 100,000 clients, and the birth register would then
    merge those children. A stride that is coprime with the range size guarantees no collisions.
    """
    lower_bound = 10 ** (digits - 1)
    size = 9 * lower_bound
    stride, start = divmod(
        int.from_bytes(hmac.digest(secret.encode(), b"register number", "sha256"))
        % size**2,
        size,
    )
    while math.gcd(stride, size) != 1:
        stride += 1
    number = (
        pmod(position.cast("decimal(19,0)") * stride + start, lit(size)).cast("bigint")
        + lower_bound
    )
    overflow = raise_error(
        f"There are more clients than register numbers of {digits} digits."
    )
    return when(position <= size, number).otherwise(overflow).cast("string")


def client_id_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    digits: int = REGISTER_NUMBER_DIGITS,
) -> DataFrame:
    """Assign each client a deterministic new entity id and a unique register number.

    The mapping can reverse the masking. It is written only if `output_dir` is given, which should be a dedicated
    directory.
    """
    secret = resolve_secret(secret, output_dir)
    with stage_scope() if output_dir else nullcontext():
        mapping = build_id_mapping(
            read_table(spark, data_dir, "core_records"), secret, digits
        )
        mapping = mapping.dropna(subset=["original_id"]).drop("entity")
        return (
            replace_table(mapping, output_dir, "client_id_mapping")
            if output_dir
            else mapping
        )
