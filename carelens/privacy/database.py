"""Create a pseudonymised copy of the whole server database.

The copy is not anonymous: addresses and form answers are left unchanged unless a policy covers them.
`carelens.privacy.audit` detects the names and register numbers they contain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from carelens.operators.rows import union_all
from carelens.privacy.clients import mask_identities, read_name_pool
from carelens.privacy.mapping import REGISTER_NUMBER_DIGITS, build_id_mapping
from carelens.privacy.policy import (
    KNOWN_KINDS,
    Rule,
    apply_policy,
    claim_output_dir,
    require_disjoint_rules,
    find_unparseable_bodies,
)
from carelens.privacy.remapping import remap_records
from carelens.privacy.secret import resolve_secret
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, stage_scope
from carelens.sources.tables import read_table

OTHER_TABLE = "other"


class ReferentialIntegrityError(RuntimeError):
    """Raised when the masked copy does not preserve the source's record counts and relationships."""


def pseudonymise(
    records: DataFrame,
    name_pool: DataFrame,
    secret: str,
    digits: int = REGISTER_NUMBER_DIGITS,
) -> DataFrame:
    """Mask client records and remap all others to their client's new id, returning one row per input record."""
    mapping = build_id_mapping(records, secret, digits)
    clients = mask_identities(records, mapping, name_pool, secret, with_attributes=True)
    return clients.unionByName(
        remap_records(records.filter(col("kind") != "client"), mapping).drop("remapped")
    )


def link_totals(records: DataFrame) -> Row:
    """Return the counts that masking must preserve: records, entities, and records and children linked to a client."""
    is_client = col("kind") == "client"
    entity_refs = array(
        struct(col("base_entity_id").alias("entity"), lit(True).alias("is_owner")),
        when(
            is_client,
            struct(col("relational_id").alias("entity"), lit(False).alias("is_owner")),
        ),
    )
    per_entity = (
        records.select("kind", inline(array_compact(entity_refs)))
        .groupBy("entity")
        .agg(
            count_if("is_owner").alias("records"),
            count_if(~col("is_owner")).alias("children"),
            bool_or(col("is_owner") & is_client & col("entity").isNotNull()).alias(
                "is_client"
            ),
        )
    )
    return per_entity.agg(
        F.sum("records").alias("records"),
        count_if(col("entity").isNotNull() & (col("records") > 0)).alias("entities"),
        F.sum(when(col("is_client"), col("records"))).alias("linked_records"),
        F.sum(when(col("is_client"), col("children"))).alias("linked_children"),
    ).first()


def require_same_links(source: DataFrame, masked: DataFrame) -> None:
    before = link_totals(source)
    after = link_totals(masked)
    if before != after:
        raise ReferentialIntegrityError(
            f"The source has {before.asDict()}, but the copy has {after.asDict()}"
        )


@stage_scope()
def pseudonymise_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    name_file: str | None = None,
    digits: int = REGISTER_NUMBER_DIGITS,
    policy: Sequence[Rule] = (),
) -> DataFrame:
    """Write a pseudonymised copy of the server database that preserves referential integrity.

    The copy has one table per record kind, and `malformed_bodies` lists the records whose JSON could not be
    parsed. It is published only after its links are validated, and contains neither the secret nor the id mapping.
    A `policy` masks additional paths, as in `mask_by_policy`. The output directory must be new, or previously
    written by this job with the same policy.
    """
    require_disjoint_rules(policy)
    secret = resolve_secret(secret, output_dir)
    records = read_table(spark, data_dir, "core_records")
    output_dir = claim_output_dir(spark, output_dir, "pseudonymise_database", policy)
    target_table = when(col("kind").isin(*KNOWN_KINDS), col("kind")).otherwise(
        OTHER_TABLE
    )
    masked = pseudonymise(
        records, read_name_pool(spark, data_dir, name_file), secret, digits
    )
    if policy:
        masked = apply_policy(masked, policy, secret).select(records.columns)
    staged = materialize(
        masked.withColumn("table", target_table), partition_by=["table"]
    )
    require_same_links(records, staged)

    tables = {
        name: staged.filter(col("table") == name).drop("table")
        for name in (*KNOWN_KINDS, OTHER_TABLE)
    }
    stored = replace_tables(
        tables | {"malformed_bodies": find_unparseable_bodies(records)}, output_dir
    )
    return union_all(stored[name] for name in tables).select(records.columns)
