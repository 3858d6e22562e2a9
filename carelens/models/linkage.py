"""Probabilistic record linkage of children within and across the two stores, using attributes rather than identifiers.

The model follows Fellegi and Sunter (1969): a field's weight compares its agreement rate between records of the same
child (m-probability) with its chance agreement rate (u-probability). The first is estimated from records that share an
identifier, the second from value frequencies.

Candidate pairs are never enumerated. The match probability depends only on which fields agree, so the minimal field
sets that reach the threshold become blocking keys, and every pair that reaches it shares one of those keys.
"""

import math
from collections.abc import Collection
from dataclasses import asdict, dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    nullif,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from carelens.clinical.people import get_active_children
from carelens.documents.parsing import read_documents
from carelens.documents.views import get_latest_clients
from carelens.functions.dates import wall_date
from carelens.functions.lists import is_active, last_entry
from carelens.functions.text import normalise_text, resolve_other, normalise_sex
from carelens.operators.graph import connected_components, edges_by_shared_key
from carelens.operators.joins import skew_join
from carelens.operators.rows import literal_rows
from carelens.operators.similarity import deletion_variants
from carelens.sources.sinks import replace_table
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_table

FIELDS = (
    "given_name",
    "sex",
    "birthdate",
    "family_name",
    "plot",
    "area",
    "mother_name",
)

DEFAULT_THRESHOLD = 0.95

# Siblings agree on household fields as often as true matches do, and twins also agree on birthdate. Each entry holds
# the average number of such relatives per child, and the fields that can still distinguish them.
COMPETING_HYPOTHESES = (
    (2.0, ("given_name", "sex", "birthdate")),
    (0.03, ("given_name", "sex")),
)

PERSONS, DOCUMENTS = "persons", "doc_store"

_BLOCKING_KEY_COLUMNS = ["key_high", "key_low"]


@dataclass(frozen=True)
class FieldAgreementRates:
    """A field's agreement rates for records of the same child (m-probability) and unrelated records (u-probability)."""

    field: str
    same_child: float
    by_chance: float

    def weight(self, agrees: bool) -> float:
        """Return the log2 likelihood ratio, or zero if the field is no better than chance."""
        if self.same_child <= self.by_chance:
            return 0.0
        return math.log2(
            self.same_child / self.by_chance
            if agrees
            else (1 - self.same_child) / (1 - self.by_chance)
        )


@dataclass(frozen=True)
class LinkageModel:
    rates: tuple[FieldAgreementRates, ...]
    records: int

    def weight(
        self, agreeing: Collection[str], fields: Collection[str] = FIELDS
    ) -> float:
        return sum(
            rates.weight(rates.field in agreeing)
            for rates in self.rates
            if rates.field in fields
        )

    def rivals(self) -> tuple[tuple[float, Collection[str]], ...]:
        return ((self.records, FIELDS), *COMPETING_HYPOTHESES)

    def probability(
        self, agreeing: Collection[str], unknown: Collection[str] = ()
    ) -> float:
        """Return the match probability, treating fields in neither `agreeing` nor `unknown` as disagreements."""
        odds = [
            prior_odds * 2 ** -self.weight(agreeing, {*fields} - {*unknown})
            for prior_odds, fields in self.rivals()
        ]
        return 1 / (1 + sum(odds))

    def sufficient_sets(
        self, threshold: float, unknown: Collection[str] = ()
    ) -> list[tuple[str, ...]]:
        """Return the minimal field sets whose agreement reaches the threshold.

        Supersets are omitted because further agreement never lowers the match probability.
        """
        known_fields = [field for field in FIELDS if field not in unknown]
        field_sets = []
        for size in range(1, len(known_fields) + 1):
            for agreeing in combinations(known_fields, size):
                if self.probability(agreeing, unknown) >= threshold and not any(
                    {*s} < {*agreeing} for s in field_sets
                ):
                    field_sets.append(agreeing)
        return field_sets


def child_records(persons: DataFrame, documents: DataFrame) -> DataFrame:
    """Union both stores' children into one schema: `record` (store and id), `uuid`, and the lower-cased `FIELDS`."""

    def normalise_records(
        df: DataFrame, store: str, id_column: str, **fields: Column
    ) -> DataFrame:
        columns = [
            nullif(normalise_text(fields[name].cast("string")), lit("")).alias(name)
            for name in FIELDS
        ]
        return df.select(
            concat(lit(f"{store}:"), id_column).alias("record"), "uuid", *columns
        )

    def format_mother_name(given: Column | str, family: Column | str) -> Column:
        return concat_ws(" ", trim(given), trim(family)).alias("mother_name")

    name = last_entry("names", is_active)
    address = last_entry("addresses", is_active)
    mother_id = last_entry(
        "relatives", lambda relative: relative["relationship"] == "Mother"
    )["person_a"]
    mothers = persons.select(
        col("person_id").alias("mother"),
        format_mother_name(name["given_name"], name["family_name"]),
    )
    person_records = normalise_records(
        skew_join(
            get_active_children(persons).withColumn("mother", mother_id),
            mothers,
            "mother",
        ),
        PERSONS,
        "person_id",
        given_name=name["given_name"],
        sex=normalise_sex("gender"),
        birthdate=col("birthdate"),
        family_name=name["family_name"],
        plot=address["address2"],
        area=resolve_other(address["address3"], address["address5"], ignore_case=True),
        mother_name=col("mother_name"),
    )

    client_rows = documents.filter(col("type") == "Client").withColumnRenamed(
        "doc_id", "client_id"
    )
    client_columns = [
        "uuid",
        "zeir_id",
        "first_name",
        "last_name",
        "gender",
        "birth_date",
        "residential_address",
        "mother",
    ]
    clients = materialize(get_latest_clients(client_rows, *client_columns))
    mothers = clients.select(
        col("base_entity_id").alias("mother"),
        format_mother_name("first_name", "last_name"),
    )
    # Tablets write the plot and the area into one comma-separated field.
    document_records = normalise_records(
        skew_join(clients.filter(col("zeir_id").isNotNull()), mothers, "mother"),
        DOCUMENTS,
        "base_entity_id",
        given_name=col("first_name"),
        sex=normalise_sex("gender"),
        birthdate=wall_date("birth_date"),
        family_name=col("last_name"),
        plot=substring_index("residential_address", ",", 1),
        area=substring_index("residential_address", ",", -1),
        mother_name=col("mother_name"),
    )
    return person_records.unionByName(document_records)


def _spellings(field: str, value: Column) -> Column:
    """Return the variants used to match a value. Given names are fuzzy-matched using single-character deletions."""
    return when(
        value.isNotNull(),
        deletion_variants(value, 1) if field == "given_name" else array(value),
    )


def _agrees(field: str) -> Column:
    """Check whether the structs `a` and `b` agree on a field. Nulls never match."""
    overlap = arrays_overlap(
        _spellings(field, col(f"a.{field}")), _spellings(field, col(f"b.{field}"))
    )
    return coalesce(overlap, lit(False))


def fit_linkage_model(records: DataFrame) -> LinkageModel:
    """Estimate each field's m- and u-probabilities, using cross-store records that share a `uuid` as known matches."""

    def pick_record(store: str) -> Column:
        return F.max(when(col("record").startswith(store), struct("record", *FIELDS)))

    by_uuid = records.dropna(subset=["uuid"]).groupBy("uuid")
    known_matches = by_uuid.agg(
        pick_record(PERSONS).alias("a"), pick_record(DOCUMENTS).alias("b")
    )
    match_count, *agreement_counts = (
        known_matches.dropna()
        .agg(F.count("*"), *[count_if(_agrees(field)) for field in FIELDS])
        .first()
    )

    record_count = records.count()
    pair_count = record_count * (record_count - 1)
    chance_counts = dict(_count_agreeing_pairs(records).collect())
    rates = [
        FieldAgreementRates(
            field,
            (count + 1) / (match_count + 2),
            (min(chance_counts.get(field, 0), pair_count) + 1) / (pair_count + 2),
        )
        for field, count in zip(FIELDS, agreement_counts)
    ]
    return LinkageModel(tuple(rates), record_count)


def _count_agreeing_pairs(records: DataFrame) -> DataFrame:
    """Count the ordered record pairs that agree on each field, using value frequencies.

    Two different given names are counted once per shared variant. This overcount makes the match weights conservative.
    """
    value_counts = (
        records.unpivot([], list(FIELDS), "field", "value")
        .dropna()
        .groupBy("field", "value")
        .count()
    )
    value = col("value")
    frequency = col("count").cast("double")
    variants = coalesce(
        *[when(col("field") == field, _spellings(field, value)) for field in FIELDS]
    )
    fuzzy_pairs = F.sum(frequency) ** 2 - F.sum(frequency**2)
    exact_pairs = F.sum(
        when(col("spelling") == value, frequency * (frequency - 1)).otherwise(0)
    )
    return (
        value_counts.withColumn("spelling", explode(variants))
        .groupBy("field", "spelling")
        .agg((fuzzy_pairs + exact_pairs).alias("pairs"))
        .groupBy("field")
        .agg(F.sum("pairs"))
    )


def link_records(
    records: DataFrame, model: LinkageModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per record with its cluster's `child_id` and the match details of its strongest direct link.

    Any two records with birthdates are clustered together if their match probability reaches the threshold. A record
    without a birthdate is matched on its other fields, and is linked only if all its matches share one birthdate.
    """
    match_edges = edges_by_shared_key(
        _explode_blocking_keys(records, model.sufficient_sets(threshold)),
        "record",
        _BLOCKING_KEY_COLUMNS,
    )
    undated_edges = _undated_edges(
        _explode_blocking_keys(
            records, model.sufficient_sets(threshold, unknown=["birthdate"])
        )
    )
    edges = materialize(
        match_edges.unionByName(undated_edges).filter(col("a") != col("b")).distinct()
    )

    members = materialize(
        connected_components(records.select("record"), edges, "record")
    )
    clusters = members.groupBy("component").agg(
        F.min("record").alias("child_id"), F.count("*").alias("records")
    )
    return (
        skew_join(members, clusters, "component", "inner")
        .join(_strongest_links(edges, records, model), "record", "left")
        .select(
            "record",
            "child_id",
            "records",
            "linked_to",
            "agreeing_fields",
            "match_weight",
            "probability",
        )
    )


def _explode_blocking_keys(
    records: DataFrame, field_sets: list[tuple[str, ...]]
) -> DataFrame:
    """Return one row per record and 128-bit blocking key. Records that agree on a whole field set share a key."""

    def build_keys(fields: tuple[str, ...]) -> Column:
        # The given name is the only field with multiple variants, and comes first in any set that contains it.
        first_field, *other_fields = fields

        def hash_key(variant: Column) -> Column:
            return struct(
                *[
                    xxhash64(
                        lit(f"{key_column} {fields}"), variant, *other_fields
                    ).alias(key_column)
                    for key_column in _BLOCKING_KEY_COLUMNS
                ]
            )

        return when(
            concat(*fields).isNotNull(),
            transform(_spellings(first_field, col(first_field)), hash_key),
        )

    key_lists = array(*map(build_keys, field_sets)).cast(
        "array<array<struct<key_high: bigint, key_low: bigint>>>"
    )
    return records.select(
        "record", "birthdate", inline(flatten(array_compact(key_lists)))
    )


def _undated_edges(record_keys: DataFrame) -> DataFrame:
    aggregates = [
        F.min("b").alias("b"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    ]
    with_birthdate = record_keys.filter(col("birthdate").isNotNull()).withColumns(
        {"b": col("record"), "earliest": col("birthdate"), "latest": col("birthdate")}
    )
    matches = skew_join(
        record_keys.filter(col("birthdate").isNull()),
        with_birthdate.groupBy(*_BLOCKING_KEY_COLUMNS).agg(*aggregates),
        _BLOCKING_KEY_COLUMNS,
        "inner",
    )
    return (
        matches.groupBy(col("record").alias("a"))
        .agg(*aggregates)
        .filter("earliest = latest")
        .select("a", "b")
    )


def _strongest_links(
    edges: DataFrame, records: DataFrame, model: LinkageModel
) -> DataFrame:
    for endpoint in ("a", "b"):
        attributes = records.select(
            col("record").alias(endpoint), struct("record", *FIELDS).alias("described")
        )
        edges = (
            skew_join(edges, attributes, endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("described", endpoint)
        )
    is_birthdate_missing = col("a.birthdate").isNull() | col("b.birthdate").isNull()

    def sum_weights(fields: Collection[str]) -> Column:
        return sum(
            when(col(rates.field), rates.weight(True))
            .when(is_birthdate_missing & lit(rates.field == "birthdate"), 0.0)
            .otherwise(rates.weight(False))
            for rates in model.rates
            if rates.field in fields
        )

    odds = sum(
        prior_odds * F.pow(2.0, -sum_weights(fields))
        for prior_odds, fields in model.rivals()
    )
    link = struct(
        (1 / (1 + odds)).alias("probability"),
        sum_weights(FIELDS).alias("match_weight"),
        concat_ws(",", *[when(col(field), field) for field in FIELDS]).alias(
            "agreeing_fields"
        ),
        coalesce(nullif("a.record", "record"), "b.record").alias("linked_to"),
    )
    return (
        edges.withColumns({field: _agrees(field) for field in FIELDS})
        .withColumn("record", explode(array("a.record", "b.record")))
        .groupBy("record")
        .agg(F.max(link).alias("link"))
        .select("record", "link.*")
    )


@stage_scope()
def record_linkage_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Estimate match weights for names, birth dates, addresses and mothers, and use them to link child records."""
    output_dir = resolve_output_dir(spark, output_dir)
    documents = read_documents(spark, data_dir, "Client", with_answers=False)
    records = materialize(
        child_records(read_table(spark, data_dir, "persons"), documents)
    )
    model = fit_linkage_model(records)
    weights = [
        asdict(rates)
        | {
            "agreement_weight": rates.weight(True),
            "disagreement_weight": rates.weight(False),
        }
        for rates in model.rates
    ]
    replace_table(literal_rows(spark, weights), output_dir, "match_weights")
    return replace_table(
        link_records(records, model, threshold), output_dir, "linked_records"
    )
