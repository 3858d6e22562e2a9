"""Records that would break the unique and not-null rules of the views and report tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, size, when

from carelens.clinical.people import register_ids
from carelens.documents.parsing import CARE_KINDS, read_documents
from carelens.documents.views import forms, has_repeated_field, repeated_fields
from carelens.functions.dates import wall_time
from carelens.functions.json import BEYOND_LIMITS, MALFORMED
from carelens.operators.checks import find_duplicate_keys
from carelens.operators.rows import union_all
from carelens.sources.sinks import replace_table
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables


def find_violations(
    documents: DataFrame, persons: DataFrame, stock_moves: DataFrame
) -> DataFrame:
    """`(rule, key_1, key_2, row_count)` for each broken rule and key."""
    lacks_date = col("kind").isin(*CARE_KINDS) & wall_time("event_date").isNull()
    lacks_gender = (
        (col("type") == "Client") & col("zeir_id").isNotNull() & col("gender").isNull()
    )
    tests = {
        "malformed_document": col("unparsed") == MALFORMED,
        "document_beyond_parser_limits": col("unparsed") == BEYOND_LIMITS,
        "missing_event_date": lacks_date,
        "missing_gender": lacks_gender,
    }
    broken_rules = array_compact(
        array(*[when(is_broken, rule) for rule, is_broken in tests.items()])
    )
    # The few offending documents are set aside, so that the store is parsed once for all of their rules.
    offenders = materialize(
        documents.withColumn("broken_rules", broken_rules).filter(
            (size("broken_rules") > 0) | has_repeated_field()
        )
    )

    repeats = repeated_fields(forms(offenders))
    id_counts = persons.withColumn("row_count", size(register_ids()))
    return union_all(
        [
            _format_violations(
                offenders.withColumn("row_count", lit(1)),
                explode("broken_rules"),
                "doc_id",
            ),
            _format_violations(
                repeats, lit("repeated_field"), "event_id", "form_submission_field"
            ),
            _format_violations(
                find_duplicate_keys(stock_moves, ["stock_id"]),
                lit("repeated_stock_id"),
                "stock_id",
            ),
            _format_violations(
                id_counts.filter(col("row_count") > 1),
                lit("several_register_ids"),
                "person_id",
            ),
        ]
    )


def _format_violations(
    offenders: DataFrame, rule: Column, key_1: str, key_2: str | None = None
) -> DataFrame:
    return offenders.select(
        rule.alias("rule"),
        col(key_1).cast("string").alias("key_1"),
        (col(key_2) if key_2 else lit("")).alias("key_2"),
        col("row_count").cast("bigint"),
    )


@stage_scope()
def constraint_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a list of the rows that break the unique and not-null rules of the views and report tables."""
    found = find_violations(
        read_documents(spark, data_dir),
        *read_tables(spark, data_dir, "persons", "stock_moves")
    )
    return replace_table(
        found, resolve_output_dir(spark, output_dir), "constraint_violations"
    )
