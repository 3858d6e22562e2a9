"""Concept dictionary lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from carelens.operators.joins import join_dimension

REPORT_LOCALE = "en"
FULL_NAME_TYPE = "FULLY_SPECIFIED"


def decode_concept(
    facts: DataFrame,
    concept_names: DataFrame,
    code_col: str,
    name_col: str,
    full_names_only: bool = False,
) -> DataFrame:
    """Add the English name of the concept in `code_col` as `name_col`, or null if it has none.

    Fully specified names take precedence, and ties go to the last-entered name.
    """
    is_full_name = col("concept_name_type").eqNullSafe(FULL_NAME_TYPE)
    names = concept_names.filter(col("locale") == REPORT_LOCALE)
    if full_names_only:
        names = names.filter(is_full_name)
    preferred_name = max_by("name", struct(is_full_name, "concept_name_id"))
    return join_dimension(
        facts,
        names.groupBy(col("concept_id").alias(code_col)).agg(
            preferred_name.alias(name_col)
        ),
        code_col,
    )
