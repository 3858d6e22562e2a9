"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All stages but the last
preserve their input columns, including extra ones. Empty input produces empty output at every stage, and very long
texts are filtered, redacted and packed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from carelens.llm.corpus import read_corpus_table
from carelens.llm.decontamination import drop_contaminated
from carelens.llm.language import (
    LanguageModel,
    fit_languages,
    filter_by_language_confidence,
)
from carelens.llm.near_dedup import drop_near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.secret_scan import redact_secrets
from carelens.sources.sinks import replace_table
from carelens.sources.storage import resolve_output_dir, stage_scope


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents whose language `model` identifies confidently. By default, the model is fitted on the input labels.

    The filter ignores a row's own label and drops texts that are null, empty or have no letters. If no row is labelled,
    there is nothing to fit on, so all remaining texts are kept. Duplicate rows are kept or dropped together.
    """
    model = model or fit_languages(docs)
    return (
        filter_by_language_confidence(docs, model)
        if model.automata
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates. Null ids sort last."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text and recompute `n_chars`, which is null for null text. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, treating null text as empty. See `pack_documents` for the output format."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to a Parquet table named after its stage."""
    output_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with stage_scope():
            docs = replace_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
