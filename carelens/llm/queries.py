"""Queries that run the operators on the full corpus tables in a directory, replacing large outputs with hashes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from carelens.functions.json import bind
from carelens.llm.corpus import read_corpus_table, text_or_empty
from carelens.llm.decontamination import flag_contamination
from carelens.llm.extraction import extract_main_text
from carelens.llm.language import fit_languages, identify_language
from carelens.llm.near_dedup import classify_near_duplicates
from carelens.llm.packing import pack_documents
from carelens.llm.repeats import span_bytes
from carelens.llm.search import rank_documents
from carelens.llm.secret_scan import PATTERN_KINDS, find_secrets
from carelens.llm.substring_dedup import remove_repeated_words
from carelens.llm.suffix_dedup import remove_repeated_bytes
from carelens.operators.rows import with_column_once


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with altered numbers, names and units."""
    docs = _read_texts(spark, data_dir)
    return flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% holdout set from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        span_bytes(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing word 13-grams that occur in an earlier document."""

    def normalize_spaces(text: Column) -> Column:
        replaced = reduce(
            lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
        )
        collapsed = bind(
            replaced,
            lambda s: when(s.contains("  "), regexp_replace(s, "  +", " ")).otherwise(
                s
            ),
        )
        return trim(collapsed)

    def count_words(text_col: str) -> Column:
        num_spaces = octet_length(text_col) - octet_length(replace(text_col, lit(" ")))
        return when(col(text_col) == "", 0).otherwise(num_spaces + 1).cast("bigint")

    has_repeats = size("removed_spans") > 0
    df = with_column_once(
        remove_repeated_words(_read_texts(spark, data_dir)),
        "words",
        normalize_spaces(text_or_empty()),
    )
    df = with_column_once(
        df,
        "kept",
        when(has_repeats, normalize_spaces(col("kept_text"))).otherwise(col("words")),
    )
    return df.select(
        "doc_id",
        count_words("words").alias("n_words"),
        when(has_repeats, count_words("words") - count_words("kept"))
        .otherwise(0)
        .alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(F.filter("secrets", lambda secret: secret["confirmed"]))
        .cast("bigint")
        .alias("n_confirmed"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its class of exact and near duplicates."""
    return classify_near_duplicates(_read_texts(spark, data_dir)).drop("text")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents against each benchmark item and return the top ten per item."""
    return rank_documents(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
