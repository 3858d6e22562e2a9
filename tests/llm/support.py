"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelens.llm.packets import ShardingConfig
from tests.support import to_multiset, make_df, records

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Small enough that a few kilobytes of input need several blocks, many shards and more than one shuffle round.
TINY_SHARDS = ShardingConfig(shard_bytes=4096, min_shards=5, fan_out=8)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra so ti vu é ñ"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_sorted_by_id(df: DataFrame, column: str, key: str = "doc_id") -> list:
    return [
        row[column]
        for row in sorted(records(df.select(key, column)), key=lambda row: row[key])
    ]


def assert_equals_corpus_sql(
    df: DataFrame, data_dir: str, tables: str, sql: str
) -> None:
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())


SHARED_TEXT = generate_text(1, 80)

# `source` labels each case. The extra columns collide with the operators' internal column names. The password is fake.
_CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "count",
    "spans",
    "result",
    "words",
    "term",
    "partition",
    "score",
    "a.b c",
]
EDGE_CASE_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars bigint, "
    + ", ".join(f"`{name}` string" for name in _CONFLICTING_COLUMNS)
)
EDGE_CASE_ROWS = [
    (*row, None, *_CONFLICTING_COLUMNS)
    for row in [
        (1, SHARED_TEXT, "xx", "first"),
        (2, SHARED_TEXT, None, "repeated"),
        (2, SHARED_TEXT, None, "repeated"),
        (2, generate_text(2, 80), "xx", "same id"),
        (None, SHARED_TEXT, "xx", "no id"),
        (3, None, "xx", "no text"),
        (4, "", "xx", "empty"),
        (5, f"{generate_text(3, 200_000)} password=not-a-real-one", "xx", "long"),
        (None, None, None, None),
    ]
]
