import csv
import json
import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    raise_error,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import ArrayType

from carelens.dimensions.loading import load_dimension_tables
from carelens.operators.checks import KeyViolationError
from carelens.plans import archive
from carelens.sources import sinks, storage
from carelens.sources.catalog import read_published
from carelens.sources.files import (
    list_photo_folder,
    read_envelope_files,
    read_name_file,
)
from carelens.sources.tables import (
    SchemaMismatchError,
    flatten_sources,
    read_validated,
    read_table,
)
from tests.support import (
    assert_matches_expected_sql,
    parse_timestamp,
    make_df,
    rows,
    settings,
    write_tables,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a, "b"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    "#hash",
    "é",
]


def test_csv_export_preserves_special_characters_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    values = list(enumerate(EDGE_CASE_STRINGS))
    sinks.export_csv(
        make_df(spark, values, "n int, text string").select("text", "n").coalesce(1),
        tmp_path,
        "out",
    )

    assert rows(sinks.read_export(spark, tmp_path, "out"), "n", "text") == [
        (str(n), text) for n, text in values
    ]
    (part_file,) = Path(sinks.export_folder(spark, tmp_path, "out")).glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [["text", "n"]] + [
            [text or "", str(n)] for n, text in values
        ]


def test_export_names_use_day_first_date_format():
    assert sinks.dated_name("report", date(2019, 6, 3)) == "report_03_06_2019"


def test_key_violation_preserves_existing_table(spark, tmp_path):
    sinks.replace_keyed_table(make_df(spark, [(1,)], "k int"), tmp_path, "t", "k")
    with pytest.raises(KeyViolationError):
        sinks.replace_keyed_table(
            make_df(spark, [(2,), (2,)], "k int"), tmp_path, "t", "k"
        )
    assert rows(read_published(spark, tmp_path, "t")) == [(1,)]


def test_failed_rerun_preserves_existing_tables_export_and_archive(spark, tmp_path):
    archive_date = date(2019, 6, 30)
    failing_df = spark.range(1).select(
        raise_error("lost the disk").cast("bigint").alias("id")
    )
    publishers = [
        lambda df: sinks.replace_tables(
            {"a": spark.range(1 if df is not failing_df else 5), "b": df}, tmp_path
        ),
        lambda df: sinks.export_csv(df, tmp_path, "export"),
        lambda df: archive.archive_tables({"t": df}, tmp_path, archive_date),
    ]
    for publish in publishers:
        publish(spark.range(1))
        with pytest.raises(Exception, match="lost the disk"):
            publish(failing_df)
    stored_dfs = [read_published(spark, tmp_path, name) for name in ("a", "b")]
    stored_dfs += [
        sinks.read_export(spark, tmp_path, "export"),
        archive.restore_table(spark, tmp_path, "t", archive_date),
    ]
    assert [df.count() for df in stored_dfs] == [1] * 4
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_releases",
        "a",
        "b",
        "export",
        "t",
    ]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 4


def test_replacing_table_from_itself_retains_previous_version(spark, tmp_path):
    original_df = sinks.replace_table(spark.range(2), tmp_path, "t")
    assert (
        sinks.replace_table(original_df.union(original_df), tmp_path, "t").count() == 4
    )
    assert (original_df.count(), read_published(spark, tmp_path, "t").count()) == (2, 4)


def test_archives_are_found_when_success_markers_are_disabled(spark, tmp_path):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        archive.archive_tables({"t": spark.range(2)}, tmp_path, date(2019, 6, 30))
    assert archive.archived_dates(spark, tmp_path, "t") == [date(2019, 6, 30)]


def test_read_table_uses_first_source_containing_the_table(spark, odd_dir, tmp_path):
    sinks.replace_table(
        make_df(spark, [(1, "Ada")], "name_id bigint, name string"),
        tmp_path,
        "name_pool",
    )
    assert rows(read_table(spark, flatten_sources(tmp_path, odd_dir), "name_pool")) == [
        (1, "Ada")
    ]
    assert (
        read_table(spark, flatten_sources(tmp_path, odd_dir), "obs").count()
        == read_table(spark, odd_dir, "obs").count()
    )


def test_materialize_writes_under_shared_root(spark):
    root = storage.shared_root(spark).removeprefix("file:")
    assert all(
        root in file for file in storage.materialize(spark.range(3)).inputFiles()
    )


def test_stage_scope_cleans_up_only_its_own_materialized_data(spark):
    def create_materialized_dir() -> Path:
        return Path(
            storage.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent

    with storage.stage_scope():
        outer_dir = create_materialized_dir()
        with storage.stage_scope():
            inner_dir = create_materialized_dir()
        assert outer_dir.exists() and not inner_dir.exists()
    assert create_materialized_dir().exists() and not outer_dir.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        storage.shared_root(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/all"})
        )
        == "/all"
    )


def test_file_size_check_handles_special_characters_in_paths(spark, tmp_path):
    locations_df = read_table(
        spark, write_tables(tmp_path / "with space é"), "locations"
    )
    assert storage.is_small_file_source(locations_df, max_bytes=10**6, max_files=1)
    assert not storage.is_small_file_source(locations_df, max_bytes=10, max_files=1)
    assert not storage.is_small_file_source(
        spark.range(1), max_bytes=10**6, max_files=1
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"name_id": [1]}, "name_pool.name is missing"),
        ({"name_id": ["1"], "name": ["a"]}, "name_id is string"),
    ],
)
def test_missing_or_mistyped_column_raises_schema_mismatch(
    spark, tmp_path, columns, complaint
):
    pq.write_table(pa.table(columns), tmp_path / "name_pool.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_validated(spark, tmp_path, "name_pool")


def test_read_validated_drops_undeclared_columns_and_widens_integers(spark, tmp_path):
    # The password is a dummy test value.
    table = pa.table(
        {
            "name_id": pa.array([1], pa.int32()),
            "name": ["a"],
            "password": ["not-a-real-one"],
        }
    )
    pq.write_table(table, tmp_path / "name_pool.parquet")
    assert rows(read_validated(spark, tmp_path, "name_pool")) == [(1, "a")]


def test_dimensions_loaded_over_jdbc_match_file_extracts(spark, odd_dir, tmp_path):
    # Derby runs in memory, embedded in the Spark JVM, so it needs no server or port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:dimensions;create=true"
    for name in ("locations", "staff", "concept_names"):
        source_df = read_table(spark, odd_dir, name)
        json_columns = {
            field.name: to_json(field.name)
            for field in source_df.schema
            if isinstance(field.dataType, ArrayType)
        }
        source_df.withColumns(json_columns).write.jdbc(url, name, mode="overwrite")

    staff_df = read_validated(spark, url, "staff", {"numPartitions": "3"})
    assert staff_df.select(spark_partition_id()).distinct().count() == 3
    assert_matches_expected_sql(
        load_dimension_tables(spark, url, tmp_path), odd_dir, "load_dimension_tables"
    )
    assert rows(read_published(spark, tmp_path, "concept_name")) == rows(
        read_table(spark, odd_dir, "concept_names")
    )


def test_jdbc_read_partitions_evenly_on_string_key(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:documents;create=true"
    doc_id = concat(lit("doc-"), md5(col("id").cast("string")))
    documents_df = spark.range(2000, numPartitions=1).select(
        doc_id.alias("doc_id"), lit("{}").alias("doc")
    )
    documents_df.write.option("createTableColumnTypes", "doc_id VARCHAR(40)").jdbc(
        url, "doc_store", mode="overwrite"
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().executeUpdate(
        'ALTER TABLE doc_store ALTER COLUMN "doc_id" NULL'
    )
    connection.createStatement().executeUpdate(
        "INSERT INTO doc_store VALUES (NULL, 'no key')"
    )
    connection.close()

    result_df = read_validated(spark, url, "doc_store", {"numPartitions": "4"})
    partition_sizes = [
        size
        for (size,) in rows(result_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert (
        rows(result_df) == [(None, "no key"), *rows(documents_df)]
        and len(partition_sizes) == 4
        and max(partition_sizes) < 550
    )


def test_photo_listing_includes_empty_files_uses_unescaped_names_and_skips_subfolders(
    spark, tmp_path
):
    (tmp_path / "old").mkdir()
    for name, size in {
        "Z1.jpg": 3,
        "Z 2+é%41.PNG": 1,
        "empty.jpg": 0,
        "old/Z3.jpg": 1,
    }.items():
        (tmp_path / name).write_bytes(b"x" * size)
        os.utime(tmp_path / name, (1500242400, 1500242400))
    modified_at = parse_timestamp("2017-07-17")
    expected = [
        ("Z 2+é%41.PNG", 1, modified_at),
        ("Z1.jpg", 3, modified_at),
        ("empty.jpg", 0, modified_at),
    ]
    assert rows(list_photo_folder(spark, tmp_path)) == expected


def test_mounted_photo_folder_listing_is_distributed_across_partitions(spark, tmp_path):
    for number in range(400):
        (tmp_path / f"{number}.jpg").touch()
    listing = rows(
        list_photo_folder(spark, tmp_path.as_uri()).select(
            "file_path", spark_partition_id()
        )
    )
    assert [name for name, _ in listing] == sorted(
        path.name for path in tmp_path.iterdir()
    )
    assert len({partition_id for _, partition_id in listing}) == min(
        spark.sparkContext.defaultParallelism, 64
    )


def test_read_envelope_files_returns_one_row_per_file(spark, tmp_path):
    body = json.dumps({"clients": [{"id": "a"}]}, indent=2)
    (tmp_path / "one + two.json").write_text(body)
    assert rows(read_envelope_files(spark, tmp_path), "file_path", "body") == [
        ("one + two.json", body)
    ]


def test_read_name_file_parses_quoted_values_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "names.csv").write_text('name\nAda\n"O""Hara, B"\nAda\n')
    assert rows(read_name_file(spark, tmp_path / "names.csv")) == [
        ("Ada",),
        ("Ada",),
        ('O"Hara, B',),
    ]
