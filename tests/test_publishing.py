"""Tests that tables are published atomically and can be queried by name from any Spark session."""

import json
import shutil
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from carelens.cli import main
from carelens.documents.parsing import read_documents
from carelens.jobs import JOBS
from carelens.operators.checks import KeyViolationError, not_null_rules
from carelens.plans.reporting_schema import (
    JOIN_KEYS,
    build_tables,
    publish_reporting_schema,
    refresh_schema,
    schema_inventory,
)
from carelens.sources import catalog
from carelens.sources.catalog import (
    TableLayout,
    attach_schema,
    list_releases,
    query_published,
    read_published,
)
from carelens.sources.publishing import Release
from carelens.sources.sinks import (
    TableWrite,
    replace_keyed_table,
    replace_table,
    replace_tables,
)
from carelens.sources.tables import read_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_expected_sql,
    client,
    snapshot_files,
    make_form_document,
    make_df,
    count_spark_jobs,
    get_physical_plan,
    rows,
    settings,
    write_tables,
)


def make_plain_and_bucketed_tables(spark, value: int) -> dict[str, TableWrite]:
    single_row_df = spark.range(value, value + 1, numPartitions=1)
    return {
        "plain": TableWrite(single_row_df),
        "bucketed": TableWrite(single_row_df, TableLayout("id", 2)),
    }


def read_published_rows(spark, root) -> list[list[tuple]]:
    return [rows(read_published(spark, root, name)) for name in ("plain", "bucketed")]


def test_publish_is_atomic_when_interrupted_after_any_file(spark, tmp_path):
    replace_tables(make_plain_and_bucketed_tables(spark, 1), tmp_path / "live")
    before = snapshot_files(tmp_path / "live")
    shutil.copytree(tmp_path / "live", tmp_path / "killed")
    replace_tables(make_plain_and_bucketed_tables(spark, 2), tmp_path / "live")
    after = snapshot_files(tmp_path / "live")
    assert before.items() <= after.items()

    states = []
    for name in sorted(
        after.keys() - before.keys(),
        key=lambda name: (after[name][0], name.startswith("_releases")),
    ):
        (tmp_path / "killed" / name).parent.mkdir(exist_ok=True)
        shutil.copy(tmp_path / "live" / name, tmp_path / "killed" / name)
        states.append(read_published_rows(spark, tmp_path / "killed"))
    assert states == [[[(1,)]] * 2] * (len(states) - 1) + [[[(2,)]] * 2]


def test_attach_schema_switches_tables_atomically(spark, tmp_path, monkeypatch):
    replace_tables(make_plain_and_bucketed_tables(spark, 1), tmp_path)
    attach_schema(spark, tmp_path, "switching")
    replace_tables(make_plain_and_bucketed_tables(spark, 2), tmp_path)
    sql, totals = spark.sql, []

    def sql_spy(statement: str):
        result = sql(statement)
        totals.append(
            sum(
                value
                for (value,) in rows(
                    sql("TABLE switching.plain UNION ALL TABLE switching.bucketed")
                )
            )
        )
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    attach_schema(spark, tmp_path, "switching")
    assert totals == sorted(totals) and set(totals) == {2, 4}


def test_schema_is_restored_from_directory_without_affecting_other_schemas(
    spark, tmp_path
):
    replace_tables(make_plain_and_bucketed_tables(spark, 1), tmp_path / "first")
    replace_tables(make_plain_and_bucketed_tables(spark, 7), tmp_path / "other")
    attach_schema(spark, tmp_path / "first", "forgotten")
    attach_schema(spark, tmp_path / "other", "bystander")
    spark.sql("DROP SCHEMA forgotten CASCADE")
    copied_dir = shutil.copytree(
        tmp_path / "first", tmp_path / "it's [a], {new} 100% place*"
    )

    join_query = (
        "SELECT plain.id + b.id FROM plain JOIN forgotten.bucketed b USING (id)"
    )
    assert rows(
        query_published(spark.newSession(), copied_dir, join_query, "forgotten")
    ) == [(2,)]
    replace_table(spark.range(1).selectExpr("'x' AS renamed"), copied_dir, "plain")
    assert rows(
        query_published(spark, copied_dir, "SELECT renamed FROM plain", "forgotten")
    ) == [("x",)]
    assert (
        rows(spark.table("bystander.plain")) == [(7,)]
        and spark.catalog.currentDatabase() == "default"
    )
    with pytest.raises(ValueError):
        attach_schema(spark, copied_dir, "x; DROP SCHEMA bystander")


def test_rule_violations_are_counted_during_write(spark, tmp_path):
    df = spark.range(100, numPartitions=4).select(
        "id", when(col("id") % 10 > 0, "x").alias("v")
    )
    table = TableWrite(df, rules=not_null_rules("id", "v") | {"small": col("id") >= 95})
    assert count_spark_jobs(spark, lambda: replace_table(table, tmp_path, "t")) == 1
    replace_table(TableWrite(df.limit(0), rules=not_null_rules("v")), tmp_path, "t")
    Path(Release(spark, tmp_path).draft("t")).mkdir()
    assert rows(
        list_releases(spark, tmp_path), "status", "row_count", "broken_rules"
    ) == [
        ("current", 0, [("v_not_null", 0)]),
        ("superseded", 100, [("id_not_null", 0), ("v_not_null", 10), ("small", 5)]),
        ("unfinished", None, None),
    ]
    with pytest.raises(KeyViolationError, match="in 1 rows"):
        replace_keyed_table(make_df(spark, [(None,)], "k int"), tmp_path, "keyed", "k")
    assert not catalog.find_published_table(spark, tmp_path, "keyed")


def test_interrupted_upsert_preserves_committed_rows(spark, tmp_path, monkeypatch):
    def upsert(doc_id: str) -> list[tuple]:
        message = {
            "message_id": 1,
            "channel": "sync",
            "body": json.dumps({"events": [{"id": doc_id}]}),
        }
        data_dir = write_tables(
            tmp_path / doc_id, inbox=[message], doc_store=[client("given", "c")]
        )
        return rows(
            JOBS["upsert_uploaded_documents"](spark, data_dir, tmp_path / "out"),
            "doc_id",
        )

    def upsert_without_commit(doc_id: str) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(Release, "commit", lambda _: None)
            upsert(doc_id)

    upsert_without_commit("lost first")
    assert upsert("merged") == [("given",), ("merged",)]
    upsert_without_commit("lost later")
    assert upsert("next") == [("given",), ("merged",), ("next",)]


def test_layered_input_directories_support_special_characters(spark, odd_dir, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "extract, [2019] {a,b}?")
    main(
        [
            "worker_roster",
            str(tmp_path),
            str(data_dir),
            "--output-dir",
            str(data_dir / "out"),
        ]
    )
    assert_matches_expected_sql(
        read_published(spark, data_dir / "out", "worker_roster"),
        odd_dir,
        "worker_roster",
    )


@pytest.fixture(scope="module")
def published(spark, odd_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("reporting")
    publish_reporting_schema(spark, odd_dir, output_dir, "odd_reports", buckets=3)
    return output_dir


def test_partial_or_failed_refresh_leaves_tables_unchanged(
    spark, published, odd_dir, empty_dir, monkeypatch
):
    def raise_storage_error(*_, **__):
        raise OSError("the storage went away")

    refresh_schema(spark, empty_dir, published, "odd_reports", stop_after=15)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DataFrameWriter, "saveAsTable", raise_storage_error)
        refresh_schema(spark, empty_dir, published, "odd_reports")
    assert sorted(attach_schema(spark, published, "odd_reports")) == sorted(JOIN_KEYS)
    assert_matches_expected_sql(
        schema_inventory(spark, "odd_reports"), odd_dir, "publish_reporting_schema"
    )


def test_inventory_scans_tables_in_one_query_without_materializing(
    spark, published, written_plans
):
    plan = get_physical_plan(schema_inventory(spark, "odd_reports"))
    assert not written_plans
    # The client table is scanned twice: once for its counts and once to look up register IDs for the other tables.
    assert plan.count("FileScan parquet") == len(JOIN_KEYS) + 1


def test_inventory_counts_rows_once_with_duplicate_null_or_unmatched_keys(spark):
    # Synthetic clients: one with two register IDs, two sharing an ID, one with no ID, and one found only in events.
    clients = [
        ("two", "Z1"),
        ("two", "Z1"),
        ("two", "Z2"),
        ("twin", "Z1"),
        ("none", None),
        (None, "Z3"),
        ("", ""),
    ]
    event_entity_ids = ["two", "two", "twin", "none", "stranger", None, None]
    visits = [
        ("Z1", "2018-03-01", "Male"),
        ("Z1", None, "Male"),
        (None, "2018-03-01", None),
    ]
    tables = dict.fromkeys(
        JOIN_KEYS, make_df(spark, [], "base_entity_id string, zeir_id string")
    ) | {
        "client": make_df(spark, clients, "base_entity_id string, zeir_id string"),
        "event": make_df(
            spark,
            [(entity_id,) for entity_id in event_entity_ids],
            "base_entity_id string",
        ),
        "vaccination": make_df(spark, [(None,)], "base_entity_id string"),
        "death_event": make_df(spark, [("",)], "base_entity_id string"),
        "facility_encounters": make_df(
            spark, visits, "zeir_id string, encounter_date string, gender string"
        ),
    }
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)
    actual = {
        name: counts for name, *counts in rows(schema_inventory(spark, "global_temp"))
    }
    assert actual == dict.fromkeys(JOIN_KEYS, [0, 0, 0]) | {
        "client": [7, 4, 0],
        "event": [7, 2, 0],
        "vaccination": [1, 0, 0],
        "death_event": [1, 1, 0],
        "facility_encounters": [3, 1, 2],
    }


def test_views_scan_only_matching_documents_with_mixed_document_types(spark, tmp_path):
    # All documents are synthetic, including the malformed ones.
    doc_types = {
        "lower": "event",
        "empty": "",
        "none": None,
        "path": "a/b=c",
        "client": "Client",
    }
    documents = [
        *[client("twice", "child")] * 2,
        client("nobody", None),
        make_form_document("dose", "child", "Vaccination"),
        make_form_document("other", None, "Home Visit"),
        make_form_document("no_birth", "child", "Birth Registration", type="event"),
        *[
            make_form_document(doc_id, "child", "Vaccination", type=doc_type)
            for doc_id, doc_type in doc_types.items()
        ],
        {"doc_id": "null", "doc": None},
        {"doc_id": "broken", "doc": '{"type":"Event"'},
    ]
    data_dir = write_tables(tmp_path, doc_store=documents)
    lookups = read_tables(spark, data_dir, "locations", "staff", "concept_names")
    tables = build_tables(
        read_documents(spark, data_dir).coalesce(1), *lookups, buckets=2
    )
    expected = {
        "event": ["dose", "other"],
        "client": ["client", "nobody", "twice", "twice"],
        "vaccination": sorted(["dose", *doc_types]),
        "birth_event": [],
    }
    for name, ids in expected.items():
        view_df = tables[name].rows
        assert sorted(row[0] for row in view_df.collect()) == ids
        scan = view_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == len(ids)


def test_refresh_builds_reports_lazily(spark, odd_dir, tmp_path, written_plans):
    refresh_schema(spark, odd_dir, tmp_path, "stopped_reports", stop_after=1)
    assert [path.parent.parent.name for path in tmp_path.rglob("_table.json")] == [
        "event"
    ]
    assert len(written_plans) == 1 and "Join" not in written_plans[0]


def test_table_build_overlaps_earlier_writes_and_failure_aborts_release(
    spark, tmp_path, monkeypatch
):
    started, write = Event(), DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: (started.set(), write(*args, **kwargs)),
    )

    def build_after_write_starts() -> TableWrite:
        assert started.wait(60)
        return TableWrite(spark.range(2))

    def raise_storage_error() -> TableWrite:
        raise OSError("the storage went away")

    replace_tables(
        {"first": spark.range(1), "second": build_after_write_starts}, tmp_path
    )
    with pytest.raises(OSError):
        replace_tables(
            {"first": spark.range(5), "second": raise_storage_error}, tmp_path
        )
    assert rows(list_releases(spark, tmp_path), "table_name", "row_count") == [
        ("first", 1),
        ("second", 2),
    ]


def test_table_metadata_records_row_and_null_counts(spark, published):
    for name, table in catalog.get_published_tables(spark, published).items():
        null_count_exprs = [
            f"count_if({rule.removesuffix('_not_null')} IS NULL)"
            for rule in table.latest.broken_rules
        ]
        actual_counts = rows(
            spark.sql(
                f"SELECT count(*), {', '.join(null_count_exprs)} FROM odd_reports.{name}"
            )
        )
        assert actual_counts == [
            (table.latest.row_count, *table.latest.broken_rules.values())
        ]


@pytest.mark.parametrize(
    "join",
    [
        "vaccination JOIN vaccination_obs USING (event_id)",
        "event LEFT JOIN client USING (base_entity_id)",
        "facility_encounters JOIN birth_registration USING (zeir_id)",
    ],
)
def test_views_join_on_bucket_keys_without_shuffle(spark, published, join):
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = query_published(
            spark, published, f"SELECT 1 FROM {join}", "odd_reports"
        )
        assert joined_df.collect() and "Exchange" not in get_physical_plan(joined_df)
