"""Tests for diffs between table snapshots and between releases."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from carelens.operators.differences import row_changes, value_changes
from carelens.plans.amendments import birth_register_amendments, compare_releases
from carelens.sources.catalog import TableLayout
from carelens.sources.sinks import TableWrite, replace_table
from tests.support import (
    client,
    make_form_document,
    make_df,
    get_physical_plan,
    rows,
    write_tables,
)

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.mark.parametrize("sizes", [(60, 50), (0, 5), (0, 0)])
def test_row_changes_match_row_count_deltas(spark, sizes):
    rng = random.Random(0)
    old_rows, new_rows = (
        [(rng.choice([None, 1, 2]), rng.choice([None, "", "a"])) for _ in range(n)]
        for n in sizes
    )
    deltas = Counter(new_rows)
    deltas.subtract(old_rows)
    actual = rows(
        row_changes(
            make_df(spark, old_rows, KEY_VALUE_SCHEMA),
            make_df(spark, new_rows, KEY_VALUE_SCHEMA),
        )
    )
    assert Counter(actual) == Counter(
        (*row, delta) for row, delta in deltas.items() if delta
    )


def test_value_changes_with_null_keys_key_only_rows_and_added_column(spark):
    old_df = make_df(
        spark, [(None, "a"), (1, "same"), (2, "gone"), (3, "")], KEY_VALUE_SCHEMA
    )
    new_df = make_df(
        spark,
        [(None, "b", None), (1, "same", None), (3, None, 7), (4, None, None)],
        f"{KEY_VALUE_SCHEMA}, change int",
    )
    assert rows(value_changes(row_changes(old_df, new_df), "k")) == [
        (None, "amended", "v", "a", "b"),
        (2, "removed", "v", "gone", None),
        (3, "amended", "change", None, "7"),
        (3, "amended", "v", "", None),
        (4, "added", None, None, None),
    ]
    key_changes_df = row_changes(old_df.select("k"), new_df.select("k"))
    assert rows(value_changes(key_changes_df, "k"), "k", "change") == [
        (2, "removed"),
        (4, "added"),
    ]
    with pytest.raises(SparkRuntimeException, match="k does not tell the rows apart"):
        value_changes(
            row_changes(old_df, make_df(spark, [(9, "x"), (9, "y")], KEY_VALUE_SCHEMA)),
            "k",
        ).collect()


def test_identically_bucketed_releases_are_compared_without_shuffle(spark, tmp_path):
    for start, is_append in ((0, False), (2, True), (3, False)):
        replace_table(
            TableWrite(
                spark.range(start, start + 2), TableLayout("id", 2), adds=is_append
            ),
            tmp_path,
            "t",
        )
        replace_table(spark.range(1), tmp_path, "bystander")
    latest_diff_df = compare_releases(spark, tmp_path, "t")
    assert rows(latest_diff_df) == [
        (0, -1),
        (1, -1),
        (2, -1),
        (4, 1),
    ] and "Exchange" not in get_physical_plan(latest_diff_df)
    assert rows(compare_releases(spark, tmp_path, "t", back=2)) == [
        (0, -1),
        (1, -1),
        (3, 1),
        (4, 1),
    ]
    assert rows(compare_releases(spark, tmp_path, "t", back=5)) == [(3, 1), (4, 1)]


def test_birth_register_amendments_report_added_amended_and_removed_children(
    spark, tmp_path
):
    def run_amendments(**genders: str) -> list[tuple]:
        documents = [
            client(f"client {child_id}", child_id, child_id, gender=gender)
            for child_id, gender in genders.items()
        ]
        documents += [
            make_form_document(f"birth {child_id}", child_id, "Birth Registration")
            for child_id in genders
        ]
        staff = [{"person_id": 7, "username": "nurse"}]
        data_dir = write_tables(
            tmp_path / "".join(genders), doc_store=documents, staff=staff
        )
        amendments_df = birth_register_amendments(spark, data_dir, tmp_path / "out")
        return rows(
            amendments_df.filter("column_name = 'gender' OR change = 'amended'").drop(
                "column_name"
            )
        )

    assert run_amendments(A="Male", B="Male", C="Male") == [
        (child_id, "added", None, "Male") for child_id in "ABC"
    ]
    assert run_amendments(A="Male", B="Female", D="Male") == [
        ("B", "amended", "Male", "Female"),
        ("C", "removed", "Male", None),
        ("D", "added", None, "Male"),
    ]
