"""Tests for the `random_between` and text parsing SQL functions. All secrets are dummy values."""

import re

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr

from carelens.documents.views import event_obs_views, event_view
from carelens.functions.dates import age_months, wall_date, wall_time
from carelens.functions.stored import (
    register_random_between,
    random_between_defined,
    readers_defined,
)
from carelens.functions.text import to_number
from carelens.privacy.substitutes import draw_substitute_numbers, generate_substitutes
from carelens.sources.catalog import query_published
from carelens.sources.sinks import replace_table
from tests.support import make_df, get_physical_plan, rows

RECORD_SCHEMA = "record_id bigint, first_name string"


def test_random_between_is_inclusive_and_handles_null_and_extreme_bounds(spark):
    def draw_distinct_values(arguments: str) -> list:
        return [
            value
            for (value,) in rows(
                spark.sql(
                    f"SELECT DISTINCT random_between({arguments}) FROM range(300)"
                )
            )
        ]

    with random_between_defined(spark, "made-up"):
        assert (
            draw_distinct_values("-1, 1, id")
            == draw_distinct_values("-1, 1")
            == [-1, 0, 1]
        )
        assert (
            draw_distinct_values("id % 2, id % 2, id") == [0, 1]
            and len(draw_distinct_values("1, 1000, NULL")) == 1
        )
        assert (
            draw_distinct_values("NULL, 1, id")
            == draw_distinct_values("1, NULL, id")
            == draw_distinct_values("2, 1, id")
            == [None]
        )
        full_range_values = draw_distinct_values("-2147483648, 2147483647, id")
        assert full_range_values[0] < -(2**30) and full_range_values[-1] > 2**30


def test_random_between_runs_in_sql_without_python_udfs_or_exposing_secret(spark):
    make_df(
        spark, [(number,) for number in range(600)], "n int"
    ).createOrReplaceTempView("own_table")
    with random_between_defined(spark, "it's made-up"):
        counts_df = spark.sql("""
            SELECT random_between(1, 2, n) AS arm, sum(random_between(1, 1, n)) AS size FROM own_table
            WHERE random_between(1, 10, 'sample ' || n) <= 5 GROUP BY 1
        """)
        description = str(rows(spark.sql("DESCRIBE FUNCTION EXTENDED random_between")))
    assert [(arm, 110 < size < 190) for arm, size in rows(counts_df)] == [
        (1, True),
        (2, True),
    ]
    assert not re.search("Python|made-up", get_physical_plan(counts_df) + description)
    with pytest.raises(AnalysisException, match="UNRESOLVED_ROUTINE"):
        spark.sql("SELECT random_between(1, 2)")


def test_substitutes_depend_on_latest_secret_and_not_row_order(spark):
    records = [
        (record_id, [None, "", " é😀"][record_id % 3]) for record_id in range(90)
    ]
    with random_between_defined(spark, "one"):
        first_rows = rows(generate_substitutes(make_df(spark, records, RECORD_SCHEMA)))
        assert (
            rows(
                generate_substitutes(
                    make_df(spark, records[::-1], RECORD_SCHEMA).repartition(5)
                )
            )
            == first_rows
        )
        register_random_between(spark, "two")
        second_rows = rows(generate_substitutes(make_df(spark, records, RECORD_SCHEMA)))
    assert all(
        first_row != second_row
        for first_row, second_row in zip(first_rows, second_rows)
        if first_row[1] == "national_id"
    )
    assert {row[3:] for row in first_rows if row[1] == "name_position"} == {
        (None, None),
        (3, 1),
        (3, 2),
        (3, 3),
    }


def test_substitute_numbers_are_uniform_and_independent(spark, large_dir):
    draws_pdf = draw_substitute_numbers(spark, large_dir, secret="made-up").toPandas()
    assert draws_pdf["value"].isna().equals(draws_pdf["high"].isna())
    draws_pdf["share"] = (draws_pdf["value"] - draws_pdf["low"]) / (
        draws_pdf["high"] - draws_pdf["low"] + 1
    )
    normalized_pdf = draws_pdf.pivot(
        index="record_id", columns="range_name", values="share"
    ).drop(columns="name_position")
    for name, bins in {
        "register_number": 10,
        "certificate": 10,
        "national_id": 10,
        "day_shift": 3,
    }.items():
        counts = np.bincount((normalized_pdf[name] * bins).astype(int))
        assert counts / len(normalized_pdf) == pytest.approx(
            [1 / bins] * bins, abs=0.03
        )
    normalized_pdf["next record"] = normalized_pdf["national_id"].shift()
    assert np.abs(normalized_pdf.corr().to_numpy() - np.eye(5)).max() < 0.06


def test_sql_parsers_match_column_functions_on_all_answers_and_dates(spark, sample_dir):
    edge_cases = [
        None,
        "",
        " 7.5 ",
        "7,5",
        "1e3",
        "NaN",
        "30-2-2018",
        "0000-01-01",
        "28-2-2018",
        "2018-03-01T00:00:00+02:00",
    ]
    sample_df = (
        event_obs_views(spark, sample_dir)
        .select("value")
        .union(event_view(spark, sample_dir)[["event_date"]])
    )
    input_df = (
        make_df(spark, [(text,) for text in edge_cases], "x string")
        .union(sample_df)
        .distinct()
    )
    birth_date_sql = "DATE '2018-01-31'"
    with readers_defined(spark):
        actual_df = input_df.selectExpr(
            "x",
            "wall_time(x)",
            "read_number(x)",
            f"age_months({birth_date_sql}, wall_date(x))",
        )
    expected_df = input_df.select(
        "x",
        wall_time("x"),
        to_number(col("x")),
        age_months(expr(birth_date_sql), wall_date("x")),
    )
    assert rows(actual_df) == rows(expected_df) and "Python" not in get_physical_plan(
        actual_df
    )


def test_query_published_registers_sql_parsers_and_restores_session_state(
    spark, tmp_path
):
    measurements = [
        ("1-3-2018", "4"),
        ("2018-03-01T00:00:00+02:00", " 6 "),
        ("2018-03-01", "7kg"),
        ("soon", "3"),
    ]
    replace_table(
        make_df(spark, measurements, "event_date string, value string"),
        tmp_path,
        "weighings",
    )
    statement = "SELECT string(wall_date(event_date)) AS day, avg(read_number(value)) AS kg FROM weighings GROUP BY 1"
    assert rows(query_published(spark, tmp_path, statement, "readable")) == [
        (None, 3.0),
        ("2018-03-01", 5.0),
    ]
    assert not spark.catalog.functionExists("wall_date")
    with readers_defined(spark):
        query_published(spark, tmp_path, statement, "readable")
        assert spark.catalog.functionExists("wall_date")
