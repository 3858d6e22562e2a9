"""Tests that compare sketch-based estimates with exact results."""

import json
import math
from collections import Counter, defaultdict

import pytest

from carelens.analytics.growth import approx_weight_percentiles
from carelens.analytics.sketches import approx_children_reached, approx_frequent_answers
from carelens.crosscheck import build_expected_sql
from tests.support import encounter, read_rows, rows, run_sql, write_tables


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write data whose child and answer cardinalities far exceed sketch capacity, with one long, frequent answer."""
    visits = [
        encounter(n, 2, n % 40_000, f"{2015 + n % 3}-01-01", location_id=n % 7 or None)
        for n in range(90_000)
    ]
    values = (
        [f"rare {i}" for i in range(60_000)]
        + ["often"] * 125
        + ["nearly"] * 88
        + ["long " * 200] * 300
    )
    documents = [
        {
            "type": "Event",
            "obs": [
                {"formSubmissionField": "f", "values": [value]}
                for value in values[start::500]
            ],
        }
        for start in range(500)
    ]
    doc_store = [
        {"doc_id": str(i), "doc": json.dumps(doc)} for i, doc in enumerate(documents)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"), encounters=visits, doc_store=doc_store
    )


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir", "crowd_dir"])
def test_approx_children_reached_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    patients_by_group = defaultdict(list)
    for visit in read_rows(data_dir, "encounters"):
        if visit["voided"] == 0 and visit["encounter_type"] in (2, 4, 5):
            loc_id = visit["location_id"] or -1
            year = visit["encounter_datetime"].year
            for group in (
                ("location_year", loc_id, year),
                ("location", loc_id, 0),
                ("year", 0, year),
                ("total", 0, 0),
            ):
                patients_by_group[group].append(visit["patient_id"])

    actual = rows(approx_children_reached(spark, data_dir))
    assert [row[:4] for row in actual] == sorted(
        (*group, len(ids)) for group, ids in patients_by_group.items()
    )
    for *group, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(patients_by_group[tuple(group)])), rel=0.03, abs=1
        )


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir", "crowd_dir"])
def test_approx_frequent_answers_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    answers = (
        run_sql(data_dir, build_expected_sql("document_answers"))
        .select(["type", "field", "value"])
        .to_pylist()
    )
    counts = Counter(
        (a["field"], a["value"])
        for a in answers
        if a["type"] == "Event" and None not in a.values()
    )
    total = counts.total()

    actual = rows(approx_frequent_answers(spark, data_dir))
    assert {item for item, count in counts.items() if count >= 0.002 * total} <= {
        row[:2] for row in actual
    }
    assert len({row[:2] for row in actual}) == len(actual)
    for field, value, estimate, total_answers in actual:
        assert total_answers == total and counts[field, value] >= 0.0015 * total
        assert abs(estimate - counts[field, value]) <= math.ceil(0.0005 * total)


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_approx_weight_percentiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = """
        SELECT CASE WHEN lower(gender) IN ('male', 'm', '1') THEN 'male'
                WHEN lower(gender) IN ('female', 'f', '2') THEN 'female' END AS sex,
            date_diff('month', birthdate, obs_datetime) - (day(obs_datetime) < day(birthdate))::INTEGER AS age,
            list(value_numeric) AS weights
        FROM obs JOIN persons USING (person_id)
        WHERE concept_id = 5089 AND value_numeric > 0 AND value_numeric <= 50 AND birthdate <= obs_datetime
            AND sex IS NOT NULL AND age <= 59
        GROUP BY ALL
    """
    groups = {
        (row["sex"], row["age"]): row["weights"]
        for row in run_sql(data_dir, reference_sql).to_pylist()
    }

    actual = rows(approx_weight_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(weights)) for group, weights in groups.items()
    )
    for sex, age, group_size, *percentiles in actual:
        weights, rank_tolerance = groups[sex, age], 0.01 * group_size + 1
        assert percentiles == sorted(percentiles) and set(percentiles) <= set(weights)
        for quantile, estimate in zip((0.03, 0.15, 0.5, 0.85, 0.97), percentiles):
            min_rank = sum(w < estimate for w in weights) + 1
            max_rank = sum(w <= estimate for w in weights)
            assert (
                min_rank - rank_tolerance
                <= quantile * group_size
                <= max_rank + rank_tolerance
            )
