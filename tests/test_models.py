"""Test model accuracy on held-out records and check for data leakage."""

import json
import math
import random
from collections import defaultdict
from datetime import date, datetime
from itertools import combinations
from statistics import mean, median

import pytest

from carelens.crosscheck import build_expected_sql
from carelens.models import linkage
from carelens.models.demand import vaccine_demand_forecast
from carelens.models.dropout import dropout_risk_model
from carelens.models.segments import facility_segments, segment_facilities
from carelens.models.z_scores import z_score_imputation
from tests.support import make_df, read_rows, records, rows, run_sql, write_tables


def get_expected_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, build_expected_sql(name)).to_pylist()


def test_dropout_risk_meets_auc_and_calibration_targets_on_holdout(spark, large_dir):
    dose_dates = defaultdict(lambda: defaultdict(list))
    for dose in get_expected_rows(large_dir, "given_doses"):
        dose_dates[dose["dose"]][dose["patient_id"]].append(dose["day"])
    start_dates = {
        patient: min(dates)
        for patient, dates in dose_dates["penta_1"].items()
        if min(dates).year >= 2018
    }

    def get_dropout_label(patient: int) -> bool | None:
        completed = any(
            0 <= (day - start_dates[patient]).days <= 180
            for day in dose_dates["penta_3"][patient]
        )
        return not completed if start_dates[patient].year == 2018 else None

    scored = rows(dropout_risk_model(spark, large_dir))
    assert [row[:3] for row in scored] == [
        (patient, start_dates[patient], get_dropout_label(patient))
        for patient in sorted(start_dates)
    ]
    dropout_scores, completer_scores = (
        [risk for _, _, dropped_out, risk in scored if dropped_out is label]
        for label in (True, False)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a in dropout_scores for b in completer_scores)
        >= 0.68
    )
    assert mean(dropout_scores + completer_scores) == pytest.approx(
        len(dropout_scores) / len(dropout_scores + completer_scores), abs=0.08
    )


def test_dropout_risk_ignores_data_after_start_date(spark, sample_dir, tmp_path):
    scored = rows(
        dropout_risk_model(spark, sample_dir), "patient_id", "start_date", "risk"
    )
    start_dates = {patient: start for patient, start, _ in scored}

    def read_rows_through_start(
        table: str, patient_col: str, time_col: str
    ) -> list[dict]:
        return [
            row
            for row in read_rows(sample_dir, table)
            if row[time_col].date() <= start_dates.get(row[patient_col], date.max)
        ]

    truncated_dir = write_tables(
        tmp_path,
        persons=read_rows(sample_dir, "persons"),
        obs=read_rows_through_start("obs", "person_id", "obs_datetime"),
        encounters=read_rows_through_start(
            "encounters", "patient_id", "encounter_datetime"
        ),
    )
    risks = dict(rows(dropout_risk_model(spark, truncated_dir), "patient_id", "risk"))
    assert risks == pytest.approx(
        {patient: risk for patient, _, risk in scored}, abs=1e-6
    )


def test_imputed_z_scores_match_holdout_without_label_leakage(
    spark, large_dir, tmp_path
):
    imputed = records(z_score_imputation(spark, large_dir))
    assert (
        median(
            abs(row["predicted_z"] - row["recorded_z"])
            for row in imputed
            if row["recorded_z"] is not None
        )
        < 0.1
    )

    predicted = {row["encounter_id"]: row["predicted_z"] for row in imputed}
    obs = read_rows(large_dir, "obs")
    obs = [
        row
        for row in obs
        if row["concept_id"] != 162584 or row["encounter_id"] not in predicted
    ]
    other_tables = {
        name: read_rows(large_dir, name) for name in ("encounters", "persons")
    }
    blinded_df = z_score_imputation(
        spark, write_tables(tmp_path, obs=obs, **other_tables)
    )
    assert dict(rows(blinded_df, "encounter_id", "predicted_z")) == pytest.approx(
        predicted, abs=1e-6
    )


def test_forecast_beats_naive_baseline_and_ignores_movements_after_cutoff(
    spark, large_dir, tmp_path
):
    demand = defaultdict(int)
    for move in get_expected_rows(large_dir, "distinct_movements"):
        if move["transaction_type"] == "issued":
            demand[
                move["provider"], move["vaccine_type_id"], move["day"].replace(day=1)
            ] -= move["value"]
    series_keys = {key[:2] for key in demand if key[2].year < 2019}
    forecast_keys = sorted(
        (*series_key, date(2019, month, 1))
        for series_key in series_keys
        for month in range(1, 7)
    )

    forecasts = rows(vaccine_demand_forecast(spark, large_dir))
    assert [row[:4] for row in forecasts] == [
        (*key, demand[key]) for key in forecast_keys
    ]
    naive_error = sum(
        (row[3] - demand[*row[:2], date(2018, 12, 1)]) ** 2 for row in forecasts
    )
    assert (
        sum((actual - forecast) ** 2 for *_, actual, forecast in forecasts)
        <= 0.7 * naive_error
    )
    assert sum(row[4] for row in forecasts) == pytest.approx(
        sum(row[3] for row in forecasts), rel=0.35
    )

    cutoff_ms = (
        datetime(2018, 12, 31, 22) - datetime(1970, 1, 1)
    ).total_seconds() * 1000
    training_moves = [
        move
        for move in read_rows(large_dir, "stock_moves")
        if (move["date_created"] or 0) < cutoff_ms
    ]
    blinded_forecasts = rows(
        vaccine_demand_forecast(
            spark, write_tables(tmp_path, stock_moves=training_moves)
        )
    )
    assert [row[4] for row in blinded_forecasts] == pytest.approx(
        [row[4] for row in forecasts], abs=1e-5
    )


def test_linkage_matches_records_with_held_out_identifiers(spark, large_dir, tmp_path):
    persons = read_rows(large_dir, "persons")
    held_out = {
        person["uuid"]: f"persons:{person['person_id']}" for person in persons[::2]
    }
    blinded_persons = [
        person | {"uuid": None} if person["uuid"] in held_out else person
        for person in persons
    ]
    data_dir = write_tables(
        tmp_path, persons=blinded_persons, doc_store=read_rows(large_dir, "doc_store")
    )
    cluster_ids = dict(
        rows(linkage.record_linkage_model(spark, data_dir), "record", "child_id")
    )

    match_flags = []
    for client in get_expected_rows(large_dir, "newest_clients"):
        person = held_out.get(json.loads(client["json"])["identifiers"].get("MRS_UUID"))
        document = f"doc_store:{client['base_entity_id']}"
        if person in cluster_ids and document in cluster_ids:
            match_flags.append(cluster_ids[person] == cluster_ids[document])
    assert len(match_flags) > 500 and mean(match_flags) > 0.95

    birthdates_by_cluster = defaultdict(set)
    for person in persons:
        if person["birthdate"] and f"persons:{person['person_id']}" in cluster_ids:
            birthdates_by_cluster[cluster_ids[f"persons:{person['person_id']}"]].add(
                person["birthdate"]
            )
    assert (
        mean(len(birthdates) > 1 for birthdates in birthdates_by_cluster.values())
        < 0.02
    )


def test_key_based_linkage_matches_pairwise_scoring_and_does_not_link_twins(spark):
    chance_agreement = {"sex": 0.5, "area": 0.02, "plot": 0.01}
    model = linkage.LinkageModel(
        tuple(
            linkage.FieldAgreementRates(f, 0.95, chance_agreement.get(f, 0.001))
            for f in linkage.FIELDS
        ),
        10_000,
    )
    people = {
        "a1": ("mira", "female", "2018-01-01", "lu", "plot 1", "hill", "ana lu"),
        "a2": ("mirra", "female", "2018-01-01", "lu", None, None, None),
        "a3": ("mira", None, "2018-01-01", "married", "plot 1", "hill", "ana lu"),
        "twin": ("tendo", "female", "2018-01-01", "lu", "plot 1", "hill", "ana lu"),
        "namesake": (
            "mira",
            "female",
            "2016-05-05",
            "other",
            "plot 9",
            "lake",
            "eva other",
        ),
        "a4": ("mira", "female", None, "lu", "plot 1", "hill", "ana lu"),
        "blank": (None,) * 7,
    }

    def is_match(left_id: str, right_id: str) -> bool:
        pairs = zip(linkage.FIELDS, people[left_id], people[right_id])
        matching_fields = [
            field
            for field, a, b in pairs
            if a and (a == b or {a, b} == {"mira", "mirra"})
        ]
        missing_fields = (
            [] if people[left_id][2] and people[right_id][2] else ["birthdate"]
        )
        return (
            model.probability(matching_fields, missing_fields)
            >= linkage.DEFAULT_THRESHOLD
        )

    schema = ", ".join(f"{name} string" for name in ("record", *linkage.FIELDS))
    linked_df = linkage.link_records(
        make_df(spark, [(name, *values) for name, values in people.items()], schema),
        model,
    )
    assert {
        name for pair in combinations(people, 2) if is_match(*pair) for name in pair
    } == {"a1", "a2", "a3", "a4"}
    assert dict(rows(linked_df, "record", "child_id")) == {
        name: "a1" if name[0] == "a" else name for name in people
    }


def test_fitted_linkage_has_few_false_positives_among_twins_and_namesakes(spark):
    # The families are synthetic. Each record ID ends with the ground-truth child ID.
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghiklmnoprstuvwz", k=7)) for _ in range(600)]

    def make_random_person() -> tuple:
        given_name, family_name, mother_name = rng.sample(names, 3)
        birthdate = str(date.fromordinal(735_000 + rng.randrange(1800)))
        address = (f"plot {rng.randrange(500)}", f"area {rng.randrange(60)}")
        return (
            given_name,
            rng.choice(["male", "female"]),
            birthdate,
            family_name,
            *address,
            f"{mother_name} {family_name}",
        )

    people = [
        (linkage.PERSONS, str(index), make_random_person()) for index in range(1500)
    ]
    for index, (_, true_id, original) in enumerate(people[:900]):
        if index < 700:
            with_nulls = (
                original[0],
                *[None if rng.random() < 0.05 else value for value in original[1:]],
            )
            people.append((linkage.DOCUMENTS, true_id, with_nulls))
        elif index < 800:
            people.append(
                (
                    linkage.PERSONS,
                    f"twin of {true_id}",
                    (names[names.index(original[0]) - 1], *original[1:]),
                )
            )
        else:
            other = make_random_person()
            people.append(
                (
                    linkage.PERSONS,
                    f"namesake of {true_id}",
                    (*original[:2], other[2], original[3], *other[4:]),
                )
            )

    schema = ", ".join(f"{name} string" for name in ("record", "uuid", *linkage.FIELDS))
    labelled_df = make_df(
        spark,
        [
            (f"{source}:{true_id}", true_id, *values)
            for source, true_id, values in people
        ],
        schema,
    )
    linked = rows(
        linkage.link_records(
            labelled_df.drop("uuid"), linkage.fit_linkage_model(labelled_df)
        ),
        "record",
        "child_id",
    )
    link_is_correct = [
        record.split(":")[-1] == child_id.split(":")[-1]
        for record, child_id in linked
        if record != child_id
    ]
    assert (
        link_is_correct.count(True) > 0.97 * 700 and link_is_correct.count(False) <= 2
    )


def test_segmentation_recovers_synthetic_clusters_and_labels_main_concern(spark):
    base_counts_by_concern = {
        "dropout_rate": (80, 50, 100),
        "late_share": (10, 700, 100),
        "stockout_share": (10, 50, 3000),
        "none": (10, 50, 100),
    }
    profiles = [
        (
            10 * group + n,
            concern,
            dropouts + n,
            100,
            late + n,
            1000,
            stockouts + n,
            5000,
        )
        for group, (concern, (dropouts, late, stockouts)) in enumerate(
            base_counts_by_concern.items()
        )
        for n in range(8)
    ]
    count_cols = [
        "dropouts",
        "starters",
        "late_encounters",
        "encounters",
        "stockout_days",
        "stock_days",
    ]
    schema = "location_id bigint, facility_name string, " + ", ".join(
        f"{name} bigint" for name in count_cols
    )
    segments = set(
        rows(
            segment_facilities(make_df(spark, profiles, schema)),
            "facility_name",
            "main_concern",
            "segment",
        )
    )
    assert {row[:2] for row in segments} == {
        (concern, concern) for concern in base_counts_by_concern
    }
    assert sorted(row[2] for row in segments) == [1, 2, 3, 4]


def test_every_facility_gets_a_segment(spark, odd_dir):
    facility_ids = [
        location["location_id"]
        for location in read_rows(odd_dir, "locations")
        if 4 in (location["tag_ids"] or [])
    ]
    facility_rates = rows(
        facility_segments(spark, odd_dir),
        "location_id",
        "dropout_rate",
        "late_share",
        "stockout_share",
    )
    assert [row[0] for row in facility_rates] == facility_ids
    assert all(0 <= rate <= 1 for row in facility_rates for rate in row[1:])


@pytest.mark.parametrize(
    ("job", "column", "low", "high"),
    [
        (dropout_risk_model, "risk", 0, 1),
        (z_score_imputation, "predicted_z", -math.inf, math.inf),
        (vaccine_demand_forecast, "forecast", 0, math.inf),
        (linkage.record_linkage_model, "records", 1, math.inf),
    ],
)
def test_edge_case_rows_produce_finite_results_within_bounds(
    spark, odd_dir, job, column, low, high
):
    values = [value for (value,) in rows(job(spark, odd_dir), column)]
    assert values and all(
        math.isfinite(value) and low <= value <= high for value in values
    )
