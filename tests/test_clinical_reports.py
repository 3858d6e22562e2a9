"""Tests for the business rules of the clinical reports, using small hand-verifiable datasets."""

from datetime import date, datetime

import pytest

from carelens.clinical.weights import previous_weight
from carelens.reports import activity, encounters, registrations
from carelens.sources.catalog import read_published
from carelens.sources.sinks import read_export
from tests.support import (
    make_child,
    encounter,
    location,
    make_observation,
    rows,
    make_vaccination_obs,
    write_tables,
)

BIRTH, GROWTH, VACCINATION = 1, 2, 4
BCG, OPV, MR, WEIGHT = 886, 783, 162586, 5089
LOCATIONS = [
    location(2, "So District"),
    location(10, "so Hill", 2, [4]),
    location(11, "Untagged", 2),
]


@pytest.fixture(scope="module")
def activity_dir(spark, tmp_path_factory) -> str:
    visits = {
        1: encounter(1, BIRTH, time="2018-01-01"),
        2: encounter(2, VACCINATION, time="2018-01-01"),
        3: encounter(3, VACCINATION, time="2018-02-01"),
        4: encounter(4, VACCINATION, time="2018-02-01"),
        5: encounter(5, VACCINATION, time="2018-03-01"),
        6: encounter(6, GROWTH, time="2018-02-01"),
        7: encounter(7, GROWTH, time="2018-04-01"),
        8: encounter(8, GROWTH, patient_id=2, time="2018-02-01"),
        9: encounter(9, GROWTH, time="2018-03-01", voided=1),
    }
    obs = [
        make_observation(1, visits[1], 160636, value_boolean=1),
        *make_vaccination_obs(10, visits[2], BCG, 7),
        *make_vaccination_obs(20, visits[2], OPV, 0),
        *make_vaccination_obs(30, visits[3], OPV, 1),
        *make_vaccination_obs(40, visits[4], MR, 1),
        *make_vaccination_obs(50, visits[5], OPV, 2, given="2018-03-01 09:30"),
        make_observation(60, visits[6], WEIGHT, value_numeric=6.0),
        make_observation(61, visits[7], WEIGHT, value_numeric=5.0),
        make_observation(62, visits[8], WEIGHT, value_numeric=9.0),
        make_observation(63, visits[9], WEIGHT, value_numeric=5.0),
    ]
    persons = [
        make_child(1, gender="M", birthdate=date(2017, 7, 1)),
        make_child(2, gender="2", birthdate=date(2017, 6, 30)),
    ]
    data_dir = tmp_path_factory.mktemp("activity")
    return write_tables(
        data_dir,
        encounters=list(visits.values()),
        obs=obs,
        persons=persons,
        locations=LOCATIONS,
    )


@pytest.fixture(scope="module")
def activity_rows(spark, activity_dir):
    return activity.activity_report(spark, activity_dir, f"{activity_dir}/out")


def test_activity_report_has_one_row_per_child_visit(
    spark, activity_dir, activity_rows
):
    assert rows(activity_rows, "encounter_id") == [(1,), (4,), (5,), (7,), (8,)]
    assert (
        read_export(
            spark, f"{activity_dir}/out", "facility_activity_report_30_06_2019"
        ).count()
        == 5
    )


def test_doses_join_visits_on_exact_timestamp_and_exclude_measles_rubella(
    activity_rows,
):
    columns = [
        "encounter_id",
        "bcg_dose_lt_1yr",
        "opv_dose_0",
        "opv_dose_1",
        "opv_dose_2",
        "measles_mr_dose_1",
    ]
    assert rows(activity_rows.filter("encounter_id <= 5"), *columns) == [
        (1, 1, 1, None, None, None),
        (4, None, None, 1, None, None),
        (5, None, None, None, None, None),
    ]


def test_match_on_date_joins_doses_by_calendar_date(spark, activity_dir):
    report_df = activity.activity_report(spark, activity_dir, match_on_date=True)
    assert rows(report_df.filter("opv_dose_2 = 1"), "encounter_id") == [(5,)]


def test_growth_bands_split_at_24_months_and_flags_ignore_voided_weights(activity_rows):
    columns = [
        "encounter_id",
        "weighed_0_23_months",
        "weighed_24_59_months",
        "no_weight_gain_0_23_months",
    ]
    assert rows(activity_rows.filter("encounter_id > 1"), *columns) == [
        (4, 1, None, None),
        (5, None, None, None),
        (7, 1, None, 1),
        (8, None, 1, None),
    ]


def test_age_bands_end_at_11_and_59_months(spark, tmp_path):
    birthdates = {
        11: date(2018, 7, 1),
        12: date(2018, 6, 30),
        59: date(2014, 7, 1),
        60: date(2014, 6, 30),
    }
    visits = [encounter(age, BIRTH, patient_id=age) for age in birthdates]
    data_dir = write_tables(
        tmp_path,
        encounters=visits,
        obs=[make_observation(visit["encounter_id"], visit, 1) for visit in visits],
        persons=[
            make_child(age, gender="FEMALE", birthdate=birthdate)
            for age, birthdate in birthdates.items()
        ],
        locations=LOCATIONS,
    )
    actual = rows(
        activity.activity_report(spark, data_dir),
        "patient_id",
        "lt_12_months_female",
        "btwn_12_59_months_female",
    )
    assert actual == [(11, 1, None), (12, None, 1), (59, None, 1), (60, None, None)]


def test_previous_weight_prefers_backdated_entry_and_ignores_equal_timestamps(
    spark, tmp_path
):
    weights = {
        1: ("2018-02-01", 5.0),
        2: ("2018-03-01", 4.5),
        3: ("2018-01-01", 4.0),
        4: ("2018-03-01", 4.0),
    }
    visits = [
        encounter(encounter_id, GROWTH, time=time)
        for encounter_id, (time, _) in weights.items()
    ]
    obs = [
        make_observation(n, visit, WEIGHT, value_numeric=weights[n][1])
        for n, visit in enumerate(visits, start=1)
    ]
    result_df = previous_weight(
        spark, write_tables(tmp_path, encounters=visits, obs=obs)
    )
    assert rows(result_df, "encounter_id", "previous_weight", "no_gain") == [
        (1, 4.0, None),
        (2, 4.0, None),
        (3, None, None),
        (4, 4.0, 1),
    ]


def test_encounter_report_drops_empty_rows_and_merges_duplicates_per_column(
    spark, tmp_path
):
    visits = [
        encounter(1, GROWTH, location_id=None, provider_id=5),
        encounter(2, GROWTH, location_id=11),
        encounter(3, GROWTH, provider_id=5),
        encounter(4, GROWTH, provider_id=1),
    ]
    obs = [
        make_observation(n, visits[n], WEIGHT, value_numeric=None if n == 2 else 5.0)
        for n in range(4)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        encounters=visits,
        obs=obs,
        persons=[make_child(1)],
        locations=LOCATIONS,
    )
    merged_df = encounters.unique_encounter_report(spark, data_dir, tmp_path)

    columns = ["encounter_id", "fac_id", "fac_name", "district_name", "provider_id"]
    unmerged_df = read_published(spark, tmp_path, "facility_encounter_report")
    assert rows(unmerged_df, *columns) == [
        (1, 10, "Hill", "District", 5),
        (2, 11, "Untagged", None, None),
    ]
    assert rows(merged_df, *columns) == [(2, 11, "Untagged", "District", 5)]
    assert rows(encounters.merge_duplicate_rows(merged_df)) == rows(merged_df)


def test_registration_report_falls_back_from_form_to_visit_to_address(spark, tmp_path):
    visits = [
        encounter(1, BIRTH, 1),
        encounter(2, BIRTH, 2, location_id=11),
        encounter(4, BIRTH, 4, provider_id=1),
    ]
    obs = [
        make_observation(
            1, visits[0], 163260, location_id=2, value_datetime=datetime(17, 5, 1)
        ),
        make_observation(2, visits[0], 163531, value_text="place-11"),
        make_observation(3, visits[1], 163531, value_text="OTHER"),
        make_observation(4, visits[1], 160632, value_text="so Roadside"),
        make_observation(5, visits[2], 163260),
    ]
    address = {"address3": "other", "address4": "so Hill", "address5": "Far"}
    persons = [
        make_child(1),
        make_child(2),
        make_child(3, addresses=[address]),
        make_child(4),
    ]
    report_df = registrations.registration_report(
        spark,
        write_tables(
            tmp_path, encounters=visits, obs=obs, persons=persons, locations=LOCATIONS
        ),
    )
    assert rows(
        report_df,
        "person_id",
        "facility_id",
        "date_first_seen",
        "health_facility",
        "residential_area",
    ) == [
        (1, 2, None, "Untagged", None),
        (2, 11, None, "so Roadside", None),
        (3, 10, None, None, "Far"),
    ]


def test_civil_register_drops_voided_children_and_can_filter_by_relationship(
    spark, tmp_path
):
    required_fields = {
        "patient_created": datetime(2018, 1, 1),
        "names": [{"given_name": "A", "voided": 0}],
        "addresses": [{"voided": 0}],
        "relatives": [
            {"person_a": 8, "relationship": "Mother"},
            {"person_a": 9, "relationship": "Father"},
            {"person_a": 99},
        ],
    }
    data_dir = write_tables(
        tmp_path,
        persons=[
            make_child(1, **required_fields),
            make_child(2, voided=1, **required_fields),
            *[make_child(n, names=[{"voided": 1}]) for n in (8, 9)],
        ],
        obs=[
            make_observation(n, encounter(n, BIRTH, n), 1572, value_coded=5)
            for n in (1, 2)
        ],
        concept_names=[
            {
                "concept_name_id": 1,
                "concept_id": 5,
                "name": "Home",
                "locale": "en",
                "concept_name_type": "FULLY_SPECIFIED",
            },
        ],
    )
    assert rows(
        registrations.civil_register(spark, data_dir), "person_id", "m_person_id"
    ) == [(1, 9)]
    assert rows(
        registrations.civil_register(spark, data_dir, "Mother"),
        "person_id",
        "m_person_id",
    ) == [(1, 8)]
