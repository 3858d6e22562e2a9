"""Test indicators and audits on boundary cases with hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from carelens.jobs import JOBS
from carelens.schedule import DOSES, DUE_AGE_DAYS
from tests.support import (
    parse_timestamp,
    make_child,
    client,
    encounter,
    make_form_document,
    location,
    make_observation,
    rows,
    make_vaccination_obs,
    write_tables,
)

BIRTH_DATE = date(2017, 1, 1)
LOCATIONS = [
    location(1, "Province"),
    location(2, "District", 1),
    location(10, "Clinic", 2, [4]),
    location(11, "Outpost", 10, [5]),
    location(20, "Hospital", 2, [4]),
]


def date_at_age(days: int) -> date:
    return BIRTH_DATE + timedelta(days=days)


def make_vaccination_tables(*doses: tuple) -> dict[str, list[dict]]:
    """Build encounters and obs from `(patient_id, dose, age_days[, location_id])` tuples."""
    visits = [
        encounter(
            encounter_id,
            4,
            patient_id,
            str(date_at_age(age)),
            location_id=location_ids[0] if location_ids else 10,
        )
        for encounter_id, (patient_id, _, age, *location_ids) in enumerate(doses)
    ]
    scheduled_doses = [DOSES[dose[1]] for dose in doses]
    obs_groups = [
        make_vaccination_obs(3 * n, visits[n], dose.vaccine.concept_id, dose.number)
        for n, dose in enumerate(scheduled_doses)
    ]
    return {"encounters": visits, "obs": [obs for group in obs_groups for obs in group]}


def make_growth_tables(concept_id: int, *measurements: tuple) -> dict[str, list[dict]]:
    """Build growth encounters and obs from `(patient_id, age_days, value)` tuples."""
    visits = [
        encounter(encounter_id, 2, patient_id, str(date_at_age(age)))
        for encounter_id, (patient_id, age, _) in enumerate(measurements)
    ]
    obs = [
        make_observation(n, visits[n], concept_id, value_numeric=value)
        for n, (*_, value) in enumerate(measurements)
    ]
    return {"encounters": visits, "obs": obs}


def make_vaccination_document(
    doc_id: str, entity_id: str, field: str, event_date: date | str
) -> dict:
    return make_form_document(
        doc_id, entity_id, "Vaccination", {field: "x"}, eventDate=str(event_date)
    )


def make_stock_transaction(
    utc_time: str, transaction_type: str, value: int, provider: str = "nurse"
) -> dict:
    epoch_millis = int(
        datetime.fromisoformat(utc_time).replace(tzinfo=UTC).timestamp() * 1000
    )
    base_fields = {"stock_id": "s", "providerid": provider, "vaccine_type_id": "1"}
    return {
        **base_fields,
        "transaction_type": transaction_type,
        "value": value,
        "date_created": epoch_millis,
    }


@pytest.fixture
def result(spark, tmp_path):
    def run_job(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return rows(
            JOBS[name](
                spark, write_tables(tmp_path, **{"locations": LOCATIONS, **tables})
            ),
            *columns,
        )

    return run_job


def test_immunisation_cards_use_earliest_valid_date_per_dose(result):
    documents = [
        client("c1", "a", "Z1", relationships={"mother": ["m"]}),
        client("c2", "b", "Z2"),
        client("c3", "m", identifiers={"M_ZEIR_ID": "M1"}),
        *[
            make_vaccination_document(f"f{n}", "a", "bcg", event_date)
            for n, event_date in enumerate([date_at_age(9), date_at_age(3), "never"])
        ],
        make_vaccination_document("f9", "a", "opv_1_dose", date_at_age(50)),
    ]
    actual = result(
        "immunisation_cards",
        "zeir_id",
        "mother_id",
        "bcg_1",
        "doses_received",
        doc_store=documents,
    )
    assert actual == [("Z1", "M1", date_at_age(3), 1), ("Z2", None, None, 0)]


def test_dose_is_overdue_after_28_days_until_fifth_birthday(result):
    def make_client_with_age(entity_id: str, age_days: int, **fields) -> dict:
        return client(
            entity_id,
            entity_id,
            "Z",
            birthdate=str(date(2019, 6, 30) - timedelta(days=age_days)),
            **fields,
        )

    documents = [
        make_client_with_age(f"{days} days", days) for days in (28, 29, 1825, 1826)
    ]
    documents += [
        make_client_with_age("moved", 29, attributes={"inactive": True}),
        make_client_with_age("done", 29),
        make_vaccination_document("f", "done", "bcg", "never"),
    ]
    actual = result(
        "overdue_children",
        "dose",
        "base_entity_id",
        "days_overdue",
        doc_store=documents,
    )
    assert [row[1:] for row in actual if row[0] == "bcg_1"] == [
        ("1825 days", 1825),
        ("29 days", 29),
    ]


def test_adverse_events_use_30_day_lookback_window(result):
    documents = [
        make_vaccination_document("v1", "a", "opv_1", date_at_age(50)),
        make_vaccination_document("v2", "a", "bcg", date_at_age(50)),
    ]
    documents += [
        make_form_document(
            f"e{age}",
            "a",
            "AEFI",
            {"Reaction": " Rash"},
            eventDate=str(date_at_age(age)),
        )
        for age in (49, 50, 80, 81)
    ]
    assert result(
        "adverse_events_after_doses",
        "event_id",
        "reaction",
        "days_after",
        "doses",
        doc_store=documents,
    ) == [
        ("e49", "rash", None, None),
        ("e50", "rash", 0, "bcg_1,opv_1"),
        ("e80", "rash", 30, "bcg_1,opv_1"),
        ("e81", "rash", None, None),
    ]


def test_rollup_deduplicates_doses_across_locations(result):
    tables = make_vaccination_tables(
        (1, "bcg_1", 0, 11),
        (1, "bcg_1", 0, 20),
        (1, "bcg_1", 5, 20),
        (2, "bcg_1", 0, 99),
    )
    assert result(
        "monthly_dose_rollup", "level", "area_id", "doses", "children", **tables
    ) == [
        ("country", 0, 3, 2),
        ("district", -1, 1, 1),
        ("district", 2, 2, 1),
        ("location", -1, 1, 1),
        ("location", 11, 1, 1),
        ("location", 20, 2, 1),
        ("province", -1, 1, 1),
        ("province", 1, 2, 1),
    ]


def test_first_year_coverage_includes_days_0_to_364(result):
    persons = [
        *(make_child(person_id, birthdate=BIRTH_DATE) for person_id in range(1, 6)),
        make_child(6, birthdate=date(2018, 7, 1)),
    ]
    tables = make_vaccination_tables(
        (1, "bcg_1", -1),
        (2, "bcg_1", 0),
        (3, "bcg_1", 364),
        (4, "bcg_1", 365),
        (4, "bcg_1", 400),
    )
    actual = result("cohort_coverage", persons=persons, **tables)
    assert len(actual) == 19 and actual[0] == (BIRTH_DATE, "bcg_1", 5, 4, 2, 0.8, 182.0)


def test_full_immunisation_requires_all_doses_by_day_364(result):
    early_doses = [dose for dose, due_age in DUE_AGE_DAYS.items() if due_age < 100]
    tables = make_vaccination_tables(
        *[(person_id, dose, 100) for person_id in (1, 2) for dose in early_doses],
        (1, "mr_1", 364),
        (2, "mr_1", 365),
    )
    persons = [make_child(person_id, birthdate=BIRTH_DATE) for person_id in (1, 2, 3)]
    actual = result("full_immunisation_by_district", persons=persons, **tables)
    assert actual == [(-1, 2017, 1, 0, 1, 0.0), (2, 2017, 2, 1, 0, 0.5)]


def test_dropout_excludes_series_completed_within_365_days_at_any_location(result):
    first_doses = [(patient_id, "penta_1", 10) for patient_id in range(1, 5)]
    tables = make_vaccination_tables(
        *first_doses,
        (1, "penta_3", 375, 20),
        (2, "penta_3", 376),
        (3, "mr_1", 10),
        (4, "measles_1", 375),
        (5, "penta_1", 546),
    )
    assert result("dose_dropout_by_location", **tables) == [
        (10, 2017, 4, 1, 2, 0.75, 0.5)
    ]


def test_visit_counts_as_opportunity_from_28_days_after_previous_dose(result):
    tables = make_vaccination_tables(
        (1, "penta_1", 0),
        (1, "bcg_1", 27),
        (1, "opv_1", 28),
        (1, "penta_2", 29),
        (1, "opv_2", 30),
    )
    assert result("missed_opportunities", **tables) == [
        (BIRTH_DATE, "penta_2", 2, 1, 1)
    ]


def test_dose_interval_under_28_days_is_flagged_too_soon(result):
    tables = make_vaccination_tables(
        (1, "pcv_1", 0),
        (1, "pcv_2", 27),
        (1, "pcv_3", 55),
        (1, "pcv_3", 60),
        (2, "opv_1", 0),
        (2, "pcv_2", 0),
    )
    assert result("dose_schedule_errors", **tables) == [
        (1, "pcv_2", date_at_age(27), "too_soon", 27),
        (1, "pcv_3", date_at_age(60), "repeated", 5),
        (2, "pcv_2", date_at_age(0), "no_previous_dose", None),
    ]


def test_detects_mismatches_between_dose_and_encounter_dates(result):
    visit = encounter(1, 4)
    earlier_visit = encounter(2, 2, time="2018-02-27")
    obs = [make_observation(0, visit, 886)]
    for n, given_at in enumerate([None, "2018-03-01 09:00", "2018-02-27"], start=1):
        obs += make_vaccination_obs(10 * n, visit, 886, 1, given_at)
    columns = ["obs_id", "mismatch", "days_apart", "matches_other_visit"]
    actual = result(
        "dose_date_mismatches", *columns, encounters=[visit, earlier_visit], obs=obs
    )
    assert actual == [
        (0, "missing", None, False),
        (20, "time_only", 0, False),
        (30, "other_day", 2, True),
    ]


def test_flags_services_strictly_after_earliest_death_date(result):
    documents = [
        client("c", "a", deathdate=str(date_at_age(20))),
        make_form_document("d", "a", "Death", eventDate=str(date_at_age(10))),
    ]
    documents += [
        make_vaccination_document(f"f{age}", "a", "bcg", date_at_age(age))
        for age in (10, 11)
    ]
    assert result("services_after_death", doc_store=documents) == [
        ("f11", "a", "vaccination", date_at_age(11), date_at_age(10), 1)
    ]


def test_out_of_area_flows_map_zones_to_parent_facility(result):
    visits = [
        (1, 0, 11),
        (2, 1, 10),
        (4, 2, 11),
        (2, 3, 20),
        (4, 3, 20),
        (5, 4, 20),
        (2, 5, 99),
    ]
    encounters = [
        encounter(n, encounter_type, 1, str(date_at_age(age)), location_id=location_id)
        for n, (encounter_type, age, location_id) in enumerate(visits)
    ]
    assert result("out_of_area_flows", encounters=encounters) == [
        (10, 20, 2, 1, 0.5, 1)
    ]


def test_record_is_on_time_before_8th_of_next_month(result):
    created_at_by_location = {
        10: "2018-04-07 23:59:59",
        11: "2018-04-08",
        2: "2018-03-31",
    }
    encounters = [
        encounter(
            n,
            2,
            1,
            "2018-03-31",
            location_id=n,
            date_created=parse_timestamp(created_at),
        )
        for n, created_at in created_at_by_location.items()
    ]
    actual = result("reporting_timeliness", encounters=encounters)
    assert [row for row in actual if row[2]] == [(10, date(2018, 3, 1), 2, 1, 7.5, 8)]
    assert len(actual) == 2 * 72 and actual[0] == (
        10,
        date(2013, 7, 1),
        0,
        0,
        None,
        None,
    )


def test_subtree_totals_count_distinct_patients(result):
    visits = [(1, 11), (1, 20), (2, 10), (3, 99)]
    encounters = [
        encounter(n, 2, patient_id, location_id=location_id)
        for n, (patient_id, location_id) in enumerate(visits)
    ]
    actual = result("location_subtree_totals", encounters=encounters)
    assert actual == [
        (1, 5, 0, 3, 2),
        (2, 4, 0, 3, 2),
        (10, 2, 1, 2, 2),
        (11, 1, 1, 1, 1),
        (20, 1, 1, 1, 1),
    ]


STOCK_TRANSACTIONS = [
    make_stock_transaction("2019-03-31 21:59", "received", 10),
    make_stock_transaction("2019-03-31 22:00", "issued", -10),
    make_stock_transaction("2019-03-31 22:00", "issued", -10, provider="NURSE"),
    make_stock_transaction("2019-06-02", "received", 1),
    make_stock_transaction("2019-06-29", "loss_adjustment", -3),
]


def test_ledger_uses_local_time_and_includes_months_without_transactions(result):
    assert [
        row[2:]
        for row in result("stock_monthly_ledger", stock_moves=STOCK_TRANSACTIONS)
    ] == [
        (date(2019, 3, 1), 0, 10, 0, 0, 10),
        (date(2019, 4, 1), 10, 0, 10, 0, 0),
        (date(2019, 5, 1), 0, 0, 0, 0, 0),
        (date(2019, 6, 1), 0, 1, 0, -3, -2),
    ]


def test_zero_balance_counts_as_stockout(result):
    assert [
        row[2:] for row in result("stockout_periods", stock_moves=STOCK_TRANSACTIONS)
    ] == [
        (date(2019, 4, 1), date(2019, 6, 1), 62, 0, False),
        (date(2019, 6, 29), date(2019, 6, 30), 2, -2, True),
    ]


def test_wastage_compares_issued_stock_with_distinct_doses(result):
    documents = [
        make_vaccination_document(f"f{n}", "a", "bcg", event_date)
        for n, event_date in enumerate(["2019-04-01", "2019-04-01", "2018-12-31"])
    ]
    actual = result(
        "vaccine_wastage", stock_moves=STOCK_TRANSACTIONS, doc_store=documents
    )
    assert actual == [
        ("nurse", "1", 2018, 0, 1, None),
        ("nurse", "1", 2019, 10, 1, 0.9),
    ]


def test_underweight_requires_latest_plausible_z_score_below_minus_two(result):
    z_scores = [
        (1, 0, -2.0),
        (2, 0, -2.01),
        (3, 0, -3.0),
        (4, 0, -6.0),
        (4, 1, -6.01),
        (5, 0, -4.0),
        (5, 1, 5.0),
        (6, 0, 5.01),
    ]
    assert result(
        "underweight_prevalence", **make_growth_tables(162584, *z_scores)
    ) == [(2, BIRTH_DATE, 5, 3, 1, 0.6)]


def test_growth_faltering_requires_two_consecutive_measurements_without_gain(result):
    weights = [5.0, 5.0, 4.9, 6.0, 6.0, 50.0, 50.1, 7.0, 0.0, 7.0]
    actual = result(
        "growth_faltering_runs",
        **make_growth_tables(
            5089, *[(1, age, weight) for age, weight in enumerate(weights)]
        ),
    )
    assert actual == [
        (1, date_at_age(1), date_at_age(2), 2, 5.0, 4.9, False),
        (1, date_at_age(7), date_at_age(9), 2, 50.0, 7.0, True),
    ]


def test_monthly_summary_counts_rows_by_age_on_run_date(result):
    persons = [
        make_child(1, birthdate=date(2018, 7, 1), gender="F"),
        make_child(2, birthdate=date(2018, 6, 30), gender="M"),
    ]
    tables = make_growth_tables(5089, (1, 730, 5.0), (1, 731, 5.0), (2, 731, 6.0))
    actual = result("monthly_activity_summary", persons=persons, **tables)
    assert actual == [(10, date(2019, 1, 1), 3, 2, 2, 1, 0, 3, 1, 0, 0, 0, 0, 0)]


def test_roster_has_one_row_per_name_and_team_with_team_location(result):
    teams = [("Lead", 10, 1), (None, 10, 0), ("Aide", 99, 0)]
    memberships = [
        {
            "team_role": role,
            "team_location_id": location_id,
            "voided": voided,
            "location_ids": [20],
        }
        for role, location_id, voided in teams
    ]
    names = [{"given_name": "Ada"}, None, {"given_name": "Bo"}]
    staff = [
        {"person_id": 1, "names": names, "memberships": memberships},
        {"person_id": 2, "memberships": memberships},
    ]
    actual = result(
        "worker_roster",
        "given_name",
        "team_role",
        "assigned_location",
        "location_id",
        staff=staff,
    )
    assert actual == [(name, "Lead", "Clinic", "place-10") for name in ("Ada", "Bo")]


def test_only_org_unit_ids_with_forward_slash_are_invalid(result):
    org_units = [
        loc | {"org_unit_uid": uid}
        for loc, uid in zip(LOCATIONS, ["a/b/c", "/", "a\\b", "", None])
    ]
    assert result("count_invalid_org_units", locations=org_units) == [(4, 2)]


def test_reports_each_constraint_violation_type(result):
    duplicate_obs = [{"formSubmissionField": field} for field in ("x", "x", None, None)]
    documents = [
        {"doc_id": "list", "doc": "[]"},
        make_form_document("twice", "a", "Death", obs=duplicate_obs, eventDate=None),
        make_vaccination_document("undated", "a", "bcg", "30-02-2018"),
        client("sexless", "a", "Z"),
        client("blank", "b", "Z", gender=""),
    ]
    persons = [
        make_child(1),
        make_child(
            2,
            identifiers=[
                {"identifier_type": 17, "voided": voided} for voided in (0, 1)
            ],
        ),
    ]
    assert result(
        "constraint_violations",
        doc_store=documents,
        persons=persons,
        stock_moves=STOCK_TRANSACTIONS[:3],
    ) == [
        ("malformed_document", "list", "", 1),
        ("missing_event_date", "undated", "", 1),
        ("missing_gender", "sexless", "", 1),
        ("repeated_field", "twice", "x", 2),
        ("repeated_stock_id", "s", "", 3),
        ("several_register_ids", "2", "", 2),
    ]


def test_dangling_references_use_exact_matching_except_for_usernames(result):
    documents = [client("c", "a", relationships={"mother": ["gone", "a"]})]
    documents += [
        make_form_document(f"f{n}", entity_id, "AEFI", locationId="")
        for n, entity_id in enumerate(["a", "A", "A"])
    ]
    tables = {
        "persons": [make_child(1, relatives=[{"person_a": 1}, {"person_a": 7}])],
        **make_vaccination_tables((1, "bcg_1", 0), (2, "bcg_1", 0, None)),
    }
    assert result(
        "dangling_references",
        doc_store=documents,
        staff=[{"person_id": 1, "username": "NURSE"}],
        **tables,
    ) == [
        ("client_mother", 1, 1, 1),
        ("encounter_location", 1, 0, 0),
        ("encounter_patient", 2, 1, 1),
        ("encounter_provider", 0, 0, 0),
        ("event_client", 3, 2, 1),
        ("event_location", 3, 3, 1),
        ("event_user", 3, 0, 0),
        ("obs_encounter", 6, 0, 0),
        ("obs_group", 4, 0, 0),
        ("person_relative", 2, 1, 1),
    ]


def test_unparseable_values_are_reported_with_field_and_position(result):
    answers = {
        "Z_Score_Weight_Age": " -1.5 ",
        "Weight_Kgs": "7,5",
        "Birth_Weight": "not asked here",
    }
    documents = [
        client("c", "a", birthdate="29-2-2017", deathdate="29-2-2016"),
        make_form_document("f", "a", "Growth Monitoring", answers, eventDate=""),
    ]
    assert result("unreadable_values", doc_store=documents) == [
        ("c", "birthdate", -1, "date", "29-2-2017"),
        ("f", "Weight_Kgs", 1, "number", "7,5"),
        ("f", "eventDate", -1, "date", ""),
    ]


def test_store_reconciliation_assigns_each_status(result):
    event_dates = {
        "only_event": None,
        "voided": None,
        "no_date": "",
        "date_differs": "2018-03-02",
        "matched": "2018-03-01T00:30:00+02:00",
    }
    documents = [
        make_form_document(
            uuid, "a", "AEFI", identifiers={"MRS_UUID": uuid}, eventDate=event_date
        )
        for uuid, event_date in event_dates.items()
    ]
    encounter_uuids = ["only_encounter", *list(event_dates)[1:]]
    encounters = [
        encounter(n, 7, uuid=uuid, voided=int(uuid == "voided"))
        for n, uuid in enumerate(encounter_uuids)
    ]
    actual = result(
        "store_reconciliation",
        "uuid",
        "status",
        doc_store=documents,
        encounters=encounters,
    )
    assert actual == [
        (status, status) for status in sorted({*event_dates, *encounter_uuids})
    ]


def test_visit_report_exclusions_assign_each_reason(result):
    documents = [
        client("c1", "a", "Z1"),
        client("c2", "b"),
        make_vaccination_document("reported", "a", "bcg", BIRTH_DATE),
        make_form_document(
            "demo_account", "nobody", "Vaccination", providerId="BidDemo"
        ),
        make_vaccination_document("no_client", "nobody", "bcg", BIRTH_DATE),
        make_vaccination_document("no_register_id", "b", "bcg", BIRTH_DATE),
        make_vaccination_document("no_care_recorded", "a", "bcg_dose", BIRTH_DATE),
    ]
    staff = [{"person_id": 2, "username": "biddemo"}]
    actual = result(
        "visit_report_exclusions",
        "event_id",
        "reason",
        doc_store=documents,
        staff=staff,
    )
    assert actual == [
        (reason, reason)
        for reason in (
            "demo_account",
            "no_care_recorded",
            "no_client",
            "no_register_id",
        )
    ]


def test_shared_register_ids_are_classified_by_birthdate(result):
    birthdates = {
        "registered_twice": "1-1-2017",
        "reused_id": "2017-01-02",
        "unclear": "unknown",
    }
    documents = [
        client(f"{n}{zeir_id}", f"{n}{zeir_id}", zeir_id, birthdate=birthdate)
        for zeir_id, other_birthdate in birthdates.items()
        for n, birthdate in enumerate([str(BIRTH_DATE), other_birthdate])
    ]
    documents += [
        client("v1", "one person", "alone"),
        client("v2", "one person", "alone"),
    ]
    assert result("shared_register_ids", "zeir_id", "verdict", doc_store=documents) == [
        (verdict, verdict) for verdict in birthdates
    ]
