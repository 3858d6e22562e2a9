import json
import re
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col, lit

from carelens.functions import dates, doses, lists, text
from carelens.functions.json import (
    json_type,
    parse_leniently,
    parse_variant,
    rewrite_json,
)
from carelens.functions.keyed import KeyedRandom
from carelens.schedule import DOSES, DOSES_BY_VISIT
from tests.support import UUID4_PATTERN, parse_timestamp, evaluate_expression, settings

# Synthetic, intentionally malformed inputs.
MALFORMED_JSON = [
    None,
    "",
    " ",
    '{"a":1',
    '{"a":1,}',
    '{"a":1},',
    '{"a":1}}',
    '{"a":1} x',
    "{'a':1}",
    '{"a":NaN}',
    "{},{}",
]
MALFORMED_JSON += [
    '{"a":1}],"x":[1',
    '1],"value":[{"a":1}',
    '{"a":01.5}',
    "{1.5:2}",
    '{"a":1.}',
    '{"a":"\t"}',
]


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), data_type)))
        == cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_wall_time_ignores_offset_and_session_timezone(spark, zone):
    cases = {
        "2017-04-02": parse_timestamp("2017-04-02"),
        "2017-04-02T00:00:00.000+02:00": parse_timestamp("2017-04-02"),
        "2017-04-02T23:30:00-05:00": parse_timestamp("2017-04-02 23:30"),
        "2017-10-15 00:30:00.250Z": parse_timestamp("2017-10-15 00:30:00.250"),
        "2-4-2017": parse_timestamp("2017-04-02"),
        "29-02-2016": parse_timestamp("2016-02-29"),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(spark, dates.wall_time("x"), cases)


def test_wall_time_returns_null_for_invalid_or_unsupported_dates(spark):
    inputs = [
        "",
        "2017",
        "2017-4-2",
        "30-02-2017",
        "2017-02-30",
        " 2017-04-02",
        "2017-04-02\n",
        "2017-04-02T25:00:00",
    ]
    assert_expression_results(
        spark,
        dates.wall_time("x"),
        dict.fromkeys([*inputs, "2017-04-02T10:00", "0000-01-01", "02/04/2017", None]),
    )


def test_local_time_truncates_to_seconds_regardless_of_session_timezone(spark):
    cases = {
        1500242400000: parse_timestamp("2017-07-17"),
        1500242399999: parse_timestamp("2017-07-16 23:59:59"),
        2**62: None,
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_expression_results(spark, dates.local_time(col("x")), cases, "bigint")


def test_format_iso_handles_dst_gap_in_session_timezone(spark):
    cases = {
        parse_timestamp("2017-10-15 00:30:05.020"): "2017-10-15T00:30:05.020Z",
        parse_timestamp("2014-01-10"): "2014-01-10T00:00:00.000Z",
        parse_timestamp("2014-01-10 23:59:59.999"): "2014-01-10T23:59:59.999Z",
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_expression_results(
            spark, dates.format_iso(col("x")), cases, "timestamp_ntz"
        )


def test_age_months_increments_on_day_of_birth_or_first_of_next_month(spark):
    cases = {
        date(2017, 2, 28): 0,
        date(2017, 3, 1): 1,
        date(2017, 3, 31): 2,
        date(2018, 1, 30): 11,
        date(2017, 1, 30): -1,
    }
    assert_expression_results(
        spark, dates.age_months(lit(date(2017, 1, 31)), "x"), cases, "date"
    )


def test_two_digit_years_are_null(spark):
    cases = {datetime(17, 5, 1): None, datetime(100, 1, 1): datetime(100, 1, 1)}
    assert_expression_results(
        spark, dates.nullify_invalid_date(col("x")), cases, "timestamp_ntz"
    )


def test_to_number_parses_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["7,5", "7kg", "", ".", "NaN", "Infinity", "1e3", "7d", "7\n", None]
    )
    assert_expression_results(
        spark,
        text.to_number(col("x")),
        {" 7.5 ": 7.5, "-.5": -0.5, "+3": 3.0, "4.": 4.0} | invalid_cases,
    )


def test_strip_prefix_removes_at_most_one_prefix(spark):
    assert_expression_results(
        spark,
        text.strip_prefix("x", ["so ", "we "]),
        {"so we A": "we A", "So A": "So A", "also A": "also A"},
    )
    assert_expression_results(
        spark,
        text.strip_prefix("x", ["so "], ignore_case=True),
        {"SO A": "A", "we A": "we A", None: None},
    )


def test_concept_codes_require_padding(spark):
    cases = {
        text.padded_code(1588): 1588,
        "1588": None,
        "A1": None,
        "9" * 30 + "A": None,
    }
    assert_expression_results(spark, text.concept_of_code(col("x")), cases)


def test_text_helpers(spark):
    assert_expression_results(
        spark, text.full_name(col("x"), lit(None)), {"Mira": "Mira ", None: " "}
    )
    assert_expression_results(
        spark,
        text.resolve_other(col("x"), lit("free")),
        {"Other": "free", "other": "other", None: None},
    )
    assert_expression_results(
        spark,
        text.recode(col("x"), {"1": "BCG"}, "other"),
        {"1": "BCG", " 1": "other", None: "other"},
    )
    assert_expression_results(
        spark,
        text.normalise_sex("x"),
        {"M": "male", "1": "male", "FEMALE": "female", "U": None, " m": None},
    )


def test_list_helpers_ignore_null_arrays_and_elements(spark):
    values = [None, [], [None], [1, 2, None]]
    assert evaluate_expression(spark, lists.entries("x"), values, "array<int>") == [
        [],
        [],
        [],
        [1, 2],
    ]
    assert evaluate_expression(
        spark, lists.last_entry("x", lambda n: n < 2), values, "array<int>"
    ) == [None, None, None, 1]


def test_schedule_has_same_19_doses_in_both_orderings():
    assert len(DOSES) == len(DOSES_BY_VISIT) == 19
    assert set(DOSES_BY_VISIT) == set(DOSES.values())


def test_unscheduled_dose_numbers_map_to_null(spark):
    cases = {
        1.0: "rota_1",
        2.0: "rota_2",
        3.0: None,
        0.0: None,
        1.5: None,
        1e300: None,
        None: None,
    }
    assert_expression_results(
        spark, doses.dose_of_number(lit("rota"), col("x")), cases, "double"
    )


def test_dose_sets_contain_only_recognised_dose_fields(spark):
    fields = [["rota_1", "bcg", "bcg", "bcg_1", "opv_1_dose", "OPV_1", None], [], None]
    names = doses.dose_names(doses.dose_set_of_fields(col("x")))
    assert evaluate_expression(spark, names, fields, "array<string>") == [
        ["bcg_1", "rota_1"],
        [],
        [],
    ]


def test_malformed_json_parses_to_null(spark):
    assert_expression_results(
        spark,
        parse_leniently(col("x"), "struct<a: string>"),
        dict.fromkeys([*MALFORMED_JSON, '[{"a":1}]', "null", "5"]),
    )
    assert_expression_results(
        spark, parse_variant(col("x")).isNull(), dict.fromkeys(MALFORMED_JSON, True)
    )


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    parsed = parse_leniently(
        col("x"), "struct<items: array<struct<v: array<string>>>, after: string>"
    )
    (actual,) = evaluate_expression(
        spark,
        parsed,
        ['{"items": [1, {"v": "no list"}, {"v": [true, 12]}], "after": "kept"}'],
    )
    assert actual.asDict(True) == {
        "items": [None, {"v": None}, {"v": ["true", "12"]}],
        "after": "kept",
    }


def test_json_types(spark):
    cases = {
        "{}": "object",
        '[{"a":1}]': "array",
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e40": "number",
    }
    assert_expression_results(
        spark,
        json_type(parse_variant(col("x"))),
        cases | {"true": "boolean", "null": "null"},
    )


def _set_existing(value, path, replacement):
    if not path:
        return replacement
    key = path[0]
    if (
        isinstance(value, dict)
        and key in value
        or isinstance(value, list)
        and key in range(len(value))
    ):
        value = value.copy()
        value[key] = _set_existing(value[key], path[1:], replacement)
    return value


_JSON_VALUES = strategies.recursive(
    strategies.none()
    | strategies.booleans()
    | strategies.integers(-(10**20), 10**20)
    | strategies.floats(-1e9, 1e9)
    | strategies.text(max_size=4),
    lambda inner: strategies.lists(inner, max_size=3)
    | strategies.dictionaries(strategies.sampled_from(["a", "b c", "é", ""]), inner),
)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(strategies.lists(_JSON_VALUES, min_size=20, max_size=20))
def test_rewrite_json_updates_existing_paths_and_preserves_other_values(spark, values):
    edits = {("a", "b c"): "new", ("a", "é", 0): None, ("b c",): "other"}
    documents = (
        [{"a": value, "b c": value} for value in values]
        + [{"a": {"é": value}} for value in values]
        + values
    )
    rewritten = rewrite_json(
        col("x"),
        {path: lit(replacement).cast("string") for path, replacement in edits.items()},
    )
    for document, actual in zip(
        documents,
        evaluate_expression(spark, rewritten, [json.dumps(doc) for doc in documents]),
    ):
        for path, replacement in edits.items():
            document = _set_existing(document, path, replacement)
        assert json.loads(actual) == document


def test_keyed_integers_are_uniform_and_include_both_bounds(spark):
    counts = Counter(
        evaluate_expression(
            spark, KeyedRandom("s", col("x")).between("die", 1, 6), range(6000), "int"
        )
    )
    assert sorted(counts) == [1, 2, 3, 4, 5, 6]
    assert all(880 < count < 1120 for count in counts.values())
    assert evaluate_expression(
        spark, KeyedRandom("s", lit(1)).between("die", 1, col("x")), [None, 1], "int"
    ) == [None, 1]


def test_keyed_uuids_depend_on_secret_purpose_and_key(spark):
    def generate_uuids(secret, purpose):
        return evaluate_expression(
            spark, KeyedRandom(secret, col("x")).uuid(purpose), range(200), "int"
        )

    uuids = generate_uuids("s", "p")
    assert all(re.fullmatch(UUID4_PATTERN, uuid) for uuid in uuids)
    assert uuids == generate_uuids("s", "p")
    assert len({*uuids, *generate_uuids("t", "p"), *generate_uuids("s", "q")}) == 600
