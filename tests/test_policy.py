"""Test masking with user-defined policies. All personal data and secrets are synthetic."""

import json
import re

import pytest

from carelens.cli import main
from carelens.privacy.audit import find_leaks, masking_leak_audit
from carelens.privacy.database import pseudonymise_database
from carelens.privacy.policy import DEFAULT_POLICY, Rule, mask_by_policy
from carelens.sources.catalog import read_published
from tests.support import UUID4_PATTERN, rows, write_tables

ADDRESSES = [
    {"addressFields": {"a": "Mirabel's house", "b": None, "c": [1]}},
    {"addressFields": ["odd"]},
    None,
]
FORM_OBSERVATIONS = [
    {
        "formSubmissionField": "Notes",
        "values": ["Mirabel cried", None, 5],
        "humanReadableValues": [{"a": 1}],
    },
    {"formSubmissionField": "notes", "values": ["stays"]},
    {"formSubmissionField": "Guardian_Surname", "values": "no list"},
]
DOCUMENT_BODIES = [
    ("client", json.dumps({"addresses": ADDRESSES, "providerId": "nurse"})),
    ("event", json.dumps({"obs": FORM_OBSERVATIONS, "providerId": "nurse"})),
    ("alert", '{"providerId": "other", "providerId": "nurse", "n": 1.50}'),
    ("action", '{"providerId": "Nurse"}'),
    ("action", '{"providerId": null}'),
    ("event", '{"providerId": "cut off'),
    ("media", None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    records = [
        {
            "record_id": record_id,
            "kind": kind,
            "base_entity_id": "c",
            "first_name": "Mirabel",
            "body": body,
        }
        for record_id, (kind, body) in enumerate(DOCUMENT_BODIES)
    ]
    name_pool = [{"name_id": 1, "name": "Mirabel"}]
    return write_tables(
        tmp_path_factory.mktemp("policy"), core_records=records, name_pool=name_pool
    )


def test_default_policy_masks_listed_values_and_passes_leak_audit(
    spark, data_dir, tmp_path
):
    masked = rows(mask_by_policy(spark, data_dir, tmp_path, "made-up"))
    assert [row[2:4] for row in masked] == [
        (2, 0),
        (3, 1),
        (0, 1),
        (0, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    client, event, alert, action, null_provider, malformed, media = (
        json.loads(row[4] or "null") for row in masked
    )

    assert client == {
        "addresses": [
            {"addressFields": {"a": "***", "b": None, "c": "***"}},
            *ADDRESSES[1:],
        ],
        "providerId": "nurse",
    }
    assert event["obs"] == [
        FORM_OBSERVATIONS[0]
        | {"values": ["***", None, "***"], "humanReadableValues": ["***"]},
        *FORM_OBSERVATIONS[1:],
    ]
    assert re.fullmatch(UUID4_PATTERN, event["providerId"])
    assert alert["providerId"] == event["providerId"] != action["providerId"]
    assert '"n":1.50' in masked[2][4] and (null_provider, malformed, media) == (
        {"providerId": None},
        None,
        None,
    )

    assert rows(read_published(spark, tmp_path, "malformed_bodies")) == [
        (5, "malformed")
    ]
    assert rows(masking_leak_audit(spark, data_dir), "field") == [("Notes",), ("a",)]
    assert rows(masking_leak_audit(spark, tmp_path)) == []
    assert rows(mask_by_policy(spark, data_dir, secret="another"))[3] != masked[3]


def test_pseudonymise_database_applies_custom_policy(spark, data_dir):
    masked_df = pseudonymise_database(
        spark, data_dir, secret="made-up", policy=DEFAULT_POLICY[:1]
    )
    assert rows(find_leaks(masked_df), "field").count(
        ("a",)
    ) == 0 and "Mirabel cried" in str(rows(masked_df, "body"))


def test_cli_loads_policy_file_and_applies_multiple_rules_to_one_observation(
    spark, data_dir, tmp_path
):
    rules = [
        {
            "kind": "event",
            "path": "obs[].values[]",
            "action": "redact",
            "fields": ["notes"],
        },
        {"kind": "event", "path": "obs[].formSubmissionField", "action": "redact"},
    ]
    (tmp_path / "policy").write_text(json.dumps(rules))
    (tmp_path / "secret").write_text("made-up")
    file_args = [f"--{name}-file={tmp_path / name}" for name in ("policy", "secret")]
    main(["mask_by_policy", data_dir, f"--output-dir={tmp_path}/out", *file_args])
    ((body,),) = rows(
        read_published(spark, tmp_path / "out", "core_records").filter("redacted = 4"),
        "body",
    )
    assert json.loads(body)["obs"][1] == {
        "formSubmissionField": "***",
        "values": ["***"],
    }


@pytest.mark.parametrize("job", [mask_by_policy, pseudonymise_database])
def test_stricter_policy_rejects_output_dir_containing_less_masked_data(
    spark, data_dir, tmp_path, job
):
    partially_masked = rows(
        job(spark, data_dir, tmp_path, "made-up", policy=DEFAULT_POLICY[1:])
    )
    assert (
        rows(job(spark, data_dir, tmp_path, "made-up", policy=DEFAULT_POLICY[:0:-1]))
        == partially_masked
    )
    for output_dir in (tmp_path, data_dir):
        with pytest.raises(FileExistsError):
            job(spark, data_dir, output_dir, "made-up", policy=DEFAULT_POLICY)


@pytest.mark.parametrize(
    "rules",
    [
        [("patient", "a", "redact")],
        [("event", "a", "shred")],
        [("event", "a..b[0]", "redact")],
        [("event", "a", "redact", ["Notes"])],
        [("event", "a.*", "redact"), ("event", "a.b[]", "tokenise")],
    ],
)
def test_invalid_policy_fails_before_writing_output(spark, data_dir, tmp_path, rules):
    with pytest.raises(ValueError):
        mask_by_policy(
            spark, data_dir, tmp_path, "made-up", [Rule(*rule) for rule in rules]
        )
    assert not list(tmp_path.iterdir())
