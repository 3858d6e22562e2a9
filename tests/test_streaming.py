"""Tests that streaming results are independent of arrival order, batching and restarts."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from carelens.jobs import JOBS
from carelens.sources.schemas import SCHEMAS
from carelens.streaming import alerts, messages, runner, sessions, totals
from carelens.streaming.changes import ChangeLog
from carelens.streaming.documents import (
    answer_log,
    read_latest_uploads,
    client_log,
    current_clients,
)
from tests.support import (
    make_arrow_table,
    assert_matches_expected_sql,
    parse_timestamp,
    encounter,
    make_form_document,
    make_df,
    make_observation,
    get_physical_plan,
    read_rows,
    rows,
    settings,
)

STREAMED_TABLES = {
    "stream_contact_status": ["inbox"],
    "stream_child_names": ["inbox"],
    "incremental_view_refresh": ["inbox"],
    "stream_current_clients": ["doc_store"],
    "stream_daily_doses": ["doc_store"],
    "stream_stock_balances": ["stock_moves"],
    "stream_weight_alerts": ["obs"],
    "stream_provider_sessions": ["encounters"],
    "stream_unpushed_events": ["doc_store", "encounters"],
}

# Maps each streaming aggregation to its state reader and change log factory.
AGGREGATES = {
    "stream_current_clients": (current_clients, client_log),
    "stream_daily_doses": (totals.current_daily_doses, totals.daily_dose_log),
    "stream_stock_balances": (totals.current_balances, totals.balance_log),
    "stream_weight_alerts": (alerts.current_weight_alerts, alerts.weight_alert_log),
}


def write_landing_file(
    landing_dir: Path, table_name: str, new_rows: list[dict]
) -> None:
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(new_rows, SCHEMAS[table_name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_matches_batch_result_after_crash_recovery(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    trigger_config = runner.Pace(files_per_batch=1)
    shuffled_tables = {
        table: read_rows(odd_dir, table) for table in STREAMED_TABLES[name]
    }
    for table_rows in shuffled_tables.values():
        random.Random(0).shuffle(table_rows)
    if name == "incremental_view_refresh":
        write_landing_file(landing_dir, "doc_store", read_rows(odd_dir, "doc_store"))

    def write_input_batch(batch_index: int) -> None:
        for table, table_rows in shuffled_tables.items():
            write_landing_file(landing_dir, table, table_rows[batch_index::3])

    original_handle_stored = runner.handle_stored

    def crash_before_second_commit(spark, handle_batch, batch_df, batch_id):
        original_handle_stored(spark, handle_batch, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("the application was lost")

    write_input_batch(0)
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the application was lost"
    ):
        patch.setattr(runner, "handle_stored", crash_before_second_commit)
        JOBS[name](spark, landing_dir, output_dir, pace=trigger_config)
    write_input_batch(2)
    assert_matches_expected_sql(
        JOBS[name](spark, landing_dir, output_dir, pace=trigger_config), odd_dir, name
    )


@pytest.mark.parametrize("name", AGGREGATES)
def test_aggregate_is_read_from_state_store_and_matches_change_log(
    spark, odd_dir, tmp_path, name
):
    read_state, get_change_log = AGGREGATES[name]
    initial_state_df = read_state(spark, tmp_path)
    result_df = JOBS[name](spark, odd_dir, tmp_path)
    change_log_df = get_change_log(spark, tmp_path).read()
    assert rows(initial_state_df) == [] and initial_state_df.dtypes == result_df.dtypes
    assert rows(result_df, *change_log_df.columns) == rows(change_log_df) != []
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "FileScan" not in get_physical_plan(result_df)


def test_messages_are_written_under_configured_json_key_and_failures_keep_raw_body(
    spark, tmp_path
):
    bodies = {
        1: '{"results": [{"uuid": "u", "blocked": true, "name": "dropped"}]}',
        2: "Bad\ngateway",
    }
    write_landing_file(
        tmp_path,
        "inbox",
        [
            {"message_id": n, "channel": "contacts", "body": body}
            for n, body in bodies.items()
        ]
        * 2,
    )
    messages.stream_contact_status(spark, tmp_path, tmp_path / "out", key="status")

    def read_output(route: str) -> list:
        part_files = (tmp_path / "out" / route).rglob("part-*")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    assert read_output("success") == [
        {
            "message_id": 1,
            "status": {"rapidproid": ["u"], "blocked": [True], "stopped": [None]},
        },
    ]
    assert read_output("failure") == [{"message_id": 2, "body": "Bad\ngateway"}]


def test_stale_upload_does_not_overwrite_answers_or_change_log(spark, tmp_path):
    def make_weight_form(doc_id: str, version: int, weight: str | None) -> dict:
        return make_form_document(
            doc_id,
            "c",
            "Growth Monitoring",
            weight and {"Weight_Kgs": weight},
            serverVersion=version,
        )

    def process_upload(message_id: int, *documents: dict) -> list[tuple]:
        body = json.dumps(
            {"events": [json.loads(document["doc"]) for document in documents]}
        )
        write_landing_file(
            tmp_path,
            "inbox",
            [{"message_id": message_id, "channel": "sync", "body": body}],
        )
        answers_df = JOBS["incremental_view_refresh"](spark, tmp_path, tmp_path / "out")
        assert "Exchange hashpartitioning" not in get_physical_plan(answers_df)
        assert not any("uploaded_answers" in file for file in answers_df.inputFiles())
        return rows(answers_df, "event_id", "value")

    write_landing_file(
        tmp_path,
        "doc_store",
        [make_weight_form("a", 1, "4"), make_weight_form("b", 5, "9")],
    )
    assert process_upload(
        1, make_weight_form("a", 3, "6"), make_weight_form("b", 5, "0")
    ) == [("a", "6"), ("b", "9")]
    assert process_upload(
        2,
        make_weight_form("a", 2, "5"),
        make_weight_form("b", 6, None),
        make_weight_form("c", 1, "3"),
    ) == [("a", "6"), ("c", "3")]
    for latest_df in (
        answer_log(spark, tmp_path / "out").read(),
        read_latest_uploads(spark, tmp_path / "out"),
    ):
        assert rows(latest_df, "event_id", "standing.version") == [
            ("a", 3),
            ("b", 6),
            ("c", 1),
        ]


def test_backdated_measurements_raise_and_retract_weight_alerts(spark, tmp_path):
    def process_measurement(obs_id: int, obs_date: str, weight: float) -> list[tuple]:
        write_landing_file(
            tmp_path,
            "obs",
            [
                make_observation(
                    obs_id, encounter(1, 2, time=obs_date), 5089, value_numeric=weight
                )
            ],
        )
        return rows(
            alerts.stream_weight_alerts(spark, tmp_path, tmp_path / "out"),
            "weighed_on",
            "previous_weight",
        )

    assert process_measurement(1, "2018-03-01", 5.0) == []
    assert process_measurement(2, "2018-01-01", 5.0) == [(date(2018, 3, 1), 5.0)]
    assert process_measurement(3, "2018-02-01", 4.0) == []


def test_late_row_at_exact_gap_boundary_merges_two_sessions(spark, tmp_path):
    def process_encounters(*minute_offsets: int) -> list[tuple]:
        timestamps = [
            parse_timestamp("2018-03-01 08:10") + timedelta(minutes=offset)
            for offset in minute_offsets
        ]
        write_landing_file(
            tmp_path,
            "encounters",
            [
                encounter(1, 2, provider_id=5, date_created=timestamp)
                for timestamp in timestamps
            ],
        )
        state_df = sessions.stream_provider_sessions(spark, tmp_path, tmp_path / "out")
        assert rows(state_df.drop("patients")) == rows(
            sessions.session_log(spark, tmp_path / "out").read()
        )
        return rows(state_df, "encounters", "patients")

    assert process_encounters(0, 60, 85, 110, 141) == [(1, 1), (1, 1), (3, 1)]
    assert process_encounters(30) == [(1, 1), (5, 1)]


def test_multi_month_session_can_extend_at_both_ends(spark, tmp_path):
    def process_encounters(steps) -> list[tuple]:
        timestamps = {
            step: parse_timestamp("1969-11-20") + timedelta(minutes=30 * step)
            for step in steps
        }
        encounters = [
            encounter(1, 2, step % 7, provider_id=5, date_created=timestamp)
            for step, timestamp in timestamps.items()
        ]
        write_landing_file(tmp_path, "encounters", encounters)
        return rows(
            sessions.stream_provider_sessions(spark, tmp_path, tmp_path / "out"),
            "encounters",
            "patients",
        )

    assert process_encounters([*range(5000), 5002]) == [(1, 1), (5000, 7)]
    assert process_encounters([-1]) == [(1, 1), (5001, 7)]
    assert process_encounters([5000, 5001]) == [(5004, 7)]
    assert rows(sessions.session_log(spark, tmp_path / "out").read(), "encounters") == [
        (5004,)
    ]


def test_event_stays_unpushed_until_matched_by_receipt_within_one_day(spark, tmp_path):
    def process_batch(documents: list[dict], *receipt_offsets: int) -> list[str]:
        receipt_times = [
            parse_timestamp("1970-01-17") + timedelta(seconds=offset)
            for offset in receipt_offsets
        ]
        write_landing_file(
            tmp_path,
            "encounters",
            [
                encounter(1, 2, uuid="u", date_created=timestamp)
                for timestamp in receipt_times
            ],
        )
        write_landing_file(tmp_path, "doc_store", documents)
        state_rows = rows(
            alerts.stream_unpushed_events(spark, tmp_path, tmp_path / "out")
        )
        assert state_rows == rows(alerts.unpushed_log(spark, tmp_path / "out").read())
        return [event_id for event_id, *_ in state_rows]

    def make_event(event_id: str, offset_seconds: int) -> dict:
        version = 1000 * (16 * 86_400 - 7200 + offset_seconds)
        return make_form_document(
            event_id, "c", "Death", serverVersion=version, identifiers={"MRS_UUID": "u"}
        )

    assert process_batch(
        [make_event("early", -1), make_event("late", 1)], -86_402, 86_402
    ) == ["early", "late"]
    assert process_batch([], 86_401) == ["early"]
    assert process_batch(
        [make_event("answered at once", 2), make_event("between", 0)], -86_401
    ) == ["between"]


def test_skewed_uuid_is_sharded_and_matched_correctly(spark, tmp_path):
    noon_ms = 1000 * (1000 * 86_400 + 10 * 3600)
    shared_identifiers = {"MRS_UUID": "u"}
    forms = [
        make_form_document(
            f"{n}",
            "c",
            "Death",
            serverVersion=noon_ms + 1000 * n,
            identifiers=shared_identifiers,
        )
        for n in range(900)
    ]
    write_landing_file(tmp_path, "doc_store", forms)
    write_landing_file(tmp_path, "encounters", [])
    assert (
        alerts.stream_unpushed_events(
            spark, tmp_path, tmp_path / "out", shares=4
        ).count()
        == 900
    )

    receipt_times = [
        parse_timestamp("1970-01-01 12:00") + timedelta(days=999, seconds=599 - n)
        for n in range(5000)
    ]
    write_landing_file(
        tmp_path,
        "encounters",
        [
            encounter(1, 2, uuid="u", date_created=timestamp)
            for timestamp in receipt_times
        ],
    )
    unpushed_df = alerts.stream_unpushed_events(
        spark, tmp_path, tmp_path / "out", shares=4
    )
    assert rows(unpushed_df, "event_id") == [(str(n),) for n in range(600, 900)]
    shard_counts_df = (
        runner.read_map_state(spark, tmp_path / "out", "open_events", "share int")
        .groupBy("share")
        .count()
    )
    assert max(rows(shard_counts_df, "count")) < (110,)
    with pytest.raises(ValueError):
        alerts.stream_unpushed_events(spark, tmp_path, tmp_path / "out")


def test_uuids_sharing_state_entries_are_matched_independently(
    spark, tmp_path, monkeypatch
):
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: (progress.append(query.lastProgress), original_stop(query)),
    )

    def process_batch(event_ids: range, receipt_ids: range) -> list[int]:
        forms = [
            make_form_document(
                f"{n}", "c", "Death", serverVersion=1, identifiers={"MRS_UUID": f"u{n}"}
            )
            for n in event_ids
        ]
        write_landing_file(tmp_path, "doc_store", forms)
        receipts = [
            encounter(
                n, 2, uuid=f"u{n}", date_created=parse_timestamp("1970-01-02 02:00")
            )
            for n in receipt_ids
        ]
        write_landing_file(tmp_path, "encounters", receipts)
        state_rows = rows(
            alerts.stream_unpushed_events(spark, tmp_path, tmp_path / "out")
        )
        assert state_rows == rows(alerts.unpushed_log(spark, tmp_path / "out").read())
        return sorted(int(event_id) for event_id, *_ in state_rows)

    assert process_batch(range(5000), range(300, 5100)) == list(range(300))
    assert progress[0].stateOperators[0].numRowsTotal < 1000
    assert process_batch(range(5000, 5200), range(100)) == [
        *range(100, 300),
        *range(5100, 5200),
    ]
    assert process_batch(range(0), range(100, 5199)) == [5199]


def test_change_log_matches_reference_dict_across_replayed_and_uncommitted_batches(
    spark, tmp_path
):
    log, expected = ChangeLog(spark, str(tmp_path), ["k"], "k int, v int"), {}
    assert rows(log.read()) == []
    for batch_id, changes in enumerate(
        [{1: 1, 9: 9}, {1: None, 2: 2}, {2: 20, 3: 3}, {1: 10, 3: None}, {}, {2: None}]
    ):
        previous_rows = sorted(expected.items())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        for _ in range(2):
            log.write(
                make_df(spark, list(changes.items()), log.schema).selectExpr(
                    "*", "v IS NULL withdrawn"
                ),
                batch_id,
            )
        assert rows(log.read()) == sorted(expected.items())
    (tmp_path / "batch=5" / "_SUCCESS").unlink()
    assert rows(log.read()) == previous_rows


@pytest.mark.parametrize(
    "name",
    ["stream_unpushed_events", "stream_provider_sessions", "stream_contact_status"],
)
def test_high_cardinality_batch_does_not_scan_previous_output(
    spark, tmp_path, written_plans, name
):
    write_landing_file(
        tmp_path,
        "doc_store",
        [
            make_form_document(
                "f", "c", "Death", serverVersion=1, identifiers={"MRS_UUID": "u"}
            )
        ],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        for keys in (range(200), range(10_000)):
            write_landing_file(
                tmp_path,
                "encounters",
                [encounter(key, 2, provider_id=key) for key in keys],
            )
            write_landing_file(
                tmp_path,
                "inbox",
                [
                    {"message_id": key, "channel": "contacts", "body": "{}"}
                    for key in keys
                ],
            )
            result_df = JOBS[name](spark, tmp_path, tmp_path / "history")
    assert result_df.count() == (1 if name == "stream_unpushed_events" else 10_000)
    assert written_plans and "/history" not in "".join(written_plans)


def test_state_store_uses_rocksdb_without_per_document_entries(
    spark, tmp_path, monkeypatch
):
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: (progress.append(query.lastProgress), original_stop(query)),
    )
    write_landing_file(
        tmp_path,
        "doc_store",
        [
            make_form_document(f"f{number}", "c", "Vaccination", {"bcg": "x"})
            for number in range(50)
        ],
    )
    assert rows(
        totals.stream_daily_doses(spark, tmp_path, tmp_path / "out"),
        "children",
        "submissions",
    ) == [(1, 50)]
    state_operators = progress[0].stateOperators
    assert [operator.numRowsTotal for operator in state_operators] == [
        1,
        1,
    ] and "rocksdbPutCount" in state_operators[0].customMetrics


def test_missing_input_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        runner.stream_table(spark, tmp_path / "nowhere", "obs")
