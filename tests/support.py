"""Test data builders and assertion helpers. All generated people, ids and documents are synthetic."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelens.crosscheck import build_expected_sql
from carelens.sources.schemas import SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UUID4_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"


def make_arrow_table(data: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(data, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table([dict(zip(struct_type.names, row)) for row in data], schema),
        struct_type,
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over column `x` for each input value."""
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every register table as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    values = [
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(data: list[dict]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine decimal places for comparison."""
    return Counter(
        repr(
            [
                round(value, 9) + 0.0 if isinstance(value, float) else value
                for value in record.values()
            ]
        )
        for record in data
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_equals_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], [
        pair for pair in zip(*schemas) if pair[0] != pair[1]
    ]
    actual_rows = to_multiset(actual.to_pylist())
    expected_rows = to_multiset(expected.to_pylist())
    assert (
        actual_rows == expected_rows
    ), f"{actual.column_names}\nextra: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def assert_matches_expected_sql(df: DataFrame, data_dir: str | Path, name: str) -> None:
    assert_equals_sql(df, data_dir, build_expected_sql(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive query execution changes if the DataFrame was collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def snapshot_files(folder: str | Path) -> dict[str, tuple[int, bytes]]:
    """Map each file's relative path to its modification time and contents, excluding checksum files."""
    files = [
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    ]
    return {
        str(path.relative_to(folder)): (path.stat().st_mtime_ns, path.read_bytes())
        for path in files
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def document(doc_id: str, **fields) -> dict:
    return {"doc_id": doc_id, "doc": json.dumps({"_id": doc_id, **fields})}


def client(doc_id: str, entity_id: str, zeir_id: str | None = None, **fields) -> dict:
    return document(
        doc_id,
        **{
            "type": "Client",
            "baseEntityId": entity_id,
            "identifiers": {"ZEIR_ID": zeir_id},
            **fields,
        },
    )


def make_form_document(
    doc_id: str, entity_id: str, event_type: str, answers: dict | None = None, **fields
) -> dict:
    observations = [
        {"formSubmissionField": field, "values": [value]}
        for field, value in (answers or {}).items()
    ]
    header = {
        "type": "Event",
        "eventType": event_type,
        "baseEntityId": entity_id,
        "eventDate": "2018-03-01",
    }
    return document(
        doc_id, **{**header, "providerId": "nurse", "obs": observations, **fields}
    )


def encounter(
    encounter_id: int,
    encounter_type: int,
    patient_id: int = 1,
    time: str = "2018-03-01",
    **fields,
) -> dict:
    return {
        "encounter_id": encounter_id,
        "encounter_type": encounter_type,
        "patient_id": patient_id,
        "encounter_datetime": parse_timestamp(time),
        "date_created": parse_timestamp(time),
        "location_id": 10,
        "uuid": f"encounter-{encounter_id}",
        "voided": 0,
        **fields,
    }


def make_observation(
    obs_id: int, encounter_row: dict, concept_id: int, **fields
) -> dict:
    """Build an observation row for the given encounter."""
    return {
        "obs_id": obs_id,
        "encounter_id": encounter_row["encounter_id"],
        "person_id": encounter_row["patient_id"],
        "concept_id": concept_id,
        "obs_datetime": encounter_row["encounter_datetime"],
        "date_created": encounter_row["date_created"],
        **fields,
    }


def make_vaccination_obs(
    obs_id: int,
    encounter_row: dict,
    concept_id: int,
    dose_number: float,
    given: str | None = None,
) -> list[dict]:
    """Build a vaccine obs group and its members (date given and dose number), which use the next two obs ids."""
    date_given = (
        parse_timestamp(given) if given else encounter_row["encounter_datetime"]
    )
    return [
        make_observation(obs_id, encounter_row, concept_id),
        make_observation(
            obs_id + 1,
            encounter_row,
            1410,
            obs_group_id=obs_id,
            value_datetime=date_given,
        ),
        make_observation(
            obs_id + 2,
            encounter_row,
            1418,
            obs_group_id=obs_id,
            value_numeric=dose_number,
        ),
    ]


def make_child(person_id: int, **fields) -> dict:
    """Build a person row with a register id and a card number."""
    return {
        "person_id": person_id,
        "uuid": f"person-{person_id}",
        "voided": 0,
        "identifiers": [
            {"identifier": f"Z{person_id}", "identifier_type": 17, "voided": 0}
        ],
        "attributes": [
            {"attribute_type": 20, "value": f"card-{person_id}", "creator": 3}
        ],
        **fields,
    }


def location(
    location_id: int,
    name: str,
    parent_id: int | None = None,
    tag_ids: list[int] | None = None,
) -> dict:
    return {
        "location_id": location_id,
        "name": name,
        "parent_location": parent_id,
        "uuid": f"place-{location_id}",
        "tag_ids": tag_ids,
    }
