"""Test that excessive row loss, rule violations or a write conflict leave published tables unchanged."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from carelens.cli import main
from carelens.sources.catalog import get_published_table, read_published
from carelens.sources.gates import QualityGate, QualityGateError
from carelens.sources.publishing import ConcurrentPublishError, Release
from carelens.sources.sinks import (
    TableWrite,
    replace_table,
    replace_tables,
    write_tables,
)
from tests.support import snapshot_files, count_spark_jobs, rows


def publish_with_quality_gate(
    spark, root, row_count: int, broken: int = 0, adds: bool = False
) -> None:
    table = TableWrite(
        spark.range(row_count, numPartitions=2),
        rules={"large": col("id") < broken},
        adds=adds,
    )
    replace_tables(
        {"t": table},
        root,
        partial(QualityGate(max_loss=0.29, max_broken=0.1).require_passing, root),
    )


def test_gate_passes_at_threshold_without_extra_spark_job(spark, tmp_path):
    publish_with_quality_gate(spark, tmp_path, 0)
    publish_with_quality_gate(spark, tmp_path, 100, broken=10)
    assert (
        count_spark_jobs(spark, lambda: publish_with_quality_gate(spark, tmp_path, 71))
        == 1
    )
    assert read_published(spark, tmp_path, "t").count() == 71


def test_gate_failure_reports_all_violations_and_leaves_files_unchanged(
    spark, tmp_path
):
    publish_with_quality_gate(spark, tmp_path, 99)
    publish_with_quality_gate(spark, tmp_path, 1, adds=True)
    files_before = snapshot_files(tmp_path)
    with pytest.raises(
        QualityGateError,
        match="t would shrink from 100 to 70 rows; 8 of 70 rows of t break large",
    ):
        publish_with_quality_gate(spark, tmp_path, 70, broken=8)
    assert snapshot_files(tmp_path) == files_before
    with pytest.raises(ValueError):
        QualityGate(max_loss=5)


def test_empty_extract_does_not_replace_reporting_schema(spark, empty_dir, tmp_path):
    replace_table(spark.range(3), tmp_path, "client")
    with pytest.raises(QualityGateError, match="client would shrink from 3 to 0 rows"):
        main(
            [
                "publish_reporting_schema",
                empty_dir,
                "--output-dir",
                str(tmp_path),
                "--max-loss",
                "0.05",
            ]
        )
    assert get_published_table(spark, tmp_path, "client").row_count == 3


def test_concurrent_releases_conflict_only_on_same_table(spark, tmp_path):
    def publish_with_concurrent_write(value: int, concurrent_table: str) -> None:
        with Release(spark, tmp_path) as release:
            write_tables(release, {"t": spark.range(value, value + 1)})
            replace_table(spark.range(9, 10), tmp_path, concurrent_table)

    publish_with_concurrent_write(1, concurrent_table="other")
    assert rows(read_published(spark, tmp_path, "t")) == [(1,)]
    with pytest.raises(ConcurrentPublishError):
        publish_with_concurrent_write(2, concurrent_table="t")
    assert (
        rows(read_published(spark, tmp_path, "t")) == [(9,)]
        and len(list((tmp_path / "t").iterdir())) == 2
    )
