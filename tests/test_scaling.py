"""Tests for the physical plan properties that let the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

from carelens.clinical.weights import previous_weight
from carelens.dimensions.places import ZONE_FIRST, resolve_areas
from carelens.documents.views import event_obs_views
from carelens.jobs import JOBS
from carelens.operators import joins
from carelens.operators.rows import repartition_if_small
from carelens.operators.similarity import candidate_pairs
from carelens.sources.tables import read_table
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_expected_sql,
    get_physical_plan,
    settings,
)

# Lower the thresholds so that a few megabytes of test data produce the same plans as terabytes would.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = spark.range(300_000, numPartitions=16).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"),
        xxhash64("id").alias("value"),
    )
    lookup_df = facts_df.groupBy("key").agg(F.max("value").alias("highest"))

    def get_final_plan(joined_df) -> str:
        result_df = joined_df.groupBy("key").agg(
            count_if(col("value") < col("highest")).alias("lower")
        )
        result_df = result_df.filter("lower > 0")
        assert [tuple(row) for row in result_df.collect()] == [(0, 99_999)]
        return get_physical_plan(result_df)

    with settings(spark, LOW_THRESHOLD_CONF):
        assert "skew=true" not in get_final_plan(
            facts_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(
            joins.skew_join(facts_df, lookup_df, "key")
        )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**7, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_dimension_is_broadcast_only_when_source_files_are_small(
    spark, sample_dir, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", limit)
    locations_df = resolve_areas(read_table(spark, sample_dir, "locations"), ZONE_FIRST)
    joined_df = joins.join_dimension(
        read_table(spark, sample_dir, "encounters"), locations_df, "location_id"
    )
    assert re.search(r"\w+Join", get_physical_plan(joined_df)).group() == strategy


def test_filter_on_parsed_field_does_not_reparse_json(spark, sample_dir):
    assert (
        get_physical_plan(
            event_obs_views(spark, sample_dir).filter("kind = 'growth'")
        ).count("from_json")
        == 1
    )


def test_obs_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, written_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = [get_physical_plan(previous_weight(spark, sample_dir)), *written_plans]
    scans = [
        line for plan in plans for line in plan.splitlines() if "obs.parquet" in line
    ]
    assert scans and all(
        "EqualTo(concept_id,5089)" in scan and "value_text" not in scan
        for scan in scans
    )


def test_repartition_if_small_skips_shuffle_for_input_with_many_files(spark, tmp_path):
    num_files = spark.sparkContext.defaultParallelism
    spark.range(num_files, numPartitions=num_files).write.parquet(f"{tmp_path}/many")
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.read.parquet(f"{tmp_path}/many"), "id")
    )


def test_inner_skew_join_pushes_not_null_filter_to_fact_scan(spark, sample_dir):
    encounters_df, locations_df = (
        read_table(spark, sample_dir, name) for name in ("encounters", "locations")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            joins.skew_join(encounters_df, locations_df, "location_id", "inner")
        )
    assert re.search(r"encounters.parquet.*PushedFilters: .IsNotNull.location_id", plan)


def test_visit_report_shuffles_once_after_joins(spark, sample_dir, written_plans):
    JOBS["visit_report"](spark, sample_dir)
    _, numbering_plan, *publish_plans = written_plans
    assert re.findall(
        r"Exchange (\w+)", numbering_plan[: numbering_plan.index("Join")]
    ) == ["rangepartitioning"]
    assert not any("Exchange" in plan for plan in publish_plans)


@pytest.mark.parametrize(
    ("job", "writes", "obs_scans"),
    [("activity_report", 3, 4), ("encounter_report", 1, 4)],
)
def test_keyed_reports_avoid_redundant_writes_and_scans(
    spark, sample_dir, written_plans, job, writes, obs_scans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        JOBS[job](spark, sample_dir)
    assert (len(written_plans), "".join(written_plans).count("obs.parquet")) == (
        writes,
        obs_scans,
    )


def test_candidate_pairs_stay_bounded_for_names_with_long_common_prefix(spark):
    suffix = substring(md5(expr("id div 2").cast("string")), 1, 12)
    name = concat(
        lit("a common start of 26 chars"), suffix, (col("id") % 2).cast("string")
    )
    pairs = candidate_pairs(
        spark.range(2000).select(name.alias("name")), [], "name", max_edits=2
    ).collect()
    assert len(set(pairs)) == 1000 and len(pairs) < 100 * 1000


def test_typical_documents_are_profiled_without_python_udfs(
    spark, sample_dir, written_plans
):
    plans = [
        get_physical_plan(JOBS["document_path_profile"](spark, sample_dir)),
        *written_plans,
    ]
    assert not re.search("Arrow|Python", "".join(plans))


def test_duplicate_group_semi_joins_are_salted(spark, sample_dir, written_plans):
    plans = [
        get_physical_plan(JOBS["duplicate_encounter_groups"](spark, sample_dir)),
        *written_plans,
    ]
    semi_joins = [
        line for plan in plans for line in plan.splitlines() if "LeftSemi" in line
    ]
    assert semi_joins and all("salt" in line for line in semi_joins)


def test_bloom_filter_is_applied_to_obs_before_shuffle(
    spark, sample_dir, written_plans
):
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        groups_df = JOBS["duplicate_encounter_groups"](spark, sample_dir)
    assert_matches_expected_sql(groups_df, sample_dir, "duplicate_encounter_groups")
    (plan,) = [plan for plan in written_plans if "obs.parquet" in plan]
    assert re.search(
        r"Exchange hashpartitioning\(encounter_id.*\n.*Filter .*might_contain", plan
    )
    assert re.search(
        r"obs.parquet.*PushedFilters: .*GreaterThanOrEqual\(encounter_id", plan
    )


def test_bloom_filter_is_skipped_above_key_limit(
    spark, sample_dir, written_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BLOOM_MAX_KEYS", 100)
    obs_df, encounters_df = (
        read_table(spark, sample_dir, name).select("encounter_id")
        for name in ("obs", "encounters")
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.sparse_join(obs_df, encounters_df, "encounter_id")
    assert (
        joined_df.count() == obs_df.join(encounters_df, "encounter_id").count()
        and "might_contain" not in written_plans[0]
    )
