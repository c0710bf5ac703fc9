"""Tests for the query plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.operators.joins import lookup_join
from ditchbook.operators.merge import upsert_incremental
from ditchbook.plans import (
    decoding,
    fetching,
    history,
    page_failures,
    page_route,
    registry_reports,
    violations,
)
from ditchbook.sources.store import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_with_own_aggregate_uses_aqe_skew_join(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS payload", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    joined_df = lookup_join(
        df, df.groupBy("key").count().filter("count > 1"), "key", how
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
    aggregated_df.collect()
    assert "skew=true" in plan_of(aggregated_df)


def test_json_body_is_parsed_once_without_python_udf(spark, awkward, plan_of):
    plan = plan_of(decoding.read_schedule_json(spark, awkward).filter("address <> ''"))
    assert len(re.findall("from_json|JsonToStructs", plan)) == 1
    assert "Python" not in plan


def test_page_is_parsed_once_with_arrow_udf(spark, awkward, plan_of):
    plan = plan_of(page_route.extract_schedule_addresses(spark, awkward))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward, plan_of):
    plan = plan_of(violations.not_null_violations(spark, awkward), "formatted")
    assert "PushedFilters: [Or(IsNull(member_id),IsNull(address))]" in plan
    plan = plan_of(history.member_moves(spark, awkward), "formatted")
    assert "address" not in re.search("ReadSchema: .*", plan)[0]


def test_collapse_sightings_uses_one_shuffle_without_skew(spark, awkward, plan_of):
    assert plan_of(history.collapse_sightings(spark, awkward)).count("Exchange") == 1


def test_audit_sample_applies_window_group_limit_before_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(registry_reports.audit_sample(spark, awkward))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_prefix_search_uses_equi_join_and_cannot_broadcast_addresses(
    spark, awkward, plan_of
):
    plan = plan_of(fetching.search_addresses(spark, awkward))
    assert not re.search("Cartesian|NestedLoop|Inner", plan)


def test_failure_pages_are_parsed_once_per_table(spark, awkward, plan_of):
    plan = plan_of(
        page_failures._count_text_fragments(
            page_failures._classify_pages(spark, awkward)
        )
    )
    assert plan.count("ArrowEvalPython") == 2


def test_small_upsert_does_not_shuffle_unchanged_rows(spark, awkward, plan_of):
    target_df = read_table(spark, awkward, tables.API_ADDRESSES)
    plan = plan_of(upsert_incremental(target_df, target_df.limit(1), "id", ["address"]))
    assert re.search("BroadcastHashJoin .* LeftAnti", plan)
