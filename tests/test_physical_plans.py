"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import get_physical_plan
from wicketworks import schema
from wicketworks.catalog import all_queries
from wicketworks.layers import clean, facts, legacy, views
from wicketworks.layers.history import History
from wicketworks.plans import star
from wicketworks.reports import innings, phases
from wicketworks.sources.extract import Extract

DECLARATIVE_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.package in ("reports", "audits")
}


@pytest.fixture
def extract(spark, data_root) -> Extract:
    return Extract(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("table", schema.CLEAN_TABLES, ids=lambda table: table.name)
def test_flattening_avoids_shuffle_and_parses_required_json_columns_once(
    extract, table
):
    plan = get_physical_plan(
        clean.FLATTENERS[table](extract.read(schema.MATCH_RAW)).where(
            "match_type_number > 0"
        )
    )
    json_cols = ["info", "innings"] if table is schema.DELIVERY_CLEAN else ["info"]
    assert "Exchange" not in plan
    assert plan.count("from_json(") == len(json_cols)
    assert (
        re.findall(
            r"(meta|info|innings)#", re.search(r"FileScan parquet \[.*?]", plan)[0]
        )
        == json_cols
    )


@pytest.mark.parametrize("report", [phases.powerplay_scoring, phases.chase_outcomes])
def test_raw_document_reports_scan_and_parse_each_json_column_once(extract, report):
    plan = get_physical_plan(report(extract.read(schema.MATCH_RAW)))
    file_scans = " ".join(re.findall(r"FileScan parquet \[.*?]", plan))
    assert sorted(re.findall(r"(meta|info|innings)#", file_scans)) == [
        "info",
        "innings",
    ]
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_unchecked_broadcast(
    spark, extract, nothing_is_small, name
):
    plan = get_physical_plan(DECLARATIVE_QUERIES[name].run(spark, extract.folder))
    assert not re.search("Python|InPandas|InArrow|Cartesian|Broadcast", plan)


def test_deliveries_are_pruned_and_aggregated_before_first_shuffle(
    extract, nothing_is_small
):
    plan = get_physical_plan(innings.score_quantiles(History(extract.read)))
    (first_stage,) = [
        stage
        for stage in plan.split("Exchange")
        if re.search(r"FileScan parquet \[[^]]*over_no", stage)
    ]
    assert "partial_sum" in first_stage
    assert "PushedFilters: [IsNotNull(extra_pos)" in first_stage
    assert "bowler#" not in first_stage


@pytest.mark.parametrize(
    "name", ["batter_rolling_form", "batting_career", "approx_distinct_matchups"]
)
def test_branching_plan_scans_deliveries_once(spark, extract, name):
    result_df = DECLARATIVE_QUERIES[name].run(spark, extract.folder)
    result_df.collect()
    assert (
        len(
            re.findall(r"FileScan parquet \[[^]]*batter#", get_physical_plan(result_df))
        )
        == 1
    )


def count_delivery_level_shuffles(df: DataFrame) -> int:
    """Count exchanges in the final plan that output `over_no`, a column absent from all delivery aggregates."""

    def count_exchanges(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_exchanges(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (
            node.nodeName() == "Exchange" and "over_no" in node.output().toString()
        ) + sum(map(count_exchanges, children))

    df.collect()
    return count_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def test_delivery_fact_builds_and_views_shuffle_deliveries_once(
    extract, warehouse, nothing_is_small
):
    history = History(extract.read)
    read = warehouse.read
    star.load_delivery_fact(warehouse.rebuild(), history)
    assert (
        count_delivery_level_shuffles(
            facts.delivery_fact(history.matches, history.deliveries, read)
        )
        == 1
    )
    assert (
        count_delivery_level_shuffles(
            views.deliveries(read(schema.DELIVERY_FACT), read)
        )
        == 1
    )
    star.load_legacy_delivery_fact(warehouse.rebuild(), history)
    assert (
        count_delivery_level_shuffles(legacy.delivery_fact(history.deliveries, read))
        == 1
    )
    assert (
        count_delivery_level_shuffles(
            views.legacy_deliveries(read(schema.LEGACY_DELIVERY_FACT), read)
        )
        == 1
    )
