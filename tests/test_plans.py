"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyrec.operators.similarity import USERS, find_nearest_neighbours
from tallyrec.plans import durations, feeds, ratings
from tallyrec.plans.inputs import kept_ratings
from tallyrec.sources.lines import select_valid_records, parse_rating_lines
from tallyrec.sources.tables import read_table
from tests.support import data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query) -> str:
        query(spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_invalid_rating_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of(kept_ratings))
    assert all(
        predicate in pushed_filters
        for predicate in (
            "IsNotNull(user_id)",
            "IsNotNull(item_id)",
            "LessThan(rating,Infinity)",
        )
    )


def test_scans_prune_unused_columns(plan_of):
    schemas = set(re.findall(r"ReadSchema: (.*)", plan_of(feeds.feed_word_counts)))
    assert schemas == {"struct<line:string>", "struct<msg_value:string>"}


def test_window_without_hot_keys_uses_one_shuffle(plan_of):
    for query in (
        durations.duration_trailing_sum_sql,
        durations.duration_running_total_by_row,
    ):
        assert parse_plan_nodes(plan_of(query)).count("Exchange") == 1


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(durations.duration_top_codes_per_day)
    )


def test_mean_baseline_uses_one_scan_and_no_join(plan_of):
    nodes = parse_plan_nodes(plan_of(ratings.mean_baseline_rmse))
    assert nodes.count("Scan") == 1 and not any("Join" in node for node in nodes)


def test_line_fields_are_parsed_once_with_downstream_filter(plan_of):
    def read_filtered_ratings(spark, input_dir):
        return select_valid_records(
            parse_rating_lines(read_table(spark, input_dir, "rating_lines"))
        ).filter("rating > user_id")

    assert plan_of(read_filtered_ratings).count("RLIKE") == 4


def test_nearest_neighbours_need_no_shuffle_after_cogroup(plan_of):
    nodes = parse_plan_nodes(
        plan_of(
            lambda spark, input_dir: find_nearest_neighbours(
                kept_ratings(spark, input_dir), USERS
            )
        )
    )
    assert "Exchange" not in nodes[nodes.index("FlatMapCoGroupsInArrow") :]
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        nodes
    )
