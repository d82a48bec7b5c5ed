"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from footfall.operators import partitioning
from footfall.plans import bitmap_counts, items, lateness, shopping, urls, visitors
from footfall.sources.tables import BEHAVIOR_EVENTS
from tests.support import collect_sorted, make_df, shop_event


def get_executed_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [items.hot_items, items.hot_items_by_visitors, items.trending_items, urls.hot_urls],
)
def test_ranking_scans_once_and_applies_group_limit_before_shuffle(
    spark, data_dir, query, capsys
):
    plan = get_executed_plan(query(spark, data_dir), capsys)
    assert plan.count("FileScan") == 1
    assert re.search(
        r"Exchange hashpartitioning\(window_end.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_item_counts_use_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    plan = get_executed_plan(items.item_view_counts(spark, data_dir), capsys)
    assert plan.count("Exchange") == 1
    assert "EqualTo(behavior,pv)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:timestamp>"
        in plan
    )


def test_items_viewed_next_shuffles_views_twice_without_helper_columns(
    spark, data_dir, capsys
):
    plan = get_executed_plan(shopping.items_viewed_next(spark, data_dir), capsys)
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(user_id.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert not re.search(r"\b(_chunk|_w\d+)#", "".join(shuffle_inputs))
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        bitmap_counts.hourly_traffic_summary,
        lateness.late_requests,
        shopping.category_purchase_funnel,
    ],
)
def test_batch_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, data_dir, query, capsys
):
    plan = get_executed_plan(query(spark, data_dir), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(("users", "tasks"), [(198, 8), (398, 16)])
def test_rollup_partition_count_scales_with_visitors(
    spark, users, tasks, monkeypatch, capsys
):
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 100)
    views = [shop_event(0, user) for user in (None, *range(users))]
    rollup_df = visitors.roll_up_category_traffic(
        make_df(spark, BEHAVIOR_EVENTS.schema, views * 2)
    )
    assert re.findall(
        r"Exchange hashpartitioning\(.*\bid#\w+, (\d+)\)",
        get_executed_plan(rollup_df, capsys),
    ) == [str(tasks)]
    assert (
        collect_sorted(rollup_df.select("page_views", "visitors", "viewed_items"))
        == [(2 * len(views), users, 1)] * 4
    )
