"""Test the graph algorithms and the analyses built on them against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from footfall.operators import graphs
from footfall.operators.graphs import (
    Graph,
    connected_components,
    pagerank,
    shortest_paths,
)
from footfall.plans import navigation, removal_effects
from footfall.sources.tables import MARKETING_EVENTS
from footfall.sql_fragments import transitions_sql, pages_sql
from tests.support import collect_sorted, make_df

# Includes a hub, a long chain ending in a dangling vertex, a back edge to the root, and an unreachable cycle.
EDGES = [
    *(("/", leaf, weight) for weight, leaf in enumerate("abcdefg", 1)),
    *((source, target, 1) for source, target in pairwise("bhijklm")),
    ("c", "h", 9),
    ("a", "b", 1),
    ("i", "/", 2),
    ("x", "y", 1),
    ("y", "x", 1),
    ("y", "m", 5),
]
VERTICES = sorted({"alone", *(name for *pair, _ in EDGES for name in pair)})


def solve_expected_pagerank(vertices, edges):
    vertex_index = {name: index for index, name in enumerate(vertices)}
    weights = np.zeros((len(vertices), len(vertices)))
    for source, target, weight in edges:
        weights[vertex_index[source], vertex_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(vertices)) - 0.85 * transition_matrix.T,
        np.full(len(vertices), 0.15 / len(vertices)),
    )
    return dict(zip(vertices, scores, strict=True))


def compute_expected_bfs(vertices, edges):
    visited, frontier = {"/": (0, None)}, {"/"}
    while frontier:
        out_edges = sorted(
            ((source, target) for source, target, _ in edges if source in frontier),
            reverse=True,
        )
        discovered = {
            target: (visited[source][0] + 1, source)
            for source, target in out_edges
            if target not in visited
        }
        visited, frontier = visited | discovered, set(discovered)
    return [(name, *visited.get(name, (None, None))) for name in vertices]


def merge_overlapping_sets(sets):
    groups = []
    for members in sets:
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return groups


@pytest.fixture(scope="module")
def graph(spark):
    edges_df = make_df(spark, "source string, target string, weight bigint", EDGES)
    return Graph.build(
        make_df(spark, "name string", zip(VERTICES * 2)), edges_df, links_per_part=2
    )


@pytest.fixture(scope="module")
def site(duck):
    pages = sorted(
        url
        for (url,) in duck.sql(
            f"SELECT DISTINCT url FROM ({pages_sql('ip')})"
        ).fetchall()
    )
    return pages, duck.sql(transitions_sql(pages_sql("ip"), "ip", "url")).fetchall()


def test_pagerank_with_split_hub_vertex(graph):
    assert dict(collect_sorted(pagerank(graph).drop("weight_in"))) == pytest.approx(
        solve_expected_pagerank(VERTICES, EDGES), rel=1e-7
    )


def test_pagerank_does_not_broadcast_edges_or_scores(graph, capsys):
    with mock.patch.object(
        graphs, "materialize_measured", wraps=graphs.materialize_measured
    ) as materialize_spy:
        scores_df = pagerank(graph, tolerance=0.1)
    for df in (materialize_spy.call_args.args[0], scores_df):
        df.toArrow()
        df.explain()
        plan = capsys.readouterr().out
        assert "Join" in plan
        assert "Broadcast" not in plan


def test_shortest_paths_with_split_hub_vertex(graph):
    assert collect_sorted(shortest_paths(graph, "/")) == compute_expected_bfs(
        VERTICES, EDGES
    )
    assert collect_sorted(shortest_paths(graph, "absent")) == [
        (name, None, None) for name in VERTICES
    ]


def test_shortest_paths_expands_each_vertex_once(graph):
    with mock.patch.object(
        Graph, "step", autospec=True, side_effect=Graph.step
    ) as step_spy:
        reachable_count = shortest_paths(graph, "/").filter("depth >= 0").count()
    *frontier_calls, _ = step_spy.call_args_list
    assert sum(call.args[1].count() for call in frontier_calls) == reachable_count


def test_long_chain_forms_single_connected_component(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges_df = make_df(
        spark, "a bigint, b bigint", [*pairwise(chain), (1, 2), (2, 1), (3, 3)]
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("leader")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    assert collect_sorted(components_df.select("nodes")) == [
        ([1, 2],),
        (sorted(chain),),
    ]


def test_url_pagerank(spark, data_dir, site):
    pages, transitions = site
    rows = collect_sorted(navigation.url_pagerank(spark, data_dir))
    inbound_counts = sum(
        (Counter({target: count}) for _, target, count in transitions), Counter()
    )
    assert [(url, inbound_count) for url, inbound_count, _ in rows] == [
        (url, inbound_counts[url]) for url in pages
    ]
    assert {url: score for url, _, score in rows} == pytest.approx(
        solve_expected_pagerank(pages, transitions), rel=1e-7
    )


def test_url_click_depth(spark, data_dir, site):
    assert collect_sorted(
        navigation.url_click_depth(spark, data_dir)
    ) == compute_expected_bfs(*site)


def test_visitor_identity_groups(spark, data_dir, duck):
    logins = duck.sql(
        "SELECT DISTINCT user_id, ip FROM access_events WHERE user_id NOT IN ('', '-')"
    ).fetchall()
    expected = []
    for group in merge_overlapping_sets(
        {("account", user), ("address", ip)} - {("address", None)}
        for user, ip in logins
    ):
        accounts = [name for kind, name in group if kind == "account"]
        expected += [
            (name, min(accounts), len(accounts), len(group) - len(accounts))
            for name in accounts
        ]
    assert collect_sorted(
        navigation.visitor_identity_groups(spark, data_dir)
    ) == sorted(expected)


def compute_expected_removal_effects(events):
    """Build each user's touchpoint path and solve one linear system per removed channel."""
    events_by_user = defaultdict(list)
    for user, behavior, channel, time in set(events):
        if user is not None and time is not None:
            events_by_user[user].append((time, channel, behavior))
    paths = []
    for rows in events_by_user.values():
        first_purchase_time = min(
            (time for time, _, behavior in rows if behavior == "PURCHASE"),
            default=np.inf,
        )
        touchpoints = [
            row
            for row in rows
            if row[0] <= first_purchase_time
            and row[1] is not None
            and row[2] in ("DOWNLOAD", "INSTALL")
        ]
        if touchpoints:
            paths.append(
                [
                    0,
                    *(channel for _, channel, _ in sorted(touchpoints)),
                    1 if first_purchase_time < np.inf else 2,
                ]
            )
    channels = sorted({channel for path in paths for channel in path[1:-1]})
    states = [0, 1, 2, *channels]
    transition_matrix = np.zeros((len(states), len(states)))
    for source, target in (
        transition for path in paths for transition in pairwise(path)
    ):
        transition_matrix[states.index(source), states.index(target)] += 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)

    def conversion_probability(removed_channel):
        masked_matrix = transition_matrix * [
            state != removed_channel for state in states
        ]
        return pytest.approx(
            np.linalg.inv(np.eye(len(states)) - masked_matrix)[0, 1], abs=1e-11
        )

    return [
        (
            channel,
            sum(channel in path for path in paths),
            conversion_probability(None),
            conversion_probability(channel),
        )
        for channel in channels
    ]


def test_channel_removal_effects(spark, data_dir, duck):
    expected = compute_expected_removal_effects(
        duck.table("marketing_events").fetchall()
    )
    assert (
        collect_sorted(removal_effects.channel_removal_effects(spark, data_dir))
        == expected
    )


def test_removal_effects_with_slowly_absorbing_cycle(spark):
    paths = [
        "a$",
        "ab",
        "abc$",
        "b",
        "bc",
        "c$",
        "ac$a",
        "dd$",
        *["d"] * 2000,
        "ef" * 2000 + "$",
    ]
    events = [
        (str(user), "PURCHASE" if channel == "$" else "DOWNLOAD", channel, time)
        for user, path in enumerate(paths)
        for time, channel in enumerate(path)
    ]
    effects_df = removal_effects.estimate_removal_effects(
        make_df(spark, MARKETING_EVENTS.schema, events)
    )
    assert collect_sorted(effects_df) == compute_expected_removal_effects(events)
