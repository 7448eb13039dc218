import random

import pytest

from tests.builders import frame
from tests.compare import assert_same_rows
from tillwatch.skew import graphs
from tillwatch.skew.graphs import (
    LAYERED_HOPS,
    find_connected_components,
    find_nearest_sources,
)
from tillwatch.skew.hot_keys import HOT_ROWS_SETTING

pytestmark = pytest.mark.side_by_side

MEMBERSHIP_SCHEMA = "link string, node string"


def chain(prefix, length):
    """Return the nodes and (link, node) memberships of a path graph with randomly ordered node names."""
    nodes = random.Random(prefix).sample(
        [f"{prefix}{i}" for i in range(length)], length
    )
    return nodes, [
        (f"{prefix}-{step}", node)
        for step in range(length)
        for node in nodes[step : step + 2]
    ]


def reference_shortest_paths(memberships, sources):
    """Relax edges to convergence to find each node's nearest source and hop count, breaking ties by lowest ID."""
    best, previous = {source: (0, source) for source in sources}, None
    nodes_by_link = {
        link: [node for other_link, node in memberships if other_link == link]
        for link, _ in memberships
    }
    while best != previous:
        previous = dict(best)
        for nodes in nodes_by_link.values():
            if reached := [best[node] for node in nodes if node in best]:
                candidate = (min(reached)[0] + 1, min(reached)[1])
                best |= {
                    node: min(best.get(node, candidate), candidate) for node in nodes
                }
    return [(node, source, hops) for node, (hops, source) in best.items()]


def search(spark, memberships, sources):
    sources_df = frame(spark, [(source,) for source in sources], "node string")
    return find_nearest_sources(
        frame(spark, memberships, MEMBERSHIP_SCHEMA), sources_df
    )


def test_iteration_count_is_bounded_for_long_chains(spark):
    nodes, memberships = chain("n", 501)
    sources = [nodes[0], nodes[-1], "alone"]
    distances_df = search(spark, memberships + chain("unreached", 5)[1], sources)
    assert (
        len(
            {
                file.split("/")[-2]
                for file in distances_df.inputFiles()
                if "/hops=" in file
            }
        )
        <= LAYERED_HOPS + 1
    )
    assert_same_rows(distances_df, reference_shortest_paths(memberships, sources))


@pytest.mark.settings({HOT_ROWS_SETTING: 20})
def test_component_too_large_for_one_task_is_searched_iteratively(spark):
    (short_nodes, short_links), (long_nodes, long_links) = chain("short", 17), chain(
        "long", 30
    )
    memberships = short_links + long_links + [("long-14", "aside")]
    sources = [short_nodes[0], long_nodes[0]]
    assert_same_rows(
        search(spark, memberships, sources),
        reference_shortest_paths(memberships, sources),
    )


@pytest.mark.settings({HOT_ROWS_SETTING: 2_000})
def test_ladder_graph_too_large_for_one_task_needs_far_fewer_iterations_than_hops(
    spark,
):
    (left, left_links), (right, right_links) = chain("left", 1_000), chain(
        "right", 1_000
    )
    cross_links = [
        (f"rung-{step}", side[step]) for step in range(1_000) for side in (left, right)
    ]
    original_save = graphs.saved_and_counted
    save_calls = []

    def spy_save(df, *args, **kwargs):
        save_calls.append(df.sparkSession is spark)
        return original_save(df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(graphs, "saved_and_counted", spy_save)
        distances_df = search(spark, left_links + right_links + cross_links, [left[0]])
    expected = [
        (side[step], left[0], step + (side is right))
        for step in range(1_000)
        for side in (left, right)
    ]
    assert_same_rows(distances_df, expected)
    assert LAYERED_HOPS < sum(save_calls) < 70


def test_component_id_is_min_node_id(spark):
    nodes, memberships = chain("n", 300)
    components_df = find_connected_components(
        frame(spark, memberships * 2 + [("own", "alone")] * 2, MEMBERSHIP_SCHEMA)
    )
    assert_same_rows(components_df, [(node, "n0") for node in nodes])
