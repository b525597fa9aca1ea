import random

import pytest

from cardhouse.operators.graph import (
    connected_components,
    nearest_sources,
    shared_links,
)
from cardhouse.operators.ranking import bipartite_rank
from cardhouse.runtime.scratch import IterationCheckpoint
from cardhouse.tables import COUNT, FLAG, TEXT, Table
from tests.support.rows import frame, collect_rows

MEMBERSHIPS = Table("memberships", {"node": TEXT, "hub": TEXT})
EDGES = Table("edges", {"left": TEXT, "right": TEXT, "weight": COUNT, "is_seed": FLAG})


@pytest.fixture(scope="module")
def memberships():
    """Build a graph with a randomly labeled path ending in a large hub, a cycle, an isolated node and duplicate rows."""
    path = random.Random(2).sample([f"c{i:02}" for i in range(30)], 30)
    rows = [
        (node, f"link {i - offset}") for i, node in enumerate(path) for offset in (0, 1)
    ]
    rows += [(node, "large") for node in (path[-1], *(f"m{i:02}" for i in range(80)))]
    rows += [
        (f"r{i}", f"ring {(i + offset) % 6}") for i in range(6) for offset in (0, 1)
    ]
    return [*rows, *rows[:5], ("loner", "own")]


def compute_shortest_distances(source, memberships):
    distances, frontier = {}, {source}
    while frontier:
        distances |= dict.fromkeys(frontier, len(set(distances.values())))
        hubs = {hub for node, hub in memberships if node in frontier}
        frontier = {node for node, hub in memberships if hub in hubs} - distances.keys()
    return distances


def test_components_are_labeled_by_min_node_id(spark, memberships):
    connected_nodes = {node for node, _ in memberships} - {"loner"}
    result_df = connected_components(
        shared_links(frame(spark, MEMBERSHIPS, memberships))
    )
    assert collect_rows(result_df) == sorted(
        (node, min(compute_shortest_distances(node, memberships)))
        for node in connected_nodes
    )


@pytest.mark.usefixtures("as_if_large")
def test_nearest_sources_breaks_ties_by_min_source_id(spark, memberships):
    sources = ["m50", "m07", "r4", "r2", "loner", "unlinked"]
    nearest = {}
    for source in sources:
        for node, distance in compute_shortest_distances(source, memberships).items():
            nearest[node] = min(
                nearest.get(node, (distance, source)), (distance, source)
            )

    sources_df = frame(spark, MEMBERSHIPS, [(source,) for source in sources])
    result_df = nearest_sources(frame(spark, MEMBERSHIPS, memberships), sources_df)
    assert collect_rows(result_df) == sorted(
        (node, *distance_and_source) for node, distance_and_source in nearest.items()
    )


def test_nearest_sources_converges_in_few_iterations_on_long_path(spark, monkeypatch):
    path_rows = [
        (f"n{i}", f"link {i - offset}") for i in range(600) for offset in (0, 1)
    ]
    original_advance = IterationCheckpoint.advance
    calls = []
    monkeypatch.setattr(
        IterationCheckpoint,
        "advance",
        lambda self, rows: calls.append(self) or original_advance(self, rows),
    )

    result_df = nearest_sources(
        frame(spark, MEMBERSHIPS, path_rows), frame(spark, MEMBERSHIPS, [("n100",)])
    )

    assert collect_rows(result_df) == sorted(
        (f"n{i}", abs(i - 100), "n100") for i in range(600)
    )
    assert calls.count(calls[0]) <= 12


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("iterations", "arcs_per_shard"), [(1, 100), (4, 100), (6, 1)])
def test_bipartite_rank_matches_synchronous_power_iteration(
    spark, iterations, arcs_per_shard
):
    edges = [
        ("a", "a", 3, True),
        ("a", "y", 1, False),
        ("b", "y", 2, False),
        ("c", "z", 1, True),
        ("d", "w", 5, False),
    ]
    arcs = [
        (("left", left), ("right", right), weight) for left, right, weight, _ in edges
    ]
    arcs += [(dst, src, weight) for src, dst, weight in arcs]
    scores = seed_scores = {
        node: 0.5 * (node in (("left", "a"), ("left", "c"))) for node, _, _ in arcs
    }
    out_weights = {
        node: sum(weight for src, _, weight in arcs if src == node)
        for node in seed_scores
    }
    for _ in range(iterations):
        contribs = [
            (dst, scores[src] * weight / out_weights[src]) for src, dst, weight in arcs
        ]
        scores = {
            node: 0.2 * seed_scores[node]
            + 0.8 * sum(contrib for dst, contrib in contribs if dst == node)
            for node in seed_scores
        }

    result = collect_rows(
        bipartite_rank(
            frame(spark, EDGES, edges),
            iterations,
            damping=0.8,
            arcs_per_shard=arcs_per_shard,
        )
    )
    assert {(side, node): score for side, node, _, score in result} == pytest.approx(
        scores
    )
