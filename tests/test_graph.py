"""Test the graph algorithms against dense-matrix reference implementations."""

import numpy as np
import pytest

from cabstand.functions.times import duration_seconds
from cabstand.graph import edges, queries
from cabstand.graph.catchments import label_connected_components
from cabstand.graph.communities import detect_communities
from cabstand.graph.flow_rank import compute_flow_rank
from cabstand.graph.paths import find_fastest_paths
from cabstand.schema import ROUTE
from cabstand.session import create_local_df
from cabstand.sources.tables import read_period, read_zones
from tests.support import settings, collect_tuples

ROUTE_COLUMNS = "pulocationid bigint, dolocationid bigint"


def trip_matrix(routes):
    ids = sorted({zone for route in routes for zone in route})
    matrix = np.zeros((len(ids), len(ids)))
    np.add.at(matrix, tuple(np.searchsorted(ids, routes).T), 1)
    return ids, matrix


def assert_pagerank_matches_reference(ranks_df, routes):
    ids, matrix = trip_matrix(routes)
    out_degree = matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, matrix / np.maximum(out_degree, 1), 1 / len(ids)
    )
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T,
        np.full(len(ids), 0.15 / len(ids)),
    )
    actual = np.array(sorted(collect_tuples(ranks_df)))
    assert (
        actual[:, :3] == np.column_stack([ids, out_degree, matrix.sum(axis=0)])
    ).all()
    assert np.abs(actual[:, 3] - scores).sum() < 1e-9


def test_zone_flow_rank_matches_reference_pagerank(spark, small_dir):
    routes = collect_tuples(read_period(spark, small_dir).select(*ROUTE))
    assert_pagerank_matches_reference(queries.zone_flow_rank(spark, small_dir), routes)


def test_flow_rank_handles_dangling_node_source_node_and_self_loop(spark):
    routes = [(1, 2)] * 30 + [(1, 1), (2, 1), (2, 3), (2, 3), (4, 1), (1, 3)]
    assert_pagerank_matches_reference(
        compute_flow_rank(create_local_df(spark, routes, ROUTE_COLUMNS)), routes
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_fastest_paths_match_floyd_warshall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    durations = {}
    for src, dst, seconds in collect_tuples(
        read_period(spark, data_dir).select(*ROUTE, duration_seconds())
    ):
        if src != dst and (seconds or 0) > 0:
            durations.setdefault((src, dst), []).append(seconds)
    edge_weights = {
        route: sorted(times)[(len(times) - 1) // 2]
        for route, times in durations.items()
        if len(times) >= 3
    }
    ids, _ = trip_matrix(list(edge_weights))
    cost = np.array(
        [
            [edge_weights.get((src, dst), np.inf) * 1000 + 1 for dst in ids]
            for src in ids
        ]
    )
    for via in range(len(ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    assert sorted(collect_tuples(queries.zone_fastest_paths(spark, data_dir))) == [
        (
            ids[i],
            ids[j],
            *divmod(int(cost[i, j]), 1000),
            edge_weights.get((ids[i], ids[j])),
        )
        for i, j in np.argwhere(np.isfinite(cost))
        if i != j
    ]


def test_fastest_paths_handle_long_chains_and_break_ties_by_fewest_hops(spark):
    weighted_edges = [(zone, zone + 1, 10) for zone in range(20)] + [
        (0, 2, 20),
        (0, 20, 201),
    ]
    paths_df = find_fastest_paths(
        create_local_df(spark, weighted_edges, f"{ROUTE_COLUMNS}, seconds bigint")
    )
    assert paths_df.count() == 210
    assert collect_tuples(
        paths_df.filter("pulocationid = 0 AND dolocationid = 20")
    ) == [(0, 20, 200, 19, 201)]


def test_connected_components_of_long_chain_cycle_and_isolated_node(spark):
    chain = [(zone, zone + 1) for zone in range(1, 40)] + [(40, None)]
    cycle = [(100 + step, 100 + (step + 7) % 13) for step in range(13)] + [(50, 105)]
    components_df = label_connected_components(
        create_local_df(
            spark, [*chain, *cycle, (200, None)], "locationid bigint, linked_to bigint"
        )
    )
    expected = (
        [(*edge, 1, 40) for edge in chain]
        + [(*edge, 50, 14) for edge in cycle]
        + [(200, None, 200, 1)]
    )
    assert sorted(collect_tuples(components_df)) == sorted(expected)


def assert_communities_locally_optimal(trips_df, zones_df, min_improvement):
    """Check modularity gain over boroughs, local optimality and reported metrics. Return each zone's community."""
    boroughs = dict(zones_df.select("locationid", "borough").collect())
    ids, matrix = trip_matrix(
        [
            (src, dst)
            for src, dst in collect_tuples(trips_df.select(*ROUTE))
            if src != dst and {src, dst} <= set(boroughs)
        ]
    )
    weights = (matrix + matrix.T) / (2 * matrix.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    actual = np.array(
        sorted(collect_tuples(detect_communities(trips_df, zones_df, 0.001)))
    )
    labels = actual[:, 2]
    assert (actual[:, 0] == ids).all() and (
        actual[:, 1] == (matrix + matrix.T).sum(axis=0)
    ).all()
    assert all(actual[labels == label, 0].min() == label for label in labels)
    assert actual[:, 3] == pytest.approx(modularity(labels), abs=1e-10)
    assert (
        modularity(labels)
        >= modularity([boroughs[zone] for zone in ids]) + min_improvement
    )
    single_node_moves = (
        np.where(actual[:, 0] == zone, label, labels)
        for zone in ids
        for label in {*labels, -1}
    )
    assert max(map(modularity, single_node_moves)) <= modularity(labels) + 0.001
    return dict(zip(ids, labels, strict=True))


@pytest.mark.parametrize(
    ("tables", "improvement"),
    [("small_dir", 0.04), ("medium_dir", 0.04), ("awkward_dir", 0)],
)
def test_communities_beat_borough_baseline_and_are_locally_optimal(
    spark, request, tables, improvement
):
    data_dir = request.getfixturevalue(tables)
    assert_communities_locally_optimal(
        read_period(spark, data_dir), read_zones(spark, data_dir), improvement
    )


def test_communities_converge_on_uniform_cycle_and_match_optimal_borough_modularity(
    spark,
):
    cycle_df = create_local_df(
        spark, [(zone, (zone + 1) % 16) for zone in range(16)], ROUTE_COLUMNS
    )
    zones_df = create_local_df(
        spark,
        [(zone, "ABCD"[zone // 4]) for zone in range(16)],
        "locationid bigint, borough string",
    )
    assert (
        len(
            set(assert_communities_locally_optimal(cycle_df, zones_df, -1e-12).values())
        )
        == 4
    )


def test_communities_do_not_depend_on_partitioning(spark, small_dir, monkeypatch):
    expected = sorted(collect_tuples(queries.zone_communities(spark, small_dir)))
    monkeypatch.setattr(edges, "EDGES_PER_TASK", 500)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        communities_df = detect_communities(
            read_period(spark, small_dir).repartition(5), read_zones(spark, small_dir)
        )
        assert sorted(collect_tuples(communities_df)) == expected
