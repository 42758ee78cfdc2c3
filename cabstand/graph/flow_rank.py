"""PageRank over the zone graph, weighted by trip count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.graph.edges import num_partitions_for_edges
from cabstand.operators.joins import broadcast_if_small
from cabstand.scratch import Workspace, materialize

_ITERATIONS_PER_CHECK = 12


def _build_transition_edges(trips: DataFrame, damping: float) -> DataFrame:
    """Return each route's `trips`, its origin's `pickups`, and its damped transition probability (`followed`).

    Zero-weight self-loops on both endpoints keep source and sink zones from dropping out between iterations.
    """
    return (
        trips.groupBy(
            F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst")
        )
        .count()
        .selectExpr(
            "stack(3, src, dst, count, src, src, 0L, dst, dst, 0L) AS (src, dst, trips)"
        )
        .groupBy("src", "dst")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("pickups", F.sum("trips").over(Window.partitionBy("src")))
        .withColumn("followed", F.expr(f"{damping}D * trips / greatest(pickups, 1)"))
    )


def _traffic_aggregates() -> list[Column]:
    """Return aggregate expressions that compute a zone's pickups and dropoffs from its incoming edges."""
    return [
        F.expr("max(pickups) FILTER (WHERE src = dst) AS pickups"),
        F.expr("sum(trips) AS dropoffs"),
    ]


def _run_power_iterations(
    ranks: DataFrame, edges: DataFrame, teleport: float, num_partitions: int
) -> DataFrame:
    """Run a batch of power iterations, each adding `teleport` to every zone's score.

    The `previous` column holds the score before the final iteration.
    """
    zone_key = F.expr("dst AS locationid")
    score_aggs = [
        F.expr("sum(followed * score) + max(jump) AS score"),
        F.expr("max(jump) AS jump"),
    ]

    def iterate(current_ranks: DataFrame, *extra_aggs: Column) -> DataFrame:
        src_ranks = current_ranks.coalesce(num_partitions).selectExpr(
            "locationid AS src", "score", "jump"
        )
        return (
            src_ranks.join(edges, "src").groupBy(zone_key).agg(*score_aggs, *extra_aggs)
        )

    # Carry the teleport mass as a column, not a per-iteration literal, so iterations share their generated code.
    ranks = ranks.withColumn("jump", F.lit(teleport))
    for _ in range(_ITERATIONS_PER_CHECK - 1):
        ranks = iterate(ranks)
    return iterate(
        ranks,
        F.expr("max(score) FILTER (WHERE src = dst) AS previous"),
        *_traffic_aggregates(),
    )


def compute_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each zone's `pickups`, `dropoffs` and PageRank `score`, with L1 error below `tolerance`.

    With probability `damping` the random walk follows one of the zone's outgoing trips. Otherwise, or if
    there are none, it teleports to a uniformly random zone.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"Damping must be at least 0 and below 1, not {damping}.")
    with Workspace(trips.sparkSession) as workspace:
        return materialize(
            _iterate_until_converged(
                workspace.store(_build_transition_edges(trips, damping)),
                damping,
                tolerance,
                workspace,
            )
        )


def _iterate_until_converged(
    edges: DataFrame, damping: float, tolerance: float, workspace: Workspace
) -> DataFrame:
    traffic = edges.groupBy(F.expr("dst AS locationid")).agg(*_traffic_aggregates())
    ranks = workspace.advance(
        "ranks", traffic.selectExpr("*", "1D AS score", "0D AS previous")
    )
    num_partitions = num_partitions_for_edges(edges.count())
    edges = broadcast_if_small(edges)

    teleport = 0.0
    while True:
        zone_count, total_mass, dangling_mass, l1_delta = ranks.selectExpr(
            "count(*)",
            "sum(score)",
            "sum(if(pickups = 0, score, 0))",
            "sum(abs(score - previous))",
        ).first()
        if not zone_count:
            break
        # Teleport mass is uniform, so it only scales the result and can stay fixed between convergence checks.
        prev_teleport = teleport
        teleport = ((1 - damping) * total_mass + damping * dangling_mass) / zone_count
        if (l1_delta + zone_count * abs(teleport - prev_teleport)) / (
            1 - damping
        ) < tolerance * total_mass:
            break
        ranks = workspace.advance(
            "ranks", _run_power_iterations(ranks, edges, teleport, num_partitions)
        )
    return ranks.select(
        "locationid",
        "pickups",
        "dropoffs",
        (F.col("score") / total_mass).alias("score"),
    )
