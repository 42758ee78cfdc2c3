"""Community detection for service areas: groups of zones whose trips are mostly internal.

Uses the Louvain method (Blondel et al., 2008): move zones to the community with the highest modularity gain,
then merge whole communities, and repeat. All nodes are evaluated in parallel, so each iteration is one join
of the edges with the current assignment, with the partition count sized to the number of edges.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.graph.edges import count_interzone_trips, num_partitions_for_edges
from cabstand.scratch import Workspace, materialize
from cabstand.session import run_jobs_concurrently

# Modularity gains below this threshold are treated as rounding error.
_GAIN_EPSILON = 1e-9


@dataclass(frozen=True)
class _CommunityAssignment:
    """An assignment of nodes to communities, with its modularity and best available move.

    `nodes` holds each `node` with its weighted degree (`ends`), its `community`, its best alternative
    community (`target`), and the modularity `gain` of moving there.
    """

    nodes: DataFrame
    modularity: float
    best_gain: float
    best_node: int | None

    def after_moves(self, sample_modulus: int) -> DataFrame:
        """Return each `node` and its `community` after moving the best node and 1 in `sample_modulus` of the rest.

        Between any two communities, nodes move only in the direction of the best move. Otherwise they would
        often just swap communities.
        """
        pair_window = Window.partitionBy(
            F.least("community", "target"), F.greatest("community", "target")
        )
        allowed_target = F.max_by("target", F.struct("gain", "node")).over(pair_window)
        may_move = F.expr(
            f"gain > {_GAIN_EPSILON} AND (node = {self.best_node} OR pmod(xxhash64(node), {sample_modulus}) = 0)"
        )
        community = F.when(
            may_move & (F.col("target") == allowed_target), F.col("target")
        ).otherwise(F.col("community"))
        # Modularity strictly increases, so hashing it gives a new singleton community an unused ID.
        with_targets = self.nodes.withColumn(
            "target", F.coalesce("target", F.xxhash64("node", F.lit(self.modularity)))
        )
        return with_targets.select("node", community.alias("community"))


@dataclass(frozen=True)
class _Graph:
    """A weighted graph. `links` holds (`node`, `other`, `trips`) in both directions, plus a self-loop per node."""

    links: DataFrame
    all_ends: int
    tasks: int
    min_gain: float
    work: Workspace

    def each_alone(self) -> DataFrame:
        return self.links.filter("node = other").selectExpr("node", "node AS community")

    def assess(self, membership: DataFrame) -> _CommunityAssignment:
        """Compute modularity and each node's best move. A null `target` means a new singleton community."""

        def modularity_term(weight_expr: str, degree_expr: str) -> str:
            """Build SQL for the share of trips between a node and a community, minus that expected from their degrees."""
            return f"({weight_expr}) / {self.all_ends} - (ends / {self.all_ends}) * (({degree_expr}) / {self.all_ends})"

        nodes = self.work.store(
            self.links.coalesce(self.tasks)
            .join(
                membership.selectExpr("node AS other", "community AS option"), "other"
            )
            .groupBy("node", "option")
            .agg(
                F.expr("sum(trips) AS trips"),
                F.expr("sum(trips) FILTER (WHERE node = other) AS loop"),
            )
            .selectExpr(
                "*",
                "loop IS NOT NULL AS is_own",
                "sum(trips) OVER (PARTITION BY option) AS option_ends",
                "sum(trips) OVER (PARTITION BY node) AS ends",
            )
            .withColumn(
                "fit",
                F.expr(
                    modularity_term(
                        "trips - coalesce(loop, 0)", "option_ends - if(is_own, ends, 0)"
                    )
                ),
            )
            .groupBy("node", "ends")
            .agg(
                F.expr("max(option) FILTER (WHERE is_own) AS community"),
                F.expr(
                    f"max({modularity_term('trips', 'option_ends')}) FILTER (WHERE is_own) AS part"
                ),
                F.expr(
                    "max_by(option, struct(fit, option)) FILTER (WHERE NOT is_own AND fit > 0) AS target"
                ),
                F.expr(
                    "2 * (greatest(max(fit), 0) - max(fit) FILTER (WHERE is_own)) AS gain"
                ),
            )
        ).coalesce(self.tasks)
        metric_exprs = (
            "round(coalesce(sum(part), 0), 12)",
            "coalesce(max(gain), 0)",
            "max_by(node, struct(gain, node))",
        )
        return _CommunityAssignment(nodes, *nodes.selectExpr(*metric_exprs).first())

    def settle(self, membership: DataFrame) -> _CommunityAssignment:
        """Run the local moving phase until no single move gains more than `min_gain`.

        Simultaneous moves can cancel out. If they do, retry with half as many, down to the single best move,
        which is guaranteed to improve modularity.
        """
        assignment = self.assess(membership)
        sample_modulus = 1
        while assignment.best_gain > self.min_gain:
            candidate = self.assess(assignment.after_moves(sample_modulus))
            assignment, sample_modulus = (
                (candidate, 1)
                if self._improves(candidate, assignment)
                else (assignment, 2 * sample_modulus)
            )
        return assignment

    def search(self, membership: DataFrame) -> _CommunityAssignment:
        """Alternate local moving on the original and coarsened graphs until no communities merge."""
        while True:
            assignment = self.settle(membership)
            coarse_graph = self._between_communities(assignment)
            merged = coarse_graph.settle(coarse_graph.each_alone())
            if not self._improves(merged, assignment):
                return assignment
            merged_ids = merged.nodes.selectExpr(
                "node AS community", "community AS merged"
            )
            membership = assignment.nodes.join(merged_ids, "community").selectExpr(
                "node", "merged AS community"
            )

    def _improves(
        self, candidate: _CommunityAssignment, current: _CommunityAssignment
    ) -> bool:
        return candidate.modularity - current.modularity > self.min_gain / 2

    def _between_communities(self, assignment: _CommunityAssignment) -> _Graph:
        edges = self.links
        for endpoint in ("node", "other"):
            community_ids = assignment.nodes.selectExpr(
                f"node AS {endpoint}", "community"
            )
            edges = (
                edges.join(community_ids, endpoint)
                .drop(endpoint)
                .withColumnRenamed("community", endpoint)
            )
        return replace(self, links=self.work.store(_sum_edge_weights(edges)))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "other").agg(F.sum("trips").alias("trips"))


def detect_communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Return each connected zone's weighted degree (`trip_ends`) and `community`, with the overall `modularity`.

    Each community is labelled with its smallest zone ID. Modularity is never lower than when grouping by
    borough, and moving any single zone would increase it by at most `min_gain`.
    """
    if min_gain <= _GAIN_EPSILON:
        raise ValueError(
            f"The least gain must be above {_GAIN_EPSILON}, not {min_gain}."
        )
    with Workspace(trips.sparkSession) as workspace:
        return materialize(_maximize_modularity(trips, zones, min_gain, workspace))


def _maximize_modularity(
    trips: DataFrame, zones: DataFrame, min_gain: float, workspace: Workspace
) -> DataFrame:
    routes = count_interzone_trips(trips, zones).selectExpr(
        "pulocationid AS a", "dolocationid AS b", "trips"
    )
    symmetric_edges = routes.selectExpr(
        "stack(4, a, b, trips, b, a, trips, a, a, 0L, b, b, 0L) AS (node, other, trips)"
    )
    edges = workspace.store(_sum_edge_weights(symmetric_edges))
    total_degree, edge_count = edges.selectExpr(
        "coalesce(sum(trips), 1)", "count(*)"
    ).first()
    graph = _Graph(
        edges, total_degree, num_partitions_for_edges(edge_count), min_gain, workspace
    )

    boroughs = zones.selectExpr("locationid AS node", "xxhash64(borough) AS community")
    assignment, borough_baseline = run_jobs_concurrently(
        trips.sparkSession,
        lambda: graph.search(graph.each_alone()),
        lambda: graph.assess(boroughs),
    )
    if assignment.modularity < borough_baseline.modularity:
        assignment = graph.search(boroughs)
    labels = assignment.nodes.groupBy("community").agg(F.min("node").alias("name"))
    return assignment.nodes.join(labels, "community").selectExpr(
        "node AS locationid",
        "ends AS trip_ends",
        "name AS community",
        f"{assignment.modularity!r}D AS modularity",
    )
