"""Exact self-join on the Jaccard similarity of word shingles, using a forest of signature trees.

A single tree over the whole corpus would saturate its signatures a few levels above the leaves and prune nothing.
Tree size is therefore bounded, and Spark generates the candidate pairs of trees to traverse:

1. Deduplicate identical texts, and filter out sets with too few shared shingles to reach the threshold.
2. Partition the remaining sets into trees by their minimum shingle, and self-join each tree.
3. Order shingles by ascending tree frequency for prefix filtering: two similar sets must share a prefix shingle.
4. Compare each component with its hub, the most central set that shares its prefix. This merges a large cluster of
   near-duplicates in linear time, however many trees it spans.
5. Reassign sets to trees by component, and traverse every pair of trees that share a prefix shingle, unless both
   belong entirely to the same component. This finds every remaining edge that could merge components.

Every edge is found by a tree traversal and verified on the shingles, which are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.llm.components import connected_components, relabel
from cabstand.llm.corpus import (
    broadcast_if_small,
    select_keyed_texts,
    filter_kept_documents,
)
from cabstand.llm.shingles import count_shared_shingles, compute_shingle_sets
from cabstand.llm.signature_tree import SignatureTree, meets_jaccard_threshold
from cabstand.llm.words import sorted_distinct, slice_text_batches
from cabstand.scratch import Workspace, materialize

# Fixed overhead added to each set's shingle count, so that a tree of tiny sets also has a bounded number of leaves.
_LEAF_WEIGHT = 64

_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "anchor": pa.int64(),
        "shingles": pa.binary(),
    }
)
_MEMBER_SCHEMA = pa.schema(
    [
        *_SET_SCHEMA,
        ("label", pa.int64()),
        ("skipped", pa.int64()),
        ("prefix", pa.list_(pa.int64())),
    ]
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: documents match when their `shingle_words`-word shingle sets are at least `percent`% similar.

    Each tree holds about `tree_shingles` shingles. This bounds task memory and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    tree_shingles: int = 65_536

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.tree_shingles) < 1
            or self.percent > 100
        ):
            raise ValueError(
                "All settings must be positive, and the similarity at most 100 percent."
            )


def find_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for every row.

    Sets come from `compute_shingle_sets`. A null text, or one without words, has an empty set and matches nothing.
    Duplicate rows each get a result. Null ids match normally, but `component_id` is null only if all its ids are.
    """
    return _flag_duplicates(docs, config).select(
        F.col("doc.id").alias("doc_id"), "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component found by `find_near_duplicates`."""
    return filter_kept_documents(docs, _flag_duplicates(docs, config))


def _flag_duplicates(docs: DataFrame, config: JaccardJoin) -> DataFrame:
    texts = select_keyed_texts(docs)
    digests = materialize(
        texts.selectExpr(
            "doc", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS bytes"
        )
    )
    min_doc = F.expr("min(struct(doc.id IS NULL, doc)).doc")
    with Workspace(docs.sparkSession) as workspace:
        originals = workspace.store(
            digests.groupBy("digest").agg(
                min_doc.alias("original"), F.count("*").alias("rows")
            )
        )
        duplicates = digests.join(
            broadcast_if_small(originals.where("rows > 1")), "digest"
        ).where("doc != original")
        texts = texts.join(
            broadcast_if_small(workspace.store(duplicates.select("doc"))),
            "doc",
            "left_anti",
        )
        shingle_counts = count_shared_shingles(
            texts, config.shingle_words, digests.agg(F.sum("bytes")).first()[0] or 0
        )
        distinct_docs = shingle_counts.join(
            originals.selectExpr("digest", "original AS doc"), "doc"
        )
        nodes = workspace.store(
            distinct_docs.withColumn("node", F.monotonically_increasing_id())
        )

        candidates = nodes.where(
            f"size > 0 AND 100 * shared >= {config.percent} * size"
        ).select("doc", "node")
        sets = workspace.store(
            _build_shingle_sets(
                texts.join(broadcast_if_small(candidates), "doc"), config
            )
        )
        components = broadcast_if_small(
            workspace.store(_Forest(config, workspace).classes(sets))
        )
        canonical_docs = workspace.store(
            candidates.join(components, "node")
            .groupBy("label")
            .agg(min_doc.alias("head"))
        )
        labelled_nodes = nodes.join(components, "node", "left").join(
            broadcast_if_small(canonical_docs), "label", "left"
        )
        canonical_by_digest = materialize(
            labelled_nodes.selectExpr("digest", "size", "coalesce(head, doc) AS head")
        )
    resolved = digests.join(canonical_by_digest, "digest").selectExpr(
        "doc", "size", "IF(size = 0, doc, head) AS head"
    )
    return resolved.selectExpr(
        "doc", "size AS n_shingles", "head.id AS component_id", "doc = head AS kept"
    )


def _build_shingle_sets(texts: DataFrame, config: JaccardJoin) -> DataFrame:
    """Compute the shingle set of each `node` and initialise its `label` to the node id."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], config.shingle_words)
            columns = zip(
                *((len(shingles), shingles[0], shingles.tobytes()) for shingles in sets)
            )
            yield pa.record_batch([batch["node"], *map(list, columns)], _SET_SCHEMA)

    return (
        texts.select("node", "text")
        .mapInArrow(shingle_batches, from_arrow_schema(_SET_SCHEMA))
        .withColumn("label", F.col("node"))
    )


class _Forest:
    """Implements steps 2 to 5. Labels are non-negative and tree ids are negative, so they cannot collide."""

    def __init__(self, config: JaccardJoin, workspace: Workspace):
        self._percent = config.percent
        self._tree_shingles = config.tree_shingles
        self._work = workspace

    def classes(self, sets: DataFrame) -> DataFrame:
        """Return each set's `node` with the `label` of its connected component."""
        members = self._work.store(
            self._link_within(
                self._work.store(_group_sets_by_tree(self._assign_trees(sets)))
            )
        )
        candidates = members.where("size(prefix) > 0")
        hub_edges = self._work.store(self._link_to_hubs(candidates))
        remaining_edges = self._link_across(
            relabel(candidates, "label", broadcast_if_small(hub_edges))
        )
        components = connected_components(
            self._work.store(remaining_edges).unionByName(hub_edges), self._work
        )
        return relabel(members.select("node", "label"), "label", components)

    def _assign_trees(self, sets: DataFrame) -> DataFrame:
        """Assign a `tree` id by `anchor`, salting oversized anchors across several trees."""
        skewed_anchors = (
            sets.groupBy("anchor")
            .agg(F.ceil(self._weight()).alias("trees"))
            .where("trees > 1")
        )
        salt = "pmod(xxhash64(node), coalesce(trees, 1))"
        joined = sets.join(
            broadcast_if_small(self._work.store(skewed_anchors)), "anchor", "left"
        )
        return joined.withColumn(
            "tree", F.expr(f"xxhash64(anchor, {salt}) | shiftleft(1L, 63)")
        ).drop("trees")

    def _weight(self) -> Column:
        return F.sum(F.col("size") + _LEAF_WEIGHT) / self._tree_shingles

    def _link_within(self, trees: DataFrame) -> DataFrame:
        """Label the components within each tree, and compute the prefixes used for cross-tree matching."""
        percent = self._percent

        def label_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    row
                    for tree in zip(batch["members"], batch["spread"])
                    for row in _build_member_rows(*tree, percent)
                ]
                yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)

        postings = trees.mapInArrow(_tree_shingles, "tree long, shingle long")
        frequencies = self._work.store(
            postings.groupBy("shingle").count().where("count > 1")
        )
        shared_by_tree = postings.join(
            broadcast_if_small(frequencies), "shingle"
        ).groupBy("tree")
        frequency_lists = shared_by_tree.agg(
            F.sort_array(F.collect_list(F.struct("shingle", "count"))).alias("spread")
        )
        return trees.join(frequency_lists.hint("merge"), "tree", "left").mapInArrow(
            label_members, from_arrow_schema(_MEMBER_SCHEMA)
        )

    def _link_to_hubs(self, members: DataFrame) -> DataFrame:
        """Return at most one edge per label `a`, to the label `b` of the hub with the most prefix matches."""
        entries = _explode_prefixes(members, "node", "label")
        hubs = entries.groupBy("shingle").agg(
            F.min(F.struct("position", "node", "label", "size", "rest")).alias("hub")
        )
        candidates = entries.join(
            broadcast_if_small(self._work.store(hubs)), "shingle"
        ).where("label != hub.label")
        candidates = candidates.where(
            meets_jaccard_threshold(
                F.least("rest", "hub.rest"),
                F.col("size"),
                F.col("hub.size"),
                self._percent,
            )
        )
        votes = candidates.groupBy("label", F.col("hub.node").alias("host")).agg(
            F.count("*").alias("votes"), F.min_by("node", "position").alias("guest")
        )
        pairs = (
            votes.groupBy("label")
            .agg(F.max(F.struct("votes", "host", "guest")).alias("best"))
            .select("best.*")
        )
        leaves = members.selectExpr(
            "node AS tree", "array(struct(label, shingles)) AS members"
        )
        return self._traverse(pairs, leaves)

    def _link_across(self, members: DataFrame) -> DataFrame:
        """Return edges connecting all labels with similar sets. Only large components get dedicated trees."""
        large_components = (
            members.groupBy("label")
            .agg(self._weight().alias("weight"))
            .where("weight > 0.25")
        )
        members = members.join(
            broadcast_if_small(self._work.store(large_components)), "label", "left"
        )
        members = self._assign_trees(
            members.withColumn("anchor", F.expr("IF(weight IS NULL, anchor, label)"))
        )
        owner = F.expr("IF(min(label) = max(label), min(label), tree) AS owner")
        trees = self._work.store(
            _group_sets_by_tree(members, owner, F.sum("size").alias("bulk"))
        )

        bounds = F.min("size").alias("size"), F.max("rest").alias("rest")
        entries = (
            _explode_prefixes(members, "tree").groupBy("shingle", "tree").agg(*bounds)
        )
        pairs = self._pair_trees(
            self._work.store(
                entries.join(broadcast_if_small(trees.drop("members")), "tree")
            )
        )
        self_pairs = trees.where("owner = tree").selectExpr(
            "tree AS host", "tree AS guest"
        )
        return self._traverse(
            pairs.unionByName(self_pairs), trees.select("tree", "members")
        )

    def _pair_trees(self, entries: DataFrame) -> DataFrame:
        """Return pairs of trees with different owners that share a prefix shingle and could reach the threshold.

        Owners are joined before trees, so trees of the same component are never paired. The smaller of two similar
        sets must have enough shingles left to match a set of its own size, which rules out most entries as probes.
        The larger tree is the `host` (build side).
        """
        probes = entries.where(
            meets_jaccard_threshold(
                F.col("rest"), F.col("size"), F.col("size"), self._percent
            )
        )
        owners = broadcast_if_small(
            self._work.store(entries.select("shingle", "owner").distinct())
        )
        probe_owner_pairs = probes.select("shingle", F.struct("*").alias("probe")).join(
            owners, "shingle"
        )
        candidates = probe_owner_pairs.where("owner != probe.owner").join(
            broadcast_if_small(entries), ["shingle", "owner"]
        )
        candidates = candidates.where(
            meets_jaccard_threshold(
                F.least("rest", "probe.rest"),
                F.col("size"),
                F.col("probe.size"),
                self._percent,
            )
        )
        sides = "struct(bulk, tree), struct(probe.bulk, probe.tree)"
        return candidates.selectExpr(
            f"greatest({sides}).tree AS host", f"least({sides}).tree AS guest"
        ).distinct()

    def _traverse(self, pairs: DataFrame, trees: DataFrame) -> DataFrame:
        """Probe each `host` tree with its `guest` trees and return the edges found. Each `host` is shuffled once."""
        percent = self._percent

        def traverse_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_id, build_tree = None, None
            for batch in batches:
                edges = []
                for tree_id, build_members, probe_members in zip(
                    batch["host"].to_pylist(), batch["hosts"], batch["guests"]
                ):
                    if tree_id != current_id:
                        current_id = tree_id
                        build_tree = _build_tree(build_members)
                    probe_tree = _build_tree(probe_members, build_tree.words)
                    for a, b in build_tree.links(probe_tree, percent).items():
                        edges.append(
                            {"a": a, "b": b}
                            if a in probe_tree.labels
                            else {"a": b, "b": a}
                        )
                yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)

        probes = pairs.select("host", "guest").join(
            trees.toDF("guest", "guests").hint("merge"), "guest"
        )
        joined = probes.join(trees.toDF("host", "hosts").hint("merge"), "host")
        return joined.mapInArrow(traverse_pairs, from_arrow_schema(_EDGE_SCHEMA))


def _group_sets_by_tree(sets: DataFrame, *aggregations: Column) -> DataFrame:
    return sets.groupBy("tree").agg(
        F.collect_set(F.struct("label", "shingles")).alias("members"), *aggregations
    )


def _explode_prefixes(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per prefix `shingle`, with its `position` in the ordered set and the suffix length `rest`."""
    entries = members.selectExpr(
        *passthrough_cols, "size", "skipped", "posexplode(prefix) AS (index, shingle)"
    )
    with_position = entries.selectExpr(
        *passthrough_cols, "size", "shingle", "skipped + index AS position"
    )
    return with_position.withColumn("rest", F.col("size") - F.col("position"))


def _unpack_members(members: pa.ListScalar) -> tuple[list[int], list[np.ndarray]]:
    labels = members.values.field("label").to_pylist()
    packed = members.values.field("shingles").to_pylist()
    distinct = dict.fromkeys(zip(labels, packed))
    return [label for label, _ in distinct], [
        np.frombuffer(shingles, np.int64) for _, shingles in distinct
    ]


def _build_tree(
    members: pa.ListScalar, signature_words: int | None = None
) -> SignatureTree:
    return SignatureTree(*_unpack_members(members), signature_words)


def _tree_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            trees = batch.slice(start, 64)
            shingles_per_tree = [
                sorted_distinct(np.concatenate(_unpack_members(members)[1]))
                for members in trees["members"]
            ]
            tree_ids = np.repeat(
                trees["tree"].to_numpy(),
                [len(shingles) for shingles in shingles_per_tree],
            )
            yield pa.record_batch(
                {"tree": tree_ids, "shingle": np.concatenate(shingles_per_tree)}
            )


def _build_member_rows(
    members: pa.ListScalar, frequencies: pa.ListScalar, percent: int
) -> Iterator[dict]:
    """Yield `_MEMBER_SCHEMA` rows for one tree. `frequencies` lists its shared shingles and their tree counts.

    Shingles unique to this tree sort first and cannot match other trees, so they are only counted in `skipped`.
    A set with no shared prefix shingle needs no further comparison. The others get a shared shingle as a new anchor.
    """
    tree = _build_tree(members)
    links = tree.links(tree, percent)
    if not frequencies.is_valid:
        yield from (
            {"node": node, "label": links.get(node, node)}
            for node in tree.labels.tolist()
        )
        return
    shared_shingles = frequencies.values.field("shingle").to_numpy()
    counts = frequencies.values.field("count").to_numpy()
    for node, shingles in zip(tree.labels.tolist(), tree.sets):
        row = {"node": node, "label": links.get(node, node)}
        size = len(shingles)
        indices = np.minimum(
            np.searchsorted(shared_shingles, shingles), len(shared_shingles) - 1
        )
        indices = indices[shared_shingles[indices] == shingles]
        overlap_slack = len(indices) - (percent * size + 99) // 100
        if overlap_slack >= 0:
            prefix = shared_shingles[
                indices[np.argsort(counts[indices], kind="stable")[: overlap_slack + 1]]
            ]
            row |= {
                "size": size,
                "anchor": shared_shingles[indices[0]],
                "shingles": shingles.tobytes(),
            }
            row |= {"skipped": size - len(indices), "prefix": prefix}
        yield row
