"""Near-duplicate embedding detection using NN-descent (Dong, Charikar and Li, WWW 2011).

1. Identical vectors are deduplicated into one node. Initial neighbours come from a random projection forest,
   built by sorting only 32-byte sketches. Leaves are contiguous ranges of that order, so their size is bounded.
2. Each iteration compares nodes with their neighbours' neighbours and uses each result to update both endpoints.
   Nodes with similar neighbour lists form a block that fetches each candidate once. A list doubles in length
   when all its entries meet the threshold. The descent converges when an iteration finds no new link.
3. Nodes whose links fill a maximum-length list are flagged `crowded`. `summarise_cluster_links` finds all links
   between them exactly, so the cap on list length loses no links.
4. An audit estimates recall by comparing a sample with all vectors. If it is too low, new trees reseed the graph.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from deedbook.llm import vectors
from deedbook.llm.batches import apply_in_slices
from deedbook.llm.classes import assign_components, connected_components
from deedbook.llm.crowds import summarise_cluster_links
from deedbook.llm.identity import deduplicate_by_id, sample_by_id
from deedbook.llm.vectors import NNDescentConfig
from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import ScratchSpace, materialize

_log = logging.getLogger(__name__)

# Spark orders NaN above infinity, so the array_max check rejects both.
_IS_VALID_VECTOR = """
    label IS NOT NULL AND size(array_compact(vector)) = size(vector)
    AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')
    AND (array_min(vector) != 0 OR array_max(vector) != 0)
"""


def find_similar_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link `embeddings` (integer `vec_id`, `embedding`, `label`) of equal label and dimension by cosine similarity.

    Returns one row per vector: `vec_id`, `n_links` (the number of directly linked vectors), `component_id` (the
    smallest id in its connected component), `kept` (whether `vec_id` equals `component_id`) and the run's
    `audited_recall`. Pairs below the threshold are never linked, nor are vectors that are null, empty, all zero
    or unlabelled, or that contain null or non-finite values. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    df = deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector", "label"),
        "id",
    )
    df = df.selectExpr(
        "id",
        "vector",
        f"IF({_IS_VALID_VECTOR}, concat(size(vector), ':', label), NULL) AS group",
    )
    with ScratchSpace(embeddings.sparkSession, "descent") as scratch:
        points = scratch.store(
            df.where("group IS NOT NULL")
            .groupBy("group", "vector")
            .agg(F.min("id").alias("node"), count("*").alias("copies"))
        )
        summary, recall = _NNDescentSearch(points, descent, scratch).run()
        members = df.join(points.where("copies > 1"), ["group", "vector"], "left")
        components = assign_components(
            members.selectExpr("id", "coalesce(node, id) AS node", "copies"),
            summary,
            scratch,
        )
        result = components.selectExpr(
            "id AS vec_id",
            "n_links",
            "class_id AS component_id",
            "id = class_id AS kept",
        )
        return materialize(
            result.withColumn("audited_recall", lit(recall)), "similar-vectors"
        )


class _NNDescentSearch:
    """A single NN-descent search over stored points.

    The graph is a table of adjacency lists. Each `node` has its nearest neighbours (`others`), their `cosines`,
    its `block`, and flags for whether the last iteration modified the list (`changed`) or added a link (`gained`)
    and whether its links fill a maximum-length list (`crowded`).
    """

    def __init__(
        self, points: DataFrame, descent: NNDescentConfig, scratch: ScratchSpace
    ):
        self._points = points
        self._descent = descent
        self._scratch = scratch
        self._store = scratch.store

    def run(self) -> tuple[DataFrame, float]:
        """Run the search and return the stored link summary and its estimated recall."""
        max_group_size = (
            self._points.groupBy("group").count().agg(F.max("count")).first()[0] or 0
        )
        graph = None
        for attempt in range(self._descent.max_attempts):
            graph = self._descended(
                graph, self._seeds(self._descent.trees_for(max_group_size), attempt)
            )
            summary = self._listed_links(graph)
            saturated = graph.where("crowded")
            summary = self._store(
                summary
                if saturated.isEmpty()
                else summary.union(self._crowded_links(saturated))
            )
            recall = self._audit(summary, attempt)
            if recall >= self._descent.target_recall:
                break
            _log.warning(
                "Attempt %d found %.4f of the links that the audit expects",
                attempt + 1,
                recall,
            )
        return summary, recall

    def _descended(self, graph: DataFrame | None, seeds: DataFrame) -> DataFrame:
        """Merge the seeds into the graph and iterate to convergence, using only nodes that have a neighbour list."""
        active_nodes = (
            seeds.select("node")
            if graph is None
            else seeds.select("node").union(graph.select("node"))
        )
        points = self._store(
            lookup_join(self._points.drop("copies"), active_nodes, ["node"], "semi")
        )
        graph = self._merged(graph, self._compared(seeds, points))
        while not graph.where("gained").isEmpty():
            graph = self._merged(graph, self._compared(graph, points))
        return graph

    def _seeds(self, trees: int, seed: int) -> DataFrame:
        """Build initial, unscored neighbour lists from random projection trees."""
        sketch_fn = partial(vectors.sketch, trees=trees, seed=seed)
        sketch_col = apply_in_slices(
            sketch_fn, "sketch BINARY, codes ARRAY<LONG>", col("vector")
        ).alias("s")
        find_leaf_neighbours = partial(vectors.seed_neighbours, descent=self._descent)
        top_candidates = (
            self._store(
                self._points.select("group", "node", sketch_col).select(
                    "group", "node", "s.*"
                )
            )
            .select(
                "group", "node", "sketch", posexplode("codes").alias("tree", "code")
            )
            .orderBy("tree", "group", "code", "node")
            .mapInArrow(find_leaf_neighbours, "node LONG, other LONG, distance DOUBLE")
            .distinct()
            .withColumn(
                "rank",
                row_number().over(
                    Window.partitionBy("node").orderBy("distance", "other")
                ),
            )
            .where(col("rank") <= self._descent.neighbours)
        )
        adjacency = top_candidates.groupBy("node").agg(
            collect_list("other").alias("others")
        )
        return self._in_blocks(
            adjacency.selectExpr("*", "true AS changed", "false AS crowded")
        )

    def _in_blocks(self, adjacency: DataFrame) -> DataFrame:
        """Store the neighbour lists in blocks, sorted by their MinHash, which similar lists tend to share."""
        min_hash = expr(
            "array_min(transform(array_append(others, node), member -> xxhash64(member)))"
        )
        block_id = expr(f"monotonically_increasing_id() DIV {self._descent.block_size}")
        return self._store(
            adjacency.orderBy(min_hash, "node").withColumn("block", block_id)
        )

    def _compared(self, adjacency: DataFrame, points: DataFrame) -> DataFrame:
        """Compare each block with its one- and two-hop neighbours wherever either neighbour list has changed."""
        query_nodes = adjacency.where("NOT crowded")
        candidates = (
            query_nodes.selectExpr(
                "block", "changed", "explode(array_append(others, node)) AS node"
            )
            .groupBy("block", "node")
            .agg(F.max("changed").alias("asked"))
            .join(adjacency.select("node", "others", "changed"), "node")
            .where("asked OR changed")
            .selectExpr(
                "block", "explode(array_append(others, node)) AS node", "false AS owns"
            )
            .distinct()
        )
        find_nearest = partial(vectors.nearest_candidates, descent=self._descent)
        return (
            candidates.union(query_nodes.selectExpr("block", "node", "true AS owns"))
            .join(points, "node")
            .repartition("block", "group")
            .sortWithinPartitions("block", "group", desc("owns"), "node")
            .mapInArrow(find_nearest, "node LONG, other LONG, cosine DOUBLE")
        )

    def _merged(self, graph: DataFrame | None, new_edges: DataFrame) -> DataFrame:
        """Merge edges in both directions, truncating each list to the first allowed length above its link count."""
        edges = new_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)",
            "cosine",
            "true AS new",
        )
        if graph is not None:
            edges = edges.union(
                graph.selectExpr("node", "inline(arrays_zip(others, cosines))", "false")
            )
        threshold = self._descent.threshold
        max_neighbours = self._descent.max_neighbours
        length_cases = [
            when(col("links") < length, length) for length in self._descent.list_lengths
        ]
        adjacency = (
            edges.groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"), F.min("new").alias("new"))
            .withColumn(
                "rank",
                row_number().over(
                    Window.partitionBy("node").orderBy(desc("cosine"), "other")
                ),
            )
            .where(col("rank") <= max_neighbours)
            .groupBy("node")
            .agg(
                sort_array(
                    collect_list(struct("rank", "other", "cosine", "new"))
                ).alias("entries"),
                count_if(col("cosine") >= threshold).alias("links"),
                F.max(col("new") & (col("cosine") >= threshold)).alias("gained"),
            )
            .withColumn(
                "entries",
                F.slice("entries", 1, coalesce(*length_cases, lit(max_neighbours))),
            )
        )
        flags = (
            "array_max(entries.new) AS changed",
            "gained",
            f"links = {max_neighbours} AS crowded",
        )
        return self._in_blocks(
            adjacency.selectExpr(
                "node", "entries.other AS others", "entries.cosine AS cosines", *flags
            )
        )

    def _listed_links(self, graph: DataFrame) -> DataFrame:
        """Summarise links with at least one non-`crowded` endpoint, whose neighbour list holds all of its links."""
        return (
            graph.where("NOT crowded")
            .selectExpr(
                "node", "inline(arrays_zip(others, cosines)) AS (other, cosine)"
            )
            .where(col("cosine") >= self._descent.threshold)
            .selectExpr("stack(2, node, other, other, node) AS (node, other)")
            .distinct()
            .join(
                self._points.where("copies > 1").selectExpr("node AS other", "copies"),
                "other",
                "left",
            )
            .selectExpr(
                "node", "coalesce(copies, 1) AS partners", "least(node, other) AS root"
            )
        )

    def _crowded_links(self, saturated: DataFrame) -> DataFrame:
        """Summarise all links between `crowded` nodes. Two edges per node are enough to identify their clusters."""
        edges = saturated.selectExpr(
            "node", "explode(array(array_min(others), element_at(others, -1))) AS other"
        )
        edges = edges.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS root"
        )
        members = self._store(
            self._points.join(saturated, "node", "semi")
            .join(
                connected_components(self._store(edges), self._scratch), "node", "left"
            )
            .withColumn("crowd", coalesce("root", "node"))
        )
        return summarise_cluster_links(
            members, self._descent.threshold, self._descent.cell_size, self._scratch
        )

    def _audit(self, summary: DataFrame, seed: int) -> float:
        """Return the mean link recall over a sample of vectors, or 1 if no sampled vector has any true links."""
        queries = sample_by_id(
            self._points, "node", self._descent.audit_queries, seed
        ).toArrow()
        count_expected_links = partial(
            vectors.count_partners, queries=queries, threshold=self._descent.threshold
        )
        found_links = summary.where(col("node").isin(queries["node"].to_pylist()))
        return (
            self._points.mapInArrow(count_expected_links, "node LONG, expected LONG")
            .unionByName(found_links, allowMissingColumns=True)
            .groupBy("node")
            .agg(expr("coalesce(sum(partners), 0) / sum(expected) AS share"))
            .selectExpr("coalesce(avg(share), 1D)")
            .first()[0]
        )
