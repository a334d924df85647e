"""A self-join of documents on the Jaccard similarity of their word n-grams, by MinHash banding.

1. Documents with the same words become one node, and nodes are shuffled on their band hashes. Those that share
   no bucket with another are done, and their texts never move.
2. The pairs of the others are divided among tiles of bounded size.
3. A task takes the texts of one tile, verifies every pair that shares a band on the full n-gram sets, and
   returns a link summary.

Pairs are thus never listed, shuffled or capped. Counting the links within a crowd of different near copies
takes time in proportion to their pairs, spread over many tasks. Finding only the class of a crowd whose members
are mostly linked to each other takes time in proportion to its size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, expr

from deedbook.llm.batches import apply_in_slices, make_struct_array, sanitise_text
from deedbook.llm.buckets import find_shared_buckets
from deedbook.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    connected_components,
    summarise_links,
)
from deedbook.llm.identity import deduplicate_by_id
from deedbook.llm.minhash import Banding, jaccard_similarity, hash_word_ngrams
from deedbook.llm.ragged import Ragged
from deedbook.llm.tiles import (
    build_hot_anchor_tiles,
    assign_cells,
    meeting_tiles,
    find_candidate_pairs,
)
from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import ScratchSpace, materialize


def find_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    gram_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 128,
    count_links: bool = True,
    cell_nodes: int = 1024,
) -> DataFrame:
    """Link the `documents` (integer `doc_id`, `text`) whose similarity is at least `threshold`.

    Gives one row for each document: `doc_id`, `class_id` (the smallest id that its links reach), with
    `count_links` its `n_links` (the other documents linked directly), and `kept` (whether it is the first of its
    class). No link is below the threshold. One exactly at it is found with a chance of `recall`, and closer ones
    more surely.

    Words are in lower case and parted by white space; a text of fewer than `gram_words` is one n-gram. Null
    text and text without words link with nothing. Rows without an id are left out, rows that share one are one
    document, other columns are ignored, and no rows give no rows. `cell_nodes` does not change the result.
    """
    sign = partial(
        _compute_signatures,
        gram_words=gram_words,
        banding=Banding.for_recall(threshold, recall, max_hashes),
    )
    signature = apply_in_slices(
        sign, "digest BINARY, bands ARRAY<LONG>, bytes LONG", sanitise_text("text")
    )
    texts = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS node", "text"), "node"
    )

    with ScratchSpace(documents.sparkSession, "similar") as scratch:
        signed = scratch.store(
            texts.select(col("node").alias("id"), signature.alias("s")).select(
                "id", "s.*"
            )
        )
        nodes = scratch.store(
            signed.where("digest IS NOT NULL")
            .groupBy("digest", "bands")
            .agg(
                F.min("id").alias("node"),
                count("*").alias("copies"),
                F.max("bytes").alias("bytes"),
            )
        )
        summary = _SimilarityLinker(
            texts, threshold, gram_words, cell_nodes, scratch
        ).links(nodes, count_links)
        repeated = nodes.where("copies > 1").select("digest", "node", "copies")
        members = signed.join(repeated, "digest", "left").selectExpr(
            "id", "coalesce(node, id) AS node", "copies"
        )
        columns = [
            "id AS doc_id",
            "class_id",
            *(["n_links"] if count_links else []),
            "id = class_id AS kept",
        ]
        return materialize(
            assign_components(members, summary, scratch).selectExpr(*columns), "classes"
        )


def drop_similar_documents(documents: DataFrame, **options) -> DataFrame:
    """The first document of each class of `find_similar_documents`, with all its columns."""
    documents = deduplicate_by_id(documents, "doc_id")
    dropped = (
        find_similar_documents(documents, count_links=False, **options)
        .where("NOT kept")
        .select("doc_id")
    )
    return lookup_join(documents, dropped, ["doc_id"], "anti")


class _SimilarityLinker:
    """Finds the links between nodes, fetching their `texts` as it needs them."""

    def __init__(
        self,
        texts: DataFrame,
        threshold: float,
        gram_words: int,
        cell_nodes: int,
        scratch: ScratchSpace,
    ):
        self._texts = texts
        self._threshold = threshold
        self._gram_words = gram_words
        self._cell_nodes = cell_nodes
        self._scratch = scratch

    def links(self, nodes: DataFrame, complete: bool) -> DataFrame:
        """The stored link summary. Unless it must be `complete`, it lacks links that join no two classes."""
        scratch = self._scratch
        met = find_shared_buckets(
            nodes, self._grams_of, self._threshold, self._cell_nodes, scratch
        )
        anchored = scratch.store(met.join(nodes.drop("digest"), "node"))
        placed = assign_cells(anchored, self._cell_nodes, scratch).selectExpr(
            "*", "bigint(NULL) AS root"
        )
        if complete or placed.where("cells > 1").isEmpty():
            return self._verified(placed, meeting_tiles(placed, scratch))

        # Comparing each cell of a crowd with one other puts most of it in one class, which needs no more work.
        early = self._verified(placed, build_hot_anchor_tiles(placed))
        roots = connected_components(
            early.where("node != root").select("node", "root"), scratch
        )
        by_class = expr("IF(root IS NULL, anchor, xxhash64(root, 'class'))")
        anchored = scratch.store(
            anchored.join(roots, "node", "left").withColumn("anchor", by_class)
        )
        placed = assign_cells(anchored, self._cell_nodes, scratch)
        return early.union(self._verified(placed, meeting_tiles(placed, scratch)))

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        return lookup_join(
            self._texts, nodes.select("node"), ["node"], "semi"
        ).withColumn("text", sanitise_text("text"))

    def _grams_of(self, nodes: DataFrame) -> DataFrame:
        grams = apply_in_slices(
            partial(_compute_ngram_lists, gram_words=self._gram_words),
            "ARRAY<LONG>",
            col("text"),
        )
        return self._texts_of(nodes).select(
            "node", array_distinct(grams).alias("grams")
        )

    def _verified(self, placed: DataFrame, wanted_tiles: DataFrame) -> DataFrame:
        threshold = self._threshold
        gram_words = self._gram_words

        def verify(tile: pa.Table) -> pa.Table:
            bands = (
                tile["bands"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(tile), -1)
            )
            left, right = find_candidate_pairs(tile, bands)
            linked = (
                jaccard_similarity(
                    hash_word_ngrams(tile["text"].combine_chunks(), gram_words),
                    left,
                    right,
                )
                >= threshold
            )
            return summarise_links(tile, left[linked], right[linked])

        places = placed.select("cell", "node", "copies", "bands").join(
            self._scratch.store(wanted_tiles), "cell"
        )
        tiled = self._texts_of(placed).join(places, "node").groupBy("host", "batch")
        return self._scratch.store(tiled.applyInArrow(verify, LINK_SUMMARY_SCHEMA))


def _compute_ngram_lists(texts: pa.Array, gram_words: int) -> pa.Array:
    grams = hash_word_ngrams(texts, gram_words)
    return grams.holding(grams.values.view(np.int64)).to_lists()


def _compute_signatures(texts: pa.Array, gram_words: int, banding: Banding) -> pa.Array:
    grams = hash_word_ngrams(texts, gram_words)
    sequences = grams.to_binary().to_numpy(zero_copy_only=False)
    digests = pa.array(
        [xxhash.xxh3_128_digest(hashes) if hashes else None for hashes in sequences],
        pa.binary(),
    )
    bands = Ragged(
        banding.band_hashes(grams).ravel(), np.arange(len(texts) + 1) * banding.bands
    )
    return make_struct_array(
        digest=digests, bands=bands.to_lists(), bytes=Ragged.of_bytes(texts).sizes
    )
