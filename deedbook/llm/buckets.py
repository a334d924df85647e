"""Assign nodes to MinHash candidate buckets, pruning oversized buckets without losing similar pairs.

Boilerplate shared by many documents sends a fixed fraction of them to the same buckets even when they are not
similar, so candidate pairs would grow quadratically with the corpus. Prefix filtering (Chaudhuri, Ganti and
Kaushik, ICDE 2006) prunes them with no false negatives: with n-grams ordered by ascending frequency, two sets that
reach the threshold must share an n-gram in their prefixes. Nodes in oversized buckets are therefore re-bucketed by
prefix n-gram. Only nodes made up almost entirely of common n-grams, as in a large cluster of near duplicates, stay
in their oversized buckets.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deedbook.operators.joins import build_hot_key_predicate
from deedbook.operators.reshape import union_by_name
from deedbook.runtime.workspace import ScratchSpace
from deedbook.settings import IntSetting

# An n-gram is common if it occurs in more than this many nodes of oversized buckets.
_MAX_DOC_FREQUENCY = 256
# N-grams whose document frequency, estimated from a sample, exceeds this are dropped before the shuffle.
HOT_NGRAM_DOC_FREQUENCY = IntSetting("spark.deedbook.hotGramHolders", 1024)


def find_shared_buckets(
    nodes: DataFrame,
    get_ngrams: Callable[[DataFrame], DataFrame],
    threshold: float,
    max_bucket_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each `node` that shares a bucket with another, along with its shared `buckets` and its `anchor`.

    The anchor is the minimum node hash across those buckets, so nearly all nodes in a group of near duplicates get
    the same one. `get_ngrams` returns the distinct `grams` of the nodes in buckets larger than `max_bucket_size`.
    """
    entries = nodes.select("node", explode("bands").alias("bucket"))
    buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("holders"), _min_node_hash())
        .where("holders > 1")
    )
    memberships = scratch.store(entries.join(scratch.store(buckets), "bucket"))
    is_oversized = col("holders") > max_bucket_size
    if not memberships.where(is_oversized).isEmpty():
        ngrams = scratch.store(
            get_ngrams(
                scratch.store(memberships.where(is_oversized).select("node").distinct())
            )
        )
        prefixes = scratch.store(
            _build_rare_ngram_prefixes(
                ngrams, threshold, min(max_bucket_size, _MAX_DOC_FREQUENCY)
            )
        )
        retained = memberships.where(is_oversized).join(
            prefixes.where("is_whole"), "node", "anti"
        )
        memberships = union_by_name(
            [
                memberships.where(~is_oversized),
                retained,
                prefixes.select("node", inline("shared")),
            ]
        )
    return memberships.groupBy("node").agg(
        F.min("anchor").alias("anchor"), collect_list("bucket").alias("buckets")
    )


def _build_rare_ngram_prefixes(
    ngrams: DataFrame, threshold: float, max_doc_frequency: int
) -> DataFrame:
    """Return the `shared` prefix n-grams of each node with rare n-grams; `is_whole` means all its prefix is rare."""
    entries = ngrams.selectExpr(
        "node", "size(grams) AS size", "explode(grams) AS bucket"
    )
    # The filter is exact for any n-gram ordering, so hot n-grams can be picked by sampling before the shuffle.
    if (
        is_hot := build_hot_key_predicate(entries, ["bucket"], HOT_NGRAM_DOC_FREQUENCY)
    ) is not None:
        entries = entries.where(~is_hot)
    # For the remaining n-grams, each task emits only as many rows as it takes to identify one as common.
    rank = row_number().over(Window.partitionBy("bucket").orderBy("node"))
    rare_ngrams = (
        entries.withColumn("rank", rank)
        .where(col("rank") <= max_doc_frequency + 1)
        .groupBy("bucket")
        .agg(
            collect_list(struct("node", "size")).alias("held_by"),
            count("*").alias("holders"),
            _min_node_hash(),
        )
        .where(col("holders") <= max_doc_frequency)
    )
    shared_ngrams = sort_array(
        collect_list(when(col("holders") > 1, struct("holders", "bucket", "anchor")))
    )
    # N-grams unique to a node sort first and yield no candidates, leaving this many prefix slots for shared ones.
    remaining_slots = (
        col("size") - floor(col("size") * threshold) + 1 - count_if(col("holders") == 1)
    )
    return (
        rare_ngrams.select("holders", "bucket", "anchor", inline("held_by"))
        .groupBy("node", "size")
        .agg(
            shared_ngrams.alias("shared"),
            greatest(remaining_slots, lit(0)).cast("int").alias("room"),
        )
        .selectExpr(
            "node",
            "slice(shared, 1, room) AS shared",
            "room <= size(shared) AS is_whole",
        )
    )


def _min_node_hash() -> Column:
    return F.min(xxhash64("node")).alias("anchor")
