"""Exact deduplication using chunk-based fingerprints.

Texts are split into content-defined chunks, and each distinct chunk gets an identifier. A text's *fingerprint* is
the ordered list of its chunk identifiers, about 1/70 of its size. Texts are equal if and only if their
fingerprints are. Identifiers are digests checked for collisions: chunks are deduplicated within each task, then
shuffled once to verify byte for byte that no two distinct chunks share a digest. Full texts are never shuffled.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, posexplode, row_number

from deedbook.llm.batches import apply_in_slices, make_struct_array
from deedbook.llm.chunking import find_chunk_boundaries
from deedbook.llm.identity import deduplicate_by_id
from deedbook.llm.ragged import Ragged
from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import ScratchSpace, materialize


def find_exact_duplicates(
    documents: DataFrame, fold_case: bool = True, digest_bytes: int = 16
) -> DataFrame:
    """Group `documents` (`doc_id`, `text`) by their full text, with A-Z lower-cased if `fold_case`.

    Returns one row per document: `doc_id`, `keep_id` (the largest id with that text), `group_size`, `kept` and
    the `text_sha256` of the normalised text. Null text is treated as empty. Rows with a null id are dropped, rows
    sharing an id count as one document, other columns are ignored, and empty input gives empty output. The result
    is exact for any `digest_bytes` up to 16; smaller values give shorter fingerprints but more collisions to resolve.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id")
    content = coalesce("text", lit("")).cast("binary")
    options = {"fold_case": fold_case, "digest_bytes": digest_bytes}
    chunks = apply_in_slices(
        partial(_chunk_texts, **options),
        "ARRAY<STRUCT<digest BINARY, chunk BINARY>>",
        content,
    )
    fingerprint = apply_in_slices(
        partial(_fingerprint_texts, **options),
        "digests BINARY, text_sha256 STRING",
        content,
    )

    with ScratchSpace(documents.sparkSession, "recipes") as scratch:
        occurrences = texts.select("doc_id", chunks.alias("chunks")).select(
            "doc_id", posexplode("chunks")
        )
        fingerprints = texts.select("doc_id", fingerprint.alias("recipe")).select(
            "doc_id", "recipe.*"
        )
        fingerprints = scratch.store(
            _verified(
                fingerprints, occurrences.select("doc_id", "pos", "col.*"), scratch
            )
        )
        duplicate_groups = scratch.store(
            fingerprints.groupBy("digests", "variants")
            .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
            .where("group_size > 1")
        )
        decisions = fingerprints.join(
            duplicate_groups, ["digests", "variants"], "left"
        ).selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keep_id = doc_id, true) AS kept",
            "text_sha256",
        )
        return materialize(decisions, "exact-copies")


def drop_exact_duplicates(documents: DataFrame, fold_case: bool = True) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns."""
    documents = deduplicate_by_id(documents, "doc_id")
    dropped_ids = (
        find_exact_duplicates(documents, fold_case).where("NOT kept").select("doc_id")
    )
    return lookup_join(documents, dropped_ids, ["doc_id"], "anti")


def _verified(
    fingerprints: DataFrame, occurrences: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Resolve hash collisions by adding `variants`, which lists in order the chunk each colliding digest refers to."""
    colliding_digests = scratch.store(
        occurrences.select("digest", "chunk")
        .distinct()
        .groupBy("digest")
        .count()
        .where("count > 1")
        .select("digest")
    )
    if colliding_digests.isEmpty():
        return fingerprints.withColumn("variants", lit(""))
    colliding_chunks = scratch.store(
        lookup_join(occurrences, colliding_digests, ["digest"], "semi")
    )
    variant = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    chunk_variants = scratch.store(
        colliding_chunks.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )
    doc_variants = (
        colliding_chunks.join(chunk_variants, ["digest", "chunk"])
        .groupBy("doc_id")
        .agg(
            expr(
                "string(sort_array(collect_list(struct(pos, variant))).variant)"
            ).alias("variants")
        )
    )
    return fingerprints.join(doc_variants, "doc_id", "left").fillna({"variants": ""})


def _normalise_and_chunk(
    texts: pa.Array, fold_case: bool, digest_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Return the normalised texts and, for each text, a list of its chunks with their digests."""
    if fold_case:
        texts = pc.ascii_lower(texts.view(pa.string())).view(pa.binary())
    data = Ragged.of_bytes(texts)
    boundaries = find_chunk_boundaries(data)
    chunks = Ragged(data.values, boundaries).to_binary()
    digests = [
        xxhash.xxh3_128_digest(chunk)[:digest_bytes]
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]
    entries = make_struct_array(digest=pa.array(digests, pa.binary()), chunk=chunks)
    return texts, pa.ListArray.from_arrays(
        np.searchsorted(boundaries, data.offsets).astype(np.int32), entries
    )


def _chunk_texts(texts: pa.Array, fold_case: bool, digest_bytes: int) -> pa.Array:
    return _normalise_and_chunk(texts, fold_case, digest_bytes)[1]


def _fingerprint_texts(texts: pa.Array, fold_case: bool, digest_bytes: int) -> pa.Array:
    texts, chunks = _normalise_and_chunk(texts, fold_case, digest_bytes)
    digests = Ragged.of_bytes(chunks.values.field("digest"))
    checksums = [
        hashlib.sha256(text).hexdigest()
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    fingerprints = Ragged(digests.values, digests.offsets[chunks.offsets.to_numpy()])
    return make_struct_array(
        digests=fingerprints.to_binary(), text_sha256=pa.array(checksums, pa.string())
    )
