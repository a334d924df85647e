"""Tests for tokenization, chunking and best-fit packing."""

import struct
import zlib
from itertools import batched, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deedbook.llm import corpus, queries
from deedbook.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from deedbook.llm.tokens import token_ids
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_low_quality_text,
    make_prose,
    query_corpus,
    make_corpus_df,
    with_conflicting_columns,
)


def pack_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_document_chunks(documents, capacity):
    tokenizer = Tokenizer.from_file(
        corpus.resolve_tokenizer_path(corpus.PACKING_TOKENIZER_FILE)
    )
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, chunk in enumerate(batched(ids, capacity)):
            yield doc_id, chunk_index, chunk_index * capacity, len(chunk), pack_ids(
                chunk
            )


def get_sequence_lengths(packed_rows) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = []
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id):
        lengths.append(0)
        for piece in pieces:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    return lengths


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_best_fit_matches_exhaustive_bin_search(case):
    capacity, lengths = case
    bin_loads = {}
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max((n for n in bin_loads.values() if n + length <= capacity), default=0)
        )
        bin_loads[bin_id] = offset + length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_best_fit_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="cannot be packed"):
        list(pack_best_fit([length], 8))


@pytest.mark.parametrize(
    "file_name", [corpus.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def test_token_ids_match_reference_tokenizer_on_full_text(spark, file_name):
    code_point_texts = [
        f"A{chr(code_point)}b{chr(code_point)}. {chr(code_point)}"
        for code_point in range(1, 0x2100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *code_point_texts,
        *(make_low_quality_text(seed, lang) for lang in SYLLABLES for seed in range(4)),
    ]
    path = corpus.resolve_tokenizer_path(file_name)
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    actual_df = make_corpus_df(spark, "documents", enumerate(texts)).select(
        token_ids("text", path)
    )
    assert collect_rows(actual_df) == [
        (pack_ids(encoding.ids),) for encoding in expected
    ]


def test_sample_documents_are_chunked_exactly_and_packed_efficiently(
    spark, sample_data
):
    packed_rows = queries.packed_pieces(spark, sample_data).collect()
    expected_chunks = expected_document_chunks(
        query_corpus("SELECT doc_id, text FROM documents", sample_data), 4096
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks],
    )
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) <= 4096
    assert len(lengths) <= 1.01 * sum(lengths) / 4096 + 1


def test_sharded_packing_handles_edge_cases_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        make_prose(0, 9000),
        *[make_prose(1, 9)] * 40,
        *(make_prose(n, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    documents = with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    pieces = tokenize_and_split(
        documents,
        corpus.resolve_tokenizer_path(corpus.PACKING_TOKENIZER_FILE),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_pieces(pieces, capacity=64, shard_pieces=100)
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], expected_document_chunks(enumerate(texts), 64)
    )
    assert max(get_sequence_lengths(packed_rows)) == 64
    assert_same_rows(
        pack_pieces(packed_df.repartition(3), capacity=64, shard_pieces=100),
        packed_rows,
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
