"""Tests for SentencePiece encoding and decoding against brute force and the SentencePiece library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from deedbook.llm import corpus, queries
from deedbook.llm.trie import DoubleArrayTrie
from deedbook.llm.unigram import BYTE, Piece, UnigramTokenizer, read_pieces
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_prose,
    query_corpus,
    make_corpus_df,
)

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=BYTE) for byte in range(256)]


@pytest.fixture(scope="module")
def model_file():
    return corpus.resolve_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def tokenizer(model_file):
    return UnigramTokenizer(read_pieces(model_file))


@settings(deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.binary(max_size=20))
def test_trie_finds_every_key_at_every_position(keys, noise):
    values = {key: i for i, key in enumerate(keys)}
    text = noise + b"".join(keys)
    starts = np.arange(len(text))
    actual = DoubleArrayTrie.of(values).matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    expected = {
        (start, start + len(key), values[key])
        for key in keys
        for start in starts
        if text.startswith(key, start)
    }
    assert {match for matches in actual for match in zip(*matches)} == expected


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.text("abé▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("abé ", min_size=1),
)
def test_selects_highest_scoring_segmentation(multi_char_scores, text):
    scores, text = dict.fromkeys("abé▁", -4) | multi_char_scores, text * 12
    pieces = [*(Piece(*entry) for entry in scores.items()), *BYTE_PIECES]
    normalized = f" {text}".replace(" ", "▁")
    best_scores = [0]
    for end in range(1, len(normalized) + 1):
        best_scores.append(
            max(
                best_scores[end - len(piece)] + scores[piece]
                for piece in scores
                if normalized.endswith(piece, 0, end)
            )
        )
    segmentation = [
        pieces[piece_id]
        for piece_id in UnigramTokenizer(pieces)._encode(pa.array([text])).values
    ]
    assert "".join(piece.text for piece in segmentation) == normalized
    assert sum(piece.score for piece in segmentation) == best_scores[-1]


def test_unigram_ids_match_sentencepiece(spark, model_file, tmp_path):
    model = model_format.ModelProto.FromString(
        SentencePieceProcessor(model_file).serialized_model_proto()
    )
    model.trainer_spec.model_type = model_format.TrainerSpec.UNIGRAM
    for proto_piece, piece in zip(model.pieces, read_pieces(model_file)):
        proto_piece.score = piece.score
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = [
        make_prose(seed, 12, lang) for lang in SYLLABLES for seed in range(30)
    ] + EDGE_CASE_TEXTS[1:-1]
    encoded_df = make_corpus_df(spark, "documents", enumerate(texts)).select(
        UnigramTokenizer(read_pieces(path)).encode("text")
    )
    processor = SentencePieceProcessor(str(path))
    # Ignore order: SentencePiece sums scores in single precision, so rounding can reorder the same pieces.
    assert [sorted(ids) for (ids,) in collect_rows(encoded_df)] == list(
        map(sorted, processor.encode(texts))
    )


def test_edge_case_and_long_texts_round_trip(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(1) * 5000,
        "a" * 100_000,
        " " * 5000,
    ]
    decoded_df = make_corpus_df(spark, "documents", enumerate(texts)).select(
        tokenizer.decode(tokenizer.encode("text"))
    )
    assert collect_rows(decoded_df) == [(text or "",) for text in texts]


def test_decodes_null_special_and_invalid_ids(spark, tokenizer, model_file):
    hello_ids = SentencePieceProcessor(model_file).encode("Hello")
    ids_by_text = {
        "": None,
        "Hello": [1, *hello_ids, 2],
        " ⁇  ⁇  ⁇  ⁇ ": [0, None, -1, 10**6],
        "�": [3 + 0xFF],
    }
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in ids_by_text.values()], "ids ARRAY<INT>"
    )
    assert collect_rows(encoded_df.select(tokenizer.decode("ids"))) == [
        (text,) for text in ids_by_text
    ]


def test_sentencepiece_decodes_encoded_sample_documents(
    spark, small_sample_data, model_file
):
    processor = SentencePieceProcessor(model_file)
    encoded_rows = queries.sentence_pieces(spark, small_sample_data).collect()
    texts = dict(
        query_corpus(
            "SELECT doc_id, coalesce(text, '') FROM documents", small_sample_data
        )
    )
    assert {row.doc_id: processor.decode(row.ids) for row in encoded_rows} == texts
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded_rows)


def test_rejects_vocabulary_with_missing_byte_pieces():
    with pytest.raises(ValueError, match="byte fallback"):
        UnigramTokenizer([Piece("a"), *BYTE_PIECES[1:]])
