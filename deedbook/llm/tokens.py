"""Encode text with a `tokenizers` file into a binary column of little-endian uint32 token ids."""

from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer, pre_tokenizers

from deedbook.llm.batches import SLICE_SIZE, apply_in_slices, sanitise_text
from deedbook.llm.ragged import Ragged
from deedbook.llm.words import Words

ID_BYTES = 4

_ID_LIST_TYPE = pa.list_(pa.uint32())
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
_LATIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
_LATIN_STEM_PATTERN = "^[a-zß-öø-ÿ]+$"
_MAX_CACHE_BYTES = 16 << 20
# Covers every way that whitespace, case or trailing punctuation could change a word's token ids.
_PROBE_TEXT = " The  QUICK,\tbrown fox.\r\n\nÉté déjà!! Größe? niño### it's 1,250 (e.g.) 语言 end: a\x0bb\x0cc"


def token_ids(text: Column | str, tokenizer_file: str) -> Column:
    """Encode text as token ids, without truncating or adding special tokens. Null is treated as empty text."""
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    return apply_in_slices(
        encoder.encode, "BINARY", sanitise_text(text), 3 * SLICE_SIZE
    )


class _Encoder:
    """Caches token ids per distinct word if the tokenizer ignores case and whitespace; otherwise encodes full texts."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _ID_LIST_TYPE)}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._by_words(texts)
            if self._is_wordwise
            else Ragged.of_lists(self._as_given(texts))
        ).to_binary()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        return self._by_words(probe).to_lists() == self._as_given(probe)

    def _as_given(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()],
            _ID_LIST_TYPE,
        )

    def _by_words(self, texts: pa.Array) -> Ragged:
        words = Words.of_texts(texts).respelt(_split_trailing_punctuation)
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known = self._known.filter(
                pc.is_in(self._known["word"], words.vocabulary)
            )
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words.vocabulary))
        cache_misses = words.vocabulary.filter(
            pc.invert(pc.is_in(words.vocabulary, cache_hits["word"]))
        )
        is_stem = pc.match_substring_regex(cache_misses, _LATIN_STEM_PATTERN)
        stems = cache_misses.filter(is_stem)
        other_words = cache_misses.filter(pc.invert(is_stem))
        ids = pa.concat_arrays([self._merged(stems), self._as_given(other_words)])
        new_entries = pa.table(
            {"word": pa.concat_arrays([stems, other_words]), "ids": ids}
        )
        self._known, lookup = pa.concat_tables(
            [self._known, new_entries]
        ), pa.concat_tables([cache_hits, new_entries])
        ids_by_word = lookup["ids"].take(pc.index_in(words.vocabulary, lookup["word"]))
        return words.texts.expanded(Ragged.of_lists(ids_by_word.combine_chunks()))

    def _merged(self, stems: pa.Array) -> pa.Array:
        """Encode lowercase Latin words directly. They need no normalising or splitting, which dominate the cost."""
        pre_tokenize = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        byte_level_table = [
            chr(code) if code < 128 else pre_tokenize(chr(code))[0][0]
            for code in range(256)
        ]
        byte_level_text = " ".join(stems.to_numpy(zero_copy_only=False)).translate(
            byte_level_table
        )
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [
                [token.id for token in tokenize(stem)]
                for stem in byte_level_text.split()
            ],
            _ID_LIST_TYPE,
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Lowercase Latin words and split off their trailing punctuation, leaving other words unchanged."""
    stems = pc.utf8_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION))
    punctuation = pc.utf8_ltrim(
        words, "".join(filter(str.isalpha, map(chr, range(256))))
    )
    is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
    return pc.if_else(
        is_latin, pc.binary_join_element_wise(stems, punctuation, " "), words
    )
