"""Dictionary encoding for a batch of tokenised texts, so that each distinct word is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

from deedbook.llm.ragged import Ragged, sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """A batch's `vocabulary` of distinct words, with each of its `texts` stored as vocabulary indices."""

    vocabulary: pa.Array
    texts: Ragged

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> "Words":
        """Dictionary-encode already tokenised texts, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        texts = Ragged(
            encoded.indices.to_numpy(),
            sizes_to_offsets(token_lists.value_lengths().to_numpy()),
        )
        empty_index = encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            texts if empty_index < 0 else texts.where(texts.values != empty_index),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace. The input must not contain nulls."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def respelt(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Replace each word with the zero or more words that `transform` maps it to."""
        replacements = Words.of_texts(transform(self.vocabulary))
        return Words(replacements.vocabulary, self.texts.expanded(replacements.texts))
