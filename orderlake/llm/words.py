"""Split a batch of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import lengths_to_offsets, parent_indices


@dataclass(frozen=True)
class TokenizedWords:
    """Words split on ASCII whitespace and dictionary-encoded, so expensive work runs once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            lengths_to_offsets(counts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        end_text_indices = self.text[width - 1 :]
        return np.flatnonzero(self.text[: len(end_text_indices)] == end_text_indices)
