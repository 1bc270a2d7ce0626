"""Tokenize Arrow batches of text with the ``tokenizers`` library.

Throughout this package, a text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
Spark shuffles and hashes it as opaque bytes, and a trainer reads it with ``numpy.frombuffer``.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlake.llm.arrays import binary_array, flat_bytes, mix64, lengths_to_offsets

TOKEN_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 96 << 20
_WORDS_PER_CALL = 512

# Non-ASCII whitespace code points, and the last two UTF-8 bytes of each as an integer.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:]) for code_point in _UNICODE_SPACES
]
# Synthetic text covering the cases where tokenizers merge or normalize across a word boundary.
_PROBE_TEXT = (
    "It's  one of the 12 345, a.b,c.\n\nÉté \n Σας.\r\n\tx  (y) \xa0 é \u0301z...\n"
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file (a few megabytes at most) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder for a JSON definition. The encoder and its word cache are reused across tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Caching wrapper that produces the same ids as the tokenizer, treating special tokens as ordinary text.

    Most words in a corpus recur, so texts are split at word boundaries and only cache misses are tokenized. This is
    exact for tokenizers that never merge across those boundaries. Others are detected with a probe text and fall back
    to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._known: list[pa.RecordBatch] = []
        probe = pa.array([_PROBE_TEXT])
        self.works_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = (
            self._by_word(texts) if self.works_by_word else self._by_text(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(token_ids) for token_ids in ids])
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flat_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = flat_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing and caching any that are not yet cached.

        Entries are looked up by hash, then compared byte for byte to rule out collisions.
        """
        hashes = _hashes(words)
        missing = np.argsort(hashes)
        hit_indices = []
        ids = []
        for segment in self._known:
            cached_hashes = segment["hash"].to_numpy()
            positions = np.minimum(
                np.searchsorted(cached_hashes, hashes[missing]), len(segment) - 1
            )
            hits = np.flatnonzero(cached_hashes[positions] == hashes[missing])
            hits = hits[
                np.asarray(
                    pc.equal(
                        segment["word"].take(positions[hits]), words.take(missing[hits])
                    )
                )
            ]
            hit_indices.append(missing[hits])
            ids.append(segment["ids"].take(positions[hits]))
            missing = np.delete(missing, hits)
        uncached = words.take(missing)
        chunks = [
            self._tokenize(uncached.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        ids.append(pa.chunked_array(chunks, pa.large_binary()).combine_chunks())
        if chunks:
            self._remember(
                pa.record_batch(
                    {"hash": hashes[missing], "word": uncached, "ids": ids[-1]}
                )
            )
        order = np.empty(len(words), np.intp)
        order[np.concatenate([*hit_indices, missing])] = np.arange(len(words))
        return pa.concat_arrays(ids).take(order)

    def _remember(self, batch: pa.RecordBatch) -> None:
        """Add a segment to the word cache, evicting the oldest segments when the size limit is exceeded.

        Segments of similar size are merged so that lookups have few to search.
        """
        cache = self._known
        while (
            cache
            and len(cache[-1]) <= 2 * len(batch)
            and cache[-1].nbytes + batch.nbytes <= REMEMBERED_BYTES / 4
        ):
            batch = pa.concat_batches([cache.pop(), batch])
        cache.append(batch.take(np.argsort(batch["hash"].to_numpy(), kind="stable")))
        while sum(segment.nbytes for segment in cache) > REMEMBERED_BYTES:
            del cache[0]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return binary_array(np.array(encoding.ids, TOKEN_DTYPE), offsets)


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word using its length and up to eight bytes each from its start, middle and end."""
    data, offsets = flat_bytes(words)
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    lengths = np.diff(offsets)
    hashes = lengths.astype(np.uint64)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    for i in range(3):
        hashes = mix64(hashes) + (
            uint64_view[offsets[:-1] + np.maximum(lengths - 8, 0) * i // 2]
            << excess_bits
        )
    return hashes


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces or newlines after a word, and commas or periods after a-z."""
    tail = data[1:]
    candidates = 1 + np.flatnonzero(
        (tail == ord(" "))
        | (tail == ord("\n"))
        | (tail == ord(","))
        | (tail == ord("."))
    )
    prev = data[candidates - 1]
    ends_word = (prev > ord(" ")) & ~np.isin(
        data[candidates - 2].astype(np.uint16) << 8 | prev, _UNICODE_SPACE_SUFFIXES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= ord(" "), ends_word, (prev >= ord("a")) & (prev <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
