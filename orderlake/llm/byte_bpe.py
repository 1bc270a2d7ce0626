"""Byte-level BPE: encode text to token ids with character offsets, and decode ids losslessly to bytes.

The vocabulary is a rank file: one line per token with its Base64-encoded bytes and its rank, which is also its id.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from orderlake.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    struct_array,
)
from orderlake.llm.corpus import sanitize_text
from orderlake.llm.tasks import Columns, add_columns
from orderlake.llm.tokenizing import TOKEN_DTYPE, encoder_for

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer operates on characters. Printable Latin-1 bytes map to themselves, the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    with_offsets: bool = True,
) -> DataFrame:
    """Tokenize the full ``text`` and add ``ids`` and ``n_tokens``. Null or empty text produces no tokens.

    Merges apply within each match of ``pattern``, and there are no special tokens. ``offsets`` holds the code point
    range (``start``, ``end``) of each token, so tokens that split a character all include it in their range.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_from_ranks(ranks_path, pattern)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = encoder_for(definition.value).encode(texts)
        columns = [binary_array(ids, offsets), np.diff(offsets)]
        if with_offsets:
            columns.append(
                _character_offsets(_token_bytes(definition.value), ids, offsets)
            )
        return columns

    schema = "ids binary, n_tokens long" + (
        ", offsets array<struct<start: int, end: int>>" if with_offsets else ""
    )
    return add_columns(docs, encode_batch, schema, sanitize_text())


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` and add ``decoded`` (the exact bytes) and ``decoded_text``. Null ids produce empty values.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are preserved. If the ids start
    or end mid-character, the text contains U+FFFD, but the bytes can still be concatenated with those of the
    adjacent ids. Out-of-vocabulary ids, such as an EOS token, decode to no bytes.
    """
    definition = encoded_df.sparkSession.sparkContext.broadcast(
        tokenizer_from_ranks(ranks_path, SPLIT_PATTERN)
    )

    def decode_batch(ids: pa.Array) -> Columns:
        data, offsets = flat_bytes(ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("ids must hold whole 32-bit integers.")
        return [
            _concat_token_bytes(
                _token_bytes(definition.value),
                data.view(TOKEN_DTYPE),
                offsets // TOKEN_DTYPE.itemsize,
            )
        ]

    return _with_decoded_text(
        add_columns(
            encoded_df, decode_batch, "decoded binary", coalesce("ids", lit(b""))
        )
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode (without offsets) and decode in a single Python pass, for verifying that a vocabulary is lossless."""
    definition = docs.sparkSession.sparkContext.broadcast(
        tokenizer_from_ranks(ranks_path, pattern)
    )

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids, offsets = encoder_for(definition.value).encode(texts)
        return (
            binary_array(ids, offsets),
            np.diff(offsets),
            _concat_token_bytes(_token_bytes(definition.value), ids, offsets),
        )

    return _with_decoded_text(
        add_columns(
            docs,
            round_trip_batch,
            "ids binary, n_tokens long, decoded binary",
            sanitize_text(),
        )
    )


def tokenizer_from_ranks(ranks_path: str, pattern: str) -> str:
    """Build the JSON definition of a tokenizer that always merges the adjacent pair whose bytes rank lowest."""
    fields = Path(ranks_path).read_bytes().split()
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


@lru_cache(maxsize=1)
def _token_bytes(definition: str) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for out-of-vocabulary ids."""
    vocabulary = encoder_for(definition).tokenizer.get_vocab()
    table = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        table[token_id] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(table, pa.large_binary())


def _concat_token_bytes(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    data, token_offsets = flat_bytes(
        token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
    )
    return binary_array(data, token_offsets[offsets])


def _character_offsets(
    token_bytes: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    data, token_offsets = flat_bytes(token_bytes.take(ids))
    cumulative_chars = lengths_to_offsets((data & 0xC0) != 0x80)
    text_start = cumulative_chars[token_offsets[offsets]][parent_indices(offsets)]
    starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - text_start
    return list_array(
        struct_array(
            start=starts, end=cumulative_chars[token_offsets[1:]] - text_start
        ),
        offsets,
    )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded_text", make_valid_utf8(col("decoded").cast("string")))
