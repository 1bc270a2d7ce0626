import base64
import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from orderlake.llm import byte_bpe, queries
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokenizing import TOKEN_DTYPE, Encoder, get_tokenizer_path
from orderlake.sources.literals import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_records,
)
from tests.support.frames import collect_sorted_rows

RANKS = "byte_bpe_50k.tiktoken"
BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def packed(ids):
    return np.array(ids, TOKEN_DTYPE).tobytes()


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(bytes.split, Path(get_tokenizer_path(RANKS)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def encoder(request):
    return Encoder(Tokenizer.from_file(get_tokenizer_path(request.param)))


@settings(max_examples=300)
@given(
    st.lists(
        st.text("ast' ,.\n\r\t1É\xa0\x85\x1c\u0301\u2003\u3000é🙂", max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert encoder.works_by_word
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr("orderlake.llm.tokenizing.REMEMBERED_BYTES", 1000)
    for text in [generate_text(seed % 3, 100) for seed in range(7)]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )


def test_word_cache_fits_small_memory_budget(monkeypatch):
    monkeypatch.setattr("orderlake.llm.tokenizing.REMEMBERED_BYTES", 60 * 4000)
    encoder = Encoder(Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL)))
    batches = [
        pa.array(["".join(f" w{number}" for number in range(start, 4000, 8))])
        for start in range(8)
    ]
    expected = [encoder.encode(batch)[0].tolist() for batch in batches]
    monkeypatch.setattr(
        encoder,
        "_tokenize",
        lambda words: pytest.fail("A known word was tokenized again."),
    )
    assert [encoder.encode(batch)[0].tolist() for batch in batches] == expected


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        "orderlake.llm.tokenizing._hashes",
        lambda words: np.zeros(len(words), np.uint64),
    )
    encoder = Encoder(Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL)))
    for text in [
        "",
        generate_text(1, 100),
        generate_text(2, 100),
        generate_text(1, 100),
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer)
    assert not encoder.works_by_word
    assert (
        encoder.encode(pa.array(["one,\ntwo."]))[0].tolist()
        == tokenizer.encode("one,\ntwo.").ids
    )


def test_byte_bpe_matches_tiktoken_and_round_trips(spark, by_ranks):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 40_000), EDGE_CASE_TEXTS[5]]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"ids": lit(1), "decoded": lit(2)}
    )
    rows = collect_records(
        byte_bpe.decode(
            byte_bpe.encode(docs_df, get_tokenizer_path(RANKS)),
            get_tokenizer_path(RANKS),
        )
    )
    reference_tokenizer = Tokenizer.from_str(
        byte_bpe.tokenizer_from_ranks(get_tokenizer_path(RANKS), byte_bpe.SPLIT_PATTERN)
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        assert (row["ids"], row["n_tokens"]) == (
            packed(by_ranks(text)),
            len(by_ranks(text)),
        )
        assert (row["decoded"], row["decoded_text"]) == (text.encode(), text)
        assert [
            (span["start"], span["end"]) for span in row["offsets"]
        ] == reference_tokenizer.encode(text).offsets


def test_decode_preserves_bytes_when_ids_split_multibyte_character(spark, by_ranks):
    ids = by_ranks("a語b")
    chunks = [packed(ids[:2]), packed(ids[2:] + [50256, 2**31]), None]
    decoded_df = byte_bpe.decode(
        create_local_dataframe(spark, enumerate(chunks), "doc_id int, ids binary"),
        get_tokenizer_path(RANKS),
    )
    head_row, tail_row, null_row = collect_records(decoded_df)
    assert head_row["decoded"] + tail_row["decoded"] == "a語b".encode()
    assert (
        head_row["decoded_text"],
        tail_row["decoded_text"][-2:],
        null_row["decoded_text"],
    ) == ("a\ufffd", "\ufffdb", "")


def test_round_trip_of_empty_table_returns_no_rows(spark):
    assert (
        byte_bpe.round_trip(
            create_documents_df(spark, []), get_tokenizer_path(RANKS)
        ).collect()
        == []
    )


def test_sample_round_trip_digests_match_tiktoken(
    spark, sample_folder, sample_texts, by_ranks
):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, ids) in enumerate(
            zip(sample_texts, map(by_ranks, sample_texts))
        )
    ]
    assert (
        collect_sorted_rows(queries.round_trip_digests(spark, sample_folder))
        == expected
    )


def test_token_files_can_be_memory_mapped_without_spark(
    spark, tmp_path, library_ids, many_tasks
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(2, 300) * 1100, "last"]
    ids = [None, *range(-3, len(EDGE_CASE_TEXTS) - 4), 50, 50, 60, 2**62]
    output_dir = tmp_path / "two words"
    docs_df = create_documents_df(spark, texts[::-1], ids[::-1]).withColumn(
        "tie", lit(0)
    )
    manifest_df = write_token_files(
        docs_df,
        str(output_dir),
        get_tokenizer_path(WORD_LEVEL),
        end_id=1,
        shard_tokens=10,
    )

    expected = [token_ids + [1] for token_ids in library_ids(WORD_LEVEL, texts)]
    starts = [0, *accumulate(map(len, expected))]
    mapped_tokens, mapped_offsets = [], []
    for shard in collect_records(manifest_df, "shard"):
        mapped_tokens += np.memmap(
            output_dir / f"{shard['name']}.tokens", "<u2", "r"
        ).tolist()
        mapped_offsets += (
            np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")[:-1]
            + shard["base"]
        ).tolist()
    assert (mapped_tokens, mapped_offsets) == (
        [token for token_ids in expected for token in token_ids],
        starts[:-1],
    )

    (output_dir / "left-by-a-lost-task.tokens").write_bytes(b"\0\0")
    actual = [
        tuple(row.values())
        for row in collect_records(read_token_files(spark, str(output_dir)), "start")
    ]
    assert actual == list(zip(ids, starts, map(len, expected), map(packed, expected)))
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), get_tokenizer_path(WORD_LEVEL), end_id=1
        )


@pytest.mark.parametrize("texts", [[], [None]])
def test_token_files_handle_empty_input_with_end_id_above_uint16(
    spark, tmp_path, texts
):
    write_token_files(
        create_documents_df(spark, texts),
        str(tmp_path),
        get_tokenizer_path(WORD_LEVEL),
        end_id=70_000,
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (0, 0, 1, packed([70_000]))
    ] * len(texts)


def test_sample_token_file_digests_match_reference_tokenizer(
    spark, sample_folder, sample_texts, library_ids
):
    expected_ids = [ids + [1] for ids in library_ids(WORD_LEVEL, sample_texts)]
    starts = [0, *accumulate(map(len, expected_ids))]
    expected_rows = [
        (doc_id, starts[doc_id], len(ids), zlib.crc32(packed(ids)))
        for doc_id, ids in enumerate(expected_ids)
    ]
    assert (
        collect_sorted_rows(queries.token_file_digests(spark, sample_folder))
        == expected_rows
    )
