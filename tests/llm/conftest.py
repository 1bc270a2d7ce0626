"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderlake.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample_folder):
    """Return the texts of the smallest sample, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def library_ids():
    """Provide a reference encoder that tokenizes whole texts directly with the ``tokenizers`` library."""

    def encode(tokenizer_name, texts):
        tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
        tokenizer.encode_special_tokens = True
        return [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    return encode
