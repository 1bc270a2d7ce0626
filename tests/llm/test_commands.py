import pytest

from orderlake.llm.__main__ import main
from orderlake.llm.token_files import read_token_files
from orderlake.llm.tokenizing import get_tokenizer_path
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows


def test_token_files_command_reads_extract_output(spark, tmp_path):
    pages_path, texts_path, tokens_path = (
        str(tmp_path / name) for name in ("pages", "texts", "tokens")
    )
    create_local_dataframe(
        spark, [(4, "<nav>Menu</nav><p>One two three")], "doc_id long, html string"
    ).write.parquet(pages_path)
    main(["extract", pages_path, texts_path])
    main(
        [
            "token-files",
            texts_path,
            tokens_path,
            "--vocabulary",
            get_tokenizer_path("byte_bpe_50k.json"),
        ]
    )
    assert collect_sorted_rows(
        read_token_files(spark, tokens_path), "doc_id", "n_tokens"
    ) == [(4, 4)]


def test_pack_command_requires_vocabulary(capsys):
    with pytest.raises(SystemExit):
        main(["pack", "in", "out"])
    assert "--vocabulary" in capsys.readouterr().err
