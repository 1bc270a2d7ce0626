"""Run an operator on a Parquet table and write to a new directory: ``python -m orderlake.llm COMMAND INPUT OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderlake.llm.byte_bpe import encode
from orderlake.llm.language import identify_languages, learn_languages
from orderlake.llm.licenses import scan_licenses, train_license_model
from orderlake.llm.main_text import extract_main_text
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.packing import assemble_sequences, pack_documents
from orderlake.llm.quality import assess_quality, learn_references
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.token_files import write_token_files
from orderlake.session import build_session

TABLES: dict[str, Callable[[DataFrame, Namespace], DataFrame]] = {
    "extract": lambda pages_df, _: extract_main_text(pages_df).drop("html"),
    "licenses": lambda docs_df, _: scan_licenses(docs_df, train_license_model(docs_df)),
    "quality": lambda docs_df, _: assess_quality(docs_df, learn_references(docs_df)),
    "languages": lambda docs_df, _: identify_languages(
        docs_df, learn_languages(docs_df)
    ),
    "near-dedup": lambda docs_df, _: drop_near_duplicates(docs_df),
    "repeats": lambda docs_df, _: remove_repeats(docs_df)
    .drop("text", "kept_bytes")
    .withColumnRenamed("kept_text", "text"),
    "neighbours": lambda vectors_df, _: nearest_neighbours(vectors_df, vectors_df),
    "encode": lambda docs_df, args: encode(docs_df, args.vocabulary),
    "pack": lambda docs_df, args: assemble_sequences(
        pack_documents(docs_df, args.vocabulary, args.end_id)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="orderlake.llm", description="Prepare text for language models."
    )
    parser.add_argument("command", choices=[*TABLES, "token-files"])
    parser.add_argument(
        "input", help="a Parquet table of documents, pages or embeddings"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--vocabulary",
        help="a rank file for encode, a tokenizers JSON file for pack and token-files",
    )
    parser.add_argument(
        "--end-id", type=int, default=0, help="the token id that ends a document"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    if args.command in ("encode", "pack", "token-files") and not args.vocabulary:
        parser.error(f"{args.command} needs --vocabulary")

    input_df = build_session(args.master).read.parquet(args.input)
    if args.command == "token-files":
        write_token_files(input_df, args.output, args.vocabulary, args.end_id)
    else:
        TABLES[args.command](input_df, args).write.parquet(args.output)


if __name__ == "__main__":
    main()
