"""Queries that run each operator with production settings, given a Spark session and a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from orderlake.llm.byte_bpe import round_trip
from orderlake.llm.corpus import read_table
from orderlake.llm.language import identify_languages, learn_languages
from orderlake.llm.licenses import scan_licenses, train_license_model
from orderlake.llm.main_text import extract_main_text
from orderlake.llm.near_duplicates import near_duplicate_groups
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.packing import chunk_documents, assign_chunks_to_sequences
from orderlake.llm.quality import assess_quality, learn_references
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokenizing import get_tokenizer_path
from orderlake.session import new_scratch_dir


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families each document declares, with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_model(docs)).select(
        "doc_id", "license", "licenses", "findings"
    )


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        window_bytes=400,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using references learned from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(docs.select("doc_id", "text"), learn_references(docs)).drop(
        "text"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed 2,048-token sequences, with a checksum in place of its token ids."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the 25% marked ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(docs, learn_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and decoded bytes."""
    round_tripped = round_trip(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.tiktoken"),
    )
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
