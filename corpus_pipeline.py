"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns. Every stage accepts null and duplicate ids, extra columns and empty tables;
null text is treated as an empty string.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from orderlake.llm.corpus import read_table, releasing_shuffles
from orderlake.llm.language import identify_languages, learn_languages
from orderlake.llm.near_duplicates import drop_near_duplicates
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality import assess_quality, learn_references
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.tokenizing import get_tokenizer_path
from orderlake.session import build_session, configure_session
from orderlake.sources.warehouse import Warehouse

MIN_LANGUAGE_SCORE = 0.5
# Shorter than fifty words of prose, but longer than a boilerplate line such as a greeting or licence notice.
PASSAGE_BYTES = 256


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are short, repetitive, or match the distribution of no language in the corpus."""
    configure_session(spark)
    return (
        assess_quality(_wrap_rows(docs), learn_references(docs))
        .filter("kept")
        .select("document.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no dominant language. Keep all rows if there are no ``lang`` labels to train on."""
    configure_session(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs
    return (
        identify_languages(_wrap_rows(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("document.*")
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages, recompute ``n_chars``, and drop documents that become blank as a result."""
    configure_session(spark)
    deduped_df = remove_repeats(_wrap_rows(docs), PASSAGE_BYTES)
    updated_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_spans") == 0
    filtered_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, col("document")).otherwise(updated_doc).alias("kept")
    ).select("kept.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ids, a position in a 2,048-token sequence."""
    configure_session(spark)
    return pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_near_duplicate),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing each stage's output as a Parquet table in ``target``.

    Stages whose output already exists are skipped, so an interrupted run resumes where it stopped, and a
    different input requires a different target. The default target is a new directory in shared scratch space.
    """
    warehouse = Warehouse(spark, target) if target else Warehouse.scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not warehouse.exists(name):
            result_df = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                warehouse.replace(name, result_df)
        docs = warehouse.read(name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct to avoid name collisions with added columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder for the table of each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.target)
