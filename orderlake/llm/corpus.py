"""Utilities for reading a corpus, building row keys and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, make_valid_utf8, pmod, xxhash64

from orderlake.errors import TrainingDataError
from orderlake.session import configure_session, new_scratch_dir

ROW_KEY = ["key_id", "key_hash"]
MAX_LANGUAGES = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, either a single file or a directory, from ``base_dir``."""
    return configure_session(spark).read.parquet(f"{base_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key() -> list[Column]:
    """Return a non-null composite key for joining results back to documents, even with null or duplicate ids.

    Rows share a key only if both ``doc_id`` and ``text`` match. These results grow with the corpus and compress too
    well for file size to bound their in-memory size, so they use a sort-merge join rather than a broadcast join.
    """
    return [
        coalesce("doc_id", lit(0)).cast("long").alias("key_id"),
        xxhash64("doc_id", "text").alias("key_hash"),
    ]


def deduplicate_by_row_key(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per row key. Duplicates are also dropped before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return keyed_df.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")


def labelled_languages(docs: DataFrame, max_languages: int) -> list[str]:
    """Return the distinct non-null values of ``lang``, most frequent first.

    ``max_languages`` bounds the size of the models that are trained and broadcast. Exceeding it raises
    ``TrainingDataError``, since documents in an omitted language would be scored as another language.
    """
    counts = docs.filter("lang IS NOT NULL").groupBy("lang").count()
    languages = [
        row.lang
        for row in counts.orderBy(desc("count"), "lang").take(max_languages + 1)
    ]
    if len(languages) > max_languages:
        raise TrainingDataError(
            f"lang has more than {max_languages} values. Clean it, or raise max_languages."
        )
    return languages


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by ``draw``, a hash of their values, so the result is independent of partitioning.

    A pre-filter keeps about twice that many. Sorting alone would send ``limit`` rows per partition to a single task.
    """
    hashed_df = df.withColumn("draw", xxhash64(*df.columns))
    return (
        hashed_df.filter(pmod("draw", max(df.count(), 1)) < 2 * limit + 20)
        .orderBy("draw")
        .limit(limit)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    location = new_scratch_dir(spark, label)
    with releasing_shuffles(spark):
        df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as a write finishes, since downstream reads use the written table."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
