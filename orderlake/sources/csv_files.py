"""Read and write UTF-8 CSV files with a header row, multiline quoted fields, and quotes escaped by doubling.

Multiline CSV files are not splittable, so a large source should be a directory of files.
Text is preserved exactly, and files that cannot be parsed losslessly are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from orderlake.errors import SourceError
from orderlake.operators.joins import union_by_name

INGEST_TIME_COLUMN = "_ingest_ts"
SOURCE_FILE_COLUMN = "_source_file"
AUDIT_COLUMNS = (INGEST_TIME_COLUMN, SOURCE_FILE_COLUMN)

DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enforceSchema": False,
}
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_csv(spark: SparkSession, path: str, audited: bool = False) -> DataFrame:
    """Read CSV files as string columns named by the header, with empty fields as null. Accepts LF and CRLF.

    Raises ``SourceError`` listing any files with an unclosed quote. Wrong field counts and mismatched headers fail
    lazily, when an action reads them; see :func:`naming_malformed_files`. If ``audited`` is true, the columns from
    :func:`with_audit_columns` are added.
    """
    files = _inspect_files(spark, path).collect()
    if not files:
        raise SourceError(f"No CSV file with a header in {path}")
    if unclosed_quote_paths := sorted(file.path for file in files if file.quotes % 2):
        raise SourceError(
            f"A quote is never closed in {', '.join(unclosed_quote_paths)}"
        )
    if ambiguous_cr_paths := sorted(
        file.path for file in files if file.uses_crlf and file.ends_field_in_cr
    ):
        raise SourceError(
            f"A last field ends in CR, which cannot be told from the line end, in {', '.join(ambiguous_cr_paths)}"
        )

    crlf_flags = {file.uses_crlf for file in files}
    paths_by_crlf = {
        crlf: [unquote(file.path) for file in files if file.uses_crlf == crlf]
        for crlf in crlf_flags
    }
    dfs = [
        _parse_files(spark, paths if len(crlf_flags) > 1 else [path], crlf)
        for crlf, paths in paths_by_crlf.items()
    ]
    if dfs[0].columns != dfs[-1].columns:
        raise SourceError(f"The files in {path} disagree on the header")
    return union_by_name(map(with_audit_columns, dfs) if audited else dfs)


@contextmanager
def naming_malformed_files() -> Iterator[None]:
    """Re-raise Spark CSV parsing failures as a ``SourceError`` that identifies the malformed file."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        file_match = re.search(r"while reading file (\S+?)\.\s", str(error))
        if file_match and re.search(
            "MALFORMED_|TextParsingException|CSV header", str(error)
        ):
            raise SourceError(
                f"A row or the header of {file_match[1]} is malformed"
            ) from error
        raise


def _inspect_files(spark: SparkSession, path: str) -> DataFrame:
    """Count quotes per file, and flag CRLF headers and lines whose last quoted field ends in CR."""
    line = col("value")
    line_stats = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        (octet_length(line) - octet_length(replace(line, lit('"')))).alias("quotes"),
        when(
            col("_metadata.file_block_start") == 0, monotonically_increasing_id()
        ).alias("number"),
        line.endswith("\r").alias("ends_in_cr"),
        line.endswith('\r"\r').alias("ends_field_in_cr"),
    )
    return line_stats.groupBy("path").agg(
        F.sum("quotes").alias("quotes"),
        min_by("ends_in_cr", "number").alias("uses_crlf"),
        bool_or("ends_field_in_cr").alias("ends_field_in_cr"),
    )


def _parse_files(spark: SparkSession, paths: list[str], uses_crlf: bool) -> DataFrame:
    # Set lineSep explicitly: auto-detection would also convert CRLF to LF inside fields.
    reader = spark.read.options(
        **DIALECT_OPTIONS, multiLine=True, lineSep="\n", inferSchema=False
    )
    df = (
        reader.schema(reader.csv(paths).schema)
        .options(**STRICT_READ_OPTIONS)
        .csv(paths)
    )
    if not uses_crlf:
        return df
    *leading_columns, last_column = (
        col("`{}`".format(name.replace("`", "``"))) for name in df.columns
    )
    trimmed_column = nullif(regexp_replace(last_column, r"\r\z", ""), lit(""))
    return df.select(
        *leading_columns, trimmed_column.alias(df.columns[-1].removesuffix("\r"))
    )


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a table to a new directory as CSV that round-trips through :func:`read_csv`."""
    rows.write.options(
        **DIALECT_OPTIONS, **(FAST_GZIP_OPTIONS if compressed else {})
    ).csv(path)


def with_audit_columns(rows: DataFrame) -> DataFrame:
    """Add the ingestion timestamp and source file path to a batch or streaming DataFrame read directly from files."""
    return rows.withColumns(
        {
            INGEST_TIME_COLUMN: current_timestamp(),
            SOURCE_FILE_COLUMN: col("_metadata.file_path"),
        }
    )
