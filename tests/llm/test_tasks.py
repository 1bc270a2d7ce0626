import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit

from orderlake.llm.corpus import sanitize_text
from orderlake.llm.tasks import (
    ROW_BYTES,
    add_columns,
    slice_batches,
    align_batches_to_groups,
)
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import get_physical_plan, collect_sorted_rows


def test_slice_batches_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["a" * 10, "b" * 10, "c" * 5000, "", "d"]})
    assert [
        len(chunk)
        for chunk in slice_batches([batch, batch.slice(0, 0)], 2 * ROW_BYTES + 20)
    ] == [2, 1, 2]


def test_groups_spanning_batches_are_merged():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [[1, 1], [2, 2, 2, 2], [3, 4]]


def test_add_columns_overwrites_existing_columns_and_evaluates_udf_once(spark, capsys):
    df = create_local_dataframe(
        spark, [("abc", 9, 1), (None, 9, 2)], "text string, SIZE int, `a.b` int"
    )
    result_df = add_columns(
        df, lambda texts: [pc.utf8_length(texts)], "size long", sanitize_text()
    ).filter("size > 0")
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["text", "a.b", "size"],
        [("abc", 1, 3)],
    )
    assert get_physical_plan(result_df, capsys).count("ArrowEvalPython") == 1


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic invalid UTF-8: a lone continuation byte.
    df = spark.range(1).select(lit(b"a\x80b").cast("string").alias("text"))
    assert collect_sorted_rows(df.select(sanitize_text())) == [("a\ufffdb",)]
