import pytest

from orderlake.errors import SourceError
from orderlake.sources.csv_files import naming_malformed_files, read_csv, write_csv
from orderlake.sources.literals import create_local_dataframe
from tests.support.frames import collect_sorted_rows

# Synthetic review comments covering CSV edge cases.
COMMENTS = [
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "one\ntwo",
    "one\rtwo",
    "one\r\ntwo\r",
    "  padded\t",
    " ",
    "# no remark",
    "null",
    "ótimo 🙂",
    "long " * 20_000,
    None,
]


def test_round_trip_preserves_text(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(comment, comment) for comment in COMMENTS * 2],
        "title string, message string",
    )
    write_csv(df, f"{tmp_path}/reviews")
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/reviews")
    ) == collect_sorted_rows(df)


def test_spreadsheet_export_is_read_as_string_columns(spark, tmp_path):
    csv_path = tmp_path / "sellers.csv"
    csv_path.write_bytes('"id","zip"\r\n"a, ""b""",007\r\n"",\r\n'.encode("utf-8-sig"))
    df = read_csv(spark, str(csv_path))
    assert df.dtypes == [("id", "string"), ("zip", "string")]
    assert collect_sorted_rows(df) == [(None, None), ('a, "b"', "007")]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("id,zip\na,1\n")
    (tmp_path / "second.csv").write_text("zip,id\n2,b\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_write_csv_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(spark.range(1), str(tmp_path))


def test_embedded_line_breaks_are_preserved_with_lf_and_crlf_endings(spark, tmp_path):
    (tmp_path / "from windows.csv").write_bytes(
        b'a,b\r\n"x\r\ny","p\r\nq"\r\n"x\ny\r", z \r\nlast,"\r\n"'
    )
    (tmp_path / "unix.csv").write_bytes(b'a,b\n1,"x\r"\n')
    expected = [("1", "x\r"), ("last", "\r\n"), ("x\ny\r", " z "), ("x\r\ny", "p\r\nq")]
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path), audited=True), "a", "b")
        == expected
    )


# Deliberately malformed files: an extra field, a missing field, unclosed quotes, and a CR before the line ending.
@pytest.mark.parametrize(
    "content",
    [
        "a,b\n1,x,extra\n",
        "a,b\n1\n",
        'a,b\n1,"x\n2,y\n',
        'a,b\n1,"x\n2,"y\n',
        'a,b\r\n1,"x\r"\r\n',
    ],
)
def test_malformed_file_raises_error_with_file_name(spark, tmp_path, content):
    (tmp_path / "good.csv").write_bytes(b"a,b\n1,x\n")
    (tmp_path / "broken.csv").write_bytes(content.encode())
    with pytest.raises(SourceError, match="broken.csv"), naming_malformed_files():
        read_csv(spark, str(tmp_path)).write.format("noop").mode("append").save()


def test_compressed_round_trip_preserves_text(spark, tmp_path):
    # Synthetic test data.
    rows = [("1", 'a "quote",\r\nand é'), ("2", None)]
    write_csv(
        spark.createDataFrame(rows, "id string, text string"),
        f"{tmp_path}/export",
        compressed=True,
    )
    assert {file.suffix for file in tmp_path.glob("export/part-*")} == {".gz"}
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/export")) == rows
