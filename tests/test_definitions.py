"""Check that every query with a SQL definition matches the result of running that definition in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from orderlake.definitions import SqlDefinitions
from orderlake.jobs import queries as job_queries
from orderlake.ml import queries as ml_queries
from orderlake.plans import queries as plan_queries
from orderlake.plans.gold import dim_date
from tests.support.exports import write_emptied, write_roughened
from tests.support.frames import assert_same_rows, collect_sorted_rows, run_in_duckdb

DEFINITIONS = SqlDefinitions()
# Column types that downstream consumers rely on. DuckDB's types differ too much to serve as the reference.
RESULT_TYPES = dict(
    line.split(": ")
    for line in (Path(__file__).parent / "support/result_types.txt")
    .read_text()
    .splitlines()
)
QUERIES = {
    name: query
    for module in (plan_queries, ml_queries, job_queries)
    for name, query in vars(module).items()
    if name in DEFINITIONS
}


@pytest.fixture(scope="module", params=["sample", "roughened", "empty"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    output_dir = tmp_path_factory.mktemp(request.param)
    write_exports = write_roughened if request.param == "roughened" else write_emptied
    write_exports(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since a single query on so few rows leaves most cores idle."""

    def run_query(name):
        df = QUERIES[name](spark, folder)
        return df.dtypes, collect_sorted_rows(df)

    tests = (
        item for item in request.session.items if "query_name" in item.fixturenames
    )
    query_names = dict.fromkeys(test.callspec.params["query_name"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query_name", QUERIES)
def test_query_matches_sql_definition(query_name, folder, results):
    expected_columns, expected_rows = run_in_duckdb(
        DEFINITIONS.statement(query_name), folder
    )
    dtypes, rows = results[query_name].result()
    assert dtypes == list(
        zip(expected_columns, RESULT_TYPES[query_name].split(), strict=True)
    )
    assert_same_rows(rows, expected_rows)


def test_dim_date_matches_sql_definition(spark, data_root):
    expected_columns, expected_rows = run_in_duckdb(
        DEFINITIONS.statement("dim_date"), data_root / "sf0.001"
    )
    assert dim_date(spark).columns == expected_columns
    assert_same_rows(collect_sorted_rows(dim_date(spark)), expected_rows)
