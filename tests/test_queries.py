"""Check that every query with a reference SQL statement returns the same result as that statement."""

import re
from concurrent.futures import ThreadPoolExecutor
from inspect import getmodule
from pathlib import Path

import pytest

from slotwise.queries import catalog
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in catalog().items()
    if (sql := getattr(getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, awkward_folder, empty_folder):
    """Run the selected comparisons concurrently, since small queries are dominated by single-threaded planning.

    The edge-case ("awkward") tables are read in a different session time zone with automatic broadcast joins
    disabled, to exercise the join strategies used for large tables.
    """
    edge_case_spark = spark.newSession()
    edge_case_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_case_spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    inputs = {
        "sample": (spark, sample_folder),
        "awkward": (edge_case_spark, awkward_folder),
        "empty": (spark, empty_folder),
    }

    def compare(name, tables):
        (query, sql), (session, folder) = QUERIES_WITH_SQL[name], inputs[tables]
        assert_matches_sql(query(session, folder), sql, folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert set(re.findall(r"^### (\w+)$", docs, re.MULTILINE)) == set(catalog())
