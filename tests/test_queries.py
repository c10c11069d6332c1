"""Tests that compare each built-in query with its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rainfare.plans.catalog import discover_queries, get_sql_definition
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
QUERIES_ALLOWED_EMPTY = {"stream_demand_surge_alerts"}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables_dir(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir / "sf0.001"
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        make_edge_case_tables() if request.param == "awkward" else {},
    )


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Run the selected queries concurrently, because each is too small to keep the cores busy."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
    ]

    def run_query(name):
        return QUERIES[name](spark, str(tables_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, results, tables_dir, data_dir):
    result = results[name].result()
    if statement := get_sql_definition(QUERIES[name]):
        assert_same_rows(result, run_sql(statement, tables_dir))
        return
    # Queries without a SQL definition have separate accuracy tests. Here they must at least return finite values.
    float_columns = [
        column for column in result.columns if pa.types.is_floating(column.type)
    ]
    assert all(
        pc.all(pc.is_finite(column), min_count=0).as_py() for column in float_columns
    )
    assert (
        result.num_rows
        or name in QUERIES_ALLOWED_EMPTY
        or data_dir not in tables_dir.parents
    )


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
