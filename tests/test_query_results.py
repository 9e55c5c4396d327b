"""Test every query on stored, fuzzed and empty tables, against its reference SQL where defined."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.market import LandingZone
from tests.odd_market import write_fuzzed_market_data
from wickwork.plans.catalog import get_all_queries, get_sql_definition
from wickwork.sources.tables import SCHEMAS

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    empty_zone = LandingZone(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        empty_zone.add(table_name, [])
    fuzzed_dir = write_fuzzed_market_data(tmp_path_factory.mktemp("odd"))
    return {"stored": data_dir, "odd": fuzzed_dir, "empty": empty_zone.path}


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    """Run the selected checks concurrently, since each is too small to use all cores."""

    def check_query(name: str, tables: str) -> None:
        query, input_dir = QUERIES[name], folders[tables]
        result_df = query(spark.newSession(), input_dir)
        if get_sql_definition(query):
            assert_matches_sql(result_df, query, input_dir)
        elif tables == "empty":
            assert result_df.collect() == []
        else:
            assert result_df.toArrow().column_names == result_df.columns

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["stored", "odd", "empty"])
def test_query_result(checks: dict[tuple, Future], name, tables):
    checks[name, tables].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
