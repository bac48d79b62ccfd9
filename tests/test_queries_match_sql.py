"""Compare each query that has an exact SQL equivalent with its DuckDB result on two datasets."""

from importlib import resources

import pytest

from tallycast.queries import sql
from tallycast.queries.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql
from tests.side_by_side import run_queries

SQL_NAME_BY_QUERY = {
    "stream_monthly_totals": "product_month_totals",
    "stream_indicator_releases": "indicator_revisions",
    "stream_accuracy_monitor": "monthly_model_accuracy",
    **{
        name: name
        for name in QUERIES
        if resources.files(sql).joinpath(f"{name}.sql").is_file()
    },
}


@pytest.fixture(scope="module", params=["odd_dir", "tiny_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    return run_queries(
        spark, data_dir, [item.callspec.params["name"] for item in selected_tests]
    )


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_sql(results, data_dir, name):
    assert_same_rows(
        results[name].result(), run_sql(sql.load_sql(SQL_NAME_BY_QUERY[name]), data_dir)
    )
