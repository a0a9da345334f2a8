"""Tests for every query against its reference SQL on realistic, messy and empty datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimloom.queries.catalog import QUERIES
from claimloom.sources.tables import INPUTS, STATE
from tests.builders import write_tables
from tests.comparison import assert_same_rows, run_sql

# Columns with implementation-defined values, which the reference SQL omits.
COLUMNS_WITHOUT_SQL = {"meme_phone", "step_desc"}
# Approximate queries and models have no single correct result. Their accuracy is tested in their own modules.
QUERIES_WITHOUT_SQL = {
    "approx_provider_member_reach",
    "approx_charge_percentiles",
    "approx_frequent_code_pairs",
    "denial_risk_model",
    "recovery_likelihood_model",
    "allowed_amount_model",
    "provider_billing_segments",
    "member_linkage_model",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys((*INPUTS, *STATE), [])
    )
    return {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected tests. Queries run concurrently, as a small query uses only one core."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (params["name"], params["tables"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    actual = result.select(
        [column for column in result.column_names if column not in COLUMNS_WITHOUT_SQL]
    )
    assert_same_rows(actual, run_sql(get_reference_sql(name), folders[tables]))
    if tables == "messy":
        assert (
            result.num_rows > 0
        ), "the messy tables should give every query something to find"


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_approximate_and_model_queries_handle_messy_and_empty_tables(
    results, name, tables
):
    assert (results[name, tables].result().num_rows > 0) == (tables == "messy")
