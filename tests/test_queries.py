"""Test every built-in query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlog.operators.skew import HOT_KEY_SETTING
from matchlog.queries import all_queries, load_sql_definitions
from tests.compare import assert_tables_equal, run_sql
from tests.unruly import write_tables

QUERIES = all_queries()
REFERENCE_SQL = load_sql_definitions()

# Operators that evaluate a Cartesian product or call a Python UDF once per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(sample_tables, unruly_tables, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    write_tables(empty_dir, {})
    return {"sample": sample_tables, "unruly": unruly_tables, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Yield a (plan, result) future per selected case, run concurrently as the jobs mostly wait."""
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_KEY_SETTING, "4")

    def run_query(name, tables):
        result = QUERIES[name](
            skew_session if tables == "unruly" else spark, folders[tables]
        )
        return result._jdf.queryExecution().executedPlan().toString(), result.toArrow()

    selected = [item for item in request.session.items if item.function is test_query]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "unruly", "empty"])
def test_query(name, tables, outcomes, folders):
    plan, result = outcomes[name, tables].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert result.num_rows or tables != "sample"
    if name in REFERENCE_SQL:
        assert_tables_equal(result, run_sql(REFERENCE_SQL[name], folders[tables]))


def test_every_sql_file_has_registered_query():
    assert REFERENCE_SQL.keys() <= QUERIES.keys()
