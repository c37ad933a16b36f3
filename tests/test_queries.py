"""Check that each catalog query with reference SQL returns the same columns and rows as that SQL.

The edge-case ("odd") tables use the large-data config, so their joins are salted. Queries without
reference SQL are tested elsewhere and are only checked against empty tables here.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from periodburn.plans.snapshot_run import NoCurrentPeriodError
from periodburn.queries.catalog import all_queries
from tests.building import LARGE_DATA_CONFIG, write_tables
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
CASES = [
    (tables, name)
    for tables in ("sample", "odd", "empty")
    for name, query in QUERIES.items()
    if query.sql or tables == "empty"
]
QUERIES_REQUIRING_PERIOD = {
    "record_snapshot",
    "record_snapshot_new_period",
    "closing_day_run",
    "hourly_csv_loop",
}


def check(spark, data_dir, tables, name):
    run, sql = QUERIES[name]
    if tables == "empty" and name in QUERIES_REQUIRING_PERIOD:
        with pytest.raises(NoCurrentPeriodError):
            run(spark, data_dir)
    elif sql:
        rows = assert_matches_sql(run(spark, data_dir), sql, data_dir)
        assert (
            rows or tables != "odd"
        ), "the awkward tables must give every query something to return"
    else:
        assert run(spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir, tmp_path_factory):
    """Yield a future per selected case, using a thread pool because cases mostly wait on small Spark jobs."""
    salting_session = spark.newSession()
    for key, value in LARGE_DATA_CONFIG.items():
        salting_session.conf.set(key, value)
    environments = {
        "sample": (spark, small_dir),
        "odd": (salting_session, odd_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(check, *environments[case[0]], *case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()
