"""Tests that named queries match their reference SQL on sample, fuzzed and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from claimflow.catalog import has_sql, load_sql, get_named_queries
from tests.rough_tables import write_fuzzed_tables
from tests.support import NO_BROADCAST_CONF, to_multiset, run_sql, write_tables

QUERIES = get_named_queries()
CASES = [(tables, name) for tables in ("sample", "rough", "empty") for name in QUERIES]

# Operators that do not scale and must not appear in a physical plan.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
]


def _assert_scalable(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def _run_query(session, folder, name):
    result_df = QUERIES[name](session, str(folder))
    _assert_scalable(result_df)
    return result_df.columns, result_df.collect()


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the plan of every Parquet write, since a job's result may be just a scan of its persisted output."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        _assert_scalable(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory):
    fuzzed_dir = tmp_path_factory.mktemp("rough")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_fuzzed_tables(samples / "sf0.01", fuzzed_dir)
    write_tables(empty_dir, {})
    return {"sample": samples / "sf0.01", "rough": fuzzed_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case. Small queries mostly wait on Spark, so they run concurrently."""
    no_broadcast_session = spark.newSession()
    for key, value in NO_BROADCAST_CONF.items():
        no_broadcast_session.conf.set(key, value)
    sessions = {"sample": spark, "rough": no_broadcast_session, "empty": spark}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (tables, name): pool.submit(_run_query, sessions[tables], folders[tables], name)
        for tables, name in ((case["tables"], case["name"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    columns, actual = results[tables, name].result()
    assert bool(actual) == (tables != "empty")
    if has_sql(name):
        expected_columns, expected = run_sql(folders[tables], load_sql(name))
        assert columns == expected_columns
        unexpected = to_multiset(actual) - to_multiset(expected)
        missing = to_multiset(expected) - to_multiset(actual)
        assert (
            not unexpected and not missing
        ), f"{sorted(unexpected, key=str)[:2]} != {sorted(missing, key=str)[:2]}"
