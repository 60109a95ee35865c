"""Test every named query against its reference SQL on four datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import LARGE_SCALE_CONF, assert_matches_spec, get_query_plan
from tillstream.plans.catalog import queries, get_reference_sql

QUERIES = queries()
QUERIES_WITH_SPEC = [name for name in QUERIES if get_reference_sql(name)]

# Maps each dataset fixture to the Spark session config used to read it.
SETTINGS = {
    "sample_dir": {},
    "rough_dir": LARGE_SCALE_CONF,
    "dense_dir": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
    "empty_dir": {},
}
UNSCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"

# Queries whose jobs need their input table replayed in order.
REPLAY_QUERIES = """
    stream_store_live_rate stream_foreach_batch stream_trigger pending_rate_release stream_merchant_error_alerts
    stream_resend_flags stream_retry_match stream_post_fraud_use stream_card_sessions stream_file_ingest_once
""".split()


@pytest.fixture(scope="module")
def checked_writes():
    """Check every DataFrame a job writes for the same unscalable plan operators as query results."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert not re.search(
            UNSCALABLE_PLAN_PATTERN, df._jdf.queryExecution().sparkPlan().toString()
        )
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, empty_dir, checked_writes):
    """Run the selected cases concurrently, each in its own session. A serial run would leave most cores idle."""

    def run_and_compare(name, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, str(data_dir))
        assert_matches_spec(result_df, name, data_dir)
        return result_df

    # PySpark initializes its callbacks when the first stream starts, and that step is not thread-safe.
    QUERIES["topic_stream_source"](spark, str(empty_dir))
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, dataset): pool.submit(
                run_and_compare,
                name,
                request.getfixturevalue(dataset),
                SETTINGS[dataset],
            )
            for name, dataset in ((case["name"], case["tables"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(comparisons, tables, name):
    result_df = comparisons[name, tables].result()
    assert not re.search(UNSCALABLE_PLAN_PATTERN, get_query_plan(result_df))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SPEC]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, str(empty_dir)).count() == (
        28 if name == "daily_forecast" else 0
    )
