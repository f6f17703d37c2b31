"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import pytest

from tapeworks.plans.catalog import discover_jobs
from tapeworks.plans.statements import get_job_sql
from tests.comparison import assert_same_table, run_sql

JOBS = discover_jobs()
JOBS_WITH_STATEMENTS = [
    pytest.param(job, id=name) for name, job in JOBS.items() if get_job_sql(job)
]

# These jobs run eager actions before building their plan, so empty input needs its own test.
JOBS_WITH_EAGER_ACTIONS = (
    "answer_top_symbol_requests",
    "approx_common_trade_sizes",
    "backfill_hour_bars",
    "cluster_symbols_by_hours",
    "co_movement_groups",
    "compact_minute_history",
    "forecast_hourly_trades",
    "infer_trade_side",
    "market_return_factors",
    "recover_feed_trades",
    "restore_hour_bars",
    "return_correlations",
    "score_unusual_bars",
    "stream_live_candles",
    "stream_trades_with_quotes",
)


@pytest.mark.parametrize("job", JOBS_WITH_STATEMENTS)
def test_job_matches_sql_on_recorded_capture(spark, capture, job):
    assert_same_table(job(spark, capture), run_sql(get_job_sql(job), capture))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("job", JOBS_WITH_STATEMENTS)
def test_job_matches_sql_on_edge_case_capture(spark, awkward_capture, job):
    assert_same_table(
        job(spark, awkward_capture), run_sql(get_job_sql(job), awkward_capture)
    )


@pytest.mark.parametrize("name", JOBS_WITH_EAGER_ACTIONS)
def test_job_returns_no_rows_on_empty_capture(spark, tiny_capture, name):
    assert JOBS[name](spark, tiny_capture()).collect() == []
