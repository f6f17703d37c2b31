"""Fixtures for running a job on small inputs."""

import pytest

from tapeworks.plans.catalog import discover_jobs
from tests.awkward_capture import SCHEMAS
from tests.builders import utc_time
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture
def expect(spark, tiny_capture):
    """Return a helper that asserts a job's output; keywords supply input tables and job parameters.

    Five-field trade tuples are given a sequential seq and an arrival time of midnight.
    """

    def assert_job_output(job_name, expected_rows, **kwargs):
        tables = {table: kwargs.pop(table) for table in SCHEMAS if table in kwargs}
        tables["trades"] = [
            (seq, utc_time("00:00"), *trade)[-7:]
            for seq, trade in enumerate(tables.get("trades", []), 1)
        ]
        assert_same_rows(
            collect_sorted_rows(
                discover_jobs()[job_name](spark, tiny_capture(**tables), **kwargs)
            ),
            expected_rows,
        )

    return assert_job_output
