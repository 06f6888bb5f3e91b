"""Test that once changes are assigned to batches in bounded-size tasks, no join re-sorts them in fewer tasks."""

import re

import pytest

from lakemirror.jobs.catalog import all_jobs
from tests.datasets import EdgeCaseShop

JOBS = [
    "silent_outages",
    "row_sync_lag",
    "table_change_counts",
    "mirror_status",
    "sync_lag_percentiles",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return EdgeCaseShop(1).write(tmp_path_factory.mktemp("lookup"))


@pytest.fixture
def nothing_counts_as_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", JOBS)
def test_cross_slice_lookup_uses_broadcast_join(
    spark, data_dir, nothing_counts_as_small, job
):
    plan = (
        all_jobs()[job](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert set(re.findall(r"(\w+Join) \[\S*_group#", plan)) == {"BroadcastHashJoin"}
