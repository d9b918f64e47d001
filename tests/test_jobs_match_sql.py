"""Compare column names, types and rows with DuckDB for every job that has a SQL equivalent."""

import pytest

from myolake.plans.marts import activity_mart_nightly
from tests.expected import EXPECTED
from tests.support import assert_matches_sql, plan_tree

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_sql(spark, data_dir, plans_run, job):
    result_df = job(spark, data_dir)
    plan = "\n".join([*plans_run, plan_tree(result_df)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, EXPECTED[job], data_dir)


@pytest.mark.parametrize(
    "job", [job for job in EXPECTED if job is not activity_mart_nightly]
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), EXPECTED[job], empty_dir)
