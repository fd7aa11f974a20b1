"""Test that jobs return the same columns and rows as their reference SQL statements."""

import pytest

from locusflow.plans.catalog import JOBS
from tests.support import (
    LARGE_DATA_OPTIONS,
    assert_same_rows,
    only_scalable_plans,
    run_sql,
    run_checks_concurrently,
    session_options,
    statements,
)

JOBS_WITH_SQL = sorted(JOBS.keys() & statements().keys())
JOBS_WITH_LARGE_PATHS = [
    "bootstrap_resamples",
    "carrier_frequency_by_class",
    "clean_saved_csv",
    "frequency_model_update",
    "homozygote_weighting_cv",
    "refresh_raw_table",
    "stream_score_typings",
    "unmatched_ancestry",
    "unseen_alleles",
    "vocabulary_coverage",
]
NON_DEFAULT_SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}


def compare_with_sql(request, spark, data_dir, options):
    def check_job(name):
        actual = JOBS[name](spark, data_dir)
        expected = run_sql(name, data_dir)
        assert actual.columns == expected.column_names
        assert_same_rows(actual, expected)

    with session_options(spark, options), only_scalable_plans(spark):
        return run_checks_concurrently(request, check_job)


class TestWhenNothingMayBeBroadcast:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, odd_dir):
        return compare_with_sql(request, spark, odd_dir, LARGE_DATA_OPTIONS)

    @pytest.mark.parametrize("name", JOBS_WITH_LARGE_PATHS)
    def test_job_matches_sql(self, comparisons, name):
        comparisons[name].result()
