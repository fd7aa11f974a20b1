"""Tests for physical plan structure and job output on empty input."""

import re

import pytest

from locusflow.plans.catalog import JOBS
from tests.support import (
    only_scalable_plans,
    get_executed_plan,
    run_checks_concurrently,
    session_options,
)

EMPTY_INPUT_ROW_COUNTS = {
    "allele_column_quality": 6,
    "clamp_sweep": 102,
    "cv_mean_accuracy": 1,
    "download_to_accuracy": 1,
    "frequency_evaluation": 2,
    "full_analysis": 1,
    "holdout_evaluation": 3,
    "knn_best_k": 1,
    "knn_evaluation": 2,
    "knn_tuning_curve": 14,
    "logistic_bootstrap": 25,
    "logistic_evaluation": 2,
    "method_accuracies": 8,
    "model_comparison": 3,
    "stage_counts": 9,
    "tree_evaluation": 2,
    "vocabulary_size_sweep": 5,
}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def assert_empty_input_result(job_name, rows):
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(job_name, 0)
    for row in rows:
        for column, value in row.asDict().items():
            if column == "n" or column.startswith("n_") or column.endswith("correct"):
                assert value == 0
            elif column.endswith("accuracy"):
                assert value is None


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, empty_dir):
        def check_job(name):
            assert_empty_input_result(name, JOBS[name](spark, empty_dir).collect())

        with only_scalable_plans(spark):
            return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", sorted(JOBS.keys() - {"fetch_live_records"}))
    def test_job_returns_no_rows_or_zero_counts_using_scalable_plans(
        self, checks, name
    ):
        checks[name].result()


def test_filter_cohort_shuffles_once_and_pushes_down_class_filter(spark, small_dir):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(JOBS["filter_cohort"](spark, small_dir))
    assert count_shuffles(plan) == 1
    assert "StringStartsWith(ancestry,Asian)" in plan.partition("PushedFilters")[2]


def test_map_descent_prunes_allele_columns(spark, small_dir):
    plan = get_executed_plan(JOBS["map_descent"](spark, small_dir))
    assert "ReadSchema: struct<cellid:string,ancestry:string>" in plan


@pytest.mark.parametrize(
    "name", ["multi_hot", "frequency_predict", "frequency_cv_predictions"]
)
def test_staged_samples_are_encoded_and_scored_without_a_shuffle(
    spark, small_dir, name
):
    assert count_shuffles(get_executed_plan(JOBS[name](spark, small_dir))) == 0
