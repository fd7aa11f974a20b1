"""Tests that stateful jobs are idempotent and recover correctly after an interruption."""

import pytest
from pyspark.sql.functions import col
from locusflow.plans import analysis, download, scoring
from locusflow.schema import RAW_COLUMNS
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import read_table
from tests.support import (
    add_file,
    assert_same_rows,
    run_sql,
    stopping_at,
    sorted_tuples,
)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


def test_raw_csv_is_built_once_and_ignores_partial_writes(spark, odd_dir, outputs):
    with stopping_at("raw_csv"):
        download.download_raw_table(spark, odd_dir, outputs.path)
    expected = run_sql("download_raw_table", odd_dir)
    assert_same_rows(
        download.download_raw_table(spark, odd_dir, outputs.path), expected
    )
    assert_same_rows(
        download.download_raw_table(spark, "no-such-folder", outputs.path), expected
    )

    invalid_pages = [
        row[:3] for row in sorted_tuples(run_sql("index_page_audit", odd_dir)) if row[2]
    ]
    missing_records = [
        (r[0], r[1], r[3])
        for r in sorted_tuples(run_sql("fetch_records", odd_dir))
        if r[3]
    ]
    assert invalid_pages and missing_records
    assert_same_rows(outputs.read("unusable_pages"), invalid_pages)
    assert_same_rows(outputs.read("missing_records"), missing_records)


def test_download_to_accuracy_resumes_from_saved_csv(spark, odd_dir, outputs, tmp_path):
    add_file(tmp_path / "saved", "raw_cells", run_sql("download_raw_table", odd_dir))
    counts = dict(sorted_tuples(run_sql("stage_counts", tmp_path / "saved")))
    [(_, accuracy, _, _)] = sorted_tuples(
        run_sql("cv_mean_accuracy", tmp_path / "saved")
    )
    num_index_ids = run_sql("index_ids", odd_dir).num_rows

    with stopping_at("fold_accuracies"):
        analysis.download_to_accuracy(spark, odd_dir, outputs.path)
    summary_df = analysis.download_to_accuracy(spark, "no-such-folder", outputs.path)
    assert_same_rows(
        summary_df,
        [(num_index_ids, counts["ids"], counts["cleaned"], counts["cohort"], accuracy)],
    )
    folds_df = outputs.read("fold_accuracies")
    assert_same_rows(folds_df, run_sql("frequency_cv", tmp_path / "saved"))


def test_resume_download_does_not_drop_or_duplicate_rows(spark, odd_dir, outputs):
    outputs.table("raw").replace(read_table(spark, odd_dir, "raw_cells").distinct())
    for table_name in ("raw", "pending_ids"):
        with stopping_at(table_name):
            download.resume_download(spark, odd_dir, outputs.path)
    rerun_df = download.resume_download(spark, odd_dir, outputs.path)
    assert rerun_df.filter(col("status") == "added").isEmpty()

    expected = sorted_tuples(run_sql("resume_download", odd_dir))
    expected_raw = [
        (cellid, *values) for cellid, status, *values in expected if status != "pending"
    ]
    expected_pending = [
        (cellid,) for cellid, status, *_ in expected if status == "pending"
    ]
    assert_same_rows(outputs.read("raw"), expected_raw)
    assert_same_rows(outputs.read("pending_ids").select("cellid"), expected_pending)


def test_raw_table_upsert_is_atomic_and_idempotent(spark, odd_dir, outputs):
    original_df = outputs.table("raw").replace(
        read_table(spark, odd_dir, "raw_cells").distinct()
    )
    with stopping_at("raw"):
        download.refresh_raw_table(spark, odd_dir, outputs.path)
    assert_same_rows(outputs.read("raw"), original_df)

    first_run_df = download.refresh_raw_table(spark, odd_dir, outputs.path)
    second_run_df = download.refresh_raw_table(spark, odd_dir, outputs.path)
    assert_same_rows(first_run_df, run_sql("refresh_raw_table", odd_dir))
    assert_same_rows(
        second_run_df.select(*RAW_COLUMNS), first_run_df.select(*RAW_COLUMNS)
    )
    assert sorted_tuples(second_run_df.select("action").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]

    failures = [
        row[:3] for row in sorted_tuples(run_sql("flatten_records", odd_dir)) if row[2]
    ]
    quarantine_df = outputs.read("unusable_responses")
    assert_same_rows(quarantine_df.select("fetch_id", "cellid", "error"), failures)


def test_model_update_recovers_from_interruption_between_writes(
    spark, small_dir, outputs, tmp_path
):
    add_file(
        tmp_path / "before",
        "raw_cells",
        read_table(spark, small_dir, "raw_cells").toArrow(),
    )
    add_file(tmp_path / "before", "cell_responses", [])
    scoring.frequency_model_update(spark, str(tmp_path / "before"), outputs.path)
    with stopping_at("allele_shares"):
        scoring.frequency_model_update(spark, small_dir, outputs.path)

    rerun_df = scoring.frequency_model_update(spark, small_dir, outputs.path)
    assert rerun_df.filter(col("n") != col("n_before")).isEmpty()
    refit_rows = [
        (a, n, *p)
        for a, _, n, *p in sorted_tuples(run_sql("frequency_model_update", small_dir))
    ]
    saved_df = outputs.read("allele_shares").select(
        "allele", "n", "p_european", "p_asian"
    )
    assert_same_rows(saved_df, [row for row in refit_rows if row[1] > 0])
