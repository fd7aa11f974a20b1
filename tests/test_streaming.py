"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from locusflow.plans import streams
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import stream_table
from locusflow.streaming.responses import start_download_progress
from tests.examples import ASIAN_TYPING, EUROPEAN_TYPING, make_response
from tests.support import add_file, assert_same_rows, run_sql, sorted_tuples


def split_into_random_batches(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    permutation = np.random.default_rng(0).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, 3)]


def test_running_query_deduplicates_across_micro_batches(spark, odd_dir, tmp_path):
    for batch in split_into_random_batches(odd_dir, "cell_responses"):
        add_file(tmp_path / "inbox", "cell_responses", batch)
    stream_df = stream_table(
        spark, str(tmp_path / "inbox"), "cell_responses", files_per_batch=1
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    query = start_download_progress(stream_df, outputs, interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    table = outputs.table("hourly_progress")
    assert table.versions() == [1, 2, 3]
    first_offset_file = tmp_path / "out/hourly_progress/_checkpoint/offsets/0"
    assert "RocksDBStateStoreProvider" in first_offset_file.read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert_same_rows(table.read(), run_sql("stream_download_progress", odd_dir))


def test_update_that_fails_cleaning_retracts_sample(spark, tmp_path):
    def process_batch(*responses):
        add_file(tmp_path / "inbox", "cell_responses", responses)
        model_df = streams.stream_frequency_model(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        return {allele: tuple(stats) for allele, *stats in sorted_tuples(model_df)}

    assert process_batch(make_response(1, "1", 5))["HLA-A*24:02"] == (2, 0.0, 1.0)
    assert process_batch(make_response(2, "1", 6, "European"))["HLA-A*24:02"] == (
        2,
        1.0,
        0.0,
    )
    assert process_batch(make_response(3, "1", 7, alleles=ASIAN_TYPING[:5])) == {}
    assert process_batch(make_response(4, "1", 0, "European", EUROPEAN_TYPING)) == {}


def test_only_newer_records_are_written_to_the_raw_table(spark, tmp_path):
    batches = [
        [make_response(1, "a", 3), make_response(2, "b", 3), make_response(3, "a", 2)],
        [
            make_response(4, "a", 1),
            make_response(2, "b", 3),
            make_response(5, "b", 9, status=500),
        ],
        [make_response(6, "a", 3), make_response(7, "c", 0)],
    ]
    for batch in batches:
        add_file(tmp_path, "cell_responses", batch)
        latest_df = streams.stream_raw_table(spark, str(tmp_path), f"{tmp_path}/out")
    records_table = Outputs(spark, f"{tmp_path}/out").table("records")
    rows_by_version = [
        sorted_tuples(records_table.written_in(v).select("cellid", "fetch_id"))
        for v in (1, 2, 3)
    ]
    assert rows_by_version == [[("a", 1), ("b", 2)], [], [("a", 6), ("c", 7)]]
    assert sorted_tuples(latest_df.select("cellid", "fetch_id")) == [
        ("a", 6),
        ("b", 2),
        ("c", 7),
    ]


def test_update_reads_only_batches_containing_its_sample(spark, tmp_path):
    def process_batch(*responses):
        add_file(tmp_path, "cell_responses", responses)
        model_df = streams.stream_frequency_model(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return sorted_tuples(model_df.filter("allele = 'HLA-A*24:02'").drop("allele"))

    process_batch(make_response(1, "first", 0))
    # Corrupt the first batch's sample files so later batches fail unless they skip them.
    assert [
        file.write_bytes(b"unreadable")
        for file in tmp_path.glob("out/sample_*/*/*/*.parquet")
    ]
    assert process_batch(make_response(2, "second", 0)) == [(4, 0.0, 1.0)]
    assert process_batch(make_response(3, "second", 1, "European")) == [(4, 0.5, 0.5)]


def test_existing_table_without_checkpoint_raises(spark, odd_dir, tmp_path):
    Outputs(spark, str(tmp_path)).table("records").replace(spark.range(1))
    with pytest.raises(FileExistsError, match="no checkpoint"):
        streams.stream_raw_table(spark, odd_dir, str(tmp_path))


def test_invalid_responses_are_quarantined_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        add_file(
            tmp_path,
            "cell_responses",
            pq.read_table(f"{odd_dir}/cell_responses.parquet"),
        )
        streams.stream_raw_table(spark, str(tmp_path), str(tmp_path / "out"))
    quarantine_df = Outputs(spark, str(tmp_path / "out")).read("unusable_responses")
    failures = [
        row[:3] for row in sorted_tuples(run_sql("flatten_records", odd_dir)) if row[2]
    ]
    assert_same_rows(quarantine_df.select("fetch_id", "cellid", "error"), failures)
