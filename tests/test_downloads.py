"""Test downloads by replaying recorded responses. All records are synthetic."""

from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch

import pytest

from locusflow.plans.download import download_records
from locusflow.sources.index_pages import FIRST_REQUEST
from locusflow.sources.recording import RETRY_UNTIL_FINISHED, RecordedTransport
from locusflow.sources.saved import Outputs
from tests.examples import page_body, make_response
from tests.support import (
    add_file,
    assert_same_rows,
    timestamp_at,
    stopping_at,
    sorted_tuples,
)

SINGLE_CONNECTION_POLICY = replace(RETRY_UNTIL_FINISHED, tasks=1, connections=1)
RECORDING = [
    make_response(1, "at once", 0),
    make_response(2, "at once", 1, "never asked for"),
    make_response(9, "third time", 0, status=503),
    make_response(9, "third time", 0, status=503),
    make_response(4, "third time", 1, "European"),
    (3, "third time", timestamp_at(1), timestamp_at(50), 200, "<html>"),
    make_response(5, "in vain", 0, status=None),
    make_response(6, "unlisted", 0),
    make_response(7, "7", 0),
    make_response(8, "08", 0),
]
EXPECTED_LOG = [
    ("7", 1, 7, None, "Asian"),
    ("8", 1, None, "no_answer", None),
    ("at once", 1, 1, None, "Asian"),
    ("in vain", 1, 5, "http", None),
    ("in vain", 2, None, "no_answer", None),
    ("third time", 1, 9, "http", None),
    ("third time", 2, 3, "malformed", None),
    ("third time", 3, 4, None, "European"),
]


@contextmanager
def watched_requests(stop_after=None):
    """Capture each batch's IDs and attempts, and interrupt after ``stop_after`` batches if set."""
    batches = []
    original_call = RecordedTransport.__call__

    def capture_batch(transport, requests_df, policy):
        if len(batches) == stop_after:
            raise InterruptedError
        batches.append(sorted_tuples(requests_df.select("cellid", "attempt")))
        return original_call(transport, requests_df, policy)

    with patch.object(RecordedTransport, "__call__", capture_batch):
        yield batches


@pytest.fixture
def download(spark, tmp_path):
    def prepare_download(cellids, recording):
        add_file(
            tmp_path,
            "index_pages",
            [(1, FIRST_REQUEST, timestamp_at(0), page_body(cellids))],
        )
        add_file(tmp_path, "cell_responses", recording)
        columns = ["cellid", "attempt", "fetch_id", "error", "ancestry"]
        dirs = str(tmp_path), f"{tmp_path}/out"
        return lambda: download_records(spark, *dirs, SINGLE_CONNECTION_POLICY).select(
            columns
        )

    return prepare_download


def test_resume_requests_only_pending_ids_without_data_loss_or_duplicates(
    spark, tmp_path, download
):
    run = download([row[0] for row in EXPECTED_LOG], RECORDING)
    with watched_requests(stop_after=1), pytest.raises(InterruptedError):
        run()
    log_df = Outputs(spark, f"{tmp_path}/out").read("responses")
    assert_same_rows(
        log_df.select("cellid", "attempt", "fetch_id", "error"),
        [r[:4] for r in EXPECTED_LOG[:4]],
    )

    with stopping_at("responses"):
        run()
    with watched_requests() as batches:
        assert_same_rows(run(), EXPECTED_LOG)
    assert batches == [[("in vain", 2), ("third time", 1)], [("third time", 2)]]

    with watched_requests(stop_after=0):
        assert_same_rows(run(), EXPECTED_LOG)


@pytest.mark.usefixtures("as_if_large")
def test_repeatedly_failing_id_is_retried_in_few_batches(download):
    failures = [make_response(n, "probe", -n, status=500) for n in range(80)]
    run = download(
        ["probe"],
        [*failures, make_response(80, "probe", 1), make_response(81, "probe", 2)],
    )
    expected = [("probe", 80 - n, n, "http", None) for n in range(80)]
    with watched_requests() as batches:
        assert_same_rows(run(), [*expected, ("probe", 81, 80, None, "Asian")])
    assert len(batches) == 4
