"""Tests for live downloads, using synthetic records in local files and in-process service stubs."""

import io
from collections import Counter
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from locusflow.functions.literals import create_local_dataframe
from locusflow.plans.download import fetch_live_records
from locusflow.sources.index_pages import FIRST_REQUEST
from locusflow.sources.saved import Outputs
from locusflow.sources.service import (
    FetchPolicy,
    HttpFetcher,
    ServiceTransport,
    fetch_responses,
)
from locusflow.sources.tables import TABLES
from tests.examples import ASIAN_TYPING, page_body, record_body
from tests.support import add_file, assert_same_rows, timestamp_at


def test_retries_only_timeouts_and_transient_http_errors(spark):
    call_counts = Counter()

    def stub_fetcher(cellid):
        outcome = cellid.split()[call_counts[cellid]]
        call_counts[cellid] += 1
        if outcome == "timeout":
            raise TimeoutError
        return int(outcome), f"call {call_counts[cellid]}"

    expected = [
        ("200 500", 200, "call 1"),
        ("timeout 503 200", 200, "call 3"),
        ("404 200", 404, "call 1"),
        ("429 500 timeout 200", None, None),
    ]
    ids_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "cellid string"
    )
    responses_df = fetch_responses(
        ids_df, stub_fetcher, FetchPolicy(tasks=2, tries=3, pause_seconds=0)
    )
    assert_same_rows(responses_df.drop("fetched_at"), expected)


def test_rerun_fetches_only_missing_records(spark, tmp_path):
    cellids = ["1", "2", "3", "a b?", "late", "broken"]
    add_file(
        tmp_path,
        "index_pages",
        [(1, FIRST_REQUEST, timestamp_at(0), page_body(cellids * 2))],
    )
    service_dir = tmp_path / "service"
    output_path = str(tmp_path / "out")
    service_dir.mkdir()

    def write_records(ancestry, *ids):
        for cellid in ids:
            (service_dir / cellid).write_text(
                record_body(cellid, ancestry, ASIAN_TYPING)
            )

    def download():
        policy = FetchPolicy(tasks=1, connections=1, pause_seconds=0)
        transport = ServiceTransport(HttpFetcher(service_dir.as_uri()))
        records_df = fetch_live_records(
            spark, str(tmp_path), transport, output_path, policy
        )
        return records_df.select("cellid", "attempts", "error", "ancestry")

    write_records("first", *cellids[:4])
    (service_dir / "broken").write_text("<html>")
    successful_rows = [(cellid, 1, None, "first") for cellid in cellids[:4]]
    assert_same_rows(
        download(),
        [*successful_rows, ("late", 1, "failed", None), ("broken", 1, "failed", None)],
    )

    write_records("second", *cellids[:5])
    assert_same_rows(
        download(),
        [*successful_rows, ("late", 2, None, "second"), ("broken", 2, "failed", None)],
    )

    responses_table = Outputs(spark, output_path).table("responses")
    assert len(responses_table.versions()) > 2
    added_columns = {"attempt": "int", "error": "string"}
    assert (
        dict(responses_table.read().dtypes) == TABLES["cell_responses"] | added_columns
    )
    assert responses_table.read().select("fetch_id").distinct().count() == 8


def test_interrupted_download_resumes_with_default_policy(spark, tmp_path):
    cellids = [f"{number:03d}" for number in range(600)]
    add_file(
        tmp_path,
        "index_pages",
        [(1, FIRST_REQUEST, timestamp_at(0), page_body(cellids))],
    )
    outputs = Outputs(spark, str(tmp_path / "out"))

    def download(run_label, stop_at=None):
        bodies = {
            cellid: record_body(cellid, run_label, ASIAN_TYPING) for cellid in cellids
        }

        def stub_fetcher(cellid):
            if cellid == stop_at:
                raise RuntimeError("stopped for the test")
            return 200, bodies[cellid]

        return fetch_live_records(
            spark, str(tmp_path), ServiceTransport(stub_fetcher), outputs.path
        )

    with pytest.raises(Exception, match="stopped for the test"):
        download("first", stop_at="500")
    saved_ids = {row.cellid for row in outputs.read("responses").collect()}
    assert len(saved_ids) >= 250
    assert_same_rows(
        download("second").select("cellid", "attempts", "ancestry"),
        [
            (cellid, 1, "first" if cellid in saved_ids else "second")
            for cellid in cellids
        ],
    )


def test_stops_retrying_id_after_max_attempts(spark, tmp_path):
    add_file(
        tmp_path,
        "index_pages",
        [(1, FIRST_REQUEST, timestamp_at(0), page_body(["good", "bad"]))],
    )
    body = record_body("good", "Asian", ASIAN_TYPING)
    transport = ServiceTransport(lambda _: (200, body))
    policy = FetchPolicy(tasks=1, attempts=3)
    records_df = fetch_live_records(spark, str(tmp_path), transport, policy=policy)
    expected = [("good", 1, None), ("bad", 3, "failed")]
    assert_same_rows(records_df.select("cellid", "attempts", "error"), expected)


def test_http_error_is_returned_as_response_instead_of_raised():
    http_error = HTTPError(
        "https://service.invalid/1", 404, "Not Found", {}, io.BytesIO(b"gone")
    )
    with patch(
        "locusflow.sources.service.urlopen", side_effect=http_error
    ) as mock_urlopen:
        assert HttpFetcher("https://service.invalid/")("../1") == (404, "gone")
    assert mock_urlopen.call_args.args == ("https://service.invalid/..%2F1",)
