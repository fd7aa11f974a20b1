"""Test index page and record parsing. All bodies are synthetic, and many are deliberately malformed."""

import random

import pytest

from locusflow.operators.listings import walk_listings
from locusflow.schema import RAW_VALUES
from locusflow.sources.index_pages import FIRST_REQUEST, parse_pages
from locusflow.sources.responses import flatten_responses, latest_records
from tests.examples import make_input_table, page_body, make_response
from tests.support import assert_same_rows, timestamp_at, sorted_tuples

INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "<html></html>",
        "[]",
        '[{"cellid":"1","data":[]}]',
    ),
    '{"cellid":"1","data":[]',
    '{"cellid":"1","data":[]} trailing',
    '{"cellid":"1","data":[]}]',
    '{"cellid":"1","data":[]},1',
    '{"cellid":"1","data":[]}{"cellid":"1","data":[]}',
    '{"cellid":"1","data":[],}',
    '{"cellid":"1","data":[],"x":NaN}',
    '{"cellid":"1","data":[],"x":"\\q"}',
    "{'cellid':'1','data':[]}",
]


def test_parse_pages_extracts_only_string_and_integer_ids(spark):
    mixed_types_body = """{"meta":{"next":"?c=\\u0041"},"data":[
        {"cellid":"007"}, {"cellid":12}, {"cellid":12}, {"cellid":123456789012345678901234},
        {"cellid":"\\u00e9"}, {"cellid":""}, {"cellid":12.0}, {"cellid":1e3}, {"cellid":true},
        {"cellid":null}, {"cellid":["1"]}, {"CELLID":"2"}, {}, null, "3", 4, [{"cellid":"5"}]
    ]}"""
    expected = {
        mixed_types_body: (
            None,
            17,
            ["007", "12", "12", "123456789012345678901234", "é", ""],
            "?c=A",
        ),
        ' {"data":[]}\n': (None, 0, [], None),
        '{"data":[],"meta":null}': (None, 0, [], None),
        '{"data":[],"meta":{"Next":"x"}}': (None, 0, [], None),
    }
    for body in (
        "{}",
        '{"data":null,"meta":{"next":"x"}}',
        '{"data":{}}',
        '{"Data":[]}',
        '{"data":"[]"}',
    ):
        expected[body] = ("no_data", None, None, None)
    expected |= dict.fromkeys(INVALID_JSON_OBJECTS, ("not_json", None, None, None))

    pages_df = make_input_table(
        spark,
        "index_pages",
        [(i, "", timestamp_at(0), b) for i, b in enumerate(expected)],
    )
    expected_rows = [(i, "", *values) for i, values in enumerate(expected.values())]
    assert_same_rows(parse_pages(pages_df), expected_rows)


def test_parse_pages_accepts_large_numeric_ids_only_as_integer_literals(spark):
    digits = "1234567890" * 4
    integers = [digits[:18], digits[:19], "9" * 19, digits, f"-{digits}"]
    non_integers = [
        f"{digits[:22]}.0",
        f"{digits}e0",
        f"0.{digits}",
        f"-1.5e-{digits[:2]}",
    ]
    strings = [f'"a\\":{digits}"', *(f'"{number}"' for number in range(5000))]
    entries = ",".join(
        f'{{"cellid": {number} }}' for number in [*strings, *non_integers, *integers]
    )
    bodies = [
        f'{{"data":[{entries}]}}',
        f'{{"data":[],{digits}:1}}',
        f'{{"data":[0{digits}]}}',
    ]
    pages_df = make_input_table(
        spark,
        "index_pages",
        [(i, "", timestamp_at(0), b) for i, b in enumerate(bodies)],
    )
    cellids = [f'a":{digits}', *map(str, range(5000)), *integers]
    assert_same_rows(
        parse_pages(pages_df).select("error", "cellids"),
        [(None, cellids), *[("not_json", None)] * 2],
    )


def test_flatten_responses_preserves_array_positions_and_accepts_scalar_strings(spark):
    null_values = (None,) * 7
    ragged_body = """{"typing":{"C":[],"B":["1","2","3"],"A":[null," x\\n"],"DRB1":["4"],"c":["5"]},
        "cellid":1,"source":{"ancestry":["first","second"]},"history":[{"cellid":"2"}]}"""
    expected = {
        ragged_body: (None, "first", None, " x\n", "1", "2", None, None),
        '{"cellid":"1","source":{"ancestry":"[\\"a\\"]"},"typing":{"B":"NA"}}': (
            *(None, '["a"]', None, None, "NA", None, None, None),
        ),
        '{"cellid":"1","source":{"ancestry":[]},"typing":null}': (None, *null_values),
        '{"cellid":"1","source":{"ancestry":null},"typing":{"A":null}}': (
            None,
            *null_values,
        ),
    }
    invalid_id_bodies = [
        "{}",
        '{"cellid":"01"}',
        '{"cellid":1.0}',
        '{"CellId":"1"}',
        '{"cellid":["1"]}',
    ]
    expected |= dict.fromkeys(
        invalid_id_bodies + INVALID_JSON_OBJECTS, ("malformed", *null_values)
    )

    responses = [
        (i, "1", timestamp_at(0), timestamp_at(0), 200, body)
        for i, body in enumerate(expected)
    ]
    responses += [
        make_response(98, "1", 0, status=None),
        make_response(99, "1", 0, status=404),
    ]
    flattened_df = flatten_responses(
        make_input_table(spark, "cell_responses", responses)
    )
    expected_rows = [(i, *values) for i, values in enumerate(expected.values())]
    expected_rows += [(98, "http", *null_values), (99, "http", *null_values)]
    assert_same_rows(
        flattened_df.select("fetch_id", "error", *RAW_VALUES), expected_rows
    )


def test_latest_records_selects_latest_valid_row_without_merging_fields(spark):
    responses = [
        make_response(9, "1", 0, "older"),
        make_response(2, "1", 1, "tied but lower id"),
        make_response(3, "1", 1, None),
        make_response(4, "1", 2, "failed", status=500),
    ]
    latest_df = latest_records(
        flatten_responses(make_input_table(spark, "cell_responses", responses))
    )
    assert sorted_tuples(latest_df.select("fetch_id", "ancestry")) == [(3, None)]


def paginate_reference(cursors, ids_by_page, malformed_pages):
    visited, request = [], FIRST_REQUEST
    while (
        request in cursors and request not in malformed_pages and request not in visited
    ):
        visited.append(request)
        request = cursors[request]
    stop_conditions = {
        "complete": request is None,
        "loop": request in visited,
        "malformed": request in malformed_pages,
    }
    outcome = next(
        (name for name, is_met in stop_conditions.items() if is_met), "missing"
    )
    seen_ids = {cellid for page in visited for cellid in ids_by_page[page]}
    return (
        outcome,
        request,
        len(visited),
        len(seen_ids),
        len(cursors) - len(malformed_pages) - len(visited),
    )


@pytest.mark.parametrize("max_pages_in_one_row", [1000, 5])
def test_walk_listings_matches_sequential_pagination(spark, max_pages_in_one_row):
    rng, pages, expected = random.Random(2), [], []
    for listing_id, page_count in enumerate([16, 17, *rng.choices(range(1, 12), k=80)]):
        requests = [FIRST_REQUEST, *(f"?c={i}" for i in range(1, page_count))]
        cursors = dict(zip(requests, [*requests[1:], None]))
        malformed_pages = set()
        if listing_id > 1:
            cursors[rng.choice(requests)] = rng.choice([*requests, None, "lost"])
            malformed_pages = {request for request in requests if rng.random() < 0.06}
        ids_by_page = {
            request: rng.choices(range(30), k=rng.randrange(4)) for request in requests
        }
        for request in requests * 2:
            body = (
                "<html>"
                if request in malformed_pages
                else page_body(ids_by_page[request], cursors[request])
            )
            pages.append((listing_id, request, timestamp_at(0), body))
        expected.append(
            (listing_id, *paginate_reference(cursors, ids_by_page, malformed_pages))
        )
    assert {row[1] for row in expected} == {"complete", "loop", "malformed", "missing"}

    parsed_df = parse_pages(make_input_table(spark, "index_pages", pages))
    assert_same_rows(
        walk_listings(parsed_df, FIRST_REQUEST, max_pages_in_one_row), expected
    )
