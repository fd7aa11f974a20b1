"""Small test inputs with known results. All samples, IDs and records are synthetic."""

import json
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from locusflow.functions.literals import create_local_dataframe
from locusflow.operators.cleaning import prefix_loci
from locusflow.schema import CLEAN_COLUMNS
from locusflow.sources.index_pages import FIRST_REQUEST
from locusflow.sources.tables import table_schema
from tests.support import add_file, timestamp_at

CLASSES = ("European", "Asian")
EUROPEAN_TYPING = ("01:01", "02:01", "08:01", "07:02", "07:01", "07:02")
ASIAN_TYPING = ("24:02", "24:02", "46:01", "58:01", "01:02", "03:04")

TRAINING_SAMPLES = """
    e1 European 01:01 02:01 08:01 07:02 07:01 07:02
    e2 European 02:01 02:01 44:02 08:01 05:01 07:01
    e3 European 03:01 24:02 07:02 44:02 07:02 05:01
    e4 European 01:01 02:01 08:01 40:01 07:01 03:04
    a1 Asian    24:02 11:01 46:01 40:01 01:02 07:02
    a2 Asian    24:02 24:02 46:01 58:01 01:02 03:04
    a3 Asian    02:01 11:01 40:01 58:01 07:02 03:04
    a4 Asian    33:03 33:03 15:02 15:02 08:01 08:01
"""
HELD_OUT_SAMPLES = """
    t1 European 01:01 02:01 08:01 07:02 07:01 07:02
    t2 Asian    24:02 24:02 40:01 40:01 07:02 03:04
    t3 European 01:01 11:01 08:01 44:02 07:01 05:01
    t4 European 99:01 99:02 99:01 99:02 99:01 99:02
    t5 Asian    02:01 99:01 40:01 99:01 03:04 99:01
"""


def make_input_table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, table_schema(table_name))


def cleaned_samples(spark: SparkSession, text: str) -> DataFrame:
    rows = [line.split() for line in text.strip().splitlines()]
    return prefix_loci(
        create_local_dataframe(
            spark, rows, ", ".join(f"{c} string" for c in CLEAN_COLUMNS)
        )
    )


def page_body(cellids, next_request=None) -> str:
    entries = [{"cellid": cellid} for cellid in cellids]
    return json.dumps({"data": entries, "meta": {"next": next_request}})


def record_body(cellid, ancestry, alleles) -> str:
    typing = {"A": alleles[0:2], "B": alleles[2:4], "C": alleles[4:6]}
    return json.dumps(
        {"cellid": cellid, "source": {"ancestry": ancestry}, "typing": typing}
    )


def make_response(
    fetch_id, cellid, hours, ancestry="Asian", alleles=ASIAN_TYPING, status=200
) -> tuple:
    return (
        fetch_id,
        cellid,
        timestamp_at(hours),
        timestamp_at(hours),
        status,
        record_body(cellid, ancestry, alleles),
    )


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all seven input tables with nulls, ties, malformed values and skewed duplicates."""
    rng = random.Random(7)
    ancestries = ["Asian - x", "Asian/European", "European", 'Europeans of "y",\nz'] * 4
    ancestries += [
        "African",
        "Oceanian",
        "Undefined",
        "NA",
        "",
        " Asian",
        "asian",
        "島",
        None,
    ]
    dirty_alleles = [
        None,
        "",
        "NA",
        "02",
        "24:09N",
        "\t02 : 01 ",
        "02:01​",
        "02:101:01G",
        "٠٢:٠١",
    ]

    def random_alleles() -> list:
        def random_allele():
            rank = min(int(rng.paretovariate(0.8)), 99)
            return (
                rng.choice(dirty_alleles) if rng.random() < 0.04 else f"{rank:02d}:01"
            )

        return [random_allele() for _ in range(6)]

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, 5) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    raw_cells = [("1", "Asian", *ASIAN_TYPING), ("", "European", *EUROPEAN_TYPING)]
    raw_cells += [
        (cellid, "European", *EUROPEAN_TYPING) for cellid in ("Ａ", "\U0001f600", " 2")
    ]
    raw_cells += [
        (str(number), rng.choice(ancestries), *random_alleles())
        for number in range(2, 260)
    ]
    add_file(data_dir, "raw_cells", add_duplicates(raw_cells))

    def to_csv_field(value) -> str:
        return (
            "NA"
            if value is None
            else '"' + value.replace('"', '""').replace("\n", " ") + '"'
        )

    csv_lines = [
        "header",
        "",
        "1,2",
        '7,"open,a,b,c,d,e,f',
        '8,st"ray,a,b,c,d,e,f',
        ",,,,,,,",
        ",,,,,,,,",
    ]
    csv_lines += [
        ",".join(map(to_csv_field, row)) for row in add_duplicates(raw_cells[:60])
    ]
    csv_lines += [
        ",".join([cellid, "Asian", *ASIAN_TYPING]) for cellid in ("1", "5", "NA", "001")
    ]
    line_rows = [
        (f"f{i % 2}.csv", i // 2 + 1, line)
        for i, line in enumerate(["header", *csv_lines])
    ]
    add_file(data_dir, "csv_lines", line_rows)

    cursor_chains = {
        1: [(FIRST_REQUEST, "a"), ("a", "b"), ("b", None), ("stray", "a")],
        2: [(FIRST_REQUEST, "a"), ("a", "b"), ("b", "a")],
        3: [(FIRST_REQUEST, "lost"), ("b", None)],
        4: [("a", FIRST_REQUEST)],
        5: [(FIRST_REQUEST, "cut")],
    }
    pages = [
        (
            listing_id,
            request,
            timestamp_at(0),
            page_body([*rng.sample(range(230, 330), 12), None, "1"], cursor),
        )
        for listing_id, chain in cursor_chains.items()
        for request, cursor in chain
    ]
    pages += [
        (5, "cut", timestamp_at(0), '{"data":[{"cellid":"9"}'),
        (6, FIRST_REQUEST, timestamp_at(0), None),
    ]
    add_file(
        data_dir,
        "index_pages",
        add_duplicates(pages + [(7, "x", timestamp_at(0), '{"data":{}}')]),
    )

    responses = [
        make_response(0, "1", 0),
        (1, "300", timestamp_at(1), timestamp_at(1), 200, None),
    ]
    responses += [
        (
            2,
            "301",
            timestamp_at(1),
            timestamp_at(1),
            200,
            record_body("302", "Asian", ASIAN_TYPING),
        )
    ]
    for fetch_id in range(3, 160):
        cellid, status = str(rng.randrange(220, 310)), rng.choice(
            [200] * 6 + [404, None]
        )
        ancestry = rng.choice(ancestries)
        responses.append(
            make_response(
                fetch_id,
                cellid,
                rng.randrange(6) / 2,
                ancestry,
                random_alleles(),
                status,
            )
        )
    add_file(data_dir, "cell_responses", add_duplicates(responses))

    typings = [(0, 1, None, timestamp_at(0), "98:76", "98:76", *ASIAN_TYPING[2:])]
    for typing_id in range(1, 90):
        subject_id = rng.choice([None, *range(25)])
        typed_at = rng.choice(
            [None, timestamp_at(-0.5), timestamp_at(0), timestamp_at(30)]
        )
        typings.append(
            (
                typing_id,
                subject_id,
                typed_at,
                timestamp_at(rng.randrange(99)),
                *random_alleles(),
            )
        )
    add_file(data_dir, "new_typings", add_duplicates(typings))

    holdout_ids = [None, "", " 12", "012", "12.0", "9999", *map(str, range(20, 260, 7))]
    add_file(
        data_dir, "holdout_ids", add_duplicates([(cellid,) for cellid in holdout_ids])
    )
    rules = [
        (5, "Asian/", "Mixed"),
        (1, "", "Any"),
        (3, "Asian", "A"),
        (2, "Asian - x", "Hidden"),
    ]
    add_file(
        data_dir,
        "descent_rules",
        [*rules, (4, "E.r", "Dot"), (6, "%", "All"), (7, "Asian/", "B")],
    )
