import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from locusflow.functions.alleles import normalize_allele
from locusflow.functions.literals import create_local_dataframe
from locusflow.operators.cleaning import apply_descent_rules, clean, select_cohort
from locusflow.plans.cleaning import rejected_cells
from locusflow.schema import RAW_COLUMNS
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import read_table
from tests.examples import ASIAN_TYPING, CLASSES, EUROPEAN_TYPING, make_input_table
from tests.support import assert_same_rows, run_sql, sorted_tuples

NORMALIZED = {
    "02:01": "02:01",
    "02:01:01:02": "02:01",
    " 02 : 01 ": "02:01",
    "\t02:01\n": "02:01",
    "\u00a002:01\u3000": "02:01",
    "02:101": "02:101",
    "102:01": "102:01",
    "02:01:": "02:01",
    "01:01:01:02N": "01:01",
    "02:01:01G": "02:01",
    "02:01:01" + "/02:01:02" * 5000: "02:01",
}
INVALID = [
    *(
        "24:09N",
        "02",
        "0201",
        "2:01",
        "02:1001",
        "A*02:01",
        "02:01/02:02",
        "02:XX",
        ":01",
        "",
    ),
    *("NA", "02:01\u200b", "02:01\nx", "0 2:01", "\u0660\u0662:01", None),
]


def normalize_all(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", normalize_allele("value")).collect())


def reference_normalize(value):
    fields = value.split(":")[:2]
    trimmed = [
        regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", field)
        for field in fields
    ]
    valid_fields = [
        field
        for field in trimmed
        if field.isascii() and field.isdigit() and 1 < len(field) < 4
    ]
    return ":".join(valid_fields) if len(valid_fields) == 2 else None


def test_normalize_allele_truncates_to_two_fields_or_returns_null(spark):
    expected = NORMALIZED | dict.fromkeys(INVALID)
    assert normalize_all(spark, expected) == expected


padding = st.text(" \t\n\r\x0b\x1c\x85\u00a0\u2028\u200b\ufeffN", max_size=1)
fields = st.tuples(padding, st.text("019", min_size=1, max_size=4), padding).map(
    "".join
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(fields, min_size=1, max_size=3).map(":".join), min_size=40, max_size=60
    )
)
def test_normalize_allele_matches_reference_and_is_idempotent(spark, values):
    normalized = normalize_all(spark, values)
    assert normalized == {value: reference_normalize(value) for value in values}
    assert all(
        once == twice
        for once, twice in normalize_all(spark, normalized.values()).items()
    )


def test_clean_deduplicates_and_keeps_complete_labelled_samples(spark):
    rows = [
        ("1", "European - North, West", "01:01:01:01", *EUROPEAN_TYPING[1:]),
        *[("2", 'Asian - "East"', *ASIAN_TYPING)] * 3,
        ("3", "Undefined", *EUROPEAN_TYPING),
        ("4", "Africans", *EUROPEAN_TYPING),
        ("5", "European", "01:01", None, *EUROPEAN_TYPING[2:]),
        ("6", "Asian", "24", *ASIAN_TYPING[1:]),
        *[
            (ancestry or "7", ancestry, *ASIAN_TYPING)
            for ancestry in (None, "asian", "South Asian", " Asian")
        ],
    ]
    cleaned_df = clean(make_input_table(spark, "raw_cells", rows))
    labels = [("1", "European"), ("2", "Asian"), ("3", "Undefined"), ("4", "African")]
    assert sorted_tuples(cleaned_df.select("cellid", "descent")) == labels
    assert (
        sorted_tuples(select_cohort(cleaned_df, CLASSES).select("cellid", "descent"))
        == labels[:2]
    )
    assert sorted_tuples(cleaned_df)[0][2:] == tuple(
        f"HLA-{locus}*{allele}" for locus, allele in zip("AABBCC", EUROPEAN_TYPING)
    )


def test_descent_rules_match_sql_when_too_many_to_inline(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        raw_df, rules_df = (
            read_table(spark, data_dir, name) for name in ("raw_cells", "descent_rules")
        )
        joined_df = apply_descent_rules(raw_df, rules_df, max_inline_rules=3)
        assert_same_rows(joined_df, run_sql("map_descent_by_rules", data_dir))


def test_rejected_samples_are_quarantined_with_their_raw_values(
    spark, odd_dir, tmp_path
):
    rejected_cells(spark, odd_dir, str(tmp_path))
    raw_df = read_table(spark, odd_dir, "raw_cells").distinct()
    quarantine_df = Outputs(spark, str(tmp_path)).read("rejected_cells")
    assert_same_rows(
        quarantine_df.select(*RAW_COLUMNS),
        raw_df.join(clean(raw_df), "cellid", "left_anti"),
    )
