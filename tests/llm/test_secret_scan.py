"""Tests for secret scanning. All credentials are fake, made up of random characters."""

import random
import string
from itertools import pairwise, product

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr, lit

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.candidates import find_candidates
from locusflow.llm.forest import fit_forest
from locusflow.llm.secret_scan import (
    SecretScanner,
    build_corpus_dictionary,
    with_features,
)
from locusflow.llm.word_odds import WordOdds
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import assert_same_rows

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
WORDS = [
    "server",
    "handler",
    "request",
    "factory",
    "default",
    "window",
    "counter",
    "layout",
]

# Password assignment formats that do not appear in any labelled finding.
UNUSUAL_FORMS = [
    "password =      {}",
    "password\t=\t\t\t\t\t{}",
    "'password' => '{}',",
    "--password {}",
    "--db-password={}",
    '{{"password": "{}"}}',
    'config["secret"] = "{}";',
    "<password>{}</password>",
    "token := `{}`",
    "the password is {}",
    "PGPASSWORD={}",
    "PRODUCTION_DATABASE_PASSWORD= {}",
]


def make_finding(rng):
    """Generate a labelled finding. Each negative kind differs from a secret in only one respect."""
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    prefix = rng.choice(["token = ", "apiKey: ", "DB_PASSWORD="])
    path = "app/settings.py"
    kind = rng.choice(["secret", "secret", "neighbour", "path", "words"])
    if kind == "neighbour":
        prefix = rng.choice(["checksum = ", "commitHash: "])
    elif kind == "path":
        path = "tests/fixtures/login.py"
    elif kind == "words":
        value = "".join(word.title() for word in rng.sample(WORDS, 4))
    before = f"{random_text(rng.random(), 4)} {prefix}"
    return value, before, f" {random_text(rng.random(), 4)}", path, kind == "secret"


@pytest.fixture(scope="module")
def dictionary(spark):
    return create_local_dataframe(spark, zip(WORDS), "word string")


@pytest.fixture(scope="module")
def scanner(spark, dictionary):
    rng = random.Random(5)
    rows = [
        *(make_finding(rng) for _ in range(700)),
        (None,) * 4 + (False,),
        ("x", "", "", "", None),
    ]
    return SecretScanner.fit(
        create_local_dataframe(spark, rows, FINDINGS_SCHEMA),
        dictionary,
        max_examples=600,
    )


def test_classifies_held_out_findings_accurately_without_udfs(spark, scanner):
    rng = random.Random(6)
    findings = [make_finding(rng) for _ in range(400)]
    rows = [(n, f[1] + f[0] + f[2], f[3]) for n, f in enumerate(findings)]
    result = scanner.scan(
        create_local_dataframe(spark, rows, "doc_id long, text string, file string"),
        "file",
    )
    predictions = {
        (row.doc_id, row.start, row.length): row.is_secret for row in result.collect()
    }
    correct = [
        predictions[n, len(f[1]), len(f[0])] == f[4] for n, f in enumerate(findings)
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert "UDF" not in result._jdf.queryExecution().executedPlan().toString()


def test_candidates_include_offset_and_context(spark):
    text = 'é😀 SERVICE_ACCESS_TOKEN="aB3$aB3$x" https://example.org/a QUJDREVGR0hJSktMTQ== ok'
    candidates = sorted(find_candidates(make_documents(spark, [(1, text)])).collect())
    assert [row.candidate for row in candidates] == [
        "SERVICE_ACCESS_TOKEN",
        "aB3$aB3$x",
        "QUJDREVGR0hJSktMTQ==",
    ]
    for row in candidates:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.candidate + row.after)
    assert (
        candidates[1].before.endswith('ACCESS_TOKEN="') and candidates[1].path == "web"
    )


def test_any_value_after_credential_keyword_is_a_candidate(spark):
    cases = [*product(UNUSUAL_FORMS, ["x", "Xk9#mQ2", "t7Lq0zPw3nVb8s"])]
    cases += [('passphrase: "{}"', "two words, or more"), ("secret key = {}", "ab")]
    cases += [("\x01 pin: {}", "1")]
    texts = [
        f"{random_text(n, 3)} {template.format(value)} end"
        for n, (template, value) in enumerate(cases)
    ]
    candidates = {
        row[:3]
        for row in find_candidates(make_documents(spark, enumerate(texts))).collect()
    }
    assert candidates >= {
        (n, texts[n].rindex(value), value) for n, (_, value) in enumerate(cases)
    }
    assert all(
        texts[n][start:].startswith(candidate) for n, start, candidate in candidates
    )


def test_long_repetitive_input_does_not_cause_regex_backtracking(spark):
    texts = [unit * 100_000 for unit in ("=", ": ", "key ", 'key "')] + [
        "key" + " " * 100_000
    ]
    counts = (
        find_candidates(make_documents(spark, enumerate(texts)))
        .groupBy("doc_id")
        .count()
    )
    assert_same_rows(counts, [(0, 1), (2, 99_999), (3, 50_000)])


def test_features_match_hand_computed_example(spark, dictionary):
    row = ("xServer42layoutt", "my apiKey = ", " an example", "conf/test.ini", True)
    word_odds = WordOdds(
        {
            "nearest": {"key": 3.0, "api": 9.0},
            "before": {"api": 2.0, "key": 1.0, "my": -0.5},
            "after": {"example": -4.0},
            "path": {"conf": 1.5, "test": -2.0},
        }
    )
    features = with_features(
        create_local_dataframe(spark, [row], FINDINGS_SCHEMA), dictionary, word_odds
    ).first()
    assert features.length == 16 and features.dictionary_coverage == 12 / 16
    assert (features.class_changes, features.letter_digit_changes) == (4 / 16, 2 / 16)
    assert (features.case_changes, features.repeated_characters) == (1 / 16, 1 / 16)
    assert (features.path_for, features.path_against, features.assigned) == (1.5, -2, 1)
    assert (features.nearest_for, features.before_for, features.before_against) == (
        3,
        2,
        -0.5,
    )
    assert (features.after_for, features.after_against) == (0, -4)


def test_character_features_match_reference(spark, dictionary):
    def char_class(c):
        return "lower" * c.islower() + "upper" * c.isupper() + "digit" * c.isdigit()

    def reference_features(value):
        class_pairs = [*pairwise(map(char_class, value))]
        lower = value.lower()
        consonants = set(string.ascii_lowercase) - set("aeiouy")
        matches = [
            (pos, w)
            for pos in range(len(value))
            for w in WORDS
            if lower.startswith(w, pos)
        ]
        counts = {
            "digits": sum(map(str.isdigit, value)),
            "capitals": sum(map(str.isupper, value)),
            "hex_digits": sum(c in string.hexdigits for c in value),
            "separators": sum(c in "-_/." for c in value),
            "symbols": sum(not c.isalnum() and c not in "-_/." for c in value),
            "class_changes": sum(a not in ("", b) for a, b in class_pairs),
            "letter_digit_changes": sum(
                all(pair) and pair.count("digit") == 1 for pair in class_pairs
            ),
            "case_changes": class_pairs.count(("lower", "upper")),
            "consonant_pairs": sum(set(pair) <= consonants for pair in pairwise(lower)),
            "repeated_characters": sum(a == b for a, b in pairwise(value)),
            "dictionary_coverage": len(
                {pos + i for pos, word in matches for i in range(len(word))}
            ),
        }
        return {name: count / len(value) for name, count in counts.items()}

    rng, fragments = random.Random(3), [
        *WORDS,
        "Server",
        *string.ascii_letters,
        *"00123456789-_/.#$",
    ]
    values = ["".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(200)]
    findings = create_local_dataframe(
        spark, [(value, "", "", "", None) for value in values], FINDINGS_SCHEMA
    )
    features = with_features(findings, dictionary, WordOdds({}))
    expected = [(value, *reference_features(value).values()) for value in values]
    assert_same_rows(features.select("candidate", *reference_features("x")), expected)


def test_learns_context_and_path_words_from_labels_in_any_language(spark, dictionary):
    rng = random.Random(8)

    def make_multilingual_finding():
        name = rng.choice(["Kennwort", "password"])
        folder = rng.choice(["tests", "beispiele"])
        value = f"{rng.getrandbits(96):x}"
        is_secret = (name, folder) == ("Kennwort", "tests")
        return (
            value,
            f"{random_text(rng.random(), 3)} {name}=",
            "",
            f"{folder}/a.py",
            is_secret,
        )

    training, held_out = (
        [make_multilingual_finding() for _ in range(count)] for count in (400, 100)
    )
    scanner = SecretScanner.fit(
        create_local_dataframe(spark, training, FINDINGS_SCHEMA), dictionary
    )
    assert (
        scanner.words.odds["nearest"]["kennwort"]
        > 0
        > scanner.words.odds["path"]["beispiele"]
    )
    rows = [
        (n, before + value, path)
        for n, (value, before, _, path, _) in enumerate(held_out)
    ]
    result = scanner.scan(
        create_local_dataframe(spark, rows, "doc_id long, text string, source string")
    )
    expected = [(n,) for n, (*_, is_secret) in enumerate(held_out) if is_secret]
    assert_same_rows(result.filter("is_secret").select("doc_id"), expected)


def test_dictionary_uses_document_frequency(spark):
    docs = make_documents(
        spark,
        [(1, "only only Both the thrice"), (2, "both thrice"), (3, "thrice, the")],
    )
    assert_same_rows(build_corpus_dictionary(docs), [("thrice",), ("both",)])
    assert_same_rows(build_corpus_dictionary(docs, size=1), [("thrice",)])


@pytest.mark.usefixtures("as_if_large")
def test_large_dictionary_retains_rare_words(spark):
    words = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    text = " ".join([*words, "common"])
    full_dictionary = build_corpus_dictionary(
        make_documents(spark, [(1, text), (2, text), (3, "common once")])
    )
    assert full_dictionary.count() == len(words) + 1 == 28_562
    findings = create_local_dataframe(
        spark, [("mmmm-once", "", "", "", False)], FINDINGS_SCHEMA
    )
    assert (
        with_features(findings, full_dictionary, WordOdds({}))
        .first()
        .dictionary_coverage
        == 4 / 9
    )


def test_sql_trees_match_random_forest_probabilities(spark):
    training_df = spark.range(0, 500, 1, 1).selectExpr(
        "double(id % 17) AS a",
        "double(id % 23) AS b",
        "double(hash(id) % 9 + a > b) AS label",
    )
    trees = fit_forest(training_df, ["a", "b"], "label", trees=5, depth=3)
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        training_df
    )
    model = RandomForestClassifier(numTrees=5, maxDepth=3, seed=1).fit(vectors)
    for row in (
        model.transform(vectors).withColumn("votes", expr(" + ".join(trees))).collect()
    ):
        assert row.votes / 5 == pytest.approx(row.probability[1])


def test_scan_handles_edge_cases_and_empty_input(spark, scanner):
    blob = "".join(random.Random(7).choices(string.ascii_letters, k=100_000))
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, blob), (1, blob), (None, blob[:30])]
    )
    result = scanner.scan(docs.withColumn("source", lit(None))).select(
        "doc_id", "start", "length"
    )
    assert_same_rows(
        result, [(908, 0, 5000), (1, 0, 100_000), (1, 0, 100_000), (None, 0, 30)]
    )
    assert scanner.scan(make_documents(spark, [])).isEmpty()


def test_flags_every_candidate_when_fitted_without_labels(spark, dictionary):
    scanner = SecretScanner.fit(
        create_local_dataframe(spark, [], FINDINGS_SCHEMA), dictionary
    )
    assert_same_rows(
        scanner.scan(make_documents(spark, [(1, "x" * 20)])),
        [(1, 0, 20, "xxxx", 1.0, True)],
    )


def test_scanner_save_load_round_trip(spark, scanner, tmp_path):
    scanner.save(f"{tmp_path}/scanner")
    loaded = SecretScanner.load(spark, f"{tmp_path}/scanner")
    assert (loaded.trees, loaded.words) == (scanner.trees, scanner.words)
    assert_same_rows(loaded.dictionary, scanner.dictionary)
