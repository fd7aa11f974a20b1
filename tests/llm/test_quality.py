import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.kneser_ney import KneserNey
from locusflow.llm.limits import compute_band_thresholds
from locusflow.llm.quality import QualityModel, QualityConfig, classify_quality
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import assert_same_rows


class ReferenceKneserNey:
    """Textbook recursive Kneser-Ney model, implemented with dictionaries.

    The language is the last context dropped when backing off.
    """

    def __init__(self, training, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        pooled_counts = Counter()
        for language, texts in training.items():
            counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
            for n in range(order, 0, -1):
                self.learn(language, n, counts)
                pooled_counts.update(counts if n == 1 else {})
                counts = Counter(ngram[1:] for ngram in counts)
        self.learn("pool", 1, pooled_counts)

    def learn(self, language, n, counts):
        self.discounts[language, n] = self.estimate_discounts(Counter(counts.values()))
        for ngram, count in counts.items():
            self.followers[language, ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def estimate_discounts(n):
        if all(n[k] for k in (1, 2, 3)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(0 < discount < k for k, discount in enumerate(estimates, 1)):
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        tokens = ["<s>"] * (self.order - 1) + (text or "").encode().split() + ["</s>"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, language, ngram):
        if len(ngram) > 1:
            backoff_prob = self.probability(language, ngram[1:])
        elif language != "pool":
            backoff_prob = self.probability("pool", ngram)
        else:
            backoff_prob = 1 / (len(self.followers["pool", ()]) + 1)
        if not (counts := self.followers.get((language, ngram[:-1]))):
            return backoff_prob
        discounts = self.discounts[language, len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(token_count, 3)] for token_count in counts.values()
        )
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, language, text):
        log_probs = [
            math.log(self.probability(language, ngram)) for ngram in self.ngrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize("language", ["large", "small", "unseen"])
def test_reference_model_probabilities_sum_to_one(language):
    model = ReferenceKneserNey(
        {"large": [random_text(n, 60) for n in range(5)], "small": ["a b an"]}, 3
    )
    tokens = [*model.followers["pool", ()], "unknown"]
    for *context, _ in model.ngrams(random_text(0, 3) + " unseen"):
        total = sum(model.probability(language, (*context, token)) for token in tokens)
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
def test_perplexity_matches_reference_model_per_language(spark, order):
    def make_stemmed_text(seed, n_words):
        return (
            " ".join(word[:5] for word in random_text(seed, n_words).split())
            + " "
            + random_text(-seed, 30)
        )

    training = {
        1: [make_stemmed_text(n, 200) for n in range(40)],
        -2: ["a b a b c", "b c", "", None],
    }
    reference = ReferenceKneserNey(training, order)
    assert reference.discounts[1, order] != [0, 0.5, 1, 1.5]
    texts = [
        make_stemmed_text(0, 50),
        make_stemmed_text(99, 50),
        "a b c a",
        "never seen",
        "",
        None,
    ]
    rows = [
        (language, text) for language, corpus in training.items() for text in corpus
    ]
    fitted = KneserNey.fit(
        create_local_dataframe(spark, rows, "language long, text string"), order
    )

    test_rows = [
        (n, language, text) for n, text in enumerate(texts) for language in (1, -2, 3)
    ]
    scored = fitted.score(
        create_local_dataframe(spark, test_rows, "n int, language long, text string")
    )
    assert_same_rows(
        scored.select("n", "language", "perplexity"),
        [
            (n, language, reference.perplexity(language, text))
            for n, language, text in test_rows
        ],
    )


def test_repeated_tokens_are_counted_without_affecting_perplexity(spark):
    def count_repeated_trigrams(text):
        words = (text or "").split()
        trigrams = list(zip(words, words[1:], words[2:]))
        return sum(
            trigram in trigrams[max(i - 16, 0) : i]
            for i, trigram in enumerate(trigrams)
        )

    def make_periodic_text(period):
        return " ".join(f"w{i % period}" for i in range(3 * period))

    clean_text = random_text(0, 300)
    texts = [
        None,
        "",
        "a a a",
        "a a a",
        "a a a a",
        "an " * 5000,
        make_periodic_text(16),
        make_periodic_text(17),
    ]
    assert [count_repeated_trigrams(text) for text in texts] == [
        0,
        0,
        0,
        0,
        1,
        4997,
        30,
        0,
    ]
    docs = make_documents(spark, enumerate([*texts, *[clean_text] * 8])).coalesce(1)
    trusted = spark.range(8, 16).toDF("doc_id")
    result = classify_quality(docs, trusted, QualityConfig(order=1)).filter(
        "doc_id < 8"
    )

    reference = ReferenceKneserNey({"en": [clean_text]}, 1)
    expected = [
        (n, count_repeated_trigrams(text), reference.perplexity("en", text))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "n_looped", "perplexity"), expected)


@pytest.fixture(scope="module")
def verdicts(spark):
    """Classify a corpus: IDs 0-299 are trusted, 300-499 equally clean, 500-549 synthetic junk."""
    rows = [(n, random_text(n, 120)) for n in range(500)]
    rows += [
        (n, random_text(n, 120).replace(" ", "$$$ " if n % 2 else " | ").upper())
        for n in range(500, 540)
    ]
    rows += [(n, f"{random_text(n, n % 4 + 1)} " * 60) for n in range(540, 550)]
    docs = (
        make_documents(spark, [*rows, *EDGE_CASE_ROWS])
        .union(
            make_documents(
                spark,
                [(n, random_text(n, 120)[::-1]) for n in range(600, 660)],
                "mirror",
            )
        )
        .union(
            make_documents(
                spark, [(n, random_text(n, 50)) for n in range(700, 704)], None
            )
        )
        .union(make_documents(spark, [(800, "nobody vouches for this")], "rare"))
    )
    trusted_ids = [*range(300), *range(600, 650), 700, 701, 7, 7, None, 12345]
    trusted = create_local_dataframe(spark, zip(trusted_ids), "doc_id long")
    return classify_quality(
        docs, trusted, QualityConfig(max_training_documents=100)
    ).collect()


def test_keeps_unseen_clean_documents_and_rejects_junk(verdicts):
    kept_ids = {row.doc_id for row in verdicts if row.keep}
    assert len(kept_ids & set(range(300, 500))) >= 194
    assert not kept_ids & set(range(500, 540))


def test_rejects_repetitive_text_despite_low_perplexity(verdicts):
    repetitive_rows = [row for row in verdicts if row.doc_id in range(540, 550)]
    assert any(
        row.perplexity < row.max_perplexity and row.reason == "loops"
        for row in repetitive_rows
    )
    assert not any(row.keep for row in repetitive_rows)
    assert all(row.keep for row in verdicts if row.doc_id == 907)


def test_training_set_is_capped_and_contains_only_trusted_documents(verdicts):
    training_ids = [
        row.doc_id for row in verdicts if row.in_training and row.lang == "en"
    ]
    assert 90 <= len(training_ids) <= 100 and max(training_ids) < 300


def test_keep_flag_follows_perplexity_and_repetition_thresholds(verdicts):
    for row in verdicts:
        assert (row.reason == "perplexity") == (row.perplexity > row.max_perplexity)
        is_repetitive = row.n_looped > row.n_tokens / 4
        assert row.keep == (row.perplexity <= row.max_perplexity and not is_repetitive)


@pytest.mark.parametrize("quantile", [Fraction(3, 4), Fraction(31, 32)])
def test_threshold_is_weighted_quantile_of_language_and_pooled_documents(
    spark, quantile
):
    def weighted_quantile(samples, q):
        target = q * sum(weight for _, weight in samples)
        return min(
            value
            for value, _ in samples
            if sum(w for band, w in samples if band <= value) >= target
        )

    rng, sizes = random.Random(2), [0, 1, 9, 10, 80]
    bands = [
        [round(rng.gauss(900 * n, 20 + 20 * n)) for _ in range(128)] for n in range(5)
    ]
    held_out = [
        [(band, 1) for band in language_bands[:size]]
        for language_bands, size in zip(bands, sizes)
    ]
    medians = [
        weighted_quantile(
            samples + [(band, Fraction(1, 128)) for band in language_bands],
            Fraction(1, 2),
        )
        for samples, language_bands in zip(held_out, bands)
    ]
    residuals = [
        band - median
        for samples, median in zip(held_out, medians)
        for band, _ in samples
    ]
    expected = [
        weighted_quantile(
            samples + [(median + residual, Fraction(8, 100)) for residual in residuals],
            quantile,
        )
        for samples, median in zip(held_out, medians)
    ]
    rows = [
        (n, band, i < sizes[n]) for n in range(5) for i, band in enumerate(bands[n])
    ]
    scored = create_local_dataframe(
        spark, rows, "language long, band long, held_out boolean"
    )
    assert_same_rows(
        compute_band_thresholds(scored, float(quantile), pool_documents=8),
        enumerate(expected),
    )


def test_default_config_handles_any_number_of_trusted_documents(spark):
    # Four languages share the same texts. Texts from index 300 onwards are synthetic junk.
    texts = [random_text(n, 120) for n in range(330)]
    texts[300:] = [text.upper().replace(" ", " | ") for text in texts[300:]]
    sizes = (0, 18, 20, 200)
    rows = [
        (1000 * size + n, text, str(size))
        for size in sizes
        for n, text in enumerate(texts)
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    results = classify_quality(
        docs, docs.filter("doc_id % 1000 < doc_id DIV 1000")
    ).collect()
    for size in sizes:
        kept_ids = {
            row.doc_id % 1000 for row in results if row.keep and row.lang == str(size)
        }
        assert len(kept_ids) >= 291 and max(kept_ids) < 300
    thresholds = {row.lang: row.max_perplexity for row in results}
    assert thresholds["18"] == pytest.approx(thresholds["20"], rel=0.25)


def test_rejects_junk_that_makes_up_a_third_of_a_language(spark):
    # Two kinds of synthetic junk: exact duplicates of one text, and distinct texts in one style.
    def make_junk_text(seed):
        return random_text(seed, 120).upper().replace(" ", " | ")

    clean_rows = [(n, random_text(n, 120)) for n in range(100)]
    docs = make_documents(
        spark, clean_rows + [(n, make_junk_text(0)) for n in range(100, 150)], "copies"
    ).union(
        make_documents(
            spark,
            clean_rows + [(n, make_junk_text(n)) for n in range(100, 150)],
            "source",
        )
    )
    rows = classify_quality(docs, spark.range(100).toDF("doc_id")).collect()
    for lang in ("copies", "source"):
        assert {row.doc_id for row in rows if row.lang == lang and row.keep} == set(
            range(100)
        )


def test_classifies_low_resource_language_with_distinct_vocabulary(spark):
    clean_rows = [(n, random_text(n, 120)[::-1]) for n in range(100, 140)]
    # The junk rows are synthetic.
    junk_rows = [
        (n, random_text(n, 120).upper().replace(" ", " | ")) for n in range(140, 160)
    ]
    docs = make_documents(spark, [(n, random_text(n, 120)) for n in range(100)]).union(
        make_documents(spark, clean_rows + junk_rows, "mirror")
    )
    rows = classify_quality(docs, spark.range(112).toDF("doc_id")).collect()
    assert sorted(row.doc_id for row in rows) == list(range(160))
    kept_ids = {row.doc_id for row in rows if row.keep}
    assert not kept_ids & set(range(140, 160))
    assert kept_ids >= set(range(112)) and len(kept_ids & set(range(112, 140))) >= 21


def test_classifies_every_row_including_languages_without_trusted_documents(verdicts):
    assert len(verdicts) == 615 + len(EDGE_CASE_ROWS)
    by_id = {row.doc_id: row for row in verdicts}
    for row in (by_id[703], by_id[800]):
        assert 1 < row.perplexity <= row.max_perplexity and row.keep
    assert by_id[900].perplexity == by_id[901].perplexity == by_id[902].perplexity
    assert (by_id[900].n_tokens, by_id[907].n_tokens) == (1, 70_001)


def test_rejects_only_repetitive_text_without_trusted_documents(spark):
    empty_trusted = spark.range(0).toDF("doc_id")
    config = QualityConfig(order=1)
    result = classify_quality(
        make_documents(spark, [(1, "a b"), (2, "a " * 50)]), empty_trusted, config
    )
    expected = [(1, None, None, True), (2, None, None, False)]
    assert_same_rows(
        result.select("doc_id", "perplexity", "max_perplexity", "keep"), expected
    )
    assert classify_quality(make_documents(spark, []), empty_trusted, config).isEmpty()


def test_loaded_model_matches_fitted_model_on_new_documents(spark, tmp_path):
    docs = make_documents(spark, [(n, random_text(n, 80)) for n in range(100)])
    fitted = QualityModel.fit(docs, docs, QualityConfig(order=2))
    fitted.save(f"{tmp_path}/model")
    # Document 2 is synthetic junk.
    new_docs = make_documents(
        spark, [(1, random_text("later", 80)), (2, random_text("junk", 80).upper())]
    )
    result = QualityModel.load(spark, f"{tmp_path}/model").classify(new_docs)
    assert_same_rows(result, fitted.classify(new_docs))
    assert_same_rows(result.select("doc_id", "keep"), [(1, True), (2, False)])
