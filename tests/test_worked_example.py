"""Check frequencies, scores and votes against hand-computed values for a 13-sample cohort."""

import pytest
from pyspark.sql.functions import col, lit

from locusflow.models.frequency import FrequencyClassifier
from locusflow.models.knn import NeighbourClassifier
from locusflow.operators.encoding import Vocabulary
from locusflow.operators.frequencies import carrier_frequencies, top_alleles
from locusflow.operators.patterns import count_patterns
from locusflow.settings import DEFAULTS
from locusflow.storage.scratch import stage
from tests.examples import CLASSES, HELD_OUT_SAMPLES, TRAINING_SAMPLES, cleaned_samples
from tests.support import assert_same_rows, sorted_tuples

CLASSIFIER = FrequencyClassifier(CLASSES)
PREDICTION_COLUMNS = ["cellid", "score_european", "score_asian", "predicted_descent"]


@pytest.fixture(scope="module")
def training(spark):
    return cleaned_samples(spark, TRAINING_SAMPLES)


@pytest.fixture(scope="module")
def held_out(spark):
    return cleaned_samples(spark, HELD_OUT_SAMPLES)


@pytest.fixture(scope="module")
def model(training):
    return stage(CLASSIFIER.fit(training))


@pytest.fixture(scope="module")
def vocabulary(training):
    return Vocabulary.from_ranks(top_alleles(carrier_frequencies(training), 7))


def test_homozygous_sample_counts_as_one_carrier_and_two_occurrences(training, model):
    allele_filter = col("allele").isin("HLA-A*02:01", "HLA-A*24:02")
    carriers_df = (
        carrier_frequencies(training).filter(allele_filter).select("n", "percentage")
    )
    assert_same_rows(carriers_df, [(4, 50.0), (3, 37.5)])
    assert_same_rows(
        model.filter(allele_filter).select("n", "p_european"), [(5, 4 / 5), (4, 1 / 4)]
    )
    assert model.count() == 19


def test_predict_propagates_zero_probabilities_skips_unknown_alleles_and_breaks_ties_as_asian(
    held_out, model
):
    expected = [
        ("t1", 2 / 5, 0.0, "European"),
        ("t2", 1 / 864, 1 / 12, "Asian"),
        ("t3", 0.0, 0.0, "Asian"),
        ("t4", 1.0, 1.0, "Asian"),
        ("t5", 4 / 45, 4 / 45, "Asian"),
    ]
    assert_same_rows(
        CLASSIFIER.predict(held_out, model).select(PREDICTION_COLUMNS), expected
    )


def test_positive_min_ratio_resolves_zero_score_tie_and_ignores_unknown_alleles(
    held_out, model
):
    evidence_df = CLASSIFIER.attach(held_out, model).withColumn("min_ratio", lit(0.01))
    sweep_df = CLASSIFIER.sweep(evidence_df, DEFAULTS.min_ratios, by="descent")
    correct_by_step = dict(sweep_df.groupBy("step").sum("correct").collect())
    assert correct_by_step == {0: 3} | dict.fromkeys(range(1, 51), 4)
    unaffected_df = (
        CLASSIFIER.decide(evidence_df, "min_ratio")
        .filter("cellid >= 't4'")
        .select(PREDICTION_COLUMNS)
    )
    assert_same_rows(
        unaffected_df, [("t4", 1.0, 1.0, "Asian"), ("t5", 4 / 45, 4 / 45, "Asian")]
    )


def test_vocabulary_is_sorted_by_carrier_count_then_name(vocabulary):
    names = "a_02_01 c_07_02 a_24_02 b_08_01 b_40_01 c_03_04 c_07_01"
    assert vocabulary.feature_names == [f"hla_{name}" for name in names.split()]


def test_encode_drops_samples_without_vocabulary_alleles_unless_keep_empty(
    held_out, vocabulary
):
    expected_flags = {
        "t1": "1101001",
        "t2": "0110110",
        "t3": "0001001",
        "t5": "1000110",
    }
    encoded_df = vocabulary.encode(held_out, CLASSES)
    assert (
        dict(encoded_df.select("cellid", vocabulary.flags()).collect())
        == expected_flags
    )
    expected_wide_rows = [
        (cellid, *map(int, flags)) for cellid, flags in expected_flags.items()
    ]
    assert sorted_tuples(vocabulary.widen(encoded_df, ["cellid"])) == expected_wide_rows

    all_samples_df = vocabulary.encode(held_out, CLASSES, keep_empty=True)
    assert dict(
        all_samples_df.select("cellid", vocabulary.flags()).collect()
    ) == expected_flags | {"t4": "0" * 7}


def test_knn_vote_includes_all_neighbours_tied_at_kth_distance(
    training, held_out, vocabulary
):
    patterns_df = stage(count_patterns(vocabulary.encode(training, CLASSES)))
    votes_df = NeighbourClassifier(CLASSES, [3], 7).predict(
        vocabulary.encode(held_out, CLASSES), patterns_df
    )
    expected = [("t1", 3, 3, 0), ("t2", 2, 1, 3), ("t3", 3, 3, 0), ("t5", 3, 1, 2)]
    assert (
        sorted_tuples(votes_df.select("cellid", "radius", "votes0", "votes1"))
        == expected
    )
