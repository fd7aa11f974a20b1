"""Test jobs against plain Python references that share no code or approach with their SQL."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from locusflow.plans.catalog import JOBS
from tests.examples import ASIAN_TYPING, CLASSES
from tests.plain_python import (
    Cohort,
    parse_alleles,
    count_carriers,
    classify,
    encode,
    fit_shares,
    split_into_folds,
    read_rows,
)
from tests.support import (
    add_file,
    assert_same_rows,
    md5_prefix_hash,
    run_checks_concurrently,
)


def refit_per_fold(samples, **options):
    """Return out-of-fold predictions by fold, refitting the model on the other folds each time."""
    predictions = {}
    for fold, (training, test) in split_into_folds(samples).items():
        model = fit_shares(training)
        predictions[fold] = {
            sample: classify(sample, model, **options) for sample in test
        }
    return predictions


def correctly_classified(predictions):
    return [sample for sample, label in predictions.items() if label == sample.descent]


def mean_accuracy(folds):
    return fmean(
        len(correctly_classified(predictions)) / len(predictions)
        for predictions in folds.values()
    )


def frequency_cv(cohort, data_dir):
    for fold, predictions in refit_per_fold(cohort.samples).items():
        correct = len(correctly_classified(predictions))
        yield fold, "Frequency model", len(predictions), correct, correct / len(
            predictions
        )


def clamp_sweep_cv(cohort, data_dir):
    runs = [refit_per_fold(cohort.samples, min_ratio=step / 1000) for step in range(51)]
    means = list(map(mean_accuracy, runs))
    best_step = next(
        step for step, mean in enumerate(means) if mean >= max(means) - 1e-12
    )
    for step, folds in enumerate(runs):
        correct = sum(
            len(correctly_classified(predictions)) for predictions in folds.values()
        )
        yield step, step / 1000, correct, means[step], step == best_step


def homozygote_weighting_cv(cohort, data_dir):
    deduplicated = [
        sample._replace(alleles=tuple(set(sample.alleles))) for sample in cohort.samples
    ]
    homozygous_ids = {
        sample.cellid for sample in deduplicated if len(sample.alleles) < 6
    }
    for weighting, samples in (("twice", cohort.samples), ("once", deduplicated)):
        folds = refit_per_fold(samples)
        correct_ids = {
            sample.cellid
            for predictions in folds.values()
            for sample in correctly_classified(predictions)
        }
        yield weighting, mean_accuracy(folds), len(correct_ids), len(
            homozygous_ids
        ), len(correct_ids & homozygous_ids)


def frequency_multiclass_cv(cohort, data_dir):
    samples = [sample for sample in cohort.everyone if sample.descent != "Undefined"]
    class_sizes = Counter(sample.descent for sample in samples)
    folds = refit_per_fold(samples, classes=class_sizes).values()
    confusion_matrix = Counter(
        (s.descent, label) for predictions in folds for s, label in predictions.items()
    )
    return [
        (*pair, n, 100 * n / class_sizes[pair[0]])
        for pair, n in confusion_matrix.items()
    ]


def holdout_evaluation(cohort, data_dir):
    holdout_ids = {row["cellid"] for row in read_rows(data_dir, "holdout_ids")}
    model = fit_shares(
        sample for sample in cohort.samples if sample.cellid not in holdout_ids
    )
    for name in (*CLASSES, "all"):
        class_samples = [
            sample for sample in cohort.samples if name in (sample.descent, "all")
        ]
        predictions = {
            sample: classify(sample, model)
            for sample in class_samples
            if sample.cellid in holdout_ids
        }
        correct = len(correctly_classified(predictions))
        yield name, len(class_samples) - len(predictions), len(
            predictions
        ), correct, correct / len(predictions)


def bootstrap_resamples(cohort, data_dir):
    samples, _, _ = encode(cohort.training, list(count_carriers(cohort.training))[:100])
    n = len(samples)
    resample_counts = [
        Counter(md5_prefix_hash(f"1:boot:{r + 1}:{d + 1}") % n for d in range(n))
        for r in range(25)
    ]
    for index, sample in enumerate(samples):
        draws = [counts[index] for counts in resample_counts]
        yield sample.cellid, draws, draws.count(0)


def vocabulary_coverage(cohort, data_dir):
    uncovered = cohort.training, cohort.test
    for size, allele in enumerate(count_carriers(cohort.training), 1):
        uncovered = [
            [sample for sample in split if allele not in sample.alleles]
            for split in uncovered
        ]
        yield size, allele, *map(len, uncovered)


def top_per_class(cohort, data_dir):
    samples_by_class = [
        [sample for sample in cohort.training if sample.descent == label]
        for label in CLASSES
    ]
    for label, class_samples, other_samples in zip(
        CLASSES, samples_by_class, samples_by_class[::-1]
    ):
        other_ranks = {
            allele: rank for rank, allele in enumerate(count_carriers(other_samples), 1)
        }
        for rank, (allele, n) in zip(
            range(1, 6), count_carriers(class_samples).items()
        ):
            yield label, rank, allele, n, 100 * n / len(class_samples), other_ranks.get(
                allele
            )


def unseen_alleles(cohort, data_dir):
    known_alleles = count_carriers(cohort.samples)
    typings_by_allele = defaultdict(dict)
    for row in read_rows(data_dir, "new_typings"):
        for allele in set(parse_alleles(row) or ()) - known_alleles.keys():
            typings_by_allele[allele][row["typing_id"]] = row
    for allele, rows in typings_by_allele.items():
        subject_ids = {row["subject_id"] for row in rows.values()} - {None}
        yield allele, len(rows), len(subject_ids), min(
            row["received_at"] for row in rows.values()
        )


EXPECTATIONS = {
    function.__name__: function
    for function in (
        frequency_cv,
        clamp_sweep_cv,
        homozygote_weighting_cv,
        frequency_multiclass_cv,
        holdout_evaluation,
        bootstrap_resamples,
        vocabulary_coverage,
        top_per_class,
        unseen_alleles,
    )
}


class TestOnGeneratedData:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, small_dir):
        cohort = Cohort(small_dir)

        def check_job(name):
            expected = list(EXPECTATIONS[name](cohort, small_dir))
            assert expected
            assert_same_rows(JOBS[name](spark, small_dir), expected)

        return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", EXPECTATIONS)
    def test_job_matches_python_reference(self, checks, name):
        checks[name].result()


def test_repeated_cellids_reports_duplicate_ids(spark, tmp_path):
    alleles = ",".join(ASIAN_TYPING)
    lines = [
        ("a", f"1,Asian,{alleles}"),
        ("b", f'"1","Asian",{alleles}'),
        ("a", f"2,Asian,{alleles}"),
        ("a", f"2,Asian - coast,{alleles}:07"),
        ("a", f"2,European,{alleles}"),
        ("a", f"3,NA,{alleles}"),
        ("b", f"3,,{alleles}"),
        ("a", f"4,Asian,{alleles}"),
        ("a", "4,cut off"),
        *[("b", f"{cellid},Asian,{alleles}") for cellid in ("", "", "NA", "NA", "01")],
    ]
    add_file(
        tmp_path,
        "csv_lines",
        [(file, n, text) for n, (file, text) in enumerate(lines, 2)],
    )
    expected = [("1", 2, 2, 1, 1), ("2", 3, 1, 3, 2), ("3", 2, 2, 2, 0)]
    assert_same_rows(JOBS["repeated_cellids"](spark, str(tmp_path)), expected)


def test_unscorable_typings_are_saved_with_rejection_reason(spark, odd_dir, tmp_path):
    JOBS["score_new_subjects"](spark, odd_dir, str(tmp_path))
    expected = {
        (row["typing_id"], "no_subject" if parse_alleles(row) else "incomplete")
        for row in read_rows(odd_dir, "new_typings")
        if row["subject_id"] is None or not parse_alleles(row)
    }
    assert {reason for _, reason in expected} == {"no_subject", "incomplete"}
    rejected_df = spark.read.parquet(str(tmp_path / "refused_typings"))
    assert_same_rows(rejected_df.select("typing_id", "reason"), expected)
