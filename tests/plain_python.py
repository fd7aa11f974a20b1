"""Pure-Python reference for cleaning, splitting and the frequency classifier (no Spark or SQL)."""

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from locusflow.schema import DESCENTS, SLOTS
from tests.examples import CLASSES
from tests.support import md5_prefix_hash


class Sample(NamedTuple):
    cellid: str
    descent: str
    alleles: tuple[str, ...]


def read_rows(data_dir, table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_alleles(row) -> tuple[str, ...] | None:
    alleles = []
    for slot in SLOTS:
        fields = [field.strip() for field in (row[slot] or "").split(":")[:2]]
        if len(fields) < 2 or not all(
            re.fullmatch("[0-9]{2,3}", field) for field in fields
        ):
            return None
        alleles.append(f"HLA-{slot.split('_')[1].upper()}*{':'.join(fields)}")
    return tuple(alleles)


def clean_rows(rows) -> list[Sample]:
    return sorted(
        {
            Sample(row["cellid"], descent, alleles)
            for row in rows
            for descent in DESCENTS
            if (row["ancestry"] or "").startswith(descent)
            and (alleles := parse_alleles(row))
        }
    )


def sort_by_hash_per_descent(samples, salt) -> list[list[Sample]]:
    """Group samples by descent, sorting each group by a salted hash of the cell ID."""
    ordered = sorted(
        samples, key=lambda s: (md5_prefix_hash(f"1:{salt}:{s.cellid}"), s.cellid)
    )
    return [
        [sample for sample in ordered if sample.descent == descent]
        for descent in DESCENTS
    ]


class Cohort:
    def __init__(self, data_dir):
        self.everyone = clean_rows(read_rows(data_dir, "raw_cells"))
        self.samples = [sample for sample in self.everyone if sample.descent in CLASSES]
        by_descent = sort_by_hash_per_descent(self.samples, "split")
        self.test = [
            sample
            for group in by_descent
            for sample in group[: math.ceil(len(group) / 10)]
        ]
        self.training = sorted(set(self.samples) - set(self.test))


def split_into_folds(
    samples, n_folds=10
) -> dict[int, tuple[list[Sample], list[Sample]]]:
    """Return the (training, test) samples for each non-empty fold, stratified by descent."""
    by_descent = sort_by_hash_per_descent(samples, "fold")
    test_sets = {
        n + 1: [sample for group in by_descent for sample in group[n::n_folds]]
        for n in range(n_folds)
    }
    return {
        n: (sorted(set(samples) - set(test)), test)
        for n, test in test_sets.items()
        if test
    }


def count_carriers(samples) -> dict[str, int]:
    """Count the carriers of each allele, ordered by descending count and then by allele."""
    counts = Counter(allele for sample in samples for allele in set(sample.alleles))
    return dict(sorted(counts.items(), key=lambda item: (-item[1], item[0])))


def encode(samples, vocabulary) -> tuple[list[Sample], np.ndarray, np.ndarray]:
    matched_samples = [
        sample for sample in samples if set(sample.alleles) & set(vocabulary)
    ]
    features = np.array(
        [np.isin(vocabulary, sample.alleles) for sample in matched_samples], int
    )
    return (
        matched_samples,
        features,
        np.array([CLASSES.index(sample.descent) for sample in matched_samples]),
    )


def fit_shares(samples) -> dict[str, Counter]:
    model = defaultdict(Counter)
    for sample in samples:
        for allele in sample.alleles:
            model[allele][sample.descent] += 1
    return model


def classify(sample, model, classes=CLASSES, min_ratio=0) -> str:
    allele_counts = [model[allele] for allele in sample.alleles if allele in model]
    scores = {
        label: math.prod(
            min(max(n[label] / n.total(), min_ratio), 1 - min_ratio)
            for n in allele_counts
        )
        for label in sorted(classes)
    }
    return next(
        label for label in scores if scores[label] * (1 + 1e-12) >= max(scores.values())
    )
