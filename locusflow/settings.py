"""Analysis configuration."""

from dataclasses import dataclass
from fractions import Fraction

from locusflow.schema import DESCENTS


@dataclass(frozen=True)
class Settings:
    """Parameters that, together with the input data, determine the results of an analysis.

    Attributes:
        classes: The two descents to classify, mapped to labels 0 and 1 in order.
        seed: Random seed for the train/test split, fold assignment and bootstrap.
        test_fraction: Fraction of each class held out for testing; row counts are rounded up.
        folds: Number of cross-validation folds.
        vocabulary_size: Number of alleles to use as features, ranked by carrier count.
        resamples: Number of bootstrap resamples.
        neighbour_counts: Candidate values of k for nearest-neighbour tuning.
        min_ratios: Candidate lower bounds on class proportions for the clamp sweep.
        accuracy_goal: Target cross-validated accuracy.
        min_split: Minimum number of samples required to split a tree node.
        min_leaf: Minimum number of samples in each child of a split.
        max_depth: Maximum tree depth; the root has depth 0.
        complexity: Cost-complexity penalty per split, as a fraction of the root node's error.
        panel_coverage: Fraction of a group's samples that its allele panel must cover.
    """

    classes: tuple[str, str] = ("European", "Asian")
    seed: int = 1
    test_fraction: Fraction = Fraction(1, 10)
    folds: int = 10
    vocabulary_size: int = 100
    resamples: int = 25
    neighbour_counts: tuple[int, ...] = tuple(range(3, 30, 2))
    min_ratios: tuple[float, ...] = tuple(step / 1000 for step in range(51))
    accuracy_goal: float = 0.9
    min_split: int = 20
    min_leaf: int = 7
    max_depth: int = 30
    complexity: Fraction = Fraction(1, 100)
    panel_coverage: Fraction = Fraction(95, 100)

    def __post_init__(self) -> None:
        for name in ("test_fraction", "complexity", "panel_coverage"):
            # Convert via str so 0.1 is exactly 1/10. The float is larger and would change quotas.
            object.__setattr__(self, name, Fraction(str(getattr(self, name))))
        checks = {
            "classes must be two different descents": (
                len(self.classes) == len(set(self.classes) & set(DESCENTS)) == 2
            ),
            "test_fraction must lie strictly between 0 and 1": 0
            < self.test_fraction
            < 1,
            "folds must be at least 2": self.folds >= 2,
            "vocabulary_size must be positive": self.vocabulary_size >= 1,
            "resamples must be positive": self.resamples >= 1,
            "neighbour_counts must be positive": min(self.neighbour_counts, default=0)
            >= 1,
            "min_ratios must lie between 0 and 0.5": (
                0 <= min(self.min_ratios, default=-1) and max(self.min_ratios) <= 0.5
            ),
            "min_leaf must be positive": self.min_leaf >= 1,
            "max_depth must lie between 0 and 62": 0 <= self.max_depth <= 62,
            "complexity must be positive": self.complexity > 0,
            "panel_coverage must be positive and at most 1": 0
            < self.panel_coverage
            <= 1,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))


DEFAULTS = Settings()
