"""Lazily computed intermediate results shared by the jobs on the two-class cohort."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from locusflow.functions.literals import create_local_dataframe
from locusflow.models.fitted import FittedClassifiers
from locusflow.models.folds import FoldTraining
from locusflow.models.frequency import FrequencyClassifier
from locusflow.models.knn import NeighbourClassifier, accuracy_for_k
from locusflow.models.logistic import LogisticModel, fit_logistic
from locusflow.models.tree import Tree, fit_tree
from locusflow.operators import sampling
from locusflow.operators.cleaning import clean
from locusflow.operators.encoding import Vocabulary
from locusflow.operators.evaluation import accuracy_by, eval_set, split_slices
from locusflow.operators.frequencies import carrier_frequencies, top_alleles
from locusflow.operators.patterns import (
    PatternCodec,
    count_patterns,
    count_resampled_patterns,
)
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.tables import read_table
from locusflow.storage.scratch import resampling_settings, stage

_MAX_CONCURRENT_STEPS = 10


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps in a thread pool and return their results in order.

    Each model fit is a long chain of small Spark jobs, so running fits sequentially would leave
    most of the cluster idle.
    """
    with ThreadPoolExecutor(min(len(steps), _MAX_CONCURRENT_STEPS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class Study:
    """A cohort with its train/test split, folds, encoding and fitted models.

    Each step is evaluated lazily and memoised, so a job computes only what it uses and all of its
    metrics come from the same split.
    """

    def __init__(self, cohort: DataFrame, settings: Settings = DEFAULTS) -> None:
        self.spark = cohort.sparkSession
        self.cohort = cohort
        self.settings = settings
        self.frequency = FrequencyClassifier(settings.classes)

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Study":
        """Create a study from the ``raw_cells`` table in ``data_dir``."""
        return cls(
            clean(read_table(spark, data_dir, "raw_cells"), settings.classes), settings
        )

    @cached_property
    def split(self) -> DataFrame:
        """The cohort with an ``is_test`` column."""
        return sampling.stratified_split(
            self.cohort, self.settings.test_fraction, self.settings.seed
        )

    @cached_property
    def training(self) -> DataFrame:
        """The training set, used to fit the models and the vocabulary."""
        return self.split.filter(~col("is_test"))

    @cached_property
    def folded(self) -> DataFrame:
        """The whole cohort with a cross-validation ``fold`` column."""
        return sampling.stratified_folds(
            self.cohort, self.settings.folds, self.settings.seed
        )

    @cached_property
    def top_alleles(self) -> DataFrame:
        """The top training alleles by carrier count, with their ranks and frequencies."""
        return top_alleles(
            carrier_frequencies(self.training), self.settings.vocabulary_size
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The feature vocabulary built from the top alleles."""
        return Vocabulary.from_ranks(self.top_alleles)

    @cached_property
    def encoded(self) -> DataFrame:
        """The encoded training and test samples that carry at least one vocabulary allele."""
        return self.vocabulary.encode(self.split, self.settings.classes)

    @cached_property
    def patterns(self) -> DataFrame:
        """The label counts for each distinct feature pattern in the training set."""
        return stage(count_patterns(self.encoded.filter(~col("is_test"))))

    @cached_property
    def stored_features(self) -> DataFrame:
        """The ``cellid``, ``label``, ``features`` and ``is_test`` columns, staged for reuse."""
        return stage(self.encoded.select("cellid", "label", "features", "is_test"))

    @cached_property
    def bootstrap(self) -> DataFrame:
        """The encoded training samples with their bootstrap draw counts in ``draws``."""
        codec = PatternCodec(len(self.vocabulary))
        training = codec.pack(
            self.stored_features.filter(~col("is_test")).drop("is_test")
        )
        resampled = sampling.bootstrap_draws(
            training, self.settings.resamples, self.settings.seed
        )
        return codec.unpack(resampled)

    @cached_property
    def resampled_patterns(self) -> DataFrame:
        """The in-bag and out-of-bag label counts per training pattern and resample."""
        return stage(count_resampled_patterns(self.bootstrap, self.settings.resamples))

    @cached_property
    def tree(self) -> Tree:
        """The pruned classification tree."""
        return fit_tree(self.patterns, self.vocabulary, self.settings)

    @cached_property
    def logistic(self) -> LogisticModel:
        """The fitted logistic regression model."""
        return fit_logistic(self.patterns, self.vocabulary, self.settings.classes)

    def neighbours(self, neighbour_counts: Sequence[int]) -> NeighbourClassifier:
        """Create a k-NN classifier for this study's classes and vocabulary."""
        return NeighbourClassifier(
            self.settings.classes, neighbour_counts, len(self.vocabulary)
        )

    @cached_property
    def knn_outcomes(self) -> DataFrame:
        """The k-NN vote outcomes for every k, on all resamples and the training and test sets."""
        knn = self.neighbours(self.settings.neighbour_counts)
        encoded = self.stored_features
        with resampling_settings(self.spark):
            return knn.outcomes(encoded, self.bootstrap, self.settings.resamples)

    @cached_property
    def knn_curve(self) -> DataFrame:
        """The bootstrap accuracy and kappa for each k."""
        knn = self.neighbours(self.settings.neighbour_counts)
        return stage(knn.tuning_curve(self.knn_outcomes))

    @cached_property
    def best_k(self) -> int:
        """The number of neighbours selected by tuning."""
        return self.knn_curve.filter("is_best").first().k

    def knn_accuracy(self) -> DataFrame:
        """Return the k-NN accuracy at ``best_k`` on the training and test sets."""
        return accuracy_for_k(self.knn_outcomes, self.best_k)

    @cached_property
    def allele_shares(self) -> DataFrame:
        """The relative-frequency model fitted on the training set."""
        return stage(self.frequency.fit(self.training))

    @cached_property
    def evidence(self) -> DataFrame:
        """The split cohort with the training model's shares for every slot."""
        return self.frequency.attach(self.split, self.allele_shares)

    @cached_property
    def out_of_fold_evidence(self) -> DataFrame:
        """The cohort with its fold assignments and the out-of-fold shares for every slot."""
        return self.frequency.attach_out_of_fold(self.folded)

    def fit_all(self, *other_steps: Callable[[], object]) -> FittedClassifiers:
        """Fit the classifiers concurrently, along with any independent ``other_steps``."""
        # Compute the shared dependencies first so that threads do not race to compute them.
        _ = self.patterns
        fit_steps = [lambda: self.best_k, lambda: self.tree, lambda: self.logistic]
        run_concurrently(self.spark, [*fit_steps, *other_steps])
        return self.classifiers(self.best_k)

    def classifiers(self, k: int) -> FittedClassifiers:
        """Return the fitted tree, logistic regression and k-NN classifier for the given ``k``."""
        return FittedClassifiers(
            self.vocabulary,
            self.settings.classes,
            self.tree,
            self.logistic,
            self.patterns,
            k,
        )

    def out_of_fold_predictions(self) -> DataFrame:
        """Return out-of-fold predictions, with one ``<method>_descent`` column per classifier.

        Only ``best_k`` is tuned on the train/test split. Samples with no allele in their fold's
        vocabulary are dropped.
        """

        def prepare_folds() -> tuple[FoldTraining, DataFrame]:
            training = FoldTraining.prepare(self.folded, self.settings)
            frequency_predictions = self.frequency.decide(
                self.out_of_fold_evidence
            ).selectExpr(*self.folded.columns, "predicted_descent AS frequency_descent")
            return training, stage(training.encoding.held_out(frequency_predictions))

        k, (training, held_out) = run_concurrently(
            self.spark, [lambda: self.best_k, prepare_folds]
        )
        steps = [
            lambda: training.vote(held_out, k),
            training.fit_trees,
            training.fit_regressions,
        ]
        return training.predict(*run_concurrently(self.spark, steps))

    def clamp_curve(self) -> DataFrame:
        """Return the frequency classifier's accuracy per evaluation set and share lower bound."""
        ratios = self.settings.min_ratios
        grid_rows = [
            (split_name, step, ratio)
            for split_name in split_slices()
            for step, ratio in enumerate(ratios)
        ]
        grid = create_local_dataframe(
            self.spark, grid_rows, "eval_set string, step int, min_ratio double"
        )
        sweep_results = self.frequency.sweep(self.evidence, ratios, by="is_test")
        metrics = sweep_results.select(eval_set(), "step", "n", "correct", "accuracy")
        return grid.join(metrics, ["eval_set", "step"], "left").fillna(
            0, ["n", "correct"]
        )

    def fold_accuracies(self) -> DataFrame:
        """Return the frequency classifier's cross-validated accuracy per fold."""
        metrics = accuracy_by(self.frequency.decide(self.out_of_fold_evidence), "fold")
        method = lit("Frequency model").alias("method")
        return metrics.select("fold", method, "n", "correct", "accuracy")
