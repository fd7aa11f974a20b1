"""Quality classifier that rejects documents with high perplexity under a model of trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from locusflow.llm.corpus import DOC_KEY_COLUMNS, attach, doc_key_columns, flatten_doc
from locusflow.llm.kneser_ney import KneserNey
from locusflow.llm.limits import (
    BANDS_PER_DECADE,
    perplexity_to_band,
    compute_band_thresholds,
)
from locusflow.llm.model_files import load_model, save_model
from locusflow.operators.joins import broadcast_if_small, semi_join
from locusflow.storage.scratch import stage


@dataclass(frozen=True)
class QualityConfig:
    """Settings for model training and the per-language perplexity thresholds."""

    order: int = 3
    # About half of each language's trusted documents are used for training, up to this limit.
    # The rest are held out to estimate the perplexity distribution of good text.
    max_training_documents: int = 2000
    # Fraction of a language's good documents that should pass its threshold.
    trusted_quantile: float = 0.995
    # Weight of the pooled all-language distribution in that quantile, as a number of documents.
    pool_documents: float = 10
    # An n-gram model cannot detect repetition, and scores "of of of of" as likely. Texts with more
    # than this fraction of their tokens in repetition loops are also rejected. Set to 1 to disable.
    max_loop_share: float = 0.25

    def __post_init__(self):
        if not (0.5 <= self.trusted_quantile < 1 and self.pool_documents > 0):
            raise ValueError(
                "trusted_quantile must lie in [0.5, 1), and pool_documents above 0"
            )


def _split_trusted_docs(
    texts: DataFrame, trusted: DataFrame, config: QualityConfig
) -> DataFrame:
    """Split each language's trusted ``doc_id``s into training (smallest hashes) and holdout."""
    uniform_hash = (pmod(xxhash64("doc_id"), lit(2**53)) + 1) / 2**53
    banded = stage(
        texts.select("doc_id", "language")
        .join(trusted.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .withColumn("band", floor(64 * log2(uniform_hash)))
    )
    half_count = ceil(F.sum("count").over(Window.partitionBy("language")) / 2)
    running_count = F.sum("count").over(Window.partitionBy("language").orderBy("band"))
    is_training = running_count <= least(half_count, lit(config.max_training_documents))
    bands = stage(
        banded.groupBy("language", "band").count().withColumn("trains", is_training)
    )
    splits = banded.join(broadcast_if_small(bands), ["language", "band"])
    return splits.select("doc_id", "language", "trains")


def _prepare_texts(docs: DataFrame) -> DataFrame:
    language = xxhash64("lang").alias("language")
    return docs.select(
        col("doc_id").cast("long"), *doc_key_columns(), "lang", language, "text"
    )


@dataclass(frozen=True)
class QualityModel:
    """Fitted language models and materialized thresholds (``limits``) for classifying new data."""

    ngrams: KneserNey
    limits: DataFrame
    max_loop_share: float

    @staticmethod
    def fit(
        docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
    ) -> "QualityModel":
        """Fit the model that ``classify_quality`` would use for these documents."""
        return _fit_and_score(docs, trusted, config)[0]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Like ``classify_quality``, without refitting. Unseen languages have no threshold."""
        return self._judge(self.ngrams.score(_prepare_texts(docs)))

    def save(self, path: str) -> None:
        """Save the model to a new path."""
        self.ngrams.save(f"{path}/ngrams")
        params = {"max_loop_share": self.max_loop_share}
        save_model(self.limits.sparkSession, path, params, {"limits": self.limits})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        return cls(KneserNey.load(spark, f"{path}/ngrams"), **load_model(spark, path))

    def _judge(self, scored: DataFrame, *extra_cols: Column | str) -> DataFrame:
        is_high_perplexity = perplexity_to_band("perplexity") > col("last_band")
        is_repetitive = col("n_looped") > self.max_loop_share * col("n_tokens")
        reason = when(is_high_perplexity, "perplexity").when(is_repetitive, "loops")
        return scored.join(broadcast_if_small(self.limits), "language", "left").select(
            "doc_id",
            "lang",
            "n_tokens",
            "n_looped",
            "perplexity",
            F.pow(10.0, col("last_band") / BANDS_PER_DECADE).alias("max_perplexity"),
            reason.isNull().alias("keep"),
            reason.alias("reason"),
            *extra_cols,
        )


def _fit_and_score(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig
) -> tuple[QualityModel, DataFrame]:
    """Return the fitted model and its predictions for ``docs``, whose scores set its thresholds."""
    texts = _prepare_texts(docs)
    splits = _split_trusted_docs(texts, trusted, config)
    training = semi_join(texts, splits.filter("trains").drop("trains"))
    ngrams = KneserNey.fit(training.select("language", "text").distinct(), config.order)
    scored = stage(ngrams.score(texts).join(splits, ["doc_id", "language"], "left"))
    banded = scored.withColumns(
        {"band": perplexity_to_band("perplexity"), "held_out": ~col("trains")}
    )
    thresholds = compute_band_thresholds(
        banded, config.trusted_quantile, config.pool_documents
    )
    model = QualityModel(ngrams, thresholds, config.max_loop_share)
    return model, model._judge(
        scored, expr("trains IS TRUE AS in_training"), *DOC_KEY_COLUMNS
    )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return one row per input row, with its Kneser-Ney ``perplexity`` and a ``keep`` flag.

    ``docs`` must also have a ``lang`` column. ``trusted`` lists the ``doc_id``s of good documents;
    duplicate, null and unknown ids are ignored, and training texts are deduplicated. The other
    output columns are ``doc_id``, ``lang``, ``n_tokens``, ``n_looped`` (tokens in repetition
    loops), the language's ``max_perplexity``, ``in_training``, and the rejection ``reason``:
    ``perplexity``, which takes precedence, or ``loops``.

    The same method applies to any number of trusted documents: each language's model and threshold
    are smoothed towards those of all languages, more strongly the fewer it has. A language with
    none drops outliers relative to its own median. If the whole corpus has fewer than two held-out
    documents, the threshold cannot be estimated; it is null, and only repetitive texts are dropped.

    Null texts are treated as empty, long texts are scored in full, and a null language is treated
    as a separate language. Documents tied at the threshold are all kept, and duplicate rows get the
    same result. Other columns are ignored, and empty input gives empty output.
    """
    _, predictions = _fit_and_score(docs, trusted, config)
    return predictions.drop(*DOC_KEY_COLUMNS)


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all their original columns."""
    _, predictions = _fit_and_score(docs, trusted, config)
    rejected = stage(predictions.filter("NOT keep").select(*DOC_KEY_COLUMNS).distinct())
    return flatten_doc(attach(docs, rejected, "left_anti"))
