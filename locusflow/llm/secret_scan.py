"""Credential detection: a broad regex finds candidates, and a random forest drops false positives.

The forest is trained on manually labelled findings. Its features are a candidate's length,
character transitions, dictionary coverage, and the learned odds of the words around it and in its
document's path. Everything uses built-in Spark functions; no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    try_divide,
    xxhash64,
    zeroifnull,
)

from locusflow.functions.barriers import compute_once
from locusflow.functions.literals import array_literal
from locusflow.llm.bands import top_score_filter
from locusflow.llm.candidates import (
    CREDENTIAL_WORDS,
    QUOTE,
    ASSIGNMENT_OPERATOR,
    find_candidates,
)
from locusflow.llm.forest import fit_forest
from locusflow.llm.model_files import load_model, save_model
from locusflow.llm.word_odds import CONTEXT_FIELDS, WordOdds
from locusflow.operators.joins import semi_join
from locusflow.storage.scratch import stage

_SHORTEST_WORD, _LONGEST_WORD = 4, 8


def build_corpus_dictionary(docs: DataFrame, size: int | None = None) -> DataFrame:
    """Return every word of 4 to 8 letters that appears in at least two documents.

    If ``size`` is given, keep at most that many words, ranked by document frequency.
    """
    pattern = lit(rf"\b[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+\b")
    words = array_distinct(regexp_extract_all("text", pattern, 0))
    counts = stage(
        docs.select(explode_outer(words).alias("word"))
        .groupBy(lower("word").alias("word"))
        .agg(count("word").alias("documents"))
        .filter("documents > 1")
    )
    if size is not None:
        counts = counts.filter(top_score_filter(counts, col("documents"), size))
    return counts.select("word")


def _compute_dictionary_coverage(
    findings: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count the characters of each distinct candidate that are covered by a dictionary word."""
    lookahead_pattern = lit(f"(?=([a-z]{{0,{_LONGEST_WORD}}}))")
    lookaheads = posexplode(
        regexp_extract_all(lower("candidate"), lookahead_pattern, 1)
    )
    substrings = (
        findings.select("candidate_hash", "candidate")
        .distinct()
        .select("candidate_hash", lookaheads.alias("position", "letters"))
        .filter(length("letters") >= _SHORTEST_WORD)
        .withColumn("size", explode(sequence(lit(_SHORTEST_WORD), length("letters"))))
        .withColumn("word", left("letters", "size"))
    )
    covered_positions = sequence("position", col("position") + col("size") - 1)
    return (
        semi_join(substrings, dictionary)
        .groupBy("candidate_hash")
        .agg(
            F.size(array_distinct(flatten(collect_list(covered_positions)))).alias(
                "covered"
            )
        )
    )


def _features() -> dict[str, Column]:
    def match_ratio(pattern: str) -> Column:
        return try_divide(regexp_count("candidate", lit(pattern)), length("candidate"))

    return {
        "length": length("candidate"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hex_digits": match_ratio("[0-9A-Fa-f]"),
        "separators": match_ratio("[-_/.]"),
        "symbols": match_ratio("[^-_/.A-Za-z0-9]"),
        "class_changes": match_ratio("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "letter_digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_ratio("[a-z](?=[A-Z])"),
        "consonant_pairs": match_ratio("(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])"),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": try_divide("covered", length("candidate")),
        "assigned": col("before").rlike(f"(?:{ASSIGNMENT_OPERATOR}|>){QUOTE}?$"),
        **{
            f"{field}_for": greatest(array_max(f"odds_{field}"), lit(0.0))
            for field in CONTEXT_FIELDS
        },
        **{
            f"{field}_against": least(array_min(f"odds_{field}"), lit(0.0))
            for field in CONTEXT_FIELDS
        },
    }


def with_features(
    findings: DataFrame, dictionary: DataFrame, word_odds: WordOdds
) -> DataFrame:
    """Add the random forest's feature columns to findings. Null strings are treated as empty."""
    filled = findings.fillna("", ["candidate", "before", "after", "path"])
    staged = stage(filled.withColumn("candidate_hash", xxhash64("candidate")))
    with_coverage = staged.join(
        stage(_compute_dictionary_coverage(staged, dictionary)),
        "candidate_hash",
        "left",
    )
    feature_cols = (
        zeroifnull(v.cast("double")).alias(name) for name, v in _features().items()
    )
    return word_odds.attach(with_coverage).select(*findings.columns, *feature_cols)


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest (one SQL expression per tree) and the lookup data for its features."""

    trees: list[str]
    dictionary: DataFrame
    words: WordOdds

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        dictionary: DataFrame,
        max_examples: int = 20_000,
        num_trees: int = 24,
        max_depth: int = 7,
    ) -> "SecretScanner":
        """Train on rows from ``find_candidates`` labelled with a boolean ``is_secret``.

        Unlabelled rows and duplicates are dropped, then at most ``max_examples`` rows are sampled
        by hash. If the sample does not contain both classes, no forest is trained and the scanner
        reports every candidate. ``dictionary`` must have a lower-case ``word`` column.
        """
        spark = labelled.sparkSession
        keywords = array_literal(CREDENTIAL_WORDS, "string")
        vocabulary = stage(
            dictionary.select("word").union(spark.range(1).select(explode(keywords)))
        )
        columns = ["candidate", "before", "after", "path", "is_secret"]
        deduplicated = stage(
            labelled.select(columns).dropna(subset="is_secret").distinct()
        )
        sample_priority = 1 / (shiftrightunsigned(xxhash64(*columns), 12) + 1)
        sampled = deduplicated.filter(
            top_score_filter(deduplicated, sample_priority, max_examples)
        )
        if sampled.select("is_secret").distinct().count() < 2:
            return cls(["1D"], vocabulary, WordOdds({}))
        word_odds = WordOdds.fit(sampled)
        # A single sorted partition makes the bootstrap, and so the forest, reproducible on any cluster.
        examples = stage(
            with_features(sampled, vocabulary, word_odds)
            .repartition(1)
            .sortWithinPartitions(columns)
            .withColumn("label", col("is_secret").cast("double"))
            .drop(*columns)
        ).coalesce(1)
        feature_names = examples.drop("label").columns
        return cls(
            fit_forest(examples, feature_names, "label", num_trees, max_depth),
            vocabulary,
            word_odds,
        )

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score rows from ``find_candidates``, returning ``probability`` and ``is_secret``."""
        findings = findings.select(
            "doc_id", "start", "candidate", "before", "after", "path"
        )
        featurized = stage(with_features(findings, self.dictionary, self.words))
        # Use a higher-order function so codegen does not put all trees in one method too large to compile.
        votes = aggregate(
            array(*map(expr, self.trees)), lit(0.0), lambda acc, x: acc + x
        )
        scored = compute_once(featurized, {"probability": votes / len(self.trees)})
        is_secret = (col("probability") >= threshold).alias("is_secret")
        return scored.select("doc_id", "start", "candidate", "probability", is_secret)

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Find and classify every candidate in the documents, omitting the full secret value.

        The columns are ``doc_id``, ``start``, ``length``, ``preview`` (the first few characters),
        ``probability`` and ``is_secret``. The threshold is inclusive. Edge cases are handled as in
        ``find_candidates``, and empty input gives empty output.
        """
        return self.judge(find_candidates(docs, path_col), threshold).select(
            "doc_id",
            "start",
            length("candidate").cast("long").alias("length"),
            left("candidate", least(length("candidate") / 5, lit(4)).cast("int")).alias(
                "preview"
            ),
            "probability",
            "is_secret",
        )

    def save(self, path: str) -> None:
        """Save the scanner to a new path. Labelled findings are not included."""
        params = {"trees": self.trees, "words": self.words.odds}
        save_model(
            self.dictionary.sparkSession, path, params, {"dictionary": self.dictionary}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretScanner":
        """Load a scanner written by ``save``."""
        saved = load_model(spark, path)
        return cls(saved["trees"], saved["dictionary"], WordOdds(saved["words"]))
