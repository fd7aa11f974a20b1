"""Log-odds features for the words around a finding and in its path, learned from labeled data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sqrt,
    transform,
    try_element_at,
)

from locusflow.functions.barriers import compute_once
from locusflow.functions.literals import array_literal
from locusflow.operators.ranking import top_n_rows

# The word immediately before a finding, the three words on each side, and all words in its path.
CONTEXT_FIELDS = ("nearest", "before", "after", "path")
# A word is significant if its secret count is at least this many standard deviations from chance.
_MIN_DEVIATIONS = 3


def _words(column: str) -> Column:
    camel_case_split = regexp_replace(
        coalesce(column, lit("")), "(?<=[a-z])(?=[A-Z])", " "
    )
    return regexp_extract_all(lower(camel_case_split), lit(r"\p{L}+"), 0)


def _words_by_context_field() -> dict[str, Column]:
    nearest, before = (F.slice(reverse(_words("before")), 1, n) for n in (1, 3))
    return dict(
        zip(
            CONTEXT_FIELDS,
            (nearest, before, F.slice(_words("after"), 1, 3), _words("path")),
        )
    )


@dataclass(frozen=True)
class WordOdds:
    """Each word's contribution to the log odds of a secret, by context field. Others count as 0."""

    odds: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, examples: DataFrame, max_words: int = 128) -> "WordOdds":
        """Learn each context field's most significant words from materialized, labeled findings.

        Some of the findings must be secrets. Statistically insignificant words are excluded, so
        rare words cannot leak labels to the forest that is fitted on the same findings.
        """
        [base_rate] = examples.agg(avg(col("is_secret").cast("int"))).first()
        map_args = (
            x
            for field, words in _words_by_context_field().items()
            for x in (lit(field), words)
        )
        secrets, n = col("secrets"), col("n")
        significant_words = (
            examples.select(
                "is_secret", explode(create_map(*map_args)).alias("place", "words")
            )
            .withColumn("word", explode(array_distinct("words")))
            .groupBy("place", "word")
            .agg(count_if("is_secret").alias("secrets"), count("*").alias("n"))
            .withColumn(
                "deviations",
                F.abs(secrets - n * base_rate) / sqrt(n * base_rate * (1 - base_rate)),
            )
            .filter(col("deviations") >= _MIN_DEVIATIONS)
            .withColumn(
                "odds",
                log((secrets / base_rate + 1) / ((n - secrets) / (1 - base_rate) + 1)),
            )
        )
        top_words = top_n_rows(
            significant_words, [desc("deviations"), "word"], max_words, "place"
        ).collect()
        return cls(
            {
                field: {r.word: r.odds for r in top_words if r.place == field}
                for field in CONTEXT_FIELDS
            }
        )

    def attach(self, findings: DataFrame) -> DataFrame:
        """Add an ``odds_<field>`` array of log odds per context field, null for unknown words."""

        def lookup_odds(field: str, words: Column) -> Column:
            field_odds = self.odds.get(field, {})
            odds_map = map_from_arrays(
                array_literal(field_odds, "string"),
                array_literal(field_odds.values(), "double"),
            )
            return transform(words, lambda word: try_element_at(odds_map, word))

        columns = {
            f"odds_{field}": lookup_odds(field, words)
            for field, words in _words_by_context_field().items()
        }
        return compute_once(findings, columns)
