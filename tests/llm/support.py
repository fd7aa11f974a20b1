"""Small test corpora. All text in this directory is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.corpus import column_named

SYLLABLES = (
    "an",
    "ber",
    "cho",
    "dé",
    "el",
    "fra",
    "gu",
    "hin",
    "ion",
    "ka",
    "lü",
    "mo",
    "ña",
    "st",
)

# Column names that the operators use internally, for detecting name collisions.
CLASHING_COLUMNS = (
    "doc",
    "doc_order",
    "text_hash",
    "serial",
    "count",
    "key",
    "words",
    "lines",
    "size",
    "number",
    "fingerprint",
    "root",
    "language",
    "band",
    "start",
    "length",
    "block",
    "part",
    "removed",
    "path",
    "meta.url",
)


def random_text(seed: object, n_words: int) -> str:
    """Generate text with a Zipf-like word frequency distribution."""
    rng = random.Random(str(seed))

    def make_word(rank: int) -> str:
        return (make_word(rank // len(SYLLABLES)) if rank else "") + SYLLABLES[
            rank % len(SYLLABLES)
        ]

    return " ".join(make_word(int(3000 ** rng.random())) for _ in range(n_words))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n \n"),
    (903, "One"),
    (
        904,
        "İSTANBUL Straße ΣΟΦΟΣ 日本語 😀\u00a0no-break e\u0301 nul\x00byte <|endoftext|> it's",
    ),
    (905, random_text("repeated", 30)),
    (905, random_text("repeated", 30)),
    (906, random_text("one id", 30)),
    (906, random_text("two texts", 30)),
    (None, random_text("no id", 30)),
    (None, None),
    (-(2**63), random_text("lowest id", 30)),
    (907, random_text("long", 70_000)),
    (908, "z" * 5000),
]


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], lang: str = "en"
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with many extra columns."""
    return (
        create_local_dataframe(spark, rows, "doc_id long, text string")
        .withColumns(
            {"lang": lit(lang), "source": lit("web"), "n_chars": length("text")}
        )
        .withColumns({name: lit(f"own {name}") for name in CLASHING_COLUMNS})
        .repartition(3)
    )


def assert_preserves_columns(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that the input columns come first and the extra columns keep their values."""
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    extra_values = {
        tuple(row)
        for row in result_df.select(*map(column_named, CLASHING_COLUMNS)).collect()
    }
    assert extra_values <= {tuple(f"own {name}" for name in CLASHING_COLUMNS)}


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
