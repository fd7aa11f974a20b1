"""Corpus table readers and helpers for joining results back to documents.

Documents are any DataFrame with an integer ``doc_id`` and a ``text``. Both are nullable, and ids
need not be unique. The two form a composite key, so rows that match on both are treated as the
same document. Where order matters, documents are sorted by ascending id, nulls last.
"""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from locusflow.operators.joins import fits_broadcast
from locusflow.sources.tables import require_columns

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}
DOC_KEY_COLUMNS = ["doc_order", "text_hash"]
_NULL_ID_SORT_KEY = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, failing fast if a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, TABLES[name], f"{name} in {data_dir}")
    return df.select(*TABLES[name])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as fields."""
    return col(f"`{name.replace('`', '``')}`")


def null_safe_key(value: Column, nulls_last: bool = False) -> Column:
    """Encode a nullable string as a non-null join and sort key, with null as a distinct value."""
    return coalesce(concat(lit("+"), value), lit("-" if nulls_last else ""))


def decodable(name: str) -> Column:
    """Replace invalid UTF-8 in a string column with U+FFFD, so that Python can decode it."""
    return make_valid_utf8(column_named(name)).alias(name)


def doc_key_columns() -> list[Column]:
    """Return the two non-null ``DOC_KEY_COLUMNS``, which identify and order documents."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY)).alias("doc_order"),
        xxhash64("text").alias("text_hash"),
    ]


def attach(docs: DataFrame, annotations: DataFrame, how: str = "left") -> DataFrame:
    """Join the materialized ``annotations`` table to documents on ``DOC_KEY_COLUMNS``.

    The document columns are nested in a ``doc`` struct to avoid name collisions. Document text is
    not shuffled if the annotations are small enough to broadcast, or if the documents are bucketed
    by ``doc_id``.
    """
    doc, (doc_order, text_hash) = struct("*").alias("doc"), doc_key_columns()
    if fits_broadcast(annotations):
        return docs.select(doc, doc_order, text_hash).join(
            broadcast(annotations), DOC_KEY_COLUMNS, how
        )
    # Bucketing only applies to a join on the raw id, so rows with a null id are joined separately.
    # Parquet skips the row groups that contain no null ids.
    doc_id = col("doc_id").cast("long")
    with_id = docs.filter(doc_id.isNotNull()).select(
        doc, doc_id.alias("doc_order"), text_hash
    )
    without_id = docs.filter(doc_id.isNull()).select(doc, doc_order, text_hash)
    null_id_annotations = annotations.filter(col("doc_order") == _NULL_ID_SORT_KEY)
    return with_id.join(annotations, DOC_KEY_COLUMNS, how).union(
        without_id.join(null_id_annotations, DOC_KEY_COLUMNS, how)
    )


def flatten_doc(
    df: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``doc`` struct into top-level columns, adding or replacing ``columns``."""
    doc = col("doc")
    for name, value in (columns or {}).items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")
