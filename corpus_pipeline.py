"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names. Texts are never
truncated, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from locusflow.llm.corpus import read_corpus_table, flatten_doc
from locusflow.llm.decontamination import drop_contaminated
from locusflow.llm.jobs import training_vocabulary, trusted_ids
from locusflow.llm.lines import drop_duplicate_lines
from locusflow.llm.packing import pack
from locusflow.llm.quality import drop_low_quality
from locusflow.llm.simhash import drop_near_duplicates
from locusflow.storage.scratch import bucketed_versions, stage

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive documents and those rejected by a model trained on the trusted documents.

    Null text is treated as empty, and a null language as a separate language. Documents tied at
    the threshold are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents left with none. Null and blank texts are kept.

    Each line is kept in the document with the smallest id (nulls last). Duplicate rows count as
    one document and all receive the same output text.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("doc"))
    deduped_df = drop_duplicate_lines(nested_docs).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("doc.n_chars"))
    return flatten_doc(deduped_df, {"text": col("text"), "n_chars": n_chars})


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster.

    The row with the smallest id is kept, only once if it is duplicated. In the default stage
    order, texts are compared after line deduplication.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 2,048-token sequences. Null text yields only the end token.

    Long texts span multiple sequences, length ties are broken by id, and duplicate rows are kept.
    """
    return pack(docs, training_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack_sequences),
]

# Line deduplication strips the lines a near duplicate shares with its original, so SimHash may not
# match the remainder. This order drops the whole duplicate at the cost of fingerprinting more text.
DEDUP_FIRST_STAGES = [STAGES[index] for index in (0, 2, 1, 3, 4)]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage.

    The texts are shuffled once to bucket them by id; after that, only per-document results are
    shuffled to join with them. Each stage's input is deleted as soon as its output is written.
    """
    *filter_stages, (_, final_stage) = stages
    with bucketed_versions(spark, "doc_id") as materialize:
        docs = materialize(read_corpus_table(spark, sf_dir, "documents"))
        for _, stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
