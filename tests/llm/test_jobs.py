"""End-to-end tests for the LLM jobs and the corpus pipeline on full data directories."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

import corpus_pipeline
from locusflow.functions.literals import create_local_dataframe
from locusflow.llm import jobs
from locusflow.llm.clustering import ClusteringConfig
from locusflow.llm.corpus import TABLES
from locusflow.llm.packing import ID_TYPE
from locusflow.llm.simhash import simhash
from locusflow.storage.scratch import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_documents,
    random_text,
)
from tests.llm.test_clustering import reference_clustering
from tests.llm.test_mixing import reference_targets, count_words
from tests.plain_python import read_rows
from tests.support import LARGE_DATA_OPTIONS, assert_same_rows, session_options

QUESTION = random_text("question", 30)
FOOTER = random_text("footer", 12)


def run_sql(statement, data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        ids = [
            doc_id
            for (doc_id,) in connection.execute(
                "SELECT doc_id FROM documents"
            ).fetchall()
        ]
        held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids]
        connection.register(
            "document_split", pa.table({"doc_id": ids, "held_out": held_out})
        )
        return pa.table(connection.sql(statement))


def write_corpus(spark, data_dir, rows, labels, benchmark):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    tables = {
        "labels": create_local_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, benchmark, "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_packs(sequences, texts):
    packed = [
        np.frombuffer(row.ids, ID_TYPE)[: row.n_tokens] for row in sequences.collect()
    ]
    tokenizer = Tokenizer.from_str(jobs.training_vocabulary().definition)
    expected = [i for text in texts for i in (*tokenizer.encode(text or "").ids, 1)]
    assert sorted(np.concatenate(packed).tolist()) == sorted(expected)


@pytest.fixture(scope="module")
def texts(small_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}


def test_word_frequency_scores_match_reference_sql(spark, small_dir):
    scores = jobs.lattice_scores(spark, small_dir).toArrow()
    assert_same_rows(
        scores.drop("score"), run_sql(jobs.WORD_FREQUENCY_SCORES_SQL, small_dir)
    )
    assert np.corrcoef(scores["score"], scores["base_score"])[0, 1] > 0.9


def test_contamination_report_matches_reference_sql(spark, small_dir):
    expected = run_sql(jobs.CONTAMINATION_REPORT_SQL, small_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.contamination_report(spark, small_dir), expected)


def test_duplicates_share_hex_fingerprint_and_component_id(spark, small_dir, texts):
    rows = {row.doc_id: row for row in jobs.simhash_groups(spark, small_dir).collect()}
    for doc_id, text in texts.items():
        first_id = min(other_id for other_id in texts if texts[other_id] == text)
        assert rows[doc_id].fingerprint == f"{simhash(text.encode(), 4) % 2**64:016x}"
        assert rows[doc_id].component_id == rows[first_id].component_id <= first_id


def test_line_dedup_removes_all_duplicate_lines(spark, small_dir, texts):
    rows = jobs.deduplicated_lines(spark, small_dir).collect()
    before = [line for text in texts.values() for line in text.splitlines()]
    after = [line for row in rows for line in row.text.splitlines()]
    assert (
        len(after)
        == len(set(after))
        == len(before) - sum(row.n_removed for row in rows)
    )
    assert 0.95 * len(set(before)) < len(after) < len(before) and len(rows) == len(
        texts
    )


def test_shard_size_skew_is_bounded_by_largest_document(spark, small_dir, texts):
    shard_sizes = np.zeros(16)
    for row in jobs.shard_manifest(spark, small_dir).collect():
        text = texts[row.doc_id].encode()
        assert (*row[1:4], row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
    assert abs(shard_sizes - shard_sizes.mean()).max() <= max(
        len(text.encode()) for text in texts.values()
    )


def test_packing_layout_checksums_match_token_ids(spark, small_dir, texts):
    tokenizer = Tokenizer.from_str(jobs.training_vocabulary().definition)
    ids_by_doc = {
        i: np.array([*tokenizer.encode(text).ids, 1], ID_TYPE)
        for i, text in texts.items()
    }
    expected = [
        (
            doc_id,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(piece),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 2048)
    ]
    rows = jobs.packing_layout(spark, small_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert sum(map(len, ids_by_doc.values())) > 0.98 * 2048 * len(
        {row.sequence_id for row in rows}
    )


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    predictions = jobs.quality_verdicts(spark, medium_dir).filter("NOT in_training")
    labelled = predictions.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_mix_usage_matches_reference_targets(spark, small_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"]) for r in read_rows(small_dir, "documents")
    ]
    sizes, targets = reference_targets(rows)
    usage = {row.doc_id: row for row in jobs.mix_usage(spark, small_dir).collect()}
    expected = [
        (i, count_words(text), sizes[s], float(targets[s])) for i, text, s in rows
    ]
    assert_same_rows([row[:4] for row in usage.values()], expected)
    for source, target in targets.items():
        assert (
            abs(sum(usage[row[0]].taken for row in rows if row[2] == source) - target)
            <= 0.5
        )


def test_embedding_clusters_match_reference_kmeans_and_sql(spark, small_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(small_dir, "embeddings")
    ]
    centroids, assignments = reference_clustering(
        rows, ClusteringConfig(8, 10, 64, 1024, seed=3)
    )
    inertias = [
        sum(d for _, label, d in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    clusters = jobs.embedding_clusters(spark, small_dir).toArrow()
    assert_same_rows(clusters, expected)
    assert_same_rows(clusters, run_sql(jobs.EMBEDDING_CLUSTERS_SQL, small_dir))


def test_trusted_ids_require_positive_non_conflicting_labels(spark, tmp_path):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
    ]
    data_dir = write_corpus(spark, tmp_path, [], labels, [])
    assert_same_rows(jobs.trusted_ids(spark, data_dir), [(1,), (2,)])


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, random_text(n, 100) + f"\n{FOOTER}" * (n % 4 == 0)) for n in range(200)
    ]
    long_line = random_text("long line", 3000)
    injected_rows = [
        (300, random_text("junk", 100).upper().replace(" ", "!! ")),
        (301, clean_rows[0][1]),
        (302, long_line),
        (303, f"two {long_line} edits"),
        (304, f"{random_text('leak', 200)} {QUESTION}"),
    ]
    labels = [(n, 1, 0) for n in range(200)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *injected_rows, *EDGE_CASE_ROWS],
        labels,
        [(1, QUESTION)],
    )

    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {doc_id for doc_id, _ in clean_rows + injected_rows}
    removed_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, data_dir))
        assert_preserves_columns(docs, source_df)
        output_rows = docs.collect()
        removed_by_stage[name] = remaining_ids - {row.doc_id for row in output_rows}
        remaining_ids -= removed_by_stage[name]
    assert docs.columns == source_df.columns
    assert removed_by_stage == {
        "quality_classifier": {300},
        "line_dedup": {301},
        "simhash_near_dedup": {303},
        "benchmark_decontamination": {304},
    }
    assert [row.doc_id for row in output_rows if FOOTER in (row.text or "")] == [0]
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )

    # The full pipeline buckets its documents, and these options prevent broadcasting filter results.
    with session_options(spark, LARGE_DATA_OPTIONS):
        assert_packs(
            corpus_pipeline.run(spark, data_dir), [row.text for row in output_rows]
        )


def test_dedup_first_stages_remove_all_paragraphs_of_near_duplicate(spark, tmp_path):
    clean_rows = [(n, random_text(n, 100)) for n in range(200)]
    paragraphs = [random_text(f"paragraph {n}", 600) for n in range(5)]
    edited_paragraph = f"two {paragraphs[-1]} edits"
    original = (300, "\n".join(paragraphs))
    near_duplicate = (301, "\n".join([*paragraphs[:-1], edited_paragraph]))
    labels = [(n, 1, 0) for n in range(200)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, original, near_duplicate],
        labels,
        [(1, QUESTION)],
    )

    sequences = corpus_pipeline.run(spark, data_dir, corpus_pipeline.DEDUP_FIRST_STAGES)
    assert_packs(sequences, [text for _, text in (*clean_rows, original)])
    deduped_df = corpus_pipeline.deduplicate_lines(
        spark, make_documents(spark, [original, near_duplicate]), data_dir
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [original, (301, edited_paragraph)]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_rejects_table_missing_required_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="lacks the columns doc_id, text"):
        jobs.simhash_groups(spark, str(tmp_path))
