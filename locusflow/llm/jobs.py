"""Jobs that run the corpus operators on the tables in a data directory with production settings.

The SQL constants are DuckDB reference implementations of some jobs; tests compare their results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    split,
    try_sum,
    zeroifnull,
)

from locusflow.llm.clustering import Clustering
from locusflow.llm.corpus import read_corpus_table, resolve_tokenizer_path
from locusflow.llm.decontamination import benchmark_overlap
from locusflow.llm.likelihood import UnigramModel, score_documents
from locusflow.llm.lines import drop_duplicate_lines
from locusflow.llm.mixing import Mix, MixConfig, round_robin_weights
from locusflow.llm.packing import split_into_pieces, assign_pieces_to_sequences
from locusflow.llm.quality import classify_quality
from locusflow.llm.sharding import ShardTree
from locusflow.llm.simhash import near_duplicate_groups
from locusflow.llm.tokens import Vocabulary

# DuckDB has no CRC-32, so the document_split table must supply the held_out flag for each doc_id.
WORD_FREQUENCY_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN document_split USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS serial, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), places AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT is_item, id, serial, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM texts
    )
), windows AS (
    SELECT id AS item_id, ahead AS words FROM places
    WHERE is_item AND len(ahead) = least(n_words, 13)
), passages AS MATERIALIZED (
    SELECT serial, place, size, ahead[:size] AS words
    FROM places, (SELECT DISTINCT len(words) AS size FROM windows)
    WHERE NOT is_item AND size <= len(ahead)
), hits AS (
    SELECT serial, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM passages JOIN windows USING (words)
), totals AS (
    SELECT serial, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (serial) WHERE NOT is_item
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS serial
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT serial, place, floor(1024 * embedding[place]::DOUBLE)::HUGEINT AS x
    FROM usable, range(1, 65) places(place)
), centroids AS (
    SELECT 0 AS round, serial AS cluster, place, x AS c FROM components WHERE serial < 8
    UNION ALL (
        WITH members AS (
            SELECT serial, cluster, sum((x - c) * (x - c)) AS distance
            FROM components JOIN centroids USING (place) GROUP BY serial, cluster
            QUALIFY row_number() OVER (PARTITION BY serial ORDER BY distance, cluster) = 1
        ), sums AS (
            SELECT cluster, place, sum(x) AS total, count(*) AS n
            FROM members JOIN components USING (serial) GROUP BY cluster, place
        )
        SELECT round + 1, cluster, place, coalesce((total - (total % n + n) % n) // n, c)
        FROM centroids LEFT JOIN sums USING (cluster, place) WHERE round < 10
    )
), assigned AS (
    SELECT serial, cluster, sum((x - c) * (x - c)) AS distance
    FROM components JOIN centroids USING (place) WHERE round = 10 GROUP BY serial, cluster
    QUALIFY row_number() OVER (PARTITION BY serial ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids WHERE round = 10 GROUP BY cluster
)
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned JOIN usable USING (serial) JOIN digests USING (cluster)
"""


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled good that have no bad or toxic label."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(
            F.min("quality").alias("quality"), zeroifnull(F.max("toxic")).alias("toxic")
        )
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary for training sequences, with a token boundary at every whitespace."""
    return Vocabulary.from_file(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), wordwise=True
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword model, holding one seventh out of training."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), model, held_out
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a digest of the matched item IDs."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )

    def summarize_items(item_ids: Column) -> dict[str, Column]:
        joined_ids = array_join(sort_array(item_ids.cast("array<string>")), ",")
        return {
            "n_items": size(item_ids).cast("long"),
            "items_sha256": sha2(joined_ids, 256),
        }

    return benchmark_overlap(docs, benchmark_items, describe=summarize_items).drop(
        "spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return drop_duplicate_lines(docs.select("doc_id", "text"))


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes.

    The tree splits on language, length and line count. Identical texts are colocated even if their
    languages differ. ``law`` records the balancing metric (bytes), and ``grown_shard`` is null
    because changing the shard count requires a new tree.
    """
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        {"n_chars": length("text"), "n_lines": array_size(split("text", "\n"))}
    )
    tree = ShardTree.fit(
        docs, ["lang", "n_chars", "n_lines"], shards=shards, gather_copies=True
    )
    return tree.manifest().select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = split_into_pieces(docs, training_vocabulary(tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and quality verdict from a model of trusted documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(docs, trusted_ids(spark, data_dir))


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a data mix 1.5 times the corpus size.

    Sources are weighted 3, 1 and 2 in round-robin order, and each is capped at two epochs.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return Mix.plan(
        docs, round_robin_weights([3, 1, 2]), MixConfig(budget=1.5, max_epochs=2)
    ).usage()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of eight clusters, with inertias and centroid digests."""
    clustering = Clustering.fit(read_corpus_table(spark, data_dir, "embeddings"))
    clusters = clustering.cluster_table()
    serialized_centroid = array_join(col("centroid").cast("array<string>"), ",")
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clusters.agg(try_sum("inertia")).scalar().alias("inertia"),
        sha2(serialized_centroid, 256).alias("centroid_sha256"),
    )
    return clustering.assignments.join(broadcast(cluster_stats), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
