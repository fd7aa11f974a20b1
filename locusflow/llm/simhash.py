"""Near-duplicate document detection using SimHash fingerprints and pigeonring filtering."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from locusflow.llm.batches import split_batches_by_bytes, to_utf8_bytes
from locusflow.llm.components import find_component_roots
from locusflow.llm.corpus import DOC_KEY_COLUMNS, attach, doc_key_columns, flatten_doc
from locusflow.llm.ngrams import hash_strings
from locusflow.llm.pigeonring import find_spanning_links
from locusflow.storage.scratch import stage, workspace

# Bit votes are summed in chunks small enough not to overflow a 16-bit counter.
_MAX_VOTES_PER_CHUNK = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = hash_strings(map(b" ".join, zip(*shifted)))
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[start : start + _MAX_VOTES_PER_CHUNK].view(np.uint8)
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        fingerprints = [
            simhash(text, shingle_words) for text in to_utf8_bytes(batch["text"])
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, document key, fingerprint and its group's ``root`` fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    with workspace(docs.sparkSession) as materialize:
        fingerprints = materialize(
            docs.select(
                col("doc_id").cast("long"), *doc_key_columns(), "text"
            ).mapInArrow(
                partial(_fingerprint_batches, shingle_words),
                "doc_id long, doc_order long, text_hash long, fingerprint long",
            )
        )
        edges = find_spanning_links(
            materialize(fingerprints.select("fingerprint").distinct()), max_distance
        )
        roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
        with_roots = fingerprints.join(roots, "fingerprint", "left")
        return stage(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words``
    forms a single shingle. Null or blank text has fingerprint 0, which is matched like any other.
    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, and is null only if all its ids are null.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Texts
    are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    component_ids = stage(
        grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return grouped.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, with all its columns.

    Exactly one row per group is kept, even if the first document appears more than once.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance)
    doc_key = struct(*DOC_KEY_COLUMNS)
    duplicate_groups = stage(
        grouped.groupBy("root")
        .agg(F.min(doc_key).alias("first"), count("*").alias("members"))
        .filter("members > 1")
    )
    duplicate_keys = stage(
        grouped.join(duplicate_groups, "root")
        .groupBy(*DOC_KEY_COLUMNS, (doc_key == col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    deduplicated = attach(
        docs, duplicate_keys.filter("stays"), "left_semi"
    ).dropDuplicates(DOC_KEY_COLUMNS)
    return flatten_doc(
        attach(docs, duplicate_keys, "left_anti").unionByName(deduplicated)
    )
