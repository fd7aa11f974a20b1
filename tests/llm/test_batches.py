import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from locusflow.llm.batches import split_batches_by_bytes, rebatch_by_key
from locusflow.llm.bloom import bloom_filter, might_contain
from locusflow.llm.ngrams import hash_strings, key_of_words, ngram_keys


@given(st.lists(st.lists(st.none() | st.text("ab", max_size=30))))
def test_split_batches_preserves_rows_and_respects_byte_limit(columns):
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in columns
    ]
    slices = [
        batch["text"].to_pylist() for batch in split_batches_by_bytes(batches, limit=20)
    ]
    assert sum(slices, []) == sum(columns, [])
    assert all(
        texts and sum(len(text or "") for text in texts[:-1]) <= 20 for texts in slices
    )


@given(st.lists(st.integers(0, 9)), st.integers(1, 5))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    groups = [
        t["key"].to_pylist()
        for t in rebatch_by_key(table.to_batches(batch_size), "key", 16)
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


def test_ngram_keys_match_between_spark_and_numpy(spark):
    words = ["naïve", "b", "日本", "d"]
    numpy_keys = ngram_keys(hash_strings(word.encode() for word in words), 4).view(
        np.int64
    )
    keys_df = spark.range(1).select(
        *(key_of_words(lit(words[-n:])) for n in (1, 2, 3, 4))
    )
    assert list(keys_df.first()) == numpy_keys[:, -1].tolist()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).select(
        xxhash64(col("id").cast("string")).alias("key")
    )
    probe_keys = hash_strings(b"%d" % number for number in range(400_000))
    with bloom_filter(keys_df) as broadcast_filter:
        matches = might_contain(broadcast_filter.value, probe_keys)
    assert matches[:200_000].all()
    assert matches[200_000:].mean() < 0.02
