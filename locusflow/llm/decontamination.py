"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A passage that contains k of a
window's n shingles must contain at least one of any n - k + 1, so only that prefix of the rarest
shingles is joined with the corpus (Chaudhuri et al., 2006; Xiao et al., 2008). Length and position
filters then prune candidates where the window cannot fit, and the rest are verified word by word.

The benchmark may be of any size: it is joined as a table, and tasks hold only Bloom filters of it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    zeroifnull,
    zip_with,
)

from locusflow.functions.barriers import compute_once
from locusflow.llm.batches import (
    split_batches_by_bytes,
    sizes_to_offsets,
    to_utf8_bytes,
)
from locusflow.llm.bloom import bloom_filter, might_contain
from locusflow.llm.corpus import DOC_KEY_COLUMNS, attach, doc_key_columns, flatten_doc
from locusflow.llm.item_sets import find_item_sets
from locusflow.llm.ngrams import hash_words, key_of_words, ngram_keys
from locusflow.operators.joins import lookup_join
from locusflow.storage.scratch import Materializer, stage, workspace

# Word characters are ASCII letters, digits and all non-ASCII characters. This is defined both as a
# regex for Spark and as a byte translation table for Python tasks, which also lowercases A-Z.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
).lower()

_PROBE_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "position": pa.int64(),
        "excerpt_start": pa.int64(),
        "excerpt": pa.binary(),
    }
)
_PROBED_SCHEMA = (
    "doc_id long, doc_order long, text_hash long, n_words long, "
    "probes array<struct<key: long, position: long, excerpt_start: long, excerpt: binary>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark items and flagging documents as contaminated."""

    # Number of consecutive item words per window. A shorter item forms a single window.
    window_words: int = 13
    shingle_words: int = 3
    # Minimum fraction of a window's shingles a passage must match by position; 1 is an exact match.
    min_containment: Fraction = Fraction(1)
    # Minimum fraction of a document's words in matching passages for it to count as contaminated.
    min_hit_share: Fraction = Fraction(1, 20)

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "sizes must be positive, and min_containment must lie in (0, 1]"
            )


def _ceil_fraction(share: Fraction | float, count: Column) -> Column:
    ratio = Fraction(share).limit_denominator()
    return ceil(count.cast("long") * ratio.numerator / ratio.denominator)


def _sliding_windows(words: Column, size: int) -> Column:
    """Return all sliding windows of ``size`` elements, or the whole array if it is shorter."""
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words, start, size))


def _build_item_windows(benchmark: DataFrame, rule: OverlapConfig) -> DataFrame:
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    items = compute_once(
        benchmark.select("item_id", "text"),
        {"words": regexp_extract_all(lowercased, lit(_WORD), 0)},
    )
    windows = explode(_sliding_windows(col("words"), rule.window_words))
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", windows.alias("words"))
        .select("item_id", array_join("words", " ").alias("window"))
        .distinct()
    )


def _filter_shingles(
    texts: list[list[bytes]], widths: list[int], sieve: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each width with the keys, text indices and word positions of its Bloom filter hits."""
    hashes, sizes = hash_words(texts)
    offsets = sizes_to_offsets(sizes)
    keys = ngram_keys(hashes, max(widths, default=0))
    for width in widths:
        ends = np.flatnonzero(might_contain(sieve, keys[width - 1]))
        text_indices = np.searchsorted(offsets, ends, "right") - 1
        positions = ends - offsets[text_indices] - (width - 1)
        in_bounds = positions >= 0
        yield width, keys[width - 1, ends[in_bounds]].view(np.int64), text_indices[
            in_bounds
        ], positions[in_bounds]


def _split_words(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [
        text.translate(_NORMALIZATION_TABLE).split()
        for text in to_utf8_bytes(batch["text"])
    ]


def _count_shingles(
    widths: list[int], sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        for _, keys, _, _ in _filter_shingles(_split_words(batch), widths, sieve.value):
            unique_keys, counts = np.unique(keys, return_counts=True)
            yield pa.record_batch({"key": unique_keys, "frequency": counts})


def _emit_probes(
    rule: OverlapConfig,
    widths: list[int],
    sieve: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each text's prefix shingles, with all surrounding words their windows could cover."""
    for batch in split_batches_by_bytes(batches):
        texts = _split_words(batch)
        probes = [[] for _ in texts]
        for width, *shingles in _filter_shingles(texts, widths, sieve.value):
            context_size = (
                rule.window_words - width if width == rule.shingle_words else 0
            )
            for key, text_index, position in zip(
                *(column.tolist() for column in shingles)
            ):
                start = max(position - context_size, 0)
                excerpt = b" ".join(
                    texts[text_index][start : position + width + context_size]
                )
                probes[text_index].append((key, position, start, excerpt))
        yield (
            batch.drop_columns("text")
            .append_column("n_words", pa.array(map(len, texts), pa.int64()))
            .append_column("probes", pa.array(probes, pa.list_(_PROBE_TYPE)))
        )


def _collect_shingle_widths(shingles: DataFrame) -> list[int]:
    return [row.width for row in shingles.select("width").distinct().collect()]


def _select_prefix_shingles(
    docs: DataFrame, item_windows: DataFrame, rule: OverlapConfig
) -> DataFrame:
    """Select each window's prefix of rarest shingles, dropping those absent from the corpus."""
    windows = compute_once(
        item_windows.select("window").distinct(), {"words": split("window", " ")}
    )
    with workspace(docs.sparkSession) as materialize:
        shingles = materialize(
            windows.select(
                "window",
                F.size("words").alias("size"),
                least(F.size("words"), lit(rule.shingle_words)).alias("width"),
                posexplode(
                    transform(
                        _sliding_windows(col("words"), rule.shingle_words), key_of_words
                    )
                ).alias("offset", "key"),
            )
        )
        with bloom_filter(shingles) as bloom:
            count_fn = partial(
                _count_shingles, _collect_shingle_widths(shingles), bloom
            )
            frequencies = materialize(
                docs.select("text")
                .mapInArrow(count_fn, "key long, frequency long")
                .groupBy("key")
                .agg(F.sum("frequency").alias("frequency"))
            )
        by_frequency = Window.partitionBy("window").orderBy(
            zeroifnull("frequency"), "offset"
        )
        n_shingles = col("size") - col("width") + 1
        return stage(
            shingles.join(frequencies, "key", "left")
            .withColumn("needed", _ceil_fraction(rule.min_containment, n_shingles))
            .withColumn("rank", row_number().over(by_frequency))
            .filter(
                (col("rank") <= n_shingles - col("needed") + 1) & (col("frequency") > 0)
            )
            .drop("rank", "frequency")
        )


def _find_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, rule: OverlapConfig
) -> DataFrame:
    """Return verified matches: document ``serial``, ``start`` and ``end`` word, and ``window``."""
    candidates = (
        doc_probes.select("serial", "n_words", inline("probes"))
        .join(prefixes, "key")
        .filter("size <= n_words")
        .withColumn("start", col("position") - col("offset"))
        .withColumn("end", col("start") + col("size"))
        .filter("start >= 0 AND end <= n_words")
    )
    excerpt = split(col("excerpt").cast("string"), " ")
    passage = F.slice(
        excerpt, (col("start") - col("excerpt_start") + 1).cast("int"), "size"
    )
    compared = compute_once(
        candidates,
        {"same": zip_with(passage, split("window", " "), lambda a, b: a == b)},
    )
    matched_shingles = F.filter(
        _sliding_windows(col("same"), rule.shingle_words),
        lambda flags: array_min(flags),
    )
    verified = compared.filter(F.size(matched_shingles) >= col("needed"))
    return verified.select("serial", "start", "end", "window")


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's matches into disjoint ``spans`` with total length ``n_hit``."""
    by_position = Window.partitionBy("serial").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.select(
            "serial", "start", "end", (col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("span", count_if("after_gap").over(by_position))
        .groupBy("serial", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("serial")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _find_overlaps(
    docs: DataFrame,
    item_windows: DataFrame,
    rule: OverlapConfig,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document overlap results and the underlying occurrences.

    Each result row has a ``serial``, the document key, its hits and the ``contaminated`` flag.
    """
    prefixes = _select_prefix_shingles(docs, item_windows, rule)
    with bloom_filter(prefixes) as bloom:
        doc_probes = stage(
            docs.select(col("doc_id").cast("long"), *doc_key_columns(), "text")
            .mapInArrow(
                partial(_emit_probes, rule, _collect_shingle_widths(prefixes), bloom),
                _PROBED_SCHEMA,
            )
            .withColumn("serial", monotonically_increasing_id())
        )
    occurrences = materialize(_find_occurrences(doc_probes, prefixes, rule))
    meets_threshold = col("n_hit") >= _ceil_fraction(rule.min_hit_share, col("n_words"))
    overlaps = doc_probes.join(
        stage(_merge_hit_spans(occurrences)), "serial", "left"
    ).withColumns(
        {
            "n_hit": zeroifnull("n_hit"),
            "spans": coalesce("spans", array()),
            "contaminated": meets_threshold.eqNullSafe(True),
        }
    )
    return overlaps, occurrences


def _item_id_columns(item_ids: Column) -> dict[str, Column]:
    return {"item_ids": item_ids}


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapConfig = OverlapConfig(),
    describe: Callable[[Column], dict[str, Column]] = _item_id_columns,
) -> DataFrame:
    """Return one row per input row, reporting its overlap with the benchmark's ``text`` column.

    The columns are ``doc_id``, ``n_words``, ``n_hit``, the hit ``spans`` (zero-based word offsets,
    end exclusive), the sorted ``item_ids`` with a matching window, and ``contaminated``. The id
    lists get long when many items share an instruction; pass ``describe`` to replace each distinct
    list with derived columns, such as its length.

    Null text is treated as empty in both inputs, and text is never truncated. Benchmark rows with
    the same id form one item; rows with a null id produce hits but are not listed. An empty
    benchmark flags no documents, and empty ``docs`` give an empty result. Other columns are
    ignored.
    """
    with workspace(docs.sparkSession) as materialize:
        item_windows = materialize(_build_item_windows(benchmark, rule))
        overlaps, occurrences = _find_overlaps(docs, item_windows, rule, materialize)
        doc_item_sets, item_sets = find_item_sets(
            occurrences, item_windows, materialize
        )
        summary_columns = describe(col("item_ids"))
        summaries = stage(
            item_sets.withColumns(summary_columns).select("item_set", *summary_columns)
        )
    defaults = describe(array().cast(item_sets.schema["item_ids"].dataType))
    item_columns = (
        coalesce(name, value).alias(name) for name, value in defaults.items()
    )
    return overlaps.join(
        lookup_join(doc_item_sets, summaries, ["item_set"]), "serial", "left"
    ).select("doc_id", "n_words", "n_hit", "spans", *item_columns, "contaminated")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    with workspace(docs.sparkSession) as materialize:
        overlaps, _ = _find_overlaps(
            docs, _build_item_windows(benchmark, rule), rule, materialize
        )
    contaminated_keys = stage(
        overlaps.filter("contaminated").select(*DOC_KEY_COLUMNS).distinct()
    )
    return flatten_doc(attach(docs, contaminated_keys, "left_anti"))
