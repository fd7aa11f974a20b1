"""Weighted mixing of sources into shards that are each a representative sample of the whole mix.

Each source's documents are concatenated in random order, epoch after epoch, until the source
reaches its target, and this stream is split into blocks with a fixed word count. A splitting tree
sets each shard's quota of blocks per source. Shards fill their quotas from disjoint ranges of a
permutation of the source's blocks, and the blocks within each shard are then randomly ordered.

Only numeric metadata is shuffled until the texts are requested. Everything uses built-in Spark
functions: no Python runs on executors, and only single-row aggregates are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from locusflow.functions.barriers import compute_once
from locusflow.functions.conditions import first_match
from locusflow.functions.literals import array_literal
from locusflow.llm.corpus import DOC_KEY_COLUMNS, null_safe_key, doc_key_columns
from locusflow.llm.draws import permute_index
from locusflow.llm.quotas import split_quotas
from locusflow.operators.joins import lookup_join
from locusflow.operators.ranking import add_row_number
from locusflow.storage.scratch import stage, workspace

_WORD = r"[^\x20\x09-\x0D]++"
_WHITESPACE = r"[\x20\x09-\x0D]*+"
_PIECE_COLUMNS = [
    "shard",
    "slot",
    "offset",
    "doc_id",
    "source",
    "epoch",
    "start",
    "length",
]


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a mix. Sizes are in words, split on ASCII whitespace."""

    # Word count of the mix, as a multiple of the corpus word count.
    budget: float = 1.0
    # Maximum number of passes over a source. Any shortfall is redistributed to the other sources.
    max_epochs: float = 2.0
    block_words: int = 2048
    # Lower bound on the shard count. More shards are used if needed to respect max_shard_blocks.
    min_shards: int = 64
    max_shard_blocks: int = 32_768
    seed: int = 1

    def __post_init__(self):
        if not (0 <= self.budget < inf and 0 < self.max_epochs < inf):
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )
        if min(self.block_words, self.min_shards, self.max_shard_blocks) < 1:
            raise ValueError(
                "block_words, min_shards and max_shard_blocks must be positive"
            )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources are excluded from the mix."""
    return first_match(
        (col("source").eqNullSafe(name), w) for name, w in weights.items()
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin, in ``rank`` order."""
    return get(
        array_literal(weights, "double"), (col("rank") % len(weights)).cast("int")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing until no source exceeds ``max_epochs``."""
    max_words = config.max_epochs * col("source_size").cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        n_capped, corpus_size, capped_size, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            break
        remaining_words = config.budget * corpus_size - config.max_epochs * capped_size
        prev_n_capped = n_capped
        words_per_weight = max(
            remaining_words / float(remaining_weight), words_per_weight
        )
    return (
        sources.withColumn("target", least(col("weight") * words_per_weight, max_words))
        .withColumn("words", least(floor(col("target") + 0.5), floor(max_words)))
        .withColumn(
            "blocks",
            expr(f"(words + {config.block_words - 1}) DIV {config.block_words}"),
        )
    )


def _plan_sources(rows: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    source_sizes = rows.groupBy("key", "source").agg(
        count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    ranked = add_row_number(stage(source_sizes), ["key"], "rank").withColumn(
        "rank", col("rank") - 1
    )
    # Use decimals so that sums do not depend on task completion order.
    decimal_weight = greatest(
        weight.try_cast("decimal(38, 18)"), lit(0).cast("decimal(38, 18)")
    )
    return stage(_with_targets(ranked.withColumn("weight", decimal_weight), config))


def _exclusive_running_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _assign_stream_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Repeat each ``row`` per ``epoch``, with ``begin`` and ``end`` offsets in its source's stream.

    Running totals are computed within random buckets (``pile``) and then across buckets, which
    limits each window partition to roughly the square root of a source's row count.
    """
    bucket_keys = ["rank", "epoch", "pile"]
    epoch_rows = (
        rows.filter("size > 0 AND words > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((words - 1) DIV source_size))) AS epoch"
        )
        .withColumn("luck", xxhash64(lit(seed), "epoch", "row"))
        .withColumn("pile", pmod("luck", ceil(sqrt("source_rows"))))
    )
    bucket_offsets = (
        epoch_rows.groupBy(bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            _exclusive_running_sum("size", ["rank"], ["epoch", "pile"]).alias("begin"),
        )
    )
    return (
        epoch_rows.join(bucket_offsets, bucket_keys)
        .withColumn(
            "begin",
            col("begin") + _exclusive_running_sum("size", bucket_keys, ["luck", "row"]),
        )
        .filter("begin < words")
        .withColumn("end", least(col("begin") + col("size"), "words"))
    )


def _split_into_blocks(stream_rows: DataFrame, block_words: int) -> DataFrame:
    explode_blocks = f"explode(sequence(begin DIV {block_words}, (`end` - 1) DIV {block_words})) AS block"
    block_begin = col("block") * block_words
    begin = greatest("begin", block_begin)
    end = least("end", block_begin + block_words)
    return stream_rows.selectExpr("*", explode_blocks).withColumns(
        {
            "offset": begin - block_begin,
            "start": begin - col("begin"),
            "length": end - begin,
        }
    )


def _assign_blocks_to_shards(quotas: DataFrame, seed: int) -> DataFrame:
    """Assign every ``block`` of every source to a ``shard`` and a ``slot`` within it."""
    source_seed = xxhash64(lit(seed), "rank")
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(source_seed, "position"), "rank", "position"
    )
    return quotas.selectExpr(
        "*", "explode(sequence(first, first + quota - 1)) AS position"
    ).select(
        "rank",
        permute_index(col("position"), col("blocks"), source_seed).alias("block"),
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
    )


@dataclass(frozen=True)
class Mix:
    """A mix plan, held as three materialized tables.

    Attributes:
        sources: One row per ``source``, with its ``rank``, ``weight``, ``source_size`` and
            ``target``, and the ``words`` (the rounded target) and ``blocks`` it contributes.
        rows: The input rows without their texts, each with a ``row`` number and its ``size``.
        pieces: Spans of ``length`` words of a ``row``, beginning at ``start``, for one ``epoch``.
            Each is at ``offset`` in the block at ``slot`` of ``shard``. All but ``row`` are 0-based.
    """

    sources: DataFrame
    rows: DataFrame
    pieces: DataFrame

    @classmethod
    def plan(
        cls, docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
    ) -> "Mix":
        """Plan a mix of documents with a ``source`` column, in a single pass over their texts.

        ``weight`` is an expression over ``source``, ``source_size`` and ``rank``, such as
        ``F.sqrt("source_size")``. Ranks are zero-based in code point order, and null is a separate
        source, ranked last. A weight that is not a positive number is treated as 0. If
        ``max_epochs`` of all weighted sources cannot fill the budget, the mix is smaller accordingly.

        Null and blank texts have no words and are never sampled. A long text spans several blocks.
        Only the document at which a source reaches its target is truncated. Duplicate rows and rows
        with a null id are treated like any other, and extra columns are ignored. Empty input gives
        an empty mix. The plan depends on the rows and the seed, but not on row order.
        """
        source = col("source").cast("string")
        word_count = zeroifnull(array_size(regexp_extract_all("text", lit(_WORD), 0)))
        with workspace(docs.sparkSession) as materialize:
            doc_sizes = materialize(
                docs.select(
                    col("doc_id").cast("long"),
                    *doc_key_columns(),
                    source.alias("source"),
                    null_safe_key(source, nulls_last=True).alias("key"),
                    word_count.cast("long").alias("size"),
                    monotonically_increasing_id().alias("serial"),
                )
            )
            sources = _plan_sources(doc_sizes, weight, config)
            numbered = add_row_number(
                doc_sizes, [*DOC_KEY_COLUMNS, "key", "serial"], "row"
            ).drop("serial")
            rows = stage(
                lookup_join(numbered, sources.drop("source", "weight"), ["key"])
            )

            [n_blocks] = sources.agg(zeroifnull(F.sum("blocks"))).first()
            n_shards = max(config.min_shards, -(-n_blocks // config.max_shard_blocks))
            assignments = materialize(
                _assign_blocks_to_shards(
                    split_quotas(sources, n_shards, config.seed), config.seed
                )
            )
            block_pieces = _split_into_blocks(
                _assign_stream_offsets(rows, config.seed), config.block_words
            )
            pieces = block_pieces.join(assignments, ["rank", "block"]).select(
                *_PIECE_COLUMNS, "row", *DOC_KEY_COLUMNS
            )
            return cls(sources.drop("key"), rows, stage(pieces))

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row across all epochs and shards.

        The other columns are ``doc_id``, ``size``, and the source's ``source_size`` and ``target``.
        """
        words_taken = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.rows.join(words_taken, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``text``. A full epoch's pieces concatenate to the document."""
        pieces_by_row = self.pieces.groupBy("row", *DOC_KEY_COLUMNS).agg(
            collect_list(struct(*_PIECE_COLUMNS)).alias("pieces")
        )
        doc_texts = docs.select(*doc_key_columns(), "text").dropDuplicates(
            DOC_KEY_COLUMNS
        )
        words = regexp_extract_all("text", lit(_WHITESPACE + _WORD + _WHITESPACE), 0)

        def with_text(piece: Column) -> Column:
            piece_words = F.slice(
                "words", piece.start.cast("int") + 1, piece.length.cast("int")
            )
            return piece.withField("text", array_join(piece_words, ""))

        with_words = compute_once(
            pieces_by_row.join(doc_texts, DOC_KEY_COLUMNS), {"words": words}
        )
        return with_words.select(inline(transform("pieces", with_text)))

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the texts in order as Parquet, partitioned by ``shard``. ``path`` must not exist."""
        by_shard = self.texts(docs).repartition("shard")
        sorted_pieces = by_shard.sortWithinPartitions("shard", "slot", "offset")
        sorted_pieces.write.partitionBy("shard").parquet(path)
