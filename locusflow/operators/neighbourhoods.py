"""Aggregate training weight by distance from a feature set, without pairwise comparisons.

The squared distance between feature sets q and t is ``|q| + |t| - 2 * overlap``, so it is enough to
know the training weight per size and overlap. A set has at most 64 subsets. Let S(j) be the weight
of the training sets that contain a j-element subset of q, summed over those subsets. By
inclusion-exclusion, the weight with overlap exactly o is the sum over j of
``(-1) ** (j - o) * comb(j, o) * S(j)``.

This takes one aggregation and one equi-join on subsets, so the cost is linear in the number of
patterns and the result is exact. Multiple *weightings* of the training set, such as bootstrap
resamples, share one index as lanes of bit-packed 64-bit words. All steps are linear, so they
operate on whole words and the counters are only unpacked at the end.

Distances are represented as *offsets*, which exclude the query's own size. Training sets of size s
that contain j of the query's features are within offset ``s - 2 * j``. If these alone meet the
required weight, larger offsets cannot affect the result. This upper bound, the *reach*, prunes
about half of all terms.

Neighbours get closer as the training set grows, so the search has two phases. The near search
covers distances up to two, which needs few subsets. Only the queries it leaves unresolved (*open*)
go on to the full search over all subsets, and only the subsets they probe are indexed. A query
adjacent to frequent patterns is known up front to meet the required weight at a smaller radius,
and is only searched to that radius.

Only a small share of the total weight is that close to a query, so the near search uses narrow
fixed-width lanes and its row width does not grow with the training set. An extra word, the
*ceiling*, detects possible counter overflow. A query that needs an affected shell also stays open.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    expr,
    from_json,
    get,
    inline,
    inline_outer,
    lit,
    posexplode_outer,
)

from locusflow.functions.barriers import compute_once
from locusflow.functions.lanes import MAX_SAFE_ADDENDS, PackedCounters
from locusflow.operators.joins import (
    broadcast_top_rows,
    broadcast_limit,
    lookup_join,
    bloom_filter_rows,
)
from locusflow.operators.partitions import _HOT_KEY_MIN_COUNT
from locusflow.operators.patterns import deduplicate_rows
from locusflow.schema import SLOTS
from locusflow.storage.scratch import bucketed_join_settings, stage

_MAX_SIZE = len(SLOTS)
_SIZES = range(_MAX_SIZE + 1)
_POSITIONS = range(_MAX_SIZE)
_RANKS = [f"coalesce(bigint(get(features, {position})), 0)" for position in _POSITIONS]
_KEY_BITS = 63
_MAX_ROWS_PER_KEY = 1_000_000
_IN_REACH = "size - 2 * subset_size <= reach"

# The near search omits at most one feature of a training set, so it is only complete up to
# distance two for queries that are too large to have a superset with two more features.
_NEAR_RADII = [2 if size + 2 > _MAX_SIZE else 1 for size in _SIZES]
_NEAR_RADIUS = f"array({', '.join(map(str, _NEAR_RADII))})[size(features)]"
_NEAR_MOST = 2**13 - 1
# ``open_query`` encodes both the query id and its first unresolved radius.
_FIRST_RADII = max(_NEAR_RADII) + 2
_WORDS_PER_TASK = 1_500_000
_KEY_OVERHEAD_WORDS = 10


def search_shells(
    training: DataFrame,
    queries: DataFrame,
    lanes: PackedCounters,
    vocabulary_size: int,
    min_weights: Sequence[int],
    reduce_shells: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the cumulative training weight per label at increasing distances from each query.

    A *shell* is one row per query, ``weighting`` and squared distance ``radius`` with nonzero
    weight. It holds the query's other columns, the ``cases`` count for that weighting, the
    cumulative weights ``within0`` and ``within1``, and ``nearer``, the weight at smaller distances.

    Args:
        training: Materialized ``features`` with the packed per-label weights ``weights0`` and
            ``weights1``.
        queries: A materialized table with a unique ``query`` id, ``features``, and ``cases``: an
            array of packed words with one count per weighting, 0 if that weighting is not needed.
        lanes: One lane per weighting, whose total weight must not exceed ``lanes.most``.
        vocabulary_size: The highest feature rank.
        min_weights: The required cumulative weight per weighting. Shells stop at the first
            distance that reaches it.
        reduce_shells: Reduces shells to the rows to materialize. It must preserve every value of
            ``open_query``, which may appear in an extra shell that adds no weight.

    Returns:
        The union of the materialized ``reduce_shells`` output for the near and far shells.
    """
    num_rows = max(training.count(), queries.count())

    def get_num_tasks(counters: PackedCounters) -> int:
        row_words = (
            sum(map(len, _word_columns_by_label(counters))) + _KEY_OVERHEAD_WORDS
        )
        return _HOT_KEY_MIN_COUNT(
            queries.sparkSession, num_rows * row_words, _WORDS_PER_TASK
        )

    narrow = _choose_near_lanes(lanes, vocabulary_size)
    tasks = get_num_tasks(narrow)
    subsets = _Subsets(vocabulary_size)
    bounded_queries = _with_near_reach(
        training, queries, lanes, subsets, max(min_weights)
    )
    weights = _near_weights(training, bounded_queries, lanes, narrow, subsets, tasks)
    shells = _unpack_shells(
        weights, narrow, queries, lanes, min_weights, tasks, is_final=False
    )
    with bucketed_join_settings(queries.sparkSession):
        near_df = stage(reduce_shells(shells))

    unresolved_ids = near_df.dropna(subset="open_query").selectExpr(
        f"open_query DIV {_FIRST_RADII} AS query",
        f"open_query % {_FIRST_RADII} AS first_radius",
    )
    if unresolved_ids.isEmpty():
        return near_df.drop("open_query")
    remaining = stage(queries.join(unresolved_ids.distinct(), "query"))
    tasks = get_num_tasks(lanes)
    weights = SubsetIndex(training, lanes, vocabulary_size, tasks).weights(
        remaining, max(min_weights)
    )
    shells = _unpack_shells(
        weights, lanes, remaining, lanes, min_weights, tasks, is_final=True
    )
    with bucketed_join_settings(queries.sparkSession):
        far_df = stage(
            reduce_shells(shells.filter("radius >= first_radius").drop("first_radius"))
        )
    return near_df.unionByName(far_df).drop("open_query")


def _choose_near_lanes(lanes: PackedCounters, vocabulary_size: int) -> PackedCounters:
    """Use narrow lanes if they save words and summing a query's near terms cannot overflow one."""
    narrow = PackedCounters(lanes.count, _NEAR_MOST)
    max_terms = _MAX_SIZE * vocabulary_size + 2**_MAX_SIZE
    saves_words = len(narrow.words("")) < len(lanes.words(""))
    return narrow if saves_words and max_terms <= MAX_SAFE_ADDENDS else lanes


def _repack_weights(
    training: DataFrame, lanes: PackedCounters, narrow: PackedCounters
) -> DataFrame:
    """Repack weights into narrow lanes and add their maximum as ``ceiling`` (0 if all sums fit)."""
    if narrow == lanes:
        return training.withColumn("ceiling", lit(0))
    weights = [lanes.unpack(words) for words in _word_columns_by_label(lanes)]
    packed = (
        narrow.pack([f"least({w}, {narrow.most})" for w in exprs]) for exprs in weights
    )
    columns = dict(zip(chain(*_word_columns_by_label(narrow)), chain(*packed)))
    columns["ceiling"] = f"greatest({', '.join(chain(*weights))})"
    return training.selectExpr(
        "features", *(f"{sql} AS {name}" for name, sql in columns.items())
    )


def _with_near_reach(
    training: DataFrame,
    queries: DataFrame,
    lanes: PackedCounters,
    subsets: "_Subsets",
    min_weight: int,
) -> DataFrame:
    """Add ``reach``, the maximum offset to search for each query.

    The bound is tighter if the query's own pattern, alone or with its subsets missing one feature,
    meets ``min_weight``. Only the highest-weight patterns are broadcast for this check, which is
    safe because omitting the rest can only loosen the bound.
    """
    # Filtering directly on all the word columns would take exponential time in Spark's optimizer.
    weighted = compute_once(training, {"weight": expr(_least_weight(lanes))})
    keyed = weighted.selectExpr(*subsets.key_without(None), "weight")
    candidates = keyed.filter(f"weight * {_MAX_SIZE + 1} >= {min_weight}")
    top_patterns = broadcast_top_rows(
        _sum_words(candidates, ["weight"], *subsets.key), "weight"
    )

    joined, weight_cols = queries, []
    for position in (None, *_POSITIONS):
        name = f"weight{len(weight_cols)}"
        keyed = joined.selectExpr(
            *queries.columns, *weight_cols, *subsets.key_without(position)
        )
        joined = keyed.join(top_patterns.toDF(*subsets.key, name), subsets.key, "left")
        weight_cols.append(name)
    exact, *subset_weights = (f"coalesce({name}, 0)" for name in weight_cols)
    subset_sum = " + ".join(
        f"if(size(features) > {i}, {w}, 0)" for i, w in enumerate(subset_weights)
    )
    radius = f"CASE WHEN {exact} >= {min_weight} THEN 0 WHEN {exact} + {subset_sum} >= {min_weight} THEN 1 END"
    reach = expr(f"coalesce({radius}, {_NEAR_RADIUS}) - size(features)")
    return compute_once(joined, {"reach": reach}).select(*queries.columns, "reach")


def _near_weights(
    training: DataFrame,
    queries: DataFrame,
    lanes: PackedCounters,
    narrow: PackedCounters,
    subsets: "_Subsets",
    tasks: int,
) -> DataFrame:
    """Sum the ``narrow`` weights and their ceiling per ``query`` and ``offset``, up to ``reach``.

    Patterns are partitioned by block before being exploded into subsets. The index and the query
    matches are both aggregated within each block, so neither is shuffled.
    """
    words = list(chain(*_word_columns_by_label(narrow)))
    sum_cols = [*words, "ceiling"]
    repacked = _repack_weights(training, lanes, narrow).withColumn(
        "size", F.size("features")
    )
    compress_sql, decompress_sql = _build_compression_sql(narrow)
    compressed = repacked.selectExpr("features", "size", "ceiling", *compress_sql)
    postings = subsets.in_blocks(compressed, [1] * len(_SIZES), tasks).selectExpr(
        "*", *decompress_sql
    )
    index = _sum_words(postings, sum_cols, "block", *subsets.key, "size")
    query_df = queries.selectExpr("query", "features", "reach", _needs(lanes, narrow))
    probes = subsets.in_blocks(query_df, _NEAR_RADII, tasks, least_size="-reach")
    matches = probes.join(index.hint("shuffle_hash"), ["block", *subsets.key]).filter(
        _IN_REACH
    )
    block_sums = _apply_inclusion_exclusion(matches, sum_cols, "block", "needs")
    masked = block_sums.selectExpr(
        "query", "offset", *_mask_unneeded_words(words), "ceiling"
    )
    return _sum_words(masked.repartition(tasks, "query"), sum_cols, "query", "offset")


class SubsetIndex:
    """Inverted index of training weight by subset and set size, for searches at any distance.

    *Common* subsets, with up to two features, have low cardinality but each occurs in many
    patterns, so they are materialized as a lookup table. Larger, *rare* subsets have high
    cardinality and are shuffle-joined with the queries, with each query's matches pre-aggregated
    per block. Triples are treated as common if all possible triples would fit in a broadcast,
    which halves the number of shuffled rows.
    """

    def __init__(
        self,
        training: DataFrame,
        lanes: PackedCounters,
        vocabulary_size: int,
        tasks: int,
    ) -> None:
        """Index materialized ``features`` with the packed weights ``weights0`` and ``weights1``.

        Each lane holds one weighting, whose total weight must not exceed ``lanes.most``.
        """
        self._subsets = _Subsets(vocabulary_size)
        self._tasks = tasks
        self._words = list(chain(*_word_columns_by_label(lanes)))
        self._needs = _needs(lanes, lanes)

        # A triple has supersets of four sizes, and each size needs one row of packed words.
        max_bytes = _max_supersets(vocabulary_size, 3) * 4 * (8 * len(self._words) + 48)
        self._has_triples = max_bytes <= broadcast_limit(training.sparkSession)
        min_rare_size = 4 if self._has_triples else 3
        self._common_sizes = _SIZES[:min_rare_size]
        self._rare_sizes = _SIZES[min_rare_size:]
        self._may_be_hot = (
            _max_supersets(vocabulary_size, min_rare_size) > _MAX_ROWS_PER_KEY
        )

        self._sized = training.selectExpr(
            "features", "size(features) AS size", *self._words
        )
        postings = self._subsets.of(self._sized, self._common_sizes)
        common_index = _sum_words(
            postings, self._words, *self._subsets.key, "size", "subset_size"
        )
        self._least_weight = _least_weight(lanes)
        self._common = stage(common_index)

    def weights(self, queries: DataFrame, min_weight: int) -> DataFrame:
        """Return the weights per ``query`` and ``offset``, at least until they total ``min_weight``.

        For distances below a query's ``first_radius``, only the sum of the weights is meaningful.
        """
        return _apply_inclusion_exclusion(
            self._matches(self._with_reach(queries, min_weight)), self._words
        )

    def _join_common(self, rows: DataFrame, common_index: DataFrame) -> DataFrame:
        if self._has_triples:
            return rows.join(broadcast(common_index), self._subsets.key, "left")
        return lookup_join(rows, common_index, self._subsets.key)

    def _with_reach(self, queries: DataFrame, min_weight: int) -> DataFrame:
        """Derive each query's ``reach`` from its common subsets and the triples of small sets.

        This prunes larger sets that contain a frequent triple before the shuffle.
        """
        key = self._subsets.key
        meets_threshold = f"{self._least_weight} >= {min_weight}"
        frequent = self._common.filter(meets_threshold)
        if not self._has_triples:
            postings = self._subsets.of(self._sized.filter("size <= 4"), [3])
            triples = _sum_words(postings, self._words, *key, "size", "subset_size")
            frequent = frequent.unionByName(triples.filter(meets_threshold))
        bounds = stage(
            frequent.groupBy(key).agg(expr("min(size - 2 * subset_size) AS bound"))
        )
        probes = self._subsets.of(queries.selectExpr("query", "features"), _SIZES[:4])
        reach = expr(f"least(min(bound), {_MAX_SIZE}) AS reach")
        reach_df = lookup_join(probes, bounds, key).groupBy("query").agg(reach)
        resolved_offset = "int(first_radius - 1 - size(features)) AS known"
        query_df = queries.selectExpr("query", "features", resolved_offset, self._needs)
        return stage(query_df.join(reach_df, "query"))

    def _holders(self, probes: DataFrame) -> DataFrame:
        """Return the rare training subsets, Bloom-filtered to those within reach of a probe."""
        max_size = f"least(reach + 2 * subset_size, {_MAX_SIZE})"
        sizes = f"explode(sequence(subset_size, {max_size})) AS size"
        postings = self._subsets.of(self._sized, self._rare_sizes)
        return bloom_filter_rows(postings, probes.selectExpr(*self._subsets.key, sizes))

    def _rare_matches(self, queries: DataFrame) -> DataFrame:
        """Return the index rows matching the queries' rare subsets, or equivalent partial sums."""
        subsets, key = self._subsets, self._subsets.key
        probes = subsets.of(queries, self._rare_sizes).filter(
            "subset_size + reach >= 0"
        )
        postings = self._holders(probes)
        if self._may_be_hot:
            index = stage(_sum_words(postings, self._words, *key, "size"))
            return lookup_join(probes, index, key).filter(_IN_REACH)

        # No rare subset can be a hot key for any input, so the sum and the join share one shuffle.
        blocks = postings.withColumn("block", subsets.block).repartition(
            self._tasks, "block"
        )
        index = _sum_words(blocks, self._words, "block", *key, "size")
        max_omitted = [size - self._rare_sizes[0] for size in _SIZES]
        probes = subsets.in_blocks(
            queries, max_omitted, self._tasks, least_size="-reach"
        )
        matches = probes.join(index.hint("shuffle_hash"), ["block", *key]).filter(
            _IN_REACH
        )
        sums = _apply_inclusion_exclusion(
            matches, self._words, "block", "reach", "needs", least="known"
        )
        # Emit the sums as empty-subset matches, which count once, at an offset equal to their size.
        return sums.withColumns({"subset_size": lit(0), "size": col("offset")})

    def _matches(self, queries: DataFrame) -> DataFrame:
        """Return the index rows that match any subset of a query and are within its reach."""
        key = self._subsets.key
        value_cols = ["size", *self._words]
        # Co-partition each query with its rare matches before exploding it into common subsets.
        # The weights of the common subsets are joined afterwards, so they do not pass through
        # the shuffle.
        size_aliases = ("subset_size AS rare_subset_size", "size AS rare_size")
        colocated = (
            self._rare_matches(queries)
            .selectExpr(
                "query",
                "reach",
                *size_aliases,
                *_mask_unneeded_words(self._words, "rare_"),
            )
            .unionByName(
                queries.select("query", "reach", "features"), allowMissingColumns=True
            )
            .repartition(self._tasks, "query")
        )
        expanded = self._subsets.of(colocated, self._common_sizes, keep_others=True)
        expanded = expanded.filter("coalesce(subset_size + reach, 0) >= 0")
        coalesced = (
            f"coalesce({name}, rare_{name}) AS {name}"
            for name in ("subset_size", *value_cols)
        )
        joined = self._join_common(expanded, self._common.select(*key, *value_cols))
        return joined.selectExpr("query", "reach", *coalesced).filter(_IN_REACH)


def _word_columns_by_label(lanes: PackedCounters) -> list[list[str]]:
    return [lanes.words(f"weights{label}") for label in deduplicate_rows]


def _least_weight(lanes: PackedCounters) -> str:
    """Build SQL for the minimum across lanes of the combined weight of both labels."""
    totals = lanes.unpack(
        [" + ".join(pair) for pair in zip(*_word_columns_by_label(lanes))]
    )
    return f"array_min(array({', '.join(totals)}))"


def _sum_words(
    rows: DataFrame, words: list[str], *group_cols: str, factor: str = ""
) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        *(expr(f"sum({factor}{w}) AS {w}") for w in words)
    )


def _build_compression_sql(lanes: PackedCounters) -> tuple[list[str], list[str]]:
    """Build SQL to compress both labels' words before a shuffle and decompress them after it."""
    compress_sql, decompress_sql = [], []
    for label, words in zip(deduplicate_rows, _word_columns_by_label(lanes)):
        compressed = {
            f"sent{label}_{i}": sql for i, sql in enumerate(lanes.squeeze(words))
        }
        compress_sql += (f"{sql} AS {name}" for name, sql in compressed.items())
        decompress_sql += (
            f"{sql} AS {name}"
            for name, sql in zip(words, lanes.unsqueeze(list(compressed)))
        )
    return compress_sql, decompress_sql


def _word_bitmasks(words: list[str]) -> list[int]:
    """Return a single-bit mask for each word of one label, reusing bits beyond ``_KEY_BITS``."""
    return [
        1 << position % _KEY_BITS
        for position in range(len(words) // len(deduplicate_rows))
    ]


def _needs(case_lanes: PackedCounters, lanes: PackedCounters) -> str:
    """Build SQL for ``needs``, a bitmask of the ``lanes`` words in which a query has ``cases``."""
    cases = [f"cases[{i}]" for i in range(len(case_lanes.words("")))]
    if lanes != case_lanes:
        cases = lanes.pack([f"{count} > 0" for count in case_lanes.unpack(cases)])
    bits = _word_bitmasks(list(chain(*_word_columns_by_label(lanes))))
    return (
        " | ".join(f"if(({c}) = 0, 0L, {bit}L)" for c, bit in zip(cases, bits))
        + " AS needs"
    )


def _mask_unneeded_words(words: list[str], prefix: str = "") -> list[str]:
    """Build SQL that zeroes the words a query does not need, since zeros are cheap to shuffle."""
    bits = _word_bitmasks(words) * len(deduplicate_rows)
    return [
        f"if((needs & {bit}L) = 0, 0L, {w}) AS {prefix}{w}"
        for w, bit in zip(words, bits)
    ]


def _apply_inclusion_exclusion(
    matches: DataFrame, words: list[str], *group_cols: str, least: str = f"-{_MAX_SIZE}"
) -> DataFrame:
    """Convert the superset weights of each query's subsets into its weights per ``offset``.

    Offsets below ``least`` are clamped to it.
    """
    # Indexed by subset size, then by how far the overlap can drop while staying within reach.
    coefficients = [
        [
            [(-1) ** k * comb(j, k) for k in range(min(j, max_drop) + 1)]
            for max_drop in _SIZES
        ]
        for j in _SIZES
    ]
    table = _typed_literal(coefficients, "array<array<array<long>>>")
    row_coefficients = table[col("subset_size")][
        expr("shiftright(reach - size, 1) + subset_size")
    ]
    terms = matches.select(
        "*", posexplode_outer(row_coefficients).alias("less", "factor")
    ).withColumn("offset", expr(f"greatest(size - 2 * (subset_size - less), {least})"))
    return _sum_words(terms, words, *group_cols, "query", "offset", factor="factor * ")


def _unpack_shells(
    weights: DataFrame,
    lanes: PackedCounters,
    queries: DataFrame,
    case_lanes: PackedCounters,
    min_weights: Sequence[int],
    tasks: int,
    is_final: bool,
) -> DataFrame:
    """Unpack the weights per offset into shells with cumulative weights.

    Unless ``is_final``, a query's shells are truncated before their cumulative ceiling exceeds the
    lane capacity, and the query stays open if it has not reached the required weight by then.
    """
    window = "PARTITION BY query ORDER BY offset"
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    headroom = f"{lanes.most} - sum(ceiling) {running_window}"
    is_last = f"coalesce(lead(ceiling) OVER ({window}) > {headroom}, true)"
    columns = (
        ["0 AS room"] if is_final else [f"{headroom} AS room", f"{is_last} AS is_last"]
    )
    cumulative, increments = [], []
    for label, words in zip(deduplicate_rows, _word_columns_by_label(lanes)):
        sums = ", ".join(f"sum({word}) {running_window}" for word in words)
        columns.append(f"array({', '.join(words)}) AS added{label}")
        columns.append(f"array({sums}) AS sums{label}")
        cumulative.append(f"coalesce({lanes.pick(f'sums{label}')}, 0) AS within{label}")
        increments.append(lanes.pick(f"added{label}"))
    threshold = f"array({', '.join(map(str, min_weights))})[weighting]"
    is_open = (
        "false"
        if is_final
        else f"is_last IS NOT FALSE AND within0 + within1 < {threshold}"
    )
    # Compute the size first so that the features are only shuffled if the result needs them.
    query_df = queries.withColumn("size", F.size("features")).repartition(
        tasks, "query"
    )
    return (
        weights.selectExpr("query", "offset", *columns)
        .filter("room >= 0")
        .join(query_df.hint("merge"), "query", "right")
        .selectExpr("*", lanes.each("weighting"))
        .selectExpr(
            *queries.drop("cases").columns,
            "weighting",
            "size + offset AS radius",
            f"{case_lanes.pick_at('cases', 'weighting')} AS cases",
            *cumulative,
            f"coalesce({' + '.join(increments)}, 0) AS added",
            "true AS is_last" if is_final else "is_last",
        )
        .selectExpr(
            "* EXCEPT (added, is_last)",
            "within0 + within1 - added AS nearer",
            f"if({is_open}, query * {_FIRST_RADII} + coalesce(radius + 1, 0), NULL) AS open_query",
            "added > 0 AS has_weight",
        )
        .filter(
            f"cases > 0 AND (has_weight AND nearer < {threshold} OR open_query IS NOT NULL)"
        )
        .drop("has_weight")
    )


@dataclass(frozen=True)
class _Subsets:
    """Generates subsets of ``features``, keyed by their ranks packed into 64-bit columns.

    A subset is encoded as one bit shift per feature. The shift moves a selected rank to its place
    in the key and any other rank out of the key, so building a key is branch-free.
    """

    vocabulary_size: int

    @property
    def _bits(self) -> int:
        return max(self.vocabulary_size.bit_length(), 1)

    @property
    def key(self) -> list[str]:
        return [
            f"subset{part}"
            for part in range(-(-_MAX_SIZE // (_KEY_BITS // self._bits)))
        ]

    @property
    def block(self) -> Column:
        """The ``block`` used by ``in_blocks``, from the key of a subset of two or more features."""

        def extract_rank(position: str) -> str:
            num_parts = len(self.key)
            cases = " ".join(
                f"WHEN {part} THEN {name}" for part, name in enumerate(self.key)
            )
            word = (
                self.key[0]
                if num_parts == 1
                else f"CASE {position} % {num_parts} {cases} END"
            )
            shift = position if num_parts == 1 else f"int({position} DIV {num_parts})"
            return (
                f"(shiftright({word}, {shift} * {self._bits}) & {2**self._bits - 1}L)"
            )

        i = extract_rank("(subset_size - 2)")
        j = extract_rank("(subset_size - 1)")
        return expr(f"coalesce(({i} << {self._bits}) | {j}, 0)")

    def key_without(self, position: int | None) -> list[str]:
        """Build SQL for the ``key`` of ``features``, excluding the one at ``position``, if any."""
        return self._keys(
            _RANKS, self._shifts([pos for pos in _POSITIONS if pos != position])
        )

    def of(
        self, patterns: DataFrame, sizes: Sequence[int], keep_others: bool = False
    ) -> DataFrame:
        """Explode ``features`` into one row per subset of the given sizes, with ``subset_size``.

        With ``keep_others``, a row with null features is kept once, with a null key.
        """
        by_size = [
            [
                positions
                for count in sizes
                for positions in combinations(range(size), count)
            ]
            for size in _SIZES
        ]
        return self._expand(
            patterns, _RANKS, by_size, array_size("features"), keep_others
        )

    def in_blocks(
        self,
        patterns: DataFrame,
        max_omitted: Sequence[int],
        tasks: int,
        least_size: str = "0",
    ) -> DataFrame:
        """Like ``of``, for the subsets that omit at most ``max_omitted[size]`` features of a set.

        Rows are partitioned by ``block``, which encodes a subset's last two features. These are its
        rarest, so blocks are small, and many subsets of a set share them. Rows are sorted by block
        within each partition, which improves CPU cache locality for lookups.

        A set is only sent to the blocks in which it has a subset with at least ``least_size``
        features. ``least_size`` is a SQL expression.
        """
        parts: dict[tuple[int, ...], list[tuple[int, ...]]] = {}
        for size in _SIZES:
            for count in range(max(size - max_omitted[size], 0), size + 1):
                for positions in combinations(range(size), count):
                    parts.setdefault((size, *(-1, -1, *positions)[-2:]), []).append(
                        positions
                    )
        by_size = [
            [
                {"part": part, "i": i, "j": j, "largest": max(map(len, part_subsets))}
                for part, ((set_size, i, j), part_subsets) in enumerate(parts.items())
                if set_size == size
            ]
            for size in _SIZES
        ]
        table = _typed_literal(
            by_size, "array<array<struct<part: int, i: int, j: int, largest: int>>>"
        )
        i, j = (f"coalesce(bigint(get(features, {position})), 0)" for position in "ij")
        # Shuffle the features as the packed key of the full set, which is smaller than the array.
        full_key = [f"whole_{name}" for name in self.key]
        blocks = (
            patterns.select("*", inline(get(table, array_size("features"))))
            .filter(f"largest >= {least_size}")
            .selectExpr(
                *(name for name in patterns.columns if name != "features"),
                *self.key_without(None),
                "part",
                f"({i} << {self._bits}) | {j} AS block",
            )
            .withColumnsRenamed(dict(zip(self.key, full_key)))
            .repartition(tasks, "block")
            .sortWithinPartitions("block")
        )
        ranks = [
            f"shiftright({full_key[part]}, {field_index * self._bits}) & {2**self._bits - 1}L"
            for field_index, part in (
                divmod(position, len(full_key)) for position in _POSITIONS
            )
        ]
        expanded = self._expand(blocks, ranks, list(parts.values()), col("part"))
        return expanded.filter(f"subset_size >= {least_size}").drop("part", *full_key)

    def _expand(
        self,
        patterns: DataFrame,
        rank_sql: Sequence[str],
        choices: Sequence[Sequence[Sequence[int]]],
        choice_index: Column,
        keep_others: bool = False,
    ) -> DataFrame:
        """Emit one row per subset in ``choices[choice_index]``, each given by feature positions."""
        ranks = [f"rank{position}" for position in _POSITIONS]
        shifts = [
            [f"{part}_shift{position}" for position in _POSITIONS] for part in self.key
        ]
        fields = ["subset_size", *chain(*shifts)]
        table = [
            [
                dict(zip(fields, [len(subset), *chain(*self._shifts(subset))]))
                for subset in choice
            ]
            for choice in choices
        ]
        schema = f"array<array<struct<{', '.join(f'{name}: int' for name in fields)}>>>"
        specs = get(_typed_literal(table, schema), choice_index)
        ranked = compute_once(patterns, dict(zip(ranks, map(expr, rank_sql))))
        return ranked.select(
            "*", inline_outer(specs) if keep_others else inline(specs)
        ).selectExpr(
            *(name for name in patterns.columns if name != "features"),
            "subset_size",
            *self._keys(ranks, shifts),
        )

    def _shifts(self, positions: Sequence[int]) -> list[list[int]]:
        shifts = [[_KEY_BITS] * _MAX_SIZE for _ in self.key]
        for index, position in enumerate(positions):
            field_index, part = divmod(index, len(shifts))
            shifts[part][position] = field_index * self._bits
        return shifts

    def _keys(
        self, ranks: Sequence[str], shifts: Sequence[Sequence[object]]
    ) -> list[str]:
        packed = (
            " | ".join(f"({r} << {shift})" for r, shift in zip(ranks, row))
            for row in shifts
        )
        return [
            f"({bits}) & {2**_KEY_BITS - 1}L AS {name}"
            for bits, name in zip(packed, self.key)
        ]


def _typed_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _max_supersets(vocabulary_size: int, size: int) -> int:
    """Return an upper bound on the number of patterns that contain a subset of this size."""
    return sum(
        comb(vocabulary_size, num_added) for num_added in range(_MAX_SIZE - size + 1)
    )
