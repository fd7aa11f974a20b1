"""Exact nearest-neighbour classification of multi-hot features.

All training samples up to the k-th neighbour's distance vote, and ties go to the second class.
Votes come from a histogram of distances, so all values of k together cost the same as one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from locusflow.functions.descent import prediction_to_class
from locusflow.functions.lanes import PackedCounters
from locusflow.functions.literals import array_literal, create_local_dataframe
from locusflow.operators.evaluation import (
    agreement,
    mark_best,
    split_slices,
    with_accuracy,
)
from locusflow.operators.joins import lookup_join
from locusflow.operators.neighbourhoods import search_shells
from locusflow.operators.partitions import choose_num_partitions, _HOT_KEY_MIN_COUNT
from locusflow.operators.patterns import deduplicate_rows, PatternCodec, to_single_lane
from locusflow.storage.scratch import stage

_SAMPLES_PER_TASK = 250_000


class NeighbourClassifier:
    """Classifies by majority vote of the k nearest training samples, for several values of k."""

    def __init__(
        self,
        classes: tuple[str, str],
        neighbour_counts: Sequence[int],
        vocabulary_size: int,
    ) -> None:
        self.classes = classes
        self.vocabulary_size = vocabulary_size
        self.neighbour_counts = sorted(set(neighbour_counts))

    def predict(self, encoded_df: DataFrame, patterns: DataFrame) -> DataFrame:
        """Return a prediction per encoded sample and ``k`` from the staged training ``patterns``.

        Adds ``radius``, the squared distance of the k-th neighbour, the counts ``votes0`` and
        ``votes1`` within it, and ``predicted_descent``. Identical feature vectors share one search.
        """
        single_lane_df = encoded_df.withColumn("lane", lit(0))
        return self.predict_lanes(single_lane_df, to_single_lane(patterns), 1).drop(
            "lane"
        )

    def predict_lanes(
        self, encoded_df: DataFrame, patterns: DataFrame, num_lanes: int
    ) -> DataFrame:
        """Like ``predict``, for ``num_lanes`` training sets that share one index and one search.

        The counts ``n0`` and ``n1`` of the patterns are arrays, and each sample is classified using
        the training set at index ``lane``.
        """
        size_exprs = (
            expr(f"zeroifnull(sum(n0[{lane}] + n1[{lane}]))")
            for lane in range(num_lanes)
        )
        lane_totals = list(patterns.agg(*size_exprs).first())
        counters = PackedCounters(num_lanes, max(lane_totals))
        weight_exprs = (
            f"{word} AS {name}"
            for y in deduplicate_rows
            for word, name in zip(
                counters.pack([f"n{y}[{lane}]" for lane in range(num_lanes)]),
                counters.words(f"weights{y}"),
            )
        )
        packed_lane_flags = counters.pack(
            [f"bool_or(lane = {lane})" for lane in range(num_lanes)]
        )
        cases_expr = expr(f"array({', '.join(packed_lane_flags)}) AS cases")
        queries_df = _numbered(encoded_df.groupBy("features").agg(cases_expr))
        training_df = patterns.selectExpr("features", *weight_exprs)
        has_kth_neighbour = " OR ".join(
            f"nearer < {k} AND {k} <= last_k" for k in self.neighbour_counts
        )

        def filter_shells(shells_df: DataFrame) -> DataFrame:
            return shells_df.filter(
                f"{has_kth_neighbour} OR open_query IS NOT NULL"
            ).drop("query", "cases")

        shells_df = self._shells(
            queries_df, training_df, counters, lane_totals, filter_shells
        )
        votes_df = self._for_each_k(shells_df).selectExpr(
            "features",
            "weighting AS lane",
            "k",
            "radius",
            "within0 AS votes0",
            "within1 AS votes1",
        )
        prediction = prediction_to_class(expr("votes1 >= votes0"), self.classes)
        joined_df = lookup_join(encoded_df, stage(votes_df), ["features", "lane"])
        return joined_df.withColumn("predicted_descent", prediction)

    def outcomes(
        self, encoded_df: DataFrame, drawn: DataFrame, resamples: int
    ) -> DataFrame:
        """Compute the confusion counts for tuning and evaluation with one index and one search.

        ``drawn`` holds the training samples of ``encoded_df`` with their bootstrap ``draws``. Each
        resample is a weighting, evaluated on its out-of-bag samples. Two more weightings count
        every training sample once, and are evaluated on the training set and the test set.

        Returns a small materialised table with the sample counts ``n0`` and ``n1`` of each label,
        per ``weighting``, ``k`` and ``second_wins``. ``eval_set`` is null for a resample.
        """
        n_train, n_test = encoded_df.agg(
            *map(count_if, split_slices().values())
        ).first()
        counters = PackedCounters(resamples + 2, max(n_train, n_test))
        weight_cols = counters.words("weights")
        case_cols = counters.words("cases")
        codec = PatternCodec(self.vocabulary_size)
        patterns = _resampled_patterns(
            encoded_df, drawn, counters, n_train + n_test, codec
        )
        label_weight_exprs = (
            f"if(label = {y}, {word}, 0) AS {name}"
            for y in deduplicate_rows
            for word, name in zip(weight_cols, counters.words(f"weights{y}"))
        )
        queries_df = patterns.select(
            "query", "features", "label", array(*case_cols).alias("cases")
        )
        training_df = patterns.selectExpr("features", *label_weight_exprs)
        group_cols = ["weighting", "nearer", "last_k", "second_wins"]

        def aggregate_shells(shells_df: DataFrame) -> DataFrame:
            # Shells that give the same prediction for the same range of k are aggregated together.
            return (
                shells_df.withColumn("second_wins", expr("within1 >= within0"))
                .groupingSets([group_cols, ["open_query"]], *group_cols, "open_query")
                .agg(
                    expr("sum(cases * (1 - label)) AS n0"),
                    expr("sum(cases * label) AS n1"),
                )
            )

        shells_df = self._shells(
            queries_df,
            training_df,
            counters,
            [n_train] * counters.count,
            aggregate_shells,
        )
        votes_df = shells_df.dropna(subset="weighting")
        eval_set = get(
            array_literal(split_slices(), "string"), col("weighting") - resamples
        )
        return (
            self._for_each_k(stage(votes_df))
            .withColumn("eval_set", eval_set)
            .drop("nearer", "last_k")
        )

    def tuning_curve(self, outcomes_df: DataFrame) -> DataFrame:
        """Return the mean out-of-bag accuracy and kappa across resamples for each k.

        ``is_best`` marks the most accurate k, with ties going to the largest.
        """
        grid_df = create_local_dataframe(
            outcomes_df.sparkSession, [(k,) for k in self.neighbour_counts], "k int"
        )
        curve_df = (
            agreement(
                outcomes_df.filter("eval_set IS NULL"),
                col("second_wins"),
                "k",
                "weighting",
            )
            .unionByName(grid_df, allowMissingColumns=True)
            .groupBy("k")
            .agg(avg("accuracy").alias("accuracy"), avg("kappa").alias("kappa"))
        )
        return mark_best(curve_df, "k", "accuracy", prefer=F.max)

    def _shells(
        self,
        queries_df: DataFrame,
        training_df: DataFrame,
        counters: PackedCounters,
        lane_totals: Sequence[int],
        reduce_shells: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Search for shells (sets of equidistant neighbours), add ``last_k`` and reduce them.

        For ``nearer < k <= last_k``, a shell contains the k-th neighbour, or the farthest one if
        there are fewer than k.
        """
        max_k = self.neighbour_counts[-1]
        total_sql = f"array({', '.join(map(str, lane_totals))})[weighting]"
        last_k = expr(f"least(nullif(within0 + within1, {total_sql}), {max_k})")
        return search_shells(
            training_df,
            queries_df,
            counters,
            self.vocabulary_size,
            [min(max_k, total) for total in lane_totals],
            lambda shells_df: reduce_shells(shells_df.withColumn("last_k", last_k)),
        )

    def _for_each_k(self, shells_df: DataFrame) -> DataFrame:
        exploded_k = explode(array_literal(self.neighbour_counts, "int"))
        return shells_df.withColumn("k", exploded_k).filter(
            "nearer < k AND k <= last_k"
        )


def accuracy_for_k(outcomes_df: DataFrame, k: int) -> DataFrame:
    """Return ``n``, ``correct`` and ``accuracy`` at ``k`` for both values of ``eval_set``."""
    eval_sets_df = create_local_dataframe(
        outcomes_df.sparkSession, zip(split_slices()), "eval_set string"
    )
    counts_df = (
        outcomes_df.filter(f"eval_set IS NOT NULL AND k = {k}")
        .unionByName(eval_sets_df, allowMissingColumns=True)
        .groupBy("eval_set")
        .agg(expr("sum(n0 + n1) AS n"), expr("sum(if(second_wins, n1, n0)) AS correct"))
    )
    return with_accuracy(counts_df.fillna(0))


def _resampled_patterns(
    encoded_df: DataFrame,
    drawn: DataFrame,
    counters: PackedCounters,
    size: int,
    codec: PatternCodec = PatternCodec(),
) -> DataFrame:
    """Return a row per pattern and label, with a query ID and packed ``weights`` and ``cases``.

    Most patterns are rare, so map-side aggregation would combine few rows, and would shuffle rows
    that widen with the training set. Samples are shuffled with their raw draw counts instead. Hot
    patterns are salted and aggregated in two stages to avoid skew.
    """
    resamples = counters.count - 2
    word_cols = counters.words("weights") + counters.words("cases")
    # The high nibble of a draw count is nearly always 0, and zeros compress well in a shuffle.
    nibble_counters = PackedCounters(2 * resamples, 15)
    nibble_cols = nibble_counters.words("halves")
    nibble_exprs = [
        f"draws[{i}] {bit_op}" for bit_op in ("& 15", ">> 4") for i in range(resamples)
    ]
    num_partitions = _HOT_KEY_MIN_COUNT(
        encoded_df.sparkSession, size, _SAMPLES_PER_TASK
    )
    is_hot_key = xxhash64("features").isin(
        choose_num_partitions(encoded_df, "features", size)
    )

    def salt_and_pack(
        samples: DataFrame, count_exprs: list[str], salt_source_col: str
    ) -> DataFrame:
        salt = when(
            is_hot_key, pmod(F.hash(salt_source_col), lit(num_partitions))
        ).alias("piece")
        packed = (
            expr(word).alias(name)
            for word, name in zip(nibble_counters.pack(count_exprs), nibble_cols)
        )
        return codec.pack(samples.select("features", "label", salt, "is_test", *packed))

    def build_sum_exprs(terms: Sequence[str]) -> list[Column]:
        return [expr(f"sum({term}) AS {word}") for term, word in zip(terms, word_cols)]

    nibbles = nibble_counters.unpack(nibble_cols)
    draw_counts = [
        f"{low} + ({high} << 4)" for low, high in zip(nibbles, nibbles[resamples:])
    ]
    out_of_bag_flags = [f"NOT is_test AND {count} = 0" for count in draw_counts]
    weight_exprs = counters.pack([*draw_counts, "NOT is_test", "NOT is_test"])
    case_exprs = counters.pack([*out_of_bag_flags, "NOT is_test", "is_test"])
    partial_sums_df = (
        salt_and_pack(drawn.withColumn("is_test", lit(False)), nibble_exprs, "draws")
        .union(
            salt_and_pack(
                encoded_df.filter("is_test"), ["0"] * nibble_counters.count, "cellid"
            )
        )
        .select("piece", "is_test", *codec.columns, *nibble_cols)
        .repartition(num_partitions, *codec.columns, "piece")
        .groupBy(*codec.columns, "piece")
        .agg(*build_sum_exprs(weight_exprs + case_exprs))
    )
    salted_df = _numbered(codec.unpack(partial_sums_df))
    hot_key_groups = salted_df.filter("piece IS NOT NULL").groupBy("features", "label")
    hot_key_totals_df = stage(
        hot_key_groups.agg(*build_sum_exprs(word_cols), F.min("query").alias("query"))
    )
    return (
        salted_df.filter("piece IS NULL").drop("piece").unionByName(hot_key_totals_df)
    )


def _numbered(queries_df: DataFrame) -> DataFrame:
    return stage(queries_df.withColumn("query", monotonically_increasing_id()))
