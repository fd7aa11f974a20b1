"""Multi-hot encoding of each sample's alleles against a vocabulary.

The encoding is sparse: ``features`` holds the sorted ranks of a sample's in-vocabulary alleles, so
it has at most six elements regardless of vocabulary size. Dense forms are derived on demand.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, count, expr, lit, overlay

from locusflow.functions.descent import descent_to_label
from locusflow.functions.literals import create_local_dataframe
from locusflow.operators.joins import join_on_key_hash
from locusflow.schema import LOCUS_SLOTS, SLOTS, safe_name


@dataclass(frozen=True)
class Vocabulary:
    """The alleles used as features, in rank order. Ranks are 1-based."""

    alleles: tuple[str, ...]

    @classmethod
    def from_ranks(cls, top_alleles: DataFrame) -> "Vocabulary":
        """Build a vocabulary by collecting a top-k table with ``rank`` and ``allele`` columns."""
        return cls(
            tuple(
                row.allele
                for row in sorted(top_alleles.select("rank", "allele").collect())
            )
        )

    def __len__(self) -> int:
        return len(self.alleles)

    def allele(self, rank: int) -> str:
        """Return the allele at the given rank."""
        return self.alleles[rank - 1]

    @property
    def feature_names(self) -> list[str]:
        """The feature column name for each allele, in rank order."""
        return [safe_name(allele) for allele in self.alleles]

    def encode(
        self, samples: DataFrame, classes: Sequence[str], keep_empty: bool = False
    ) -> DataFrame:
        """Add ``features`` and the numeric ``label`` to cleaned samples, without a shuffle.

        Samples with no in-vocabulary allele are dropped unless ``keep_empty`` is set. Samples
        without a ``descent``, such as new typings, get a null label.
        """
        # The lookup table has one row per vocabulary allele, so it is always safe to broadcast.
        ranks = create_local_dataframe(
            samples.sparkSession, enumerate(self.alleles, 1), "rank int, allele string"
        )
        ranked_df = samples
        for slot in SLOTS:
            ranked_df = join_on_key_hash(
                ranked_df, ranks.toDF(f"{slot}_rank", slot), [slot]
            )
        if not keep_empty:
            ranked_df = ranked_df.dropna(
                how="all", subset=[f"{slot}_rank" for slot in SLOTS]
            )

        ranks_sql = ", ".join(
            f"coalesce({a}_rank, 0), if({a}_rank = {b}_rank, 0, coalesce({b}_rank, 0))"
            for a, b in LOCUS_SLOTS.values()
        )
        features = expr(f"sort_array(array_remove(array({ranks_sql}), 0)) AS features")
        descent = (
            col("descent") if "descent" in samples.columns else lit(None).cast("string")
        )
        label = descent_to_label(descent, classes).alias("label")
        return ranked_df.select(
            *samples.drop("features", "label").columns, features, label
        )

    def flags(self) -> Column:
        """Return ``features`` as a bit string with one 0/1 character per vocabulary allele."""
        return aggregate(
            "features",
            lit("0" * len(self)),
            lambda acc, rank: overlay(acc, lit("1"), rank),
        )

    def widen(
        self, encoded_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Select ``passthrough_columns`` followed by one 0/1 indicator column per allele."""
        indicators = (
            f"int(array_contains(features, {rank})) AS {name}"
            for rank, name in enumerate(self.feature_names, start=1)
        )
        return encoded_df.selectExpr(*passthrough_columns, *indicators)

    def column_totals(self, wide_df: DataFrame) -> DataFrame:
        """Count ``ones``, ``zeros`` and ``label_ones`` for each feature column of a wide table.

        ``label_ones`` counts the ones in rows with label 1. An empty table gives counts of 0.
        """
        names = self.feature_names
        explode_sql = f"posexplode(CAST(array({', '.join(names)}) AS array<int>)) AS (position, flag)"
        # The matrix is sparse, so skip zeros here and derive their count from the row count.
        counts = (
            wide_df.selectExpr("label", explode_sql)
            .filter("flag IS DISTINCT FROM 0")
            .groupBy(expr("position + 1").alias("rank"))
            .agg(
                count("*").alias("not_zeros"),
                expr("count_if(flag = 1)").alias("ones"),
                expr("count_if(flag = 1 AND label = 1)").alias("label_ones"),
            )
        )
        zero_count = wide_df.agg(count("*")).scalar() - col("not_zeros")
        return (
            create_local_dataframe(
                wide_df.sparkSession,
                enumerate(names, 1),
                "rank int, feature_name string",
            )
            .join(counts, "rank", "left")
            .fillna(0)
            .select(
                "rank", "feature_name", "ones", zero_count.alias("zeros"), "label_ones"
            )
        )
