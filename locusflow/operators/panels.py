"""Select small allele panels that cover most of a group, using lazy greedy set cover.

A panel *covers* the samples that carry any of its alleles. Each step adds the allele that covers
the most uncovered samples. Recounting after every selection would take one pass per allele in the
panel, but an allele's marginal gain never increases (Minoux, 1978). Each pass therefore finds the
top candidates and counts the samples with each combination of them. Those counts determine the
selections for as long as the best candidate beats the last known gain of every other allele. The
next pass reads only the samples that are still uncovered.
"""

from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, explode, expr

from locusflow.functions.literals import create_local_dataframe
from locusflow.operators.frequencies import percentage
from locusflow.operators.ranking import top_n_rows
from locusflow.schema import SLOTS
from locusflow.storage.scratch import workspace

# A sample carries at most six candidates, so a group has fewer than 15,000 combinations to collect.
_TOP_CANDIDATES = 16
_MEMBER_COLUMNS = ["descent", "alleles"]
_CHOICES_SCHEMA = (
    "descent string, rank int, allele string, newly_covered long, covered long, n long"
)


@dataclass
class _Panel:
    descent: str
    size: int
    goal: Fraction
    covered: int = 0
    choices: list[tuple] = field(default_factory=list)

    def extend(
        self,
        ranking: list[tuple[int, str]],
        combinations: np.ndarray,
        counts: np.ndarray,
    ) -> int:
        """Add the alleles that can be selected from one pass, and return them as a bitmask.

        ``ranking`` holds ``(-gain, allele)`` for the top candidates and the next best allele.
        Bit i of ``combinations`` and of the result represents candidate i.
        """
        candidates = ranking[:_TOP_CANDIDATES]
        runners_up = ranking[_TOP_CANDIDATES:]
        selected_mask = 0
        carrier_matrix = combinations[:, None] >> np.arange(len(candidates)) & 1
        while self.covered < self.goal:
            gains = (counts * (combinations & selected_mask == 0)) @ carrier_matrix
            neg_gain, allele, bit = min(
                (-int(gains[i]), a, i) for i, (_, a) in enumerate(candidates)
            )
            if any(other < (neg_gain, allele) for other in runners_up):
                break
            selected_mask |= 1 << bit
            self.covered -= neg_gain
            rank = len(self.choices) + 1
            self.choices.append(
                (self.descent, rank, allele, -neg_gain, self.covered, self.size)
            )
        return selected_mask


def _rankings(uncovered: DataFrame) -> dict[str, list[tuple[int, str]]]:
    exploded = uncovered.select("descent", explode("alleles").alias("allele"))
    gains = exploded.groupBy("descent", "allele").agg(count("*").alias("gain"))
    top_alleles = top_n_rows(
        gains, [desc("gain"), "allele"], _TOP_CANDIDATES + 1, within="descent"
    )
    rankings = {}
    for row in sorted(top_alleles.collect(), key=lambda row: row.rank):
        rankings.setdefault(row.descent, []).append((-row.gain, row.allele))
    return rankings


def _attach_descent_values(
    rows: DataFrame, column_ddl: str, values: dict[str, object]
) -> DataFrame:
    """Inner-join ``values`` on ``descent``, adding them as the column defined by ``column_ddl``."""
    lookup_df = create_local_dataframe(
        rows.sparkSession, values.items(), f"descent string, {column_ddl}"
    )
    return rows.join(broadcast(lookup_df), "descent")


def build_greedy_panels(members: DataFrame, coverage: Fraction) -> DataFrame:
    """Build a ranked panel per ``descent`` from materialized samples with distinct ``alleles``.

    A panel is complete once it covers the fraction ``coverage`` of its ``n`` samples. Ties are
    broken by allele name. Each row has an ``allele``, its 1-based ``rank``, the number of samples
    ``newly_covered`` by it, the cumulative number ``covered``, and the cumulative ``percentage``.
    """
    sizes = members.groupBy("descent").count().collect()
    panels = {
        descent: _Panel(descent, size, coverage * size) for descent, size in sizes
    }
    positions = (
        f"array_position(leaders, get(alleles, {i}))" for i in range(len(SLOTS))
    )
    combination = expr(" | ".join(f"1 << zeroifnull({pos}) >> 1" for pos in positions))

    with workspace(members.sparkSession) as materialize:
        uncovered, pending = members, panels
        while pending:
            rankings = _rankings(uncovered)
            candidates = {
                key: [name for _, name in top[:_TOP_CANDIDATES]]
                for key, top in rankings.items()
            }
            encoded = _attach_descent_values(
                uncovered, "leaders array<string>", candidates
            ).select(*_MEMBER_COLUMNS, combination.alias("combination"))
            histogram = (
                encoded.groupBy("descent", "combination").count().toArrow().to_pandas()
            )
            pending = {}
            for descent, group in histogram.groupby("descent"):
                panel, columns = (
                    panels[descent],
                    group[["combination", "count"]].to_numpy().T,
                )
                selected_mask = panel.extend(rankings[descent], *columns)
                if panel.covered < panel.goal:
                    pending[descent] = selected_mask
            if pending:
                pending_df = _attach_descent_values(encoded, "chosen int", pending)
                uncovered = materialize(
                    pending_df.where("combination & chosen = 0").select(_MEMBER_COLUMNS)
                )

    choices = (choice for panel in panels.values() for choice in panel.choices)
    panels_df = create_local_dataframe(members.sparkSession, choices, _CHOICES_SCHEMA)
    return panels_df.withColumn("percentage", percentage("covered", "n"))
