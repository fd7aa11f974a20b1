"""A transport that replays the responses recorded by an earlier download."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from locusflow.operators.ranking import add_row_number
from locusflow.sources.responses import RESPONSE_ORDER, with_errors
from locusflow.sources.service import FetchPolicy
from locusflow.storage.scratch import stage

# Replay needs no rate limiting, and retries terminate because each id has finitely many responses.
RETRY_UNTIL_FINISHED = FetchPolicy(connections=64, attempts=2**31 - 1)


class RecordedTransport:
    """Replay an id's i-th oldest response for its i-th attempt, ignoring duplicate rows.

    Responses are sorted and numbered on first use with range partitioning, so an id with many
    responses does not become a hot key. Each batch then joins on the row number and reads only
    the row groups in its own id range.
    """

    def __init__(self, responses: DataFrame) -> None:
        self._responses = responses.select(
            "cellid", *RESPONSE_ORDER, "http_status", "body"
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        validated = stage(with_errors(self._responses.distinct()))
        return stage(add_row_number(validated, ["cellid", *RESPONSE_ORDER], "number"))

    @cached_property
    def _extents(self) -> DataFrame:
        """Replayable row number range per id: ``before`` (exclusive) to ``last`` (inclusive)."""
        first_usable = F.min(when(isnull("error"), col("number")))
        row_ranges = self._numbered.groupBy("cellid").agg(
            (F.min("number") - 1).alias("before"),
            coalesce(first_usable, F.max("number")).alias("last"),
        )
        return stage(
            row_ranges.repartitionByRange("cellid").sortWithinPartitions("cellid")
        )

    def __call__(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        min_id, max_id = requests.agg(F.min("cellid"), F.max("cellid")).first()
        in_id_range = col("cellid").between(min_id, max_id)
        row_numbers_sql = (
            "explode(sequence(before + attempt, least(before + last_attempt, last)))"
        )
        return (
            requests.join(self._extents.filter(in_id_range), "cellid")
            .filter("before + attempt <= last")
            .selectExpr("before", f"{row_numbers_sql} AS number")
            .join(self._numbered.filter(in_id_range), "number")
            .selectExpr("int(number - before) AS attempt", *self._responses.columns)
        )
