"""A saved relative-frequency model, updated incrementally as samples are added or revised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from locusflow.models.frequency import FrequencyClassifier
from locusflow.operators.cleaning import clean, label_descent, mark_complete
from locusflow.operators.joins import semi_join
from locusflow.operators.merging import latest_per_key
from locusflow.schema import CLEAN_COLUMNS
from locusflow.sources.responses import RESPONSE_ORDER
from locusflow.sources.saved import Outputs, SavedTable
from locusflow.storage.scratch import stage

_SAMPLE_COLUMNS = (*CLEAN_COLUMNS, *RESPONSE_ORDER)
_CHANGES_SCHEMA = (
    "".join(f"{name} string, " for name in CLEAN_COLUMNS)
    + "fetched_at timestamp, fetch_id long, sign int, arrival long"
)


class IncrementalModel:
    """Keeps the ``allele_shares`` table in sync with the ``sample_changes`` changelog.

    A record is inserted into the changelog with ``sign`` 1, and retracted with -1 when a newer one
    supersedes it. Each model version is the previous one plus the signed counts of the matching
    changelog version, so if a run stops between the two writes, the next one catches up.

    The changelog is partitioned by the micro-batch's ``arrival``, which is 0 outside streaming.
    """

    def __init__(self, outputs: Outputs, classes: Sequence[str]) -> None:
        self.classifier = FrequencyClassifier(classes)
        self.shares = outputs.table("allele_shares")
        self.changes = SavedTable(
            outputs.spark,
            outputs.folder("sample_changes"),
            _CHANGES_SCHEMA,
            partition_by=["arrival"],
        )

    def start_from(self, raw_df: DataFrame) -> DataFrame:
        """Return the current model, first building it from a raw table if nothing is saved yet."""
        if not self.changes.versions():
            # Nulls sort first, so every response is newer than these rows.
            null_fetch_exprs = (
                "timestamp(NULL) AS fetched_at",
                "bigint(NULL) AS fetch_id",
            )
            samples = clean(raw_df, self.classifier.classes)
            self.changes.append(
                samples.selectExpr("*", *null_fetch_exprs, "1 AS sign", "0L AS arrival")
            )
        return self._catch_up()

    def apply(self, records: DataFrame) -> DataFrame:
        """Upsert usable records and return the new model, ignoring stale or duplicate records."""
        latest_df = latest_per_key(records, ["cellid"], RESPONSE_ORDER)
        incoming_df = stage(latest_df.selectExpr("*", "0L AS arrival"))
        self.changes.append(self._signed(incoming_df, incoming_df.select("cellid")))
        return self._catch_up()

    def apply_newer_versions(self, batch_df: DataFrame, version: int) -> None:
        """Upsert a micro-batch from ``stream_latest_per_key``.

        Its ``earlier_arrivals`` column lists the partitions that may hold a key's older records.
        """
        lookup_keys_df = batch_df.select(
            "cellid", explode("earlier_arrivals").alias("arrival")
        )
        self.changes.append(self._signed(batch_df, lookup_keys_df), version)
        self._catch_up()

    def _signed(self, incoming_df: DataFrame, lookup_keys_df: DataFrame) -> DataFrame:
        """Return inserts for new or newer records, and retractions for the records they supersede.

        Only saved records that match ``lookup_keys_df`` are compared. Records that fail cleaning
        are kept, with null slots or descent, so that they still supersede older ones.
        """
        samples = label_descent(mark_complete(incoming_df), self.classifier.classes)
        if not self.changes.versions():
            return samples.selectExpr(*_SAMPLE_COLUMNS, "1 AS sign", "arrival")
        saved_df = semi_join(
            self.changes.read().filter("sign = 1"), lookup_keys_df
        ).select(*_SAMPLE_COLUMNS)
        new_record, old_record = (
            struct(*_SAMPLE_COLUMNS).alias(name) for name in ("new", "old")
        )
        current_df = latest_per_key(saved_df, ["cellid"], RESPONSE_ORDER).select(
            "cellid", old_record
        )
        joined_df = samples.select("cellid", new_record, "arrival").join(
            current_df, "cellid", "left"
        )
        new_sort_key, old_sort_key = (
            struct(*(f"{side}.{name}" for name in RESPONSE_ORDER))
            for side in ("new", "old")
        )
        return (
            joined_df.filter(new_sort_key > old_sort_key)
            .selectExpr("stack(2, new, 1, old, -1) AS (sample, sign)", "arrival")
            .filter("sample IS NOT NULL")
            .select("sample.*", "sign", "arrival")
        )

    def _catch_up(self) -> DataFrame:
        last_applied_version = self.shares.version()
        for version in self.changes.versions():
            if version > last_applied_version:
                self.shares.replace(self._revised_model(version), version)
        return self.shares.read()

    def _revised_model(self, version: int) -> DataFrame:
        counts_df = self.classifier.count(
            self.changes.written_in(version), weight=col("sign")
        )
        if self.shares.versions():
            counts_df = counts_df.unionByName(
                self.shares.read().select(counts_df.columns)
            )
        sum_exprs = (F.sum(name).alias(name) for name in self.classifier.count_columns)
        return self.classifier.with_shares(counts_df.groupBy("allele").agg(*sum_exprs))
