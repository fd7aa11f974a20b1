"""Jobs that build the raw table from downloaded index pages and record responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from locusflow.operators.listings import walk_listings
from locusflow.operators.merging import upsert_raw_rows
from locusflow.operators.partitions import find_hot_key_hashes
from locusflow.schema import RAW_COLUMNS, RAW_VALUES
from locusflow.sources.downloads import Transport, download_pending
from locusflow.sources.index_pages import (
    FIRST_REQUEST,
    audit_pages,
    count_mentions,
    listed_ids,
    parse_pages,
)
from locusflow.sources.recording import RETRY_UNTIL_FINISHED, RecordedTransport
from locusflow.sources.responses import (
    flatten_responses,
    latest_records,
    look_up_records,
    unusable_responses,
)
from locusflow.sources.saved import Outputs, SavedRawCsv, SavedTable
from locusflow.sources.service import FetchPolicy
from locusflow.sources.tables import read_table
from locusflow.storage.scratch import stage


def _read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, data_dir, "index_pages"))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_responses")


def _load_or_init_raw_table(table: SavedTable, data_dir: str) -> DataFrame:
    """Load the saved raw table, initialising it with the distinct ``raw_cells`` rows if absent."""
    saved = table.build_once(
        lambda: find_hot_key_hashes(
            read_table(table.spark, data_dir, "raw_cells"), "cellid"
        )
    )
    return saved.select(*RAW_COLUMNS)


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample ids on all usable index pages, with how often and where each is listed."""
    return count_mentions(_read_parsed_pages(spark, data_dir))


def index_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every index page so corrupt pages are reported instead of silently losing ids."""
    return audit_pages(_read_parsed_pages(spark, data_dir))


def index_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination cursors to check completeness and find where to resume."""
    return walk_listings(_read_parsed_pages(spark, data_dir), FIRST_REQUEST)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each logged response into its ancestry and six raw alleles, or its error."""
    flattened = flatten_responses(_responses(spark, data_dir))
    return flattened.select("fetch_id", "cellid", "error", *RAW_VALUES).distinct()


def fetch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable record in the log for each listed id, or why there is none."""
    return look_up_records(
        listed_ids(_read_parsed_pages(spark, data_dir)), _responses(spark, data_dir)
    )


def fetch_live_records(
    spark: SparkSession,
    data_dir: str,
    transport: Transport,
    output_dir: str | None = None,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Run a parallel, resumable download of every listed id's record from a service.

    Responses are appended to the ``responses`` table, and a rerun requests only the ids that are
    still pending. The result has the same columns as ``fetch_records``.
    """
    ids = stage(listed_ids(_read_parsed_pages(spark, data_dir)))
    log = Outputs(spark, output_dir).table("responses")
    responses = download_pending(ids, transport, log, policy)
    return look_up_records(ids, responses.dropna(subset="fetch_id").drop("error"))


def download_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = RETRY_UNTIL_FINISHED,
) -> DataFrame:
    """Replay the download of every listed id from recorded responses and return the request log.

    Uses the same batching, retry and restart logic as ``fetch_live_records``, and shows how many
    requests each id needs. An id is retried until it gets a usable record or its recorded responses
    are exhausted (``no_answer``). The result is read from the saved ``responses`` table.
    """
    ids = listed_ids(_read_parsed_pages(spark, data_dir))
    log = Outputs(spark, output_dir).table("responses")
    responses = download_pending(
        ids, RecordedTransport(_responses(spark, data_dir)), log, policy
    )
    flattened = flatten_responses(responses.withColumnRenamed("error", "outcome"))
    return flattened.selectExpr(
        "cellid", "attempt", "fetch_id", "outcome AS error", *RAW_VALUES
    )


def download_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest record for each listed id to ``raw_csv`` once, and return the saved table.

    The build also saves the ``unusable_pages`` and ``missing_records`` reports. If ``raw_csv``
    is already complete, the inputs are not read at all.
    """
    outputs = Outputs(spark, output_dir)

    def build() -> DataFrame:
        pages = stage(_read_parsed_pages(spark, data_dir))
        records = stage(look_up_records(listed_ids(pages), _responses(spark, data_dir)))
        has_error = isnotnull("error")
        unusable_pages = (
            pages.filter(has_error).select("listing_id", "request", "error").distinct()
        )
        outputs.save("unusable_pages", unusable_pages)
        outputs.save(
            "missing_records",
            records.filter(has_error).select("cellid", "attempts", "error"),
        )
        return records.filter(~has_error)

    return SavedRawCsv(spark, outputs.folder("raw_csv")).build_once(build)


def resume_download(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted download by appending the listed samples that are not saved yet.

    Existing samples are unchanged (status ``kept``), newly available ones are appended atomically
    to the ``raw`` table (``added``), and the rest are saved as ``pending_ids`` (``pending``).
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("raw")
    existing = _load_or_init_raw_table(table, data_dir)
    new_ids = listed_ids(_read_parsed_pages(spark, data_dir)).join(
        existing, "cellid", "left_anti"
    )
    records = stage(look_up_records(new_ids, _responses(spark, data_dir)))

    has_error = isnotnull("error")
    added = table.append(records.filter(~has_error).select(*RAW_COLUMNS))
    pending = outputs.save(
        "pending_ids", records.filter(has_error).select("cellid", "attempts", "error")
    )
    return (
        existing.withColumn("status", lit("kept"))
        .unionByName(added.withColumn("status", lit("added")))
        .unionByName(
            pending.withColumn("status", lit("pending")), allowMissingColumns=True
        )
        .select("cellid", "status", *RAW_VALUES)
    )


def refresh_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new download into the ``raw`` table, recording the ``action`` taken on each sample.

    The result is written as a new version, so the previous one stays readable until the write
    completes. Failed responses leave the table unchanged and are saved as ``unusable_responses``.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("raw")
    existing = _load_or_init_raw_table(table, data_dir)
    responses = stage(flatten_responses(_responses(spark, data_dir)))
    outputs.save("unusable_responses", unusable_responses(responses))
    return table.replace(upsert_raw_rows(existing, stage(latest_records(responses))))
