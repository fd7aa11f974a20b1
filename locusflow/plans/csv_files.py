"""Jobs that export the raw table as CSV and validate external CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from locusflow.operators.partitions import find_hot_key_hashes
from locusflow.operators.quality import find_duplicate_ids, validate_lines
from locusflow.schema import CLEAN_COLUMNS
from locusflow.sources.raw_csv import parse_lines
from locusflow.sources.saved import Outputs, SavedRawCsv
from locusflow.sources.tables import read_table
from locusflow.storage.scratch import stage


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "csv_lines"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of saved CSV files into the raw columns, flagging malformed lines."""
    return _read_parsed_lines(spark, data_dir).drop("line_text")


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every raw row to the ``raw_csv`` table and return the rows read back from it."""
    csv_table = SavedRawCsv(spark, Outputs(spark, output_dir).folder("raw_csv"))
    return csv_table.replace(read_table(spark, data_dir, "raw_cells"))


def materialize_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the distinct raw samples as ``raw_csv``; reruns return the snapshot unchanged."""
    snapshot = SavedRawCsv(spark, Outputs(spark, output_dir).folder("raw_csv"))
    return snapshot.build_once(
        lambda: find_hot_key_hashes(read_table(spark, data_dir, "raw_cells"), "cellid")
    )


def repeated_cellids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids and whether their CSV lines match before and after cleaning."""
    return find_duplicate_ids(_read_parsed_lines(spark, data_dir))


def clean_saved_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean saved CSV files into the ``cleaned`` table.

    Lines that do not contribute to a cleaned sample are quarantined in ``refused_lines`` with
    their file name, line number, text and rejection reason.
    """
    outputs = Outputs(spark, output_dir)
    validated = validate_lines(stage(_read_parsed_lines(spark, data_dir)))
    is_valid = isnull("reason")
    rejected = validated.filter(~is_valid).select(
        "file_name", "line_no", "reason", "line_text"
    )
    outputs.save("refused_lines", rejected)
    return outputs.save(
        "cleaned", validated.filter(is_valid).select(*CLEAN_COLUMNS).distinct()
    )
