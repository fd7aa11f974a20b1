"""CSV I/O for the raw table: a lossless export, and readers for potentially malformed files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    translate,
    when,
)

from locusflow.functions.barriers import compute_once
from locusflow.operators.joins import broadcast_if_small, lookup_join
from locusflow.operators.ranking import add_row_number
from locusflow.schema import RAW_COLUMNS, RAW_SCHEMA, SLOTS
from locusflow.storage.scratch import stage

# File format: upper-case slot names in the header, NA for nulls, quotes escaped by doubling.
HEADER = ("cellid", "ancestry", *(slot.upper() for slot in SLOTS))
MISSING = "NA"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default setting, the reader drops NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": MISSING,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so keep them small.
_RECORDS_PER_FILE = 2_000_000

# Treat a quote open for more lines than this as unclosed, so one task cannot collect half a file.
_MAX_LINES_PER_RECORD = 100_000

# Matches a field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers avoid backtracking and stack overflows on long fields.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def write_raw_csv(raw: DataFrame, path: str) -> None:
    """Write the raw table to a new folder of CSV files, each with a header."""
    renamed = raw.select(*RAW_COLUMNS).toDF(*HEADER)
    renamed.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_raw_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read ``write_raw_csv`` output. Values round-trip exactly, except that ``NA`` becomes null."""
    return spark.read.options(**_CSV_OPTIONS, lineSep="\n", multiLine=True).csv(
        path, RAW_SCHEMA
    )


def read_foreign_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV with LF or CRLF line endings as string columns named by the header.

    Large files are read in parallel splits, even when quoted values contain line breaks, and are
    parsed only once. A record with a stray or unclosed quote, or whose field count differs from
    the header's, raises a ``ValueError`` with its file name and line number; rows are never
    skipped.
    """
    records = _merge_multiline_records(read_lines(spark, path, line_end="\n"))
    header_lines = records.filter("line_no = 1").select(
        lower(translate("line_text", '"', ""))
    )
    headers = [header for (header,) in header_lines.distinct().take(2)]
    if len(headers) != 1:
        raise ValueError(f"the files of {path} must have one header, the same in all")

    columns = [name or f"unnamed_{i}" for i, name in enumerate(headers[0].split(","))]
    parsed = stage(parse_lines(records, [f"field_{i}" for i in range(len(columns))]))
    line_key = ["file_name", "line_no"]
    if (
        bad_record := parsed.filter("malformed")
        .select(line_key)
        .orderBy(line_key)
        .first()
    ):
        raise ValueError(
            f"{bad_record.file_name}, line {bad_record.line_no}: not {len(columns)} well-formed fields. "
            "The job clean_saved_csv sets such lines aside."
        )
    return parsed.drop(*line_key, "line_text", "malformed").toDF(*columns)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, keyed by first line number, stripping any trailing CR.

    A multiline record starts and ends on lines with an odd number of quotes, so those lines are
    paired in order. Only the lines within these ranges are shuffled. A line whose quote is not
    closed within ``_MAX_LINES_PER_RECORD`` lines is left unmerged and is therefore malformed.
    """
    line_key = ["file_name", "line_no"]
    text = col("line_text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    boundaries = add_row_number(
        stage(lines.filter(quote_count % 2 == 1).select(line_key)), line_key, "number"
    )
    multiline_index = stage(
        boundaries.groupBy("file_name", ceil(col("number") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .filter(col("last") - col("first") < _MAX_LINES_PER_RECORD)
        .select(
            "file_name", explode(sequence("first", "last")).alias("line_no"), "first"
        )
    )
    lookup = broadcast_if_small(multiline_index)
    sorted_lines = sort_array(collect_list(struct("line_no", text)))["line_text"]
    by_record = lines.join(lookup, line_key).groupBy("file_name", "first")
    merged = by_record.agg(array_join(sorted_lines, "\n"))
    records = lines.join(lookup, line_key, "left_anti").union(merged)
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.withColumn("line_text", without_cr)


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read as parallel blocks. Lines are numbered sequentially within each block,
    then offset by the line count of the preceding blocks in the same file.
    """
    lines = stage(
        spark.read.text(path, lineSep=line_end).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    block_key = ["file_name", "block"]
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = (
        lines.groupBy(block_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_key, (last_line_no - col("last_serial")).alias("shift"))
    )
    lines_with_offsets = lookup_join(lines, stage(offsets), block_key)
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def parse_lines(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Parse numbered CSV lines into string columns, skipping headers and empty lines.

    A valid line has exactly one field per column, each either fully quoted or free of quotes. Any
    other line is flagged ``malformed`` and all its values are null. Spark's CSV reader would
    repair stray quotes instead, letting corrupt alleles through.
    """
    text = col("line_text")
    fields = regexp_extract_all(concat(text, lit(",")), lit(_NEXT_FIELD_PATTERN))
    tokenized = compute_once(
        lines.filter((col("line_no") != 1) & (text != "")), {"fields": fields}
    )
    is_malformed = (size("fields") != len(columns)) | (
        array_join("fields", ",") != text
    )

    def parse_field(position: int) -> Column:
        field = get("fields", position)
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        is_present = ~col("malformed") & ~field.isin(MISSING, f'"{MISSING}"')
        return when(is_present, when(field.startswith('"'), unquoted).otherwise(field))

    return compute_once(tokenized, {"malformed": is_malformed}).select(
        "file_name",
        "line_no",
        "line_text",
        "malformed",
        *(parse_field(position).alias(name) for position, name in enumerate(columns)),
    )
