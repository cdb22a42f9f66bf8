"""Read and restore the CSV files that upstream systems drop into a landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    floor,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from stopline.functions.csv_fields import (
    parse_integer,
    extract_record_fields,
    split_fields,
)
from stopline.operators.hints import prevent_filter_pushdown
from stopline.schemas import STRING, build_schema
from stopline.session import set_utc_timezone
from stopline.sources.files import FILES_PER_BATCH, NULL_PARTITION

# The first line of every file.
HEADER = "Violation_ID,Timestamp,Location,Violation_Type,Vehicle_Type,Severity"

# Spark's CSV reader fails the whole job on a line with too many fields. Use it only to skip headers
# and blank lines, and read every other line as a single column named after the header.
LINE_SCHEMA = build_schema(**{HEADER: STRING})
READ_OPTIONS = {
    "header": True,
    "sep": "\x1e\x1d\x1c",
    "quote": "",
    "recursiveFileLookup": True,
}

LINES_PER_CHUNK = 1_000_000


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV files under `path`, mapping the six fields to columns by position."""
    reader = set_utc_timezone(spark).read.options(**READ_OPTIONS)
    return _records(reader.csv(path, LINE_SCHEMA))


def read_csv_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from CSV files landing under `path`, adding a file_name column."""
    reader = set_utc_timezone(spark).readStream.options(
        **READ_OPTIONS, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return _records(reader.csv(path, LINE_SCHEMA), _file_name().alias("file_name"))


def restore_csv_files(
    lines_df: DataFrame,
    output_dir: str,
    *group_cols: str,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write archived lines (file_name, line_no, line_text) as CSV files in a new directory.

    Each file becomes a partition directory, file_name=NAME, so any file name is safe. Large files
    are split into chunks, each with a header, so no single task has to write a whole file.
    `group_cols` are additional partition columns that precede file_name.
    """
    chunk_id = floor(col("line_no") / lines_per_piece).alias("piece")
    chunked_df = lines_df.select(
        *group_cols, "file_name", chunk_id, "line_no", "line_text"
    )
    partition_cols = [*group_cols, "file_name", "piece"]
    header_cols = {"line_no": lit(None).cast("int"), "line_text": lit(HEADER)}
    headers_df = chunked_df.select(*partition_cols).distinct().withColumns(header_cols)
    (
        headers_df.unionByName(chunked_df.filter(col("line_no") != 1))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )


def _records(lines_df: DataFrame, *leading_cols: Column) -> DataFrame:
    """Parse raw lines into the six record columns, preceded by `leading_cols`."""
    split_df = lines_df.select(
        *leading_cols,
        prevent_filter_pushdown(split_fields(col(HEADER))).alias("fields"),
    )
    records_df = split_df.withColumns(extract_record_fields(col("fields"))).drop(
        "fields"
    )
    return records_df.withColumn("severity", parse_integer(col("severity")))


def _file_name() -> Column:
    """Return the source file name, taken from the partition directory for restored files."""
    uri = col("_metadata.file_path")
    partition_prefix = "/file_name="
    partition_value = substring_index(
        substring_index(uri, partition_prefix, -1), "/", 1
    )
    # Decode twice: the name was escaped once as a partition value and again as part of the URI.
    restored_name = _percent_decode(
        _percent_decode(replace(partition_value, lit(NULL_PARTITION)))
    )
    base_name = _percent_decode(col("_metadata.file_name"))
    return when(
        uri.contains(partition_prefix), substring_index(restored_name, "/", -1)
    ).otherwise(base_name)


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes. Unlike form decoding, this does not turn "+" into a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
