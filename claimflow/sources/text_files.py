"""Read and write text files.

Jobs consume text as a DataFrame of lines with columns file_name, line_no (1-based) and line. Lines come
either from files, via ``read_lines``, or from the inbox table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.text import extract_or_null
from claimflow.operators.joins import broadcast_if_small
from claimflow.sources.scratch import stage

LINE_ORDER = ["file_name", "line_no"]
LINES_PER_BLOCK = 4_096

# Use spreadsheet-compatible quoting and preserve whitespace around values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def line_block() -> Column:
    """Return a key that groups consecutive lines into bounded blocks, so no task gets an entire large file."""
    return F.struct("file_name", F.expr(f"line_no DIV {LINES_PER_BLOCK}").alias("part"))


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add the source file path, file name and split offset to a batch or streaming text DataFrame."""
    return text.selectExpr(
        "_metadata.file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``with_file_metadata``, regardless of how files were split.

    A scan reads each split in order, so IDs are consecutive within a split, and cumulative line counts
    give each split's offset in its file. This avoids sorting the lines. The IDs are staged because a
    second scan could split the files differently, for example after executors are added or removed.
    """
    split_key = ["file_path", "split_start"]
    lines = stage(df.withColumn("scan_id", F.monotonically_increasing_id()))
    split_stats = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("scan_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_key, (last_line_no - F.col("last_id")).alias("shift")
    )
    return lines.join(broadcast_if_small(offsets), split_key).selectExpr(
        "file_name", "scan_id + shift AS line_no", "line"
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read numbered lines from files, directories or globs. File names must be unique, as they identify lines."""
    return number_lines(
        with_file_metadata(
            spark.read.text(paths if isinstance(paths, str) else list(paths))
        )
    )


def pipe_fields(limit: int = -1) -> Column:
    """Split ``line`` on ``|``. With a limit, the last field contains the rest of the line."""
    return F.split("line", r"\|", limit)


def csv_fields() -> Column:
    """Parse ``line`` as one CSV record into an array. Unlike ``from_csv``, this exposes the field count."""
    quoted_pattern = r'\s*"((?:[^"]++|"")*+)"?'

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, rf"\A{quoted_pattern}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.rlike(rf"\A{quoted_pattern}"), unquoted).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), "line"), F.lit(f",((?:{quoted_pattern})?[^,]*)")
        ),
        unquote,
    )


def parse_key_list(lines: DataFrame, name: str = "pm_sk") -> DataFrame:
    """Extract distinct keys: 7 to 18 digits at the start of a line, followed by whitespace or end of line."""
    key = extract_or_null("line", r"\A(\d{7,18})(\s|\z)").cast("bigint")
    return lines.select(key.alias(name)).dropna().distinct()


def json_lines_writer(
    rows: DataFrame, folders: Sequence[str] = ()
) -> Callable[[str], None]:
    """Return a function that writes ``content`` to a new path as JSON Lines, partitioned by ``folders``."""
    return rows.select(*folders, "content").write.partitionBy(*folders).text


def csv_writer(rows: DataFrame, folders: Sequence[str] = ()) -> Callable[[str], None]:
    """Return a function that writes CSV with headers to a new path. Read part files by name to keep sort order."""
    return rows.write.options(**CSV_OPTIONS).partitionBy(*folders).csv
