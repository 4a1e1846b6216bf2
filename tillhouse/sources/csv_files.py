"""Reader for UTF-8 CSV files with one header line, comma delimiters and ``"`` quoting.

Files are read line by line in input splits, so large files are processed in parallel and a
malformed line cannot corrupt other records. A directory named ``*.parts`` is a multipart file:
the files under it, in path order, are treated as a single file with one header line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.execution import snapshot
from tillhouse.functions.csv import split_fields
from tillhouse.operators.joins import Lookup, look_up


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read physical lines from a file, or recursively from a directory, as a batch or a stream.

    If ``line_sep`` is not set, CRLF, LF and CR are all treated as line separators.
    """
    return reader.text(path, lineSep=line_sep, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def read_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the output of ``read_lines`` into string columns, skipping headers and blank lines.

    Each record includes ``file``, ``line_no`` and the columns added by ``split_lines``.
    ``line_text`` is retained only for malformed records.

    Line numbers are derived from the position within a split and the line counts of earlier splits.
    The files are read once and snapshotted, because split boundaries could change on a second read.
    """
    parsed_df = snapshot(
        split_lines(
            lines.withColumn("place", F.monotonically_increasing_id()), columns
        ).withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
    )
    logical_file = F.regexp_replace("path", r"(?<=\.parts)/.*", "")
    file_window = Window.partitionBy(logical_file).orderBy("path", "split_start")
    lines_before = F.sum(F.count("*")).over(file_window) - F.count("*")
    offsets = parsed_df.groupBy("path", "split_start").agg(
        logical_file.alias("file"), (lines_before + 1 - F.min("place")).alias("shift")
    )
    joined_df = look_up(
        parsed_df, Lookup(offsets, ["path", "split_start"]), spread_by="place"
    )
    numbered_df = joined_df.withColumn("line_no", F.col("place") + F.col("shift"))
    return filter_data_lines(numbered_df).drop("path", "split_start", "place", "shift")


def split_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``line_text`` into ``columns`` by position. Empty fields become null.

    ``reason`` is null for a well-formed line, ``quoting`` if a quoted field is not properly closed,
    or ``width`` if ``field_count`` differs from the number of columns. ``is_blank`` flags lines
    that are empty or contain only spaces.
    """
    parsed_df = lines.withColumn("_fields", split_fields(F.col("line_text")))
    field_count = F.array_size("_fields")
    reason = F.when(field_count.isNull(), "quoting").when(
        field_count != len(columns), "width"
    )
    return parsed_df.select(
        *lines.columns,
        (F.trim("line_text") == "").alias("is_blank"),
        reason.alias("reason"),
        field_count.alias("field_count"),
        *(
            F.expr(f"nullif(get(_fields, {i}), '') AS {name}")
            for i, name in enumerate(columns)
        ),
    )


def filter_data_lines(parsed_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's first line, which is always treated as the header."""
    return parsed_df.filter("line_no <> 1 AND NOT is_blank").drop("is_blank")
