"""The delivered sales feed: every line of every delivered file.

The feed is held as a table of ``(file_name, line_no, line, arrived_at)``. Raw text files
on a file system or object store can be brought into the same shape with
:func:`scan_sales_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.files import is_sales_file

BYTE_ORDER_MARK = "\ufeff"


def sales_lines(feed: DataFrame) -> DataFrame:
    """Data lines of the sales files: names ``sales_data*.csv``, without each file's
    first line (the header) and without empty lines.

    A header repeated inside a file is an ordinary line. Repeated lines are all kept.
    The filters are plain predicates, so they reach the Parquet scan.
    """
    return feed.filter(is_sales_file("file_name") & (F.col("line_no") != 1) & (F.col("line") != ""))


def _matching(spark: SparkSession, pattern: str) -> tuple[DataFrameReader, str]:
    """A reader of the files matching a glob, and the folder to read with it. Spark lists the
    folder once; given the glob itself, it would list every matching file by a task."""
    folder, _, name = pattern.rpartition("/")
    return spark.read.option("pathGlobFilter", name), folder or ("/" if pattern.startswith("/") else ".")


def _name_of(path: str) -> Column:
    """The part of a path behind its last slash."""
    return F.substring_index(path, "/", -1)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Names of the files matching a glob. Their content isn't read."""
    reader, folder = _matching(spark, pattern)
    return reader.format("binaryFile").load(folder).select(_name_of("path").alias("file_name"))


def scan_sales_files(spark: SparkSession, pattern: str, names: list[str] | None = None) -> DataFrame:
    """Read raw sales files matching a glob into the feed's shape, line by line.

    With ``names``, Spark opens only the files of these names.

    Files are split like any text input, so a very large file is read by many tasks.
    Exact line numbers are rebuilt without gathering a file in one place: each split's
    lines are counted, a running sum over the splits of a file (a few rows per file)
    gives each split's first line number, and a line's position inside its split comes
    from its row id. Row ids of a file scan are stable when a task is recomputed (the
    same splits are read in the same order), so both uses of the scan agree without
    copying the lines anywhere. ``arrived_at`` is the file's modification time. The text reader
    accepts ``\n`` and ``\r\n`` line ends; a final line break adds no empty line. It
    drops a UTF-8 byte-order mark at the start of a file, so use
    :func:`scan_whole_sales_files` when the mark itself must be profiled.
    """
    reader, folder = _matching(spark, pattern)
    texts = reader.text(folder)
    if names is not None:
        texts = texts.filter(F.col("_metadata.file_name").isin(names))
    lines = texts.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_path", "_split", "_first_row", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return lines.join(starts, ["_path", "_split"]).select(
        _name_of("_path").alias("file_name"),
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("int").alias("line_no"),
        "line",
        "arrived_at",
    )


def scan_whole_sales_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read raw sales files matching a glob into the feed's shape, one file per task.

    Each file is read whole and split into lines. Suited to many small exports; use
    :func:`scan_sales_files` when single files are large. ``\r\n`` and ``\n`` line
    ends are accepted; a final line break does not create an extra line.
    """
    reader, folder = _matching(spark, pattern)
    return whole_file_lines(reader.text(folder, wholetext=True))


def whole_file_lines(texts: DataFrame) -> DataFrame:
    """Feed rows of a text scan, batch or stream, that holds one whole file in each row."""
    files = texts.select(
        _name_of("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.regexp_replace("value", r"(\r?\n)\z", "").alias("text"),
    )
    return files.select(
        "file_name",
        F.posexplode(F.split("text", r"\r?\n", -1)).alias("pos", "line"),
        "arrived_at",
    ).select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        "arrived_at",
    )


# DuckDB statement of the sales data lines over a table ``feed_lines``, as a CTE.
SALES_LINES_CTE = """sales_lines AS (
  SELECT file_name, line_no, line, arrived_at FROM feed_lines
  WHERE starts_with(file_name, 'sales_data') AND ends_with(file_name, '.csv')
    AND length(file_name) >= 14 AND line_no <> 1 AND line <> ''
)"""

# DuckDB statement of the read_sales_lines result.
READ_SALES_LINES_SQL = f"""WITH {SALES_LINES_CTE}
SELECT file_name, line_no, line FROM sales_lines"""
