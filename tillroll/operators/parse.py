"""Splitting sales data lines into their fourteen named fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import FEED_FIELDS

FIELD_SEPARATOR = ";"


def line_fields(line: Column | str = "line") -> Column:
    """All fields of a line: split on ``;`` with no quoting or trimming, empty fields kept
    (a trailing one included)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, FIELD_SEPARATOR, -1)


def parse_sales_fields(lines: DataFrame) -> DataFrame:
    """Each line with ``field_count`` and the fourteen fields in header order.

    A missing field is NULL and fields beyond the fourteenth are ignored; values are kept
    exactly. ``F.get`` returns NULL out of range, where ``[]`` would fail in ANSI mode.
    """
    parts = line_fields("line")
    return lines.select(
        "file_name",
        "line_no",
        F.size(parts).cast("int").alias("field_count"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(FEED_FIELDS)],
    )


def _field_list_sql() -> str:
    from tillroll.schemas import FEED_FIELDS as fields

    return ",\n  ".join(f"p[{i + 1}] AS {name}" for i, name in enumerate(fields))


# DuckDB statement of the parse_sales_fields result.
PARSE_SALES_FIELDS_SQL = """WITH sales_lines AS (
  SELECT file_name, line_no, string_split(line, ';') AS p FROM feed_lines
  WHERE starts_with(file_name, 'sales_data') AND ends_with(file_name, '.csv')
    AND length(file_name) >= 14 AND line_no <> 1 AND line <> ''
)
SELECT file_name, line_no, CAST(len(p) AS INTEGER) AS field_count,
  """ + _field_list_sql() + "\nFROM sales_lines"
