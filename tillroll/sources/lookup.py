"""The country code dimension, built from the country code text.

The text holds ``(CODE;Name)`` entries separated by commas, possibly over several lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import is_small


def read_country_text(spark: SparkSession, path: str) -> DataFrame:
    """A country code text file, one row per line in a column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def country_entries(country_lines: DataFrame) -> DataFrame:
    """One row per comma-separated entry, split into ``code`` and ``name``.

    Leading ``(`` and trailing ``)`` are removed, then the entry is split on ``;``: the
    code is the first part, the name the second. Both are kept exactly.
    """
    entries = country_lines.select(F.explode(F.split("line", ",", -1)).alias("entry"))
    parts = F.split(F.regexp_replace("entry", r"^\(+|\)+$", ""), ";", -1)
    return entries.select(F.get(parts, 0).alias("code"), F.get(parts, 1).alias("name"))


def country_lookup(country_lines: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """One row per distinct ``(code, name)``; identical entries collapse.

    A code with two different names makes the job fail rather than choosing one. The check
    is part of both columns, so every consumer triggers it.

    The result is marked for broadcast when the text holds at most
    ``max_broadcast_rows`` entries (default ``BROADCAST_MAX_ROWS``). The entry count
    bounds the dimension's size and is counted without a shuffle.
    """
    entries = country_entries(country_lines)
    pairs = entries.distinct()
    per_code = pairs.groupBy("code").agg(
        F.count(F.lit(1)).alias("names"), F.min("name").alias("name")
    )
    conflict = F.raise_error(F.concat(F.lit("country code has conflicting names: "), F.col("code")))
    checked = lambda c: F.when(F.col("names") > 1, conflict).otherwise(F.col(c)).alias(c)
    lookup = per_code.select(checked("code"), checked("name"))
    return F.broadcast(lookup) if is_small(entries, max_broadcast_rows) else lookup


# DuckDB statement of the country dimension over a table ``country_lines``, as a CTE.
COUNTRY_LOOKUP_CTE = r"""country_entries AS (
  SELECT string_split(regexp_replace(entry, '^\(+|\)+$', '', 'g'), ';') AS p
  FROM (SELECT unnest(string_split(line, ',')) AS entry FROM country_lines)
), country_lookup AS (
  SELECT code, min(name) AS name
  FROM (SELECT DISTINCT p[1] AS code, p[2] AS name FROM country_entries)
  GROUP BY code
)"""

# DuckDB statement of the country_lookup result (input without conflicting codes).
COUNTRY_LOOKUP_SQL = f"WITH {COUNTRY_LOOKUP_CTE}\nSELECT code, name FROM country_lookup"
