"""Which delivered files belong to the sales feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered sales files are named sales_data*.csv (case matters). Unfinished uploads
# such as ``*.csv.tmp`` do not match.
SALES_FILE_PREFIX = "sales_data"
SALES_FILE_SUFFIX = ".csv"


def is_sales_file(c: Column | str = "file_name") -> Column:
    """True for names matching ``sales_data*.csv``.

    Written as prefix and suffix tests rather than LIKE, whose ``_`` is a wildcard; both
    are pushed down to the Parquet scan.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (
        c.startswith(SALES_FILE_PREFIX)
        & c.endswith(SALES_FILE_SUFFIX)
        & (F.length(c) >= len(SALES_FILE_PREFIX) + len(SALES_FILE_SUFFIX))
    )
