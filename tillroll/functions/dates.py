"""Parsing of dates written in several formats within one column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order; the first that yields a valid date wins.
# Each layout is its exact shape (four-digit year, one- or two-digit month and day) and the
# positions of year, month and day among its three parts.
YEAR_FIRST_DASH = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", (0, 1, 2))
YEAR_FIRST_DOT = (r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}\z", (0, 1, 2))
MONTH_FIRST_DOT = (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z", (2, 0, 1))
DAY_FIRST_DOT = (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z", (2, 1, 0))

# yyyy-M-d, yyyy.M.d, M.d.yyyy, d.M.yyyy
DATE_FORMATS = (YEAR_FIRST_DASH, YEAR_FIRST_DOT, MONTH_FIRST_DOT, DAY_FIRST_DOT)

# The same layouts with day-first tried before month-first.
DAY_FIRST_DATE_FORMATS = (YEAR_FIRST_DASH, YEAR_FIRST_DOT, DAY_FIRST_DOT, MONTH_FIRST_DOT)


def _layout_date(c: Column, order: tuple[int, int, int]) -> Column:
    """The date a text of the right shape means in one layout, or NULL.

    The parts are put in the order of an ISO date. Casting that is much faster than a parser
    for patterns, and a day that doesn't exist costs no exception.
    """
    if order == (0, 1, 2):
        return F.translate(c, ".", "-").try_cast("date")
    parts = (F.substring_index(c, ".", 1), F.substring_index(F.substring_index(c, ".", 2), ".", -1), F.substring_index(c, ".", -1))
    return F.concat_ws("-", *[parts[i] for i in order]).try_cast("date")


def parse_mixed_date(c: Column | str, formats=DATE_FORMATS) -> Column:
    """The first layout giving a valid calendar date, or NULL.

    ``12.10.2024`` is 10 December (month first) while ``13.10.2024`` is 13 October, and
    ``31.02.2023`` is no date at all.
    """
    c = F.col(c) if isinstance(c, str) else c
    # Layouts of one shape share its test. No text has two shapes.
    orders = {shape: [order for same, order in formats if same == shape] for shape, _ in formats}
    found = F
    for shape, of_shape in orders.items():
        found = found.when(c.rlike(shape), F.coalesce(*[_layout_date(c, order) for order in of_shape]))
    return found


def is_bad_date(c: Column | str, formats=DATE_FORMATS) -> Column:
    """True when a non-empty text is not a date in any accepted layout."""
    c = F.col(c) if isinstance(c, str) else c
    return (c != "") & parse_mixed_date(c, formats).isNull()
