"""Cleaning rules for single sales fields, as Catalyst expressions.

All of them stay inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the sales systems sprinkle into fields; deleted from every field except the
# two dates and the price.
STRAY_SYMBOLS = "#$%&.?"

# Recorded sex codes and their labels; every other value is "Unknown".
SEX_LABELS = {"f": "Female", "m": "Male"}
UNKNOWN_SEX = "Unknown"

# Amount then currency: the first run of digits, dots and commas directly followed by
# ASCII letters.
PRICE_PATTERN = r"([0-9.,]+)([a-zA-Z]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbols(c: Column | str) -> Column:
    """Delete the stray symbols ``#$%&.?`` from a text field."""
    return F.translate(_col(c), STRAY_SYMBOLS, "")


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, the rest lower case; ``''`` stays ``''``."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def merge_names(*parts: Column | str) -> Column:
    """Capitalise each non-empty part and join them with one space; all empty gives ``''``.

    ``concat_ws`` skips NULLs, so empty parts are turned into NULL first.
    """
    cols = [F.nullif(capitalize_first(p), F.lit("")) for p in parts]
    return F.concat_ws(" ", *cols)


def map_sex(c: Column | str) -> Column:
    """``f`` gives Female, ``m`` gives Male, anything else (``F``, ``-``, ``''``) Unknown."""
    c = _col(c)
    expr = F.when(F.lit(False), F.lit(None))
    for code, label in SEX_LABELS.items():
        expr = expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_SEX))


def phone_digits(c: Column | str) -> Column:
    """Only the ASCII digits of a phone number, in order; no length is checked."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def price_amount(c: Column | str) -> Column:
    """The amount of a price text as a double, or NULL when it is not a number.

    Commas become dots, so ``5,99PLN`` gives 5.99; ``1,234.50GBP`` gives NULL.
    """
    run = F.regexp_extract(_col(c), PRICE_PATTERN, 1)
    return F.translate(run, ",", ".").try_cast("double")


def price_currency(c: Column | str) -> Column:
    """The letters directly after the amount, case kept; ``''`` when there is no match."""
    return F.regexp_extract(_col(c), PRICE_PATTERN, 2)
