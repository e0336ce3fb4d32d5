"""Validation and normalisation of sales data lines.

:func:`check_lines` gives every line one verdict, the first rule it breaks, together with
its cleaned values. Cleaning, rejection and the per-file profile all derive from it, so
they can never disagree about a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cleaning as C
from tillroll.functions.dates import DATE_FORMATS, parse_mixed_date
from tillroll.operators.parse import line_fields
from tillroll.schemas import FEED_FIELDS, RunContext
from tillroll.sources.feed import SALES_LINES_CTE, sales_lines
from tillroll.sources.lookup import COUNTRY_LOOKUP_CTE

EXPECTED_FIELDS = len(FEED_FIELDS)

ACCEPTED = "accepted"
MISSING_ID = "missing_id"
# Rejection reasons, in the order they are checked. Lines with an empty id are dropped
# between the first and the second check; they are not rejections.
FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_PRICE = "bad_price"
UNKNOWN_COUNTRY = "unknown_country"
REJECT_REASONS = (FIELD_COUNT, BAD_DATE, BAD_PRICE, UNKNOWN_COUNTRY)

# Cleaned columns, in output order, before the run stamps.
CLEANED_COLUMNS = (
    "client_id",
    "name",
    "birthday",
    "nationality",
    "sex",
    "phone_number",
    "source",
    "transaction_id",
    "transation_date",
    "item_id",
    "price",
    "currency",
    "brand",
)


def has_ids(client_id: F.Column, transaction_id: F.Column) -> F.Column:
    """Both raw ids are non-empty; checked before cleaning, so an id of ``#`` passes."""
    return (client_id != "") & (transaction_id != "")


def enrich_country(df: DataFrame, lookup: DataFrame, code: str = "_code", name: str = "nationality") -> DataFrame:
    """Add the country name of ``code`` (case-sensitive); a miss leaves NULL.

    Many rows to one dimension row: :func:`country_lookup` marks the dimension for
    broadcast when its size is proven small, so the sales rows are never shuffled for
    it; otherwise Spark plans a shuffle join.
    """
    countries = lookup.select(F.col("code").alias(code), F.col("name").alias(name))
    return df.join(countries, on=code, how="left")


def check_lines(lines: DataFrame, lookup: DataFrame, date_formats=DATE_FORMATS) -> DataFrame:
    """Add ``verdict`` and the cleaned columns to a DataFrame with a ``line`` column.

    ``verdict`` is ``field_count`` (not 14 fields), ``missing_id`` (raw client or
    transaction id empty), ``bad_date``, ``bad_price``, ``unknown_country`` or
    ``accepted``, the first that applies. The lookup is a ``(code, name)`` dimension
    joined by broadcast when its size is proven small.
    """
    keep = [c for c in lines.columns if c not in CLEANED_COLUMNS]
    # Split once, name the raw fields, then derive everything from those columns: each
    # expensive expression (split, regex, date parse) is then evaluated once per line.
    split = lines.select(*keep, line_fields("line").alias("_parts"))
    raw = split.select(
        *keep,
        F.size("_parts").alias("_fields"),
        *[F.get(F.col("_parts"), i).alias(f"_raw_{name}") for i, name in enumerate(FEED_FIELDS)],
    )
    r = {name: F.col(f"_raw_{name}") for name in FEED_FIELDS}
    # An array keeps the optimiser from copying the parsing to every use of a date.
    dates = F.array(*[parse_mixed_date(r[name], date_formats) for name in ("birthdate", "transation_date")])
    parsed = raw.withColumn("_dates", dates).select(
        *keep,
        "_fields",
        (~has_ids(r["client_id"], r["transaction_id"])).alias("_missing_id"),
        r["birthdate"].alias("_raw_birthdate"),
        r["transation_date"].alias("_raw_transation_date"),
        C.strip_symbols(r["client_id"]).alias("client_id"),
        C.merge_names(*(C.strip_symbols(r[n]) for n in ("name", "second_name", "lastname"))).alias("name"),
        F.get("_dates", F.lit(0)).alias("birthday"),
        C.strip_symbols(r["nationality"]).alias("_code"),
        C.map_sex(C.strip_symbols(r["sex"])).alias("sex"),
        C.phone_digits(C.strip_symbols(r["phone_number"])).alias("phone_number"),
        C.strip_symbols(r["source"]).alias("source"),
        C.strip_symbols(r["transaction_id"]).alias("transaction_id"),
        F.get("_dates", F.lit(1)).alias("transation_date"),
        C.strip_symbols(r["item_id"]).alias("item_id"),
        F.regexp_extract(r["price"], C.PRICE_PATTERN, 1).alias("_amount"),
        C.price_currency(r["price"]).alias("currency"),
        C.strip_symbols(r["brand"]).alias("brand"),
    )
    unparsed = ((F.col("_raw_birthdate") != "") & F.col("birthday").isNull()) | (
        (F.col("_raw_transation_date") != "") & F.col("transation_date").isNull()
    )
    staged = parsed.withColumns(
        {"_bad_date": unparsed, "price": F.translate("_amount", ",", ".").try_cast("double")}
    )
    joined = enrich_country(staged, lookup)
    verdict = (
        F.when(F.col("_fields") != EXPECTED_FIELDS, F.lit(FIELD_COUNT))
        .when(F.col("_missing_id"), F.lit(MISSING_ID))
        .when(F.col("_bad_date"), F.lit(BAD_DATE))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
        .when(F.col("nationality").isNull(), F.lit(UNKNOWN_COUNTRY))
        .otherwise(F.lit(ACCEPTED))
    )
    return joined.select(*keep, *CLEANED_COLUMNS, verdict.alias("verdict"))


def stamp(df: DataFrame, run: RunContext) -> DataFrame:
    """Add the run's ``_created_at`` (whole seconds, no zone) and ``_process_id``."""
    return df.withColumns(
        {
            "_created_at": F.lit(run.run_time_text).cast("timestamp_ntz"),
            "_process_id": F.lit(run.run_id),
        }
    )


def distinct_lines(feed: DataFrame) -> DataFrame:
    """The distinct line texts of the sales data lines (exact comparison).

    This is the one shuffle on the way to cleaned rows; partial aggregation before the
    exchange collapses repeated lines, however hot, on the map side.
    """
    return sales_lines(feed).select("line").distinct()


def clean_sales_rows(feed: DataFrame, lookup: DataFrame, run: RunContext, date_formats=DATE_FORMATS) -> DataFrame:
    """Validated, normalised sales rows with country names and run stamps.

    Identical line texts count once; lines failing a rule or missing an id are absent.
    """
    checked = check_lines(distinct_lines(feed), lookup, date_formats)
    accepted = checked.filter(F.col("verdict") == ACCEPTED).select(*CLEANED_COLUMNS)
    return stamp(accepted, run)


def clean_sales_rows_with_time(feed: DataFrame, lookup: DataFrame, run: RunContext, date_formats=DATE_FORMATS) -> DataFrame:
    """Cleaned rows with ``_seen``: the latest ``(arrived_at, file_name, line_no)`` among
    the occurrences of the row's raw line, so later deliveries can override earlier ones.
    """
    lines = sales_lines(feed).groupBy("line").agg(F.max(F.struct("arrived_at", "file_name", "line_no")).alias("_seen"))
    checked = check_lines(lines, lookup, date_formats)
    accepted = checked.filter(F.col("verdict") == ACCEPTED).select(*CLEANED_COLUMNS, "_seen")
    return stamp(accepted, run)


def rejected_lines(feed: DataFrame, lookup: DataFrame, date_formats=DATE_FORMATS) -> DataFrame:
    """Every occurrence of a sales data line that fails validation, with the first rule
    it breaks as ``reject_reason``; lines missing an id are dropped, not listed."""
    checked = check_lines(sales_lines(feed).select("file_name", "line_no", "line"), lookup, date_formats)
    return checked.filter(F.col("verdict").isin(*REJECT_REASONS)).select(
        "file_name", "line_no", "line", F.col("verdict").alias("reject_reason")
    )


# ---------------------------------------------------------------------------------------
# DuckDB statements of the same rules, used to check the Spark plans.

def _strip_sql(x: str) -> str:
    return f"translate({x}, '#$%&.?', '')"


def _cap_sql(x: str) -> str:
    return f"nullif(upper(substr({x}, 1, 1)) || lower(substr({x}, 2)), '')"


def _date_sql(x: str) -> str:
    layouts = (
        (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
        (r"[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}", "%Y.%m.%d"),
        (r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", "%m.%d.%Y"),
        (r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", "%d.%m.%Y"),
    )
    tries = ", ".join(
        f"CASE WHEN regexp_full_match({x}, '{shape}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END"
        for shape, fmt in layouts
    )
    return f"coalesce({tries})"


_PRICE = "'([0-9.,]+)([a-zA-Z]+)'"

# Checked lines over a relation ``check_input`` with a column ``line``: the cleaned columns
# and the verdict, as CTEs ending in ``checked``. Needs ``country_lookup``.
CHECKED_LINES_CTE = f"""staged AS (
  SELECT s.* EXCLUDE (p),
    len(p) AS _fields,
    (p[1] = '' OR p[10] = '') AS _missing_id,
    ((p[5] <> '' AND {_date_sql('p[5]')} IS NULL)
      OR (p[11] <> '' AND {_date_sql('p[11]')} IS NULL)) AS _bad_date,
    {_strip_sql('p[1]')} AS client_id,
    concat_ws(' ', {_cap_sql(_strip_sql('p[2]'))}, {_cap_sql(_strip_sql('p[3]'))}, {_cap_sql(_strip_sql('p[4]'))}) AS name,
    {_date_sql('p[5]')} AS birthday,
    {_strip_sql('p[6]')} AS _code,
    CASE {_strip_sql('p[7]')} WHEN 'f' THEN 'Female' WHEN 'm' THEN 'Male' ELSE 'Unknown' END AS sex,
    regexp_replace({_strip_sql('p[8]')}, '[^0-9]', '', 'g') AS phone_number,
    {_strip_sql('p[9]')} AS source,
    {_strip_sql('p[10]')} AS transaction_id,
    {_date_sql('p[11]')} AS transation_date,
    {_strip_sql('p[12]')} AS item_id,
    try_cast(replace(regexp_extract(p[13], {_PRICE}, 1), ',', '.') AS DOUBLE) AS price,
    regexp_extract(p[13], {_PRICE}, 2) AS currency,
    {_strip_sql('p[14]')} AS brand
  FROM (SELECT *, string_split(line, ';') AS p FROM check_input) s
), checked AS (
  SELECT st.* EXCLUDE (_fields, _missing_id, _bad_date, _code),
    cl.name AS nationality,
    CASE WHEN _fields <> 14 THEN 'field_count'
         WHEN _missing_id THEN 'missing_id'
         WHEN _bad_date THEN 'bad_date'
         WHEN st.price IS NULL THEN 'bad_price'
         WHEN cl.name IS NULL THEN 'unknown_country'
         ELSE 'accepted' END AS verdict
  FROM staged st LEFT JOIN country_lookup cl ON st._code = cl.code
)"""

# Cleaned rows with the fixed reproducible stamps, as CTEs ending in ``cleaned``.
CLEANED_ROWS_CTE = f"""{SALES_LINES_CTE}, {COUNTRY_LOOKUP_CTE},
check_input AS (SELECT DISTINCT line FROM sales_lines),
{CHECKED_LINES_CTE},
cleaned AS (
  SELECT client_id, name, birthday, nationality, sex, phone_number, source, transaction_id,
    transation_date, item_id, price, currency, brand,
    TIMESTAMP '2024-01-01 00:00:00' AS _created_at,
    '00000000-0000-4000-8000-000000000000' AS _process_id
  FROM checked WHERE verdict = 'accepted'
)"""

# DuckDB statement of the clean_sales_rows result.
CLEAN_SALES_ROWS_SQL = f"WITH {CLEANED_ROWS_CTE}\nSELECT * FROM cleaned"

# DuckDB statement of the reject_quarantine result.
REJECT_QUARANTINE_SQL = f"""WITH {SALES_LINES_CTE}, {COUNTRY_LOOKUP_CTE},
check_input AS (SELECT file_name, line_no, line FROM sales_lines),
{CHECKED_LINES_CTE}
SELECT file_name, line_no, line, verdict AS reject_reason FROM checked
WHERE verdict NOT IN ('accepted', 'missing_id')"""
