"""Sales recovered from delivered files: loads read again with other dates, sales of
brands configured later, and rejected lines whose meaning is still plain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import strip_symbols
from tillroll.functions.dates import DAY_FIRST_DATE_FORMATS
from tillroll.operators import validate as V
from tillroll.operators.parse import line_fields
from tillroll.operators.routing import route_to_brands
from tillroll.schemas import FEED_FIELDS
from tillroll.session import broadcast_if_small
from tillroll.sources.feed import SALES_LINES_CTE, sales_lines
from tillroll.sources.lookup import COUNTRY_LOOKUP_CTE

# One amount with at most one dot or comma inside, and a currency code on either side.
AMOUNT_FIRST = r"^([0-9]+(?:[.,][0-9]+)?) *([a-zA-Z]+)$"
CURRENCY_FIRST = r"^([a-zA-Z]+) *([0-9]+(?:[.,][0-9]+)?)$"


# Fields of a sales line that tell who the client is, besides the id.
PERSONAL_FIELDS = ("name", "second_name", "lastname", "birthdate", "phone_number")
# Loads as an empty client id, while a really empty one would drop the sale.
ERASED_ID = "#"


def scrub_lines(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """``lines`` without the personal data of ``erased`` clients (distinct ``client_id``), and
    ``scrubbed``, which tells the changed lines.

    A line belongs to the client whose id its first field gives after cleaning. Its sale stays
    loadable. If the number of fields is wrong, nobody can tell what the fields hold, and the
    whole line becomes empty.
    """
    parts = F.split("line", ";", -1)
    fields = [F.lit(ERASED_ID), *[F.lit("") if f in PERSONAL_FIELDS else F.get("_parts", i) for i, f in enumerate(FEED_FIELDS) if i]]
    blanked = F.when(F.size("_parts") == len(FEED_FIELDS), F.concat_ws(";", *fields)).otherwise("")
    owned = lines.withColumn("_parts", parts).withColumn("_client", strip_symbols(F.get("_parts", 0)))
    found = owned.join(broadcast_if_small(erased.select(F.col("client_id").alias("_client"), F.lit(True).alias("_erased"))), "_client", "left")
    scrubbed = F.coalesce("_erased", F.lit(False))
    return found.select(*[F.when(scrubbed, blanked).otherwise(F.col("line")).alias(c) if c == "line" else F.col(c) for c in lines.columns], scrubbed.alias("scrubbed"))


def reread_runs(feed: DataFrame, processed: DataFrame, lookup: DataFrame, brands: DataFrame, date_formats=DAY_FIRST_DATE_FORMATS) -> DataFrame:
    """Brand table rows of every earlier run, read again from the files it consumed.

    A file belongs to the run that consumed it first. Identical lines count once within a
    run, as in its original load. Dotted dates are read day-first by default.
    """
    owner = processed.groupBy("file_name").agg(F.min(F.struct("processed_at", "process_id")).getField("process_id").alias("_process_id"))
    whole_second = F.substring(F.min("processed_at").cast("string"), 1, 19).cast("timestamp_ntz")
    times = processed.groupBy(F.col("process_id").alias("_process_id")).agg(whole_second.alias("_created_at"))
    lines = sales_lines(feed).join(broadcast_if_small(owner), "file_name").select("line", "_process_id").distinct()
    accepted = V.check_lines(lines, lookup, date_formats).filter(F.col("verdict") == V.ACCEPTED).drop("line", "verdict")
    stamped = accepted.join(broadcast_if_small(times), "_process_id")
    return route_to_brands(stamped, broadcast_if_small(brands.select("brand")), F.col("_created_at").cast("date"))


def missed_brand_sales(feed: DataFrame, processed: DataFrame, lookup: DataFrame, brands: DataFrame) -> DataFrame:
    """Cleaned rows of configured brands that stand only in files consumed before the
    brand was configured. Files never consumed are left to the next ordinary load."""
    consumed = processed.groupBy("file_name").agg(F.max("processed_at").alias("_consumed"))
    lines = sales_lines(feed).join(broadcast_if_small(consumed), "file_name").groupBy("line").agg(F.max("_consumed").alias("_consumed"))
    accepted = V.check_lines(lines, lookup).filter(F.col("verdict") == V.ACCEPTED)
    added = accepted.join(broadcast_if_small(brands.select("brand", "added_on")), "brand")
    return added.filter(F.col("_consumed") < F.col("added_on").cast("timestamp_ntz")).select(*V.CLEANED_COLUMNS)


def repaired_lines(rejected: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cleaned rows, with their ``line``, of the distinct rejected lines that wider rules
    can read.

    Only a field that failed is read again: an unreadable birth date becomes NULL, a
    country code may differ in case if just one code fits, and an amount and its currency
    may stand in either order with spaces between. Other lines give no row.
    """
    checked = V.check_lines(rejected.select("line").distinct(), lookup)
    failed = checked.filter(F.col("verdict").isin(V.BAD_DATE, V.BAD_PRICE, V.UNKNOWN_COUNTRY))
    raw = {name: F.get(line_fields("line"), FEED_FIELDS.index(name)) for name in ("nationality", "transation_date", "price")}
    price = F.btrim(raw["price"])
    found = lambda pattern, group: F.nullif(F.regexp_extract(price, pattern, group), F.lit(""))
    amount = F.translate(F.coalesce(found(AMOUNT_FIRST, 1), found(CURRENCY_FIRST, 2)), ",", ".").try_cast("double")
    currency = F.coalesce(found(AMOUNT_FIRST, 2), found(CURRENCY_FIRST, 1))
    any_case = lookup.groupBy(F.lower("code").alias("_code")).agg(F.min("name").alias("_country"), F.count(F.lit(1)).alias("_codes"))
    widened = failed.withColumn("_code", F.lower(V.C.strip_symbols(raw["nationality"]))).join(any_case.filter("_codes = 1"), "_code", "left")
    repaired = widened.withColumns(
        {
            "nationality": F.coalesce("nationality", "_country"),
            "currency": F.when(F.col("price").isNull(), currency).otherwise(F.col("currency")),
            "price": F.coalesce(F.col("price"), amount),
        }
    )
    dated = (raw["transation_date"] == "") | F.col("transation_date").isNotNull()
    return repaired.filter(dated & F.col("price").isNotNull() & F.col("nationality").isNotNull()).select("line", *V.CLEANED_COLUMNS)


# DuckDB statements of the same results. The stamps of single runs are the reproducible ones.

_SALE = "client_id, birthday, nationality, sex, source, transaction_id, transation_date, item_id, price, currency"
_STAMPS = "TIMESTAMP '2024-01-01 00:00:00' AS _created_at, '00000000-0000-4000-8000-000000000000' AS _process_id"

# Month-first and day-first shapes swap places for the rebuild.
_DAY_FIRST_CHECKS = V.CHECKED_LINES_CTE.replace("%m.%d.%Y", "%-").replace("%d.%m.%Y", "%m.%d.%Y").replace("%-", "%d.%m.%Y")

BRAND_TABLES_REBUILD_SQL = f"""WITH {SALES_LINES_CTE}, {COUNTRY_LOOKUP_CTE},
owner AS (SELECT file_name, arg_min(process_id, (processed_at, process_id)) AS _process_id FROM processed_files GROUP BY 1),
times AS (SELECT process_id AS _process_id, date_trunc('second', min(processed_at)) AS _created_at FROM processed_files GROUP BY 1),
check_input AS (SELECT DISTINCT line, _process_id FROM sales_lines JOIN owner USING (file_name)),
{_DAY_FIRST_CHECKS}
SELECT {_SALE}, _created_at, _process_id, brand, CAST(_created_at AS DATE) AS _ingest_date
FROM checked JOIN times USING (_process_id)
WHERE verdict = 'accepted' AND brand IN (SELECT brand FROM brand_list)"""

NEW_BRAND_BACKFILL_SQL = f"""WITH {SALES_LINES_CTE}, {COUNTRY_LOOKUP_CTE},
check_input AS (
  SELECT line, max(processed_at) AS consumed FROM sales_lines JOIN processed_files USING (file_name) GROUP BY line
),
{V.CHECKED_LINES_CTE}
SELECT {_SALE}, {_STAMPS}, brand
FROM checked JOIN brand_list USING (brand) WHERE verdict = 'accepted' AND consumed < added_on"""

QUARANTINE_REPAIR_SQL = f"""WITH {SALES_LINES_CTE}, {COUNTRY_LOOKUP_CTE},
check_input AS (SELECT DISTINCT line FROM sales_lines),
{V.CHECKED_LINES_CTE},
failed AS (
  SELECT *, string_split(line, ';') AS p, trim(string_split(line, ';')[13]) AS price_text
  FROM checked WHERE verdict IN ('bad_date', 'bad_price', 'unknown_country')
), any_case AS (
  SELECT lower(code) AS code, min(name) AS country FROM country_lookup GROUP BY 1 HAVING count(*) = 1
), repaired AS (
  SELECT f.* REPLACE (
    coalesce(nationality, country) AS nationality,
    coalesce(price, try_cast(replace(coalesce(
      nullif(regexp_extract(price_text, '{AMOUNT_FIRST}', 1), ''),
      nullif(regexp_extract(price_text, '{CURRENCY_FIRST}', 2), '')), ',', '.') AS DOUBLE)) AS price,
    CASE WHEN price IS NOT NULL THEN currency ELSE coalesce(
      nullif(regexp_extract(price_text, '{AMOUNT_FIRST}', 2), ''),
      nullif(regexp_extract(price_text, '{CURRENCY_FIRST}', 1), '')) END AS currency)
  FROM failed f LEFT JOIN any_case a ON a.code = lower(translate(p[6], '#$%&.?', ''))
)
SELECT {_SALE}, {_STAMPS}, brand FROM repaired
WHERE (p[11] = '' OR transation_date IS NOT NULL) AND price IS NOT NULL AND nationality IS NOT NULL
  AND brand IN (SELECT brand FROM brand_list)"""


# DuckDB statement of the delivered lines without the data of clients that are in some
# customer snapshot but not in the latest.
SCRUBBED_LINES_SQL = """WITH erased AS (
  SELECT client_id FROM customer_snapshots WHERE client_id <> '' GROUP BY client_id
  HAVING max(snapshot_at) < (SELECT max(snapshot_at) FROM customer_snapshots)
), parts AS (SELECT *, string_split(line, ';') AS p FROM feed_lines)
SELECT file_name, line_no,
  CASE WHEN translate(p[1], '#$%&.?', '') NOT IN (FROM erased) THEN line
       WHEN len(p) = 14 THEN array_to_string(['#', '', '', '', '', p[6], p[7], ''] || p[9:14], ';')
       ELSE '' END AS line,
  arrived_at
FROM parts"""
