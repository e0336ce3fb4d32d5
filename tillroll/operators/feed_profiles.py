"""Profiles of the delivered feed: files, fields, duplicates, backlog and routing gaps.

They answer what the load did with each file and line, and why rows went missing, so a
data team can chase problems back to the sales systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.cleaning import PRICE_PATTERN, STRAY_SYMBOLS, price_amount, strip_symbols
from tillroll.functions.files import is_sales_file
from tillroll.operators import validate as V
from tillroll.operators.brand_metrics import known_clients
from tillroll.operators.parse import PARSE_SALES_FIELDS_SQL, line_fields, parse_sales_fields
from tillroll.schemas import FEED_FIELDS
from tillroll.session import broadcast_if_small, materialize
from tillroll.sources.feed import BYTE_ORDER_MARK, sales_lines


def _rows() -> F.Column:
    return F.count(F.lit(1))


def _is_data_line() -> F.Column:
    return (F.col("line_no") != 1) & (F.col("line") != "")


def distinct_raw_lines(feed: DataFrame) -> DataFrame:
    """Each distinct sales data line text with its number of occurrences."""
    return sales_lines(feed).groupBy("line").agg(_rows().alias("occurrences"))


def file_load_profile(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per delivered file: whether it is a sales file, its byte-order mark, data
    lines, the fate of each data line (checked on its own) and lines repeated in it."""
    per_file = feed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.bool_or((F.col("line_no") == 1) & F.col("line").startswith(BYTE_ORDER_MARK)).alias("bom"),
        F.count_if(_is_data_line()).alias("data_lines"),
        F.count_distinct(F.when(_is_data_line(), F.col("line"))).alias("_texts"),
    )
    checked = V.check_lines(sales_lines(feed).select("file_name", "line"), lookup)
    v = F.col("verdict")
    fates = checked.groupBy("file_name").agg(
        F.count_if(v == V.ACCEPTED).alias("accepted"),
        F.count_if(v == V.FIELD_COUNT).alias("field_count_errors"),
        F.count_if(v == V.MISSING_ID).alias("dropped_missing_id"),
        F.count_if(v == V.BAD_DATE).alias("bad_date"),
        F.count_if(v == V.BAD_PRICE).alias("bad_price"),
        F.count_if(v == V.UNKNOWN_COUNTRY).alias("unknown_country"),
    )
    counts = ["accepted", "field_count_errors", "dropped_missing_id", "bad_date", "bad_price", "unknown_country"]
    return per_file.join(fates, "file_name", "left").select(
        "file_name",
        "arrived_at",
        is_sales_file("file_name").alias("matched"),
        F.coalesce("bom", F.lit(False)).alias("bom"),
        "data_lines",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.col("data_lines") - F.col("_texts")).alias("repeated_in_file"),
    )


def field_quality_profile(lines: DataFrame) -> DataFrame:
    """Per raw field of well-formed (14-field) lines: rows, empty values, stray symbols,
    non-ASCII text, edge spaces, distinct values and the longest value in characters."""
    fields = parse_sales_fields(lines).filter(F.col("field_count") == len(FEED_FIELDS))
    cells = fields.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in FEED_FIELDS]))
    )
    symbols = "[" + "".join("\\" + ch for ch in STRAY_SYMBOLS) + "]"
    value = F.col("value")
    return cells.groupBy("field").agg(
        _rows().alias("rows"),
        F.count_if(value == "").alias("empty"),
        F.count_if(value.rlike(symbols)).alias("with_symbols"),
        F.count_if(value.rlike("[^\\x00-\\x7F]")).alias("non_ascii"),
        F.count_if(value.startswith(" ") | value.endswith(" ")).alias("edge_space"),
        F.count_distinct(value).alias("distinct_values"),
        F.max(F.length(value)).cast("int").alias("max_length"),
    )


def duplicate_line_report(feed: DataFrame) -> DataFrame:
    """Sales data lines delivered more than once: how often, in how many files, the first
    file by name, and repeats within files."""
    agg = sales_lines(feed).groupBy("line").agg(
        _rows().alias("occurrences"),
        F.count_distinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"),
    )
    return agg.filter(F.col("occurrences") > 1).withColumn(
        "within_file_repeats", F.col("occurrences") - F.col("files")
    )


# Line numbers are grouped into blocks of this many when data lines are numbered, so
# no window ever holds more than one block of a file.
POSITION_BLOCK_LINES = 1 << 16


def data_line_positions(lines: DataFrame, block_lines: int = POSITION_BLOCK_LINES) -> DataFrame:
    """Each data line's 1-based position among its file's data lines, by line number.

    Data lines are counted per block of line numbers; a running sum over a file's blocks
    (one row per block) gives each block's offset, and lines are ranked only within
    their block. A file of any size is therefore spread over many tasks.
    """
    blocked = lines.withColumn("_block", F.floor(F.col("line_no") / block_lines))
    per_block = blocked.groupBy("file_name", "_block").agg(_rows().alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_no"))
    return (
        blocked.withColumn("_within", within)
        .join(offsets, ["file_name", "_block"])
        .withColumn("pos", F.col("_offset") + F.col("_within"))
        .drop("_block", "_within", "_offset")
    )


def duplicate_file_detection(feed: DataFrame, block_lines: int = POSITION_BLOCK_LINES) -> DataFrame:
    """Sales files whose data lines, in order, equal another file's.

    Each file gets an order-aware fingerprint (line count and two sums of hashes of
    position and text) in one pass. Only files sharing a fingerprint are read again and
    compared exactly, line by line, with the group's smallest name, so a hash collision
    cannot group different files.
    """
    data = sales_lines(feed).select("file_name", "line_no", "line")

    def ranked(lines: DataFrame) -> DataFrame:
        return data_line_positions(lines, block_lines).select("file_name", "line", "pos")

    prints = ranked(data).groupBy("file_name").agg(
        _rows().alias("_n"),
        F.sum(F.xxhash64("pos", "line").cast("decimal(38,0)")).alias("_f1"),
        F.sum(F.xxhash64(F.lit("second"), "line", "pos").cast("decimal(38,0)")).alias("_f2"),
    )
    fp = ["_n", "_f1", "_f2"]
    candidates = materialize(
        prints.withColumn("group_file", F.min("file_name").over(Window.partitionBy(*fp)))
        .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*fp)))
        .filter(F.col("_size") >= 2)
        .select("file_name", "group_file", "_n"),
        "duplicate-files",
    )
    names = broadcast_if_small(candidates.select("file_name"))
    lines = ranked(data.join(names, "file_name", "left_semi"))
    mine = lines.join(candidates, "file_name")
    theirs = lines.select(F.col("file_name").alias("group_file"), "pos", F.col("line").alias("_their"))
    same = (
        mine.join(theirs, ["group_file", "pos"], "left")
        .groupBy("file_name", "group_file", "_n")
        .agg(F.count_if(F.col("line") == F.col("_their")).alias("_same"))
        .filter(F.col("_same") == F.col("_n"))
    )
    arrivals = feed.filter(is_sales_file("file_name")).join(names, "file_name", "left_semi").groupBy("file_name").agg(
        F.max("arrived_at").alias("_at")
    )
    groups = same.join(arrivals, "file_name")
    group = Window.partitionBy("group_file")
    first = F.min(F.struct("_at", "file_name")).over(group)
    return groups.select(
        "file_name",
        "group_file",
        F.count(F.lit(1)).over(group).alias("copies"),
        (first["file_name"] == F.col("file_name")).alias("is_first"),
    ).filter(F.col("copies") >= 2)


def near_duplicate_rows(cleaned: DataFrame) -> DataFrame:
    """Groups of cleaned rows from different raw lines that became identical in all 13
    cleaned columns (NULL equal to NULL)."""
    groups = cleaned.groupBy(*V.CLEANED_COLUMNS).agg(_rows().alias("variants")).filter(F.col("variants") >= 2)
    return groups.select(
        "client_id", "name", "transaction_id", "transation_date", "item_id", "price", "currency", "brand", "variants"
    )


DOTTED_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"


def date_order_by_file(lines: DataFrame) -> DataFrame:
    """Per file, evidence whether dotted transaction dates ``a.b.yyyy`` are day-first or
    month-first, and how many of them the order would change."""
    fields = parse_sales_fields(lines).filter(F.col("field_count") == len(FEED_FIELDS))
    d = F.col("transation_date")
    dotted = fields.filter(d.rlike(DOTTED_DATE)).select(
        "file_name",
        F.regexp_extract(d, DOTTED_DATE, 1).cast("int").alias("a"),
        F.regexp_extract(d, DOTTED_DATE, 2).cast("int").alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    agg = dotted.groupBy("file_name").agg(
        _rows().alias("dotted_values"),
        F.count_if((a <= 12) & (b <= 12) & (a != b)).alias("ambiguous"),
        F.count_if(a > 12).alias("day_first_evidence"),
        F.count_if(b > 12).alias("month_first_evidence"),
    )
    day, month = F.col("day_first_evidence") > 0, F.col("month_first_evidence") > 0
    order = F.when(day & month, "mixed").when(day, "day_first").when(month, "month_first").otherwise("unknown")
    return agg.withColumn("order", order)


def pending_files(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Feed rows of sales files never recorded as consumed (exact name).

    The consumed-file names grow with files, not lines, and are broadcast when proven
    small, so the feed is never shuffled by file name.
    """
    done = broadcast_if_small(processed.select("file_name").distinct())
    return feed.filter(is_sales_file("file_name")).join(done, "file_name", "left_anti")


def ingest_backlog(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Pending sales files per arrival day: files, data lines and the oldest arrival."""
    pending = pending_files(feed, processed)
    return pending.groupBy(F.to_date("arrived_at").alias("arrival_day")).agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if(_is_data_line()).alias("data_lines"),
        F.min("arrived_at").alias("oldest_arrival"),
    )


def late_arrivals(feed: DataFrame, lookup: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Accepted line occurrences whose file arrived more than ``max_lag_days`` after the
    transaction date."""
    checked = V.check_lines(sales_lines(feed), lookup)
    lag = F.datediff(F.to_date("arrived_at"), F.col("transation_date"))
    return (
        checked.filter((F.col("verdict") == V.ACCEPTED) & F.col("transation_date").isNotNull())
        .select("file_name", "line_no", "transaction_id", "brand", "transation_date", "arrived_at", lag.alias("lag_days"))
        .filter(F.col("lag_days") > max_lag_days)
    )


def multi_client_transactions(cleaned: DataFrame) -> DataFrame:
    """Receipt numbers carried by two or more distinct client ids (the empty one counts)."""
    agg = cleaned.groupBy("transaction_id").agg(
        F.count_distinct("client_id").alias("clients"),
        _rows().alias("rows"),
        F.array_sort(F.collect_set("client_id")).alias("client_ids"),
        F.count_distinct("brand").alias("brands"),
    )
    return agg.filter(F.col("clients") >= 2)


def unconfigured_brand_rows(cleaned: DataFrame, brands: DataFrame) -> DataFrame:
    """Cleaned brand values that route to no configured brand table (exact match)."""
    configured = broadcast_if_small(brands.select("brand").distinct())
    return (
        cleaned.join(configured, "brand", "left_anti")
        .groupBy("brand")
        .agg(
            _rows().alias("rows"),
            known_clients().alias("clients"),
            F.min("transation_date").alias("first_date"),
            F.max("transation_date").alias("last_date"),
        )
    )


def brand_name_variants(cleaned: DataFrame, brands: DataFrame) -> DataFrame:
    """Cleaned brand spellings that miss every configured brand only by letter case."""
    per_brand = cleaned.groupBy("brand").agg(_rows().alias("rows"))
    configured = brands.select(F.col("brand").alias("configured_brand")).distinct()
    exact = per_brand.join(broadcast_if_small(configured), F.col("brand") == F.col("configured_brand"), "left_anti")
    by_case = exact.join(
        broadcast_if_small(configured), F.lower(F.col("brand")) == F.lower(F.col("configured_brand")), "inner"
    )
    return by_case.groupBy("brand").agg(F.min("configured_brand").alias("configured_brand"), F.first("rows").alias("rows"))


def unknown_country_codes(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Nationality codes (stray symbols deleted) of distinct well-formed lines with both
    ids that miss the country lookup, and whether upper-casing would make them match."""
    lines = sales_lines(feed).select("line").distinct()
    parts = line_fields("line")
    candidates = lines.filter(
        (F.size(parts) == len(FEED_FIELDS)) & (F.get(parts, 0) != "") & (F.get(parts, 9) != "")
    ).select(strip_symbols(F.get(parts, 5)).alias("code"))
    codes = broadcast_if_small(lookup.select("code").distinct())
    missing = candidates.join(codes, "code", "left_anti").groupBy("code").agg(_rows().alias("lines"))
    upper_codes = codes.select(F.col("code").alias("_upper"), F.lit(True).alias("case_only"))
    return missing.join(upper_codes, F.upper(F.col("code")) == F.col("_upper"), "left").select(
        "code", "lines", F.coalesce("case_only", F.lit(False)).alias("case_only")
    )


def reject_reason_trend(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rejected line occurrences per arrival day and reason, with the files and distinct
    texts behind them, so a sales system that starts sending bad data shows up on the
    day it starts."""
    rejected = V.check_lines(sales_lines(feed), lookup).filter(F.col("verdict").isin(*V.REJECT_REASONS))
    return rejected.groupBy(F.to_date("arrived_at").alias("arrival_day"), F.col("verdict").alias("reject_reason")).agg(
        _rows().alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("line").alias("distinct_lines"),
    )


# How an amount is written: digits only, digits with one decimal dot, digits with one
# decimal comma; anything else that still parses is "other", and no number is "invalid".
PRICE_FORMATS = (
    ("integer", r"^[0-9]+$"),
    ("dot_decimal", r"^[0-9]*\.[0-9]+$"),
    ("comma_decimal", r"^[0-9]*,[0-9]+$"),
)


def price_format_profile(lines: DataFrame) -> DataFrame:
    """Well-formed (14-field) line occurrences per extracted currency code and amount
    format, so a sales system that switches decimal separators or currency spelling
    shows up before its prices start being rejected."""
    fields = parse_sales_fields(lines).filter(F.col("field_count") == len(FEED_FIELDS))
    amount = F.regexp_extract("price", PRICE_PATTERN, 1)
    fmt = F.when(price_amount("price").isNull(), F.lit("invalid"))
    for name, shape in PRICE_FORMATS:
        fmt = fmt.when(amount.rlike(shape), F.lit(name))
    fmt = fmt.otherwise(F.lit("other"))
    return fields.groupBy(F.regexp_extract("price", PRICE_PATTERN, 2).alias("currency"), fmt.alias("amount_format")).agg(
        _rows().alias("lines"), F.count_distinct("file_name").alias("files")
    )


PENDING = "pending"
PROCESSED = "processed"
PROCESSED_REPEATEDLY = "processed_repeatedly"
MISSING = "missing"


def processed_files_reconcile(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Delivered sales files against the log of consumed files: pending, processed once,
    processed repeatedly, or logged but missing from the feed."""
    delivered = feed.filter(is_sales_file("file_name")).groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    logged = processed.groupBy("file_name").agg(
        _rows().alias("times_processed"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    both = delivered.withColumn("_delivered", F.lit(True)).join(logged, "file_name", "full_outer")
    times = F.coalesce("times_processed", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_delivered").isNull(), MISSING)
        .when(times == 0, PENDING)
        .when(times == 1, PROCESSED)
        .otherwise(PROCESSED_REPEATEDLY)
    )
    return both.select(
        "file_name", "arrived_at", times.alias("times_processed"), "first_processed_at", "last_processed_at", status.alias("status")
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible Bernoulli sample: each line is kept with probability ``fraction``.

    The coin of a line is a hash of its file name, line number and the seed, so the sample
    does not depend on how the input is split into partitions or on task retries.
    """
    coin = F.xxhash64("file_name", "line_no", F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return lines.filter(coin < fraction)


def negative_price_revenue(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """How far revenue is overstated per brand and currency, because prices with a minus sign
    are loaded as positive amounts. Identical line texts count once, as in a load."""
    checked = V.check_lines(V.distinct_lines(feed), lookup).filter(F.col("verdict") == V.ACCEPTED)
    raw_price = F.get(line_fields("line"), FEED_FIELDS.index("price"))
    negative = F.ltrim(raw_price).startswith("-")
    figures = checked.groupBy("brand", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(negative).alias("negative_rows"),
        F.sum("price").alias("loaded_revenue"),
        F.sum(F.when(negative, 2 * F.col("price")).otherwise(0.0)).alias("overstatement"),
    )
    return figures.filter("negative_rows > 0")



# ---------------------------------------------------------------------------------------
# DuckDB statements of the same profiles over the warehouse tables.

_SALES_FILE = "starts_with(file_name, 'sales_data') AND ends_with(file_name, '.csv') AND length(file_name) >= 14"
_DATA_LINE = "line_no <> 1 AND line <> ''"

DISTINCT_RAW_LINES_SQL = f"""WITH {V.SALES_LINES_CTE}
SELECT line, count(*) AS occurrences FROM sales_lines GROUP BY line"""

FILE_LOAD_PROFILE_SQL = f"""WITH {V.SALES_LINES_CTE}, {V.COUNTRY_LOOKUP_CTE},
check_input AS (SELECT file_name, line FROM sales_lines),
{V.CHECKED_LINES_CTE},
fates AS (
  SELECT file_name,
    count(*) FILTER (WHERE verdict = 'accepted') AS accepted,
    count(*) FILTER (WHERE verdict = 'field_count') AS field_count_errors,
    count(*) FILTER (WHERE verdict = 'missing_id') AS dropped_missing_id,
    count(*) FILTER (WHERE verdict = 'bad_date') AS bad_date,
    count(*) FILTER (WHERE verdict = 'bad_price') AS bad_price,
    count(*) FILTER (WHERE verdict = 'unknown_country') AS unknown_country
  FROM checked GROUP BY file_name
), per_file AS (
  SELECT file_name, max(arrived_at) AS arrived_at,
    coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS bom,
    count(*) FILTER (WHERE {_DATA_LINE}) AS data_lines,
    count(DISTINCT CASE WHEN {_DATA_LINE} THEN line END) AS texts
  FROM feed_lines GROUP BY file_name
)
SELECT p.file_name, p.arrived_at, ({_SALES_FILE.replace('file_name', 'p.file_name')}) AS matched, p.bom,
  p.data_lines, coalesce(f.accepted, 0) AS accepted,
  coalesce(f.field_count_errors, 0) AS field_count_errors,
  coalesce(f.dropped_missing_id, 0) AS dropped_missing_id, coalesce(f.bad_date, 0) AS bad_date,
  coalesce(f.bad_price, 0) AS bad_price, coalesce(f.unknown_country, 0) AS unknown_country,
  p.data_lines - p.texts AS repeated_in_file
FROM per_file p LEFT JOIN fates f USING (file_name)"""

_FIELD_CELLS = " UNION ALL ".join(
    f"SELECT '{n}' AS field, {n} AS value FROM fields" for n in FEED_FIELDS
)

FIELD_QUALITY_PROFILE_SQL = f"""WITH fields AS (
  SELECT * FROM ({PARSE_SALES_FIELDS_SQL})
  WHERE field_count = 14
), cells AS ({_FIELD_CELLS})
SELECT field, count(*) AS rows, count(*) FILTER (WHERE value = '') AS empty,
  count(*) FILTER (WHERE regexp_matches(value, '[#$%&.?]')) AS with_symbols,
  count(*) FILTER (WHERE regexp_matches(value, '[^\\x00-\\x7F]')) AS non_ascii,
  count(*) FILTER (WHERE starts_with(value, ' ') OR ends_with(value, ' ')) AS edge_space,
  count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY field"""

DUPLICATE_LINE_REPORT_SQL = f"""WITH {V.SALES_LINES_CTE}
SELECT line, count(*) AS occurrences, count(DISTINCT file_name) AS files,
  min(file_name) AS first_file, count(*) - count(DISTINCT file_name) AS within_file_repeats
FROM sales_lines GROUP BY line HAVING count(*) > 1"""

DUPLICATE_FILE_DETECTION_SQL = f"""WITH {V.SALES_LINES_CTE},
content AS (
  SELECT file_name, list(line ORDER BY line_no) AS body FROM sales_lines GROUP BY file_name
), arrivals AS (
  SELECT file_name, max(arrived_at) AS at FROM feed_lines WHERE {_SALES_FILE} GROUP BY file_name
), g AS (
  SELECT c.file_name, min(c.file_name) OVER (PARTITION BY body) AS group_file,
    count(*) OVER (PARTITION BY body) AS copies,
    first(c.file_name ORDER BY a.at, c.file_name) OVER (PARTITION BY body) AS first_file
  FROM content c JOIN arrivals a USING (file_name)
)
SELECT file_name, group_file, copies, file_name = first_file AS is_first FROM g WHERE copies >= 2"""

NEAR_DUPLICATE_ROWS_SQL = f"""WITH {V.CLEANED_ROWS_CTE}
SELECT client_id, name, transaction_id, transation_date, item_id, price, currency, brand,
  count(*) AS variants
FROM cleaned
GROUP BY client_id, name, birthday, nationality, sex, phone_number, source, transaction_id,
  transation_date, item_id, price, currency, brand
HAVING count(*) >= 2"""

DATE_ORDER_BY_FILE_SQL = f"""WITH fields AS (
  SELECT * FROM ({PARSE_SALES_FIELDS_SQL})
  WHERE field_count = 14
), d AS (
  SELECT file_name,
    CAST(regexp_extract(transation_date, '{DOTTED_DATE}', 1) AS INTEGER) AS a,
    CAST(regexp_extract(transation_date, '{DOTTED_DATE}', 2) AS INTEGER) AS b
  FROM fields WHERE regexp_matches(transation_date, '{DOTTED_DATE}')
), agg AS (
  SELECT file_name, count(*) AS dotted_values,
    count(*) FILTER (WHERE a <= 12 AND b <= 12 AND a <> b) AS ambiguous,
    count(*) FILTER (WHERE a > 12) AS day_first_evidence,
    count(*) FILTER (WHERE b > 12) AS month_first_evidence
  FROM d GROUP BY file_name
)
SELECT *, CASE WHEN day_first_evidence > 0 AND month_first_evidence > 0 THEN 'mixed'
  WHEN day_first_evidence > 0 THEN 'day_first' WHEN month_first_evidence > 0 THEN 'month_first'
  ELSE 'unknown' END AS "order"
FROM agg"""

INGEST_BACKLOG_SQL = f"""SELECT CAST(arrived_at AS DATE) AS arrival_day, count(DISTINCT file_name) AS files,
  count(*) FILTER (WHERE {_DATA_LINE}) AS data_lines, min(arrived_at) AS oldest_arrival
FROM feed_lines
WHERE {_SALES_FILE} AND file_name NOT IN (SELECT file_name FROM processed_files)
GROUP BY 1"""

LATE_ARRIVALS_SQL = f"""WITH {V.SALES_LINES_CTE}, {V.COUNTRY_LOOKUP_CTE},
check_input AS (SELECT * FROM sales_lines),
{V.CHECKED_LINES_CTE}
SELECT file_name, line_no, transaction_id, brand, transation_date, arrived_at,
  CAST(CAST(arrived_at AS DATE) - transation_date AS INTEGER) AS lag_days
FROM checked
WHERE verdict = 'accepted' AND transation_date IS NOT NULL
  AND CAST(arrived_at AS DATE) - transation_date > 30"""

MULTI_CLIENT_TRANSACTIONS_SQL = f"""WITH {V.CLEANED_ROWS_CTE}
SELECT transaction_id, count(DISTINCT client_id) AS clients, count(*) AS rows,
  list_sort(list_distinct(list(client_id))) AS client_ids, count(DISTINCT brand) AS brands
FROM cleaned GROUP BY transaction_id HAVING count(DISTINCT client_id) >= 2"""

UNCONFIGURED_BRAND_ROWS_SQL = f"""WITH {V.CLEANED_ROWS_CTE}
SELECT brand, count(*) AS rows, count(DISTINCT CASE WHEN client_id <> '' THEN client_id END) AS clients,
  min(transation_date) AS first_date, max(transation_date) AS last_date
FROM cleaned WHERE brand NOT IN (SELECT brand FROM brand_list) GROUP BY brand"""

BRAND_NAME_VARIANTS_SQL = f"""WITH {V.CLEANED_ROWS_CTE},
b AS (SELECT brand, count(*) AS rows FROM cleaned GROUP BY brand)
SELECT b.brand, min(l.brand) AS configured_brand, any_value(b.rows) AS rows
FROM b JOIN brand_list l ON lower(b.brand) = lower(l.brand)
WHERE b.brand NOT IN (SELECT brand FROM brand_list)
GROUP BY b.brand"""

UNKNOWN_COUNTRY_CODES_SQL = f"""WITH {V.SALES_LINES_CTE}, {V.COUNTRY_LOOKUP_CTE},
d AS (SELECT DISTINCT line FROM sales_lines),
p AS (SELECT string_split(line, ';') AS p FROM d),
c AS (SELECT translate(p[6], '#$%&.?', '') AS code FROM p
      WHERE len(p) = 14 AND p[1] <> '' AND p[10] <> '')
SELECT code, count(*) AS lines, upper(code) IN (SELECT code FROM country_lookup) AS case_only
FROM c WHERE code NOT IN (SELECT code FROM country_lookup) GROUP BY code"""

PROCESSED_FILES_RECONCILE_SQL = f"""WITH d AS (
  SELECT file_name, max(arrived_at) AS arrived_at FROM feed_lines WHERE {_SALES_FILE} GROUP BY file_name
), l AS (
  SELECT file_name, count(*) AS n, min(processed_at) AS f, max(processed_at) AS m
  FROM processed_files GROUP BY file_name
)
SELECT coalesce(d.file_name, l.file_name) AS file_name, d.arrived_at,
  coalesce(l.n, 0) AS times_processed, l.f AS first_processed_at, l.m AS last_processed_at,
  CASE WHEN d.file_name IS NULL THEN 'missing' WHEN coalesce(l.n, 0) = 0 THEN 'pending'
       WHEN l.n = 1 THEN 'processed' ELSE 'processed_repeatedly' END AS status
FROM d FULL OUTER JOIN l ON d.file_name = l.file_name"""

REJECT_REASON_TREND_SQL = f"""WITH {V.SALES_LINES_CTE}, {V.COUNTRY_LOOKUP_CTE},
check_input AS (SELECT * FROM sales_lines),
{V.CHECKED_LINES_CTE}
SELECT CAST(arrived_at AS DATE) AS arrival_day, verdict AS reject_reason, count(*) AS lines,
  count(DISTINCT file_name) AS files, count(DISTINCT line) AS distinct_lines
FROM checked WHERE verdict NOT IN ('accepted', 'missing_id') GROUP BY 1, 2"""

PRICE_FORMAT_PROFILE_SQL = f"""WITH fields AS (
  SELECT * FROM ({PARSE_SALES_FIELDS_SQL}) WHERE field_count = 14
), a AS (
  SELECT file_name, regexp_extract(price, '([0-9.,]+)([a-zA-Z]+)', 2) AS currency,
    regexp_extract(price, '([0-9.,]+)([a-zA-Z]+)', 1) AS amount FROM fields
)
SELECT currency,
  CASE WHEN try_cast(replace(amount, ',', '.') AS DOUBLE) IS NULL THEN 'invalid'
       WHEN regexp_full_match(amount, '[0-9]+') THEN 'integer'
       WHEN regexp_full_match(amount, '[0-9]*\\.[0-9]+') THEN 'dot_decimal'
       WHEN regexp_full_match(amount, '[0-9]*,[0-9]+') THEN 'comma_decimal'
       ELSE 'other' END AS amount_format,
  count(*) AS lines, count(DISTINCT file_name) AS files
FROM a GROUP BY ALL"""

NEGATIVE_PRICE_REVENUE_SQL = f"""WITH {V.SALES_LINES_CTE}, {V.COUNTRY_LOOKUP_CTE},
check_input AS (SELECT DISTINCT line FROM sales_lines),
{V.CHECKED_LINES_CTE},
signed AS (SELECT *, starts_with(ltrim(string_split(line, ';')[13], ' '), '-') AS negative FROM checked WHERE verdict = 'accepted')
SELECT brand, currency, count(*) AS rows, count(*) FILTER (negative) AS negative_rows, sum(price) AS loaded_revenue,
  2 * sum(price) FILTER (negative) AS overstatement
FROM signed GROUP BY ALL HAVING count(*) FILTER (negative) > 0"""
