"""Ready-made queries over a warehouse folder.

Each function takes a Spark session and the folder holding the warehouse tables
(``feed_lines``, ``country_lines``, ``brand_list``, ``customer_store``, ``loaded_sales``,
``run_ledger``, ``processed_files``, each stored as ``<name>.parquet``) and returns the
result as a DataFrame. Queries that represent a load use :data:`REPRODUCIBLE_RUN` as
their stamps, so running them again gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import (
    approx,
    brand_metrics,
    clients,
    customers,
    feed_profiles,
    forecast,
    identity,
    items,
    parse,
    runs,
    validate,
)
from tillroll.plans import load
from tillroll.plans.load import LoadInputs
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import RunContext
from tillroll.session import new_work_dir
from tillroll.sources import feed as feed_source
from tillroll.sources import lookup as lookup_source
from tillroll.sources.tables import read_or_empty, read_table, table_path

# Fixed stamps for reproducible reports over a warehouse folder.
REPRODUCIBLE_RUN = RunContext(
    run_id="00000000-0000-4000-8000-000000000000",
    run_time=dt.datetime(2024, 1, 1, 0, 0, 0),
)


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup_source.country_lookup(read_table(spark, root, "country_lines"))


def cleaned_rows(spark: SparkSession, root: str, run: RunContext = REPRODUCIBLE_RUN) -> DataFrame:
    return validate.clean_sales_rows(_feed(spark, root), _lookup(spark, root), run)


def read_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of every delivered ``sales_data*.csv`` file, headers and blanks skipped."""
    return feed_source.sales_lines(_feed(spark, root)).select("file_name", "line_no", "line")


def parse_sales_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each sales data line split into its fourteen fields, with its real field count."""
    return parse.parse_sales_fields(read_sales_lines(spark, root))


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The country code to country name dimension."""
    return _lookup(spark, root)


def clean_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validated, normalised sales rows of all delivered files, stamped with a fixed run."""
    return cleaned_rows(spark, root)


def reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered data line that fails validation, with the first rule it breaks,
    read back from the quarantine of a new warehouse."""
    wh = Warehouse(spark, new_work_dir(spark, "rejects"))
    return load.set_rejects_aside(load_inputs(spark, root), wh, REPRODUCIBLE_RUN, on_error=load.QUARANTINE)


# ---------------------------------------------------------------------------------------
# Analyses of the brand tables.

def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loaded_sales")


def currency_mix_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Rows, share and revenue per brand and currency."""
    return brand_metrics.currency_mix_by_brand(_sales(spark, root))


def sex_mix_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Rows, clients and share per brand and recorded sex."""
    return brand_metrics.sex_mix_by_brand(_sales(spark, root))


def age_band_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rows and clients per brand and ten-year age band at purchase."""
    return brand_metrics.age_band_sales(_sales(spark, root))


def brand_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of the rows of every calendar month."""
    return brand_metrics.brand_share_by_month(_sales(spark, root))


def running_brand_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows per brand with their running total."""
    return brand_metrics.running_brand_totals(_sales(spark, root))


def brand_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How current each configured brand's table is."""
    return brand_metrics.brand_freshness(_sales(spark, root), read_table(spark, root, "brand_list"))


def run_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """What each load run put into the brand tables."""
    return brand_metrics.run_load_counts(_sales(spark, root))


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows and dates per stored partition (brand, ingestion day, run)."""
    return brand_metrics.partition_inventory(_sales(spark, root))


def daily_brand_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, transactions and revenue per brand and currency."""
    return brand_metrics.daily_brand_revenue(_sales(spark, root))


def monthly_currency_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, rows, brands and mean price per currency."""
    return brand_metrics.monthly_currency_revenue(_sales(spark, root))


def sales_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Rows, clients and revenue per channel, brand and currency."""
    return brand_metrics.sales_by_channel(_sales(spark, root))


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows, clients and transactions per client country and brand."""
    return brand_metrics.sales_by_country(_sales(spark, root))


def reporting_currency_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per brand, converted to the reporting currency."""
    return brand_metrics.reporting_currency_revenue(_sales(spark, root), read_table(spark, root, "exchange_rates"))


def top_items_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling items of each brand."""
    return items.top_items_per_brand(_sales(spark, root))


def item_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics per item and currency."""
    return items.item_price_stats(_sales(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows priced far from their item's usual price."""
    return items.price_outliers(_sales(spark, root))


def transaction_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One description per receipt."""
    return items.transaction_baskets(_sales(spark, root))


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Items holding at least 1% of their brand's rows."""
    return items.approx_top_items(_sales(spark, root))


def client_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each client's purchases across all brand tables."""
    return clients.client_purchase_summary(_sales(spark, root))


def client_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per client and currency."""
    return clients.client_rfm(_sales(spark, root))


def client_purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each client's buying sessions."""
    return clients.client_purchase_sessions(_sales(spark, root))


def new_vs_returning_by_month(spark: SparkSession, root: str) -> DataFrame:
    """First-time and returning clients per brand and month."""
    return clients.new_vs_returning_by_month(_sales(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention by first-purchase cohort."""
    return clients.cohort_retention(_sales(spark, root))


def approx_distinct_clients_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per brand."""
    return approx.approx_distinct_clients_by_brand(_sales(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated price quartiles and 99th percentile per currency."""
    return approx.approx_price_quantiles(_sales(spark, root))


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status of every load run: succeeded, failed or unknown."""
    return runs.run_audit(read_table(spark, root, "run_ledger"), _sales(spark, root))


def purge_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Brand-table rows left after removing unsuccessful runs."""
    sales = _sales(spark, root)
    return runs.succeeded_rows(sales, runs.run_audit(read_table(spark, root, "run_ledger"), sales))


def rerun_duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Runs that loaded exactly the same sales as another run."""
    return runs.rerun_duplicate_loads(_sales(spark, root))


def loaded_sales_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Brand-table rows with loads repeated by later runs kept once."""
    return runs.dedup_loaded_sales(_sales(spark, root))


def rolling_active_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients of each brand that bought in the last thirty days, day by day."""
    return clients.rolling_active_clients(_sales(spark, root))


def repurchase_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of each brand's first-time buyers who bought again within so many days."""
    return clients.repurchase_curve(_sales(spark, root))


def dropped_partition_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files of dropped partitions that an operator may remove."""
    return runs.dropped_partition_files(read_table(spark, root, "partition_log"))


# ---------------------------------------------------------------------------------------
# Profiles of the delivered feed.

def _brands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_list")


def distinct_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales data line texts with their number of occurrences."""
    return feed_profiles.distinct_raw_lines(_feed(spark, root))


def file_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """What the load did with every delivered file."""
    return feed_profiles.file_load_profile(_feed(spark, root), _lookup(spark, root))


def field_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Emptiness, symbols, non-ASCII text and lengths of each raw field."""
    return feed_profiles.field_quality_profile(read_sales_lines(spark, root))


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines delivered more than once."""
    return feed_profiles.duplicate_line_report(_feed(spark, root))


def duplicate_file_detection(spark: SparkSession, root: str) -> DataFrame:
    """Sales files delivered more than once under different names."""
    return feed_profiles.duplicate_file_detection(_feed(spark, root))


def near_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows that differ only in raw noise."""
    return feed_profiles.near_duplicate_rows(cleaned_rows(spark, root))


def date_order_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Day-first or month-first evidence of dotted dates per file."""
    return feed_profiles.date_order_by_file(read_sales_lines(spark, root))


def ingest_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Delivered sales files not consumed yet, per arrival day."""
    return feed_profiles.ingest_backlog(_feed(spark, root), read_table(spark, root, "processed_files"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines that arrived more than 30 days after their sale."""
    return feed_profiles.late_arrivals(_feed(spark, root), _lookup(spark, root))


def multi_client_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Receipt numbers used by several clients."""
    return feed_profiles.multi_client_transactions(cleaned_rows(spark, root))


def unconfigured_brand_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows whose brand has no configured table."""
    return feed_profiles.unconfigured_brand_rows(cleaned_rows(spark, root), _brands(spark, root))


def brand_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Brand spellings that miss routing only by letter case."""
    return feed_profiles.brand_name_variants(cleaned_rows(spark, root), _brands(spark, root))


def unknown_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Nationality codes that fail the country lookup."""
    return feed_profiles.unknown_country_codes(_feed(spark, root), _lookup(spark, root))


def reject_reason_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per arrival day and reason."""
    return feed_profiles.reject_reason_trend(_feed(spark, root), _lookup(spark, root))


def price_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Line counts per currency code and amount format of well-formed lines."""
    return feed_profiles.price_format_profile(read_sales_lines(spark, root))


def negative_price_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue overstated because negative prices are loaded as positive amounts."""
    return feed_profiles.negative_price_revenue(_feed(spark, root), _lookup(spark, root))


def processed_files_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files against the log of consumed files."""
    return feed_profiles.processed_files_reconcile(_feed(spark, root), read_table(spark, root, "processed_files"))


def sample_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of the sales data lines."""
    return feed_profiles.sample_lines(read_sales_lines(spark, root), fraction=0.01, seed=0)


# ---------------------------------------------------------------------------------------
# Customers and identities.

def _stored_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, table_path(root, "customer_store"), schemas.CUSTOMERS)


def customer_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers merged with this load's customers, as a distinct union."""
    return customers.refresh_customers(_stored_customers(spark, root), cleaned_rows(spark, root))


def customer_new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows this load adds, marking clients never stored before."""
    return customers.customer_new_rows(_stored_customers(spark, root), cleaned_rows(spark, root))


def customer_phone_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Clients with several customer rows after the merge, and what differs."""
    return customers.customer_phone_conflicts(customer_table_refresh(spark, root))


def customer_latest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per client with its newest known name and phone."""
    cleaned = validate.clean_sales_rows_with_time(_feed(spark, root), _lookup(spark, root), REPRODUCIBLE_RUN)
    return customers.latest_customers(_stored_customers(spark, root), cleaned)


def customer_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows that each load added or removed."""
    return customers.customer_snapshot_diff(read_table(spark, root, "customer_snapshots"))


def shared_identity_clients(spark: SparkSession, root: str) -> DataFrame:
    """Name and birth date pairs held by several client ids."""
    return identity.shared_identity_clients(cleaned_rows(spark, root))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Client ids linked into one person or household."""
    return identity.customer_identity_clusters(cleaned_rows(spark, root))


def sex_inference(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sex of clients whose recorded sex is always Unknown."""
    return identity.sex_inference(cleaned_rows(spark, root))


# ---------------------------------------------------------------------------------------
# Whole load runs. They write a fresh warehouse under the session's shared folder
# (``spark.checkpoint.dir``) and return what the run loaded.

def load_inputs(spark: SparkSession, root: str) -> LoadInputs:
    """The inputs of a load read from a warehouse folder of tables."""
    return LoadInputs(
        feed=_feed(spark, root),
        country_lines=read_table(spark, root, "country_lines"),
        brand_list=read_table(spark, root, "brand_list"),
        stored_customers=_stored_customers(spark, root),
    )


def sales_load(spark: SparkSession, root: str) -> DataFrame:
    """One batch load into a new warehouse; rejected lines are quarantined so the good
    ones load. Returns the rows routed to configured brand tables."""
    warehouse = new_work_dir(spark, "warehouse")
    return load.sales_load(load_inputs(spark, root), warehouse, REPRODUCIBLE_RUN, on_error=load.QUARANTINE)


def item_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Item pairs often bought on the same receipt."""
    return items.item_pair_affinity(_sales(spark, root))


def brand_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows forecast per brand for the four weeks after its last sale."""
    return forecast.brand_demand_forecast(_sales(spark, root))
