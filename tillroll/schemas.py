"""Schemas of the inputs and outputs, and the run context that stamps a load."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The fourteen fields of a sales data line, in header order.
FEED_FIELDS = (
    "client_id",
    "name",
    "second_name",
    "lastname",
    "birthdate",
    "nationality",
    "sex",
    "phone_number",
    "source",
    "transaction_id",
    "transation_date",
    "item_id",
    "price",
    "brand",
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

COUNTRY_LINES = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)

BRAND_LIST = T.StructType(
    [T.StructField("brand", T.StringType()), T.StructField("added_on", T.DateType())]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone_number", T.StringType()),
    ]
)

# Columns of one brand table row, as declared for the brand tables.
SALES = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transation_date", T.DateType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("_created_at", T.TimestampNTZType()),
        T.StructField("_process_id", T.StringType()),
    ]
)

# A brand table row as stored: the sales columns, the brand and the day partition.
LOADED_SALES = T.StructType(
    SALES.fields
    + [T.StructField("brand", T.StringType()), T.StructField("_ingest_date", T.DateType())]
)

# Cleaned rows: everything a load knows about a sale before routing.
CLEAN_SALES = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthday", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transation_date", T.DateType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("_created_at", T.TimestampNTZType()),
        T.StructField("_process_id", T.StringType()),
    ]
)

RUN_LEDGER = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("process_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("expected_rows", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)

PROCESSED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("process_id", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("_process_id", T.StringType()),
    ]
)

SALES_COLUMNS = [f.name for f in SALES.fields]
LOADED_COLUMNS = [f.name for f in LOADED_SALES.fields]


@dataclass(frozen=True)
class RunContext:
    """Identity of one load run: one UUID and one whole-second UTC time for all rows.

    Both are decided once on the driver so every row, every retry of a task and every
    sink of the run carry the same stamps.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_time: dt.datetime = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc)
        .replace(tzinfo=None, microsecond=0)
    )

    def __post_init__(self) -> None:
        if isinstance(self.run_time, str):
            object.__setattr__(self, "run_time", dt.datetime.fromisoformat(self.run_time))
        object.__setattr__(self, "run_time", self.run_time.replace(microsecond=0))

    @property
    def run_time_text(self) -> str:
        return self.run_time.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def ingest_date(self) -> dt.date:
        return self.run_time.date()
