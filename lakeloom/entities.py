"""One description per retail entity, driving bronze, silver and gold.

Each feed is described once: its landing schema, its key, how its silver row
is typed and which row survives de-duplication, and the names its columns take
in the gold sales view.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Fields of one transaction record as it appears in a landing file.
LANDING_TRANSACTION = StructType([
    StructField("id", StringType()),
    StructField("product_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("store_id", LongType()),
    StructField("receipt_id", LongType()),
    StructField("transaction_date", StringType()),
    StructField("transaction_amount", DoubleType()),
])

# Where a record came from: landing file, 1-based line, and landing time.
PROVENANCE = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("landed_at", TimestampType()),
])

# Bronze transactions: the landing record unchanged plus its provenance.
BRONZE_TRANSACTION = StructType(LANDING_TRANSACTION.fields + PROVENANCE.fields)

SILVER_TRANSACTION_COLUMNS = [
    "transaction_id", "product_id", "customer_id", "store_id", "receipt_id",
    "transaction_date", "transaction_amount",
]

PRODUCT_FEED = StructType([
    StructField("id", LongType()),
    StructField("product_name", StringType()),
    StructField("product_category", StringType()),
    StructField("product_description", StringType()),
    StructField("date", StringType()),
])

CUSTOMER_FEED = StructType([
    StructField("id", LongType()),
    StructField("customer_name", StringType()),
    StructField("gender", StringType()),
    StructField("address", StringType()),
    StructField("age", LongType()),
    StructField("date", StringType()),
])

STORE_FEED = StructType([
    StructField("id", LongType()),
    StructField("store_name", StringType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("date", StringType()),
])


@dataclass(frozen=True)
class Dimension:
    """A dimension feed and the rules that turn it into silver and gold.

    ``tie_break`` lists the columns that decide between rows of one id with
    the same added date (smallest first, NULL last).  ``casts`` gives silver
    types that differ from the feed.  ``gold_names`` maps silver columns to
    their names in the gold sales view.
    """

    name: str
    feed: str
    schema: StructType
    tie_break: tuple[str, ...]
    gold_names: dict[str, str]
    casts: dict[str, str] = field(default_factory=dict)
    key: str = "id"
    date_column: str = "date"

    @property
    def silver_columns(self) -> list[str]:
        cols = [f.name for f in self.schema.fields if f.name != self.date_column]
        return cols + ["added_date"]


PRODUCTS = Dimension(
    name="products",
    feed="product_raw",
    schema=PRODUCT_FEED,
    tie_break=("product_name", "product_category", "product_description"),
    gold_names={
        "product_name": "product_name",
        "product_category": "product_category",
        "product_description": "product_description",
        "added_date": "product_added_date",
    },
)

CUSTOMERS = Dimension(
    name="customers",
    feed="customer_raw",
    schema=CUSTOMER_FEED,
    tie_break=("customer_name", "gender", "address", "age"),
    casts={"age": "int"},
    gold_names={
        "customer_name": "customer_name",
        "gender": "customer_gender",
        "address": "customer_address",
        "age": "customer_age",
        "added_date": "customer_added_date",
    },
)

STORES = Dimension(
    name="stores",
    feed="store_raw",
    schema=STORE_FEED,
    tie_break=("store_name", "address", "city"),
    gold_names={
        "store_name": "store_name",
        "address": "store_address",
        "city": "store_city",
        "added_date": "store_added_date",
    },
)

# Joined to the fact in this order: the small store list first, customers last.
DIMENSIONS = (STORES, PRODUCTS, CUSTOMERS)
FOREIGN_KEYS = {"stores": "store_id", "products": "product_id", "customers": "customer_id"}

GOLD_COLUMNS = SILVER_TRANSACTION_COLUMNS + [
    "product_name", "product_category", "product_description", "product_added_date",
    "customer_name", "customer_gender", "customer_address", "customer_age",
    "customer_added_date",
    "store_name", "store_address", "store_city", "store_added_date",
]
