"""Retail jobs over a folder of raw feeds, one function per query.

Every function takes ``(spark, folder)`` where ``folder`` holds the feeds as
``<name>.parquet``, and returns a DataFrame.  Silver and gold are derived in
batch from the raw feeds here; the streaming stages in
:mod:`lakeloom.streaming` compute the same tables incrementally.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS, FOREIGN_KEYS, PRODUCTS, STORES
from lakeloom.functions import dates, money
from lakeloom.functions.text import product_label
from lakeloom.operators import profiling
from lakeloom.operators.dedup import dedup_rows
from lakeloom.operators.star import star_join
from lakeloom.plans import reports, silver
from lakeloom.plans.gold import assert_joins_keep_rows, create_gold_view, gold_sales
from lakeloom.session import scratch_dir
from lakeloom.sources.tables import Lakehouse, read_feed

TRANSACTION_KEYS = {"ids": "id", "products": "product_id", "customers": "customer_id",
                    "stores": "store_id", "receipts": "receipt_id"}


def new_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """Namespaces and storage for one run, under the shared checkpoint root."""
    return Lakehouse(spark, scratch_dir(spark, label), prefix=f"{label}_{uuid.uuid4().hex[:8]}")


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze transactions: every landed record with its provenance."""
    return read_feed(spark, folder, "txn_raw")


def silver_transactions(spark: SparkSession, folder: str,
                        columns: tuple[str, ...] = silver.RECORD_COLUMNS) -> DataFrame:
    """Silver transactions; ``columns`` limits the record columns carried."""
    return silver.silver_transactions(bronze_transactions(spark, folder), columns=columns)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products: one typed row per id, latest valid date first."""
    return silver.silver_dimension(read_feed(spark, folder, PRODUCTS.feed), PRODUCTS)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers: one typed row per id, age as a 32-bit integer."""
    return silver.silver_dimension(read_feed(spark, folder, CUSTOMERS.feed), CUSTOMERS)


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stores: one typed row per id, text kept as delivered."""
    return silver.silver_dimension(read_feed(spark, folder, STORES.feed), STORES)


def gold_frame(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Gold sales as a DataFrame, straight from the raw feeds.

    With ``columns``, only those gold columns are returned, and only the
    transaction columns they need (keys of the joined dimensions included)
    are carried through de-duplication; unused dimensions are not joined.
    """
    if columns is None:
        return gold_sales(silver_transactions(spark, folder), silver_products(spark, folder),
                          silver_customers(spark, folder), silver_stores(spark, folder))
    needed = {c for c in columns if c in silver.RECORD_COLUMNS}
    dims = []
    for dim, builder in ((STORES, silver_stores), (PRODUCTS, silver_products),
                         (CUSTOMERS, silver_customers)):
        names = {src: dst for src, dst in dim.gold_names.items() if dst in columns}
        if names:
            fk = FOREIGN_KEYS[dim.name]
            needed.add(fk)
            dims.append((builder(spark, folder), fk, dim.key, names))
    fact = silver_transactions(spark, folder, tuple(c for c in silver.RECORD_COLUMNS if c in needed))
    return star_join(fact, dims, "left").select(*columns)


def write_silver_dimensions(spark: SparkSession, folder: str, house: Lakehouse) -> None:
    """Write the three silver dimension tables into ``house``, replacing them."""
    house.write(silver_products(spark, folder), "silver", "products")
    house.write(silver_customers(spark, folder), "silver", "customers")
    house.write(silver_stores(spark, folder), "silver", "stores")


def write_silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products written as a table, replacing the previous one."""
    house = new_lakehouse(spark, "silver_products")
    house.write(silver_products(spark, folder), "silver", "products")
    return house.read("silver", "products")


def write_silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers written as a table, replacing the previous one."""
    house = new_lakehouse(spark, "silver_customers")
    house.write(silver_customers(spark, folder), "silver", "customers")
    return house.read("silver", "customers")


def write_silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stores written as a table, replacing the previous one."""
    house = new_lakehouse(spark, "silver_stores")
    house.write(silver_stores(spark, folder), "silver", "stores")
    return house.read("silver", "stores")


def gold_sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tables written, gold stored as a view and checked unique per transaction."""
    house = new_lakehouse(spark, "gold")
    house.write(silver_transactions(spark, folder), "silver", "transactions")
    write_silver_dimensions(spark, folder, house)
    assert_joins_keep_rows(house)
    return spark.table(create_gold_view(house))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and revenue per category, from the raw feeds, no stream or catalog."""
    return reports.category_revenue(
        gold_frame(spark, folder, ("product_category", "transaction_amount")))


def _refreshed_summary(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    """Overwrite a summary table in the gold namespace and read it back."""
    house = new_lakehouse(spark, label)
    house.write(df, "gold", label)
    return house.read("gold", label)


def store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard table: transactions, revenue and distinct customers per store."""
    return _refreshed_summary(spark, "store_revenue", reports.store_revenue(gold_frame(
        spark, folder, ("store_id", "customer_id", "transaction_amount")), silver_stores(spark, folder)))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard table: transactions, revenue and receipts per month of sale."""
    return _refreshed_summary(spark, "monthly_revenue",
                              reports.monthly_revenue(gold_frame(
                                  spark, folder, ("transaction_date", "receipt_id", "transaction_amount"))))


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard table: purchases, receipts, revenue, first and last purchase per customer."""
    return _refreshed_summary(spark, "customer_revenue",
                              reports.customer_revenue(gold_frame(
                                  spark, folder, ("customer_id", "receipt_id", "transaction_amount",
                                                  "transaction_date")), silver_customers(spark, folder)))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products by revenue in each category."""
    return reports.top_products_per_category(gold_frame(
        spark, folder, ("product_category", "product_id", "product_name", "transaction_amount")), 5)


def category_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of sale amounts per category."""
    return reports.category_amount_quantiles(
        gold_frame(spark, folder, ("product_category", "transaction_amount")))


def receipt_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct products, customers and stores, and total per receipt."""
    return reports.receipt_line_counts(silver_transactions(
        spark, folder, ("receipt_id", "product_id", "customer_id", "store_id", "transaction_amount")))


def store_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest, largest and mean sale amount per store."""
    return reports.store_amount_range(
        silver_transactions(spark, folder, ("store_id", "transaction_amount")))


def amount_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of amounts."""
    return reports.amount_describe(silver_transactions(spark, folder, ("transaction_amount",)))


def store_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every store by every month of the sales period, zero where nothing sold."""
    return reports.store_month_grid(silver_stores(spark, folder), silver_transactions(
        spark, folder, ("store_id", "transaction_date", "transaction_amount")))


def orphan_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose product id matches no product, per product id."""
    return reports.orphan_product_sales(
        silver_transactions(spark, folder, ("product_id", "transaction_amount")),
        silver_products(spark, folder))


def transactions_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join on differently named keys; both key columns are kept."""
    txn = silver_transactions(spark, folder, ("product_id", "transaction_amount"))
    prod = silver_products(spark, folder)
    return (txn.join(prod, txn["product_id"] == prod["id"], "inner")
            .select(txn["transaction_id"], txn["product_id"], txn["transaction_amount"],
                    prod["id"], prod["product_name"], prod["product_category"]))


def transaction_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Landing day, days late, a 30-day due date and ISO text per transaction."""
    rows = silver.silver_transactions(bronze_transactions(spark, folder), extra=("landed_at",),
                                      columns=("transaction_date",))
    d = F.col("transaction_date")
    landed = dates.utc_day("landed_at")
    return rows.select("transaction_id", "transaction_date", landed.alias("landed_day"),
                       dates.days_between(d, landed).alias("lag_days"),
                       F.date_add(d, 30).alias("due_date"),
                       dates.iso_text(d).alias("date_text"))


def amount_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Each amount in integer cents and rounded to whole units."""
    return silver_transactions(spark, folder, ("transaction_amount",)).select(
        "transaction_id", money.cents().alias("amount_cents"),
        money.whole_units().alias("whole_units"))


def transaction_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """ISO weekday number and English name of each sale day."""
    d = F.col("transaction_date")
    return silver_transactions(spark, folder, ("transaction_date",)).select(
        "transaction_id", dates.iso_weekday(d).alias("weekday_number"),
        dates.weekday_name(d).alias("weekday_name"))


def product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display label ``'Name (Category)'`` per product."""
    return silver_products(spark, folder).select("id", product_label().alias("label"))


def key_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct counts of the bronze key columns, NULL counted as a value."""
    return profiling.distinct_counts(bronze_transactions(spark, folder), TRANSACTION_KEYS)


def approx_key_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the distinct non-NULL bronze key values."""
    return profiling.approx_distinct_counts(bronze_transactions(spark, folder), TRANSACTION_KEYS)


def bronze_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze transactions without exact duplicate rows."""
    return dedup_rows(bronze_transactions(spark, folder))


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without an id, written to a rejects table."""
    house = new_lakehouse(spark, "rejects")
    house.write(silver.transaction_rejects(bronze_transactions(spark, folder)),
                "silver", "transaction_rejects")
    return house.read("silver", "transaction_rejects")


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on more than one bronze row, with their distinct versions."""
    return profiling.key_versions(
        bronze_transactions(spark, folder), "id",
        ["product_id", "customer_id", "store_id", "receipt_id", "transaction_date",
         "transaction_amount"])


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale month: rows, rows landing more than 1 and 30 days late, worst lag."""
    rows = bronze_transactions(spark, folder)
    day = dates.parse_day("transaction_date")
    lag = dates.days_between(F.col("sale_day"), dates.utc_day("landed_at"))
    return (rows.select(day.alias("sale_day"), "landed_at")
            .filter(F.col("sale_day").isNotNull())
            .select(dates.month_start("sale_day").alias("month"), lag.alias("lag"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(F.col("lag") > 1).alias("late_1d"),
                                  F.count_if(F.col("lag") > 30).alias("late_30d"),
                                  F.max("lag").cast("int").alias("max_lag_days")))


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row, NULL, distinct and unparseable-date counts per bronze column."""
    rows = bronze_transactions(spark, folder)
    return profiling.profile_columns(rows, {"transaction_date": dates.is_bad_day("transaction_date")})


def _dimension_bad_rules(dim) -> dict:
    rules = {dim.date_column: dates.is_bad_day(dim.date_column)}
    if dim is CUSTOMERS:
        age = F.col("age")
        rules["age"] = age.isNotNull() & ((age < -(2 ** 31)) | (age > 2 ** 31 - 1))
    return rules


def dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The same profile for every column of the three dimension feeds."""
    parts = [profiling.profile_columns(read_feed(spark, folder, d.feed), _dimension_bad_rules(d),
                                       table_name=d.feed)
             for d in (PRODUCTS, CUSTOMERS, STORES)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each quality rule in the four raw feeds, as one report table."""
    txn = bronze_transactions(spark, folder)
    feeds = {d.feed: read_feed(spark, folder, d.feed) for d in (PRODUCTS, CUSTOMERS, STORES)}
    reports_ = []

    def with_repeats(name, df, date_col, extra):
        rules = {"null_id": F.col("id").isNull(), "bad_date": dates.is_bad_day(date_col), **extra}
        counts = profiling.rule_counts(name, df, rules)
        repeated = profiling.repeated_key_rows(df, "id").select(
            F.lit(name).alias("table_name"), F.lit("repeated_id").alias("rule"), "failing")
        return counts.unionByName(repeated)

    orphan_rules = {}
    txn_flags = txn
    for dim, fk in ((PRODUCTS, "product_id"), (CUSTOMERS, "customer_id"), (STORES, "store_id")):
        ids = feeds[dim.feed].select(F.col("id").alias(f"_{fk}_known")).distinct()
        txn_flags = txn_flags.join(ids, txn_flags[fk] == ids[f"_{fk}_known"], "left")
        orphan_rules[f"orphan_{dim.name[:-1]}"] = (
            F.col(fk).isNotNull() & F.col(f"_{fk}_known").isNull())
    reports_.append(with_repeats("txn_raw", txn_flags, "transaction_date",
                                 {"null_amount": F.col("transaction_amount").isNull(),
                                  **orphan_rules}))
    reports_.append(with_repeats("product_raw", feeds["product_raw"], "date", {}))
    age = F.col("age")
    reports_.append(with_repeats("customer_raw", feeds["customer_raw"], "date",
                                 {"age_out_of_range": age.isNotNull() & ((age < 18) | (age > 100))}))
    reports_.append(with_repeats("store_raw", feeds["store_raw"], "date", {}))
    report = reports_[0]
    for r in reports_[1:]:
        report = report.unionByName(r)
    house = new_lakehouse(spark, "quality")
    house.write(report.select("table_name", "rule", F.col("failing").cast("bigint")),
                "gold", "data_quality_report")
    return house.read("gold", "data_quality_report")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of first purchases and how many return in later months."""
    return reports.cohort_retention(
        gold_frame(spark, folder, ("customer_id", "transaction_date")))


def category_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and month, with the category's share of the month."""
    return reports.category_monthly_share(
        gold_frame(spark, folder, ("product_category", "transaction_date", "transaction_amount")))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose lines reached bronze more than once.

    Per source file: distinct lines, bronze rows, lines seen more than once
    and the most copies of any line (2 for a file delivered twice).
    """
    per_line = (bronze_transactions(spark, folder)
                .groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies")))
    per_file = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("copies").alias("rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_lines"),
        F.max("copies").cast("bigint").alias("max_copies"))
    return per_file.filter(F.col("repeated_lines") > 0)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How corrected amounts that landed later change each month's revenue."""
    return reports.revenue_restatement(bronze_transactions(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy on the same receipt, and how far that exceeds chance."""
    return reports.products_bought_together(silver_transactions(spark, folder, ("product_id", "receipt_id")))
