"""Dashboard summaries over silver and gold.

Every summary is a single grouped aggregation (partial aggregation before the
shuffle, so hot keys are combined map-side) and sums money as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import month_start, parse_day
from lakeloom.functions.money import MONEY_TOTAL, exact_mean, revenue
from lakeloom.operators.dedup import keep_first
from lakeloom.operators.star import star_join
from lakeloom.plans.silver import LANDING_ORDER


def category_revenue(gold: DataFrame) -> DataFrame:
    """Transactions and revenue per product category (NULL: no product or category)."""
    return gold.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        revenue().alias("revenue"))


def store_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Transactions, revenue and distinct customers per store.

    Names are joined to the finished groups: texts carried through an
    aggregation would make Spark sort all sales instead of hashing them.
    """
    totals = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        revenue().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))
    names = {"store_name": "store_name", "city": "store_city"}
    return (star_join(totals, [(stores, "store_id", "id", names)])
            .select("store_id", "store_name", "store_city", "transactions", "revenue", "customers"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and distinct receipts per calendar month of sale."""
    return (sales.withColumn("month", month_start("transaction_date"))
                .groupBy("month").agg(
                    F.count(F.lit(1)).alias("transactions"),
                    revenue().alias("revenue"),
                    F.count_distinct("receipt_id").alias("receipts")))


def customer_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases, receipts, revenue and first and last purchase day per customer.

    Names are joined to the finished groups, as in :func:`store_revenue`.
    """
    totals = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("receipt_id").alias("receipts"),
        revenue().alias("revenue"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"))
    return (star_join(totals, [(customers, "customer_id", "id", {"customer_name": "customer_name"})])
            .select("customer_id", "customer_name", "transactions", "receipts", "revenue",
                    "first_purchase", "last_purchase"))


def receipt_line_counts(silver: DataFrame) -> DataFrame:
    """Lines, distinct products, customers and stores, and total per receipt."""
    return silver.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("store_id").alias("stores"),
        revenue().alias("total"))


def store_amount_range(silver: DataFrame) -> DataFrame:
    """Smallest, largest and mean amount per store."""
    return silver.groupBy("store_id").agg(
        F.min("transaction_amount").alias("min_amount"),
        F.max("transaction_amount").alias("max_amount"),
        exact_mean("transaction_amount").alias("avg_amount"))


def top_products_per_category(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue in each category.

    Revenue is first aggregated per (category, product), so the ranking
    window only sees one row per product; ties go to the smaller product id.
    """
    per_product = (gold.filter(F.col("product_category").isNotNull()
                               & F.col("product_id").isNotNull())
                   .groupBy("product_category", "product_id")
                   .agg(F.first("product_name", ignorenulls=True).alias("product_name"),
                        revenue().alias("revenue")))
    w = Window.partitionBy("product_category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("product_category", F.col("rank").cast("int").alias("rank"),
                    "product_id", "product_name", "revenue"))


def store_month_grid(stores: DataFrame, silver: DataFrame) -> DataFrame:
    """Every store by every month of the sales period, zero where nothing sold.

    Sales are aggregated to (store, month) before the grid is formed, and the
    grid is generated per store from the period's bounds (two scalar
    subqueries over the aggregated sales), so its size is stores x months
    and no raw rows are paired.
    """
    dated = silver.filter(F.col("transaction_date").isNotNull())
    sales = (dated.groupBy("store_id", month_start("transaction_date").alias("month"))
             .agg(F.count(F.lit(1)).alias("transactions"), revenue().alias("revenue")))
    first = sales.agg(F.min("month")).scalar()
    last = sales.agg(F.max("month")).scalar()
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    grid = (stores.select(F.col("id").alias("store_id")).distinct()
            .select("store_id", F.explode(months).alias("month")))
    return (grid.join(sales, ["store_id", "month"], "left")
            .select("store_id", "month",
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
                    F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).alias("revenue")))


def orphan_product_sales(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose product id matches no product, per product id."""
    ids = products.select(F.col("id").alias("product_id"))
    orphans = silver.filter(F.col("product_id").isNotNull()).join(ids, "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"), revenue().alias("revenue"))


def category_amount_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of amounts per category (rank error about 1/accuracy)."""
    rows = gold.filter(F.col("product_category").isNotNull()
                       & F.col("transaction_amount").isNotNull())
    q = F.percentile_approx("transaction_amount", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("product_category").agg(q.alias("q"))
            .select("product_category", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def amount_describe(silver: DataFrame, column: str = "transaction_amount") -> DataFrame:
    """Count, mean, sample standard deviation, min and max as five rows.

    The mean comes from the exact decimal sum, so it does not depend on row order.
    """
    return describe_column(silver, column, exact_mean(column))


def describe_column(df: DataFrame, column: str, mean=None) -> DataFrame:
    """Five summary rows (count, mean, stddev, min, max) of one numeric column.

    One aggregation computes all five; NULL values are ignored.  ``mean`` can
    replace the default floating-point average.
    """
    c = F.col(column)
    stats = df.agg(F.count(c).cast("double").alias("count"),
                   (F.avg(c) if mean is None else mean).alias("mean"),
                   F.stddev_samp(c).alias("stddev"), F.min(c).cast("double").alias("min"),
                   F.max(c).cast("double").alias("max"))
    return stats.select(F.expr(
        "stack(5, 'count', `count`, 'mean', mean, 'stddev', stddev, 'min', `min`, 'max', `max`)"
        " AS (summary, value)"))


def cohort_retention(gold: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying ``months_since`` months later.

    Sales are first reduced to distinct (customer, month) pairs, so the join
    to each customer's cohort moves one row per active customer-month.
    """
    active = (gold.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("customer_id", month_start("transaction_date").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (active.join(cohorts, "customer_id")
            .select("cohort_month",
                    F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "customer_id")
            .groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("customers")))


def category_monthly_share(gold: DataFrame) -> DataFrame:
    """Each category's revenue per sale month and its share of that month's revenue."""
    per = (gold.filter(F.col("transaction_date").isNotNull() & F.col("transaction_amount").isNotNull())
           .groupBy(month_start("transaction_date").alias("month"), "product_category")
           .agg(revenue().alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    # Both sums are exact decimals; dividing as doubles keeps full precision
    # (decimal division would cut the quotient to six places).
    return per.withColumn("share", F.col("revenue").cast("double") / month_total.cast("double"))


def city_category_months(gold: DataFrame) -> DataFrame:
    """Dashboard: sales and revenue per month, store city and product category.

    Unknown stores, products and dates form groups of their own (NULL), so the
    counts add up to all sales.
    """
    return (gold.groupBy(month_start("transaction_date").alias("month"), "store_city", "product_category")
            .agg(F.count(F.lit(1)).alias("transactions"), revenue().alias("revenue")))


def revenue_restatement(bronze: DataFrame) -> DataFrame:
    """Per sale month: revenue as first landed, as last corrected, and the change.

    One aggregation per id finds both amounts; a correction is the last landed
    amount that is not NULL.
    """
    landed = F.struct(*LANDING_ORDER)
    per_id = (bronze.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct("transaction_date", "transaction_amount"), landed).alias("first"),
        F.max_by("transaction_amount", F.when(F.col("transaction_amount").isNotNull(), landed)).alias("latest")))
    months = per_id.groupBy(month_start(parse_day("first.transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(~F.col("first.transaction_amount").eqNullSafe(F.col("latest"))).alias("restated"),
        revenue("first.transaction_amount").alias("first_revenue"),
        revenue("latest").alias("latest_revenue"))
    zero = F.lit(0).cast(MONEY_TOTAL)
    change = F.coalesce("latest_revenue", zero) - F.coalesce("first_revenue", zero)
    return months.withColumn("change", change.cast(MONEY_TOTAL))


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products on one receipt: receipts that hold both, and the lift over chance.

    Repeated lines of a receipt are folded before products are paired, and each
    pair is counted on the task that forms it before the shuffle.
    """
    held = (silver.filter(F.col("product_id").isNotNull() & F.col("receipt_id").isNotNull())
            .select("receipt_id", "product_id").distinct())
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "receipt_id")
             .filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts")))
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("holding"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"),
                                       F.col("holding").alias(f"holding_{side}")), f"product_{side}")
    receipts = held.agg(F.count_distinct("receipt_id")).scalar()
    lift = F.col("receipts") * receipts / (F.col("holding_a") * F.col("holding_b"))
    return pairs.select("product_a", "product_b", "receipts", lift.cast("double").alias("lift"))


def landing_reconciliation(landed: DataFrame) -> DataFrame:
    """Account for every landed record, per landing file.

    ``landed`` holds all records with their provenance and ``malformed``.  Each
    is quarantined, without an id, added to silver, or a repeat of an id added
    from this or another file, so the four counts sum to ``records``.
    """
    usable = ~F.col("malformed") & F.col("id").isNotNull()
    zero = F.lit(0).cast("bigint")
    counted = landed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("malformed").alias("quarantined"),
        F.count_if(~F.col("malformed") & F.col("id").isNull()).alias("without_id"))
    added = (keep_first(landed.filter(usable).select("id", "transaction_amount", *LANDING_ORDER), ["id"],
                        [F.col(c).asc() for c in LANDING_ORDER])
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("added"), revenue().alias("revenue_added")))
    both = counted.withColumns({"added": zero, "revenue_added": F.lit(None).cast(MONEY_TOTAL)}).unionByName(
        added.withColumns({"records": zero, "quarantined": zero, "without_id": zero}))
    sums = both.groupBy("source_file").agg(
        *[F.sum(c).alias(c) for c in ("records", "quarantined", "without_id", "added")],
        F.sum("revenue_added").cast(MONEY_TOTAL).alias("revenue_added"))
    return sums.select("source_file", "records", "quarantined", "without_id", "added",
                       F.expr("records - quarantined - without_id - added").alias("repeated"), "revenue_added")
