"""Which products a store could sell but never did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.money import revenue
from lakeloom.operators.pairs import every_pair
from lakeloom.plans.retail import silver_products, silver_stores, silver_transactions


def missing_products(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """``store_id, product_id, selling_stores, revenue`` for products that only other stores sold.

    The figures are those of the product over all its sales with a known store.
    """
    sold = sales.where("store_id is not null and product_id is not null")
    by_store = sold.groupBy("product_id", "store_id").agg(revenue().alias("revenue"))
    totals = by_store.groupBy("product_id").agg(
        F.count("*").alias("selling_stores"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    known = totals.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    pairs = every_pair(known, stores.select(F.col("id").alias("store_id")))
    return (pairs.join(by_store.select("product_id", "store_id"), ["product_id", "store_id"], "left_anti")
            .select("store_id", "product_id", "selling_stores", "revenue"))


def assortment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each store the products it never sold, with what they earn elsewhere."""
    sales = silver_transactions(spark, folder, ("store_id", "product_id", "transaction_amount"))
    return missing_products(sales, silver_stores(spark, folder), silver_products(spark, folder))
