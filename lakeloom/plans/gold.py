"""Gold: one consolidated sales row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.entities import CUSTOMERS, FOREIGN_KEYS, GOLD_COLUMNS, PRODUCTS, STORES
from lakeloom.operators.dedup import duplicate_keys
from lakeloom.operators.star import star_join
from lakeloom.sources.id_filters import id_filters, rows_that_may_match
from lakeloom.sources.tables import Lakehouse, read_if_stored


def gold_sales(transactions: DataFrame, products: DataFrame, customers: DataFrame,
               stores: DataFrame) -> DataFrame:
    """Each silver transaction with its product, customer and store attributes.

    What one join adds travels through the shuffles of the next, so the shortest texts come
    first; stores are few and need no shuffle.
    """
    by_name = {"products": products, "customers": customers, "stores": stores}
    dims = [(by_name[d.name], FOREIGN_KEYS[d.name], d.key, d.gold_names)
            for d in (CUSTOMERS, PRODUCTS, STORES)]
    return star_join(transactions, dims, "left").select(*GOLD_COLUMNS)


GOLD_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
SELECT t.transaction_id, t.product_id, t.customer_id, t.store_id, t.receipt_id,
       t.transaction_date, t.transaction_amount,
       p.product_name, p.product_category, p.product_description,
       p.added_date AS product_added_date,
       c.customer_name, c.gender AS customer_gender, c.address AS customer_address,
       c.age AS customer_age, c.added_date AS customer_added_date,
       s.store_name, s.address AS store_address, s.city AS store_city,
       s.added_date AS store_added_date
FROM {transactions} t
LEFT JOIN {customers} c ON t.customer_id = c.id
LEFT JOIN {products} p ON t.product_id = p.id
LEFT JOIN {stores} s ON t.store_id = s.id
"""


def create_gold_view(house: Lakehouse, name: str = "sales") -> str:
    """Store the gold sales view over the silver tables in the gold namespace."""
    house.create_namespaces()
    for table in ("transactions", "stores", "products", "customers"):
        house.exists("silver", table)
        house.spark.catalog.refreshTable(house.table("silver", table))
    view = house.table("gold", name)
    house.spark.sql(GOLD_VIEW_SQL.format(
        view=view,
        transactions=house.table("silver", "transactions"),
        stores=house.table("silver", "stores"),
        products=house.table("silver", "products"),
        customers=house.table("silver", "customers"),
    ))
    return view


def gold_columns(house: Lakehouse, columns: tuple[str, ...]) -> DataFrame:
    """Some columns of the gold view, without the joins that the others need."""
    dims = []
    for dim in (CUSTOMERS, PRODUCTS, STORES):
        names = {source: name for source, name in dim.gold_names.items() if name in columns}
        if names:
            dims.append((house.read("silver", dim.name), FOREIGN_KEYS[dim.name], dim.key, names))
    return star_join(house.read("silver", "transactions"), dims, "left").select(*columns)


class DuplicateKeyError(ValueError):
    """Raised when a table that must be unique on a key is not."""


def assert_joins_keep_rows(house: Lakehouse) -> None:
    """Fail unless gold has one row per transaction, judged without joining.

    That holds when transaction ids and each dimension's ids are unique.  Of the
    transactions, only those added since the last call are checked.
    """
    assert_new_rows_unique(house, "transactions", "transaction_id")
    for name in FOREIGN_KEYS:
        assert_unique(house.read("silver", name).filter("id IS NOT NULL").select("id"), "id")


def assert_new_rows_unique(house: Lakehouse, name: str, key: str) -> None:
    """Fail when rows added to a silver table since the last call repeat a ``key``, among themselves or an older one.

    Files that passed are on record, so a call costs what was added: of the older
    files, only those whose filters may hold a new key are opened.  A file that
    failed is checked again the next time.
    """
    table, record = house.read("silver", name), f"{house.root}/silver/_unique_files/{name}"
    passed = read_if_stored(house.spark, record, "file string")
    known = [row.file for row in passed.collect()] if passed is not None else []
    file = F.col("_metadata.file_path")
    added = table.where(~file.isin(known))
    files = added.select(file.alias("file")).distinct()
    if files.isEmpty():
        return
    keys = added.select(key)
    assert_unique(keys, key)
    if known:
        older = rows_that_may_match(table.where(file.isin(known)), id_filters(house, name), key, keys)
        again = older.select(key).join(keys, key, "left_semi").first()
        if again is not None:
            raise DuplicateKeyError(f"{key} {again[0]!r} was added again")
    files.coalesce(1).write.mode("append").parquet(record)


def assert_unique(df: DataFrame, key: str) -> None:
    """Fail when any value of ``key`` occurs on more than one row.

    Runs one aggregation and fetches at most one offending key.
    """
    dup = duplicate_keys(df, [key]).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{key} {dup[0][0]!r} occurs {dup[0][1]} times")
