"""Reference SQL for the retail jobs, in a portable dialect.

Each constant states, over tables registered under their feed names
(``txn_raw``, ``product_raw``, ``customer_raw``, ``store_raw``), what the job
of the same name returns.  The tests run them in DuckDB and compare results
with the Spark jobs.  Windowed ``row_number`` expresses the survivor rules
here; the Spark jobs use map-side-combinable aggregates instead.
"""

# A date column is valid when, trimmed of white space, it is yyyy-MM-dd and a real day.
_DAY = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        "THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END")


def day_sql(column: str) -> str:
    """SQL expression: the valid day named by a text column, else NULL."""
    return _DAY.format(c=column)


SILVER_TRANSACTIONS_SQL = f"""
SELECT id AS transaction_id, product_id, customer_id, store_id, receipt_id,
       {day_sql('transaction_date')} AS transaction_date, transaction_amount
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, source_file, line_no) AS rn
      FROM txn_raw WHERE id IS NOT NULL) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT id, product_name, product_category, product_description, added_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY added_date DESC NULLS LAST,
        product_name NULLS LAST, product_category NULLS LAST, product_description NULLS LAST) AS rn
      FROM (SELECT *, {day_sql('date')} AS added_date FROM product_raw) r) t
WHERE rn = 1
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT id, customer_name, gender, address, TRY_CAST(age AS INTEGER) AS age, added_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY added_date DESC NULLS LAST,
        customer_name NULLS LAST, gender NULLS LAST, address NULLS LAST, age NULLS LAST) AS rn
      FROM (SELECT *, {day_sql('date')} AS added_date FROM customer_raw) r) t
WHERE rn = 1
"""

SILVER_STORES_SQL = f"""
SELECT id, store_name, address, city, added_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY added_date DESC NULLS LAST,
        store_name NULLS LAST, address NULLS LAST, city NULLS LAST) AS rn
      FROM (SELECT *, {day_sql('date')} AS added_date FROM store_raw) r) t
WHERE rn = 1
"""

GOLD_SALES_SQL = f"""
SELECT t.transaction_id, t.product_id, t.customer_id, t.store_id, t.receipt_id,
       t.transaction_date, t.transaction_amount,
       p.product_name, p.product_category, p.product_description, p.added_date AS product_added_date,
       c.customer_name, c.gender AS customer_gender, c.address AS customer_address,
       c.age AS customer_age, c.added_date AS customer_added_date,
       s.store_name, s.address AS store_address, s.city AS store_city, s.added_date AS store_added_date
FROM ({SILVER_TRANSACTIONS_SQL}) t
LEFT JOIN ({SILVER_PRODUCTS_SQL}) p ON t.product_id = p.id
LEFT JOIN ({SILVER_CUSTOMERS_SQL}) c ON t.customer_id = c.id
LEFT JOIN ({SILVER_STORES_SQL}) s ON t.store_id = s.id
"""

_REVENUE = "CAST(SUM(CAST(transaction_amount AS DECIMAL(18,2))) AS DECIMAL(38,2))"

CATEGORY_REVENUE_SQL = f"""
SELECT product_category, COUNT(*) AS transactions, {_REVENUE} AS revenue
FROM ({GOLD_SALES_SQL}) g GROUP BY product_category
"""

STORE_REVENUE_SQL = f"""
SELECT store_id, MAX(store_name) AS store_name, MAX(store_city) AS store_city,
       COUNT(*) AS transactions, {_REVENUE} AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM ({GOLD_SALES_SQL}) g GROUP BY store_id
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS transactions,
       {_REVENUE} AS revenue, COUNT(DISTINCT receipt_id) AS receipts
FROM ({GOLD_SALES_SQL}) g GROUP BY 1
"""

CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, MAX(customer_name) AS customer_name, COUNT(*) AS transactions,
       COUNT(DISTINCT receipt_id) AS receipts, {_REVENUE} AS revenue,
       MIN(transaction_date) AS first_purchase, MAX(transaction_date) AS last_purchase
FROM ({GOLD_SALES_SQL}) g GROUP BY customer_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT product_category, CAST(rnk AS INTEGER) AS rank, product_id, product_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category
                               ORDER BY revenue DESC NULLS LAST, product_id) AS rnk
  FROM (SELECT product_category, product_id, MAX(product_name) AS product_name, {_REVENUE} AS revenue
        FROM ({GOLD_SALES_SQL}) g
        WHERE product_category IS NOT NULL AND product_id IS NOT NULL
        GROUP BY product_category, product_id) a) r
WHERE rnk <= 5
"""

RECEIPT_LINE_COUNTS_SQL = f"""
SELECT receipt_id, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT store_id) AS stores,
       {_REVENUE} AS total
FROM ({SILVER_TRANSACTIONS_SQL}) s GROUP BY receipt_id
"""

STORE_AMOUNT_RANGE_SQL = f"""
SELECT store_id, MIN(transaction_amount) AS min_amount, MAX(transaction_amount) AS max_amount,
       AVG(transaction_amount) AS avg_amount
FROM ({SILVER_TRANSACTIONS_SQL}) s GROUP BY store_id
"""

AMOUNT_DESCRIBE_SQL = f"""
SELECT 'count' AS summary, CAST(COUNT(transaction_amount) AS DOUBLE) AS value FROM ({SILVER_TRANSACTIONS_SQL}) s
UNION ALL SELECT 'mean', AVG(transaction_amount) FROM ({SILVER_TRANSACTIONS_SQL}) s
UNION ALL SELECT 'stddev', STDDEV_SAMP(transaction_amount) FROM ({SILVER_TRANSACTIONS_SQL}) s
UNION ALL SELECT 'min', MIN(transaction_amount) FROM ({SILVER_TRANSACTIONS_SQL}) s
UNION ALL SELECT 'max', MAX(transaction_amount) FROM ({SILVER_TRANSACTIONS_SQL}) s
"""

STORE_MONTH_GRID_SQL = f"""
WITH s AS ({SILVER_TRANSACTIONS_SQL}),
     d AS (SELECT * FROM s WHERE transaction_date IS NOT NULL),
     months AS (SELECT CAST(m AS DATE) AS month FROM (
        SELECT unnest(generate_series(date_trunc('month', MIN(transaction_date)),
                                      date_trunc('month', MAX(transaction_date)), INTERVAL 1 MONTH)) AS m
        FROM d) x),
     stores AS (SELECT DISTINCT id AS store_id FROM ({SILVER_STORES_SQL}) st),
     sales AS (SELECT store_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
                      COUNT(*) AS transactions, {_REVENUE} AS revenue
               FROM d GROUP BY 1, 2)
SELECT g.store_id, g.month, COALESCE(sales.transactions, 0) AS transactions,
       COALESCE(sales.revenue, CAST(0 AS DECIMAL(38,2))) AS revenue
FROM (SELECT store_id, month FROM stores, months) g
LEFT JOIN sales ON g.store_id = sales.store_id AND g.month = sales.month
"""

ORPHAN_PRODUCT_SALES_SQL = f"""
SELECT s.product_id, COUNT(*) AS transactions, {_REVENUE} AS revenue
FROM ({SILVER_TRANSACTIONS_SQL}) s
WHERE s.product_id IS NOT NULL
  AND s.product_id NOT IN (SELECT id FROM ({SILVER_PRODUCTS_SQL}) p)
GROUP BY s.product_id
"""

TRANSACTIONS_WITH_PRODUCTS_SQL = f"""
SELECT t.transaction_id, t.product_id, t.transaction_amount, p.id, p.product_name, p.product_category
FROM ({SILVER_TRANSACTIONS_SQL}) t JOIN ({SILVER_PRODUCTS_SQL}) p ON t.product_id = p.id
"""

TRANSACTION_LATENESS_SQL = f"""
SELECT transaction_id, transaction_date, landed_day,
       CAST(landed_day - transaction_date AS INTEGER) AS lag_days,
       CAST(transaction_date + INTERVAL 30 DAY AS DATE) AS due_date,
       strftime(transaction_date, '%Y-%m-%d') AS date_text
FROM (SELECT id AS transaction_id, {day_sql('transaction_date')} AS transaction_date,
             CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, source_file, line_no) AS rn
            FROM txn_raw WHERE id IS NOT NULL) t WHERE rn = 1) x
"""

AMOUNT_CENTS_SQL = f"""
SELECT transaction_id,
       CAST(ROUND(CAST(transaction_amount AS DECIMAL(18,2)) * 100) AS BIGINT) AS amount_cents,
       CAST(ROUND(CAST(transaction_amount AS DECIMAL(18,2))) AS BIGINT) AS whole_units
FROM ({SILVER_TRANSACTIONS_SQL}) s
"""

TRANSACTION_WEEKDAY_SQL = f"""
SELECT transaction_id, CAST(isodow(transaction_date) AS INTEGER) AS weekday_number,
       (['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])[isodow(transaction_date)] AS weekday_name
FROM ({SILVER_TRANSACTIONS_SQL}) s
"""

PRODUCT_LABELS_SQL = f"""
SELECT id, CASE WHEN product_category IS NULL THEN product_name
                ELSE product_name || ' (' || product_category || ')' END AS label
FROM ({SILVER_PRODUCTS_SQL}) p
"""

KEY_CARDINALITIES_SQL = """
SELECT COUNT(DISTINCT id) + MAX(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS ids,
       COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS products,
       COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
       COUNT(DISTINCT store_id) + MAX(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS stores,
       COUNT(DISTINCT receipt_id) + MAX(CASE WHEN receipt_id IS NULL THEN 1 ELSE 0 END) AS receipts
FROM txn_raw
"""

BRONZE_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM txn_raw"

TRANSACTION_REJECTS_SQL = "SELECT * FROM txn_raw WHERE id IS NULL"

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT id, COUNT(*) AS occurrences,
       COUNT(DISTINCT (product_id, customer_id, store_id, receipt_id, transaction_date,
                       transaction_amount)) AS versions
FROM txn_raw WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 1) AS late_1d,
       COUNT(*) FILTER (WHERE lag > 30) AS late_30d, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM (SELECT CAST(date_trunc('month', d) AS DATE) AS month,
             CAST(timezone('UTC', landed_at) AS DATE) - d AS lag
      FROM (SELECT {day_sql('transaction_date')} AS d, landed_at FROM txn_raw) r
      WHERE d IS NOT NULL) x
GROUP BY month
"""

TRANSACTIONS_BY_DAY_SQL = f"""
SELECT transaction_date, COUNT(*) AS rows FROM ({SILVER_TRANSACTIONS_SQL}) s GROUP BY transaction_date
"""

BRONZE_DIMENSIONS_SQL = """
SELECT 'products' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT id) AS distinct_ids FROM product_raw
UNION ALL SELECT 'customers', COUNT(*), COUNT(DISTINCT id) FROM customer_raw
UNION ALL SELECT 'stores', COUNT(*), COUNT(DISTINCT id) FROM store_raw
"""


def _profile_sql(table: str, columns: list[tuple[str, str, str | None]], with_table: bool) -> str:
    """One SELECT per column: type, rows, NULLs, distinct (NULL counted) and bad values."""
    parts = []
    for name, dtype, bad in columns:
        bad_sql = f"COUNT(*) FILTER (WHERE {name} IS NOT NULL AND ({bad}))" if bad else "0"
        prefix = f"'{table}' AS table_name, " if with_table else ""
        parts.append(
            f"SELECT {prefix}'{name}' AS column_name, '{dtype}' AS data_type, COUNT(*) AS row_count, "
            f"COUNT(*) - COUNT({name}) AS null_count, "
            f"COUNT(DISTINCT {name}) + COALESCE(MAX(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END), 0) "
            f"AS distinct_count, CAST({bad_sql} AS BIGINT) AS bad_count FROM {table}")
    return "\nUNION ALL ".join(parts)


def _bad_day(c: str) -> str:
    return f"{day_sql(c)} IS NULL"


BRONZE_PROFILE_SQL = _profile_sql("txn_raw", [
    ("id", "string", None), ("product_id", "bigint", None), ("customer_id", "bigint", None),
    ("store_id", "bigint", None), ("receipt_id", "bigint", None),
    ("transaction_date", "string", _bad_day("transaction_date")),
    ("transaction_amount", "double", None), ("source_file", "string", None),
    ("line_no", "bigint", None), ("landed_at", "timestamp", None)], with_table=False)

DIMENSION_PROFILE_SQL = "\nUNION ALL ".join([
    _profile_sql("product_raw", [
        ("id", "bigint", None), ("product_name", "string", None), ("product_category", "string", None),
        ("product_description", "string", None), ("date", "string", _bad_day("date"))], True),
    _profile_sql("customer_raw", [
        ("id", "bigint", None), ("customer_name", "string", None), ("gender", "string", None),
        ("address", "string", None), ("age", "bigint", "age < -2147483648 OR age > 2147483647"),
        ("date", "string", _bad_day("date"))], True),
    _profile_sql("store_raw", [
        ("id", "bigint", None), ("store_name", "string", None), ("address", "string", None),
        ("city", "string", None), ("date", "string", _bad_day("date"))], True),
])


def _quality_sql(table: str, date_col: str, extra: dict[str, str]) -> str:
    rules = {"null_id": "id IS NULL",
             "bad_date": f"{date_col} IS NOT NULL AND {_bad_day(date_col)}", **extra}
    parts = [f"SELECT '{table}' AS table_name, '{rule}' AS rule, "
             f"CAST(COUNT(*) FILTER (WHERE {pred}) AS BIGINT) AS failing FROM {table} t"
             for rule, pred in rules.items()]
    parts.append(f"SELECT '{table}', 'repeated_id', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
                 f"(SELECT id, COUNT(*) AS n FROM {table} WHERE id IS NOT NULL GROUP BY id "
                 f"HAVING COUNT(*) > 1) r")
    return "\nUNION ALL ".join(parts)


DATA_QUALITY_REPORT_SQL = "\nUNION ALL ".join([
    _quality_sql("txn_raw", "transaction_date", {
        "null_amount": "transaction_amount IS NULL",
        "orphan_product": "product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product_raw WHERE id IS NOT NULL)",
        "orphan_customer": "customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer_raw WHERE id IS NOT NULL)",
        "orphan_store": "store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM store_raw WHERE id IS NOT NULL)"}),
    _quality_sql("product_raw", "date", {}),
    _quality_sql("customer_raw", "date", {"age_out_of_range": "age IS NOT NULL AND (age < 18 OR age > 100)"}),
    _quality_sql("store_raw", "date", {}),
])

DESCRIPTION_WORD_COUNTS_SQL = f"""
SELECT lower(w) AS word, COUNT(*) AS count
FROM (SELECT unnest(regexp_extract_all(product_description, '\\p{{L}}+')) AS w
      FROM ({SILVER_PRODUCTS_SQL}) p WHERE product_description IS NOT NULL) x
GROUP BY lower(w)
"""

COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM ({GOLD_SALES_SQL}) g WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS customers
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id
GROUP BY 1, 2
"""

CATEGORY_MONTHLY_SHARE_SQL = f"""
WITH per AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, product_category,
         {_REVENUE} AS revenue
  FROM ({GOLD_SALES_SQL}) g
  WHERE transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
  GROUP BY 1, 2)
SELECT month, product_category, revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE) AS share
FROM per
"""

REDELIVERED_FILES_SQL = """
SELECT source_file, COUNT(*) AS lines, SUM(copies) AS rows,
       COUNT(*) FILTER (WHERE copies > 1) AS repeated_lines, MAX(copies) AS max_copies
FROM (SELECT source_file, line_no, COUNT(*) AS copies FROM txn_raw GROUP BY 1, 2) l
GROUP BY source_file
HAVING COUNT(*) FILTER (WHERE copies > 1) > 0
"""

REVENUE_RESTATEMENT_SQL = f"""
SELECT *, CAST(coalesce(latest_revenue, 0) - coalesce(first_revenue, 0) AS DECIMAL(38,2)) AS change
FROM (SELECT CAST(date_trunc('month', s.transaction_date) AS DATE) AS month, COUNT(*) AS transactions,
             COUNT(*) FILTER (WHERE s.transaction_amount IS DISTINCT FROM l.transaction_amount) AS restated,
             CAST(SUM(CAST(s.transaction_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS first_revenue,
             CAST(SUM(CAST(l.transaction_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS latest_revenue
      FROM ({SILVER_TRANSACTIONS_SQL}) s
      LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY id
                        ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS place
                 FROM txn_raw WHERE id IS NOT NULL AND transaction_amount IS NOT NULL) l
        ON s.transaction_id = l.id AND l.place = 1
      GROUP BY 1) m
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT receipt_id, product_id FROM ({SILVER_TRANSACTIONS_SQL}) s
              WHERE receipt_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, COUNT(*) AS receipts FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts
          FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.product_a, p.product_b, p.receipts,
       p.receipts * (SELECT COUNT(DISTINCT receipt_id) FROM held)
         / (CAST(a.receipts AS DOUBLE) * b.receipts) AS lift
FROM pairs p JOIN sold a ON p.product_a = a.product_id JOIN sold b ON p.product_b = b.product_id
"""
