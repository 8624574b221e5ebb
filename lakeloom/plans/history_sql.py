"""Reference SQL for customer history, assortment gaps and active customers."""

from lakeloom.plans.retail_sql import SILVER_PRODUCTS_SQL, SILVER_STORES_SQL, SILVER_TRANSACTIONS_SQL, day_sql

SALES_WITH_CUSTOMER_VERSION_SQL = f"""
WITH versions AS (
  SELECT id, address, age, valid_from,
         CAST(lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM (SELECT *, row_number() OVER (PARTITION BY id, valid_from ORDER BY customer_name NULLS LAST, gender NULLS LAST,
                                     address NULLS LAST, age NULLS LAST) AS rn
        FROM (SELECT *, {day_sql('date')} AS valid_from FROM customer_raw) r WHERE valid_from IS NOT NULL) v WHERE rn = 1)
SELECT transaction_id, customer_id, transaction_date, address AS customer_address, age AS customer_age, valid_from, valid_to
FROM ({SILVER_TRANSACTIONS_SQL}) t
LEFT JOIN versions ON customer_id = id AND transaction_date >= valid_from AND (valid_to IS NULL OR transaction_date <= valid_to)
"""

ASSORTMENT_GAPS_SQL = f"""
WITH sales AS (SELECT * FROM ({SILVER_TRANSACTIONS_SQL}) t WHERE store_id IS NOT NULL AND product_id IS NOT NULL),
totals AS (SELECT product_id, COUNT(DISTINCT store_id) AS selling_stores,
                  CAST(SUM(CAST(transaction_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY product_id)
SELECT s.id AS store_id, p.id AS product_id, selling_stores, revenue
FROM ({SILVER_STORES_SQL}) s CROSS JOIN ({SILVER_PRODUCTS_SQL}) p JOIN totals ON totals.product_id = p.id
WHERE NOT EXISTS (SELECT 1 FROM sales WHERE sales.store_id = s.id AND sales.product_id = p.id)
"""

# The exact numbers; the job estimates them.
ACTIVE_CUSTOMERS_SQL = f"""
WITH sales AS (SELECT DISTINCT store_id, transaction_date, customer_id FROM ({SILVER_TRANSACTIONS_SQL}) t
               WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT d.store_id, d.transaction_date, COUNT(DISTINCT s.customer_id) AS active_customers
FROM (SELECT DISTINCT store_id, transaction_date FROM sales) d
JOIN sales s ON s.store_id = d.store_id AND s.transaction_date BETWEEN d.transaction_date - INTERVAL 27 DAY AND d.transaction_date
GROUP BY ALL
"""
