"""Reference SQL for the landing jobs over ``txn_raw``, ``txn_json`` and ``people_csv``."""

from lakeloom.plans.retail_sql import SILVER_PRODUCTS_SQL, SILVER_STORES_SQL, day_sql

# A line counts when it is one complete JSON object.
_WHOLE = ("(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' "
          "AND regexp_full_match(line, '^\\s*\\{.*\\}\\s*$'))")
# The line when it is a JSON object, else NULL, so field lookups never see bad text.
_OBJ = "(CASE WHEN json_valid(line) THEN line END)"


def _kind_ok(field: str, kinds: str) -> str:
    return f"coalesce(json_type({_OBJ}, '$.{field}'), 'NULL') IN ({kinds}, 'NULL')"


_INT = "'BIGINT', 'UBIGINT'"
_NUM = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_FIELDS_OK = " AND ".join([
    _kind_ok("id", "'VARCHAR'"), _kind_ok("product_id", _INT), _kind_ok("customer_id", _INT),
    _kind_ok("store_id", _INT), _kind_ok("receipt_id", _INT),
    _kind_ok("transaction_date", "'VARCHAR'"), _kind_ok("transaction_amount", _NUM)])


def _field(name: str, kinds: str, cast: str) -> str:
    return (f"CASE WHEN {_WHOLE} AND json_type({_OBJ}, '$.{name}') IN ({kinds}) "
            f"THEN CAST(json_extract_string({_OBJ}, '$.{name}') AS {cast}) END AS {name}")


LANDING_JSON_PARSE_SQL = f"""
SELECT source_file, line_no,
       {_field('id', "'VARCHAR'", 'VARCHAR')},
       {_field('product_id', _INT, 'BIGINT')},
       {_field('customer_id', _INT, 'BIGINT')},
       {_field('store_id', _INT, 'BIGINT')},
       {_field('receipt_id', _INT, 'BIGINT')},
       {_field('transaction_date', "'VARCHAR'", 'VARCHAR')},
       {_field('transaction_amount', _NUM, 'DOUBLE')},
       NOT coalesce({_WHOLE} AND {_FIELDS_OK}, false) AS malformed
FROM txn_json
"""

LANDING_JSON_QUARANTINE_SQL = f"""
SELECT source_file, line_no, landed_at, line FROM txn_json
WHERE NOT coalesce({_WHOLE} AND {_FIELDS_OK}, false)
"""

_PARSED_WAVE = f"""
SELECT p.id, p.product_id, p.customer_id, p.store_id, p.receipt_id, p.transaction_date,
       p.transaction_amount, p.source_file, p.line_no, j.landed_at
FROM ({LANDING_JSON_PARSE_SQL}) p
JOIN (SELECT DISTINCT source_file, line_no, landed_at FROM txn_json) j
  ON p.source_file = j.source_file AND p.line_no = j.line_no
WHERE NOT p.malformed
"""

ALL_TRANSACTIONS_UNION_SQL = f"""
SELECT 'bronze' AS origin, id, product_id, customer_id, store_id, receipt_id, transaction_date,
       transaction_amount, source_file, line_no, landed_at FROM txn_raw
UNION ALL
SELECT 'wave', * FROM ({_PARSED_WAVE}) w
"""

SILVER_WITH_WAVE_SQL = f"""
SELECT id AS transaction_id, product_id, customer_id, store_id, receipt_id,
       {day_sql('transaction_date')} AS transaction_date, transaction_amount
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, source_file, line_no) AS rn
      FROM ({ALL_TRANSACTIONS_UNION_SQL}) u WHERE id IS NOT NULL) t
WHERE rn = 1
"""

LANDING_RECONCILIATION_SQL = f"""
WITH landed AS (SELECT source_file, line_no, landed_at, id, transaction_amount FROM ({ALL_TRANSACTIONS_UNION_SQL}) u),
kept AS (SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE id IS NULL) AS without_id
         FROM landed GROUP BY source_file),
bad AS (SELECT source_file, COUNT(*) AS rows FROM ({LANDING_JSON_QUARANTINE_SQL}) q GROUP BY source_file),
added AS (SELECT source_file, COUNT(*) AS rows,
                 CAST(SUM(CAST(transaction_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue_added
          FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, source_file, line_no) AS place
                FROM landed WHERE id IS NOT NULL) p WHERE place = 1 GROUP BY source_file)
SELECT source_file, coalesce(k.rows, 0) + coalesce(b.rows, 0) AS records, coalesce(b.rows, 0) AS quarantined,
       coalesce(without_id, 0) AS without_id, coalesce(a.rows, 0) AS added,
       coalesce(k.rows, 0) - coalesce(without_id, 0) - coalesce(a.rows, 0) AS repeated, revenue_added
FROM kept k FULL JOIN bad b USING (source_file) LEFT JOIN added a USING (source_file)
"""


def _number(name: str, kinds: str, pattern: str, cast: str) -> str:
    text = f"json_extract_string({_OBJ}, '$.{name}')"
    return (f"CASE WHEN json_type({_OBJ}, '$.{name}') IN ({kinds}) OR (json_type({_OBJ}, '$.{name}') = 'VARCHAR' "
            f"AND regexp_full_match({text}, '{pattern}')) THEN TRY_CAST({text} AS {cast}) END")


_NUMBERS = {name: _number(name, _INT, "-?[0-9]+", "BIGINT")
            for name in ("product_id", "customer_id", "store_id", "receipt_id")}
_NUMBERS["transaction_amount"] = _number("transaction_amount", _NUM, "-?[0-9]+(\\.[0-9]+)?", "DOUBLE")
_ALL_READ = " AND ".join(f"({value} IS NOT NULL OR coalesce(json_type({_OBJ}, '$.{name}'), 'NULL') = 'NULL')"
                         for name, value in _NUMBERS.items())

QUARANTINE_REPAIR_SQL = f"""
SELECT id AS transaction_id, product_id, customer_id, store_id, receipt_id,
       {day_sql('transaction_date')} AS transaction_date, transaction_amount
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, source_file, line_no) AS place
      FROM (SELECT source_file, line_no, landed_at, json_extract_string({_OBJ}, '$.id') AS id,
                   json_extract_string({_OBJ}, '$.transaction_date') AS transaction_date,
                   {", ".join(f"{value} AS {name}" for name, value in _NUMBERS.items())}
            FROM ({LANDING_JSON_QUARANTINE_SQL}) q
            WHERE {_WHOLE} AND {_kind_ok('id', "'VARCHAR'")} AND {_kind_ok('transaction_date', "'VARCHAR'")}
              AND {_ALL_READ}) r
      WHERE id IS NOT NULL AND id NOT IN (SELECT transaction_id FROM ({SILVER_WITH_WAVE_SQL}) w)) p
WHERE place = 1
"""

CITY_CATEGORY_MONTHS_SQL = f"""
SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, s.city AS store_city, p.product_category,
       COUNT(*) AS transactions,
       CAST(SUM(CAST(transaction_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM ({SILVER_WITH_WAVE_SQL}) t
LEFT JOIN ({SILVER_STORES_SQL}) s ON t.store_id = s.id
LEFT JOIN ({SILVER_PRODUCTS_SQL}) p ON t.product_id = p.id
GROUP BY 1, 2, 3
"""

# name: first CSV field (quotes removed, doubled quotes kept as one), NULL if empty;
# age: second field when it is an optionally signed whole number within 32 bits.
PEOPLE_CSV_SCAN_SQL = """
WITH f AS (
  SELECT source_file, line_no,
         CASE WHEN line LIKE '"%' THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE regexp_extract(line, '^([^,]*)', 1) END AS name_text,
         CASE WHEN line LIKE '"%' THEN regexp_extract(line, '^"(?:[^"]|"")*",(.*)$', 1)
              ELSE regexp_extract(line, '^[^,]*,(.*)$', 1) END AS rest
  FROM people_csv),
g AS (SELECT *, CASE WHEN rest LIKE '"%' THEN regexp_extract(rest, '^"([^"]*)"', 1)
                     ELSE regexp_extract(rest, '^([^,]*)', 1) END AS age_text FROM f)
SELECT source_file, line_no, nullif(name_text, '') AS name,
       CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN TRY_CAST(age_text AS INTEGER) END AS age
FROM g
"""
