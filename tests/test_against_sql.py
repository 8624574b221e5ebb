"""Every job with reference SQL returns the same rows as DuckDB over sf0.001."""

import pytest

from lakeloom.plans import exports, landing, landing_sql, retail, retail_sql, tour, tour_sql

from helpers import rows_of, sql_rows

CASES = {
    "category_revenue": (retail.category_revenue, retail_sql.CATEGORY_REVENUE_SQL),
    "gold_sales": (retail.gold_sales_view, retail_sql.GOLD_SALES_SQL),
    "silver_products": (retail.write_silver_products, retail_sql.SILVER_PRODUCTS_SQL),
    "silver_customers": (retail.write_silver_customers, retail_sql.SILVER_CUSTOMERS_SQL),
    "silver_stores": (retail.write_silver_stores, retail_sql.SILVER_STORES_SQL),
    "store_revenue": (retail.store_revenue, retail_sql.STORE_REVENUE_SQL),
    "monthly_revenue": (retail.monthly_revenue, retail_sql.MONTHLY_REVENUE_SQL),
    "customer_revenue": (retail.customer_revenue, retail_sql.CUSTOMER_REVENUE_SQL),
    "top_products_per_category": (retail.top_products_per_category,
                                  retail_sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "receipt_line_counts": (retail.receipt_line_counts, retail_sql.RECEIPT_LINE_COUNTS_SQL),
    "cohort_retention": (retail.cohort_retention, retail_sql.COHORT_RETENTION_SQL),
    "redelivered_files": (retail.redelivered_files, retail_sql.REDELIVERED_FILES_SQL),
    "category_monthly_share": (retail.category_monthly_share, retail_sql.CATEGORY_MONTHLY_SHARE_SQL),
    "store_amount_range": (retail.store_amount_range, retail_sql.STORE_AMOUNT_RANGE_SQL),
    "amount_describe": (retail.amount_describe, retail_sql.AMOUNT_DESCRIBE_SQL),
    "store_month_grid": (retail.store_month_grid, retail_sql.STORE_MONTH_GRID_SQL),
    "orphan_product_sales": (retail.orphan_product_sales, retail_sql.ORPHAN_PRODUCT_SALES_SQL),
    "transactions_with_products": (retail.transactions_with_products,
                                   retail_sql.TRANSACTIONS_WITH_PRODUCTS_SQL),
    "transaction_lateness": (retail.transaction_lateness, retail_sql.TRANSACTION_LATENESS_SQL),
    "amount_cents": (retail.amount_cents, retail_sql.AMOUNT_CENTS_SQL),
    "transaction_weekday": (retail.transaction_weekday, retail_sql.TRANSACTION_WEEKDAY_SQL),
    "product_labels": (retail.product_labels, retail_sql.PRODUCT_LABELS_SQL),
    "key_cardinalities": (retail.key_cardinalities, retail_sql.KEY_CARDINALITIES_SQL),
    "bronze_distinct_rows": (retail.bronze_distinct_rows, retail_sql.BRONZE_DISTINCT_ROWS_SQL),
    "transaction_rejects": (retail.transaction_rejects, retail_sql.TRANSACTION_REJECTS_SQL),
    "duplicate_transaction_ids": (retail.duplicate_transaction_ids,
                                  retail_sql.DUPLICATE_TRANSACTION_IDS_SQL),
    "late_arrivals": (retail.late_arrivals, retail_sql.LATE_ARRIVALS_SQL),
    "bronze_profile": (retail.bronze_profile, retail_sql.BRONZE_PROFILE_SQL),
    "dimension_profile": (retail.dimension_profile, retail_sql.DIMENSION_PROFILE_SQL),
    "data_quality_report": (retail.data_quality_report, retail_sql.DATA_QUALITY_REPORT_SQL),
    "description_word_counts": (exports.description_word_counts,
                                retail_sql.DESCRIPTION_WORD_COUNTS_SQL),
    "transactions_by_day_folders": (exports.transactions_by_day_folders,
                                    retail_sql.TRANSACTIONS_BY_DAY_SQL),
    "transactions_csv_export": (exports.transactions_csv_export, retail_sql.SILVER_TRANSACTIONS_SQL),
    "transactions_parquet_export": (exports.transactions_parquet_export,
                                    retail_sql.SILVER_TRANSACTIONS_SQL),
    "transactions_orc_roundtrip": (exports.transactions_orc_roundtrip,
                                   retail_sql.SILVER_TRANSACTIONS_SQL),
    "product_json_export": (exports.product_json_export, retail_sql.SILVER_PRODUCTS_SQL),
    "bronze_dimensions": (exports.bronze_dimensions, retail_sql.BRONZE_DIMENSIONS_SQL),
    "people_csv_roundtrip": (exports.people_csv_roundtrip, tour_sql.PEOPLE_CSV_ROUNDTRIP_SQL),
    "landing_json_parse": (landing.landing_json_parse, landing_sql.LANDING_JSON_PARSE_SQL),
    "landing_json_quarantine": (landing.landing_json_quarantine,
                                landing_sql.LANDING_JSON_QUARANTINE_SQL),
    "all_transactions_union": (landing.all_transactions_union,
                               landing_sql.ALL_TRANSACTIONS_UNION_SQL),
    "silver_with_wave": (landing.silver_with_wave, landing_sql.SILVER_WITH_WAVE_SQL),
    "landing_reconciliation": (landing.landing_reconciliation, landing_sql.LANDING_RECONCILIATION_SQL),
    "quarantine_repair": (landing.quarantine_repair, landing_sql.QUARANTINE_REPAIR_SQL),
    "revenue_restatement": (retail.revenue_restatement, retail_sql.REVENUE_RESTATEMENT_SQL),
    "products_bought_together": (retail.products_bought_together, retail_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "people_csv_scan": (landing.people_csv_scan, landing_sql.PEOPLE_CSV_SCAN_SQL),
    "people_over_40": (tour.people_over_40, tour_sql.PEOPLE_OVER_40_SQL),
    "people_over_40_sql": (tour.people_over_40_sql, tour_sql.PEOPLE_OVER_40_SQL),
    "people_count_by_age": (tour.people_count_by_age, tour_sql.PEOPLE_COUNT_BY_AGE_SQL),
    "people_average_age": (tour.people_average_age, tour_sql.PEOPLE_AVERAGE_AGE_SQL),
    "people_age_describe": (tour.people_age_describe, tour_sql.PEOPLE_AGE_DESCRIBE_SQL),
    "people_by_age_desc": (tour.people_by_age_desc, tour_sql.PEOPLE_BY_AGE_DESC_SQL),
    "people_by_age_desc_sql": (tour.people_by_age_desc_sql, tour_sql.PEOPLE_BY_AGE_DESC_SQL),
    "people_professions": (tour.people_professions, tour_sql.PEOPLE_PROFESSIONS_SQL),
    "people_age_plus_ten": (tour.people_age_plus_ten, tour_sql.PEOPLE_AGE_PLUS_TEN_SQL),
    "people_age_plus_ten_sql": (tour.people_age_plus_ten_sql, tour_sql.PEOPLE_AGE_PLUS_TEN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small, duck, name):
    job, sql = CASES[name]
    assert rows_of(job(spark, small)) == sql_rows(duck, sql)


def test_sorted_people_are_in_descending_age_order(spark, small):
    for job in (tour.people_by_age_desc, tour.people_by_age_desc_sql):
        ages = [r.age for r in job(spark, small).collect()]
        known = [a for a in ages if a is not None]
        assert known == sorted(known, reverse=True)
        assert all(a is None for a in ages[len(known):])
