"""Every query with reference SQL returns the same bag of rows as DuckDB, both on
the regular tables and on the odd copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import pytest

from shoplytics import queries
from shoplytics.plans import (
    automated_views,
    cleaning,
    customers,
    dated_prices,
    journeys,
    landing,
    quality,
    recommend,
    returns,
    sales,
    views,
)

from compare import assert_same_bag

CASES = {
    "clean_customers": (queries.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
    "clean_products": (queries.clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    "clean_purchases": (queries.clean_purchases, cleaning.CLEAN_PURCHASES_SQL),
    "clean_browsing": (queries.clean_browsing, cleaning.CLEAN_BROWSING_SQL),
    "valued_lines": (queries.valued_lines, sales.VALUED_LINES_SQL),
    "top_products": (queries.top_products, sales.TOP_PRODUCTS_SQL),
    "top_products_by_category": (queries.top_products_by_category, sales.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "monthly_category_revenue": (queries.monthly_category_revenue, sales.MONTHLY_CATEGORY_REVENUE_SQL),
    "revenue_rollup": (queries.revenue_rollup, sales.REVENUE_ROLLUP_SQL),
    "basket_size_histogram": (queries.basket_size_histogram, sales.BASKET_SIZE_HISTOGRAM_SQL),
    "age_brackets": (queries.age_brackets, customers.AGE_BRACKETS_SQL),
    "segment_metrics": (queries.segment_metrics, customers.SEGMENT_METRICS_SQL),
    "lifetime_value": (queries.lifetime_value, customers.LIFETIME_VALUE_SQL),
    "lifetime_value_rank": (queries.lifetime_value_rank, customers.LIFETIME_VALUE_RANK_SQL),
    "top_value_customers": (queries.top_value_customers, customers.TOP_VALUE_CUSTOMERS_SQL),
    "top_value_customers_by_city": (queries.top_value_customers_by_city, customers.TOP_VALUE_CUSTOMERS_BY_CITY_SQL),
    "clv_deciles": (queries.clv_deciles, customers.CLV_DECILES_SQL),
    "rfm_scores": (queries.rfm_scores, customers.RFM_SCORES_SQL),
    "lapsed_customers": (queries.lapsed_customers, customers.LAPSED_CUSTOMERS_SQL),
    "new_and_returning_buyers_daily": (queries.new_and_returning_buyers_daily, customers.NEW_AND_RETURNING_BUYERS_DAILY_SQL),
    "signup_cohort_retention": (queries.signup_cohort_retention, customers.SIGNUP_COHORT_RETENTION_SQL),
    "repeat_purchase_rate": (queries.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    "customer_360": (queries.customer_360, customers.CUSTOMER_360_SQL),
    "top_products_by_city": (queries.top_products_by_city, customers.TOP_PRODUCTS_BY_CITY_SQL),
    "category_revenue_share_by_city": (
        queries.category_revenue_share_by_city,
        customers.CATEGORY_REVENUE_SHARE_BY_CITY_SQL,
    ),
    "pair_counts": (queries.pair_counts, recommend.PAIR_COUNTS_SQL),
    "related_products": (queries.related_products, recommend.RELATED_PRODUCTS_SQL),
    "owned_products": (queries.owned_products, recommend.OWNED_PRODUCTS_SQL),
    "basket_recommendations": (queries.basket_recommendations, recommend.BASKET_RECOMMENDATIONS_SQL),
    "browsed_categories": (queries.browsed_categories, recommend.BROWSED_CATEGORIES_SQL),
    "category_popularity": (queries.category_popularity, recommend.CATEGORY_POPULARITY_SQL),
    "browsing_recommendations": (queries.browsing_recommendations, recommend.BROWSING_RECOMMENDATIONS_SQL),
    "browsing_recommendations_top": (queries.browsing_recommendations_top, recommend.BROWSING_RECOMMENDATIONS_TOP_SQL),
    "new_category_recommendations": (queries.new_category_recommendations, recommend.NEW_CATEGORY_RECOMMENDATIONS_SQL),
    "association_rules": (queries.association_rules, recommend.ASSOCIATION_RULES_SQL),
    "product_similarity": (queries.product_similarity, recommend.PRODUCT_SIMILARITY_SQL),
    "trending_products": (queries.trending_products, views.TRENDING_PRODUCTS_SQL),
    "trending_products_daily": (queries.trending_products_daily, views.TRENDING_PRODUCTS_DAILY_SQL),
    "trending_categories": (queries.trending_categories, views.TRENDING_CATEGORIES_SQL),
    "daily_product_views": (queries.daily_product_views, views.DAILY_PRODUCT_VIEWS_SQL),
    "rolling_7day_views": (queries.rolling_7day_views, views.ROLLING_7DAY_VIEWS_SQL),
    "sessionize_views": (queries.sessionize_views, views.SESSIONIZE_VIEWS_SQL),
    "session_summary": (queries.session_summary, views.SESSION_SUMMARY_SQL),
    "view_to_purchase_conversion": (queries.view_to_purchase_conversion, views.VIEW_TO_PURCHASE_CONVERSION_SQL),
    "browse_to_buy_funnel": (queries.browse_to_buy_funnel, views.BROWSE_TO_BUY_FUNNEL_SQL),
    "viewed_not_bought": (queries.viewed_not_bought, views.VIEWED_NOT_BOUGHT_SQL),
    "conflicting_customer_ids": (queries.conflicting_customer_ids, quality.CONFLICTING_CUSTOMER_IDS_SQL),
    "conflicting_product_ids": (queries.conflicting_product_ids, quality.CONFLICTING_PRODUCT_IDS_SQL),
    "orphan_references": (queries.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "column_profile": (queries.column_profile, quality.COLUMN_PROFILE_SQL),
    "duplicate_row_report": (queries.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    "inconsistent_values": (queries.inconsistent_values, quality.INCONSISTENT_VALUES_SQL),
    "duplicate_customer_candidates": (queries.duplicate_customer_candidates, quality.DUPLICATE_CUSTOMER_CANDIDATES_SQL),
    "city_variants": (queries.city_variants, quality.CITY_VARIANTS_SQL),
    "parse_customer_files": (queries.parse_customer_files, landing.PARSE_CUSTOMER_FILES_SQL),
    "parse_product_files": (queries.parse_product_files, landing.PARSE_PRODUCT_FILES_SQL),
    "parse_purchase_files": (queries.parse_purchase_files, landing.PARSE_PURCHASE_FILES_SQL),
    "parse_browsing_files": (queries.parse_browsing_files, landing.PARSE_BROWSING_FILES_SQL),
    "incremental_purchase_load": (queries.incremental_purchase_load, landing.INCREMENTAL_PURCHASE_LOAD_SQL),
    "lifetime_value_incremental": (queries.lifetime_value_incremental, landing.LIFETIME_VALUE_INCREMENTAL_SQL),
    "pair_counts_incremental": (queries.pair_counts_incremental, landing.PAIR_COUNTS_INCREMENTAL_SQL),
    "customer_upsert": (queries.customer_upsert, landing.CUSTOMER_UPSERT_SQL),
    "product_price_upsert": (queries.product_price_upsert, landing.PRODUCT_PRICE_UPSERT_SQL),
    "sales_at_dated_prices": (queries.sales_at_dated_prices, dated_prices.SALES_AT_DATED_PRICES_SQL),
    "sales_net_of_returns": (queries.sales_net_of_returns, returns.SALES_NET_OF_RETURNS_SQL),
    "separate_automated_views": (queries.separate_automated_views, automated_views.VIEWER_PEAKS_SQL),
    "purchase_journeys": (queries.purchase_journeys, journeys.PURCHASE_JOURNEYS_SQL),
    "customer_history_scd2": (queries.customer_history_scd2, landing.CUSTOMER_HISTORY_SCD2_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query, sql = CASES[name]
    assert_same_bag(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_quarantine_lists_the_bad_lines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = queries.quarantine_bad_lines(spark, data_dir)
    assert got.filter(got.reason.isNull() | (got.reason == "")).count() == 0
    sql = f"SELECT file_name, line_no, line FROM ({landing.QUARANTINE_BAD_LINES_SQL})"
    assert_same_bag(got.select("file_name", "line_no", "line"), data_dir, sql)
