"""Named results over a folder of tables.

Each function takes a `SparkSession` and the folder holding the shop's Parquet
tables (`customers`, `products`, `purchases`, `browsing`, `drop_lines`) and
returns the lazily planned result. Parameters take their documented defaults;
call the functions of `shoplytics.plans` directly for other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplytics.plans import (
    automated_views,
    cleaning,
    customer_value,
    customers,
    dated_prices,
    graphs,
    journeys,
    landing,
    models,
    offers,
    quality,
    recommend,
    returns,
    sales,
    sales_facts,
    viewers,
    views,
)
from shoplytics.plans.cleaning import CleanTables
from shoplytics.sources.storage import scratch_dir
from shoplytics.streaming import deliveries, matches
from shoplytics.streaming import purchases as stream_purchases
from shoplytics.sources.tables import Tables, table_path

AS_OF = "2026-12-31"
#: The last day on which files landed.
LAST_LANDED_DAY = "2027-01-09"
#: Recommenders are tested on purchases after this day.
BACKTEST_CUTOFF = dt.date(2026, 12, 1)
#: First and last day of the page views.
VIEW_DAYS = dt.date(2026, 10, 1), dt.date(2026, 12, 31)


def _clean(spark: SparkSession, data_dir: str) -> CleanTables:
    return CleanTables(Tables(spark, data_dir))


# Cleaning


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(Tables(spark, data_dir).customers)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(Tables(spark, data_dir).products)


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_purchases(Tables(spark, data_dir).purchases)


def clean_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_browsing(Tables(spark, data_dir).browsing)


# Sales


def valued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return sales.valued_lines(c.purchases, c.products)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return sales.top_products(c.purchases, c.products, top_n=10)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return sales.top_products_by_category(c.purchases, c.products, top_n=10)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return sales.monthly_category_revenue(c.purchases, c.products)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return sales.revenue_rollup(c.purchases, c.products)


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_histogram(_clean(spark, data_dir).purchases)


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return sales.approx_basket_value_quantiles(c.purchases, c.products)


def stratified_basket_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.stratified_basket_sample(_clean(spark, data_dir).purchases, fraction=0.1, seed=42)


def sales_at_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    bought = cleaning.clean_purchases(landing.with_landed_purchases(t.purchases, t.drop_lines))
    changes = dated_prices.price_changes(landing.parse_product_files(t.drop_lines))
    return dated_prices.sales_at_dated_prices(bought, cleaning.clean_products(t.products), changes)


def sales_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    root = scratch_dir(spark, "sales-facts")
    return sales_facts.sales_fact_table(
        c.purchases, c.tables.customers, c.products, f"{root}/sales", f"{root}/invalid"
    )


def sales_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "returns")
    return returns.sales_net_of_returns(_clean(spark, data_dir).purchases, f"{root}/unmatched")


# Customers


def age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.age_brackets(_clean(spark, data_dir).customers)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.segment_metrics(c.customers, c.purchases, c.products)


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.lifetime_value(c.purchases, c.products, c.customers)


def lifetime_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.lifetime_value_rank(c.purchases, c.products, c.customers)


def top_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.top_value_customers(c.purchases, c.products, c.customers, percent=5)


def top_value_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.top_value_customers_by_city(c.customers, c.purchases, c.products, percent=5)


def clv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.clv_deciles(c.purchases, c.products, c.customers)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.rfm_scores(c.purchases, c.products, as_of=AS_OF)


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.lapsed_customers(_clean(spark, data_dir).purchases, as_of=AS_OF, gap_days=180)


def new_and_returning_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_and_returning_buyers_daily(_clean(spark, data_dir).purchases)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.signup_cohort_retention(t.customers, cleaning.clean_purchases(t.purchases))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.repeat_purchase_rate(c.purchases, c.products)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    c = CleanTables(t)
    return customers.customer_360(t.customers, c.purchases, c.products, c.browsing)


# Recommendations and basket analysis


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.pair_counts(_clean(spark, data_dir).purchases)


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.related_products(_clean(spark, data_dir).purchases, top_k=5)


def owned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.owned_products(_clean(spark, data_dir).purchases)


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return recommend.basket_recommendations(c.purchases, c.products, top_k=5)


def basket_recommendations_top(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return recommend.basket_recommendations_top(c.purchases, c.products, top_k=5)


def customer_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return offers.customer_offers(c.customers, c.products, c.purchases, c.browsing, size=10)


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    products = cleaning.clean_products(t.products)
    return offers.recommender_backtest(t.purchases, products, t.browsing, cutoff=BACKTEST_CUTOFF)


def browsed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return recommend.browsed_categories(c.browsing, c.products)


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return recommend.category_popularity(c.purchases, c.products)


def browsing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return recommend.browsing_recommendations(c.browsing, c.products, c.purchases)


def browsing_recommendations_top(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return recommend.browsing_recommendations_top(c.browsing, c.products, c.purchases, top_n=10)


def new_category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return recommend.new_category_recommendations(c.browsing, c.products, c.purchases)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.association_rules(_clean(spark, data_dir).purchases, min_count=10)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.frequent_itemsets(_clean(spark, data_dir).purchases, min_count=20)


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.product_similarity(_clean(spark, data_dir).purchases, top_k=10)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.similar_customers(_clean(spark, data_dir).purchases, threshold=0.5)


# Page views


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return views.trending_products(c.browsing, c.products, as_of=AS_OF, days=7)


def trending_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return views.trending_products(c.browsing, c.products, as_of=AS_OF, days=1)


def trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return views.trending_categories(c.browsing, c.products, as_of=AS_OF, days=7)


def daily_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_product_views(_clean(spark, data_dir).browsing)


def rolling_7day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.rolling_7day_views(_clean(spark, data_dir).browsing)


def sessionize_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.sessionize_views(_clean(spark, data_dir).browsing)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.session_summary(_clean(spark, data_dir).browsing)


def view_to_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return views.view_to_purchase_conversion(c.browsing, c.purchases)


def browse_to_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return views.browse_to_buy_funnel(c.browsing, c.purchases, c.products)


def viewed_not_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return views.viewed_not_bought(c.browsing, c.purchases, as_of=AS_OF, days=14, min_views=3)


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return journeys.purchase_journeys(c.purchases, c.browsing, days_before=7)


def separate_automated_views(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "automated-views")
    return automated_views.separate_automated_views(
        _clean(spark, data_dir).browsing, f"{root}/automated", f"{root}/kept"
    )


def category_viewers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    store = scratch_dir(spark, "daily-viewers")
    viewers.store_daily_viewers(c.tables.browsing, c.products, *VIEW_DAYS, store)
    return viewers.category_viewers(spark, store, *VIEW_DAYS)


def approx_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.approx_distinct_viewers(Tables(spark, data_dir).browsing)


def approx_top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.approx_top_viewed_products(_clean(spark, data_dir).browsing)


# Data quality


def _raw_main(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {name: t[name] for name in ("customers", "products", "purchases", "browsing")}


def conflicting_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_customer_ids(_clean(spark, data_dir).customers)


def conflicting_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_product_ids(_clean(spark, data_dir).products)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.orphan_references(t.customers, t.products, t.purchases, t.browsing)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(_raw_main(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_report(_raw_main(spark, data_dir))


def inconsistent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.inconsistent_values(t.customers, t.products, t.purchases, t.browsing)


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_customer_candidates(Tables(spark, data_dir).customers)


def city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_variants(Tables(spark, data_dir).customers)


# Landed files


def parse_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_customer_files(Tables(spark, data_dir).drop_lines)


def parse_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_product_files(Tables(spark, data_dir).drop_lines)


def parse_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_purchase_files(Tables(spark, data_dir).drop_lines)


def parse_browsing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_browsing_files(Tables(spark, data_dir).drop_lines)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Tables(spark, data_dir).drop_lines
    return landing.quarantine_bad_lines(lines, scratch_dir(spark, "quarantine"))


def incremental_purchase_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    store = scratch_dir(spark, "purchase-load")
    return landing.incremental_purchase_load(t.purchases, t.drop_lines, store)


def lifetime_value_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    store = scratch_dir(spark, "lifetime-value")
    return landing.lifetime_value_incremental(
        t.purchases, t.drop_lines, t.products, t.customers, store
    )


def pair_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    store = scratch_dir(spark, "pair-counts")
    return landing.pair_counts_incremental(t.purchases, t.drop_lines, store)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landing.customer_upsert(t.customers, t.drop_lines, scratch_dir(spark, "customers"))


def product_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landing.product_price_upsert(t.products, t.drop_lines, scratch_dir(spark, "catalog"))


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return landing.customer_history_scd2(t.drop_lines, scratch_dir(spark, "customer-history"))


# The batch job


# Streams over the view and purchase tables


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_dir(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_hourly_product_views_late(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = Tables(spark, data_dir).view_deliveries
    landed = scratch_dir(spark, "deliveries")
    return deliveries.run_delivered_product_views(delivered, landed, *_stream_dirs(spark, "delivered-views"))


def stream_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = stream_purchases.purchase_stream(spark, table_path(data_dir, "purchases"))
    catalog = cleaning.clean_products(Tables(spark, data_dir).products)
    return stream_purchases.run_running_revenue(lines, catalog, *_stream_dirs(spark, "revenue"))


# The co-purchase graph


def co_purchase_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.co_purchase_pagerank(_clean(spark, data_dir).purchases)


def co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.co_purchase_components(_clean(spark, data_dir).purchases)


# Learned models


def kmeans_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return models.kmeans_customer_segments(c.purchases, c.products, as_of=AS_OF, k=5)


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.als_recommendations(_clean(spark, data_dir).purchases, top_n=10)


def future_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customer_value.future_customer_value(c.purchases, c.products, as_of=dt.date(2026, 10, 2), horizon_days=90)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return models.category_demand_forecast(c.purchases, c.products, horizon_days=14)


def category_demand_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return models.category_demand_forecast_accuracy(c.purchases, c.products, last=dt.date(2026, 12, 17))


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return models.purchase_propensity_model(c.browsing, c.purchases, c.products, as_of=AS_OF)


def purchase_propensity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return models.purchase_propensity_auc(
        c.browsing, c.purchases, c.products, BACKTEST_CUTOFF, dt.date.fromisoformat(AS_OF)
    )


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.top_products_by_city(c.customers, c.purchases, c.products, top_n=10)


def category_revenue_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return customers.category_revenue_share_by_city(c.customers, c.purchases, c.products)
