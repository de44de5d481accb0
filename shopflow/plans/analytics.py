"""Batch analytics jobs over a folder of star tables.

Each function takes a session and the folder holding the tables, cleans the
inputs it needs (current sale lines, unique returns, current customers) and
returns the lazy result of one operator.  Nothing runs until the caller
acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import approx as AP
from shopflow.operators import baskets as B
from shopflow.operators import current as C
from shopflow.operators import customers as CU
from shopflow.operators import history as H
from shopflow.operators import kpis as K
from shopflow.operators import models as MD
from shopflow.operators import products as P
from shopflow.operators import profiling as PR
from shopflow.operators import quality as Q
from shopflow.operators import returns as R
from shopflow.operators import star as S
from shopflow.operators import trends as T
from shopflow.session import ship_package
from shopflow.sources.tables import INPUT_TABLES, read_table


def sales(spark: SparkSession, root: str) -> DataFrame:
    return C.current_sales(read_table(spark, root, "fact_sales"))


def returns(spark: SparkSession, root: str) -> DataFrame:
    return C.unique_returns(read_table(spark, root, "fact_returns"))


def customers(spark: SparkSession, root: str) -> DataFrame:
    return C.current_customers(read_table(spark, root, "dim_customer"))


def categories(spark: SparkSession, root: str) -> DataFrame:
    return C.product_categories(read_table(spark, root, "dim_product"))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return K.daily_kpis(sales(spark, root), returns(spark, root))


def store_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return K.store_daily_kpis(sales(spark, root), returns(spark, root))


def sales_rollup_region(spark: SparkSession, root: str) -> DataFrame:
    return K.sales_rollup_region(sales(spark, root), read_table(spark, root, "dim_store"))


def category_month_cube(spark: SparkSession, root: str) -> DataFrame:
    return K.category_month_cube(sales(spark, root), categories(spark, root))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return K.weekday_hour_heatmap(sales(spark, root))


def channel_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_mix_monthly(sales(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return K.basket_size_distribution(sales(spark, root))


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.sales_trend(sales(spark, root))


def sales_trend_weekly_store(spark: SparkSession, root: str) -> DataFrame:
    return T.sales_trend_weekly_store(sales(spark, root))


def yoy_growth_store(spark: SparkSession, root: str) -> DataFrame:
    return T.yoy_growth_store(sales(spark, root))


def calendar_gap_check(spark: SparkSession, root: str) -> DataFrame:
    return T.calendar_gap_check(sales(spark, root), read_table(spark, root, "dim_date"))


def customer_insights(spark: SparkSession, root: str) -> DataFrame:
    return CU.customer_insights(sales(spark, root), customers(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return CU.rfm_scores(sales(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return CU.customer_cohort_retention(sales(spark, root))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return CU.new_vs_returning_customers(sales(spark, root))


def customer_first_store(spark: SparkSession, root: str) -> DataFrame:
    return CU.customer_first_store(sales(spark, root))


def segment_revenue_at_sale(spark: SparkSession, root: str) -> DataFrame:
    return H.segment_revenue_at_sale(sales(spark, root), read_table(spark, root, "dim_customer"))


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    return H.report_restatements(read_table(spark, root, "fact_sales"))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return H.revenue_change_drivers(sales(spark, root), categories(spark, root))


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    return CU.customer_identity_resolution(customers(spark, root))


def product_insights(spark: SparkSession, root: str) -> DataFrame:
    return P.product_insights(sales(spark, root), read_table(spark, root, "dim_product"))


def product_abc_class(spark: SparkSession, root: str) -> DataFrame:
    return P.product_abc_class(sales(spark, root))


def top_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    return P.top_products_per_store(sales(spark, root))


def store_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    return P.store_rank_in_region(sales(spark, root), read_table(spark, root, "dim_store"))


def gross_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    return P.gross_margin_by_category(sales(spark, root), read_table(spark, root, "dim_product"))


def price_deviation_check(spark: SparkSession, root: str) -> DataFrame:
    return P.price_deviation_check(sales(spark, root), read_table(spark, root, "dim_product"))


def returns_analysis(spark: SparkSession, root: str) -> DataFrame:
    return R.returns_analysis(sales(spark, root), returns(spark, root), categories(spark, root))


def refund_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return R.refund_anomalies(sales(spark, root), returns(spark, root))


def time_to_return_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.time_to_return_distribution(sales(spark, root), returns(spark, root))


def return_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return R.return_reason_summary(returns(spark, root))


def discount_band_analysis(spark: SparkSession, root: str) -> DataFrame:
    return R.discount_band_analysis(sales(spark, root), returns(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    def t(name):
        return read_table(spark, root, name)

    return Q.duplicate_rows_report([
        ("fact_sales", t("fact_sales"), ["order_id", "line_no"]),
        ("fact_returns", t("fact_returns"), ["return_id"]),
        ("dim_customer", t("dim_customer"), ["customer_id"]),
        ("fetch_results", t("fetch_results"), ["run_ts", "source_order"]),
    ])


def referential_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    def t(name):
        return read_table(spark, root, name)

    dims = {"customer_id": t("dim_customer"), "product_id": t("dim_product"),
            "store_id": t("dim_store"), "date_key": t("dim_date")}
    return Q.referential_integrity_check(t("fact_sales"), t("fact_returns"), dims)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_arrival_report(read_table(spark, root, "fact_sales"))


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return PR.shapes({n: read_table(spark, root, n) for n in INPUT_TABLES})


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.profiles({n: read_table(spark, root, n) for n in INPUT_TABLES})


def star_enrich(spark: SparkSession, root: str) -> DataFrame:
    return S.star_enrich(sales(spark, root), customers(spark, root),
                         read_table(spark, root, "dim_product"), read_table(spark, root, "dim_store"),
                         read_table(spark, root, "dim_date"))


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_distinct_customers_monthly(sales(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_order_value_quantiles(sales(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_top_products(sales(spark, root))


def sample_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    return AP.sample_sales_by_store(sales(spark, root))


def market_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return B.market_basket_pairs(sales(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return B.frequent_itemsets(sales(spark, root))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return B.association_rules(B.frequent_itemsets(sales(spark, root)))


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return MD.customer_segments_kmeans(sales(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return MD.demand_forecast(sales(spark, root), categories(spark, root))


def return_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return MD.return_risk_model(sales(spark, root), returns(spark, root),
                                read_table(spark, root, "dim_product"), read_table(spark, root, "dim_store"))
