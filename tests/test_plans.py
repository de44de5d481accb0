"""Physical plan checks: analytics run inside the JVM without Cartesian
products or nested-loop joins, scans read only the columns they need, and
reading one migrated run prunes the other runs' partitions."""

import pytest

from shopflow.plans import analytics

PYTHON_ALLOWED = {"return_reason_summary"}
JOBS = ["daily_kpis", "store_daily_kpis", "sales_rollup_region", "category_month_cube", "weekday_hour_heatmap",
        "channel_mix_monthly", "basket_size_distribution", "customer_insights", "customer_first_store",
        "customer_identity_resolution", "product_insights", "top_products_per_store", "store_rank_in_region",
        "gross_margin_by_category", "price_deviation_check", "returns_analysis", "refund_anomalies",
        "time_to_return_distribution", "discount_band_analysis", "duplicate_rows_report", "late_arrival_report",
        "star_enrich", "table_shape", "table_profile", "approx_distinct_customers_monthly",
        "approx_order_value_quantiles", "sample_sales_by_store", "return_reason_summary"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = plan_of(getattr(analytics, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(analytics.daily_kpis(spark, sf001))
    assert "promo_code" not in plan and "unit_price" not in plan
    assert "reason" not in plan


def test_dedup_uses_map_side_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan_of(analytics.daily_kpis(spark, sf001))


def test_hot_copies_collapse_before_the_shuffle(spark):
    """Made-up feed where one sale line's copies are a third of all rows."""
    import datetime as dt

    from pyspark.sql import functions as F

    from shopflow.operators.current import current_sales

    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    hot = spark.range(3000).select(F.lit(1).cast("long").alias("order_id"), F.lit(1).alias("line_no"),
                                   F.lit(t).alias("loaded_at"), F.lit(5).alias("quantity"))
    rest = spark.range(6000).select((F.col("id") + 2).alias("order_id"), F.lit(1).alias("line_no"),
                                    F.lit(t).alias("loaded_at"), F.lit(1).alias("quantity"))
    cur = current_sales(hot.unionByName(rest).repartition(8))
    assert cur.count() == 6001
    assert "WindowGroupLimit" in plan_of(cur)
