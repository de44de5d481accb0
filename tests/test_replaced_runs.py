"""Runs whose log changes replace all that was stored of them; tables may be files or folders."""

import datetime as dt

from shopflow.operators.baskets import market_basket_pairs
from shopflow.plans import streams

LOG = ("run_ts timestamp_ntz, source_order int, url string, status_code int, body binary, "
       "transport_error string, elapsed_ms int")
SALES = (b"order_id,line_no,customer_id,product_id,store_id,sale_date,quantity,gross_amount,net_amount\n"
         b"1,1,2,3,4,2024-01-05,1,10.00,10.0000\n")


def write_log(spark, folder, status, body):
    # A made-up run of one request.
    row = (dt.datetime(2024, 1, 6), 1, "https://shop.example/fact_sales.csv", status, body, None, 5)
    spark.createDataFrame([row], LOG).write.mode("overwrite").parquet(f"{folder}/fetch_results.parquet")


def test_stream_reads_a_table_of_several_files(spark, sf0001, scratch_dir):
    sales = spark.read.parquet(f"{sf0001}/fact_sales.parquet")
    sales.repartition(3).write.parquet(f"{scratch_dir}/fact_sales.parquet")
    assert streams.stream_sales_dedup(spark, scratch_dir).count() == sales.distinct().count()


def test_pairs_of_large_equal_orders(spark):
    lines = spark.createDataFrame([(o, p) for o in range(3) for p in range(30)], "order_id long, product_id long")
    pairs = market_basket_pairs(lines).collect()
    assert len(pairs) == 435
    assert {(r.pair_orders, r.support, r.lift) for r in pairs} == {(3, 1.0, 1.0)}
