"""Only fetch runs that are new, or whose files changed, are migrated and reported."""

import datetime as dt
import os

import pytest

from shopflow.plans import streams
from shopflow.session import dataset_dir

LOG = ("run_ts timestamp_ntz, source_order int, url string, status_code int, body binary, "
       "transport_error string, elapsed_ms int")
# Made-up exports of one record each.
BODIES = {
    "dim_customer": b"customer_id,customer_name,email,segment,country,city,signup_date\n2,A,a@x.example,S,DE,B,2023-01-01\n",
    "dim_store": b"store_id,store_name,store_type,city,country,region,opened_date\n4,S,mall,B,DE,N,2020-01-01\n",
    "dim_date": b"date_key,full_date,year,quarter,month,day_of_week,is_weekend\n20240105,2024-01-05,2024,1,1,5,false\n",
    "dim_product": b"product_id,sku,product_name,brand,category,subcategory,unit_cost,list_price\n3,K,P,B,Toys,T,1.00,2.00\n",
    "fact_sales": b"order_id,line_no,customer_id,product_id,store_id,sale_date,quantity,gross_amount,net_amount\n"
                  b"1,1,2,3,4,2024-01-05,1,10.00,10.0000\n",
    "fact_returns": b"return_id,order_id,line_no,product_id,store_id,return_date,returned_quantity,refund_amount,reason\n"
                    b"9,1,1,3,4,2024-01-05,1,10.0000,late\n",
}


def write_runs(spark, folder, quantities):
    """One run per day; its sale has the given quantity."""
    rows = [(dt.datetime(2024, 1, 6 + day), order, f"https://shop.example/{table}.csv", 200,
             body.replace(b"2024-01-05,1,10.00", b"2024-01-05,%d,10.00" % quantity) if table == "fact_sales" else body,
             None, 5)
            for day, quantity in enumerate(quantities) for order, (table, body) in enumerate(BODIES.items(), 1)]
    spark.createDataFrame(rows, LOG).write.mode("overwrite").parquet(f"{folder}/fetch_results.parquet")


def files(folder):
    """Every data file below a folder with its time of writing."""
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_only_new_runs_are_reported(spark, scratch_dir):
    report = f"{dataset_dir(spark, scratch_dir, 'streams')}/run_reports/report"
    write_runs(spark, scratch_dir, [1, 2])
    assert streams.migrated_run_reports(spark, scratch_dir).select("run_id").distinct().count() == 2
    before = files(report)
    assert streams.migrated_run_reports(spark, scratch_dir).select("run_id").distinct().count() == 2
    assert files(report) == before
    write_runs(spark, scratch_dir, [1, 2, 3])
    assert streams.migrated_run_reports(spark, scratch_dir).select("run_id").distinct().count() == 3
    assert before.items() <= files(report).items()


def test_reports_read_only_the_runs_they_are_on(spark, scratch_dir):
    write_runs(spark, scratch_dir, [1])
    assert streams.migrated_run_reports(spark, scratch_dir).select("run_id").distinct().count() == 1
    for path in files(f"{dataset_dir(spark, scratch_dir, 'streams')}/run_reports/migrate/tables"):
        with open(path, "wb") as file:
            file.write(b"not Parquet: made up for this test")
    write_runs(spark, scratch_dir, [1, 2])
    assert streams.migrated_run_reports(spark, scratch_dir).select("run_id").distinct().count() == 2
