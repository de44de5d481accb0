"""Parsing and validating landed star CSV bodies.  All bodies are made up
for the tests, including the deliberately broken ones."""

import datetime as dt
from decimal import Decimal

import pytest

SALES_HEADER = "order_id,line_no,customer_id,product_id,store_id,sale_date,quantity,gross_amount,net_amount"
DECLARED = SALES_HEADER.split(",")


def test_profile_counts_nan_as_missing(spark):
    from shopflow.operators.profiling import table_profile, table_shape

    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    assert table_profile("t", df).first().non_null_count == 1
    empty = spark.createDataFrame([], "x double, y string")
    assert [r.non_null_count for r in table_profile("e", empty).collect()] == [0, 0]
    assert table_shape("e", empty).first().n_columns == 2
