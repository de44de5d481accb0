"""Shape and column profile of any table.

The profile counts non-null values of all columns in a single aggregate
(one scan, partial counts per partition), then turns the one-row result
into one row per column with ``inline``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """Stored rows (repeats included) and top-level columns of a table."""
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _present(df: DataFrame, field) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.count(F.when(~F.isnan(c), c))
    return F.count(c)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Position (from 0), name, Spark type and non-null count (NaN counts as
    missing) of every column."""
    fields = df.schema.fields
    counts = df.agg(*[_present(df, f).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null_count"))
        for i, f in enumerate(fields)])
    return counts.select(F.lit(name).alias("table_name"), F.inline(entries))


def shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_shape(n, df) for n, df in tables.items()])


def profiles(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_profile(n, df) for n, df in tables.items()])
