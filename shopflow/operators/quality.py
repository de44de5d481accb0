"""Data-quality checks over the raw feeds: repeated rows and versions,
dangling references, per-row validation with reasons, and late arrivals.

Checks aggregate per key value before joining a dimension, so a hot key is
one row on the join side rather than a third of the fact table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import cut_lineage


def duplicate_profile(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Stored rows, distinct rows, repeats, distinct keys and keys with more
    than one distinct row, for one table and its natural key."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"),
                                      F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_versions") > 1).alias("keys_with_versions"),
    ).select("table_name", "n_rows", "distinct_rows",
             (F.col("n_rows") - F.col("distinct_rows")).alias("repeated_rows"),
             "distinct_keys", "keys_with_versions")


def duplicate_rows_report(tables: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """``duplicate_profile`` of each ``(name, table, key)``, one row each."""
    return reduce(DataFrame.unionByName, [duplicate_profile(n, df, k) for n, df, k in tables])


def reference_check(fact_name: str, fact: DataFrame, key: list[str], target: DataFrame,
                    target_key: list[str] | None = None) -> DataFrame:
    """NULL and dangling references of ``fact[key]`` into ``target``.

    ``fact`` should already hold distinct rows.  Rows are first counted per
    key value; the distinct values are then looked up in ``target`` with a
    semi-join, which needs no distinct pass over a large target (such as
    all sale lines) and lets Spark pre-filter it with a runtime Bloom
    filter built from the (smaller) set of referenced values.
    """
    target_key = target_key or key
    per_value = fact.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    target_keys = target.select(*[F.col(t).alias(k) for t, k in zip(target_key, key)])
    known = per_value.select(*key).join(target_keys, key, "left_semi").withColumn("_known", F.lit(True))
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    j = per_value.join(known, key, "left")
    dangling = ~has_null & F.col("_known").isNull()
    return j.agg(
        F.lit(fact_name).alias("fact_table"), F.lit(",".join(key)).alias("key_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(has_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(dangling).alias("unmatched_keys"))


def single_key_checks(fact_name: str, fact: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``reference_check`` for several single-column keys of one fact with
    one scan: grouping sets count the fact's rows per value of every key at
    once, and the (checkpointed) counts then meet each target's keys."""
    keys = list(targets)
    counts = cut_lineage(
        fact.groupingSets([[k] for k in keys], *keys)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.grouping(k).alias(f"_g_{k}") for k in keys]))
    checks = []
    for k in keys:
        per_value = counts.where(F.col(f"_g_{k}") == 0).select(k, "_n")
        known = targets[k].select(k).distinct().withColumn("_known", F.lit(True))
        j = per_value.join(known, k, "left")
        dangling = F.col(k).isNotNull() & F.col("_known").isNull()
        checks.append(j.agg(
            F.lit(fact_name).alias("fact_table"), F.lit(k).alias("key_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
            F.count_if(dangling).alias("unmatched_keys")))
    return reduce(DataFrame.unionByName, checks)


def referential_integrity_check(fact_sales: DataFrame, fact_returns: DataFrame,
                                dims: dict[str, DataFrame]) -> DataFrame:
    """Reference checks of both facts against the four dimensions, and of
    returns against sale lines.  ``dims`` maps dimension key to its table."""
    sales, rets = fact_sales.distinct(), fact_returns.distinct()
    keys = ("customer_id", "product_id", "store_id", "date_key")
    checks = [single_key_checks(name, fact, {k: dims[k] for k in keys})
              for name, fact in (("fact_sales", sales), ("fact_returns", rets))]
    checks.append(reference_check("fact_returns", rets, ["order_id", "line_no"], fact_sales))
    return reduce(DataFrame.unionByName, checks)


QUARANTINE_RULES = ("bad_quantity", "missing_price", "amount_mismatch", "unknown_product",
                    "unknown_customer", "unknown_store", "date_mismatch")


def validate_sales(fact_sales: DataFrame, products: DataFrame, customers: DataFrame,
                   stores: DataFrame) -> DataFrame:
    """Every distinct delivered sale row with ``valid`` and the list of rules
    it fails (in the order of ``QUARANTINE_RULES``)."""
    rows = fact_sales.distinct()

    def known(df, key, flag):
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    j = (rows.join(known(products, "product_id", "_p"), "product_id", "left")
         .join(known(customers, "customer_id", "_c"), "customer_id", "left")
         .join(known(stores, "store_id", "_s"), "store_id", "left"))
    gross_off = F.col("unit_price").isNotNull() & (F.col("gross_amount") != F.col("quantity") * F.col("unit_price"))
    net_off = F.col("net_amount") != F.col("gross_amount") * (F.lit(1) - F.coalesce(F.col("discount"), F.lit(0)))
    date_off = F.col("date_key") != F.date_format("sale_ts", "yyyyMMdd").cast("int")
    reasons = F.array_compact(F.array(
        F.when(F.col("quantity") <= 0, F.lit("bad_quantity")),
        F.when(F.col("unit_price").isNull(), F.lit("missing_price")),
        F.when(F.coalesce(gross_off, F.lit(False)) | F.coalesce(net_off, F.lit(False)), F.lit("amount_mismatch")),
        F.when(F.col("_p").isNull(), F.lit("unknown_product")),
        F.when(F.col("customer_id").isNotNull() & F.col("_c").isNull(), F.lit("unknown_customer")),
        F.when(F.col("_s").isNull(), F.lit("unknown_store")),
        F.when(F.coalesce(date_off, F.lit(True)), F.lit("date_mismatch"))))
    return (j.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
            .drop("_p", "_c", "_s"))


def late_arrival_report(fact_sales: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per sale day: rows, rows loaded more than ``late_hours`` after the
    sale, rows loaded before it, and the largest delay in hours."""
    rows = fact_sales.distinct()
    delay_h = F.timestamp_diff("MICROSECOND", F.col("sale_ts"), F.col("loaded_at")) / F.lit(3_600_000_000.0)
    return (rows.select(F.to_date("sale_ts").alias("sale_date"), delay_h.alias("_d"))
            .groupBy("sale_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_d") > late_hours).alias("late_rows"),
                 F.count_if(F.col("_d") < 0).alias("early_rows"),
                 F.max("_d").alias("max_delay_hours")))
