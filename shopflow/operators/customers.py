"""Customer analyses: spend per customer, RFM scores, cohorts, new versus
returning buyers, first store, SCD2 history and e-mail identity groups.

Everything is grouped by ``customer_id`` (or by month) first; the customer
dimension joins the aggregate, never the sale lines.  Guest sales (NULL
``customer_id``) are excluded wherever a row per customer is produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import channel_key, month_start, norm_text, safe_ratio
from shopflow.functions.ranking import count_above, count_below
from shopflow.operators import measures as M
from shopflow.session import cut_lineage


def customer_insights(sales: DataFrame, customers: DataFrame, top_n: int | None = None) -> DataFrame:
    """Orders, units, revenue, average order value, first and last sale per
    buying customer, with name and segment of the current customer row
    (NULL for ids missing from the dimension).  With ``top_n``, only the
    ``top_n`` customers by revenue (ties by id), planned as a top-k."""
    agg = (sales.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(M.n_orders(), M.units(), M.revenue(),
                F.min("sale_ts").alias("first_sale"), F.max("sale_ts").alias("last_sale")))
    if top_n is not None:
        agg = agg.orderBy(F.col("revenue").desc(), F.col("customer_id")).limit(top_n)
    attrs = customers.select("customer_id", "customer_name", "segment")
    return (agg.join(attrs, "customer_id", "left")
            .withColumn("avg_order_value", safe_ratio("revenue", "n_orders"))
            .select("customer_id", "customer_name", "segment", "n_orders", "units", "revenue",
                    "avg_order_value", "first_sale", "last_sale"))


def rfm_features(sales: DataFrame) -> DataFrame:
    """recency_days (to the latest sale day overall), frequency (orders) and
    monetary (revenue) per buying customer.

    Guests are aggregated as one extra group so that the latest sale day
    overall comes from the same (checkpointed) aggregate as the features."""
    per_customer = cut_lineage(
        sales.groupBy("customer_id")
        .agg(F.max(F.to_date("sale_ts")).alias("_last"),
             F.countDistinct("order_id").alias("frequency"),
             M.revenue().alias("monetary")))
    ref_date = per_customer.agg(F.max("_last")).scalar()
    return (per_customer.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.datediff(ref_date, F.col("_last")).cast("int").alias("recency_days"),
                    "frequency", "monetary"))


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Quintile-style scores 1..5: a customer's score is 1 + floor(5 * a / n)
    where a counts customers with a worse value (longer recency, fewer
    orders, less revenue); ties share a score.  The per-customer features
    come from a checkpoint, since the three exact ranks each pass over them."""
    feats = rfm_features(sales)
    n = feats.agg(F.count(F.lit(1))).scalar()
    scored = count_above(feats, "recency_days", "_a_r")
    scored = count_below(scored, "frequency", "_a_f")
    scored = count_below(scored, "monetary", "_a_m")

    def score(a):
        return (F.floor(F.col(a) * 5 / n) + 1).cast("int")

    return (scored.select("customer_id", "recency_days", "frequency", "monetary",
                          score("_a_r").alias("r_score"), score("_a_f").alias("f_score"),
                          score("_a_m").alias("m_score"))
            .withColumn("rfm", F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")))


def customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, month) with the month's orders, guests (NULL
    customer) included as one group, checkpointed: the cohort, activity and
    axis of the customer-month reports all come from this one aggregate."""
    return cut_lineage(sales.select("customer_id", month_start("sale_ts").alias("period"), "order_id")
                       .groupBy("customer_id", "period").agg(F.countDistinct("order_id").alias("orders")))


def _first_months(months: DataFrame) -> DataFrame:
    return (months.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.min("period").alias("cohort")))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers buying again in each
    later month, up to the month of the latest sale."""
    months = customer_months(sales)
    last_month = months.agg(F.max("period")).scalar()
    first = _first_months(months)
    active = (months.where(F.col("customer_id").isNotNull()).join(first, "customer_id")
              .select("cohort", F.months_between("period", "cohort").cast("int").alias("month_offset"),
                      "customer_id")
              .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    axis = sizes.select("cohort", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, F.col("cohort")).cast("int"))).alias("month_offset"))
    return (axis.join(active, ["cohort", "month_offset"], "left")
            .select("cohort", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
                    F.coalesce("active_customers", F.lit(0).cast("bigint")).alias("active_customers"))
            .withColumn("retention", safe_ratio("active_customers", "cohort_size")))


def new_vs_returning_customers(sales: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time, customers who bought
    in an earlier month, and orders of guests."""
    months = customer_months(sales)
    first = _first_months(months)
    buyers = (months.where(F.col("customer_id").isNotNull()).join(first, "customer_id")
              .groupBy("period")
              .agg(F.count_if(F.col("cohort") == F.col("period")).alias("new_customers"),
                   F.count_if(F.col("cohort") < F.col("period")).alias("returning_customers")))
    guests = (months.where(F.col("customer_id").isNull())
              .select("period", F.col("orders").alias("guest_orders")))
    axis = (months.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("period")))
    zero = F.lit(0).cast("bigint")
    return (axis.join(buyers, "period", "left").join(guests, "period", "left")
            .select("period", F.coalesce("new_customers", zero).alias("new_customers"),
                    F.coalesce("returning_customers", zero).alias("returning_customers"),
                    F.coalesce("guest_orders", zero).alias("guest_orders")))


def customer_first_store(sales: DataFrame) -> DataFrame:
    """Store, channel, order and time of each customer's first purchase
    (earliest ``sale_ts``, then smallest ``order_id``).

    Lines are first reduced to one row per customer and order.  A line may
    miss its channel; the order's channel is the known one with the smallest
    ``line_no`` of all its lines, whoever they are sold to, and 'unknown' only
    when no line has one.
    """
    key = channel_key("channel")
    channels = (sales.where(key != "unknown").groupBy(F.col("order_id").alias("first_order_id"))
                .agg(F.min_by(key, "line_no").alias("channel")))
    orders = (sales.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "order_id")
              .agg(F.min(F.struct("sale_ts", "line_no", "store_id")).alias("l")))
    first = orders.groupBy("customer_id").agg(
        F.min(F.struct(F.col("l.sale_ts").alias("sale_ts"), "order_id",
                       F.col("l.store_id").alias("store_id"))).alias("f"))
    return (first.withColumn("first_order_id", F.col("f.order_id")).join(channels, "first_order_id", "left")
            .select("customer_id", "first_order_id", F.col("f.store_id").alias("first_store_id"),
                    F.col("f.sale_ts").alias("first_sale"),
                    F.coalesce("channel", F.lit("unknown")).alias("first_channel")))


def customer_scd2_history(dim_customer: DataFrame) -> DataFrame:
    """Type-2 history: one row per customer version with its validity."""
    versions = dim_customer.dropDuplicates(["customer_id", "updated_at"])
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "customer_id", F.row_number().over(w).cast("int").alias("version"),
        "customer_name", "email", "segment", "country", "city",
        F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"))


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """Customers sharing a normalised e-mail form one entity, identified by
    its smallest ``customer_id``; customers without an e-mail stand alone."""
    k = norm_text("email")
    keyed = customers.select("customer_id", F.when(k == "", None).otherwise(k).alias("email_key"))
    entities = (keyed.where(F.col("email_key").isNotNull()).groupBy("email_key")
                .agg(F.min("customer_id").alias("entity_id"), F.count(F.lit(1)).alias("entity_size")))
    return (keyed.join(entities, "email_key", "left")
            .select("customer_id", "email_key",
                    F.coalesce("entity_id", "customer_id").alias("entity_id"),
                    F.coalesce("entity_size", F.lit(1).cast("bigint")).alias("entity_size")))
