"""Changes between successive full copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import cut_lineage


def snapshot_changes(records: DataFrame, keys: list[str], snapshot: str = "run_id", version: str = "record_no") -> DataFrame:
    """What each snapshot inserts, updates or deletes against the one before.

    ``records`` holds every snapshot as a full copy, in the order of
    ``snapshot``.  Records with a NULL in ``keys`` are left out; of records of a
    snapshot with one key, that with the highest ``version`` counts.  The first
    snapshot inserts all its keys.  Returns ``record_key`` (the keys joined by
    '-'), the snapshot, ``change`` ('inserted', 'updated', 'deleted') and the
    other columns, which hold the new values, or for a deleted record only its
    keys.

    Records are shuffled once, by key, so that all snapshots of a key lie
    together.  There, each record is compared with the one before it; a key that
    the following snapshot does not have is deleted by it.
    """
    values = [c for c in records.columns if c not in (snapshot, version)]
    usable = records.dropna(subset=keys)
    order = Window.orderBy(snapshot)  # one row per snapshot
    # Stored first, so that its size is known before the records would be shuffled to be joined with it.
    following = cut_lineage(usable.select(snapshot).distinct().withColumn("next", F.lead(snapshot).over(order)))
    latest = (usable.repartition(*keys).groupBy(snapshot, *keys)
              .agg(F.max_by(F.struct(*values), version).alias("new")).join(following, snapshot))
    history = Window.partitionBy(*keys).orderBy(snapshot)
    before = F.lag(F.struct("next", "new")).over(history)
    versions = latest.select(snapshot, "next", *keys, "new", before.alias("before"),
                             F.lead(snapshot).over(history).alias("seen_next"))
    old = F.when(F.col("before.next") == F.col(snapshot), F.col("before.new"))
    nothing = F.lit(None).cast(latest.schema["new"].dataType)
    written = F.when(~F.col("new").eqNullSafe(old), F.struct(
        F.col(snapshot).alias(snapshot), F.when(old.isNull(), "inserted").otherwise("updated").alias("change"), "new"))
    deleted = F.when(F.col("next").isNotNull() & ~F.col("next").eqNullSafe(F.col("seen_next")), F.struct(
        F.col("next").alias(snapshot), F.lit("deleted").alias("change"), nothing.alias("new")))
    changes = versions.select(*keys, F.explode(F.array_compact(F.array(written, deleted))).alias("of"))
    return changes.select(
        F.concat_ws("-", *[F.col(k).cast("string") for k in keys]).alias("record_key"), f"of.{snapshot}",
        "of.change", *keys, *[F.col("of.new").getField(c).alias(c) for c in values if c not in keys])
