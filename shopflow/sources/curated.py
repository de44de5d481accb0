"""Curated Parquet tables maintained by merging batches of a feed.

Without a transactional table format the merge rewrites whole partitions:

1. the batch is reduced to its latest version per key, once, in the shared
   checkpoint folder;
2. the touched partitions are those the batch writes to plus those that
   already hold a version of one of its keys (a key-only semi-join, so a
   key whose partition value changed is removed from its old partition);
3. the rows of the touched partitions and the batch are merged, keeping the
   latest version per key (an equal version keeps the stored row);
4. the merged rows are checkpointed, too, which cuts the read of the table
   out of the lineage, and written back with dynamic partition overwrite.
   Untouched partitions are not rewritten, nor read but for their keys; a
   partition that its last key has left is emptied.

Applying a batch twice, or batches in any order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.session import cut_lineage


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), F.col("_src").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_src")


def write_partitions(df: DataFrame, path: str, part_col: str, cluster: bool = False) -> None:
    """Overwrite the ``part_col`` partitions present in ``df``, keep the
    rest.  ``cluster`` first gathers each partition's rows into one task (one
    file per partition), for small result tables."""
    if cluster:
        df = df.repartition(part_col)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))


def distinct_values(df: DataFrame, column: str) -> list:
    """The few values of a partition column, without NULL.  Compared with them, rather than joined, a stored
    table is read only in these partitions."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, keys: list[str],
                 version: str, part_col: str, stable_partitions: bool = False,
                 before: Callable[[DataFrame], None] | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` keeping, per key, the row
    with the greatest ``version``.  ``batch`` must carry ``part_col``.

    By default stored versions of the batch keys are looked up in every
    partition (a scan of the key columns only), so a key whose partition
    value changed between versions still leaves its old partition.  When the
    feed guarantees that a key never changes partition (a sale line never
    changes its sale month), ``stable_partitions`` skips that lookup and the
    merge reads only the partitions the batch writes to.

    ``before`` is called before anything is written, with the batch's latest
    rows and the stored versions of their keys."""
    cols = batch.columns
    incoming = cut_lineage(_latest(batch.withColumn("_src", F.lit(1)), keys, version))
    if not path_exists(spark, path):
        if before:
            before(incoming)
        write_partitions(incoming, path, part_col)
        return
    stored = spark.read.parquet(path).select(*cols)
    replaced = stored.join(incoming.select(*keys), keys, "left_semi").select(*cols)
    if before:
        before(incoming.unionByName(replaced))
    # One value per partition folder, such as a month.
    touched = distinct_values(incoming if stable_partitions else
                              incoming.select(part_col).union(replaced.select(part_col)), part_col)
    old = stored.where(F.col(part_col).isin(touched)).withColumn("_src", F.lit(0))
    merged = cut_lineage(_latest(old.unionByName(incoming.withColumn("_src", F.lit(1))), keys, version))
    replace_partitions(spark, merged, path, part_col, {str(value) for value in touched})


def read_curated(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def partition_values(spark: SparkSession, path: str, part_col: str) -> set[str]:
    """Values of ``part_col`` that have a partition folder under ``path``."""
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{part_col}="
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return {n[len(prefix):] for n in names if n.startswith(prefix)}


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, part_col: str,
                       replaced: set[str]) -> None:
    """Make the partitions ``replaced`` of the table at ``path`` hold exactly
    the rows of ``df`` (which must only hold rows of those partitions).

    Partitions with rows are written with dynamic overwrite; a replaced
    partition for which ``df`` has no row is overwritten with an empty
    Parquet file, so stale rows of an earlier write never survive."""
    write_partitions(df, path, part_col)
    present = {r[0] for r in df.select(part_col).distinct().collect()}
    stale = (partition_values(spark, path, part_col) & set(replaced)) - {str(v) for v in present}
    empty = spark.createDataFrame([], df.drop(part_col).schema)
    for value in sorted(stale):
        empty.write.mode("overwrite").parquet(f"{path}/{part_col}={value}")
