"""Tables stored by fetch run: a folder ``run_id=<id>`` for each run, most of them with a few rows.

Spark's own writer takes tens of milliseconds for each file that it opens, which
with many thousand runs is nearly all the time of a job.  So Spark gathers and
sorts the rows by run, and each task writes its runs' Parquet files with Arrow.
A file has a fixed name and is moved into place when it is complete, so writing a
run again replaces its rows.

Spark's file source also takes tens of milliseconds to list a folder, and several
to open a file.  So tasks list the folders and read the files with Arrow, too.

Tables that only keep book of the runs have a few short rows for each.  They are
stored by month, so their files do not grow in number with the runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from shopflow.session import cut_lineage, ship_package
from shopflow.sources.curated import path_exists, write_partitions
from shopflow.sources.landing import filesystem

RECORDS_PER_FILE = 1_000_000
WRITTEN = "run_id string, n_bytes long"
#: Rows that are handed to Spark together, from however many files.
ROWS_AT_ONCE = 10_000


def part_of(record_no: str = "record_no") -> Column:
    """File of a run that a record goes to, so that a very large run is work for several tasks."""
    return F.floor(F.col(record_no) / RECORDS_PER_FILE)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, str], pa.RecordBatch]]:
    """Stretches of rows that go to one file (``run_id``, ``_file``) of batches sorted by it."""
    for batch in batches:
        runs, files = batch["run_id"], batch["_file"]
        rows, start = batch.drop_columns(["run_id", "_file"]), 0
        for end in sorted({end for names in (runs, files) for end in pc.run_end_encode(names).run_ends.to_pylist()}):
            yield (runs[start].as_py(), files[start].as_py()), rows.slice(start, end - start)
            start = end


def _write_files(path: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(path)
        done: list[tuple[str, int]] = []
        current = writer = None

        def finish() -> None:
            writer.close()
            done.append((current[0], sink.tell()))
            sink.close()
            files.move(hidden, f"{folder}/{current[1]}")

        for file, rows in _pieces(batches):
            if file != current:
                if writer:
                    finish()
                current, folder = file, f"{base}/run_id={file[0]}"
                hidden = f"{folder}/.{uuid.uuid4().hex}.writing"
                files.create_dir(folder, recursive=True)
                sink = files.open_output_stream(hidden)
                writer = pq.ParquetWriter(sink, rows.schema, store_schema=False)
            writer.write_batch(rows)
        if writer:
            finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array([run for run, _ in done], pa.string()), pa.array([size for _, size in done], pa.int64())],
            ["run_id", "n_bytes"])
    return write


def _list_runs(path: str):
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(path)
        for _ in batches:
            found = [f.base_name for f in files.get_file_info(FileSelector(base))]
            runs = [name.removeprefix("run_id=") for name in found if name.startswith("run_id=")]
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.string())], ["run_id"])
    return names


def _list_files(path: str):
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(path)
        for batch in batches:
            found = [(run, f.base_name) for run in batch["run_id"].to_pylist()
                     for f in files.get_file_info(FileSelector(f"{base}/run_id={run}", allow_not_found=True))
                     if f.base_name.startswith("rows-") and f.extension == "parquet"]
            yield pa.RecordBatch.from_arrays([pa.array([run for run, _ in found], pa.string()),
                                              pa.array([name for _, name in found], pa.string())], ["run_id", "_file"])
    return names


def _read_files(path: str, schema: pa.Schema):
    def with_run(rows: pa.RecordBatch, run: str) -> pa.RecordBatch:
        """The columns of ``schema``; those that the file does not have are NULL."""
        return pa.RecordBatch.from_arrays([
            pa.repeat(pa.scalar(run, column.type), len(rows)) if column.name == "run_id"
            else rows[column.name].cast(column.type) if column.name in rows.schema.names
            else pa.nulls(len(rows), column.type) for column in schema], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(path)
        some, size = [], 0
        for batch in batches:
            for run, name in zip(batch["run_id"].to_pylist(), batch["_file"].to_pylist()):
                with files.open_input_file(f"{base}/run_id={run}/{name}") as source:
                    for rows in pq.ParquetFile(source).iter_batches(ROWS_AT_ONCE, use_threads=False):
                        some.append(with_run(rows, run))
                        size += len(rows)
                        if size >= ROWS_AT_ONCE:
                            yield pa.concat_batches(some)
                            some, size = [], 0
        if some:
            yield pa.concat_batches(some)
    return read


def _tasks(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def _stored_files(spark: SparkSession, path: str, runs: DataFrame | None = None) -> DataFrame:
    """``run_id`` and ``_file`` of every stored file, or of those of ``runs``."""
    names = spark.range(1, numPartitions=1).mapInArrow(_list_runs(path), "run_id string") if runs is None else \
        runs.select("run_id").distinct()
    return names.repartition(_tasks(spark), "run_id").mapInArrow(_list_files(path), "run_id string, _file string")


def write_by_run(df: DataFrame, path: str, runs: DataFrame | None = None, part: Column | None = None) -> DataFrame:
    """Replace the stored rows of the runs (``run_id``) present in ``df``, keep those of all others.

    ``runs`` (column ``run_id``) names every run that ``df`` speaks for: one
    that has stored rows but none in ``df`` any more is emptied, by a row
    without values that takes their place and that ``read_by_run`` leaves out.
    ``part`` numbers the files that a large run is split into; it needs ``runs``.
    Returns ``run_id`` and ``n_bytes`` of every file written."""
    spark = df.sparkSession
    ship_package(spark)
    number = F.lit(0) if part is None else part
    rows = df.withColumn("_file", F.format_string("rows-%05d.parquet", number.cast("int")))
    if runs is not None and path_exists(spark, path):
        emptied = _stored_files(spark, path, runs).join(rows.select("run_id", "_file"), ["run_id", "_file"], "left_anti")
        rows = rows.unionByName(cut_lineage(emptied), allowMissingColumns=True)
    gathered = rows.repartition(_tasks(spark), "run_id", "_file").sortWithinPartitions("run_id", "_file")
    return cut_lineage(gathered.mapInArrow(_write_files(path), WRITTEN))


def read_by_run(spark: SparkSession, path: str, schema: StructType, runs: DataFrame | None = None) -> DataFrame:
    """What ``write_by_run`` stored; empty, with the same columns, if no run had any rows.

    With ``runs`` (column ``run_id``), only their files are listed and read.
    The first column beside ``run_id`` is a key, which is never NULL."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    ship_package(spark)
    key = next(name for name in schema.names if name != "run_id")
    files = _stored_files(spark, path, runs).repartition(_tasks(spark), "run_id", "_file")
    nullable = StructType([StructField(column.name, column.dataType) for column in schema])
    return files.mapInArrow(_read_files(path, to_arrow_schema(nullable)), nullable).where(F.col(key).isNotNull())


def write_by_month(df: DataFrame, path: str) -> None:
    """Replace the stored rows of the runs (``run_id``) present in ``df``; only months with such runs are rewritten."""
    spark = df.sparkSession
    rows = df.withColumn("month", F.substring("run_id", 1, 7))
    if path_exists(spark, path):
        rows = cut_lineage(rows)
        kept = (spark.read.schema(rows.schema).parquet(path)
                .join(rows.select("month").distinct(), "month", "left_semi")
                .join(rows.select("run_id").distinct(), "run_id", "left_anti"))
        rows = cut_lineage(rows.unionByName(kept))
    write_partitions(rows, path, "month", cluster=True)


def read_by_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``write_by_month`` stored; empty, with the same columns, if there is nothing yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(StructType([*schema, StructField("month", StringType())])).parquet(path).drop("month")
