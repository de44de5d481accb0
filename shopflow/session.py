"""Spark session defaults and the shared storage locations jobs write to.

Jobs that persist tables (landed files, migrated Parquet, curated tables,
stream checkpoints) write below one *output root*.  On a cluster that root
must be shared storage, so it is taken from the session:

* ``spark.shopflow.output.dir`` when set, else
* ``spark.sql.warehouse.dir`` (the cluster's shared warehouse).

Lineage is cut with reliable ``checkpoint()`` into the folder named by
``spark.checkpoint.dir``; when a session has none (local tests), one is set
below the output root.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.shopflow.output.dir"


def build_session(master: str = "local[*]", app_name: str = "shopflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    AQE re-plans joins and coalesces small shuffles at run time, and its skew
    handling splits a hot store or customer partition.  Time zone is pinned
    to UTC so that ``timestamp_ntz`` arithmetic and dates never depend on the
    machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Operators that run Python on executors (Arrow UDFs, ``mapInPandas``) need
    it.  A cluster deployment normally passes the package with
    ``--py-files``; otherwise the driver's copy is zipped into the shared
    output root (named by its content digest, so every session reuses one
    archive) and handed to ``addPyFile``, once per session.
    """
    sc = spark.sparkContext
    if getattr(sc, "_shopflow_shipped", False):
        return
    import io
    import zipfile

    import shopflow

    pkg_dir = os.path.dirname(os.path.abspath(shopflow.__file__))
    base = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for dirpath, dirnames, files in sorted(os.walk(pkg_dir)):
            dirnames.sort()
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    info = zipfile.ZipInfo(os.path.relpath(full, base), date_time=(2020, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    target = f"{output_root(spark)}/shopflow/_pyfiles/shopflow-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    from pyarrow import fs as pafs

    if "://" in target:
        filesystem, path = pafs.FileSystem.from_uri(target)
    else:
        filesystem, path = pafs.LocalFileSystem(), target
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        tmp = f"{path}.{os.getpid()}.tmp"
        with filesystem.open_output_stream(tmp) as out:
            out.write(data)
        filesystem.move(tmp, path)
    sc.addPyFile(target)
    sc._shopflow_shipped = True


def output_root(spark: SparkSession) -> str:
    """Root folder below which jobs write their tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def dataset_dir(spark: SparkSession, input_root: str, job: str) -> str:
    """Folder for one job's outputs over one input folder.

    Outputs of different inputs must never mix (a curated table built from
    one set of exports is not a valid base for another), so the folder is
    keyed by a short digest of the input location.
    """
    where = input_root if "://" in input_root else os.path.abspath(input_root)
    tag = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/shopflow/{tag}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set below the output root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/shopflow/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used before overwriting a table the plan also reads, and to stop long
    iterative lineages.  Reliable checkpoints survive executor loss, unlike
    cached or locally checkpointed data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
