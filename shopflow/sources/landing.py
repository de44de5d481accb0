"""Executor-side landing of fetched bodies as files, byte for byte.

Spark has no writer for raw files, so each partition writes its bodies with
``pyarrow.fs`` (local disk, HDFS, S3, GCS, ... by URI).  A body goes first to
a hidden temporary name in the target folder and is then moved into place,
so readers never see a partial file and a retried task simply writes the
same bytes again.  Files land at ``<root>/run_id=<run_id>/<file_name>``,
which ``spark.read.format("binaryFile")`` reads back with ``run_id`` as a
partition column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

LANDED_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("file_name", StringType()),
    StructField("path", StringType()),
    StructField("written_bytes", LongType()),
])


def filesystem(root: str):
    """File system and path of a URI, or of a local path."""
    from pyarrow import fs as pafs

    if "://" in root:
        # Only scheme and host choose the file system; '#', '?' and '%' are ordinary in names.
        scheme, _, rest = root.partition("://")
        host, _, path = rest.partition("/")
        found, base = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
        return found, f"{base.rstrip('/')}/{path}"
    return pafs.LocalFileSystem(), root


def landed_path(root: str, run: str, name: str) -> str:
    return f"{root.rstrip('/')}/run_id={run}/{name}"


def _write_partition(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        made: set[str] = set()
        for pdf in batches:
            out = []
            for run, name, body in zip(pdf["run_id"], pdf["file_name"], pdf["body"]):
                folder = f"{base.rstrip('/')}/run_id={run}"
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                data = bytes(body) if body is not None else b""
                final = f"{folder}/{name}"
                tmp = f"{folder}/.{uuid.uuid4().hex}.landing"
                with fs.open_output_stream(tmp) as fh:
                    fh.write(data)
                fs.move(tmp, final)
                out.append((run, name, landed_path(root, run, name), len(data)))
            yield pd.DataFrame(out, columns=["run_id", "file_name", "path", "written_bytes"])
    return write


def land_bodies(landed: DataFrame, root: str) -> DataFrame:
    """Write ``body`` of every row (``run_id, file_name, body``) and return
    one row per written file.  Lazy: the files are written when the result
    is acted on, once per action."""
    rows = landed.select("run_id", "file_name", "body")
    return rows.mapInPandas(_write_partition(root), LANDED_SCHEMA)
