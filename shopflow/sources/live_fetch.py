"""Read sources from their URLs straight into files of a landing folder.

A source is copied in chunks by the task that reads it, so a body of any size
passes neither through Spark's rows nor through a shuffle; only its size, digest
and outcome do.  What was read is first kept below a staging folder, and is moved
into place once it is known which source of a run may use a file name.
"""

from __future__ import annotations

import hashlib
import http.client
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

from shopflow.sources.landing import filesystem, landed_path
from shopflow.sources.transport import NoRedirect

CHUNK = 8 << 20
#: Failures on the way to a source or back; all others are unexpected.
NETWORK_ERRORS = (urllib.error.URLError, http.client.HTTPException, ConnectionError, TimeoutError)


def open_source(url: str, timeout: float):
    """A stream over a source: an HTTP answer (redirects count as failures), or a file of any file system by URI."""
    if url.startswith(("http://", "https://")):
        return urllib.request.build_opener(NoRedirect).open(url, timeout=timeout)
    files, path = filesystem(url)
    return files.open_input_stream(path)


def error_text(error: Exception) -> str:
    if isinstance(error, urllib.error.HTTPError):
        return f"HTTP error: server answered status {error.code}"
    kind = "HTTP" if isinstance(error, NETWORK_ERRORS) else "Unexpected"
    return f"{kind} error: {type(error).__name__}: {error}"


class SourceFailed(Exception):
    """A source could not be read to its end."""


def read_chunks(url: str, timeout: float) -> Iterator[bytes]:
    """The bytes of a source; any failure to read it is a ``SourceFailed``."""
    end = time.monotonic() + timeout
    try:
        with open_source(url, timeout) as source:
            while chunk := source.read(CHUNK):
                if time.monotonic() > end:
                    raise TimeoutError(f"not read within {timeout:g} seconds")
                yield chunk
    except Exception as error:
        raise SourceFailed(error_text(error)) from error


def copy_source(url: str, target: str, timeout: float) -> tuple[int | None, str | None, str | None, int]:
    """Copy one source to ``target``: bytes, SHA-256 and error text (one of them NULL), and milliseconds taken.

    A failure to write is raised, as it ends the whole run.
    """
    start = time.monotonic()
    files, path = filesystem(target)
    digest, size, error = hashlib.sha256(), 0, None
    with files.open_output_stream(path) as out:
        chunks = read_chunks(url, timeout)
        while True:
            try:
                chunk = next(chunks, b"")
            except SourceFailed as failure:
                error = str(failure)
                break
            if not chunk:
                break
            out.write(chunk)
            digest.update(chunk)
            size += len(chunk)
    taken = int((time.monotonic() - start) * 1000)
    return (None, None, error, taken) if error else (size, digest.hexdigest(), None, taken)


def read_sources(manifest: DataFrame, staging: str, timeout: float = 30.0, threads: int = 8) -> DataFrame:
    """Read every source of ``manifest`` (``run_id, source_order, location``) once into a file below ``staging``.

    A run's sources are read side by side, by threads of one task.  Returns
    run_id, source_order, staged (path), n_bytes, sha256, error and elapsed_ms.
    Lazy: every action on the result reads the sources again.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = filesystem(staging)
        files.create_dir(folder, recursive=True)

        def one(row: tuple) -> tuple:
            target = f"{staging}/{uuid.uuid4().hex}"
            return row[0], row[1], target, *copy_source(row[2], target, timeout)

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for some in batches:
                rows = list(pool.map(one, some.itertuples(index=False, name=None)))
                yield pd.DataFrame(rows, columns=["run_id", "source_order", "staged", "n_bytes", "sha256", "error",
                                                  "elapsed_ms"]).astype({"n_bytes": "Int64"})

    tasks = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select("run_id", "source_order", "location").repartition(tasks, "run_id").mapInPandas(
        read, "run_id string, source_order int, staged string, n_bytes long, sha256 string, error string, elapsed_ms int")


def place_files(landed: DataFrame, landing: str) -> DataFrame:
    """Move staged files (``run_id, file_name, staged``) to ``run_id=<id>/<file_name>`` below ``landing``.

    Doing it again, as after a lost task, leaves the moved files as they are.
    Returns run_id, file_name and path.  Lazy.
    """
    from pyarrow.fs import FileType

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batches:
            paths = []
            for run, name, staged in some.itertuples(index=False, name=None):
                target = landed_path(landing, run, name)
                (files, source), (_, path) = filesystem(staged), filesystem(target)
                if files.get_file_info(source).type != FileType.NotFound:
                    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    files.move(source, path)
                elif files.get_file_info(path).type == FileType.NotFound:
                    raise FileNotFoundError(f"neither {staged} nor {target} is there")
                paths.append(target)
            yield some[["run_id", "file_name"]].assign(path=paths)

    return landed.select("run_id", "file_name", "staged").mapInPandas(
        move, "run_id string, file_name string, path string")
