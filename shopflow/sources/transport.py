"""Concurrent download of a manifest of URLs on the executors.

Each request is one GET with a timeout, no retries and no redirects
followed; any non-2xx answer is a failed fetch, and a failure never stops
the other requests.  The manifest is spread over Spark tasks and every task
runs a bounded pool of threads, so concurrency is ``tasks x threads``.

The transport is pluggable: :class:`HttpTransport` speaks HTTP with the
standard library; any picklable object with the same ``fetch`` method can
stand in for it (for example to replay recorded responses).
"""

from __future__ import annotations

import socket
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from shopflow.functions.columns import file_name

RESULT_FIELDS = [
    StructField("file_name", StringType()),
    StructField("status_code", IntegerType()),
    StructField("content", BinaryType()),
    StructField("failure_kind", StringType()),
    StructField("failure_detail", StringType()),
    StructField("elapsed_ms", IntegerType()),
]


@dataclass
class FetchOutcome:
    status_code: int | None
    content: bytes | None
    failure_kind: str | None
    failure_detail: str | None
    elapsed_ms: int


class NoRedirect(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, req, fp, code, msg, headers, newurl):
        return None


class HttpTransport:
    """One GET per URL with the standard library; redirects are returned as
    their 3xx status instead of being followed."""

    def fetch(self, url: str, timeout: float, context: dict | None = None) -> FetchOutcome:
        opener = urllib.request.build_opener(NoRedirect)
        start = time.monotonic()

        def elapsed() -> int:
            return int((time.monotonic() - start) * 1000)

        try:
            with opener.open(url, timeout=timeout) as resp:
                return FetchOutcome(resp.status, resp.read(), None, None, elapsed())
        except urllib.error.HTTPError as e:
            try:
                body = e.read() if e.fp is not None else b""
            except Exception:  # the status stands, whatever became of the rest of the answer
                body = b""
            return FetchOutcome(e.code, body, None, None, elapsed())
        except (socket.timeout, TimeoutError) as e:
            return FetchOutcome(None, None, "timeout", str(e), elapsed())
        except urllib.error.URLError as e:
            kind = "timeout" if isinstance(e.reason, (socket.timeout, TimeoutError)) else "connect"
            return FetchOutcome(None, None, kind, str(e.reason), elapsed())
        except (ConnectionError, urllib.error.ContentTooShortError) as e:
            return FetchOutcome(None, None, "protocol", str(e), elapsed())
        except Exception as e:  # any client-side failure is recorded, never raised
            return FetchOutcome(None, None, "other", f"{type(e).__name__}: {e}", elapsed())


def _fetch_partition(transport, timeout: float, threads: int, columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                records = pdf.to_dict("records")
                outcomes = list(pool.map(lambda r: transport.fetch(r["url"], timeout, r), records))
                out = pdf[columns].copy()
                out["file_name"] = [r["url"].rsplit("/", 1)[-1] for r in records]
                out["status_code"] = pd.array([o.status_code for o in outcomes], dtype="Int32")
                out["content"] = [o.content if 200 <= (o.status_code or 0) <= 299 else None for o in outcomes]
                out["failure_kind"] = [o.failure_kind for o in outcomes]
                out["failure_detail"] = [o.failure_detail for o in outcomes]
                out["elapsed_ms"] = pd.array([o.elapsed_ms for o in outcomes], dtype="Int32")
                yield out
    return run


def fetch_sources(manifest: DataFrame, transport=None, timeout: float = 30.0, threads: int = 8,
                  partitions: int | None = None) -> DataFrame:
    """Fetch every ``url`` of ``manifest`` once and return one row per URL:
    the manifest's columns, ``file_name``, ``status_code``, ``content``
    (the body of a 2xx answer), ``failure_kind`` / ``failure_detail`` of a
    request that got no answer, and ``elapsed_ms``.

    All manifest columns are handed to the transport as request context;
    manifest columns named like a result column are replaced by the result.
    """
    transport = transport or HttpTransport()
    result_names = {f.name for f in RESULT_FIELDS}
    columns = [c for c in manifest.columns if c not in result_names]
    src = manifest.repartition(partitions) if partitions else manifest
    schema = StructType([f for f in manifest.schema.fields if f.name not in result_names] + RESULT_FIELDS)
    out = src.mapInPandas(_fetch_partition(transport, timeout, threads, columns), schema)
    return out.withColumn("file_name", file_name("url"))
