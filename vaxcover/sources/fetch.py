"""Fetching a table of URLs in parallel, with time limits and status checks.

Each task fetches the URLs of its partition one by one, so the number of
partitions caps the concurrency a source sees. Responses are returned as rows
(status, body bytes, error) and should be saved once, so that later steps
never fetch again when Spark re-evaluates a plan.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.runtime import ship_with_tasks

ship_with_tasks(__name__)

FETCH_SCHEMA = "url string, status int, body binary, error string, fetched_at timestamp"
# Read the body in pieces of this many bytes.
CHUNK = 8 * 1024 * 1024


def pieces(answer) -> Iterator[bytes]:
    """The body of an open answer, piece by piece. One that ends before its stated length
    raises, as the HTTP client itself would take it for whole."""
    size = 0
    while piece := answer.read(CHUNK):
        size += len(piece)
        yield piece
    stated = answer.headers.get("Content-Length")
    if stated and size < int(stated):
        raise ConnectionError(f"the answer ended after {size} of {stated} bytes")


def fetch_one(url: str, timeout: float, max_bytes: int | None = None) -> tuple[int | None, bytes | None, str | None]:
    """(status, body, error) of one GET. HTTP errors keep their status and body; a local
    ``file://`` read that succeeds counts as status 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            parts, size = [], 0
            for piece in pieces(resp):
                parts.append(piece)
                size += len(piece)
                if max_bytes is not None and size > max_bytes:
                    return status, None, f"larger than {max_bytes} bytes"
            return status, b"".join(parts), None
    except urllib.error.HTTPError as err:
        return err.code, err.read(), f"http {err.code}"
    except Exception as err:  # timeouts, refused or broken connections, bad URLs
        return None, None, f"{type(err).__name__}: {err}"


def _fetcher(timeout: float, max_bytes: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url in pdf["url"]:  # one body at a time is held
                answer = (url, *fetch_one(url, timeout, max_bytes), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                yield pd.DataFrame([answer], columns=["url", "status", "body", "error", "fetched_at"])

    return run


def fetch_urls(urls: DataFrame, timeout: float = 30.0, partitions: int = 32,
               max_bytes: int | None = None) -> DataFrame:
    """Fetch every distinct ``url`` of ``urls``; ``partitions`` bounds how many run at once."""
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return distinct.repartition(partitions, "url").mapInPandas(_fetcher(timeout, max_bytes), FETCH_SCHEMA)
