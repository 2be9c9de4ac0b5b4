"""Downloads of files of any size, straight to storage, and their move to where they belong.

A body goes to its place in pieces, so no task ever holds a whole file and files may be larger
than a table's binary value. A file appears under its key once it is complete.
"""

from __future__ import annotations

import hashlib
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as storage
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.functions.text import html_unescape
from vaxcover.runtime import ship_with_tasks
from vaxcover.sources.fetch import pieces

ship_with_tasks(__name__)


def save_url(url: str, root: str, key: str, timeout: float) -> tuple[str, int]:
    """Write the body of ``url`` to ``root/key``; return its SHA-256 and size."""
    files, base = storage.FileSystem.from_uri(root)
    target = f"{base.rstrip('/')}/{key}"
    folder, name = target.rsplit("/", 1)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    digest, size = hashlib.sha256(), 0
    with urllib.request.urlopen(url, timeout=timeout) as answer:
        files.create_dir(folder, recursive=True)
        try:
            with files.open_output_stream(part) as out:
                for piece in pieces(answer):
                    out.write(piece)
                    digest.update(piece)
                    size += len(piece)
        except Exception:
            files.delete_file(part)
            raise
    files.move(part, target)
    return digest.hexdigest(), size


def _saver(root: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, urls in zip(pdf["object_key"], pdf["urls"], strict=True):
                errors, saved = [], (None, None, None)
                for url in urls:
                    try:
                        saved = (url, *save_url(url, root, key, timeout))
                        break
                    except Exception as err:  # HTTP errors, timeouts, broken connections, bad URLs
                        errors.append(f"{url}: {type(err).__name__}: {err}")
                yield pd.DataFrame([(key, *saved, "\n".join(errors) or None)], columns=["object_key", "url", "sha256", "size", "error"])

    return run


def download_dose_files(keyed: DataFrame, root: str, timeout: float = 300.0, partitions: int = 32) -> DataFrame:
    """Download the monthly files that ``landing.monthly_files`` lists to ``root/<object_key>``.

    Where several files share a key, the last one by dataset and rank that can be fetched is
    stored, as when landing fetched files. ``partitions`` bounds how many downloads run at
    once. Returns one row per key from ``root/_manifests/pni_downloads``: the ``url`` stored,
    its ``sha256`` and ``size`` (null if none could be fetched) and the ``error`` of each
    address that failed.
    """
    # a key has as many addresses as datasets list it, a handful
    listed = F.collect_list(F.struct("dataset_slug", "rank", html_unescape("url").alias("url")))
    urls = keyed.where("url is not null").groupBy("object_key").agg(F.sort_array(listed, asc=False)["url"].alias("urls"))
    saved = urls.repartition(partitions, "object_key").mapInPandas(
        _saver(root, timeout), "object_key string, url string, sha256 string, size long, error string")
    path = f"{root.rstrip('/')}/_manifests/pni_downloads"
    saved.write.mode("overwrite").parquet(path)
    return keyed.sparkSession.read.parquet(path)


def _arrivals(root: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url, key in zip(pdf["url"], pdf["key"], strict=True):
                status, saved = None, (None, None)
                try:
                    saved, status = save_url(url, root, key, timeout), 200
                except urllib.error.HTTPError as err:
                    status = err.code
                except Exception:  # timeouts, broken connections, bad addresses
                    status = None
                yield pd.DataFrame([(url, status, *saved)], columns=["url", "status", "sha256", "size"]).astype(object)

    return run


def save_urls(urls: DataFrame, root: str, timeout: float = 300.0, partitions: int = 32) -> DataFrame:
    """Download each ``url`` to ``root/<key>``; return ``url``, ``status`` (null without an
    answer), ``sha256`` and ``size`` (null unless it was stored whole)."""
    return urls.repartition(partitions, "url").mapInPandas(_arrivals(root, timeout), "url string, status int, sha256 string, size long")


def _copy(files: storage.FileSystem, source: str, target: str) -> None:
    part = f"{target}.{uuid.uuid4().hex}.tmp"
    with files.open_input_stream(source) as whole, files.open_output_stream(part) as out:
        while piece := whole.read(8 << 20):
            out.write(piece)
    files.move(part, target)


def _mover(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = storage.FileSystem.from_uri(root)
        for pdf in batches:
            for key, targets in zip(pdf["key"], pdf["object_keys"], strict=True):
                source = f"{base.rstrip('/')}/{key}"
                if files.get_file_info(source).type == storage.FileType.File:  # else an earlier attempt of this task moved it
                    targets = [f"{base.rstrip('/')}/{t}" for t in targets]
                    for target in targets:
                        files.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    for target in targets[1:]:
                        _copy(files, source, target)
                    files.move(source, targets[0])
            yield pdf[["key"]]

    return run


def place_files(moves: DataFrame, root: str) -> None:
    """Move each downloaded ``root/<key>`` to all of its ``object_keys`` (one at least). A file
    appears under its final key only once it is whole."""
    moves.mapInPandas(_mover(root), "key string").agg(F.count(F.lit(1))).collect()
