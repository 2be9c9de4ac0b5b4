"""The URL fetcher on local files made by the test."""

from __future__ import annotations

import hashlib
import io
import os
from pathlib import Path

import pytest

from vaxcover.sources.download import download_dose_files
from vaxcover.sources.fetch import fetch_urls, pieces


def test_fetch_local_files_and_errors(spark, scratch):
    payload = bytes(range(256)) * 10
    path = os.path.join(scratch, "a.bin")
    with open(path, "wb") as f:
        f.write(payload)
    urls = spark.createDataFrame(
        [(f"file://{path}",), (f"file://{path}",), (f"file://{scratch}/missing.bin",), ("nota-url",), (None,)], "url string"
    )
    rows = {r.url: r for r in fetch_urls(urls, timeout=5, partitions=2).collect()}
    assert len(rows) == 3
    ok = rows[f"file://{path}"]
    assert ok.status == 200 and bytes(ok.body) == payload and ok.error is None
    assert rows[f"file://{scratch}/missing.bin"].status is None and rows[f"file://{scratch}/missing.bin"].error
    assert rows["nota-url"].error and rows["nota-url"].body is None
    big = fetch_urls(urls.limit(1), timeout=5, max_bytes=100).first()
    assert big.body is None and "larger" in big.error


def test_an_answer_cut_short_is_an_error():
    answer = io.BytesIO(b"half")
    answer.headers = {"Content-Length": "8"}
    with pytest.raises(ConnectionError, match="4 of 8"):
        list(pieces(answer))


def test_downloads_store_the_last_file_that_can_be_fetched(spark, scratch):
    source, raw = Path(scratch, "source"), Path(scratch, "raw")
    source.mkdir()
    for name in ("a&b", "c"):
        (source / name).write_bytes(name.encode() * 1000)
    keyed = spark.createDataFrame([
        ("s1", 1, f"file://{source}/c", "pni/ano=2023/jan.csv"),
        ("s1", 2, f"file://{source}/a&amp;b", "pni/ano=2023/jan.csv"),
        ("s2", 1, f"file://{source}/missing", "pni/ano=2023/jan.csv"),
        ("s2", 2, f"file://{source}/missing", "pni/ano=2023/feb.csv"),
        ("s2", 3, None, "pni/ano=2023/mar.csv"),
    ], "dataset_slug string, rank int, url string, object_key string")
    for _ in range(2):  # a rerun stores the same
        got = {r.object_key[-7:]: r for r in download_dose_files(keyed, f"{raw}", timeout=5, partitions=2).collect()}
        stored = b"a&b" * 1000
        assert set(got) == {"jan.csv", "feb.csv"}
        assert (got["jan.csv"].size, got["jan.csv"].sha256) == (len(stored), hashlib.sha256(stored).hexdigest())
        assert "missing" in got["jan.csv"].error and got["feb.csv"].url is None and got["feb.csv"].error
        assert [p.name for p in (raw / "pni/ano=2023").iterdir()] == ["jan.csv"]
        assert (raw / "pni/ano=2023/jan.csv").read_bytes() == stored
