"""Inputs that real feeds contain: damaged files, odd line ends, corrections. All made up for the tests."""

from __future__ import annotations

import io
import json
import time
import zipfile
from datetime import datetime

import pytest

from vaxcover.plans import discovery
from vaxcover.sources import trusted_store
from vaxcover.sources.catalog import route_catalog_responses


def _zip(text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("LEIAME.txt", "x")
        z.writestr("doses.csv", text.encode("latin-1"))
    return buffer.getvalue()


def _files(spark, contents):
    rows = [(i, f"http://a.example/{i}", 200, bytearray(c), datetime(2024, 1, 1)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "archive_id long, source_url string, status int, content binary, fetched_at timestamp")


def test_years_of_long_population_answers_are_landed_and_counted(spark, scratch):
    records = [{"code": str(i), "name": "x" * 40, "value": "1"} for i in range(12_000)]
    tables = {"population_responses": ([(1, 2024, 200, json.dumps(records), datetime(2024, 1, 1))], "response_id long, ano int, status int, body string, fetched_at timestamp"),
              "catalog_responses": ([], "response_id long, dataset_slug string, ano int, status int, body string, fetched_at timestamp"),
              "dataset_pages": ([], "page_id long, dataset_slug string, url string, status int, html string, fetched_at timestamp"),
              "resource_pages": ([], "page_id long, url string, status int, html string, fetched_at timestamp")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    begin = time.monotonic()
    assert discovery.source_counts(spark, scratch).collect() == [("ibge", 2024, 11_999)]
    assert discovery.land_population_years(spark, scratch, f"{scratch}/raw").collect() == [(2024, "landed", None, 11_999)]
    assert spark.read.text(f"{scratch}/raw/ibge/populacao").count() == 12_001
    assert time.monotonic() - begin < 60


def test_catalog_answers_are_checked_whole(spark):
    good = '{"success": true, "result": {"resources": []}}'
    rows = [(i, "s", 2024, 200, b, datetime(2024, 1, 1 + i)) for i, b in enumerate([good, good + "<html>", good + "\n", good + " " + good, good + "," + good])]
    data = spark.createDataFrame(rows, "response_id long, dataset_slug string, ano int, status int, body string, fetched_at timestamp")
    assert [r.route for r in route_catalog_responses(data).orderBy("response_id").collect()] == ["api", "error", "api", "error", "error"]
