"""The ingestion run from recorded answers and from a portal of local files, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from pathlib import Path

import pytest

from vaxcover.plans.discovery import ingest_sources
from vaxcover.runtime import read_table
from vaxcover.sources import collect
from vaxcover.sources.catalog import DEFAULT_PORTAL
from vaxcover.sources.web import LiveWeb

DAY = dt.datetime(2025, 1, 1)
PAGE = "page_id long, {}url string, status int, html string, fetched_at timestamp"


def listing(*resources: tuple[str, str]) -> str:
    return json.dumps({"success": True, "result": {"resources": [{"id": "1", "name": n, "format": "CSV", "url": u} for n, u in resources]}})


@pytest.fixture()
def recorded(spark, scratch) -> str:
    """Tables with one listed dataset, one that must be scraped and one that never answered."""
    files = "https://f.example/PNI/csv"
    link = f"{DEFAULT_PORTAL}/dataset/b/resource/aa-1"
    tables = {
        "catalog_responses": ([(1, "a", 2023, 503, "x", DAY), (2, "a", 2023, 200, listing(("Janeiro", f"{files}/1.zip?a=1&amp;b=2"), ("Janeiro", f"{files}/2.zip"), ("Maio", f"{files}/3.zip")), DAY + dt.timedelta(1)),
                               (3, "b", 2024, 404, "gone", DAY), (4, "c", 2024, None, None, DAY)],
                              "response_id long, dataset_slug string, ano int, status int, body string, fetched_at timestamp"),
        "dataset_pages": ([(1, "b", f"{DEFAULT_PORTAL}/dataset/b", 200, '<a href="/dataset/b/resource/aa-1">x</a>' * 2, DAY)], PAGE.format("dataset_slug string, ")),
        "resource_pages": ([(1, link, 200, f"<h1>Abril</h1> {files}/2.zip", DAY)], PAGE.format("")),
        "population_responses": ([(1, 2023, 200, '[{"v": "Valor"}, {"v": "1"}]', DAY), (2, 2024, 500, "é", DAY)],
                                 "response_id long, ano int, status int, body string, fetched_at timestamp"),
        "dose_archives": ([(1, f"{files}/1.zip?a=1&b=2", 200, bytearray(b"one"), DAY), (2, f"{files}/2.zip", 200, bytearray(b"old"), DAY),
                           (3, f"{files}/2.zip", 200, bytearray(b"two"), DAY + dt.timedelta(1)), (4, f"{files}/3.zip", 404, None, DAY)],
                          "archive_id long, source_url string, status int, content binary, fetched_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def test_answers_lead_to_the_next_requests(spark, recorded, scratch):
    log = {(r.kind, r.url.rsplit("/", 1)[-1]): (r.status, r.size, r.sha256, r.error) for r in ingest_sources(spark, recorded, zone_root=f"{scratch}/zones").collect()}

    def whole(text: bytes):
        return (200, len(text), hashlib.sha256(text).hexdigest(), None)

    assert {k: v[::3] for k, v in log.items()} == {
        ("catalog", "package_show?id=a"): (200, None), ("catalog", "package_show?id=b"): (404, "http 404"), ("catalog", "package_show?id=c"): (None, "no answer"),
        ("population", "2023"): (200, None), ("population", "2024"): (500, "http 500"),
        ("dataset page", "b"): (200, None), ("resource page", "aa-1"): (200, None),
        ("file", "1.zip?a=1&b=2"): (200, None), ("file", "2.zip"): (200, None), ("file", "3.zip"): (404, "http 404")}
    assert log[("file", "2.zip")] == whole(b"two") and log[("population", "2023")] == whole(b'[{"v": "Valor"}, {"v": "1"}]')
    raw = Path(scratch, "zones/raw")
    stored = {str(p.relative_to(raw)): p.read_bytes() for p in raw.rglob("*.zip")}
    # two files are named Janeiro: the later one has the key, and is also the other dataset's April
    assert stored == {"pni/ano=2023/janeiro.zip": b"two", "pni/ano=2024/abril.zip": b"two"}
    assert [p.read_bytes() for p in (raw / "pni/substituidos").iterdir() if p.suffix != ".crc"] == [b"one"]
    assert [p.read_text().splitlines() for p in (raw / "ibge/populacao/ano=2023").glob("*.csv")] == [["v", "Valor", "1"]]
    assert read_table(spark, f"{scratch}/zones/tables", "population_responses").count() == 2


def test_a_live_run_stores_files_by_key(spark, scratch):
    portal, files = Path(scratch, "portal"), Path(scratch, "PNI/csv")
    (portal / "api/3/action").mkdir(parents=True)
    files.mkdir(parents=True)
    (files / "jan.csv").write_bytes(b"a;b\r\n" * 1000)
    (portal / "api/3/action/package_show?id=doses-2023").write_text(listing(("Janeiro", f"file://{files}/jan.csv"), ("Maio", f"file://{files}/none.csv")))
    datasets = collect.yearly_datasets(spark, [2023], "doses-{ano}")
    log = collect.ingest_sources(datasets, f"{scratch}/out", LiveWeb(5, 2), f"file://{portal}").collect()
    assert {(r.kind, r.error) for r in log} == {("catalog", None), ("population", "no answer"), ("file", None), ("file", "no answer")}
    assert Path(scratch, "out/raw/pni/ano=2023/janeiro.csv").read_bytes() == b"a;b\r\n" * 1000


def test_years_without_a_dataset_take_the_usual_one(spark):
    assert collect.yearly_datasets(spark, [2030]).first().dataset_slug.endswith("-pni-2030") and DEFAULT_PORTAL.startswith("https://")
