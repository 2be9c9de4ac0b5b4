"""Catalog routing, scraping and the monthly file list, on small invented answers and pages."""

from __future__ import annotations

import datetime as dt
import json

from vaxcover.sources import catalog

T0 = dt.datetime(2026, 1, 1)
CATALOG_SCHEMA = "response_id long, dataset_slug string, ano int, status int, body string, fetched_at timestamp"
PAGES_SCHEMA = "page_id long, dataset_slug string, url string, status int, html string, fetched_at timestamp"
RES_SCHEMA = "page_id long, url string, status int, html string, fetched_at timestamp"


def _api_body(resources, success=True):
    return json.dumps({"success": success, "result": {"resources": resources}})


def _res(name, url, fmt="CSV", rid="r"):
    return {"id": rid, "name": name, "format": fmt, "url": url}


def test_routes(spark):
    rows = [
        (1, "a", 2024, 200, _api_body([]), T0),
        (2, "b", 2024, 404, "<html>Not Found</html>", T0),
        (3, "c", 2024, 200, _api_body([], success=False), T0),
        (4, "d", 2024, 200, '{"success": true, "result": {"resour', T0),
        (5, "e", 2024, None, None, T0),
        (6, "f", 2024, 200, '{"success": "true"}', T0),
        (7, "g", 2024, 503, "<html>Erro</html>", T0),
        (8, "g", 2024, 200, _api_body([_res("x", "u")]), T0 + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = {r.response_id: (r.route, r.n_resources, r.latest) for r in catalog.route_catalog_responses(df).collect()}
    assert got == {
        1: ("api", 0, True), 2: ("scrape", None, True), 3: ("error", None, True), 4: ("error", None, True),
        5: ("error", None, True), 6: ("error", None, True), 7: ("scrape", None, False), 8: ("api", 1, True),
    }


def test_catalog_resources_keep_order_and_repeats(spark):
    res = [_res("Março", "https://h.example/PNI/csv/a.zip", rid="1"), _res(None, None, None, "2"),
           _res("Março", "https://h.example/PNI/csv/a.zip", rid="1")]
    df = spark.createDataFrame([(1, "a", 2024, 200, _api_body(res), T0)], CATALOG_SCHEMA)
    got = [(r.pos, r.resource_id, r.name, r.format) for r in catalog.catalog_resources(df).orderBy("pos").collect()]
    assert got == [(0, "1", "Março", "CSV"), (1, "2", None, None), (2, "1", "Março", "CSV")]


def test_links_are_case_sensitive_and_deduped(spark):
    html = ('<a href="/dataset/s/resource/bb-1">x</a><a href="/dataset/s/resource/aa-2">'
            "<a href='/dataset/s/resource/cc-3'><a href=\"/dataset/s/resource/AB-4\">"
            '<a href="/dataset/s/resource/bb-1"><a href="/dataset/other/resource/dd-5">')
    pages = spark.createDataFrame([(1, "s", "https://p.example/dataset/s", 200, html, T0)], PAGES_SCHEMA)
    links = catalog.extract_resource_links(pages)
    got = [(r.pos, r.link) for r in links.orderBy("pos").collect()]
    assert got == [
        (0, "https://p.example/dataset/s/resource/bb-1"), (1, "https://p.example/dataset/s/resource/aa-2"),
        (2, "https://p.example/dataset/s/resource/bb-1"), (3, "https://p.example/dataset/other/resource/dd-5"),
    ]
    dedup = [(r.link.rsplit("/", 1)[-1], r.first_pos, r.rank) for r in catalog.dedupe_links(links).orderBy("rank").collect()]
    assert dedup == [("bb-1", 0, 1), ("aa-2", 1, 2), ("dd-5", 3, 3)]


def test_data_url_and_title(spark):
    rows = [
        (1, "https://p.example/r/one", 200, '<h1 class="t">\n <b>Mar&ccedil;o</b> </h1> "https://h.example/a.csv.zip"', T0),
        (2, "https://p.example/r/two", 200, '<h1>&lt;b&gt;x</h1> href="https://h.example/a.csv.gz"', T0),
        (3, "https://p.example/r/three", 200, "<h1></h1> https://h.example/a.pdf", T0),
        (4, "https://p.example/r/four", 200, '<H1>x</H1> "HTTP://h.example/a.ZIP?x=1&amp;y=2"', T0),
        (5, "https://p.example/r/five", 500, "<h1>x</h1> https://h.example/a.zip", T0),
    ]
    pages = spark.createDataFrame(rows, RES_SCHEMA)
    urls = {r.page_id: r.data_url for r in catalog.extract_data_url(pages).collect()}
    assert urls == {1: "https://h.example/a.csv.zip", 2: "https://h.example/a.csv", 4: "HTTP://h.example/a.ZIP?x=1&y=2"}
    titles = {r.page_id: r.name for r in catalog.extract_title(pages).collect()}
    assert titles == {1: "Março", 2: "<b>x", 3: "", 4: "four"}


def test_filter_order_pick_and_keys(spark):
    res = [
        _res("Março 2024", "https://h.example/PNI/csv/m1.zip", "csv"),
        _res("Desconhecido", "https://h.example/PNI/csv/u.zip"),
        _res("Janeiro 2024", "https://h.example/PNI/csv/j.csv.ZIP?x=1.y"),
        _res("Março 2024", "https://h.example/PNI/csv/m2.zip"),
        _res("Fevereiro", "https://h.example/pni/csv/f.zip"),
        _res("Abril", "https://h.example/PNI/json/a.zip"),
        _res("Maio", "https://h.example/PNI/csv/x.zip", None),
    ]
    cat = spark.createDataFrame([(1, "ds", 2024, 200, _api_body(res), T0), (2, "empty", 2023, 404, "", T0)],
                                CATALOG_SCHEMA)
    routes = catalog.route_catalog_responses(cat)
    resources = catalog.catalog_resources(cat, routes).select("dataset_slug", "ano", "pos", "name", "format", "url")
    ordered = catalog.order_by_month(catalog.filter_monthly_csv(resources))
    got = [(r.name, r.rank) for r in ordered.orderBy("rank").collect()]
    assert got == [("Janeiro 2024", 1), ("Março 2024", 2), ("Março 2024", 3), ("Desconhecido", 4)]
    picks = {r.dataset_slug: (r.available, r.url, r.error) for r in catalog.pick_nth_resource(cat, ordered, 2).collect()}
    assert picks == {"ds": (4, "https://h.example/PNI/csv/m1.zip", None), "empty": (0, None, "position out of range")}
    out_of_range = catalog.pick_nth_resource(cat, ordered, 0).where("dataset_slug = 'ds'").first()
    assert out_of_range.error == "position out of range"
    keys = {r.rank: r.object_key for r in catalog.object_key(ordered).collect()}
    assert keys[1] == "pni/ano=2024/janeiro_2024.ZIP"
    assert keys[2] == keys[3] == "pni/ano=2024/marco_2024.zip"
    coll = catalog.key_collisions(catalog.object_key(ordered)).collect()
    assert len(coll) == 1 and coll[0].n == 2 and coll[0].winner == "https://h.example/PNI/csv/m2.zip"


def test_scrape_marks_failed_pages(spark):
    cat = spark.createDataFrame([(1, "ok", 2024, 404, "", T0), (2, "bad", 2024, 404, "", T0)], CATALOG_SCHEMA)
    base = "https://p.example/dataset"
    pages = spark.createDataFrame([
        (1, "ok", f"{base}/ok", 200, '<a href="/dataset/ok/resource/a1"><a href="/dataset/ok/resource/b2">', T0),
        (2, "bad", f"{base}/bad", 200, '<a href="/dataset/bad/resource/c3">', T0),
    ], PAGES_SCHEMA)
    res = spark.createDataFrame([
        (1, f"{base}/ok/resource/a1", 200, '<h1>Janeiro</h1> "https://h.example/PNI/csv/j.zip"', T0),
        (2, f"{base}/ok/resource/b2", 200, "<h1>Notas</h1> sem arquivo", T0),
        (3, f"{base}/bad/resource/c3", 500, "Erro", T0),
    ], RES_SCHEMA)
    got = {(r.dataset_slug, r.pos): (r.name, r.format, r.url, r.error)
           for r in catalog.scrape_resources(cat, pages, res).collect()}
    assert got == {
        ("ok", 0): ("Janeiro", "CSV", "https://h.example/PNI/csv/j.zip", None),
        ("bad", None): (None, None, None, "page failed"),
    }
    resolved = catalog.resolve_resources(cat, pages, res).collect()
    assert [(r.dataset_slug, r.source, r.pos) for r in resolved] == [("ok", "scrape", 0)]


def test_source_requests(spark):
    cat = spark.createDataFrame([(1, "doses pni 2024", 2024, 200, "", T0), (2, "doses pni 2024", 2024, 404, "", T0)],
                                CATALOG_SCHEMA)
    rows = catalog.source_requests(cat, "https://x.example").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.catalog_url == "https://x.example/api/3/action/package_show?id=doses%20pni%202024"
    assert r.page_url == "https://x.example/dataset/doses pni 2024"
    assert r.population_url.endswith("/t/6579/n6/all/v/9324/p/2024")
