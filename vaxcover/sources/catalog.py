"""Dataset discovery: catalog answers, scraped dataset pages and the monthly file list.

A catalog (CKAN ``package_show``) answer either lists a dataset's resources, or
fails; on an HTTP error the dataset page is scraped instead. All of it is
metadata: a few rows per dataset and file, shuffled only by dataset or URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.functions.text import html_unescape, month_number, slugify, trim_ws, url_extension, url_origin, whole_json

DEFAULT_PORTAL = "https://dados.saude.example"
# Population request: table 6579, municipal level n6, variable 9324, one period.
POPULATION_PATH = "/populacao/values/t/6579/n6/all/v/9324/p/"
# Resource links of a dataset page: double-quoted, root-relative, lower-case hex ids.
RESOURCE_LINK_PATTERN = r'href="(/dataset/[^"/]+/resource/[a-f0-9-]+)"'
# Downloadable data address in a resource page.
DATA_URL_PATTERN = r'(?i)https?://[^"<> ]+\.(?:zip|csv)(?:\?[^"<> ]*)?'
# First level-one heading of a resource page (case-sensitive, spans lines).
TITLE_PATTERN = r"(?s)<h1[^>]*>(.*?)</h1>"
# Path marker of the monthly dose CSV files.
MONTHLY_CSV_MARKER = "/PNI/csv/"

_RESOURCE_SCHEMA = "struct<result: struct<resources: array<struct<id: string, name: string, format: string, url: string>>>>"


def catalog_url(portal: str = DEFAULT_PORTAL) -> Column:
    """Address of the catalog answer about ``dataset_slug``."""
    slug = F.replace(F.url_encode("dataset_slug"), F.lit("+"), F.lit("%20"))
    return F.concat(F.lit(f"{portal}/api/3/action/package_show?id="), slug)


def page_url(portal: str = DEFAULT_PORTAL) -> Column:
    """Address of the page of ``dataset_slug``."""
    return F.concat(F.lit(f"{portal}/dataset/"), F.col("dataset_slug"))


def population_url(portal: str = DEFAULT_PORTAL) -> Column:
    """Address of the population estimates of year ``ano``."""
    return F.concat(F.lit(f"{portal}{POPULATION_PATH}"), F.col("ano").cast("string"))


def source_requests(catalog_responses: DataFrame, portal: str = DEFAULT_PORTAL) -> DataFrame:
    """Catalog, dataset-page and population request URLs per (dataset_slug, ano)."""
    pairs = catalog_responses.select("dataset_slug", "ano").distinct()
    return pairs.select("dataset_slug", "ano", catalog_url(portal).alias("catalog_url"), page_url(portal).alias("page_url"),
                        population_url(portal).alias("population_url"))


def _latest_flag(partition: str, *order: Column) -> Column:
    return F.row_number().over(Window.partitionBy(partition).orderBy(*order)) == 1


def route_catalog_responses(catalog_responses: DataFrame) -> DataFrame:
    """Route each answer to 'api', 'scrape' or 'error', with its resource count and latest flag."""
    body_ok = whole_json("body") & F.ltrim("body").startswith("{")
    success = F.from_json("body", "struct<success: boolean>").getField("success")
    ok = F.col("status").between(200, 399)
    route = (
        F.when(F.col("status").isNull(), F.lit("error"))
        .when(ok & body_ok & F.coalesce(success, F.lit(False)), F.lit("api"))
        .when(ok, F.lit("error"))
        .when(F.col("status") >= 400, F.lit("scrape"))
        .otherwise(F.lit("error"))
    )
    n_res = F.coalesce(F.json_array_length(F.get_json_object("body", "$.result.resources")), F.lit(0))
    return catalog_responses.select(
        "response_id", "dataset_slug", "ano", route.alias("route"), n_res.cast("int").alias("_n"), "fetched_at",
    ).select(
        "response_id", "dataset_slug", "ano", "route",
        F.when(F.col("route") == "api", F.col("_n")).alias("n_resources"),
        _latest_flag("dataset_slug", F.desc("fetched_at"), F.desc("response_id")).alias("latest"),
    )


def catalog_resources(catalog_responses: DataFrame, routes: DataFrame | None = None) -> DataFrame:
    """One row per listed resource of every answer routed to the API, in list order."""
    routes = routes if routes is not None else route_catalog_responses(catalog_responses)
    api = routes.where(F.col("route") == "api").select("response_id")
    rows = catalog_responses.join(api, "response_id", "left_semi")
    parsed = rows.select(
        "response_id", "dataset_slug", "ano",
        F.posexplode(F.from_json("body", _RESOURCE_SCHEMA).getField("result").getField("resources")),
    )
    return parsed.select(
        "response_id", "dataset_slug", "ano", F.col("pos").cast("int").alias("pos"),
        F.col("col.id").alias("resource_id"), F.col("col.name").alias("name"),
        F.col("col.format").alias("format"), F.col("col.url").alias("url"),
    )


def extract_resource_links(dataset_pages: DataFrame, pattern: str = RESOURCE_LINK_PATTERN) -> DataFrame:
    """Resource links of each status-200 dataset page, left to right, made absolute."""
    pages = dataset_pages.where(F.col("status") == 200)
    found = pages.select(
        "page_id", "dataset_slug", url_origin("url").alias("_origin"),
        F.posexplode(F.regexp_extract_all("html", F.lit(pattern), 1)).alias("pos", "path"),
    )
    return found.select(
        "page_id", "dataset_slug", F.col("pos").cast("int").alias("pos"), "path",
        F.concat("_origin", "path").alias("link"),
    )


def dedupe_links(links: DataFrame) -> DataFrame:
    """Each link once per page, at its first position, ranked in first-seen order."""
    firsts = links.groupBy("page_id", "dataset_slug", "link").agg(F.min("pos").alias("first_pos"))
    w = Window.partitionBy("page_id").orderBy("first_pos")
    return firsts.withColumn("rank", F.row_number().over(w))


def extract_data_url(resource_pages: DataFrame, pattern: str = DATA_URL_PATTERN) -> DataFrame:
    """The first ZIP or CSV address of each status-200 resource page, entities decoded."""
    pages = resource_pages.where((F.col("status") == 200) & F.col("html").rlike(pattern))
    return pages.select("page_id", "url", html_unescape(F.regexp_extract("html", pattern, 0)).alias("data_url"))


def extract_title(resource_pages: DataFrame, pattern: str = TITLE_PATTERN) -> DataFrame:
    """Title of each status-200 resource page, else the last segment of its address."""
    pages = resource_pages.where(F.col("status") == 200)
    heading = F.regexp_replace(F.regexp_extract("html", pattern, 1), "<[^>]+>", "")
    name = F.when(F.col("html").rlike(pattern), html_unescape(trim_ws(heading))).otherwise(
        F.substring_index("url", "/", -1)
    )
    return pages.select("page_id", "url", name.alias("name"))


def latest_routes(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("latest")).select("response_id", "dataset_slug", "ano", "route")


def scrape_resources(catalog_responses: DataFrame, dataset_pages: DataFrame, resource_pages: DataFrame,
                     routes: DataFrame | None = None) -> DataFrame:
    """Resource lists rebuilt from dataset and resource pages for datasets routed to scraping."""
    routes = routes if routes is not None else route_catalog_responses(catalog_responses)
    datasets = latest_routes(routes).where(F.col("route") == "scrape").select("dataset_slug", "ano")
    page_w = Window.partitionBy("dataset_slug").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    latest_page = dataset_pages.withColumn("_rn", F.row_number().over(page_w)).where("_rn = 1").drop("_rn")
    latest_page = latest_page.join(datasets.select("dataset_slug"), "dataset_slug", "left_semi")
    links = dedupe_links(extract_resource_links(latest_page))
    res_w = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    latest_res = resource_pages.withColumn("_rn", F.row_number().over(res_w)).where("_rn = 1").drop("_rn")
    latest_res = latest_res.join(links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    details = (
        latest_res.select("page_id", "url", "status")
        .join(extract_data_url(latest_res).select("page_id", "data_url"), "page_id", "left")
        .join(extract_title(latest_res).select("page_id", "name"), "page_id", "left")
        .drop("page_id")
    )
    linked = links.join(details.withColumnRenamed("url", "link"), "link", "left")
    bad_links = linked.where(F.col("status").isNull() | (F.col("status") != 200)).select("dataset_slug").distinct()
    page_state = datasets.join(
        latest_page.select("dataset_slug", F.col("status").alias("_page_status")), "dataset_slug", "left"
    ).join(bad_links.withColumn("_bad_link", F.lit(True)), "dataset_slug", "left")
    failed = page_state.where(
        F.col("_page_status").isNull() | (F.col("_page_status") != 200) | F.col("_bad_link").isNotNull()
    )
    good = page_state.join(failed.select("dataset_slug"), "dataset_slug", "left_anti").select("dataset_slug", "ano")
    rows = linked.where(F.col("data_url").isNotNull()).join(good, "dataset_slug")
    w = Window.partitionBy("dataset_slug").orderBy("rank")
    ok_rows = rows.select(
        "dataset_slug", "ano", (F.row_number().over(w) - 1).cast("int").alias("pos"), "name",
        F.lit("CSV").alias("format"), F.col("data_url").alias("url"), F.lit(None).cast("string").alias("error"),
    )
    failed_rows = failed.select(
        "dataset_slug", "ano", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("format"), F.lit(None).cast("string").alias("url"),
        F.lit("page failed").alias("error"),
    )
    return ok_rows.unionByName(failed_rows)


def resolve_resources(catalog_responses: DataFrame, dataset_pages: DataFrame, resource_pages: DataFrame) -> DataFrame:
    """One resource list per dataset: from its latest API answer, or from scraped pages."""
    routes = route_catalog_responses(catalog_responses)
    latest_api = latest_routes(routes).where(F.col("route") == "api").select("response_id")
    api = catalog_resources(catalog_responses, routes).join(latest_api, "response_id", "left_semi").select(
        "dataset_slug", "ano", F.lit("api").alias("source"), "pos", "name", "format", "url"
    )
    scraped = scrape_resources(catalog_responses, dataset_pages, resource_pages, routes).where(
        F.col("error").isNull()
    ).select("dataset_slug", "ano", F.lit("scrape").alias("source"), "pos", "name", "format", "url")
    return api.unionByName(scraped)


def filter_monthly_csv(resources: DataFrame, marker: str = MONTHLY_CSV_MARKER) -> DataFrame:
    """Resources whose format is CSV (any case) and whose URL holds the monthly-file marker."""
    keep = (F.upper("format") == "CSV") & F.col("url").contains(marker)
    return resources.where(F.coalesce(keep, F.lit(False))).select("dataset_slug", "ano", "pos", "name", "format", "url")


def with_month_number(resources: DataFrame) -> DataFrame:
    return resources.withColumn("month", month_number("name"))


def order_by_month(monthly: DataFrame) -> DataFrame:
    """Rank each dataset's monthly files by calendar month, then catalog position."""
    w = Window.partitionBy("dataset_slug").orderBy("month", "pos")
    return with_month_number(monthly).withColumn("rank", F.row_number().over(w)).select(
        "dataset_slug", "ano", "pos", "name", "url", "month", "rank"
    )


def pick_nth_resource(catalog_responses: DataFrame, ordered: DataFrame, n: int = 1) -> DataFrame:
    """The n-th monthly file of each dataset by month order, with the count available."""
    slugs = catalog_responses.select("dataset_slug").distinct()
    counts = ordered.groupBy("dataset_slug").agg(
        F.count(F.lit(1)).cast("int").alias("available"), F.max(F.when(F.col("rank") == n, F.col("url"))).alias("_url")
    )
    out = slugs.join(counts, "dataset_slug", "left").withColumn("available", F.coalesce("available", F.lit(0)))
    in_range = (F.lit(n) >= 1) & (F.lit(n) <= F.col("available"))
    return out.select(
        "dataset_slug", "available", F.when(in_range, F.col("_url")).alias("url"),
        F.when(~in_range, F.lit("position out of range")).alias("error"),
    )


def object_key(ordered: DataFrame) -> DataFrame:
    """Raw-zone key of each ordered monthly file: pni/ano=<year>/<slug><extension>."""
    key = F.concat(
        F.lit("pni/ano="), F.col("ano").cast("string"), F.lit("/"), slugify("name"), url_extension("url")
    )
    return ordered.withColumn("object_key", key)


def key_collisions(keyed: DataFrame) -> DataFrame:
    """Object keys shared by several files, their URLs in (dataset, rank) order and the winner."""
    grouped = keyed.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("dataset_slug", "rank", "url"))).alias("_l")
    ).where(F.col("n") >= 2)
    urls = F.transform("_l", lambda x: x.getField("url"))
    return grouped.select("object_key", "n", urls.alias("urls"), F.element_at(urls, -1).alias("winner"))
