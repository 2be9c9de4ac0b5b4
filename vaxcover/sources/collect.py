"""Collect a portal's catalog answers, pages, monthly dose files and population estimates.

Answers yield the next addresses: a catalog answer lists files, or its failure leads to a page,
whose links lead to others. Each distinct address is asked once and its answer stored once,
in the tables that all other jobs read; a failed request stops nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.functions.text import html_unescape
from vaxcover.runtime import broadcast_if_small, checkpointed, read_table
from vaxcover.sources import catalog, landing
from vaxcover.sources.download import place_files
from vaxcover.sources.web import LiveWeb, RecordedWeb

#: Slug of a year's dose dataset on the portal.
DATASET_SLUG = "doses-aplicadas-pelo-programa-de-nacional-de-imunizacoes-pni-{ano}"


def yearly_datasets(spark: SparkSession, years: list[int], slug: str = DATASET_SLUG) -> DataFrame:
    """(dataset_slug, ano) of each year; ``slug`` may hold ``{ano}`` or name one dataset."""
    return spark.createDataFrame([(slug.format(ano=ano), ano) for ano in years], "dataset_slug string, ano int")


class Collection:
    """One run over some datasets. Each step stores its answers as a table below ``folder``,
    which must not hold these tables yet."""

    def __init__(self, datasets: DataFrame, folder: str, web: LiveWeb | RecordedWeb, portal: str = catalog.DEFAULT_PORTAL):
        self.spark, self.folder, self.web = datasets.sparkSession, folder.rstrip("/"), web
        self.requests = checkpointed(catalog.source_requests(datasets, portal))

    def stored(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}.parquet")
        return read_table(self.spark, self.folder, name)

    def _answers(self, requests: DataFrame, body: str, number: str) -> DataFrame:
        """Ask for the ``url`` of each request once and keep the requests' other columns."""
        found = self.web.answers(requests.select("url").distinct()).join(broadcast_if_small(requests), "url")
        others = [c for c in requests.columns if c != "url"]
        return found.select(F.xxhash64("url", *others).alias(number), *others, "url", "status", F.decode("body", "UTF-8").alias(body),
                            F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"))

    def catalogs_and_pages(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Catalog answers, and the pages of datasets that the catalog failed on."""
        asked = self.requests.select("dataset_slug", "ano", F.col("catalog_url").alias("url"))
        answers = self.stored(self._answers(asked, "body", "response_id"), "catalog_responses")
        unlisted = catalog.latest_routes(catalog.route_catalog_responses(answers)).where("route = 'scrape'")
        to_scrape = self.requests.join(unlisted, "dataset_slug", "left_semi").select("dataset_slug", F.col("page_url").alias("url")).distinct()
        dataset_pages = self.stored(self._answers(to_scrape, "html", "page_id"), "dataset_pages")
        links = catalog.dedupe_links(catalog.extract_resource_links(dataset_pages)).select(F.col("link").alias("url")).distinct()
        return answers, dataset_pages, self.stored(self._answers(links, "html", "page_id"), "resource_pages")

    def populations(self) -> DataFrame:
        """Population answers of the datasets' years."""
        asked = self.requests.select("ano", F.col("population_url").alias("url")).distinct()
        return self.stored(self._answers(asked, "body", "response_id"), "population_responses")


def collect_datasets(datasets: DataFrame, folder: str, portal: str = catalog.DEFAULT_PORTAL,
                     timeout: float = 300.0, partitions: int = 32) -> DataFrame:
    """Fetch everything about ``datasets`` (``dataset_slug``, ``ano``) into tables and return
    ``dose_archives``, which holds the files themselves (up to 2 GB each).

    A failed request is stored with its status and no content, so a later look at the tables
    shows what is missing. ``partitions`` bounds how many requests run at once.
    """
    run = Collection(datasets, folder, LiveWeb(timeout, partitions), portal)
    monthly = catalog.filter_monthly_csv(catalog.resolve_resources(*run.catalogs_and_pages()))
    files = run.web.answers(monthly.select(html_unescape("url").alias("url")))
    return run.stored(files.select(F.xxhash64("url").alias("archive_id"), F.col("url").alias("source_url"), "status",
                                   F.when(F.col("status") == 200, F.col("body")).alias("content"), "fetched_at"), "dose_archives")


def _logged(kind: str, answers: DataFrame, sha256: str, size: str, missing: str) -> DataFrame:
    """One log row per address."""
    error = (F.when(~F.col("status").between(200, 399), F.concat(F.lit("http "), F.col("status").cast("string")))
             .when(F.col("status").isNull() | F.expr(missing), F.lit("no answer")))
    rows = answers.select("url", "status", F.expr(sha256).alias("sha256"), F.expr(size).cast("long").alias("size"), error.alias("error"))
    return rows.dropDuplicates(["url"]).select(F.lit(kind).alias("kind"), "url", "status", *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("size", "sha256")], "error")


def ingest_sources(datasets: DataFrame, root: str, web: LiveWeb | RecordedWeb, portal: str = catalog.DEFAULT_PORTAL) -> DataFrame:
    """Run the whole ingestion for some (``dataset_slug``, ``ano``) and return its request log.

    Answers become tables below ``root/tables``, which must be new. Every monthly file is stored
    unchanged, whatever its size, under its key in ``root/raw``; where several files share a
    key, the last one by dataset and month that was fetched stays. Each year's population goes
    there as CSV. The log, also stored as ``root/_manifests/requests``, has one row per kind of
    request and distinct address: ``status``, and the body's ``size`` and ``sha256`` or the ``error``.
    """
    root = root.rstrip("/")
    run = Collection(datasets, f"{root}/tables", web, portal)
    answers, dataset_pages, resource_pages = run.catalogs_and_pages()
    populations = run.populations()
    landing.land_population_years(populations, f"{root}/raw")

    monthly = landing.monthly_files(answers, dataset_pages, resource_pages).withColumn("url", html_unescape("url"))
    arrivals = F.concat(F.lit(f"_entrada/{uuid.uuid4().hex}/"), F.sha2("url", 256))
    asked = checkpointed(monthly.where("url is not null").select("url").distinct().withColumn("key", arrivals))
    files = run.stored(web.save(asked, f"{root}/raw"), "dose_files")
    whole = asked.join(files.where("status between 200 and 399 and sha256 is not null").select("url"), "url")
    kept = monthly.join(whole, "url").groupBy("object_key").agg(F.max_by("key", F.struct("dataset_slug", "rank")).alias("key"))
    # files that lost their key to a later one are kept beside it
    own = F.concat(F.lit("pni/substituidos/"), F.substring_index("key", "/", -1))
    moves = whole.join(kept.groupBy("key").agg(F.collect_list("object_key").alias("object_keys")), "key", "left")
    place_files(moves.select("key", F.coalesce("object_keys", F.array(own)).alias("object_keys")), f"{root}/raw")

    log = _logged("file", files, "sha256", "size", "sha256 is null")
    for kind, table, body in (("catalog", answers, "body"), ("population", populations, "body"), ("dataset page", dataset_pages, "html"), ("resource page", resource_pages, "html")):
        log = log.unionByName(_logged(kind, table, f"sha2({body}, 256)", f"octet_length({body})", f"{body} is null"))
    log.write.mode("overwrite").parquet(f"{root}/_manifests/requests")
    return run.spark.read.parquet(f"{root}/_manifests/requests")
