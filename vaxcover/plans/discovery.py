"""Jobs over the catalog answers and fetched pages of one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxcover.functions.text import slugify as slug_column
from vaxcover.runtime import Tables, scratch_dir
from vaxcover.sources import catalog, collect, landing, population
from vaxcover.sources.web import RecordedWeb


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def source_requests(spark: SparkSession, root: str, portal: str = catalog.DEFAULT_PORTAL) -> DataFrame:
    return catalog.source_requests(_t(spark, root).catalog_responses, portal)


def route_catalog_responses(spark: SparkSession, root: str) -> DataFrame:
    return catalog.route_catalog_responses(_t(spark, root).catalog_responses)


def catalog_resources(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_resources(_t(spark, root).catalog_responses)


def extract_resource_links(spark: SparkSession, root: str) -> DataFrame:
    return catalog.extract_resource_links(_t(spark, root).dataset_pages)


def dedupe_links(spark: SparkSession, root: str) -> DataFrame:
    links = catalog.extract_resource_links(_t(spark, root).dataset_pages)
    return catalog.dedupe_links(links).select("page_id", "dataset_slug", "link", "first_pos", "rank")


def extract_data_url(spark: SparkSession, root: str) -> DataFrame:
    return catalog.extract_data_url(_t(spark, root).resource_pages)


def extract_title(spark: SparkSession, root: str) -> DataFrame:
    return catalog.extract_title(_t(spark, root).resource_pages)


def scrape_resources(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.scrape_resources(t.catalog_responses, t.dataset_pages, t.resource_pages)


def resolve_resources(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.resolve_resources(t.catalog_responses, t.dataset_pages, t.resource_pages)


def filter_monthly_csv(spark: SparkSession, root: str) -> DataFrame:
    return catalog.filter_monthly_csv(resolve_resources(spark, root))


def month_number(spark: SparkSession, root: str) -> DataFrame:
    return catalog.with_month_number(resolve_resources(spark, root)).select("dataset_slug", "pos", "name", "month")


def order_by_month(spark: SparkSession, root: str) -> DataFrame:
    return catalog.order_by_month(filter_monthly_csv(spark, root))


def pick_nth_resource(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return catalog.pick_nth_resource(_t(spark, root).catalog_responses, order_by_month(spark, root), n)


def slugify(spark: SparkSession, root: str) -> DataFrame:
    res = resolve_resources(spark, root)
    return res.select("dataset_slug", "pos", "name", slug_column("name").alias("slug"))


def object_key(spark: SparkSession, root: str) -> DataFrame:
    return catalog.object_key(order_by_month(spark, root)).select("dataset_slug", "pos", "rank", "url", "object_key")


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return catalog.key_collisions(catalog.object_key(order_by_month(spark, root)))


def land_dose_files(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land the monthly files of every dataset; ``raw_root`` defaults to a fresh folder
    below the session's checkpoint folder."""
    t = _t(spark, root)
    keyed = landing.monthly_files(t.catalog_responses, t.dataset_pages, t.resource_pages)
    target = raw_root or f"{scratch_dir(spark, 'zones')}/raw"
    return landing.land_dose_files(keyed, t.dose_archives, target)


def land_population_years(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    target = raw_root or f"{scratch_dir(spark, 'zones')}/raw"
    return landing.land_population_years(_t(spark, root).population_responses, target)


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Resources per year before filtering, and municipalities per landed population year."""
    from pyspark.sql import functions as F

    pni = resolve_resources(spark, root).groupBy("ano").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("pni").alias("source"), "ano", "n"
    )
    years = population.population_years(_t(spark, root).population_responses)
    ibge = years.where(F.col("status") == "landed").select(
        F.lit("ibge").alias("source"), "ano", F.col("municipalities").alias("n")
    )
    return pni.unionByName(ibge)


def population_records(spark: SparkSession, root: str) -> DataFrame:
    return population.population_records(_t(spark, root).population_responses)


def population_table(spark: SparkSession, root: str) -> DataFrame:
    return population.population_table(_t(spark, root).population_responses)


def ingest_sources(spark: SparkSession, root: str, datasets: DataFrame | None = None, zone_root: str | None = None) -> DataFrame:
    """Run the ingestion again from the answers that a folder's tables hold, for all of its
    datasets unless some are given, and return the log of its requests."""
    t = _t(spark, root)
    datasets = datasets if datasets is not None else t.catalog_responses.select("dataset_slug", "ano")
    return collect.ingest_sources(datasets, zone_root or scratch_dir(spark, "ingest"), RecordedWeb(t))
