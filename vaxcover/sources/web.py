"""Where answers come from: the web itself, or tables that hold what it answered before.

Both give the same columns, so a collection run can be repeated without a network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.runtime import Tables, broadcast_if_small
from vaxcover.sources import catalog, landing
from vaxcover.sources.archives import latest_fetch_per_url
from vaxcover.sources.download import save_urls
from vaxcover.sources.fetch import fetch_urls


@dataclass
class LiveWeb:
    """Requests over HTTP. ``partitions`` bounds how many run at once."""

    timeout: float = 300.0
    partitions: int = 32

    def answers(self, urls: DataFrame) -> DataFrame:
        """``url``, ``status``, ``body`` (bytes) and ``fetched_at`` of each distinct ``url``."""
        return fetch_urls(urls, self.timeout, self.partitions).select("url", "status", "body", "fetched_at")

    def save(self, urls: DataFrame, root: str) -> DataFrame:
        """Store what each ``url`` answers, of any size, as ``root/<key>``; return ``url``,
        ``status``, ``sha256`` and ``size``."""
        return save_urls(urls, root, self.timeout, self.partitions)


@dataclass
class RecordedWeb:
    """Answers kept in the tables ``catalog_responses``, ``dataset_pages``, ``resource_pages``,
    ``population_responses`` and ``dose_archives``. Of several for one address the latest counts."""

    tables: Tables
    portal: str = catalog.DEFAULT_PORTAL

    def answers(self, urls: DataFrame) -> DataFrame:
        t = self.tables
        known = [(t.catalog_responses, catalog.catalog_url(self.portal), "response_id", "body"),
                 (t.population_responses, catalog.population_url(self.portal), "response_id", "body"),
                 (t.dataset_pages, catalog.page_url(self.portal), "page_id", "html"), (t.resource_pages, F.col("url"), "page_id", "html")]
        found = None
        for table, url, number, body in known:
            asked = table.withColumn("url", url).join(broadcast_if_small(urls), "url", "left_semi")
            newest = asked.groupBy("url").agg(F.max_by(F.struct("status", F.col(body).cast("binary").alias("body"), "fetched_at"), F.struct("fetched_at", number)).alias("a"))
            found = newest if found is None else found.unionByName(newest)
        return urls.select("url").distinct().join(found, "url", "left").select("url", "a.status", "a.body", "a.fetched_at")

    def save(self, urls: DataFrame, root: str) -> DataFrame:
        asked = urls.withColumnRenamed("url", "source_url")
        files = latest_fetch_per_url(self.tables.dose_archives).withColumn("sha256", F.sha2("content", 256))
        stored = files.join(broadcast_if_small(asked), "source_url").where("status between 200 and 399 and content is not null")
        landing.store_files(stored.withColumnRenamed("key", "object_key"), root)
        figures = files.select("source_url", "status", "sha256", F.length("content").cast("long").alias("size"))
        return asked.join(figures, "source_url", "left").select(F.col("source_url").alias("url"), "status", "sha256", "size")
