"""Stored dose files turned into one table of all their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.operators.cleaning import FILE_COLUMNS
from vaxcover.sources import landing
from vaxcover.sources.archives import fetched_files, latest_fetch_per_url, read_stored_files


def store_latest_files(archives: DataFrame, root: str) -> DataFrame:
    """Store each address's latest fetched content unchanged below ``root/raw/pni/enderecos``.

    Returns ``source_url`` and ``path`` of each. An address whose latest fetch failed has none.
    """
    latest = fetched_files(latest_fetch_per_url(archives)).withColumn(
        "object_key", F.concat(F.lit("pni/enderecos/"), F.sha2("source_url", 256)))
    raw = f"{root.rstrip('/')}/raw"
    landing.store_files(latest.withColumn("sha256", F.sha2("content", 256)), raw)
    return latest.select("source_url", F.concat(F.lit(f"{raw}/"), "object_key").alias("path"))


def convert_raw_files(files: DataFrame, root: str) -> DataFrame:
    """Write the records of stored files (``source_url``, ``path``) as a table and return it.

    ZIPs give every CSV member, plain CSV files their whole content. What can't be read in
    full gives no records but a row with the reason in ``root/_manifests/arquivos_ilegiveis``,
    and doesn't stop the others. A rerun replaces both tables by the same rows.
    """
    spark, root = files.sparkSession, root.rstrip("/")
    table = f"{root}/raw/pni_registros"
    read_stored_files(files).drop("member").write.mode("overwrite").parquet(table)
    rows = spark.read.parquet(table)
    rows.where("error is not null").select("source_url", "member_pos", "error").write.mode("overwrite").parquet(f"{root}/_manifests/arquivos_ilegiveis")
    return rows.where("error is null").select("source_url", "member_pos", "row_num", *FILE_COLUMNS)
