"""From fetched dose files to trusted doses and coverage, with an account of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.functions.text import trim_ws
from vaxcover.operators import cleaning, coverage, dimensions
from vaxcover.runtime import Tables, broadcast_if_small, scratch_dir
from vaxcover.sources import trusted_store
from vaxcover.sources.archives import latest_fetch_per_url, read_fetched_files
from vaxcover.sources.zones import write_zone

#: Why a record without an id is rejected: later versions of it couldn't be told.
NO_ID = "missing_id"


def file_year(source_url: str, fetched_at: str) -> F.Column:
    """Year of a dose file: the one in its address, else the year it was fetched in."""
    return F.coalesce(F.regexp_extract(source_url, "/(20[0-9]{2})/", 1).try_cast("int"), F.year(fetched_at))


def cleaned_records(records: DataFrame, municipalities: DataFrame, schedule: DataFrame) -> DataFrame:
    """The latest version of each record, cleaned, and every record without an id, rejected.

    ``records`` has the columns of ``dose_rows``. Records without an id are never versions of
    each other, so they are set apart first and each of them stays.
    """
    lookups = cleaning.CleaningLookups.build(records, municipalities, schedule)
    unnamed = F.coalesce(trim_ws("record_id"), F.lit("")) == ""
    latest = cleaning.latest_record_versions(records.where(~unnamed)).drop("versions", "copies")
    rows = latest.unionByName(records.where(unnamed)).withColumn("version", cleaning.version_key())
    cleaned = cleaning.clean_rows(rows, lookups)
    return cleaned.withColumn("reject_reason", F.when(unnamed, F.lit(NO_ID)).otherwise(F.col("reject_reason"))).select(*trusted_store.STORED_COLUMNS)


def load_dose_files(archives: DataFrame, municipalities: DataFrame, schedule: DataFrame, age_population: DataFrame, root: str) -> DataFrame:
    """Load the latest copy of every fetched file and account for each of its records.

    Accepted records go to the trusted zone below ``root``, rejected ones to its quarantine with
    their reason, and the coverage they give to the refined zone. A file that can't be read in
    full loads nothing and doesn't stop the others. Returns one row per ``source_url``, also
    stored as ``root/_manifests/dose_loads``: ``records`` in the file, those ``accepted``,
    ``rejected`` or ``replaced`` (by another version or copy), the accepted ones ``counted``
    in a coverage cell, and the ``error`` of a file that loads nothing. Loading the same files
    again leaves the same tables.
    """
    spark, root = archives.sparkSession, root.rstrip("/")
    latest = latest_fetch_per_url(archives)
    files = latest.select("source_url", "fetched_at", ((F.col("status") != 200) | F.col("content").isNull()).alias("failed"))
    stage = scratch_dir(spark, "load")
    read_fetched_files(latest, "source_url").write.parquet(f"{stage}/read")
    read = spark.read.parquet(f"{stage}/read")
    rows = read.where("error is null").join(broadcast_if_small(files), "source_url").withColumns(
        {"source_key": F.col("source_url"), "ingested_at": F.col("fetched_at"), "ano": file_year("source_url", "fetched_at")})
    trusted_store.write_trusted(cleaned_records(rows.select(*cleaning.DOSE_COLUMNS), municipalities, schedule), root)

    trusted = trusted_store.read_trusted(spark, root).withColumn("source_url", F.col("version.source_key"))
    banded = coverage.banded_doses(trusted, dimensions.age_band_lookup(age_population))
    population = dimensions.population_by_band(age_population, municipalities)
    write_zone(coverage.coverage_fact(banded, population, schedule), root, "refined", "coverage_fact")
    celled = banded.join(population.select("municipality_code", "ano", "age_min"), ["municipality_code", "ano", "age_min"], "left_semi")
    parts = [read.groupBy("source_url").agg(F.count("row_num").alias("records"), F.max("error").alias("error")),
             trusted.groupBy("source_url").agg(F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"), F.count("reject_reason").alias("rejected")),
             celled.groupBy("source_url").agg(F.count(F.lit(1)).alias("counted"))]
    account = files
    for part in parts:
        account = account.join(part, "source_url", "left")
    account = account.fillna(0, ["records", "accepted", "rejected", "counted"]).select(
        "source_url", "records", "accepted", "rejected", (F.col("records") - F.col("accepted") - F.col("rejected")).alias("replaced"), "counted",
        F.when(F.col("failed"), F.lit("failed fetch")).otherwise(F.col("error")).alias("error"))
    account.write.mode("overwrite").parquet(f"{root}/_manifests/dose_loads")
    return spark.read.parquet(f"{root}/_manifests/dose_loads")


def load_dose_records(spark: SparkSession, root: str, zone_root: str | None = None) -> DataFrame:
    """Load all fetched dose files of a folder into the zones below ``zone_root``."""
    t = Tables(spark, root)
    return load_dose_files(t.dose_archives, t.municipalities, t.vaccine_schedule, t.age_population, zone_root or scratch_dir(spark, "zones"))
