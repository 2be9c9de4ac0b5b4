"""Structured Streaming jobs over arriving dose records and fetched files.

* :func:`run_dose_ingest` upserts each micro-batch into the stored trusted table
  (``foreachBatch`` + an idempotent merge), so a replayed batch changes nothing.
* :func:`run_daily_doses` stores the versions that each batch brings and, compared
  with those of earlier batches, the changes of the counts. Both are stored per
  batch id, so a replay overwrites its own output instead of adding to it.
* :func:`run_weekly_doses` counts doses per municipality and week of the dose
  date with a watermark, dropping records later than the allowance.
* :func:`run_archive_manifest` hashes each fetched file once into an
  append-only manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.operators import cleaning
from vaxcover.sources import trusted_store


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder``: a directory of files, or one file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- trusted ingest -------------------------------------------------------------------------


def run_dose_ingest(doses: DataFrame, municipalities: DataFrame, schedule: DataFrame, store_root: str,
                    checkpoint: str) -> None:
    """Consume all available dose rows, merging every micro-batch into the trusted store."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lookups = cleaning.CleaningLookups.build(batch, municipalities, schedule)
        trusted_store.merge_batch(batch.sparkSession, trusted_store.clean_batch(batch, lookups), store_root)

    _run(doses.writeStream.foreachBatch(each_batch), checkpoint)


# --- daily counts ---------------------------------------------------------------------------

CELL = ["municipality_code", "dose_date", "vaccine_code"]


def count_changes(latest: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Changes of the counts per (municipality, dose date, vaccine): -1 for the cell of each replaced
    accepted version, +1 for that of the new one.

    ``latest`` has one row per record (``record_id``, ``version``, ``accepted`` and the cell),
    ``earlier`` all versions seen before.
    """
    new = F.struct("version", "accepted", *CELL)
    now = latest.select("record_id", new.alias("new"))
    if earlier is None:
        cells = now.select("new.*", F.lit(1).alias("delta"))
    else:
        known = earlier.join(now.select("record_id"), "record_id", "left_semi").groupBy("record_id").agg(F.max(new).alias("old"))
        newer = now.join(known, "record_id", "left").where("old is null or new.version > old.version")
        sides = F.array(F.struct("old.*", F.lit(-1).alias("delta")), F.struct("new.*", F.lit(1).alias("delta")))
        cells = newer.select(F.inline(sides))
    return cells.where("accepted").groupBy(*CELL).agg(F.sum("delta").cast("int").alias("delta")).where("delta <> 0")


def daily_counts(changes: DataFrame) -> DataFrame:
    """Current doses per cell: the sum of all stored changes, cells at zero left out."""
    return (
        changes.groupBy("municipality_code", "dose_date", "vaccine_code")
        .agg(F.sum("delta").cast("long").alias("doses"))
        .where(F.col("doses") > 0)
    )


def run_daily_doses(doses: DataFrame, municipalities: DataFrame, schedule: DataFrame, out_root: str,
                    checkpoint: str) -> None:
    """Consume all available rows; store changes per batch and the updated counts of touched cells."""
    changes_path = f"{out_root}/changes"
    updates_path = f"{out_root}/updates"
    versions_path = f"{out_root}/versions"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lookups = cleaning.CleaningLookups.build(batch, municipalities, schedule)
        cleaned = trusted_store.clean_batch(batch, lookups).select("record_id", "version", F.col("reject_reason").isNull().alias("accepted"), *CELL)
        own_path = f"{versions_path}/batch_id={batch_id}"
        cleaned.write.mode("overwrite").option("compression", trusted_store.CODEC).parquet(own_path)
        seen = spark.read.schema(cleaned.withColumn("batch_id", F.lit(0).cast("long")).schema).parquet(versions_path)
        latest = seen.where(F.col("batch_id") == batch_id)
        changes = count_changes(latest, seen.where(F.col("batch_id") < batch_id) if batch_id else None)
        (changes.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes_path))
        stored = spark.read.parquet(changes_path)
        touched = stored.where(F.col("batch_id") == batch_id).select(
            "municipality_code", "dose_date", "vaccine_code").distinct()
        totals = stored.join(touched, ["municipality_code", "dose_date", "vaccine_code"], "left_semi").groupBy(
            "municipality_code", "dose_date", "vaccine_code").agg(F.sum("delta").cast("long").alias("doses"))
        (totals.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(updates_path))

    _run(doses.writeStream.foreachBatch(each_batch), checkpoint)


# --- weekly windows -------------------------------------------------------------------------

DAY_SECONDS = 86_400


def weekly_doses(doses: DataFrame, lookups: cleaning.CleaningLookups, lateness: str = "30 days") -> DataFrame:
    """Accepted doses per municipality and week (Monday start) of the dose date; a week
    closes once the watermark passes its end, and later records are dropped. Each record
    counts once, at its first arrival.

    A dose dated after the day it arrived is a typing error. It isn't counted, as its date
    would move the watermark and close weeks that are still filling. Days are counted in
    UTC, so weeks are the same in every session time zone."""
    arrived = F.coalesce("ingested_at", F.current_timestamp())
    cleaned = cleaning.clean_rows(doses, lookups).where(
        F.col("reject_reason").isNull() & (F.unix_date("dose_date") <= F.floor(F.unix_seconds(arrived) / DAY_SECONDS)))
    midnight = F.timestamp_seconds(F.unix_date("dose_date").cast("long") * DAY_SECONDS)
    timed = cleaned.withColumn("event_time", midnight).withWatermark("event_time", lateness)
    unique = timed.dropDuplicatesWithinWatermark(["record_id"])
    first_day = F.floor(F.unix_seconds("week.start") / DAY_SECONDS).cast("int")
    return unique.groupBy(F.window("event_time", "7 days", startTime="4 days").alias("week"), "municipality_code").agg(
        F.count(F.lit(1)).alias("doses")
    ).select(F.date_from_unix_date(first_day).alias("week_start"), "municipality_code", "doses")


def run_weekly_doses(doses: DataFrame, municipalities: DataFrame, schedule: DataFrame, out_path: str,
                     checkpoint: str, lateness: str = "30 days") -> None:
    lookups = cleaning.CleaningLookups.rowwise(municipalities, schedule)
    writer = weekly_doses(doses, lookups, lateness).writeStream.outputMode("append").format("parquet").option(
        "path", out_path
    )
    _run(writer, checkpoint)


# --- archive manifest -----------------------------------------------------------------------


def run_archive_manifest(archives: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append the SHA-256 and size of every newly fetched file to the manifest table."""
    hashed = archives.where(F.col("content").isNotNull()).select(
        "archive_id", "source_url", F.sha2("content", 256).alias("sha256"), F.length("content").cast("long").alias("size")
    )
    _run(hashed.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint)
