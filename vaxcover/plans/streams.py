"""Streaming jobs run to completion over one input folder (all available data, then stop)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxcover.operators import cleaning
from vaxcover.runtime import Tables, scratch_dir
from vaxcover.sources import trusted_store
from vaxcover.streaming import doses as streams


def stream_dose_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    folder = out_root or scratch_dir(spark, "ingest")
    t = Tables(spark, root)
    rows = streams.stream_table(spark, root, "dose_rows")
    streams.run_dose_ingest(rows, t.municipalities, t.vaccine_schedule, folder, f"{folder}/_checkpoint")
    return trusted_store.read_trusted(spark, folder).select(*cleaning.TRUSTED_COLUMNS)


def stream_daily_doses(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    folder = out_root or scratch_dir(spark, "daily")
    t = Tables(spark, root)
    rows = streams.stream_table(spark, root, "dose_rows")
    streams.run_daily_doses(rows, t.municipalities, t.vaccine_schedule, folder, f"{folder}/_checkpoint")
    return streams.daily_counts(spark.read.parquet(f"{folder}/changes"))


def stream_windowed_doses_with_watermark(spark: SparkSession, root: str, out_root: str | None = None,
                                         lateness: str = "30 days") -> DataFrame:
    folder = out_root or scratch_dir(spark, "weekly")
    t = Tables(spark, root)
    rows = streams.stream_table(spark, root, "dose_rows")
    streams.run_weekly_doses(rows, t.municipalities, t.vaccine_schedule, f"{folder}/weeks", f"{folder}/_checkpoint",
                             lateness)
    return spark.read.parquet(f"{folder}/weeks")


def stream_archive_manifest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    folder = out_root or scratch_dir(spark, "manifest")
    archives = streams.stream_table(spark, root, "dose_archives")
    streams.run_archive_manifest(archives, f"{folder}/manifest", f"{folder}/_checkpoint")
    return spark.read.parquet(f"{folder}/manifest")
