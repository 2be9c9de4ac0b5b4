"""Raw, trusted and refined zones: year-partitioned tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONES = ("raw", "trusted", "refined")


def zone_path(root: str, zone: str, table: str) -> str:
    if zone not in ZONES:
        raise ValueError(f"zone must be one of {ZONES}")
    return f"{root.rstrip('/')}/{zone}/{table}"


def write_zone(df: DataFrame, root: str, zone: str, table: str, partition_col: str = "ano") -> str:
    """Write ``df`` partitioned by year, replacing only the years it holds.

    Spark stages the new files and swaps each touched partition in at commit
    (dynamic partition overwrite), so untouched years are never rewritten and a
    rerun with the same rows leaves the same contents.
    """
    path = zone_path(root, zone, table)
    (
        df.hint("rebalance", partition_col)  # a year of many rows is written by many tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path


def read_zone(spark: SparkSession, root: str, zone: str, table: str) -> DataFrame:
    return spark.read.parquet(zone_path(root, zone, table))


def clear_years(like: DataFrame, root: str, zone: str, table: str, years: list[int], partition_col: str = "ano") -> None:
    """Leave these years of a table without rows. Their folders stay, with the columns of ``like``."""
    for year in years:
        path = f"{zone_path(root, zone, table)}/{partition_col}={year}"
        like.drop(partition_col).limit(0).write.mode("overwrite").parquet(path)
