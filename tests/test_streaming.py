"""Streaming and merge jobs must end where the batch jobs are, whatever the batching or restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vaxcover.operators import cleaning
from vaxcover.runtime import Tables
from vaxcover.sources import trusted_store
from vaxcover.streaming import doses as streams

TRUSTED = cleaning.TRUSTED_COLUMNS


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def expected(tables):
    t = tables
    return cleaning.build_trusted_doses(t.dose_rows, t.municipalities, t.vaccine_schedule).cache()


def _split_by_arrival(spark, dose_rows, folder, parts=4):
    """Write dose_rows as several files in arrival order; return their paths in order."""
    ranked = dose_rows.withColumn("_bucket", F.ntile(parts).over(Window.orderBy("ingested_at", "record_id")))
    paths = []
    for b in range(1, parts + 1):
        path = f"{folder}/part{b}"
        ranked.where(F.col("_bucket") == b).drop("_bucket").write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b, cols):
    left = a.select(*cols)
    right = b.select(*cols)
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def _stream_from(spark, files_dir, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(
        files_dir
    )


def test_stream_ingest_with_restart_equals_batch(spark, tables, expected, scratch):
    t = tables
    src = f"{scratch}/src"
    parts = _split_by_arrival(spark, t.dose_rows, f"{scratch}/parts")
    schema = t.dose_rows.schema
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    # First run sees only the first two files, as if the job stopped there.
    for i, p in enumerate(parts[:2]):
        spark.read.parquet(p).write.parquet(f"{src}/f{i}")
    streams.run_dose_ingest(_stream_from(spark, src, schema), t.municipalities, t.vaccine_schedule, store, ckpt)
    for i, p in enumerate(parts[2:], start=2):
        spark.read.parquet(p).write.parquet(f"{src}/f{i}")
    streams.run_dose_ingest(_stream_from(spark, src, schema), t.municipalities, t.vaccine_schedule, store, ckpt)
    got = trusted_store.read_trusted(spark, store)
    assert got.count() == expected.count()
    assert _same(got, expected, TRUSTED)


def test_replaying_a_batch_changes_nothing(spark, tables, expected, scratch):
    t = tables
    lookups = cleaning.CleaningLookups.build(t.dose_rows, t.municipalities, t.vaccine_schedule)
    store = f"{scratch}/store"
    batch = trusted_store.clean_batch(t.dose_rows, lookups)
    trusted_store.merge_batch(spark, batch, store)
    trusted_store.merge_batch(spark, batch, store)
    assert _same(trusted_store.read_trusted(spark, store), expected, TRUSTED)


@pytest.mark.parametrize("cutoff", ["2021-06-01", "2024-01-01", "2026-06-01"])
def test_upsert_equals_batch_for_any_cutoff(spark, tables, expected, scratch, cutoff):
    t = tables
    lookups = cleaning.CleaningLookups.build(t.dose_rows, t.municipalities, t.vaccine_schedule)
    cut = F.to_timestamp(F.lit(cutoff))
    store = f"{scratch}/store"
    trusted_store.write_trusted(trusted_store.clean_batch(t.dose_rows.where(F.col("ingested_at") < cut), lookups), store)
    trusted_store.merge_batch(spark, trusted_store.clean_batch(t.dose_rows.where(F.col("ingested_at") >= cut), lookups),
                              store)
    assert _same(trusted_store.read_trusted(spark, store), expected, TRUSTED)


def test_daily_counts_stream_equals_batch(spark, tables, expected, scratch):
    t = tables
    src = f"{scratch}/src"
    for i, p in enumerate(_split_by_arrival(spark, t.dose_rows, f"{scratch}/parts")):
        spark.read.parquet(p).write.parquet(f"{src}/f{i}")
    out = f"{scratch}/daily"
    streams.run_daily_doses(_stream_from(spark, src, t.dose_rows.schema), t.municipalities, t.vaccine_schedule, out,
                            f"{scratch}/ckpt")
    got = streams.daily_counts(spark.read.parquet(f"{out}/changes"))
    want = expected.where(F.col("reject_reason").isNull()).groupBy("municipality_code", "dose_date", "vaccine_code").agg(
        F.count(F.lit(1)).alias("doses"))
    assert _same(got, want, ["municipality_code", "dose_date", "vaccine_code", "doses"])


def test_count_changes_move_replaced_doses_only(spark):
    schema = "record_id string, version struct<at: int>, accepted boolean, municipality_code string, dose_date date, vaccine_code string"
    day = dt.date(2024, 5, 6)
    # made-up versions: b moves, c is rejected, d comes late but is older, e is new, f doesn't change its cell
    earlier = spark.createDataFrame([(r, (1,), True, "old", day, "V") for r in "bcf"] + [("b", (0,), True, "first", day, "V"), ("d", (9,), True, "d", day, "V")], schema)
    latest = spark.createDataFrame([("b", (2,), True, "new", day, "V"), ("c", (2,), False, None, None, None), ("d", (3,), True, "x", day, "V"),
                                    ("e", (1,), True, "new", day, "V"), ("f", (2,), True, "old", day, "V")], schema)
    found = {r.municipality_code: r.delta for r in streams.count_changes(latest, earlier).collect()}
    assert found == {"old": -2, "new": 2}


def test_weeks_start_on_monday_and_wrong_dates_close_none(spark, tables, scratch):
    t = tables
    parts = _split_by_arrival(spark, t.dose_rows, f"{scratch}/parts", 3)
    # made up: one more dose, dated long after it arrived
    future = t.dose_rows.where("application_date is not null").limit(1).withColumn("record_id", F.lit("from-the-future"))
    future = future.withColumn("application_date", F.lit("2099-01-05"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = {}
    for name, extra, tz in (("plain", future.limit(0), "UTC"), ("future", future, "America/Sao_Paulo")):
        for i, p in enumerate(parts):
            rows = spark.read.parquet(p)
            (rows.unionByName(extra) if i == 0 else rows).coalesce(1).write.parquet(f"{scratch}/{name}/f{i}")
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            streams.run_weekly_doses(_stream_from(spark, f"{scratch}/{name}", t.dose_rows.schema), t.municipalities,
                                     t.vaccine_schedule, f"{scratch}/{name}-out", f"{scratch}/{name}-ckpt")
            found[name] = sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}-out").collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["plain"] and found["plain"] == found["future"]
    assert all(week.weekday() == 0 for week, *_ in found["plain"])
