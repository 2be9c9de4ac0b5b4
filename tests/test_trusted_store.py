"""Reruns, corrections and replays of the stored dose table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vaxcover.operators import cleaning
from vaxcover.runtime import Tables, checkpointed
from vaxcover.sources import trusted_store as store


@pytest.fixture(scope="module")
def cleaned(spark, small):
    t = Tables(spark, small)
    lookups = cleaning.CleaningLookups.build(t.dose_rows, t.municipalities, t.vaccine_schedule)
    return checkpointed(store.clean_batch(t.dose_rows, lookups))


def _files(root: str) -> dict[str, float]:
    paths = [os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    return {p: os.path.getmtime(p) for p in paths}


def test_a_rerun_in_which_rejects_became_valid_leaves_no_old_rejects(spark, cleaned, scratch):
    store.write_trusted(cleaned, scratch)
    assert store.read_trusted(spark, scratch).where("reject_reason is not null").count() > 0
    store.write_trusted(cleaned.withColumn("reject_reason", F.lit(None).cast("string")), scratch)
    found = store.read_trusted(spark, scratch)
    assert found.count() == cleaned.count() and found.where("reject_reason is not null").count() == 0


def test_a_replay_touches_no_file_and_a_correction_can_empty_a_year(spark, cleaned, scratch):
    store.write_trusted(cleaned, scratch)
    before = _files(scratch)
    assert store.merge_batch(spark, cleaned, scratch) == []
    assert _files(scratch) == before
    year = cleaned.where("reject_reason is null").agg(F.min("ano")).first()[0]
    newer = cleaned.where(F.col("ano") == year).withColumn("reject_reason", F.lit("corrected")).withColumn(
        "version", F.col("version").withField("ingested_at", F.lit("2099-01-01").cast("timestamp")))
    assert store.merge_batch(spark, newer, scratch) == [year]
    found = store.read_trusted(spark, scratch)
    assert found.count() == cleaned.count()
    assert found.where((F.col("ano") == year) & F.col("reject_reason").isNull()).count() == 0


def test_one_late_record_rewrites_one_bucket_and_reads_no_other(spark, cleaned, scratch, monkeypatch):
    monkeypatch.setattr(store, "BUCKET_RECORDS", cleaned.count() // 5 // 8)
    store.write_trusted(cleaned, scratch)
    assert store.bucket_count(spark, scratch) >= 8
    before = _files(scratch)
    # the record's earlier version lies in another year
    old = cleaned.where("reject_reason is null and ano = 2022").limit(1)
    late = checkpointed(old.withColumn("ano", F.lit(2021)).withColumn("version", F.col("version").withField("ingested_at", F.lit("2099-01-01").cast("timestamp"))))
    own = late.select(store._bucket(store.bucket_count(spark, scratch))).first()[0]
    for path in before:  # a table whose other buckets can't be read must do
        if "/doses" in path and "layout" not in path and f"bucket={own}/" not in path:
            os.chmod(path, 0)
            os.rename(path, f"{path}.away")
    assert store.merge_batch(spark, late, scratch) == [2021, 2022]
    for path in before:
        if os.path.exists(f"{path}.away"):
            os.rename(f"{path}.away", path)
            os.chmod(path, 0o644)
    after = _files(scratch)
    changed = {os.path.dirname(p).split("/trusted/")[1] for p in before.keys() ^ after.keys()}
    assert changed == {f"doses/ano={y}/bucket={own}" for y in (2021, 2022)}
    found = store.read_trusted(spark, scratch)
    assert found.count() == cleaned.count() and found.where(F.col("record_id") == late.first().record_id).first().ano == 2021


def test_one_large_year_is_written_by_several_tasks(spark, cleaned, scratch):
    # small sizes stand in for a year too large for one task, read by several
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.files.maxPartitionBytes": "32k",
             "spark.sql.files.openCostInBytes": "32k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        store.write_trusted(cleaned.withColumn("ano", F.lit(2024)).repartition(6), scratch)
    finally:
        for key in small:
            spark.conf.unset(key)
    assert len(_files(f"{scratch}/trusted/doses/ano=2024/bucket=0")) > 1


def test_stored_rows_hold_their_id_once_and_packed(spark, cleaned, scratch):
    store.write_trusted(cleaned, scratch)
    path = next(p for p in _files(f"{scratch}/trusted/doses"))
    ids = [c for c in (pq.ParquetFile(path).metadata.row_group(0).column(i) for i in range(pq.ParquetFile(path).metadata.num_columns)) if "record_id" in c.path_in_schema]
    assert [(c.path_in_schema, c.compression) for c in ids] == [("record_id", "ZSTD")]


def test_a_merge_works_out_its_batch_once(spark, cleaned, scratch):
    store.write_trusted(cleaned.where("record_id < '8'"), scratch)
    seen = spark.sparkContext.accumulator(0)

    def look(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    store.merge_batch(spark, cleaned.mapInArrow(look, cleaned.schema), scratch)
    assert seen.value == cleaned.count() == store.read_trusted(spark, scratch).count()


def test_a_rerun_after_a_stop_between_both_tables_keeps_one_copy(spark, cleaned, scratch, monkeypatch):
    store.write_trusted(cleaned, scratch)
    later = F.col("version").withField("ingested_at", F.lit("2099-01-01").cast("timestamp"))
    mended = checkpointed(cleaned.where("reject_reason is not null").limit(1).withColumns({"reject_reason": F.lit(None).cast("string"), "version": later}))
    write = store._write

    def stop_at_quarantine(df, path, buckets):
        if path.endswith(store.QUARANTINE):
            raise InterruptedError
        write(df, path, buckets)

    with monkeypatch.context() as patch:
        patch.setattr(store, "_write", stop_at_quarantine)
        with pytest.raises(InterruptedError):
            store.merge_batch(spark, mended, scratch)
    store.merge_batch(spark, mended, scratch)
    found = store.read_trusted(spark, scratch).where(F.col("record_id") == mended.first().record_id).collect()
    assert [r.reject_reason for r in found] == [None]


def test_versions_that_arrived_together_are_compared_whole(spark, cleaned, scratch):
    one = cleaned.where("reject_reason is null").limit(1)
    low, high = (checkpointed(one.withColumns({"sex": F.lit(s), "version": F.col("version").withField("v_patient_id", F.lit(p))})) for s, p in (("F", "a"), ("M", "b")))
    for batch in (low, high, low):
        store.merge_batch(spark, batch, scratch)
    assert [r.sex for r in store.read_trusted(spark, scratch, like=low).collect()] == ["M"]
