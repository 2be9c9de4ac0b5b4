"""The stored trusted dose table: accepted rows and a quarantine of rejects.

Rows lie by year, and within a year in buckets by a hash of their record id. So the id alone
tells where earlier versions of a record can be, whatever year they were given: a merge reads
the buckets of its ids and rewrites only those of a year that hold a changed record. One late
record costs one bucket, not a year and not a search through the table. A stop between two
writes followed by a rerun leaves the same result.

Rows are wide, so they move as seldom as possible: tasks write what they hold, a file for each
folder, and a merge compares narrow keys and shuffles whole rows only where very many change.

Both tables carry each record's ``version`` key, so a merge can tell whether an incoming
version is newer than the stored one without the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.operators import cleaning
from vaxcover.runtime import broadcast_if_small_known, path_exists, scratch_dir

STORED_COLUMNS = [*cleaning.TRUSTED_COLUMNS, "version"]
ACCEPTED = "doses"
QUARANTINE = "doses_quarantine"

#: Records in a bucket of one year, about, when a table is first written.
BUCKET_RECORDS = 4_000_000

#: Records of a batch whose keys are sent to all tasks to be compared with stored ones.
COMPARED_ROWS = 500_000

#: Ids are hexadecimal digits, which this codec halves and the default one leaves as they are.
CODEC = "zstd"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/trusted/{table}"


def clean_batch(rows: DataFrame, lookups: cleaning.CleaningLookups) -> DataFrame:
    """Latest version of each record of ``rows``, cleaned, with its version key."""
    latest = cleaning.latest_record_versions(rows).withColumn("version", cleaning.version_key())
    return cleaning.clean_rows(latest, lookups).select(*STORED_COLUMNS)


def bucket_count(spark: SparkSession, root: str, records: int = 0) -> int:
    """Buckets of each year in the tables below ``root``. The first call settles it for
    tables of about ``records`` rows; it then stays, as it says where each record lies."""
    path = table_path(root, "doses_layout")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        years = 5  # tables hold several years; more buckets than needed do little harm
        spark.range(1).select(F.lit(max(1, records // years // BUCKET_RECORDS)).alias("buckets")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first().buckets


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int")


def _write(df: DataFrame, path: str, buckets: int) -> None:
    (
        df.select(*STORED_COLUMNS, _bucket(buckets).alias("bucket"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
        .partitionBy("ano", "bucket").parquet(path)
    )


def _staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back, so that it is worked out once."""
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _places(rows: DataFrame) -> set[tuple[int, int]]:
    """Year and bucket of some rows: as many as there are folders, at most."""
    return {(r.ano, r.bucket) for r in rows.select("ano", "bucket").distinct().collect()}


def _within(places: set[tuple[int, int]]) -> F.Column:
    """Condition on the folders, so that no other is read."""
    found = F.lit(False)
    for ano in {a for a, _ in places}:
        found |= F.col("ano").eqNullSafe(ano) & F.col("bucket").isin([b for a, b in places if a == ano])
    return found


def write_trusted(cleaned: DataFrame, root: str) -> None:
    """Write accepted rows to the trusted table and rejects to quarantine, replacing only the
    years present."""
    spark = cleaned.sparkSession
    rows = _staged(cleaned.select(*STORED_COLUMNS), scratch_dir(spark, "trusted"))
    buckets = bucket_count(spark, root, rows.count())
    years = [r.ano for r in rows.select("ano").distinct().collect()]
    for table, part in ((ACCEPTED, rows.where("reject_reason is null")), (QUARANTINE, rows.where("reject_reason is not null"))):
        path = table_path(root, table)
        before = _places(_read(spark, path, rows).where(F.col("ano").isin(years)))
        _write(part, path, buckets)
        present = _places(part.withColumn("bucket", _bucket(buckets)))
        # a year without rows still has a folder, so that the table can always be read
        _empty(path, (before | {(y, 0) for y in set(years) - {a for a, _ in present}}) - present, rows)


def _empty(path: str, places: set[tuple[int, int]], like: DataFrame) -> None:
    """Replace the rows of these folders by none. The folders stay, with the columns."""
    for ano, bucket in sorted(places):
        like.select(*STORED_COLUMNS).drop("ano").limit(0).write.mode("overwrite").parquet(f"{path}/ano={ano}/bucket={bucket}")


def _read(spark: SparkSession, path: str, schema_from: DataFrame) -> DataFrame:
    schema = schema_from.select(*STORED_COLUMNS, F.lit(0).alias("bucket")).schema
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*STORED_COLUMNS, "bucket")  # a table may hold no file yet
    return spark.createDataFrame([], schema)


def read_trusted(spark: SparkSession, root: str, like: DataFrame | None = None) -> DataFrame:
    """Accepted and quarantined rows together. ``like`` gives the columns of tables that may
    hold nothing yet."""
    paths = [table_path(root, ACCEPTED), table_path(root, QUARANTINE)]
    acc, rej = (spark.read.parquet(p) if like is None else _read(spark, p, like) for p in paths)
    return acc.select(*STORED_COLUMNS).unionByName(rej.select(*STORED_COLUMNS))


def _compared(batch: DataFrame, existing: DataFrame, rows: int) -> DataFrame:
    """Stored copies of the batch's ``rows`` records, with ``newer``: whether the batch has a later version.

    Arrival and source key decide nearly always. Only for records that are equal in both and
    differ elsewhere are the whole versions compared.
    """
    def narrow(df: DataFrame, name: str) -> DataFrame:
        key = F.struct("version.ingested_at", "version.source_key").alias(f"{name}_key")
        return df.select("record_id", key, F.xxhash64("version").alias(f"{name}_sign"), *(["_t", "ano", "bucket"] if name == "old" else []))

    pairs = narrow(existing, "old").join(broadcast_if_small_known(narrow(batch, "new"), rows, COMPARED_ROWS), "record_id")
    newer = F.when(F.col("new_key") != F.col("old_key"), F.col("new_key") > F.col("old_key")).when(F.col("new_sign") == F.col("old_sign"), F.lit(False))
    return pairs.select("record_id", "_t", "ano", "bucket", newer.alias("newer"))


def merge_batch(spark: SparkSession, batch: DataFrame, root: str) -> list[int]:
    """Merge cleaned batch rows, one per record, into the stored tables; return the years rewritten.

    A stored record is replaced only by a strictly newer version; applying the same
    batch twice changes nothing.
    """
    stage = scratch_dir(spark, "merge")
    batch = _staged(batch.select(*STORED_COLUMNS), f"{stage}/batch")
    records = batch.count()
    buckets = bucket_count(spark, root, records)
    batch = batch.withColumns({"bucket": _bucket(buckets), "_t": F.when(F.col("reject_reason").isNull(), ACCEPTED).otherwise(QUARANTINE)})
    own = [r[0] for r in batch.select("bucket").distinct().collect()]
    tables = {ACCEPTED: table_path(root, ACCEPTED), QUARANTINE: table_path(root, QUARANTINE)}
    stored = {t: _read(spark, p, batch).where(F.col("bucket").isin(own)) for t, p in tables.items()}  # other buckets aren't read
    existing = stored[ACCEPTED].withColumn("_t", F.lit(ACCEPTED)).unionByName(stored[QUARANTINE].withColumn("_t", F.lit(QUARANTINE)))

    if not any(path_exists(spark, p) for p in tables.values()):
        records = 0  # nothing to compare with
    met = _staged(_compared(batch if records else batch.limit(0), existing, records), f"{stage}/met")
    tied = met.where("newer is null").select("record_id").distinct()
    ties = tied.count()
    if ties:
        tied = broadcast_if_small_known(tied, ties)
        versions = batch.join(tied, "record_id", "left_semi").select("record_id", F.col("version").alias("new"))
        settled = existing.join(tied, "record_id", "left_semi").join(versions, "record_id").select(
            "record_id", "_t", "ano", "bucket", (F.col("new") > F.col("version")).alias("newer"))
        met = _staged(met.where("newer is not null").unionByName(settled), f"{stage}/settled")
    stale, held = met.where("newer"), met.where("not newer").select("record_id")
    n_stale, n_held = stale.count(), held.count()
    added = batch.join(broadcast_if_small_known(held, n_held), "record_id", "left_anti") if n_held else batch

    affected = stale.select("_t", "ano", "bucket").unionByName(added.select("_t", "ano", "bucket")).distinct().collect()
    rewritten: set[int] = set()
    for table, path in tables.items():
        places = {(r.ano, r.bucket) for r in affected if r._t == table}
        if not places:
            continue
        rows = stored[table].where(_within(places))
        if n_stale:
            gone = stale.where(F.col("_t") == table).select("record_id")
            rows = rows.join(broadcast_if_small_known(gone, n_stale), "record_id", "left_anti")
        rows = rows.unionByName(added.where(F.col("_t") == table).drop("_t"))
        emptied = places - _places(rows) if n_stale else set()
        _write(rows, path, buckets)  # folders are swapped once all of the new ones are written
        _empty(path, emptied, batch)
        rewritten.update(ano for ano, _ in places)
    return sorted(rewritten)
