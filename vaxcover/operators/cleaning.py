"""Cleaning of raw dose records: versions, codes, vaccines, dose labels and rejects.

Plan shape at scale: the only shuffles are the two hash aggregations that
collapse exact repeats and pick each record's latest version (both combine
map-side, so a record delivered millions of times never lands whole in one
task). Municipality codes, vaccine spellings and dose labels are resolved with
small lookups that are counted before they are broadcast, so the dose table
itself is never shuffled for them. Python only sees the distinct vaccine names
and dose labels, never the dose rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxcover.functions.codes import (
    broadcast_code_lookup,
    dose_number_from_folded,
    municipality_code_lookup,
    parse_age,
    parse_dose_date,
    parse_sex,
    standardize_code,
)
from vaxcover.functions.text import fold_text, null_if_missing, trim_ws
from vaxcover.runtime import broadcast_bounded_by, broadcast_if_small_known, materialized

# Columns of the raw dose table, in table order.
DOSE_COLUMNS = [
    "record_id", "patient_id", "patient_age", "patient_birth_date", "patient_sex",
    "patient_race_code", "patient_municipality_code", "facility_id", "facility_municipality_code",
    "vaccine_code", "vaccine_name", "dose_description", "application_date", "lot",
    "manufacturer", "source_system", "ano", "source_key", "ingested_at",
]
# The text columns read from the monthly files (record_id to source_system).
FILE_COLUMNS = DOSE_COLUMNS[:16]
TEXT_COLUMNS = [c for c in DOSE_COLUMNS if c not in ("ano", "ingested_at")]

# Columns of the trusted dose table.
TRUSTED_COLUMNS = [
    "record_id", "patient_id", "municipality_code", "residence_code", "dose_date", "ano",
    "vaccine_code", "dose_number", "age", "sex", "reject_reason", "ingested_at",
]

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("missing_code", "unknown_code", "bad_date", "unknown_vaccine")

HANDLED_COLUMNS = [
    "patient_age", "patient_sex", "patient_birth_date", "patient_municipality_code",
    "facility_municipality_code", "vaccine_code", "vaccine_name", "dose_description",
    "application_date", "lot",
]


def version_key() -> Column:
    """Order of the versions of one record: later arrival, then greater source key,
    then greater values of the other columns compared as text (null least)."""
    rest = [c for c in DOSE_COLUMNS if c not in ("record_id", "ingested_at", "source_key")]
    return F.struct(
        F.col("ingested_at").alias("ingested_at"),
        F.col("source_key").alias("source_key"),
        *[F.col(c).cast("string").alias(f"v_{c}") for c in rest],
    )


def distinct_dose_rows(doses: DataFrame) -> DataFrame:
    """Exact repeats collapsed, with how many times each distinct row occurs."""
    return doses.groupBy(*DOSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_record_versions(doses: DataFrame) -> DataFrame:
    """One row per record_id: its latest version, with version and copy counts."""
    distinct_rows = distinct_dose_rows(doses)
    payload = F.struct(version_key().alias("k"), F.col("ano").alias("ano"))
    latest = distinct_rows.groupBy("record_id").agg(
        F.max(payload).alias("w"),
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.sum("copies").cast("int").alias("copies"),
    )
    cols = []
    for c in DOSE_COLUMNS:
        if c == "record_id":
            cols.append(F.col("record_id"))
        elif c == "ano":
            cols.append(F.col("w.ano").alias("ano"))
        elif c in ("ingested_at", "source_key"):
            cols.append(F.col(f"w.k.{c}").alias(c))
        else:
            cols.append(F.col(f"w.k.v_{c}").alias(c))
    return latest.select(*cols, "versions", "copies")


def handle_missing(doses: DataFrame) -> DataFrame:
    """Blanks and missing-value tokens become null in the listed text columns."""
    return doses.select(
        "record_id", "ingested_at", *[null_if_missing(c).alias(c) for c in HANDLED_COLUMNS]
    )


# --- lookups -----------------------------------------------------------------------------


def _schedule_lookups(schedule: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Schedule codes, and schedule names folded; both bounded by the schedule's size."""
    by_code = schedule.select(F.col("vaccine_code").alias("_by_code")).distinct()
    by_name = (
        schedule.select(fold_text("vaccine_name").alias("_folded"), F.col("vaccine_code").alias("_c"))
        .groupBy("_folded").agg(F.min("_c").alias("_by_name"))
    )
    return broadcast_bounded_by(by_code, schedule), broadcast_bounded_by(by_name, schedule)


def _resolve_pairs(pairs: DataFrame, schedule: DataFrame, folded: str | None = None) -> DataFrame:
    """Add ``_resolved``: the trimmed upper-case code when scheduled, else the schedule
    vaccine whose folded name equals the folded raw name (``folded`` names a column that
    already holds it)."""
    by_code, by_name = _schedule_lookups(schedule)
    keyed = pairs.withColumn("_up", F.upper(trim_ws("vaccine_code")))
    keyed = keyed.withColumn("_folded", F.col(folded) if folded else fold_text("vaccine_name"))
    joined = keyed.join(by_code, keyed["_up"] == by_code["_by_code"], "left").join(by_name, "_folded", "left")
    return joined.withColumn("_resolved", F.coalesce("_by_code", "_by_name")).drop("_up", "_folded", "_by_code", "_by_name")


def vaccine_name_map(doses: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each distinct raw (vaccine_code, vaccine_name) pair and the schedule vaccine it names."""
    pairs = doses.select("vaccine_code", "vaccine_name").distinct()
    return _resolve_pairs(pairs, schedule).select("vaccine_code", "vaccine_name", F.col("_resolved").alias("resolved"))


def dose_description_map(doses: DataFrame) -> DataFrame:
    """Each distinct raw dose label and its dose number."""
    labels = doses.select("dose_description").distinct()
    return labels.select("dose_description", dose_number_from_folded(fold_text("dose_description")).alias("dose_number"))


def spelling_lookups(doses: DataFrame, schedule: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vaccine and dose-label maps of all distinct raw spellings, found in one pass over the
    doses and materialised once; Python folds only these distinct values, in one batch."""
    kinds = doses.select(
        F.explode(F.array(
            F.struct(F.lit("v").alias("kind"), "vaccine_code", "vaccine_name", F.col("vaccine_name").alias("text")),
            F.struct(F.lit("d").alias("kind"), F.lit(None).cast("string").alias("vaccine_code"),
                     F.lit(None).cast("string").alias("vaccine_name"), F.col("dose_description").alias("text")),
        )).alias("s")
    ).select("s.*").distinct()
    folded = kinds.withColumn("folded", fold_text("text"))
    resolved = _resolve_pairs(folded, schedule, folded="folded").withColumn(
        "value", F.when(F.col("kind") == "v", F.col("_resolved")).otherwise(dose_number_from_folded(F.col("folded")))
    )
    both, rows = materialized(resolved.select("kind", "vaccine_code", "vaccine_name", "text", "value"))
    vaccines = both.where(F.col("kind") == "v").select("vaccine_code", "vaccine_name", F.col("value").alias("resolved"))
    labels = both.where(F.col("kind") == "d").select(
        F.col("text").alias("dose_description"), F.col("value").alias("dose_number")
    )
    return broadcast_if_small_known(vaccines, rows), broadcast_if_small_known(labels, rows)


@dataclass
class CleaningLookups:
    """Small lookups used to clean dose rows, each counted before being broadcast.

    ``vaccines`` and ``labels`` map the distinct raw spellings of a batch; when they are
    None (streams, where a batch's distinct values are not known up front) vaccine
    names and dose labels are folded row by row against ``schedule`` instead.
    """

    codes: DataFrame
    vaccines: DataFrame | None = None
    labels: DataFrame | None = None
    schedule: DataFrame | None = None

    @classmethod
    def build(cls, doses: DataFrame, municipalities: DataFrame, schedule: DataFrame) -> "CleaningLookups":
        vaccines, labels = spelling_lookups(doses, schedule)
        return cls(codes=broadcast_code_lookup(municipalities), vaccines=vaccines, labels=labels)

    @classmethod
    def rowwise(cls, municipalities: DataFrame, schedule: DataFrame) -> "CleaningLookups":
        return cls(codes=broadcast_code_lookup(municipalities), schedule=schedule)


def _resolve_vaccines(df: DataFrame, lookups: CleaningLookups) -> DataFrame:
    if lookups.vaccines is not None:
        vac = lookups.vaccines.select(
            F.col("vaccine_code").alias("_vc"), F.col("vaccine_name").alias("_vn"), F.col("resolved").alias("_resolved")
        )
        cond = df["vaccine_code"].eqNullSafe(vac["_vc"]) & df["vaccine_name"].eqNullSafe(vac["_vn"])
        return df.join(vac, cond, "left").drop("_vc", "_vn")
    return _resolve_pairs(df, lookups.schedule)


def _resolve_labels(df: DataFrame, lookups: CleaningLookups) -> DataFrame:
    if lookups.labels is not None:
        lab = lookups.labels.select(F.col("dose_description").alias("_dd"), F.col("dose_number").alias("_dose_number"))
        return df.join(lab, df["dose_description"].eqNullSafe(lab["_dd"]), "left").drop("_dd")
    return df.withColumn("_dose_number", dose_number_from_folded(fold_text("dose_description")))


def clean_rows(rows: DataFrame, lookups: CleaningLookups) -> DataFrame:
    """Add the trusted columns to raw dose rows (row-wise; joins only small lookups)."""
    df = standardize_code(rows, "facility_municipality_code", lookups.codes, "municipality_code", "_fac_reason")
    df = standardize_code(df, "patient_municipality_code", lookups.codes, "residence_code", "_res_reason")
    df = _resolve_labels(_resolve_vaccines(df, lookups), lookups)
    fac = trim_ws("facility_municipality_code")
    dose_date = parse_dose_date("application_date")
    reason = (
        F.when(fac.isNull() | (fac == ""), F.lit("missing_code"))
        .when(F.col("municipality_code").isNull(), F.lit("unknown_code"))
        .when(dose_date.isNull(), F.lit("bad_date"))
        .when(F.col("_resolved").isNull(), F.lit("unknown_vaccine"))
    )
    return (
        df.withColumn("dose_date", dose_date)
        .withColumn("file_year", F.col("ano"))
        .withColumn("ano", F.coalesce(F.year(dose_date), F.col("ano")))
        .withColumn("age", parse_age("patient_age"))
        .withColumn("sex", parse_sex("patient_sex"))
        .withColumn("reject_reason", reason)
        .withColumn("raw_vaccine_code", F.col("vaccine_code"))
        .withColumn("vaccine_code", F.col("_resolved"))
        .withColumn("dose_number", F.col("_dose_number"))
        .drop("_fac_reason", "_res_reason", "_resolved", "_dose_number")
    )


def cleaned_latest_doses(doses: DataFrame, municipalities: DataFrame, schedule: DataFrame,
                         extra: Sequence[str] = ()) -> DataFrame:
    """Latest version of every record, cleaned: trusted columns plus ``file_year``,
    ``source_key`` and the ``version`` key used by merges, and any ``extra`` raw columns."""
    lookups = CleaningLookups.build(doses, municipalities, schedule)
    latest = latest_record_versions(doses).withColumn("version", version_key())
    return clean_rows(latest, lookups).select(*TRUSTED_COLUMNS, *extra, "file_year", "source_key", "version")


def build_trusted_doses(doses: DataFrame, municipalities: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per record id, cleaned, with the first reject reason or null when accepted."""
    return cleaned_latest_doses(doses, municipalities, schedule).select(*TRUSTED_COLUMNS)


def accepted(trusted: DataFrame) -> DataFrame:
    return trusted.where(F.col("reject_reason").isNull())


def resolve_inconsistencies(doses: DataFrame, municipalities: DataFrame, schedule: DataFrame) -> DataFrame:
    """Every distinct raw row with the first inconsistency that excludes it, or none.

    Each record's newest version comes from a map-side-combined aggregate and is joined
    back, so a record with very many versions is split by adaptive skew handling rather
    than held whole in one window.
    """
    lookups = CleaningLookups.build(doses, municipalities, schedule)
    rows = distinct_dose_rows(doses).withColumn("_key", version_key())
    newest = rows.groupBy("record_id").agg(F.max("_key").alias("_newest"))
    flagged = rows.join(newest, "record_id").withColumn("_kept", F.col("_key") == F.col("_newest"))
    cleaned = clean_rows(flagged, lookups)
    reason = F.when(~F.col("_kept"), F.lit("superseded")).otherwise(F.col("reject_reason"))
    return cleaned.select(
        "record_id", "ingested_at", "source_key", F.col("copies").cast("long").alias("copies"), reason.alias("reason")
    )


def standardize_municipality_code(doses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Every distinct raw facility or residence code, with its clean code or a reason."""
    raw = (
        doses.select(F.col("facility_municipality_code").alias("raw"))
        .unionByName(doses.select(F.col("patient_municipality_code").alias("raw")))
        .distinct()
    )
    return standardize_code(raw, "raw", broadcast_code_lookup(municipalities), "code", "reason").select(
        "raw", "code", "reason"
    )


def standardize_vaccine_names(doses: DataFrame, schedule: DataFrame) -> DataFrame:
    return vaccine_name_map(doses, schedule)


def normalize_dose_description(doses: DataFrame) -> DataFrame:
    return dose_description_map(doses)
