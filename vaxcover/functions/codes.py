"""Municipality codes, dose dates, ages and dose labels as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxcover.functions.text import col_of, trim_ws


def code_candidate(raw: Column | str) -> Column:
    """Raw code trimmed of Unicode white space, with one trailing '.0' dropped."""
    return F.regexp_replace(trim_ws(raw), r"\.0$", "")


def broadcast_code_lookup(municipalities: DataFrame) -> DataFrame:
    """The code lookup, broadcast when the municipality count bounds it small (two keys at
    most per municipality)."""
    from vaxcover.runtime import broadcast_bounded_by

    return broadcast_bounded_by(municipality_code_lookup(municipalities), municipalities, factor=2)


def municipality_code_lookup(municipalities: DataFrame) -> DataFrame:
    """(key, code) pairs: every seven-digit code, and each six-digit prefix held by one code only."""
    codes = municipalities.select(F.col("municipality_code").alias("code")).where(F.col("code").rlike("^[0-9]{7}$"))
    full = codes.select(F.col("code").alias("key"), "code")
    prefixes = (
        codes.groupBy(F.substring("code", 1, 6).alias("key"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("code").alias("code"))
        .where(F.col("n") == 1)
        .select("key", "code")
    )
    return full.unionByName(prefixes)


def standardize_code(df: DataFrame, raw_col: str, lookup: DataFrame, code_col: str, reason_col: str) -> DataFrame:
    """Add a clean seven-digit code and, when none results, a reason.

    ``lookup`` comes from :func:`municipality_code_lookup` and should already be
    broadcast when small. Reasons: 'missing', 'unknown', 'malformed'.
    """
    key = f"__key_{code_col}"
    hit = f"__hit_{code_col}"
    cand = code_candidate(F.col(raw_col))
    shaped = df.withColumn(key, F.when(cand.rlike("^[0-9]{6,7}$"), cand))
    lk = lookup.select(F.col("key").alias(key), F.col("code").alias(hit))
    joined = shaped.join(lk, on=key, how="left")
    reason = (
        F.when(cand.isNull() | (cand == ""), F.lit("missing"))
        .when(F.col(key).isNull(), F.lit("malformed"))
        .when(F.col(hit).isNull(), F.lit("unknown"))
    )
    return joined.withColumn(code_col, F.col(hit)).withColumn(reason_col, reason).drop(key, hit)


def parse_dose_date(raw: Column | str) -> Column:
    """yyyy-MM-dd or dd/MM/yyyy after trimming; null unless a real calendar date."""
    t = trim_ws(raw)
    iso = F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    br = F.when(t.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, br)


def parse_age(raw: Column | str) -> Column:
    """Trimmed age as an integer from 0 to 130, else null."""
    t = trim_ws(raw)
    age = F.when(t.rlike("^[0-9]{1,9}$"), t.cast("int"))
    return F.when((age >= 0) & (age <= 130), age)


def parse_sex(raw: Column | str) -> Column:
    t = F.upper(trim_ws(raw))
    return F.when(t.isin("M", "F", "I"), t)


def dose_number_from_folded(folded: Column | str) -> Column:
    """Dose number of a folded dose label: digits, 'unica', 'reforco' or null."""
    f = col_of(folded)
    numbered = F.regexp_extract(f, r"^([0-9]+)[ao]? ?dose$", 1)
    short = F.regexp_extract(f, r"^d([0-9]+)$", 1)
    return (
        F.when(numbered != "", numbered)
        .when(short != "", short)
        .when(f == "dose unica", F.lit("unica"))
        .when(f.contains("reforco"), F.lit("reforco"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))
