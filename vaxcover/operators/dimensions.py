"""Dimension tables: target populations by age band, socioeconomic indicators, age bands.

These tables are keyed by municipality and grow with the number of
municipalities (at most about 5,570), not with the dose volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.functions.codes import broadcast_code_lookup, standardize_code
from vaxcover.functions.text import trim_ws

# Socioeconomic indicators and the output column each one fills.
INDICATOR_COLUMNS = {
    "RENDA_PER_CAPITA": "income",
    "IDHM": "hdi",
    "TAXA_URBANIZACAO": "urban_pct",
    "TAXA_ALFABETIZACAO": "literacy_pct",
}
SOCIO_FEATURES = list(INDICATOR_COLUMNS.values())

# Oldest age a dose record can carry.
MAX_AGE = 130


def _with_clean_code(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    out = standardize_code(df, "municipality_code", broadcast_code_lookup(municipalities), "_code", "_reason")
    return out.withColumn("municipality_code", F.col("_code")).drop("_code", "_reason").where(
        F.col("municipality_code").isNotNull()
    )


def population_by_band(age_population: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One target population per (municipality_code, ano, age_min)."""
    cleaned = _with_clean_code(age_population, municipalities)
    distinct_rows = cleaned.select("municipality_code", "ano", "age_min", "age_max", "population").distinct()
    return (
        distinct_rows.where(F.col("population").isNotNull())
        .groupBy("municipality_code", "ano", "age_min")
        .agg(F.max("age_max").alias("age_max"), F.sum("population").cast("long").alias("population"))
        .select("municipality_code", "ano", "age_min", "age_max", "population")
    )


def parse_br_number(raw) -> "F.Column":
    """'1.234,56' → 1234.56; blank and '-' are null."""
    t = trim_ws(raw)
    plain = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when((t == "") | (t == "-"), F.lit(None).cast("double")).otherwise(plain.try_cast("double"))


def socioeconomic_wide(socioeconomic: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One typed row per (municipality_code, census ano) from the long indicator table."""
    cleaned = _with_clean_code(socioeconomic, municipalities)
    latest = cleaned.groupBy("municipality_code", "ano", "indicator").agg(
        F.max(F.struct("published_on", "value")).getField("value").alias("value")
    )
    typed = latest.withColumn("num", parse_br_number(F.col("value")))
    return typed.groupBy("municipality_code", "ano").agg(
        *[F.max(F.when(F.col("indicator") == ind, F.col("num"))).alias(col) for ind, col in INDICATOR_COLUMNS.items()]
    )


def socioeconomic_as_of(socio_wide: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Socioeconomic row in force for each (municipality_code, ano) from first_year to last_year:
    the one of the greatest census year not after ano. A municipality that this census lacks
    has none, rather than older figures. Each census row is spread over the years until the
    next census, so later joins are plain equi-joins."""
    censuses = socio_wide.select("ano").distinct()  # a handful of rows
    until = F.coalesce(F.lead("ano").over(Window.orderBy("ano")) - 1, F.lit(last_year))
    spans = socio_wide.join(F.broadcast(censuses.select("ano", until.alias("_until"))), "ano")
    spans = spans.withColumn("_from", F.greatest(F.col("ano"), F.lit(first_year))).where(
        F.col("_from") <= F.col("_until")
    )
    return spans.select(
        "municipality_code", F.explode(F.sequence("_from", "_until")).alias("ano"), *SOCIO_FEATURES
    )


def age_band_lookup(age_population: DataFrame) -> DataFrame:
    """(age, age_min, age_max) for every age 0..130 held by a band; overlapping bands
    resolve to the greatest age_min, and among those to the narrowest (smallest age_max,
    open bands last). Bounded by 131 rows, so it is always broadcast."""
    bands = age_population.select("age_min", "age_max").distinct()
    ages = age_population.sparkSession.range(0, MAX_AGE + 1).select(F.col("id").cast("int").alias("age"))
    inside = (F.col("age") >= F.col("age_min")) & (F.col("age_max").isNull() | (F.col("age") <= F.col("age_max")))
    pairs = bands.join(F.broadcast(ages), inside, "inner")
    narrow = F.coalesce(-F.col("age_max"), F.lit(-(MAX_AGE + 1)))
    best = F.max(F.struct(F.col("age_min"), narrow.alias("_narrow"), F.col("age_max")))
    return pairs.groupBy("age").agg(best.alias("b")).select(
        "age", F.col("b.age_min").alias("age_min"), F.col("b.age_max").alias("age_max")
    )


def with_age_band(doses: DataFrame, band_lookup: DataFrame) -> DataFrame:
    """Add age_min and age_max of the band holding each dose's age (null when none)."""
    return doses.join(F.broadcast(band_lookup), on="age", how="left")


def assign_age_band(trusted_accepted: DataFrame, age_population: DataFrame) -> DataFrame:
    return with_age_band(trusted_accepted, age_band_lookup(age_population)).select(
        "record_id", "age", "age_min", "age_max"
    )
