"""Jobs that build coverage tables and reports from one input folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.operators import coverage, dimensions
from vaxcover.plans.context import DoseInputs
from vaxcover.runtime import scratch_dir
from vaxcover.sources import population
from vaxcover.sources.zones import read_zone, write_zone


def population_by_band(spark: SparkSession, root: str) -> DataFrame:
    return DoseInputs(spark, root).pop_band


def socioeconomic_wide(spark: SparkSession, root: str) -> DataFrame:
    return DoseInputs(spark, root).socio_wide


def assign_age_band(spark: SparkSession, root: str) -> DataFrame:
    d = DoseInputs(spark, root)
    return dimensions.assign_age_band(d.accepted, d.tables.age_population)


def aggregate_doses(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    return coverage.aggregate_doses(DoseInputs(spark, root).banded, grain)


def join_demographics(spark: SparkSession, root: str) -> DataFrame:
    return DoseInputs(spark, root).demographics


def orphan_doses(spark: SparkSession, root: str) -> DataFrame:
    d = DoseInputs(spark, root)
    return coverage.orphan_doses(d.banded, d.pop_band)


def vaccination_coverage(spark: SparkSession, root: str,
                         grain: Sequence[str] = ("ano", "vaccine_code", "age_min")) -> DataFrame:
    return coverage.vaccination_coverage(DoseInputs(spark, root).demographics, grain)


def vaccine_target_coverage(spark: SparkSession, root: str) -> DataFrame:
    return DoseInputs(spark, root).target_coverage


def coverage_by_residence(spark: SparkSession, root: str) -> DataFrame:
    """Target coverage counted in the patient's municipality of residence."""
    d = DoseInputs(spark, root)
    return coverage.vaccine_target_coverage(d.banded, d.pop_band, d.tables.vaccine_schedule,
                                            place="residence_code")


def dropout_rate(spark: SparkSession, root: str) -> DataFrame:
    d = DoseInputs(spark, root)
    return coverage.dropout_rate(d.banded, d.tables.vaccine_schedule)


def coverage_fact(spark: SparkSession, root: str, zone_root: str | None = None) -> DataFrame:
    """Build the coverage fact, store it in the refined zone by year and return it read back."""
    target = zone_root or scratch_dir(spark, "zones")
    write_zone(DoseInputs(spark, root).fact, target, "refined", "coverage_fact")
    return read_zone(spark, target, "refined", "coverage_fact").select(*FACT_COLUMNS)


FACT_COLUMNS = ["municipality_code", "ano", "vaccine_code", "age_min", "age_max", "doses", "population",
                "coverage", "above_one"]


def write_zone_rerun(spark: SparkSession, root: str, rewrite_year: int = 2024, zone_root: str | None = None) -> DataFrame:
    """Store the fact, then store one year again with one more dose per cell; returns the
    table read back, where only that year changed."""
    target = zone_root or scratch_dir(spark, "zones")
    fact = DoseInputs(spark, root).fact
    write_zone(fact, target, "refined", "coverage_fact")
    stored = read_zone(spark, target, "refined", "coverage_fact").select(*FACT_COLUMNS)
    again = stored.where(F.col("ano") == rewrite_year).withColumn("doses", F.col("doses") + 1)
    staged = f"{scratch_dir(spark, 'stage')}"
    again.write.parquet(staged)
    write_zone(spark.read.parquet(staged), target, "refined", "coverage_fact")
    return read_zone(spark, target, "refined", "coverage_fact").select(*FACT_COLUMNS)


def coverage_rollup(spark: SparkSession, root: str) -> DataFrame:
    d = DoseInputs(spark, root)
    return coverage.coverage_rollup(d.target_coverage, d.tables.municipalities)


def cumulative_monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    d = DoseInputs(spark, root)
    return coverage.cumulative_monthly_coverage(d.banded, d.target_coverage, d.tables.vaccine_schedule)


def coverage_year_change(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_year_change(DoseInputs(spark, root).target_coverage)


def uf_low_coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    d = DoseInputs(spark, root)
    return coverage.uf_low_coverage_counts(d.target_coverage, d.tables.municipalities)


def coverage_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    return coverage.coverage_outliers(DoseInputs(spark, root).target_coverage, k)


def socioeconomic_correlation(spark: SparkSession, root: str) -> DataFrame:
    d = DoseInputs(spark, root)
    return coverage.socioeconomic_correlation(d.target_coverage, d.socio_wide)


def approx_coverage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return coverage.approx_coverage_quantiles(DoseInputs(spark, root).target_coverage)


# The headline report's defaults: the infant pentavalent vaccine in 2024.
REPORT_YEAR = 2024
REPORT_VACCINE = "V03"


def low_coverage_report(spark: SparkSession, root: str, ano: int = REPORT_YEAR, vaccine_code: str = REPORT_VACCINE,
                        target: float | None = None) -> DataFrame:
    d = DoseInputs(spark, root)
    return coverage.low_coverage_report(d.fact, d.tables.municipalities, d.tables.vaccine_schedule, ano,
                                        vaccine_code, target)


def population_consistency(spark: SparkSession, root: str, tolerance: float = 0.05) -> DataFrame:
    d = DoseInputs(spark, root)
    table = population.population_table(d.tables.population_responses)
    return coverage.population_consistency(table, d.pop_band, tolerance)
