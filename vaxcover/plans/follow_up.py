"""Jobs that tell what is missing: reports, doses and coverage by area."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.operators import areas, cleaning, follow_up
from vaxcover.plans.context import DoseInputs
from vaxcover.runtime import Tables

#: The last day of the dose tables.
AS_OF = dt.date(2025, 12, 31)


def nowcast_doses(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Estimate the doses of each month that are still to be reported, as known at the end of the month ``as_of``."""
    t = Tables(spark, root)
    known = t.dose_rows.where(F.col("ingested_at") < F.add_months(F.trunc(F.lit(as_of), "month"), 1))
    trusted = cleaning.build_trusted_doses(known, t.municipalities, t.vaccine_schedule)
    arrivals = known.groupBy("record_id").agg(F.min("ingested_at").alias("arrived_at"))
    return follow_up.nowcast_doses(cleaning.accepted(trusted), arrivals, as_of)


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Find the months in which a municipality reported nothing."""
    d = DoseInputs(spark, root)
    return follow_up.reporting_gaps(d.accepted, d.tables.municipalities)


def overdue_doses(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """List the people whose next dose is overdue, by residence."""
    d = DoseInputs(spark, root)
    return follow_up.overdue_doses(d.accepted, d.tables.vaccine_schedule, as_of, days)


def completion_times(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tell how soon people complete multi-dose vaccines in each state."""
    d = DoseInputs(spark, root)
    return follow_up.completion_times(d.accepted, d.tables.vaccine_schedule, d.tables.municipalities, as_of)


def low_coverage_areas(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Join neighbouring municipalities below a vaccine's goal into areas."""
    d = DoseInputs(spark, root)
    return areas.low_coverage_areas(d.target_coverage, d.tables.municipalities, n)


def campaign_bases(spark: SparkSession, root: str, ano: int = 2024, k: int = 20, km: float = 100) -> DataFrame:
    """Choose the municipalities from which campaigns reach the most people without a completed schedule."""
    d = DoseInputs(spark, root)
    return areas.campaign_bases(d.target_coverage.where(F.col("ano") == ano), d.tables.municipalities, k, km)
