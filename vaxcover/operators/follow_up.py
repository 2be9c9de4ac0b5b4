"""What is still missing: late reports, silent months, overdue doses and unfinished schedules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.operators.coverage import FIRST_YEAR, LAST_YEAR
from vaxcover.runtime import broadcast_bounded_by, broadcast_if_small


def month_number(date: Column | str) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def delay_factors(counts: DataFrame) -> Column:
    """How much the reports of a month still grow, as an array of (``delay``, ``factor``).

    ``counts`` has ``age`` and ``delay`` in months and ``n`` records: ``age`` is how long ago
    the dose month is, ``delay`` how long a report took. The factor of delay ``d`` is what all
    months at least ``d`` old have reported by delay ``d``, over what they had a month before. Delays without new
    reports have the factor 1 and are left out. One row per month of delay or age is all that
    the window sorts.
    """
    steps = counts.select(F.explode(F.array(
        F.struct(F.col("delay").alias("d"), F.col("n").alias("arrived"), F.lit(0).cast("long").alias("gone")),
        F.struct(F.col("age").alias("d"), F.lit(0).cast("long").alias("arrived"), F.col("n").alias("gone")))).alias("s")).groupBy("s.d").agg(
            F.sum("s.arrived").alias("arrived"), F.sum("s.gone").alias("gone"))
    before = F.sum(F.col("arrived") - F.col("gone")).over(Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1))
    grown = steps.withColumn("before", before).where("d > 0 and arrived > 0 and before > 0")
    return grown.select(F.sort_array(F.collect_list(F.struct(F.col("d").alias("delay"), ((F.col("before") + F.col("arrived")) / F.col("before")).alias("factor"))))).scalar()


def nowcast_doses(accepted: DataFrame, arrivals: DataFrame, as_of: dt.date) -> DataFrame:
    """Doses per municipality, vaccine and month, and how many to expect once all are reported.

    ``accepted`` are the trusted records that had arrived by the end of the month ``as_of``;
    ``arrivals`` has each ``record_id`` with its first ``arrived_at``. ``completeness`` is the
    share of a month's doses that past delays let expect by now.
    """
    now = F.lit(as_of.year * 12 + as_of.month - 1)
    doses = accepted.withColumn("m", month_number("dose_date")).where(F.col("m") <= now).join(arrivals, "record_id")
    delay = F.greatest(month_number("arrived_at") - F.col("m"), F.lit(0))
    cells = doses.groupBy("municipality_code", "vaccine_code", "m", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    factors = delay_factors(cells.groupBy((now - F.col("m")).alias("age"), "delay").agg(F.sum("n").alias("n")))
    months = cells.groupBy("municipality_code", "vaccine_code", "m").agg(F.sum("n").alias("doses")).withColumn("factors", factors)
    growth = F.aggregate(F.filter("factors", lambda f: f["delay"] > now - F.col("m")), F.lit(1.0), lambda total, f: total * f["factor"])
    return months.withColumn("completeness", 1 / growth).select(
        "municipality_code", "vaccine_code", F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"), "doses",
        "completeness", F.greatest(F.col("doses").cast("double"), F.col("doses") / F.col("completeness")).alias("expected"))


def reporting_gaps(accepted: DataFrame, municipalities: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Unbroken runs of months without any accepted dose, for every municipality.

    A municipality's months with doses are set between the months before and after the
    calendar; whatever lies between two that follow each other is a run.
    """
    begin, end = first_year * 12, last_year * 12 + 12
    heard = accepted.select("municipality_code", month_number("dose_date").alias("m")).where(F.col("m").between(begin, end - 1)).distinct()
    edges = municipalities.select("municipality_code", F.explode(F.array(F.lit(begin - 1), F.lit(end))).alias("m"))
    known = broadcast_bounded_by(municipalities.select("municipality_code"), municipalities)
    months = heard.join(known, "municipality_code", "left_semi").union(edges)
    runs = months.withColumn("before", F.lag("m").over(Window.partitionBy("municipality_code").orderBy("m"))).where("m - before > 1")

    def first_day(m: Column) -> Column:
        return F.make_date(F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))

    return runs.select("municipality_code", first_day(F.col("before") + 1).alias("first_month"), first_day(F.col("m") - 1).alias("last_month"),
                       (F.col("m") - F.col("before") - 1).cast("int").alias("months"))


def _courses(accepted: DataFrame, schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Doses of multi-dose vaccines up to ``as_of``, with ``number`` (null for others than 1, 2, …)
    and ``final``: whether they complete the schedule."""
    many = broadcast_if_small(schedule.where("doses_in_schedule > 1").select("vaccine_code", "doses_in_schedule"))
    number = F.col("dose_number").try_cast("int")
    return accepted.where(F.col("dose_date") <= F.lit(as_of)).join(many, "vaccine_code").withColumns(
        {"number": number, "final": F.coalesce(F.col("dose_number").isin("unica", "reforco"), F.lit(False)) | F.coalesce(number >= F.col("doses_in_schedule"), F.lit(False))})


def overdue_doses(accepted: DataFrame, schedule: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """People who began a multi-dose vaccine and had no dose of it for more than ``days``."""
    people = _courses(accepted, schedule, as_of).groupBy("patient_id", "vaccine_code").agg(
        F.max("final").alias("done"), F.max("number").alias("number"), F.max("dose_date").alias("last_date"),
        F.max_by("residence_code", F.struct("dose_date", "record_id")).alias("municipality_code"))
    waited = F.datediff(F.lit(as_of), "last_date")
    return people.where(~F.col("done") & F.col("number").isNotNull() & (waited > days)).select(
        "patient_id", "vaccine_code", "municipality_code", (F.col("number") + 1).alias("next_dose"), "last_date", waited.alias("days_since"))


def completion_times(accepted: DataFrame, schedule: DataFrame, municipalities: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of people who completed a multi-dose vaccine within so many days, per state.

    People still on their way count for as long as they have been, so recent starters aren't
    taken for dropouts (the Kaplan-Meier estimate). One row per state, vaccine and number of
    days at which somebody completed.
    """
    people = _courses(accepted, schedule, as_of).groupBy("patient_id", "vaccine_code").agg(
        F.min(F.when(F.col("number") == 1, F.col("dose_date"))).alias("began"), F.min(F.when(F.col("final"), F.col("dose_date"))).alias("ended"),
        # the earliest first dose; of several on one day, that of the greatest record
        F.max_by("residence_code", F.when(F.col("number") == 1, F.struct(-F.unix_date("dose_date"), "record_id"))).alias("municipality_code"))
    days = F.greatest(F.datediff(F.coalesce("ended", F.lit(as_of)), "began"), F.lit(0))
    places = broadcast_bounded_by(municipalities.select("municipality_code", "uf"), municipalities)
    spans = people.where("began is not null").join(places, "municipality_code", "left").groupBy("uf", "vaccine_code", days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("ended").alias("completed"))
    group = Window.partitionBy("uf", "vaccine_code")
    risk = spans.withColumn("at_risk", F.sum("n").over(group.orderBy(F.desc("days")))).where("completed > 0")
    going_on = F.exp(F.sum(F.log1p(-F.col("completed") / F.col("at_risk"))).over(group.orderBy("days")))
    return risk.select("uf", "vaccine_code", "days", "at_risk", "completed",
                       F.when(F.col("completed") == F.col("at_risk"), F.lit(1.0)).otherwise(1 - going_on).alias("share"))
