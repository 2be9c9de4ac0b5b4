"""Coverage: dose counts per cell, target populations, ratios, rollups and statistics.

Doses enter every operator already aggregated per cell (municipality, year,
vaccine, band) with map-side combine, so a municipality holding a tenth of the
doses costs one partial aggregate per task, not a hot shuffle key. Cell grids
multiply dimension rows by the vaccine schedule, a list of a few dozen
vaccines, through an exploded array rather than a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.operators.dimensions import SOCIO_FEATURES, socioeconomic_as_of, with_age_band
from vaxcover.runtime import broadcast_bounded_by, broadcast_if_small

FIRST_YEAR = 2020
LAST_YEAR = 2025
CELL_KEY = ["municipality_code", "ano", "vaccine_code", "age_min"]


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is null or 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(n.cast("double") / d.cast("double"))


def vaccine_codes(schedule: DataFrame) -> Column:
    """The schedule's vaccine codes as one array value (a scalar subquery)."""
    return schedule.select(F.sort_array(F.collect_set("vaccine_code"))).scalar()


def banded_doses(trusted: DataFrame, band_lookup: DataFrame) -> DataFrame:
    """Accepted doses with their age band (null band when the age fits none)."""
    acc = trusted.where(F.col("reject_reason").isNull())
    return with_age_band(acc, band_lookup)


def aggregate_doses(banded: DataFrame, grain: str = "month") -> DataFrame:
    """Doses and distinct patients per (municipality, period, vaccine, band)."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    period = F.trunc("dose_date", "month" if grain == "month" else "year")
    return (
        banded.where(F.col("age_min").isNotNull())
        .groupBy("municipality_code", period.alias("period"), "vaccine_code", "age_min", "age_max")
        .agg(F.count(F.lit(1)).alias("doses"), F.countDistinct("patient_id").alias("patients"))
    )


def doses_per_cell(banded: DataFrame) -> DataFrame:
    """Dose counts per (municipality, dose year, vaccine, band) for banded doses."""
    return (
        banded.where(F.col("age_min").isNotNull())
        .groupBy("municipality_code", "ano", "vaccine_code", "age_min")
        .agg(F.count(F.lit(1)).alias("doses"), F.max("age_max").alias("dose_age_max"))
    )


def band_vaccine_cells(pop_band: DataFrame, schedule: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Every population_by_band row (optionally within years) combined with every vaccine."""
    rows = pop_band
    if first_year is not None:
        rows = rows.where(F.col("ano").between(first_year, last_year))
    return rows.withColumn("vaccine_code", F.explode(vaccine_codes(schedule)))


def coverage_fact(banded: DataFrame, pop_band: DataFrame, schedule: DataFrame,
                  first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Doses, target population and coverage per municipality, year, vaccine and band."""
    grid = band_vaccine_cells(pop_band, schedule, None, None).withColumn(
        "_in_window", F.col("ano").between(first_year, last_year)
    )
    cells = grid.join(doses_per_cell(banded), CELL_KEY, "full_outer")
    cells = cells.where(F.col("_in_window") | F.col("doses").isNotNull())
    cov = ratio("doses", "population")
    return cells.select(
        "municipality_code", "ano", "vaccine_code", "age_min",
        F.coalesce("age_max", "dose_age_max").alias("age_max"),
        F.coalesce("doses", F.lit(0)).cast("long").alias("doses"),
        F.col("population").cast("long").alias("population"),
        F.coalesce("doses", F.lit(0)).cast("double").alias("_d"),
    ).select(
        "municipality_code", "ano", "vaccine_code", "age_min", "age_max", "doses", "population",
        ratio("_d", "population").alias("coverage"),
    ).withColumn("above_one", F.when(F.col("coverage").isNotNull(), F.col("coverage") > 1))


def join_demographics(banded: DataFrame, pop_band: DataFrame, schedule: DataFrame, municipalities: DataFrame,
                      socio_wide: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Every band × vaccine cell of the years with its doses, place and socioeconomic context."""
    cells = band_vaccine_cells(pop_band, schedule, first_year, last_year)
    counts = doses_per_cell(banded).drop("dose_age_max")
    places = broadcast_bounded_by(municipalities.select("municipality_code", "name", "uf", "region"), municipalities)
    socio = socioeconomic_as_of(socio_wide, first_year, last_year).select("municipality_code", "ano", "income", "hdi")
    out = (
        cells.join(counts, CELL_KEY, "left")
        .join(places, "municipality_code", "left")
        .join(socio, ["municipality_code", "ano"], "left")
    )
    return out.select(
        "municipality_code", "ano", "vaccine_code", "age_min", "age_max",
        F.col("population").cast("long").alias("population"),
        F.coalesce("doses", F.lit(0)).cast("long").alias("doses"),
        "name", "uf", "region", "income", "hdi",
    )


GRAIN_COLUMNS = ["municipality_code", "uf", "region", "ano", "vaccine_code", "age_min"]
GRAIN_TYPES = {"municipality_code": "string", "uf": "string", "region": "string", "ano": "int",
               "vaccine_code": "string", "age_min": "int"}


def vaccination_coverage(demographics: DataFrame, grain: Sequence[str] = ("ano", "vaccine_code", "age_min")) -> DataFrame:
    """Doses over population at a chosen grain, as a ratio of sums."""
    unknown = set(grain) - set(GRAIN_COLUMNS)
    if unknown:
        raise ValueError(f"unknown grain columns: {sorted(unknown)}")
    agg = demographics.groupBy(*grain).agg(
        F.sum("doses").cast("long").alias("doses"), F.sum("population").cast("long").alias("population")
    )
    cols = [F.col(c) if c in grain else F.lit(None).cast(GRAIN_TYPES[c]).alias(c) for c in GRAIN_COLUMNS]
    out = agg.select(*cols, "doses", "population").withColumn("coverage", ratio("doses", "population"))
    return out.withColumn("above_one", F.when(F.col("coverage").isNotNull(), F.col("coverage") > 1))


def _target_band(age_min: Column, age_max: Column) -> Column:
    """A band is a vaccine's target band when it lies inside the target ages."""
    return (age_min >= F.col("target_age_min")) & (
        F.col("target_age_max").isNull() | (age_max.isNotNull() & (age_max <= F.col("target_age_max")))
    )


def completing_doses(banded: DataFrame, schedule: DataFrame) -> DataFrame:
    """Accepted, banded doses that complete their vaccine's schedule in a target band."""
    sched = broadcast_if_small(schedule)
    joined = banded.where(F.col("age_min").isNotNull()).join(sched.drop("vaccine_name"), "vaccine_code")
    completes = (F.col("dose_number") == F.col("doses_in_schedule").cast("string")) | (
        (F.col("doses_in_schedule") == 1) & (F.col("dose_number") == "unica")
    )
    return joined.where(_target_band(F.col("age_min"), F.col("age_max")) & completes)


def vaccine_target_coverage(banded: DataFrame, pop_band: DataFrame, schedule: DataFrame,
                            first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                            place: str = "municipality_code") -> DataFrame:
    """Completed schedules over the target population per municipality, year and vaccine.

    ``place`` chooses which municipality a dose counts for: where it was given (the
    default) or ``residence_code``, where the patient lives.
    """
    sched = broadcast_if_small(schedule)
    if place != "municipality_code":
        banded = banded.withColumn("municipality_code", F.col(place))
    key = ["municipality_code", "ano", "vaccine_code"]
    grid = (
        pop_band.select("municipality_code").distinct()
        .withColumn("ano", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .withColumn("vaccine_code", F.explode(vaccine_codes(schedule)))
    )
    target_pop = (
        pop_band.where(F.col("ano").between(first_year, last_year))
        .join(sched, _target_band(F.col("age_min"), F.col("age_max")))
        .groupBy(*key).agg(F.sum("population").cast("long").alias("population"))
    )
    completed = (
        completing_doses(banded, schedule).where(F.col("ano").between(first_year, last_year))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("completed"))
    )
    goals = sched.select("vaccine_code", "coverage_goal")
    out = (
        grid.join(target_pop, key, "left").join(completed, key, "left").join(goals, "vaccine_code", "left")
        .withColumn("completed", F.coalesce("completed", F.lit(0)).cast("long"))
        .withColumn("coverage", ratio("completed", "population"))
    )
    return out.select(
        *key, "population", "completed", "coverage",
        F.when(F.col("coverage").isNotNull(), F.col("coverage") >= F.col("coverage_goal")).alias("goal_met"),
    )


def dropout_rate(banded: DataFrame, schedule: DataFrame) -> DataFrame:
    """First doses against final doses of multi-dose vaccines per municipality, year and vaccine:
    dropout = (first − final) / first, the share of schedules started but not finished.

    Counts are taken over accepted doses in the vaccine's target bands, as for coverage; a
    negative value means more schedules were finished than started in that year.
    """
    sched = broadcast_if_small(schedule)
    doses = banded.where(F.col("age_min").isNotNull()).join(sched.drop("vaccine_name"), "vaccine_code").where(
        _target_band(F.col("age_min"), F.col("age_max")) & (F.col("doses_in_schedule") > 1)
    )
    counts = doses.groupBy("municipality_code", "ano", "vaccine_code").agg(
        F.count(F.when(F.col("dose_number") == "1", 1)).alias("first_doses"),
        F.count(F.when(F.col("dose_number") == F.col("doses_in_schedule").cast("string"), 1)).alias("final_doses"),
    )
    rate = ratio(F.col("first_doses") - F.col("final_doses"), F.col("first_doses"))
    return counts.withColumn("dropout", rate)


def orphan_doses(banded: DataFrame, pop_band: DataFrame) -> DataFrame:
    """Accepted doses that enter no coverage cell: no band, or no population for the band."""
    counts = banded.groupBy("municipality_code", "ano", "age_min").agg(F.count(F.lit(1)).alias("doses"))
    keys = pop_band.select("municipality_code", "ano", "age_min", F.lit(True).alias("_has_pop"))
    joined = counts.join(keys, ["municipality_code", "ano", "age_min"], "left")
    reason = F.when(F.col("age_min").isNull(), F.lit("no band")).when(F.col("_has_pop").isNull(), F.lit("no population"))
    return (
        joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
        .groupBy("municipality_code", "ano", "reason").agg(F.sum("doses").cast("long").alias("doses"))
    )


def coverage_rollup(target_cov: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Target coverage summed from municipality to state, region and country."""
    places = broadcast_bounded_by(municipalities.select("municipality_code", "uf", "region"), municipalities)
    df = target_cov.join(places, "municipality_code")
    sets = [
        ["region", "uf", "municipality_code"],
        ["region", "uf"],
        ["region"],
        [],
    ]
    agg = df.groupingSets(
        [["ano", "vaccine_code", *s] for s in sets], "ano", "vaccine_code", "region", "uf", "municipality_code"
    ).agg(
        F.sum("completed").cast("long").alias("completed"),
        F.sum("population").cast("long").alias("population"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("municipality"))
        .when(F.col("_gid") == 1, F.lit("uf"))
        .when(F.col("_gid") == 3, F.lit("region"))
        .otherwise(F.lit("country"))
    )
    return agg.select(
        level.alias("level"), "region", "uf", "municipality_code", "ano", "vaccine_code", "completed", "population",
        ratio("completed", "population").alias("coverage"),
    )


def cumulative_monthly_coverage(banded: DataFrame, target_cov: DataFrame, schedule: DataFrame) -> DataFrame:
    """Completed schedules and coverage accumulated month by month within each year."""
    key = ["municipality_code", "ano", "vaccine_code"]
    monthly = (
        completing_doses(banded, schedule)
        .groupBy(*key, F.month("dose_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    )
    grid = target_cov.select(*key, "population").withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    w = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.join(monthly, [*key, "month"], "left").withColumn(
        "completed_to_date", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long")
    )
    return out.select(*key, "month", "completed_to_date", ratio("completed_to_date", "population").alias("coverage_to_date"))


def coverage_year_change(target_cov: DataFrame, from_year: int = FIRST_YEAR + 1) -> DataFrame:
    """Change of coverage against exactly the year before, per municipality and vaccine."""
    w = Window.partitionBy("municipality_code", "vaccine_code").orderBy("ano")
    prev_ano = F.lag("ano").over(w)
    prev_cov = F.lag("coverage").over(w)
    out = target_cov.select(
        "municipality_code", "vaccine_code", "ano", "coverage",
        F.when(prev_ano == F.col("ano") - 1, prev_cov).alias("previous"),
    )
    change = F.col("coverage") - F.col("previous")
    return (
        out.where(F.col("ano") >= from_year)
        .withColumn("change", change)
        .withColumn("falling", F.when(F.col("change").isNotNull(), F.col("change") < 0))
    )


def uf_low_coverage_counts(target_cov: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per state, year and vaccine: municipalities missing the goal and their share."""
    places = broadcast_bounded_by(municipalities.select("municipality_code", "uf"), municipalities)
    agg = (
        target_cov.where(F.col("coverage").isNotNull()).join(places, "municipality_code")
        .groupBy("uf", "ano", "vaccine_code")
        .agg(
            F.count(F.lit(1)).alias("municipalities"),
            F.count(F.when(~F.col("goal_met"), 1)).alias("low"),
        )
        .withColumn("share_low", F.col("low") / F.col("municipalities"))
    )
    w = Window.partitionBy("ano", "vaccine_code").orderBy(F.desc("share_low"), F.desc("low"), "uf")
    return agg.withColumn("rank", F.row_number().over(w))


def coverage_outliers(target_cov: DataFrame, k: float = 1.5) -> DataFrame:
    """Municipalities whose coverage lies strictly outside the Tukey fences of year and vaccine."""
    vals = target_cov.where(F.col("coverage").isNotNull())
    q = vals.groupBy("ano", "vaccine_code").agg(F.percentile("coverage", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    q = q.select("ano", "vaccine_code", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    joined = vals.join(q, ["ano", "vaccine_code"])
    iqr = F.col("q3") - F.col("q1")
    side = (
        F.when(F.col("coverage") < F.col("q1") - F.lit(k) * iqr, F.lit("low"))
        .when(F.col("coverage") > F.col("q3") + F.lit(k) * iqr, F.lit("high"))
    )
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "municipality_code", "ano", "vaccine_code", "coverage", "q1", "q3", "side"
    )


def socioeconomic_correlation(target_cov: DataFrame, socio_wide: DataFrame,
                              first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Pearson correlation of coverage with each socioeconomic feature per year and vaccine."""
    socio = socioeconomic_as_of(socio_wide, first_year, last_year)
    joined = target_cov.where(F.col("coverage").isNotNull()).join(socio, ["municipality_code", "ano"])
    long = joined.select(
        "ano", "vaccine_code", "coverage",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("x")) for f in SOCIO_FEATURES])).alias("p"),
    ).select("ano", "vaccine_code", "coverage", "p.feature", "p.x").where(F.col("x").isNotNull())
    stats = long.groupBy("ano", "vaccine_code", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("coverage", "x").alias("cov"),
        F.var_samp("coverage").alias("vy"),
        F.var_samp("x").alias("vx"),
    )
    r = F.when(
        (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
        F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")),
    )
    return stats.select("ano", "vaccine_code", "feature", "n", r.alias("r"))


QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_coverage_quantiles(target_cov: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles and quartiles of municipal coverage per year and vaccine."""
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    agg = target_cov.where(F.col("coverage").isNotNull()).groupBy("ano", "vaccine_code").agg(
        F.percentile_approx("coverage", probs, accuracy).alias("v"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "ano", "vaccine_code",
        F.explode(F.arrays_zip(probs.alias("p"), F.col("v").alias("value"))).alias("z"), "n",
    ).select("ano", "vaccine_code", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def low_coverage_report(fact: DataFrame, municipalities: DataFrame, schedule: DataFrame, ano: int,
                        vaccine_code: str, target: float | None = None) -> DataFrame:
    """Cells of one year and vaccine below the target, ranked from the lowest coverage."""
    goal = F.lit(target) if target is not None else schedule.where(F.col("vaccine_code") == vaccine_code).select(
        F.max("coverage_goal")
    ).scalar()
    places = broadcast_bounded_by(municipalities.select("municipality_code", "name", "uf"), municipalities)
    cells = fact.where((F.col("ano") == ano) & (F.col("vaccine_code") == vaccine_code) & F.col("coverage").isNotNull())
    low = cells.withColumn("_target", goal.cast("double")).where(F.col("coverage") < F.col("_target"))
    w = Window.orderBy("coverage", F.desc("population"), "municipality_code", "age_min")
    gap = F.greatest(F.ceil(F.col("_target") * F.col("population")) - F.col("doses"), F.lit(0)).cast("long")
    return low.join(places, "municipality_code", "left").select(
        F.row_number().over(w).alias("rank"), "municipality_code", "name", "uf", "age_min", "age_max",
        "doses", "population", "coverage", gap.alias("dose_gap"),
    )


def population_consistency(pop_table: DataFrame, pop_band: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Age-band target populations against the total estimate per municipality and year."""
    totals = pop_band.groupBy("municipality_code", "ano").agg(F.sum("population").cast("long").alias("band_total"))
    est = pop_table.where(F.col("population").isNotNull()).select(
        "municipality_code", "ano", F.col("population").alias("estimate")
    )
    out = totals.join(est, ["municipality_code", "ano"]).withColumn("ratio", ratio("band_total", "estimate"))
    mismatch = F.col("ratio").isNull() | (F.abs(F.col("ratio") - 1) > F.lit(tolerance))
    return out.select("municipality_code", "ano", "band_total", "estimate", "ratio", mismatch.alias("mismatch"))
