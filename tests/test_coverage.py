"""Coverage jobs against plain-Python references and their own invariants, on the odd tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import reference
from vaxcover.operators import coverage, dimensions
from vaxcover.plans.context import DoseInputs


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return DoseInputs(spark, odd)


@pytest.fixture(scope="module")
def trusted_pdf(inputs):
    return inputs.trusted.toPandas()


def _rows(df: pd.DataFrame, cols):
    def norm(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        return round(float(v), 9) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df[cols].astype(object).itertuples(index=False)), key=repr)


def test_population_by_band_matches_reference(inputs):
    t = inputs.tables
    want = reference.population_by_band(t.age_population.toPandas(), t.municipalities.toPandas())
    cols = ["municipality_code", "ano", "age_min", "age_max", "population"]
    assert _rows(inputs.pop_band.toPandas(), cols) == _rows(want, cols)


def test_vaccine_target_coverage_matches_reference(inputs, trusted_pdf):
    t = inputs.tables
    want = reference.vaccine_target_coverage(trusted_pdf, inputs.pop_band.toPandas(), t.age_population.toPandas(),
                                             t.vaccine_schedule.toPandas())
    cols = ["municipality_code", "ano", "vaccine_code", "population", "completed", "coverage", "goal_met"]
    assert _rows(inputs.target_coverage.toPandas(), cols) == _rows(want, cols)


def test_fact_counts_every_banded_dose_once(inputs):
    fact = inputs.fact
    banded = inputs.banded.where(F.col("age_min").isNotNull())
    assert fact.agg(F.sum("doses")).first()[0] == banded.count()
    keys = ["municipality_code", "ano", "vaccine_code", "age_min"]
    assert fact.count() == fact.select(*keys).distinct().count()
    grid = inputs.pop_band.where(F.col("ano").between(2020, 2025)).count() * inputs.tables.vaccine_schedule.count()
    assert fact.where(F.col("population").isNotNull() & F.col("ano").between(2020, 2025)).count() == grid
    bad = fact.where(F.col("coverage").isNotNull() & (F.abs(F.col("coverage") - F.col("doses") / F.col("population")) > 1e-12))
    assert bad.count() == 0


def test_aggregate_doses_totals(inputs):
    by_month = coverage.aggregate_doses(inputs.banded, "month")
    by_year = coverage.aggregate_doses(inputs.banded, "year")
    banded = inputs.banded.where(F.col("age_min").isNotNull()).count()
    assert by_month.agg(F.sum("doses")).first()[0] == banded == by_year.agg(F.sum("doses")).first()[0]
    assert by_month.where(F.dayofmonth("period") != 1).count() == 0
    assert by_year.where((F.month("period") != 1) | (F.dayofmonth("period") != 1)).count() == 0
    assert by_month.where(F.col("patients") > F.col("doses")).count() == 0


def test_orphans_and_fact_cover_all_accepted(inputs):
    orphans = coverage.orphan_doses(inputs.banded, inputs.pop_band)
    accepted = inputs.accepted.count()
    in_cells = inputs.fact.where(F.col("population").isNotNull()).agg(F.sum("doses")).first()[0]
    assert orphans.agg(F.sum("doses")).first()[0] + in_cells == accepted


def test_rollup_levels_add_up(inputs):
    roll = coverage.coverage_rollup(inputs.target_coverage, inputs.tables.municipalities)
    totals = roll.groupBy("level").agg(F.sum("completed").alias("c")).collect()
    sums = {r.level: r.c for r in totals}
    assert len(set(sums.values())) == 1
    country = roll.where("level = 'country'")
    assert country.where(F.col("region").isNotNull() | F.col("uf").isNotNull()).count() == 0
    assert country.count() == inputs.target_coverage.select("ano", "vaccine_code").distinct().count()


def test_cumulative_reaches_year_total(inputs):
    cum = coverage.cumulative_monthly_coverage(inputs.banded, inputs.target_coverage, inputs.tables.vaccine_schedule)
    dec = cum.where("month = 12").join(inputs.target_coverage, ["municipality_code", "ano", "vaccine_code"])
    assert dec.where(F.col("completed_to_date") != F.col("completed")).count() == 0
    w = cum.groupBy("municipality_code", "ano", "vaccine_code").agg(F.count(F.lit(1)).alias("n"))
    assert w.where("n != 12").count() == 0


def test_outliers_outside_fences(inputs):
    out = coverage.coverage_outliers(inputs.target_coverage).toPandas()
    vtc = inputs.target_coverage.toPandas().dropna(subset=["coverage"])
    for (ano, vac), grp in vtc.groupby(["ano", "vaccine_code"]):
        q1, q3 = grp["coverage"].quantile(0.25), grp["coverage"].quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expect = set(grp.loc[(grp["coverage"] < lo) | (grp["coverage"] > hi), "municipality_code"])
        got = set(out.loc[(out["ano"] == ano) & (out["vaccine_code"] == vac), "municipality_code"])
        assert got == expect


def test_quantiles_within_rank_tolerance(inputs):
    q = coverage.approx_coverage_quantiles(inputs.target_coverage).toPandas()
    vtc = inputs.target_coverage.toPandas().dropna(subset=["coverage"])
    for r in q.itertuples():
        vals = sorted(vtc.loc[(vtc["ano"] == r.ano) & (vtc["vaccine_code"] == r.vaccine_code), "coverage"])
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_correlation_matches_pandas(inputs):
    corr = coverage.socioeconomic_correlation(inputs.target_coverage, inputs.socio_wide).toPandas()
    socio = dimensions.socioeconomic_as_of(inputs.socio_wide, 2020, 2025).toPandas()
    vtc = inputs.target_coverage.toPandas().dropna(subset=["coverage"]).merge(socio, on=["municipality_code", "ano"])
    for r in corr.itertuples():
        grp = vtc[(vtc["ano"] == r.ano) & (vtc["vaccine_code"] == r.vaccine_code)].dropna(subset=[r.feature])
        assert r.n == len(grp)
        if len(grp) < 2 or grp[r.feature].var() == 0 or grp["coverage"].var() == 0:
            assert r.r is None or math.isnan(r.r)
        else:
            assert abs(r.r - grp["coverage"].corr(grp[r.feature])) < 1e-9


def test_low_coverage_report_ranks(inputs):
    t = inputs.tables
    rep = coverage.low_coverage_report(inputs.fact, t.municipalities, t.vaccine_schedule, 2024, "V03").toPandas()
    goal = t.vaccine_schedule.where("vaccine_code = 'V03'").first().coverage_goal
    assert list(rep["rank"]) == sorted(rep["rank"]) and rep["rank"].is_unique
    assert (rep["coverage"] < goal).all()
    ordered = rep.sort_values(["coverage", "population", "municipality_code", "age_min"],
                              ascending=[True, False, True, True])
    assert list(ordered["rank"]) == list(range(1, len(rep) + 1))
    gaps = [max(math.ceil(goal * p) - d, 0) for p, d in zip(rep["population"], rep["doses"])]
    assert list(rep["dose_gap"]) == gaps


def test_zone_rewrite_replaces_only_its_year(spark, inputs, scratch):
    from vaxcover.sources.zones import read_zone, write_zone

    fact = inputs.fact.cache()
    write_zone(fact, scratch, "refined", "coverage_fact")
    stored = read_zone(spark, scratch, "refined", "coverage_fact")
    bumped = stored.where("ano = 2024").withColumn("doses", F.col("doses") + 1)
    staged = f"{scratch}/staged"
    bumped.write.parquet(staged)
    write_zone(spark.read.parquet(staged), scratch, "refined", "coverage_fact")
    write_zone(spark.read.parquet(staged), scratch, "refined", "coverage_fact")
    after = read_zone(spark, scratch, "refined", "coverage_fact")
    cols = ["municipality_code", "ano", "vaccine_code", "age_min", "doses"]
    others = fact.where("ano != 2024").select(*cols)
    assert after.where("ano != 2024").select(*cols).exceptAll(others).count() == 0
    assert others.exceptAll(after.where("ano != 2024").select(*cols)).count() == 0
    assert after.where("ano = 2024").count() == fact.where("ano = 2024").count()
    want = fact.where("ano = 2024").withColumn("doses", F.col("doses") + 1).select(*cols)
    assert after.where("ano = 2024").select(*cols).exceptAll(want).count() == 0


def test_dropout_rate_counts(inputs, trusted_pdf):
    t = inputs.tables
    got = coverage.dropout_rate(inputs.banded, t.vaccine_schedule).toPandas()
    sched = t.vaccine_schedule.toPandas().set_index("vaccine_code")
    assert set(got["vaccine_code"]) <= set(sched.index[sched["doses_in_schedule"] > 1])
    ok = got[got["first_doses"] > 0]
    assert ((ok["dropout"] - (ok["first_doses"] - ok["final_doses"]) / ok["first_doses"]).abs() < 1e-12).all()
    assert got.loc[got["first_doses"] == 0, "dropout"].isna().all()


def test_residence_coverage_matches_reference(inputs, trusted_pdf):
    t = inputs.tables
    by_home = coverage.vaccine_target_coverage(inputs.banded, inputs.pop_band, t.vaccine_schedule, place="residence_code")
    moved = trusted_pdf.assign(municipality_code=trusted_pdf["residence_code"])
    want = reference.vaccine_target_coverage(moved, inputs.pop_band.toPandas(), t.age_population.toPandas(),
                                             t.vaccine_schedule.toPandas())
    cols = ["municipality_code", "ano", "vaccine_code", "population", "completed", "coverage", "goal_met"]
    assert _rows(by_home.toPandas(), cols) == _rows(want, cols)


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_results_do_not_depend_on_partitioning(spark, odd, inputs, partitions):
    keys = ["municipality_code", "ano", "vaccine_code", "age_min", "doses", "population"]
    base_fact = inputs.fact.select(*keys).collect()
    base_trusted = inputs.trusted.collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = DoseInputs(spark, odd)
        assert sorted(other.fact.select(*keys).collect()) == sorted(base_fact)
        assert sorted(other.trusted.collect(), key=lambda r: r.record_id) == sorted(base_trusted, key=lambda r: r.record_id)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
