"""Reports over a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from vaxcover.operators import coverage
from vaxcover.operators.dimensions import SOCIO_FEATURES, assign_age_band

TARGET = "municipality_code string, vaccine_code string, ano int, coverage double, completed long, population long, goal_met boolean"


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([
        ("A", "V1", 2021, 0.5, 50, 100, False), ("A", "V1", 2022, 0.75, 75, 100, False), ("A", "V1", 2024, 1.0, 100, 100, True),
        ("B", "V1", 2022, 0.25, 10, 40, False), ("B", "V2", 2022, None, 0, 0, None), ("C", "V1", 2022, 1.0, 9, 9, True),
    ], TARGET)


@pytest.fixture(scope="module")
def indicators(spark):
    fields = ", ".join(f"{c} double" for c in SOCIO_FEATURES)
    rows = [("A", 2010, 1.0), ("A", 2022, 2.0), ("B", 2010, 3.0), ("C", 2022, 4.0)]
    return spark.createDataFrame([(m, y, *[v] * len(SOCIO_FEATURES)) for m, y, v in rows], f"municipality_code string, ano int, {fields}")


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([("A", "a", "X", "N"), ("B", "b", "X", "N"), ("C", "c", "Y", "S")],
                                 "municipality_code string, name string, uf string, region string")


@pytest.fixture(scope="module")
def schedule(spark):
    return spark.createDataFrame([("V1", 0.9), ("V2", 0.9)], "vaccine_code string, coverage_goal double")


@pytest.fixture(scope="module")
def bands(spark):
    return spark.createDataFrame([("A", 2021, 0, 4, 100), ("A", 2022, 0, 4, 60), ("A", 2022, 5, None, 40), ("B", 2022, 0, 4, 0)],
                                 "municipality_code string, ano int, age_min int, age_max int, population long")


def test_demographics_and_coverage_by_any_grain(spark, bands, schedule, places, indicators):
    doses = spark.createDataFrame([("A", 2022, "V1", 0, 4)] * 3 + [("A", 2022, "V1", None, None), ("B", 2022, "V1", 0, 4)],
                                  "municipality_code string, ano int, vaccine_code string, age_min int, age_max int")
    joined = coverage.join_demographics(doses, bands, schedule, places, indicators, 2021, 2022)
    got = {(r.municipality_code, r.ano, r.vaccine_code, r.age_min): (r.doses, r.population, r.uf, r.income) for r in joined.collect()}
    assert len(got) == 8
    assert got["A", 2022, "V1", 0] == (3, 60, "X", 2.0)
    assert got["A", 2021, "V2", 0] == (0, 100, "X", 1.0)
    assert got["B", 2022, "V1", 0] == (1, 0, "X", None)  # the census of 2022 lacks B
    by_place = {(r.municipality_code, r.vaccine_code): r for r in coverage.vaccination_coverage(
        joined.where("ano = 2022"), ["municipality_code", "vaccine_code"]).collect()}
    assert (by_place["A", "V1"].doses, by_place["A", "V1"].population, by_place["A", "V1"].coverage) == (3, 100, 0.03)
    assert by_place["B", "V1"].coverage is None and by_place["B", "V1"].above_one is None


def test_change_needs_the_year_before(target):
    got = {(r.municipality_code, r.vaccine_code, r.ano): (r.previous, r.change, r.falling)
           for r in coverage.coverage_year_change(target, 2022).collect()}
    assert got["A", "V1", 2022] == (0.5, 0.25, False)
    assert got["A", "V1", 2024] == (None, None, None)


def test_states_are_ranked_by_share_below_goal(target, places):
    got = {(r.uf, r.ano): (r.municipalities, r.low, r.share_low, r["rank"])
           for r in coverage.uf_low_coverage_counts(target.where("ano = 2022"), places).collect()}
    assert got == {("X", 2022): (2, 2, 1.0, 1), ("Y", 2022): (1, 0, 0.0, 2)}


def test_ages_go_to_the_narrowest_of_the_latest_bands(spark):
    doses = spark.createDataFrame([("a", 0), ("b", 4), ("c", 7), ("d", 70), ("e", 50), ("f", None)], "record_id string, age int")
    ages = spark.createDataFrame([(0, 4), (0, 4), (2, None), (2, 5), (2, 9), (60, None), (60, 79)], "age_min int, age_max int")
    got = {r.record_id: (r.age_min, r.age_max) for r in assign_age_band(doses, ages).collect()}
    assert got == {"a": (0, 4), "b": (2, 5), "c": (2, 9), "d": (60, 79), "e": (2, None), "f": (None, None)}
