"""Shared intermediate tables of one input folder, built lazily and reused within a job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vaxcover.operators import cleaning, coverage, dimensions
from vaxcover.runtime import Tables


class DoseInputs:
    """Raw inputs of one folder and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    @cached_property
    def cleaned(self) -> DataFrame:
        t = self.tables
        return cleaning.cleaned_latest_doses(t.dose_rows, t.municipalities, t.vaccine_schedule)

    @cached_property
    def trusted(self) -> DataFrame:
        return self.cleaned.select(*cleaning.TRUSTED_COLUMNS)

    @cached_property
    def accepted(self) -> DataFrame:
        return cleaning.accepted(self.trusted)

    @cached_property
    def band_lookup(self) -> DataFrame:
        return dimensions.age_band_lookup(self.tables.age_population)

    @cached_property
    def banded(self) -> DataFrame:
        return coverage.banded_doses(self.trusted, self.band_lookup)

    @cached_property
    def pop_band(self) -> DataFrame:
        return dimensions.population_by_band(self.tables.age_population, self.tables.municipalities)

    @cached_property
    def socio_wide(self) -> DataFrame:
        return dimensions.socioeconomic_wide(self.tables.socioeconomic, self.tables.municipalities)

    @cached_property
    def target_coverage(self) -> DataFrame:
        return coverage.vaccine_target_coverage(self.banded, self.pop_band, self.tables.vaccine_schedule)

    @cached_property
    def fact(self) -> DataFrame:
        return coverage.coverage_fact(self.banded, self.pop_band, self.tables.vaccine_schedule)

    @cached_property
    def demographics(self) -> DataFrame:
        t = self.tables
        return coverage.join_demographics(self.banded, self.pop_band, t.vaccine_schedule, t.municipalities, self.socio_wide)
