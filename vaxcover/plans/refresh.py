"""Keep the stored coverage fact up to date as dose records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.operators import cleaning, coverage, dimensions
from vaxcover.runtime import Tables, path_exists, scratch_dir
from vaxcover.sources import trusted_store
from vaxcover.sources.zones import clear_years, read_zone, write_zone, zone_path

FACT = ("refined", "coverage_fact")
#: Records that arrived before this instant form the stored fact; later ones are the batch.
DEFAULT_CUTOFF = "2025-12-01 00:00:00+00:00"


def refresh_fact(batch: DataFrame, municipalities: DataFrame, schedule: DataFrame, age_population: DataFrame, root: str) -> DataFrame:
    """Merge cleaned dose records into the trusted zone below ``root`` and bring the coverage fact up to date.

    Returns every cell whose ``doses`` changed, before and after. Doses are counted anew from
    the merged table, in one pass over the few columns that place a dose, instead of adding the
    batch to the stored counts: so a stop at any point followed by a rerun leaves the right
    fact, and applying a batch twice changes nothing. Only years with a changed cell are written.
    """
    spark = batch.sparkSession
    stage = scratch_dir(spark, "refresh")
    trusted_store.merge_batch(spark, batch, root)
    banded = coverage.banded_doses(trusted_store.read_trusted(spark, root, like=batch), dimensions.age_band_lookup(age_population))
    population = dimensions.population_by_band(age_population, municipalities)
    coverage.coverage_fact(banded, population, schedule).write.parquet(f"{stage}/fact")
    fact = spark.read.parquet(f"{stage}/fact")
    stored = read_zone(spark, root, *FACT).select(*fact.columns) if path_exists(spark, zone_path(root, *FACT)) else fact.limit(0)

    figures = [c for c in fact.columns if c not in coverage.CELL_KEY]
    old, new = (df.select(*coverage.CELL_KEY, F.struct(*figures).alias(name)) for df, name in ((stored, "old"), (fact, "new")))
    old.join(new, coverage.CELL_KEY, "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).write.parquet(f"{stage}/changes")
    changes = spark.read.parquet(f"{stage}/changes")
    years = [r.ano for r in changes.select("ano").distinct().collect()]
    changed = fact.where(F.col("ano").isin(years))
    write_zone(changed, root, *FACT)
    clear_years(fact, root, *FACT, sorted(set(years) - {r.ano for r in changed.select("ano").distinct().collect()}))

    before, after = (F.coalesce(f"{side}.doses", F.lit(0)).cast("long") for side in ("old", "new"))
    cells = changes.select(*coverage.CELL_KEY, before.alias("doses_before"), after.alias("doses_after"), F.coalesce("new.population", "old.population").alias("population"))
    return cells.where("doses_before <> doses_after").withColumns(
        {"coverage_before": coverage.ratio("doses_before", "population"), "coverage_after": coverage.ratio("doses_after", "population")})


def refresh_coverage(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, zone_root: str | None = None) -> DataFrame:
    """Store the coverage known at ``cutoff``, bring it up to date with all later records and
    list the figures that changed."""
    t = Tables(spark, root)
    target = zone_root or scratch_dir(spark, "zones")
    lookups = cleaning.CleaningLookups.build(t.dose_rows, t.municipalities, t.vaccine_schedule)
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    known, batch = (trusted_store.clean_batch(t.dose_rows.where(part), lookups) for part in (early, ~early))
    dimension_tables = t.municipalities, t.vaccine_schedule, t.age_population
    refresh_fact(known, *dimension_tables, target)
    return refresh_fact(batch, *dimension_tables, target)
