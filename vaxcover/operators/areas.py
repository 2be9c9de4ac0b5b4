"""Low coverage on the map: nearest municipalities, the areas that low ones form together, and bases for campaigns."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.operators.coverage import ratio
from vaxcover.operators.graph import components
from vaxcover.runtime import checkpointed, scratch_dir

#: Width of the first search cells, as a part of the Earth's radius: about 64 km.
FIRST_CELL = 0.01
EARTH_KM = 6371


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Square of the sine of half the angle between two places: it orders places by great-circle distance."""
    lat, lon = (F.sin(F.radians(F.col(b) - F.col(a)) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    return lat * lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon * lon


def _on_globe(places: DataFrame) -> DataFrame:
    """Code, coordinates and the point on a sphere of radius 1 of each place."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return checkpointed(places.select(F.col("municipality_code").alias("a"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), at.alias("at")))


def _celled(places: DataFrame, width: float) -> DataFrame:
    return places.withColumn("cell", F.transform("at", lambda x: F.floor(x / width)))


def _around(looking: DataFrame, places: DataFrame, width: float) -> DataFrame:
    """Each place ``a`` with all places ``b`` in its own and the adjacent cells, and how far ``apart`` they are."""
    others = places.select(F.col("a").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "at")
    steps = F.array(*[F.array(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=3)])
    cells = F.explode(F.transform(steps, lambda step: F.zip_with(step, "cell", lambda p, q: p + q)))
    pairs = _celled(looking, width).select("a", "lat", "lon", cells.alias("cell")).join(_celled(others, width).drop("at"), "cell")
    return pairs.withColumn("apart", haversine("lat", "lon", "lat_b", "lon_b"))


def nearest_places(places: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest others of each place, as ``a`` and ``b`` (ties: smaller code).

    ``places`` has ``municipality_code``, ``latitude`` and ``longitude``. Places lie in cubic
    cells around the globe, and each looks into its own and the adjacent cells. Whoever finds
    ``n`` others within one cell's width has the nearest; the rest search again in cells twice
    as wide, until these hold the globe.
    """
    places = _on_globe(places)
    order, found, left, width = Window.partitionBy("a").orderBy("apart", "b"), None, places, FIRST_CELL
    while left.limit(1).count():
        pairs = _around(left, places, width).where("a <> b")
        ranked = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
        # a chord of length w has a haversine of w²/4; anything nearer lies in an adjacent cell
        sure = ranked.withColumn("sure", (F.sum(F.when(F.col("apart") < width * width / 4, 1)).over(Window.partitionBy("a")) >= n) | F.lit(width > 2))
        done = checkpointed(sure.where("sure").select("a", "b"))
        found = done if found is None else found.union(done)
        left = checkpointed(left.join(done, "a", "left_anti")) if width <= 2 else left.limit(0)
        width *= 2
    return found if found is not None else places.select("a", F.col("a").alias("b"))


def places_within(places: DataFrame, km: float) -> DataFrame:
    """All pairs of places ``a`` and ``b`` at most ``km`` apart by great circle, each place with itself too."""
    places = _on_globe(places)
    chord = 2 * math.sin(min(km / EARTH_KM, math.pi) / 2)
    width = max(chord, 1e-6) * 1.001  # a little more, so that rounding moves no pair out of reach
    apart = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt("apart")))
    return _around(places, places, width).where(apart <= km).select("a", "b")


def low_coverage_areas(target_coverage: DataFrame, municipalities: DataFrame, n: int = 3) -> DataFrame:
    """Join neighbouring municipalities that miss a vaccine's goal into areas, per year.

    Two municipalities are neighbours when either is among the other's ``n`` nearest. An area is
    named after its smallest code; ``population``, ``completed`` and ``coverage`` are those of
    the whole area.
    """
    near = nearest_places(municipalities, n)
    near = checkpointed(near.union(near.select("b", "a")).distinct())
    node = F.struct("ano", "vaccine_code", "municipality_code")
    low = checkpointed(target_coverage.where("not goal_met").select("municipality_code", "ano", "vaccine_code", "population", "completed", node.alias("node")))
    beside = low.select(F.col("node").alias("a"), F.col("municipality_code").alias("from")).join(near.select(F.col("a").alias("from"), F.col("b").alias("to")), "from")
    links = beside.select("a", F.struct("a.ano", "a.vaccine_code", F.col("to").alias("municipality_code")).alias("b"))
    links = checkpointed(links.join(low.select(F.col("node").alias("b")), "b", "left_semi"))
    labelled = low.join(components(low, links), "node")
    sums = labelled.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("municipalities"), F.sum("population").alias("population"), F.sum("completed").alias("completed"))
    return labelled.drop("population", "completed").join(sums, "label").select(
        "municipality_code", "ano", "vaccine_code", F.col("label.municipality_code").alias("area"), "municipalities", "population", "completed", ratio("completed", "population").alias("coverage"))


def campaign_bases(target_coverage: DataFrame, municipalities: DataFrame, k: int = 20, km: float = 100) -> DataFrame:
    """Choose up to ``k`` bases per vaccine from which teams reach the most people without a completed schedule.

    ``target_coverage`` holds one year. A municipality needs as many schedules as its target
    population exceeds the completed ones. Each base in turn is the one that reaches the most
    need no earlier base does, within ``km`` (ties: smaller code); ``reached`` counts the
    municipalities in need that it adds. All vaccines choose their next base in one job.
    """
    spark, folder = municipalities.sparkSession, scratch_dir(municipalities.sparkSession, "bases")
    need = (F.col("population") - F.col("completed")).alias("need")
    places_within(municipalities, km).write.parquet(f"{folder}/near")
    target_coverage.select("vaccine_code", F.col("municipality_code").alias("a"), need).where("need > 0").write.parquet(f"{folder}/needs")
    near, needs = (spark.read.parquet(f"{folder}/{name}") for name in ("near", "needs"))
    left, columns = needs, "vaccine_code string, b string, reached int, need long"
    for position in range(1, k + 1):
        gains = left.join(near, "a").groupBy("vaccine_code", "b").agg(F.count(F.lit(1)).cast("int").alias("reached"), F.sum("need").alias("need"))
        best = gains.groupBy("vaccine_code").agg(F.min_by(F.struct("b", "reached", "need"), F.struct(-F.col("need"), "b")).alias("best"))
        chosen = f"{folder}/chosen/position={position}"
        best.select("vaccine_code", "best.*").write.parquet(chosen)
        if spark.read.schema(columns).parquet(chosen).isEmpty():
            break
        bases = spark.read.schema(f"{columns}, position int").parquet(f"{folder}/chosen")
        left = needs.join(bases.select("vaccine_code", "b").join(near, "b"), ["vaccine_code", "a"], "left_anti")
    bases = spark.read.schema(f"{columns}, position int").parquet(f"{folder}/chosen").withColumnRenamed("b", "municipality_code")
    return bases.join(municipalities.select("municipality_code", "name", "uf"), "municipality_code").select(
        "vaccine_code", "position", "municipality_code", "name", "uf", "reached", "need")
