"""Distances between cities: pairs within reach, nearest neighbours, and heat events that spread between cities.

Cities are placed on the sphere in three dimensions and dealt to cubes, so the date line and the poles
need no special care, and only cities of neighbouring cubes are compared.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetric.operators.components import connected_components
from climetric.operators.daily import daily_temperature_anomaly
from climetric.operators.spells import heat_runs
from climetric.schemas import HEAT_THRESHOLD
from climetric.session import stored

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two places in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _chord(km: float) -> float:
    """The straight line through the earth below a great-circle distance."""
    return 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))


def _near(cities: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Pairs (city, other, km) from neighbouring cubes: at least all within ``km`` of each other."""
    side = _chord(km) * 1.000001 + 1e-6
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = [F.floor(EARTH_KM * axis / side) for axis in axes]
    around = F.explode(F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cube, step, "xyz")])
                                 for step in itertools.product((-1, 0, 1), repeat=3)])).alias("cube")
    placed = others.select(F.col("city").alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                           F.struct(*[c.alias(n) for c, n in zip(cube, "xyz")]).alias("cube"))
    return (cities.select("city", "lat", "lon", around).join(placed, "cube").where("city != other")
            .select("city", "other", distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")).alias("km")))


def cities_within(cities: DataFrame, km: float) -> DataFrame:
    """Both directions of every pair of cities (``city, lat, lon``) at most ``km`` apart."""
    return _near(cities, cities, km).where(F.col("km") <= km)


def nearest_cities(cities: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest other cities of each (all, if fewer): city, neighbour, metres.

    Distances are rounded to whole metres, and equal ones ordered by the city's code points. The search
    widens for those cities that have too few others nearby; once it spans the earth, all are settled.
    """
    total = cities.count()
    km, waiting, settled = 2 * EARTH_KM * math.sqrt((count + 1) / max(total, 1)), cities, None
    order = Window.partitionBy("city").orderBy("metres", "neighbour")
    while True:
        whole = km >= math.pi * EARTH_KM
        ranked = (_near(waiting, cities, min(km, math.pi * EARTH_KM)).select("city", F.col("other").alias("neighbour"),
                  F.round(F.col("km") * 1000).cast("long").alias("metres")).withColumn("_rank", F.row_number().over(order))
                  .where(F.col("_rank") <= count))
        if not whole:  # beyond this distance others may be missing
            last = F.max("metres").over(Window.partitionBy("city"))
            full = F.count("neighbour").over(Window.partitionBy("city")) == count
            ranked = ranked.withColumn("_sure", full & (last < km * 1000 - 1)).where("_sure")
        found = ranked.select("city", "neighbour", "metres").checkpoint()
        settled = found if settled is None else settled.unionByName(found)
        waiting = waiting.join(found.select("city").distinct(), "city", "left_anti").checkpoint()
        if whole or waiting.isEmpty():
            return settled
        km *= 3


def neighbour_consistency_check(clean: DataFrame, catalog: DataFrame, count: int = 5) -> DataFrame:
    """Each city day's temperature anomaly beside the mean anomaly of its nearest cities that day.

    Only rows with a date and a catalog city count. A large difference hints at a faulty day that
    passed the range checks. Days on which no neighbour has rows are left out.
    """
    known = clean.where(F.col("date").isNotNull()).join(catalog.select("city"), "city", "left_semi")
    # a city's month is one row with its days as arrays, which are sent to the cities nearby
    value = F.collect_list(F.struct(F.day("date").cast("tinyint").alias("day"), "anomaly"))
    months = stored(daily_temperature_anomaly(known).groupBy("city", F.trunc("date", "month").alias("month")).agg(value.alias("_days"))
                    .select("city", "month", F.col("_days.day").alias("day"), F.col("_days.anomaly").alias("anomaly")), "anomaly_months")
    places = catalog.select("city", "lat", "lon").join(months.select("city").distinct(), "city", "left_semi")
    theirs = (nearest_cities(places, count).hint("merge").join(months.withColumnRenamed("city", "neighbour"), "neighbour")
              .select("city", "month", "day", "anomaly", F.lit(False).alias("own")))
    days = (months.withColumn("own", F.lit(True)).unionByName(theirs).repartition("city", "month")
            .select("city", "month", "own", F.explode(F.arrays_zip("day", "anomaly")).alias("_at")))
    own, other = F.when(F.col("own"), F.col("_at.anomaly")), F.when(~F.col("own"), F.col("_at.anomaly"))
    return (days.groupBy("city", "month", F.col("_at.day").alias("day"))
            .agg(F.max(own).alias("anomaly"), F.count(other).cast("int").alias("neighbours"), F.avg(other).alias("neighbour_anomaly"))
            .where("anomaly IS NOT NULL AND neighbours > 0")
            .select("city", F.date_add("month", F.col("day") - 1).alias("date"), "anomaly", "neighbours", "neighbour_anomaly",
                    (F.col("anomaly") - F.col("neighbour_anomaly")).alias("difference")))


def regional_heat_events(spark: SparkSession, clean: DataFrame, catalog: DataFrame, folder: str, km: float = 100.0,
                         threshold: float = HEAT_THRESHOLD) -> DataFrame:
    """Extreme heat days joined into events: consecutive days of a city, and the same day in cities at most ``km`` apart.

    A city's consecutive hot days are one run first; runs of nearby cities that share a day belong
    together, however long the chain. Each hot day of a catalog city is in exactly one event. Steps of
    the search are written below ``folder``.
    """
    heat_runs(clean.join(catalog.select("city"), "city", "left_semi"), threshold).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    run = F.struct("start_date", "city")
    pairs = cities_within(catalog.select("city", "lat", "lon").join(runs.select("city").distinct(), "city", "left_semi"), km).where("city < other")
    theirs = runs.select(F.col("city").alias("other"), F.col("start_date").alias("_start"), F.col("end_date").alias("_end"))
    # stored runs take little room as files and much in memory: never sent whole to every executor
    links = (runs.hint("merge").join(pairs, "city").join(theirs.hint("merge"), "other").where("start_date <= _end AND _start <= end_date")
             .select(run.alias("a"), F.struct(F.col("_start").alias("start_date"), F.col("other").alias("city")).alias("b")))
    events = connected_components(links, f"{folder}/links")
    return (runs.withColumn("node", run).join(events.hint("merge"), "node", "left").groupBy(F.coalesce("component", "node").alias("_event"))
            .agg(F.min(F.struct("start_date", "city")).alias("_first"), F.max("end_date").alias("end_date"),
                 F.count_distinct("city").alias("cities"), F.sum("days").alias("city_days"), F.max("peak_temp").alias("peak_temp"))
            .select(F.col("_first.city").alias("first_city"), F.col("_first.start_date").alias("start_date"),
                    "end_date", "cities", "city_days", "peak_temp"))
