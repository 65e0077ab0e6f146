"""Distances, neighbours and heat events against comparisons of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from climetric.operators import geography, quality
from climetric.operators.components import connected_components
from climetric.session import job_dir
from tests.helpers import raw_rows

CATALOG = "city string, lat double, lon double, elevation_m double, timezone string"


def _km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _cities(rng, n):
    """Made-up cities: some crowded, some at the poles and the date line, some at one place."""
    out = [(f"c{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(n)]
    out += [(f"d{i}", rng.uniform(30, 31), rng.choice([-1, 1]) * rng.uniform(179.5, 180)) for i in range(n)]
    return out + [("n", 90.0, 0.0), ("n2", 89.9, 170.0), ("s", -90.0, 5.0), ("e1", 10.0, 10.0), ("e2", 10.0, 10.0), ("e3", 10.0, 10.0)]


def test_nearest_cities_equal_all_pairs(spark):
    cities = _cities(random.Random(1), 60)
    df = spark.createDataFrame(cities, "city string, lat double, lon double")
    for count in (1, 5):
        got = {}
        for r in geography.nearest_cities(df, count).collect():
            got.setdefault(r["city"], []).append((r["metres"], r["neighbour"]))
        assert {c: sorted(x) for c, x in got.items()} == {a[0]: sorted((round(_km(a, b) * 1000), b[0]) for b in cities if b is not a)[:count] for a in cities}


def test_few_cities_have_all_others_as_neighbours(spark):
    three = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0), ("c", 1.0, 1.0)], "city string, lat double, lon double")
    assert geography.nearest_cities(three).count() == 6
    assert geography.nearest_cities(three.where("city = 'a'")).count() == 0


def test_heat_events_equal_a_search_over_all_days(spark):
    rng = random.Random(3)
    cities = _cities(rng, 25)
    start = dt.date(2021, 12, 20)
    hot = {(c[0], start + dt.timedelta(rng.randrange(25))): 35.1 + rng.randrange(50) / 10 for c in cities for _ in range(8)}
    rows = [{"city": c, "date": str(d), "temp_max": f"{t:.1f}"} for (c, d), t in hot.items()]
    rows += rows[:30] + [{"city": "nowhere", "date": "2021-12-25", "temp_max": "40.0"}, {"city": "n", "date": "2021-12-28", "temp_max": "35.0"}]
    clean, catalog = quality.clean_observations(raw_rows(spark, rows)), spark.createDataFrame([(*c, None, "UTC") for c in cities], CATALOG)
    got = {tuple(r) for r in geography.regional_heat_events(spark, clean, catalog, job_dir(spark, "events")).collect()}

    place, left, expected = {c[0]: c for c in cities}, set(hot), set()
    while left:
        event, reached = [], [left.pop()]
        while reached:
            city, day = reached.pop()
            event.append((city, day))
            near = {(c, d) for c, d in left if c == city and abs((d - day).days) == 1 or d == day and _km(place[c], place[city]) <= 100}
            left -= near
            reached += near
        first = min(d for _, d in event)
        expected.add((min(c for c, d in event if d == first), first, max(d for _, d in event), len({c for c, _ in event}), len(event),
                      round(max(hot[e] for e in event), 1)))
    assert got == expected and max(e[3] for e in expected) > 10


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(300)] + [(500 + i, 500) for i in range(1, 40)] + [(900, 900)]
    random.Random(2).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), job_dir(spark, "components")).groupBy("component").agg(F.count("node")).collect()
    assert sorted(map(tuple, got)) == [(0, 300), (500, 39)]  # the smallest node itself has no row
