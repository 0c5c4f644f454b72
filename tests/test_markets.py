"""Nearest places on the sphere against comparing all pairs."""

import math
import random

import pytest

from showpulse.plans.markets import nearest_sources

PLACE = "latitude double, longitude double"


def _distance(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


@pytest.mark.parametrize("count", [1, 60])
def test_nearest_source_equals_brute_force(spark, count):
    """A crowded town, its antipode, both sides of the date line and the poles."""
    rng = random.Random(count)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    town = lambda: (40 + rng.uniform(0, 0.05), -100 + rng.uniform(0, 0.05))
    sources = [(*place, 1000 - i, i) for i, place in enumerate([(0.0, 179.99), *(town() for _ in range(count - 1)), *(anywhere() for _ in range(count // 3))])]
    sources += [(*sources[0][:2], 3, 7), (*sources[-1][:2], 2000, 8)]
    places = [(0.0, -180.0), (0.0, 180.0), (90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (-40.0, 80.0), *(town() for _ in range(20)), *(anywhere() for _ in range(30))]
    found = nearest_sources(spark.createDataFrame(places, PLACE), spark.createDataFrame(sources, PLACE + ", request_id long, dma_id int")).collect()
    assert len(found) == len(places)
    for r in found:
        distance, request, market = min((_distance(r[:2], s[:2]), s[2], s[3]) for s in sources)
        assert (r.nearest.request_id, r.nearest.dma_id) == (request, market)
        assert r.nearest.distance_km == pytest.approx(distance, abs=0.0011)


def test_without_sources_or_places(spark):
    places, sources = spark.createDataFrame([(1.0, 2.0)], PLACE), spark.createDataFrame([], PLACE + ", request_id long, dma_id int")
    assert [r.nearest for r in nearest_sources(places, sources).collect()] == [None]
    assert nearest_sources(places.limit(0), sources).count() == 0
