"""Regions recover known groups of points, whatever their density."""

from __future__ import annotations

import random

import pytest

from facstar.operators.regions import density_regions

CENTRES = [("n", 5.0, 9.0), ("n", 6.2, 9.1), ("n", 5.5, 10.2), ("s", 6.2, 9.1), ("s", -0.1, 0.05)]


@pytest.mark.parametrize("size", [60, 600])
def test_known_groups(spark, size):
    rng = random.Random(5)
    points = [
        (f"{c}-{i}", grp, rng.gauss(lon, 0.12), rng.gauss(lat, 0.12))
        for c, (grp, lon, lat) in enumerate(CENTRES) for i in range(size)
    ]
    found = density_regions(spark.createDataFrame(points, "id string, grp string, lon double, lat double"))
    regions = {}
    for row in found.collect():
        regions.setdefault(row["region"], []).append(row["id"].split("-")[0])
    assert sum(map(len, regions.values())) == len(points)
    assert all(len(set(members)) == 1 for members in regions.values())
    largest = {c: max(m.count(str(c)) for m in regions.values()) for c in range(len(CENTRES))}
    assert all(n >= 0.9 * size for n in largest.values()), largest
