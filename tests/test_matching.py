"""Matching jobs checked against brute force on small rows built here."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F
from facstar.operators.graph import connected_components, star_edges


def _jaccard(a, b):
    return len(set(a) & set(b)) / len(set(a) | set(b))


def _km(a, b):
    (lon1, lat1), (lon2, lat2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(200)]
    members = [(rng.choice(nodes), f"v{rng.randint(0, 120)}") for _ in range(260)]
    members += [(n, "hot") for n in nodes[:60]]  # one value shared by many nodes
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in members:
        by_value.setdefault(v, []).append(n)
    for group in by_value.values():
        for n in group[1:]:
            a, b = find(group[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(c) for c in comps.values() for n in c}
    m = spark.createDataFrame(members, "node string, value string")
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"), star_edges(m))
    assert {r.node: r.component for r in got.collect()} == want
    assert got.where(F.col("component") > F.col("node")).count() == 0
