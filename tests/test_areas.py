"""Misspelt areas and sites for new facilities, against plain searches."""

from __future__ import annotations

import itertools

import numpy as np

from facstar.operators.spelling import nearest_areas
from facstar.plans.areas import choose_sites


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_areas_are_found_as_by_comparing_all(spark):
    """Made-up areas, and names with letters added, dropped, replaced and swapped."""
    areas = [(1, "Kano", "Dala"), (2, "Kano", "Data"), (3, "Kogi", "Ofu"), (4, "Oyo", "Ìbàdàn North"), (5, "Oyo", "Ibadan South"),
             (3, "Kogi", "Ofu"), (None, "Kogi", "Ofu"), (6, None, "Idah"), (7, "A", "B")]
    wholes = [(s, a) for _, s, a in areas if s] + [("Kano", "Daxa"), (" KANO", "dalla "), ("Ogi", "Ofuu"), ("Kogii", "Off"), ("", ""), ("", "b")]
    names = {(s, a) for s, a in wholes}
    for s, a in wholes[:5]:
        for k in range(len(a)):
            names |= {(s[1:], a[:k] + a[k + 1:]), (s, a[:k] + "x" + a[k:]), (s, a[:k] + a[k + 1:k + 2] + a[k:k + 1] + a[k + 2:]), (s + "o", a[:k] + "é" + a[k + 1:])}
    rows = [*names, ("Kano", None), (None, "Dala"), ("Kano" * 500, "Dala" * 500)]
    got = {(r.state_key, r.lga_key): (r.lga_id, r.edits) for r in nearest_areas(
        spark.createDataFrame(rows, "state string, lga string"), spark.createDataFrame(areas, "lga_id long, state string, lga string")
    ).collect()}
    want = {}
    for state, lga in {(s.strip().lower(), a.strip().lower()) for s, a in names}:
        near = {i: edits(state, s.lower()) + edits(lga, a.lower()) for i, s, a in areas if i and s}
        least = min(near.values())
        ids = [i for i, d in near.items() if d == least]
        if least <= 2 and len(ids) == 1:
            want[state, lga] = (ids[0], least)
    assert got == want and len(want) > 50


def test_sites_save_about_as_much_as_the_best_choice():
    rng = np.random.default_rng(1)
    for _ in range(20):
        places, people, way = rng.uniform(0, 100, (9, 2)), rng.integers(1, 99, 9).astype(float), rng.uniform(0, 60, 9)
        km = np.linalg.norm(places[:, None] - places, axis=2)

        def saving(sites) -> float:
            return float(people @ (way - np.minimum(way, km[:, list(sites)].min(axis=1))))

        chosen, saved = choose_sites(people, way, km, 3)
        total = saving(chosen)
        assert len(set(chosen)) == 3
        for place, own in zip(chosen, saved):
            rest = [c for c in chosen if c != place]
            assert abs(total - saving(rest) - own) < 1e-6
            assert all(saving([*rest, other]) <= total + 1e-6 for other in range(9) if other not in chosen)
        assert total >= 0.9 * max(map(saving, itertools.combinations(range(9), 3)))
    assert sorted(choose_sites(people, way, km, 20)[0]) == list(range(9))
