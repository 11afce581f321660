"""Signatures of weighted sets from hashed darts.

Picture each element of a set as a strip as wide as its weight, on which darts have been thrown
evenly and once for all sets. A dart has a height and belongs to one of the signature's
coordinates; each coordinate keeps its lowest dart inside the set's strips. Two sets keep the same
dart with a probability equal to their weighted Jaccard similarity. Darts are only looked up as
high as needed to fill all coordinates, so the work grows with the number of elements and not with
elements times coordinates.
"""

from __future__ import annotations

import math

import numpy as np

from facstar.llm.words import mix

# Chance of at most 0, 1, 2, ... darts in a region of area 1, as a share of 2**64.
_AT_MOST = np.array(
    [min(2**64 - 1, int(2**64 * sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)))) for n in range(16)],
    dtype=np.uint64,
)


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 from hashes."""
    return (x >> np.uint64(11)) * 2.0**-53


def _repeat(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts [2, 3]: owners [0, 0, 1, 1, 1] and places [0, 1, 0, 1, 2]."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def dart_signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Signatures (sets x size) of sets of hashed elements with weights above 0.

    Set i has the elements offsets[i] to offsets[i + 1], at least one.
    """
    n_sets = len(offsets) - 1
    signatures = np.zeros((n_sets, size), dtype=np.uint64)
    if not n_sets:
        return signatures
    owners = np.repeat(np.arange(n_sets), np.diff(offsets))
    # Height up to which a set's strips hold about this many darts.
    height = size * (math.log(size) + 3) / np.bincount(owners, weights=weights, minlength=n_sets)
    waiting = np.ones(n_sets, dtype=bool)
    while waiting.any():
        own = np.flatnonzero(waiting[owners])
        lowest = np.full(n_sets * size, np.inf)
        darts = np.zeros(n_sets * size, dtype=np.uint64)
        found = [_darts(elements[own], weights[own], height[owners[own]], low, high)
                 for low, high in _weight_bands(weights[own].max())]
        element = np.concatenate([f[0] for f in found])
        dart = np.concatenate([f[1] for f in found])
        level = np.concatenate([f[2] for f in found])
        slot = owners[own][element] * size + (mix(dart + np.uint64(3)) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-level, kind="stable")  # the lowest dart is written last
        lowest[slot[order]] = level[order]
        darts[slot[order]] = dart[order]
        full = waiting & np.isfinite(lowest.reshape(n_sets, size)).all(axis=1)
        signatures[full] = darts.reshape(n_sets, size)[full]
        waiting &= ~full
        height[waiting] *= 2
    return signatures


def _weight_bands(heaviest: float) -> list[tuple[int, int]]:
    """Strips are cut across at 1, 2, 4, 8 and so on."""
    bands = [(0, 1)]
    while bands[-1][1] < heaviest:
        bands.append((bands[-1][1], 2 * bands[-1][1]))
    return bands


def _darts(
    elements: np.ndarray, weights: np.ndarray, height: np.ndarray, low: int, high: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts of the elements between two weights: element number, hash and level."""
    width = high - low
    reaching = np.flatnonzero(weights > low)
    region, storey = _repeat(np.ceil(height[reaching] * width).astype(np.int64))
    element = reaching[region]
    # Regions of area 1: the band's width times one storey of height 1 / width.
    key = mix(elements[element] + mix(storey.astype(np.uint64) * np.uint64(2**32) + np.uint64(low + 1)))
    thrown, number = _repeat(np.searchsorted(_AT_MOST, key, side="right"))
    dart = mix(key[thrown] + (number + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    element, storey = element[thrown], storey[thrown]
    level = (storey + _unit(mix(dart + np.uint64(1)))) / width
    inside = (low + width * _unit(mix(dart + np.uint64(2))) < weights[element]) & (level < height[element])
    return element[inside], dart[inside], level[inside]
