"""Locality-sensitive hashing of unit vectors to points of the E8 lattice.

Based on Jégou, Amsaleg, Schmid and Gros, "Query-adaptative locality sensitive hashing" (2008), with the decoder from
Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes" (1982).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import combinations, product

import numpy as np

# Projections are scaled so that, for two vectors at the similarity threshold, the per-coordinate
# difference has this standard deviation.
LINK_SPREAD = 0.15

_N_TRIALS = 4_000


def _build_e8_roots() -> np.ndarray:
    basis = np.eye(8)
    integer_roots = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    return np.array(
        [
            *integer_roots,
            *(signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0),
        ]
    )


# Offsets from a lattice point to its 240 nearest neighbours.
E8_ROOTS = _build_e8_roots()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row: all integers or all half-integers, with an even sum."""
    integer_points = _nearest_even_sum(points)
    half_points = _nearest_even_sum(points - 0.5) + 0.5
    use_integer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_points) ** 2
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer_points, half_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] >= rounded[odd_rows, max_error_cols], 1, -1
    )
    return rounded


def _hash_probe_cells(
    points: np.ndarray, multipliers: np.ndarray, n_probes: int
) -> np.ndarray:
    """Hash each point's home cell and its ``n_probes`` nearest neighbouring cells. Points consist of 8-D blocks."""
    n_blocks = len(multipliers)
    centres = nearest_e8(points.reshape(-1, 8))
    home_hash = (2 * centres).astype(np.int64).reshape(
        -1, n_blocks * 8
    ) @ multipliers.ravel()
    # The hash is linear, so a neighbour's hash is the home cell's hash plus the hash of the offset.
    offset_hashes = (multipliers @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
    probe_scores = ((points.reshape(-1, 8) - centres) @ E8_ROOTS.T).reshape(
        -1, len(offset_hashes)
    )
    cells = [home_hash]
    for _ in range(n_probes):
        nearest = probe_scores.argmax(axis=1)
        probe_scores[np.arange(len(probe_scores)), nearest] = -np.inf
        cells.append(home_hash + offset_hashes[nearest])
    return np.column_stack(cells)


def _random_hash_multipliers(rng: np.random.Generator, n_blocks: int) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, (n_blocks, 8)) | 1


def _estimate_collision_rate(noise_std: float, n_blocks: int, n_probes: int) -> float:
    """Estimate how often either of two projections, ``noise_std`` apart per coordinate, probes the other's cell."""
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 2, (_N_TRIALS, n_blocks * 8))
    multipliers = _random_hash_multipliers(rng, n_blocks)
    cells = _hash_probe_cells(points, multipliers, n_probes)
    noisy_cells = _hash_probe_cells(
        points + rng.normal(0, noise_std, points.shape), multipliers, n_probes
    )
    n_collisions = (
        ((cells == noisy_cells[:, :1]) | (noisy_cells == cells[:, :1]))
        .any(axis=1)
        .sum()
    )
    return (n_collisions + 1) / (_N_TRIALS + 2)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``n_tables`` random projections, each to ``8 * n_blocks`` dimensions."""

    scale: float
    n_blocks: int
    n_tables: int
    n_probes: int
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        n_probes: int,
        cell_size: int,
        seed: int,
    ) -> LatticeHash:
        """Choose ``n_blocks`` for about ``cell_size`` unrelated vectors per cell, and ``n_tables`` to reach ``recall``.

        The recall applies to pairs exactly at the threshold, for any number of vectors. Closer pairs have higher recall.
        """
        scale = LINK_SPREAD / math.sqrt(max(2 - 2 * threshold, 1e-6))
        false_positive_rate = min(
            _estimate_collision_rate(scale * math.sqrt(2), 1, 0), 0.5
        )
        n_blocks = max(
            1, math.ceil(math.log(cell_size / max(n_vectors, 1), false_positive_rate))
        )
        n_tables = math.ceil(
            math.log(
                1 - recall,
                1 - _estimate_collision_rate(LINK_SPREAD, n_blocks, n_probes),
            )
        )
        return cls(scale, n_blocks, n_tables, n_probes, seed)

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the cells that each unit vector probes in one hash table, home cell first.

        Vectors with a different number of dimensions hash to different cells.
        """
        if (key := (table, unit_vectors.shape[1])) not in self._drawn:
            rng = np.random.default_rng([self.seed, *key])
            n_dims = self.n_blocks * 8
            projection = rng.normal(0, self.scale, (unit_vectors.shape[1], n_dims))
            shift = rng.uniform(0, 2, n_dims)
            self._drawn[key] = (
                projection,
                shift,
                _random_hash_multipliers(rng, self.n_blocks),
                rng.integers(2**63),
            )
        projection, shift, multipliers, salt = self._drawn[key]
        return (
            _hash_probe_cells(
                unit_vectors @ projection + shift, multipliers, self.n_probes
            )
            + salt
        )
