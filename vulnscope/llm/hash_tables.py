"""Multi-probe p-stable locality-sensitive hashing (LSH) and the per-shard index each task builds.

Each table quantises several Gaussian projections into slots of equal width (Datar et al.,
"Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004). A query probes its own
bucket and perturbed buckets across all tables, ordered by their probability of containing a
neighbour (Lv et al., "Multi-Probe LSH", 2007). Probing stops once a row at the distance of the k-th
best result would have been found with the target probability.
"""

import math
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from vulnscope.llm.arrays import expand_ranges
from vulnscope.llm.search_grid import top_k_rows

# Distances are measured between unit vectors and clamped to this minimum.
_MIN_RADIUS = 1e-3
# The first round of probes only estimates the distance to the query's k-th neighbour.
_INITIAL_SUCCESS_PROBABILITY = 0.5
# Candidates are scored in batches of this size so the copied vectors stay in the CPU cache.
_RERANK_ROWS = 1024
# Probes are sorted by log probability into this many bins, each about 6% wide.
_GRADES, _GRADES_PER_NAT = 192, 16

# Lookup table for the normal CDF, in steps of 1/1024 within eight standard deviations.
_CDF_STEPS, _CDF_REACH = 1024, 8
_NORMAL_CDF = np.array(
    [
        math.erfc(-step / _CDF_STEPS / math.sqrt(2)) / 2
        for step in range(-_CDF_REACH * _CDF_STEPS, _CDF_REACH * _CDF_STEPS + 1)
    ]
)


@dataclass(frozen=True)
class LSHConfig:
    """LSH table parameters. A query considers the `probes` most likely buckets in each table.

    A shard's index fits only the slot width: `width` times the median distance to the k-th
    neighbour, measured for `sample_rows` sampled rows. Every row is indexed.
    """

    tables: int = 32
    projections: int = 12
    probes: int = 128
    width: float = 2.5
    sample_rows: int = 32
    seed: int = 0


class Probes(NamedTuple):
    """The bucket `keys` to probe for a query, and its `margins` to the slot edges in each table."""

    keys: np.ndarray
    margins: np.ndarray


class LSHFunctions:
    """Hash functions for points with the given `dimensions`, with slot width `config.width * radius`.

    Adding dimensions only extends the same functions, so zero padding never changes a point's keys.
    """

    def __init__(self, dimensions: int, config: LSHConfig, radius: float = 1.0):
        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.projections)
        self.width = config.width * radius
        self.shifts = rng.random(shape)
        # A bucket key is a random linear combination of its slots, so perturbations are additive.
        self.multipliers = rng.integers(2**63, size=shape)
        self.table_keys = rng.integers(2**63, size=config.tables)
        projections = rng.standard_normal((dimensions, *shape)) / self.width
        self.directions = np.ascontiguousarray(np.moveaxis(projections, 0, -1))
        self.steps = generate_perturbations(config.projections, config.probes)
        self.step_choices = np.eye(3)[self.steps + 1].reshape(len(self.steps), -1).T

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of every point, concatenated in table order."""
        tables = zip(self.directions, self.shifts, self.multipliers, self.table_keys)
        return np.concatenate(
            [
                np.floor(points @ directions.T + shifts).astype(np.int64) @ multipliers
                + table_key
                for directions, shifts, multipliers, table_key in tables
            ]
        )

    def probes(self, point: np.ndarray) -> Probes:
        """Return the base and perturbed buckets of a query, concatenated in table order."""
        positions = self.directions[..., : len(point)] @ point + self.shifts
        slots = np.floor(positions)
        offsets = positions - slots
        margins = np.minimum(offsets, 1 - offsets)
        table_ids = np.arange(len(slots))[:, None]
        margin_order = np.argsort(margins, axis=1)

        base_keys = (slots.astype(np.int64) * self.multipliers).sum(
            axis=1
        ) + self.table_keys
        key_deltas = np.where(offsets < 0.5, -self.multipliers, self.multipliers)[
            table_ids, margin_order
        ]
        keys = base_keys[:, None] + key_deltas @ self.steps.T
        return Probes(keys.ravel(), margins[table_ids, margin_order])

    def best_probes(
        self, probes: Probes, radius: float, success_prob: float
    ) -> np.ndarray | None:
        """Return a mask of the most likely probes that find a row at `radius` with `success_prob`.

        Returns None if all probes combined cannot reach that probability.
        """
        # A neighbour's projection is normally distributed around the query's. These are the edges
        # of three slots, oriented towards the nearer edge of the query's own slot.
        edges = (probes.margins[..., None] + np.array([-2, -1, 0, 1])) * (
            self.width / radius
        )
        cdf = _NORMAL_CDF.take(
            ((edges + _CDF_REACH) * _CDF_STEPS).astype(int), mode="clip"
        )
        slot_log_probs = np.log(np.maximum(np.diff(cdf), 1e-20)).reshape(len(edges), -1)
        log_probs = slot_log_probs @ self.step_choices

        # Counting sort of all probes by descending probability, summing probabilities per table.
        bins = np.minimum(-log_probs * _GRADES_PER_NAT, _GRADES - 1).astype(int)
        flat_bins = bins * len(edges) + np.arange(len(edges))[:, None]
        bin_probs = np.bincount(
            flat_bins.ravel(), np.exp(log_probs).ravel(), _GRADES * len(edges)
        )
        # Buckets within a table are mutually exclusive, and tables are independent.
        miss_probs = np.maximum(
            1 - bin_probs.reshape(_GRADES, -1).cumsum(axis=0), 1e-9
        ).prod(axis=1)
        meets_target = miss_probs < 1 - success_prob
        return bins.ravel() <= meets_target.argmax() if meets_target[-1] else None


class LSHIndex:
    """An LSH index for maximum inner product search over the vectors of one shard.

    Vectors are augmented with one coordinate so they all have the maximum norm, which makes a larger
    inner product equivalent to a smaller distance. This works best if the original norms are similar.
    """

    def __init__(self, vectors: np.ndarray, k: int, config: LSHConfig):
        self.vectors, self.k = vectors, k
        norms = l2_norm(vectors)
        self.longest = norms.max()
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0))
        points = np.column_stack([vectors / self.longest, extra_coordinate])
        self.rough_vectors = points[:, :-1].astype(np.float32)

        rng = np.random.default_rng(config.seed)
        sample = rng.permutation(len(vectors))[: config.sample_rows]
        cosines = np.sort(
            vectors[sample] / norms[sample, None] @ points[:, :-1].T, axis=1
        )
        self.usual_radius = cosine_to_distance(
            np.median(cosines[:, -min(k + 1, len(vectors))])
        )
        self.tables = LSHFunctions(points.shape[1], config, self.usual_radius)

        keys = self.tables.keys(points)
        order = np.argsort(keys)
        self.members = order % len(vectors)
        self.keys, self.starts, self.sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )

    def search(
        self,
        query: np.ndarray,
        allowed: np.ndarray,
        recall: float,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate top-k `allowed` rows scoring at least `min_score`, with scores."""
        norm = l2_norm(query)
        unit_query = query / norm
        probes = self.tables.probes(unit_query)
        unprobed = np.ones(len(probes.keys), bool)
        unscored = allowed.copy()
        rows = np.zeros(0, np.int64)
        max_radius = cosine_to_distance(min_score / norm / self.longest)
        radius = min(max_radius, self.usual_radius)
        is_estimate = max_radius > self.usual_radius
        for success_prob in (
            [min(_INITIAL_SUCCESS_PROBABILITY, recall), recall]
            if is_estimate
            else [recall]
        ):
            probe_mask = self.tables.best_probes(probes, radius, success_prob)
            if probe_mask is None:
                new_rows = np.flatnonzero(unscored)
            else:
                new_rows = np.flatnonzero(
                    self.held_by(probes.keys[probe_mask & unprobed]) & unscored
                )
                unprobed &= ~probe_mask
            unscored[new_rows] = False
            rows = self._contenders(np.append(rows, new_rows), unit_query)
            # Sum from left to right so that other systems can reproduce the scores exactly.
            exact_scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
            rows, scores = top_k_rows(
                rows[exact_scores >= min_score],
                exact_scores[exact_scores >= min_score],
                self.k,
            )
            radius = (
                cosine_to_distance(scores[-1] / norm / self.longest)
                if len(rows) == self.k
                else max_radius
            )
        return rows, scores

    def held_by(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in the buckets with these keys."""
        keys = np.sort(keys)
        buckets = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        buckets = buckets[self.keys[buckets] == keys]
        mask = np.zeros(len(self.vectors), bool)
        mask[
            self.members.take(expand_ranges(self.starts[buckets], self.sizes[buckets]))
        ] = True
        return mask

    def _contenders(self, rows: np.ndarray, unit_query: np.ndarray) -> np.ndarray:
        """Prune candidates by float32 score, keeping any within rounding error of the top k."""
        if len(rows) <= self.k:
            return rows
        approx_scores = np.empty(len(rows), np.float32)
        unit_query = unit_query.astype(np.float32)
        for start in range(0, len(rows), _RERANK_ROWS):
            batch = slice(start, start + _RERANK_ROWS)
            np.dot(
                self.rough_vectors.take(rows[batch], axis=0),
                unit_query,
                out=approx_scores[batch],
            )
        error_bound = (len(unit_query) + 2) * np.finfo(np.float32).eps
        return rows[
            approx_scores
            >= np.partition(approx_scores, -self.k)[-self.k] - 2 * error_bound
        ]


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * cosine, _MIN_RADIUS**2))


def l2_norm(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of a non-zero vector or of each row, even if its square over- or underflows."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True)
    return max_abs[..., 0] * np.linalg.norm(vectors / max_abs, axis=-1)


def generate_perturbations(n_projections: int, count: int) -> np.ndarray:
    """Return the `count` perturbation vectors most likely to succeed for an average query.

    Each entry is a step of -1, 0 or 1. Column `i` corresponds to the projection in which the query
    is `i`-th nearest to a slot edge, and a step of 1 crosses that edge.
    """
    best = [(0.0, ())]
    for rank in range(n_projections):
        margin = (rank + 1) / (2 * n_projections + 2)
        scored_steps = (0.0, 0), (margin**2, 1), ((1 - margin) ** 2, -1)
        candidates = [
            (a + b, (*steps, step))
            for (a, steps), (b, step) in product(best, scored_steps)
        ]
        best = sorted(candidates)[:count]
    return np.array([steps for _, steps in best])
