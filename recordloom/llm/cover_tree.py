"""A cover tree for exact maximum inner product search over integer vectors, with a score range per query.

Each vector is augmented with one component that raises its norm to the maximum norm, and queries are padded with a
zero. Scores are unchanged, but all vectors now lie on a sphere, where a node's covering radius defines a cone around
its centre. The angle between a query and the centre then gives lower and upper bounds on all scores in the subtree.
"""

import heapq
import io
import math
from dataclasses import dataclass

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Covering radii are powers of this base.
_BASE = 1.3
_LEAF_SIZE = 16
# Well above the rounding error of a cosine or a radius on the unit sphere.
_TOLERANCE = 1e-6
# Batch sizes for scoring points and for evaluating candidate centres.
_SCORED_AT_ONCE, _TRIED_AT_ONCE = 256, 64


class KnnQueryBatch:
    """A batch of queries, each with its current top ``k`` points, ranked by score descending and then id ascending.

    A point is eligible if its score is between ``low`` and ``high`` inclusive. With ``same_label`` it must also have
    the query's label and a different id; otherwise it must have a different label. Empty slots have score ``LOWEST``.
    """

    def __init__(
        self,
        queries: "Points",
        low: np.ndarray,
        high: np.ndarray,
        same_label: bool,
        k: int,
    ):
        self.queries = queries
        self.high = high
        self.same_label = same_label
        self.floor = low.copy()
        self.scores = np.full((len(low), k), LOWEST)
        self.ids = np.full((len(low), k), HIGHEST)
        self.scored_pairs = 0

    def offer(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Merge candidate scores (one row per query in ``query_idx``) into the top k and raise the score thresholds."""
        floor, high = (
            bound[query_idx, None].astype(scores.dtype)
            for bound in (self.floor, self.high)
        )
        rows, columns = np.nonzero((scores >= floor) & (scores <= high))
        hit_queries = query_idx[rows]
        hit_scores = scores[rows, columns].astype(np.int64)
        hit_ids = ids[columns]
        is_eligible = (
            labels[columns] == self.queries.labels[hit_queries]
        ) == self.same_label
        is_eligible &= (hit_scores > self.scores[hit_queries, -1]) | (
            hit_ids < self.ids[hit_queries, -1]
        )
        if self.same_label:
            is_eligible &= hit_ids != self.queries.ids[hit_queries]
        if not is_eligible.any():
            return

        updated = np.unique(hit_queries[is_eligible])
        k = self.scores.shape[1]
        hit_queries = np.concatenate([hit_queries[is_eligible], updated.repeat(k)])
        hit_scores = np.concatenate(
            [hit_scores[is_eligible], self.scores[updated].ravel()]
        )
        hit_ids = np.concatenate([hit_ids[is_eligible], self.ids[updated].ravel()])
        order = np.lexsort((hit_ids, ~hit_scores, hit_queries))
        top_k = order[
            np.searchsorted(hit_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = hit_scores[top_k], hit_ids[top_k]
        self.floor[updated] = np.maximum(self.floor[updated], self.scores[updated, -1])


@dataclass(frozen=True)
class Points:
    """Integer vectors stored as the rows of a matrix, with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each vector. Raise ``ValueError`` if a score could overflow 64 bits."""
        norms = np.linalg.norm(self.vectors.astype(np.float64), axis=1)
        if norms.max(initial=0) ** 2 * (1 + _TOLERANCE) >= HIGHEST:
            raise ValueError(
                f"the vector with id {self.ids[norms.argmax()]} is too long for scores of 64 bits"
            )
        return norms


@dataclass(frozen=True)
class CoverTree(Points):
    """A cover tree stored in level order. Each node has a centre point and a radius that covers its subtree.

    The children of node ``n`` are the nodes from ``child_starts[n]`` to ``child_starts[n + 1]``, and the first child
    shares its parent's centre. A leaf's remaining points are stored in ``members``, starting at ``member_starts[n]``.
    """

    centres: np.ndarray
    radii: np.ndarray
    child_starts: np.ndarray
    member_starts: np.ndarray
    members: np.ndarray

    @classmethod
    def build(cls, points: Points) -> "CoverTree":
        """Build the tree by splitting each node into groups with centres further apart than the next level's radius."""
        norms = points.norms()
        scale = norms.max() or 1.0
        unit_vectors = np.column_stack(
            [points.vectors / scale, np.sqrt(1 - (norms / scale) ** 2)]
        )
        nodes, radii, child_starts, members = [np.arange(len(unit_vectors))], [], [], []
        for group in nodes:
            radius = (
                math.sqrt(
                    max(2 - 2 * (unit_vectors[group] @ unit_vectors[group[0]]).min(), 0)
                )
                if len(group) > 1
                else 0.0
            )
            is_leaf = len(group) <= _LEAF_SIZE or radius < _TOLERANCE
            radii.append(radius)
            child_starts.append(len(nodes))
            members.append(group[1:] if is_leaf else group[:0])
            if not is_leaf:
                nodes += _greedy_cover(
                    unit_vectors,
                    group,
                    _BASE ** math.floor(math.log(0.99 * radius, _BASE)),
                )

        downcast = points.vectors.astype(
            np.min_scalar_type(-np.abs(points.vectors).max(initial=0) - 1)
        )
        offsets = np.array([*child_starts, len(nodes)]), np.cumsum(
            [0, *map(len, members)]
        )
        centres = np.array([group[0] for group in nodes])
        return cls(
            points.ids,
            points.labels,
            downcast,
            centres,
            np.array(radii),
            *offsets,
            np.concatenate(members),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree and its points as a NumPy archive."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def search(self, batch: KnnQueryBatch) -> None:
        """Update ``batch`` by best-first search, pruning at each node the queries that its subtree cannot improve."""
        score, max_scores = self._scorer(batch)

        def scan_points(query_idx: np.ndarray, points: np.ndarray) -> None:
            for start in range(0, len(points), _SCORED_AT_ONCE):
                chunk = points[start : start + _SCORED_AT_ONCE]
                batch.offer(
                    query_idx,
                    score(query_idx, chunk),
                    self.ids[chunk],
                    self.labels[chunk],
                )

        active_queries = np.flatnonzero(batch.floor <= batch.high)
        scan_points(active_queries, np.append(self.centres[0], self._members_of([0])))
        is_internal = np.diff(self.child_starts) > 0
        has_members = np.diff(self.member_starts) > 0
        heap = [(0.0, 0, active_queries, np.full(len(active_queries), np.inf))]
        while heap:
            _, node, query_idx, upper = heapq.heappop(heap)
            query_idx = query_idx[upper >= batch.floor[query_idx]]
            for start in (
                range(*self.child_starts[node : node + 2], _SCORED_AT_ONCE)
                if len(query_idx)
                else ()
            ):
                children = np.arange(
                    start, min(start + _SCORED_AT_ONCE, self.child_starts[node + 1])
                )
                scores = score(query_idx, self.centres[children])
                num_seen = int(start == self.child_starts[node])
                new_centres = self.centres[children[num_seen:]]
                batch.offer(
                    query_idx,
                    scores[:, num_seen:],
                    self.ids[new_centres],
                    self.labels[new_centres],
                )

                is_expandable = is_internal[children] | has_members[children]
                children = children[is_expandable]
                lower, upper = _cone_score_bounds(
                    scores[:, is_expandable],
                    max_scores[query_idx, None],
                    self.radii[children],
                )
                in_range = (upper >= batch.floor[query_idx, None]) & (
                    lower <= batch.high[query_idx, None]
                )
                should_visit = in_range.any(axis=0)
                leaves = should_visit & has_members[children]
                scan_points(
                    query_idx[in_range[:, leaves].any(axis=1)],
                    self._members_of(children[leaves]),
                )
                for child in np.flatnonzero(should_visit & ~leaves):
                    bounds = upper[in_range[:, child], child]
                    heapq.heappush(
                        heap,
                        (
                            -bounds.max(),
                            children[child],
                            query_idx[in_range[:, child]],
                            bounds,
                        ),
                    )

    def _members_of(self, leaves: np.ndarray) -> np.ndarray:
        parts = (
            self.members[self.member_starts[leaf] : self.member_starts[leaf + 1]]
            for leaf in leaves
        )
        return np.concatenate([self.members[:0], *parts])

    def _scorer(self, batch: KnnQueryBatch) -> tuple:
        """Return an exact scoring function and an upper bound on each query's score. Missing components count as 0."""
        max_scores = np.maximum(batch.queries.norms() * self.norms().max(), 1.0)
        # Float matrix multiplication is much faster than integer, and is exact as long as all sums fit in 53 bits.
        dtype = np.float64 if max_scores.max() < 2**52 else np.int64
        dim = min(self.vectors.shape[1], batch.queries.vectors.shape[1])
        queries, vectors = (
            matrix[:, :dim].astype(dtype)
            for matrix in (batch.queries.vectors, self.vectors)
        )

        def score(query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
            batch.scored_pairs += len(query_idx) * len(points)
            return queries[query_idx] @ vectors[points].T

        return score, max_scores


def _greedy_cover(
    unit_vectors: np.ndarray, group: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Greedily split ``group`` into clusters whose centres are more than ``radius`` apart.

    Each cluster lists its centre followed by the points it covers. The first cluster keeps the group's own centre.
    """
    min_cosine, clusters = 1 - radius**2 / 2, []
    while len(group):
        candidates = unit_vectors[group[:_TRIED_AT_ONCE]]
        is_near = candidates @ candidates.T >= min_cosine
        is_covered = np.zeros(len(candidates), bool)
        centre_idx = []
        for candidate in range(len(candidates)):
            if not is_covered[candidate]:
                centre_idx.append(candidate)
                is_covered |= is_near[candidate]
        remaining = np.delete(group, centre_idx)
        cosines = unit_vectors[remaining] @ candidates[centre_idx].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments = np.append(
            np.arange(len(centre_idx)), cosines[is_covered].argmax(axis=1)
        )
        ordered = np.append(group[centre_idx], remaining[is_covered])[
            np.argsort(assignments, kind="stable")
        ]
        clusters += np.split(ordered, np.cumsum(np.bincount(assignments))[:-1])
        group = remaining[~is_covered]
    return clusters


def _cone_score_bounds(
    scores: np.ndarray, max_scores: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cone's lower and upper score bounds, at the angle to its centre plus and minus its half-angle."""
    cosine = scores / max_scores
    cone_cosine = 1 - radii**2 / 2
    midpoint = cosine * cone_cosine
    spread = np.sqrt(np.maximum(1 - cosine**2, 0) * np.maximum(1 - cone_cosine**2, 0))
    lower = np.where(cosine <= -cone_cosine, -1, midpoint - spread)
    upper = np.where(cosine >= cone_cosine, 1, midpoint + spread)
    return max_scores * (lower - _TOLERANCE), max_scores * (upper + _TOLERANCE)
