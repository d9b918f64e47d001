"""A random projection forest for maximum inner product search over one shard of vectors."""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from myolake.llm.tasks import concat_ranges

_CALIBRATION_QUERIES = 128


@dataclass
class Forest:
    """Complete binary trees in heap layout: the root is 1 and node n has children 2n and 2n + 1.

    Attributes:
        vectors: Deduplicated vectors. Each distinct vector is indexed once.
        ids, id_bounds: The ids for vector n are `ids[id_bounds[n] : id_bounds[n + 1]]`.
        normals, cuts: Normal and threshold of the splitting hyperplane, by tree and node.
        leaves: Vector indices, by tree and leaf.
        probes: Number of leaves to visit per search.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    probes: int = 1

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int
    ) -> "Forest":
        """Build an index over `vectors`. The result is independent of input order."""
        unique_vectors, vector_indices = np.unique(vectors, axis=0, return_inverse=True)
        vector_indices, ids = np.unique(np.stack([vector_indices.ravel(), ids]), axis=1)
        id_bounds = np.searchsorted(vector_indices, np.arange(len(unique_vectors) + 1))
        depth = max(0, int(np.ceil(np.log2(len(unique_vectors) / leaf_size))))
        points = _map_to_unit_sphere(unique_vectors)
        rng = np.random.default_rng(0)
        tree_arrays = [_build_tree(points, depth, rng) for _ in range(trees)]
        return cls(unique_vectors, ids, id_bounds, *map(np.stack, zip(*tree_arrays)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        """Deserialize a forest written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the forest as a NumPy `.npz` archive."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    def calibrate(self, neighbours: int, recall: float) -> None:
        """Tune `probes` to reach the target `recall`, using sampled indexed vectors as queries."""
        hit_probes = [np.zeros(1, int)]
        for query_index in np.random.default_rng(1).permutation(len(self.vectors))[
            :_CALIBRATION_QUERIES
        ]:
            query = _rescale_vectors(self.vectors[query_index])
            scores = self.vectors @ query
            scores[query_index] = -np.inf
            is_pending = np.zeros(len(scores), bool)
            is_pending[
                np.argpartition(-scores, min(neighbours, len(scores)) - 1)[:neighbours]
            ] = True
            n_pending = is_pending.sum()
            for probe, leaf in enumerate(self._leaves_by_promise(query)):
                if len(hits := np.unique(leaf[is_pending[leaf]])):
                    hit_probes.append(np.full(len(hits), probe))
                    is_pending[hits], n_pending = False, n_pending - len(hits)
                    if not n_pending:
                        break
        self.probes = (
            int(np.quantile(np.concatenate(hit_probes), recall, method="higher")) + 1
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` candidates' ids and exact inner products, lowest id first on ties."""
        is_candidate = np.zeros(len(self.vectors), bool)
        leaves = islice(self._leaves_by_promise(query), int(self.probes))
        is_candidate[np.concatenate(list(leaves))] = True
        rows = np.flatnonzero(is_candidate)

        # Matmul is fast but its rounding can vary, so rescore top candidates with a sequential sum.
        approx_scores = np.nan_to_num(self.vectors.take(rows, axis=0) @ query)
        kth_score = np.partition(approx_scores, -min(k, len(rows)))[-min(k, len(rows))]
        rows = rows[approx_scores >= kth_score - 1e-9 * np.abs(approx_scores).max()]
        exact_scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]

        counts = np.minimum(self.id_bounds[rows + 1] - self.id_bounds[rows], k)
        ids = self.ids[concat_ranges(self.id_bounds[rows], counts)]
        scores = np.repeat(exact_scores, counts)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves of all trees in best-first order, using a shared priority queue.

        A branch's cost is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        point = _map_to_unit_sphere(query[None])[0]
        margins = self.normals @ point - self.cuts
        first_leaf = self.leaves.shape[1]
        heap = [(0.0, tree, 1) for tree in range(len(self.leaves))]
        while heap:
            cost, tree, node = heapq.heappop(heap)
            while node < first_leaf:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(heap, (cost + margin * margin, tree, node ^ 1))
            yield self.leaves[tree, node - first_leaf]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by the maximum absolute value to avoid overflow and underflow when squaring."""
    return vectors / (np.abs(vectors).max() or 1)


def _map_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Map to unit vectors with one extra dimension, so the nearest has the largest inner product.

    Uses the transformation from Bachrach et al. (RecSys 2014).
    """
    vectors = _rescale_vectors(vectors)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / (np.sqrt(squared_norms.max()) or 1)).astype(np.float32)


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split each node at the median projection onto a line through two of its points, at random.

    The direction is first refined to connect the two sides' centroids, so it splits fewer clusters.
    """
    size = -(-len(points) // 2**depth) * 2**depth
    members = np.resize(rng.permutation(len(points)), (1, size)).astype(np.int32)
    normals = np.zeros((2**depth, points.shape[1]), np.float32)
    thresholds = np.zeros(2**depth, np.float32)
    for _ in range(depth):
        n_nodes, size = members.shape
        pivot_a, pivot_b = members[:, rng.choice(size, 2, replace=False)].T
        node_points = points.take(members, axis=0)
        _, projections = _project_onto_lines(
            node_points, points[pivot_a] - points[pivot_b]
        )
        sides = np.sign(projections - projections.mean(axis=1, keepdims=True))
        sides -= sides.mean(axis=1, keepdims=True)
        directions, projections = _project_onto_lines(
            node_points, (sides[:, None] @ node_points)[:, 0]
        )
        middle = [size // 2 - 1, size // 2]
        order = np.argpartition(projections, middle, axis=1)
        normals[n_nodes : 2 * n_nodes] = directions
        thresholds[n_nodes : 2 * n_nodes] = np.take_along_axis(
            projections, order[:, middle], 1
        ).mean(axis=1)
        members = np.take_along_axis(members, order, 1).reshape(2 * n_nodes, -1)
    return [normals, thresholds, members]


def _project_onto_lines(
    node_points: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's unit direction and the scalar projections of its points onto it."""
    directions = directions / np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), np.finfo("f").tiny
    )
    return directions, (node_points @ directions[:, :, None])[:, :, 0]
