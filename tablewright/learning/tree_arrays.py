"""Task-local training and traversal of extremely randomized trees stored as NumPy arrays."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Fixed-point scale for a tree's vote. Integer sums do not depend on how rows are batched.
VOTE_SCALE = 2**15

# Number of precomputed random permutations from which nodes sample their candidate features.
NUM_FEATURE_PERMUTATIONS = 1_024

# Number of traversal steps to take before filtering out rows that have reached a leaf.
STEPS_PER_SWEEP = 5


class TreeEnsemble(NamedTuple):
    """Trees stored as flat arrays with one entry per node.

    A row moves from a node to ``left``, or to ``left + 1`` if its ``feature`` is above the ``threshold``. A leaf
    points to itself, and its ``outcome`` indexes the row of ``votes`` that holds its scaled class probabilities.
    """

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    outcome: np.ndarray
    votes: np.ndarray


def grow_trees(
    x: np.ndarray,
    y: np.ndarray,
    n_classes: int,
    n_trees: int,
    max_depth: int,
    bootstrap: bool,
    seed: Sequence[int],
) -> TreeEnsemble:
    """Train several trees on the same rows at once, splitting all active nodes in each iteration.

    A node stays active until it is pure, reaches ``max_depth`` or contains only rows with identical features.
    """
    rng = np.random.default_rng(seed)
    n_rows, n_features = x.shape
    sampler = _FeatureSampler(x, rng)
    vector_ids = np.unique(
        x.view(f"V{x.itemsize * n_features}").ravel(), return_inverse=True
    )[1]

    capacity = n_trees * 2 * n_rows
    feature = np.zeros(capacity, np.int32)
    threshold = np.full(capacity, np.inf, np.float32)
    left = np.arange(capacity, dtype=np.int32)
    depth = np.zeros(capacity, np.int32)
    leaf_assignments = []

    # ``rows`` holds row indices grouped by active node and sorted by class; ``sizes`` holds the group lengths.
    samples = (
        np.sort(rng.integers(n_rows, size=(n_trees, n_rows)))
        if bootstrap
        else np.tile(np.arange(n_rows), n_trees)
    )
    rows = np.argsort(y, kind="stable")[samples.ravel()]
    nodes = np.arange(n_trees)
    sizes = np.full(n_trees, n_rows)
    n_nodes = n_trees
    while True:
        starts = np.cumsum(sizes) - sizes
        labels = y[rows]
        row_vector_ids = vector_ids[rows]
        is_active = (labels[starts] != labels[starts + sizes - 1]) & (
            depth[nodes] < max_depth
        )
        is_active &= np.minimum.reduceat(row_vector_ids, starts) != np.maximum.reduceat(
            row_vector_ids, starts
        )
        row_mask = np.repeat(is_active, sizes)
        leaf_assignments.append(
            (np.repeat(nodes[~is_active], sizes[~is_active]), labels[~row_mask])
        )
        rows = rows[row_mask]
        nodes = nodes[is_active]
        sizes = sizes[is_active]
        if not len(nodes):
            break

        candidates = sampler.draw(rows, sizes)
        features, thresholds, goes_right, n_right = _find_best_random_splits(
            x, rows, labels[row_mask], sizes, candidates, rng
        )
        # A node whose candidate features are all constant keeps its rows and resamples in the next iteration.
        is_split = n_right > 0
        parents = nodes[is_split]
        children = n_nodes + 2 * np.arange(len(parents))
        feature[parents], threshold[parents], left[parents] = (
            features[is_split],
            thresholds[is_split],
            children,
        )
        depth[children] = depth[children + 1] = depth[parents] + 1
        n_nodes += 2 * len(parents)
        rows = np.concatenate([rows.compress(~goes_right), rows.compress(goes_right)])
        nodes = np.concatenate([left[nodes], children + 1])
        sizes = np.concatenate([sizes - n_right, n_right[is_split]])

    leaves, classes = map(np.concatenate, zip(*leaf_assignments))
    outcome, votes = compute_leaf_votes(
        n_nodes, n_classes, leaves, classes, np.ones(len(leaves))
    )
    roots = np.arange(n_trees, dtype=np.int32)
    depths = np.full(n_trees, depth.max())
    return TreeEnsemble(
        roots,
        depths,
        feature[:n_nodes],
        threshold[:n_nodes],
        left[:n_nodes],
        outcome,
        votes,
    )


class _FeatureSampler:
    """Samples ``sqrt(n)`` of the ``n`` features for each node, avoiding those known to be constant in that node.

    It detects features that equal their minimum, or their maximum, in all of the node's rows, as most indicator
    features do deep in a tree. With one bit per feature, the check needs two bitmasks per row.
    """

    def __init__(self, x: np.ndarray, rng: np.random.Generator):
        self._rng, self._width = rng, x.shape[1]
        padding = ((0, 0), (0, -self._width % 64))
        self._off_extremes = [
            np.packbits(np.pad(x != extreme, padding), axis=1).view(np.uint64)
            for extreme in (x.min(0), x.max(0))
        ]
        # Each sort key encodes a random rank as its quotient and the feature index as its remainder.
        ranks = rng.random((NUM_FEATURE_PERMUTATIONS, self._width)).argsort()
        self._tickets = ranks * self._width + np.arange(self._width)

    def draw(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return candidate feature indices, with one column per node."""
        starts = np.cumsum(sizes) - sizes
        above_min, below_max = (
            np.bitwise_or.reduceat(bits.take(rows, 0), starts)
            for bits in self._off_extremes
        )
        is_constant = np.unpackbits(
            (~(above_min & below_max)).view(np.uint8), axis=1, count=self._width
        )
        sort_keys = self._tickets.take(
            self._rng.integers(NUM_FEATURE_PERMUTATIONS, size=len(sizes)), axis=0
        )
        selected_keys = np.sort(sort_keys + is_constant * np.int64(self._width**2))[
            :, : math.isqrt(self._width)
        ]
        return np.ascontiguousarray(selected_keys.T % self._width)


def _find_best_random_splits(
    x: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    candidates: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Sample one threshold per node and candidate feature, and return each node's lowest-entropy split."""
    starts = np.cumsum(sizes) - sizes
    flat_indices = np.repeat(candidates, sizes, axis=1)
    flat_indices += rows * x.shape[1]
    values = x.take(flat_indices)
    low = np.minimum.reduceat(values, starts, axis=1)
    high = np.maximum.reduceat(values, starts, axis=1)
    thresholds = low + rng.random(low.shape, np.float32) * (high - low)
    thresholds = np.where(thresholds < high, thresholds, low)
    is_above = values > np.repeat(thresholds, sizes, axis=1)

    # A run is the contiguous group of rows with the same class in one node.
    is_run_start = np.diff(labels, prepend=-1) != 0
    is_run_start[starts] = True
    run_starts = np.flatnonzero(is_run_start)
    run_sizes = np.diff(run_starts, append=len(rows))
    first_runs = np.searchsorted(run_starts, starts)
    run_right = np.add.reduceat(is_above, run_starts, axis=1, dtype=np.int32)
    n_right = np.add.reduceat(run_right, first_runs, axis=1)

    counts = np.arange(sizes.max() + 1)
    n_log_n = counts * np.log(np.maximum(counts, 1))
    purity = np.add.reduceat(
        n_log_n[run_right] + n_log_n[run_sizes - run_right], first_runs, axis=1
    )
    entropy = np.where(
        n_right > 0, n_log_n[n_right] + n_log_n[sizes - n_right] - purity, np.inf
    )
    best = entropy.argmin(axis=0), np.arange(len(sizes))
    goes_right = is_above.take(
        np.repeat(best[0] * len(rows), sizes) + np.arange(len(rows))
    )
    return candidates[best], thresholds[best], goes_right, n_right[best]


def compute_leaf_votes(
    n_nodes: int,
    n_classes: int,
    leaves: np.ndarray,
    classes: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``outcome`` and ``votes`` from row counts per leaf and class. Pure leaves share one outcome per class."""
    outcome = np.zeros(n_nodes, np.int32)
    outcome[leaves] = classes
    impure_leaves = np.unique(leaves[outcome[leaves] != classes])
    outcome[impure_leaves] = n_classes + np.arange(len(impure_leaves))
    totals = np.zeros((n_classes + len(impure_leaves), n_classes))
    np.add.at(
        totals.ravel(), outcome[leaves].astype(np.int64) * n_classes + classes, counts
    )
    probabilities = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)
    return outcome, np.rint(probabilities * VOTE_SCALE).astype(np.uint16)


def concat_trees(
    ensembles: Sequence[TreeEnsemble], tree_ids: Sequence[int]
) -> TreeEnsemble:
    """Concatenate the ensembles into one, with trees ordered by ``tree_ids``."""
    reindexed, n_nodes, n_outcomes = [], 0, 0
    for ensemble in ensembles:
        roots = ensemble.roots + n_nodes
        left = ensemble.left + n_nodes
        outcome = ensemble.outcome + n_outcomes
        reindexed.append(ensemble._replace(roots=roots, left=left, outcome=outcome))
        n_nodes = n_nodes + len(ensemble.left)
        n_outcomes = n_outcomes + len(ensemble.votes)
    trees = TreeEnsemble(*map(np.concatenate, zip(*reindexed)))
    order = np.argsort(tree_ids)
    return trees._replace(roots=trees.roots[order], depths=trees.depths[order])


def find_leaves(
    trees: TreeEnsemble, x: np.ndarray, rows: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return the leaf that each of ``rows`` reaches from the corresponding node in ``roots``."""
    leaves = roots.copy()
    active = np.arange(len(rows))
    nodes = roots
    offsets = rows * x.shape[1]
    while len(active):
        for _ in range(STEPS_PER_SWEEP):
            nodes = nodes.astype(np.intp)
            nodes = trees.left.take(nodes) + (
                x.take(offsets + trees.feature.take(nodes))
                > trees.threshold.take(nodes)
            )
        leaves[active] = nodes
        non_leaf = np.flatnonzero(trees.left.take(nodes) != nodes)
        active = active.take(non_leaf)
        nodes = nodes.take(non_leaf)
        offsets = offsets.take(non_leaf)
    return leaves
