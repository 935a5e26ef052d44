"""Boosted trees for many yes-or-no labels at once, on a bounded set of rows that fits in a task.

Spark deals out the fits: each task grows the trees of all labels of one setting side by side. Trees grow leaf by
leaf, always at the split that gains most, on histograms of values cut into bins. A missing value goes to the side
that gains more. Fitted trees are rows of leaves, in the form that :mod:`tidemark.operators.stored_trees` scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
MIN_HESSIAN = 1e-3


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings. ``colsample_bytree`` is the share of the metrics that each tree may use."""

    num_leaves: int = 31
    max_depth: int = 64
    min_child_samples: int = 20
    lambda_l2: float = 0.0
    learning_rate: float = 0.1
    n_estimators: int = 100
    colsample_bytree: float = 1.0


@dataclass
class Binned:
    """Rows as bin numbers: 0 for a missing value, ``b`` for one above ``cuts[b - 2]`` and at most ``cuts[b - 1]``."""

    codes: np.ndarray
    cuts: list[np.ndarray]
    marks: np.ndarray  # per row and bin of each column, whether the row lies in it


def cut_into_bins(values: np.ndarray) -> Binned:
    """Bins with about equally many rows each; NaN is missing."""
    codes, cuts = np.zeros(values.shape, np.int64), []
    for f, column in enumerate(values.T):
        known = np.sort(column[~np.isnan(column)])
        ends = np.unique(known[np.linspace(0, len(known) - 1, BINS).astype(int)[:-1]]) if len(known) else known
        cuts.append(ends[: BINS - 2])
        codes[:, f] = np.where(np.isnan(column), 0, np.searchsorted(cuts[f], column) + 1)
    marks = (codes[:, :, None] == np.arange(BINS)).reshape(len(codes), -1).astype(np.float32)
    return Binned(codes, cuts, marks)


class Leaves:
    """The leaves of one tree per label, while they are split."""

    def __init__(self, codes: np.ndarray, steps: np.ndarray, root: np.ndarray, params: TreeParams):
        self.params, self.steps = params, steps  # steps: gradient, hessian and row count of each label and row
        self.codes, self.offsets = codes, codes + np.arange(codes.shape[1]) * BINS
        labels, rows = steps.shape[1:]
        self.leaf_of = np.zeros((labels, rows), np.int64)
        self.histograms = np.zeros((labels, params.num_leaves, 3, codes.shape[1], BINS), np.float32)
        self.gain = np.full((labels, params.num_leaves), -np.inf)
        self.depth = np.zeros((labels, params.num_leaves), np.int64)
        self.split = np.zeros((labels, params.num_leaves, 3), np.int64)  # column, last bin to the left, whether missing goes left
        self.histograms[:, 0] = root
        self.weigh(np.arange(labels), np.zeros(labels, np.int64))

    def count(self, at: np.ndarray) -> np.ndarray:
        """Histograms per label of the given places in ``leaf_of``."""
        _, labels, rows = self.steps.shape
        columns = self.codes.shape[1]
        label, row = np.divmod(at, rows)
        cells = (self.offsets[row] + (label * columns * BINS)[:, None]).ravel()
        sums = [np.bincount(cells, np.repeat(s.ravel()[at], columns), labels * columns * BINS) for s in self.steps]
        return np.stack(sums).reshape(3, labels, columns, BINS).swapaxes(0, 1).astype(np.float32)

    def weigh(self, label: np.ndarray, leaf: np.ndarray) -> None:
        """Find the best split of the given leaves."""
        h, l2 = self.histograms[label, leaf], self.params.lambda_l2
        whole, missing = h[:, :, 0].sum(-1)[:, :, None, None], h[..., :1]
        left = h[..., 1:-1].cumsum(-1)
        left = np.stack([left, left + missing], 2)
        right = whole[:, :, None] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[:, 0] ** 2 / (left[:, 1] + l2) + right[:, 0] ** 2 / (right[:, 1] + l2) - (whole[:, 0] ** 2 / (whole[:, 1] + l2))[:, None]
        allowed = (np.minimum(left[:, 2], right[:, 2]) >= self.params.min_child_samples) & (np.minimum(left[:, 1], right[:, 1]) >= MIN_HESSIAN)
        gain = np.where(allowed, gain, -np.inf).reshape(len(label), -1)
        best = gain.argmax(1)
        side, column, last = np.unravel_index(best, left.shape[2:])
        self.gain[label, leaf] = np.where(self.depth[label, leaf] < self.params.max_depth, gain[np.arange(len(label)), best], -np.inf)
        self.split[label, leaf] = np.stack([column, last + 1, side], 1)

    def grow(self) -> list[tuple]:
        """Split the best leaf of each label until none gains or all leaves are used; return the splits."""
        rows, splits = self.leaf_of.shape[1], []
        for new in range(1, self.params.num_leaves):
            leaf = self.gain.argmax(1)
            label = np.flatnonzero(self.gain[np.arange(len(leaf)), leaf] > 1e-12)
            if not len(label):
                break
            leaf = leaf[label]
            column, last, side = self.split[label, leaf].T
            splits.append((label, leaf, column, last, side, new))
            mine, row = np.nonzero(self.leaf_of[label] == leaf[:, None])
            code = self.codes[row, column[mine]]
            to_right = np.where(code == 0, side[mine] == 0, code > last[mine])
            at = label[mine] * rows + row
            self.leaf_of.ravel()[at[to_right]] = new
            taught = self.steps[2].ravel()[at] > 0
            n_right = np.bincount(mine[to_right & taught], minlength=len(label))
            few = 2 * n_right <= np.bincount(mine[taught], minlength=len(label))  # the right side is the smaller one
            small = self.count(at[taught & (to_right == few[mine])])[label]
            self.histograms[label, new] = small
            self.histograms[label, leaf] -= small
            a, b = label[~few], leaf[~few]
            self.histograms[a, new], self.histograms[a, b] = self.histograms[a, b], small[~few]
            self.depth[label, leaf] += 1
            self.depth[label, new] = self.depth[label, leaf]
            self.weigh(np.tile(label, 2), np.concatenate([leaf, np.full(len(label), new)]))
        return splits

    def values(self) -> np.ndarray:
        """What each leaf adds to its label's log-odds."""
        gradient, hessian = self.histograms[:, :, :2, 0].sum(-1).swapaxes(0, 2).swapaxes(1, 2)
        total = hessian + self.params.lambda_l2
        return np.where(total > 0, -gradient / np.where(total > 0, total, 1), 0) * self.params.learning_rate


def boost(rows: Binned, labels: np.ndarray, weights: np.ndarray, teaches: np.ndarray, params: TreeParams, seed: int = 42) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Log-odds per label and row, the log-odds before the first tree, and per tree its columns, splits and leaf values.

    ``labels`` has a row per label and a column per row. Only rows that ``teaches`` marks are learned from; the others are scored.
    """
    rng, columns = np.random.default_rng(seed), rows.codes.shape[1]
    weights = weights * teaches
    share = np.clip((labels * weights).sum(1) / max(weights.sum(), 1e-300), 1e-9, 1 - 1e-9)
    start = np.log(share / (1 - share))
    odds, trees = np.repeat(start[:, None], len(weights), 1), []
    for _ in range(params.n_estimators):
        chosen = np.sort(rng.permutation(columns)[: max(1, round(columns * params.colsample_bytree))])
        p = 1 / (1 + np.exp(-odds))
        steps = np.stack([weights * (p - labels), weights * p * (1 - p), np.broadcast_to(teaches, p.shape)])
        root = (steps.reshape(-1, len(weights)).astype(np.float32) @ rows.marks).reshape(3, len(p), columns, BINS)
        leaves = Leaves(rows.codes[:, chosen], steps, root[:, :, chosen].swapaxes(0, 1), params)
        splits, values = leaves.grow(), leaves.values()
        if splits:
            odds += np.take_along_axis(values, leaves.leaf_of, 1)
            trees.append((chosen, splits, values))
    return odds, start, trees


def leaves_of(rows: Binned, names: list[str], tree: tuple) -> list[tuple[float, list[tuple]]]:
    """The leaves of a tree that was grown for a single label: what each adds, and its conditions (name, above, up to, or missing)."""
    chosen, splits, values = tree
    paths: dict[int, dict] = {0: {}}
    for _, (leaf,), (column,), (last,), (side,), new in splits:
        column, side = chosen[column], bool(side)
        above, up_to, missing = paths[int(leaf)].get(column, (None, None, True))
        cuts = rows.cuts[column]
        end = float(cuts[last - 1]) if last <= len(cuts) else float("inf")  # at the last bin, only missing values are split off
        paths[new] = paths[int(leaf)] | {column: (end, up_to, missing and not side)}
        paths[int(leaf)] = paths[int(leaf)] | {column: (above, end, missing and side)}
    return [(float(values[0, leaf]), [(names[column], *limits) for column, limits in path.items()]) for leaf, path in paths.items()]
