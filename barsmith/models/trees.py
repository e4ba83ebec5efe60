"""Regression trees of one forest, grown together level by level in NumPy.

A forest is small (one symbol's look-back history), so it is grown where its rows
are. Every cut between two neighbouring values of a feature is tried, and the one
that lowers the squared error most is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Sampled rows of all trees that are grown at a time, about.
SAMPLED = 1 << 16
#: Rows that are scored at a time.
SCORED = 1 << 10

#: A tree: the feature that each node cuts (-1: a leaf), and where, or the leaf's
#: prediction. Nodes stand level by level, so the k-th cut leads to nodes 2k - 1 and 2k.
Tree = tuple[np.ndarray, np.ndarray]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of features from a column of arrays."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def grow(x: np.ndarray, y: np.ndarray, seed: int, num_trees: int, max_depth: int) -> Iterator[Tree]:
    """Trees over ``x`` (rows by features) that predict ``y``, each from its own
    bootstrap sample. The same rows and seed give the same trees, in any order."""
    # freeing one large array makes the allocator keep what it frees from now on, which saves a sixth of the time
    np.empty(1 << 24, np.int8)
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    step = max(1, SAMPLED // len(y))
    for first in range(0, num_trees, step):
        draws = [np.random.default_rng((seed, tree)).integers(len(y), size=len(y)) for tree in range(first, min(first + step, num_trees))]
        yield from _grow(x, y, np.array([np.bincount(draw, minlength=len(y)) for draw in draws]), max_depth)


def _grow(x: np.ndarray, y: np.ndarray, times: np.ndarray, max_depth: int) -> list[Tree]:
    """One tree per row of ``times``, which says how often each row was drawn."""
    mean = y.mean()
    drawn = times.ravel()
    # how often each row was drawn, and its label's pull: one complex number is looked up and added up faster than two
    both = drawn + 1j * (times * (y - mean)).ravel()
    labels, columns = np.tile(y, len(times)), np.tile(x.T, len(times))
    # for each feature the drawn rows by node and value, numbered through all trees;
    # a node's rows take the same places in each
    rows = [(np.arange(len(times))[:, None] * len(y) + np.argsort(values, kind="stable")).ravel() for values in x.T]
    # where a row goes from its last node. 0: left, 1: right, 2: no further
    way = np.where(drawn > 0, 0, 2).astype(np.int8)
    rows[0] = rows[0][np.flatnonzero(way[rows[0]] == 0)]
    sizes, owner, right, levels = np.count_nonzero(times, axis=1), np.arange(len(times)), np.zeros(len(times), bool), []
    for depth in range(max_depth + 1):
        starts = np.cumsum(sizes) - sizes
        sums = both[rows[0]]
        weight, total = np.add.reduceat(sums.real.copy(), starts), np.add.reduceat(sums.imag.copy(), starts)
        feature, value = np.full(len(sizes), -1, np.int8), mean + total / weight
        levels.append((owner, feature, value))
        own = labels[rows[0]]
        mixed = np.minimum.reduceat(own, starts) < np.maximum.reduceat(own, starts)
        if depth == max_depth or not mixed.any():
            break
        if not mixed.all():
            stays = np.repeat(mixed, sizes)
            way[rows[0][np.flatnonzero(~stays)]] = 2
            rows[0] = rows[0][np.flatnonzero(stays)]
        nodes, sizes = np.flatnonzero(mixed), sizes[mixed]
        # the other features' rows follow those of the first, without the nodes that stay leaves
        places = _places(right[mixed], sizes)
        rows[1:] = [_deal(row, way[row], places) for row in rows[1:]]
        cut, at = _best_cuts(((values[row], both[row]) for values, row in zip(columns, rows)), sizes, weight[mixed], total[mixed])
        split = cut >= 0
        if not split.any():
            break
        feature[nodes[split]], value[nodes[split]] = cut[split], at[split]
        goes = columns[np.repeat(np.maximum(cut, 0), sizes), rows[0]] > np.repeat(at, sizes)
        rights = np.add.reduceat(goes, np.cumsum(sizes) - sizes, dtype=int)[split]
        goes = np.where(np.repeat(split, sizes), goes, np.int8(2))
        way[rows[0]] = goes
        sizes, owner = np.column_stack((sizes[split] - rights, rights)).ravel(), np.repeat(owner[nodes[split]], 2)
        right = np.arange(len(sizes)) % 2 == 1
        rows[0] = _deal(rows[0], goes, _places(right, sizes))
    owner, feature, value = (np.concatenate(parts) for parts in zip(*levels))
    by_tree = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner))[:-1]
    return list(zip(np.split(feature[by_tree], ends), np.split(value[by_tree], ends)))


def _places(right: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the rows of all left nodes, and of all right ones."""
    side = np.repeat(right, sizes)
    return np.flatnonzero(~side), np.flatnonzero(side)


def _deal(row: np.ndarray, goes: np.ndarray, places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The rows of the next nodes, in the order that they had."""
    dealt = np.empty(len(places[0]) + len(places[1]), int)
    for one in (0, 1):
        dealt[places[one]] = row[np.flatnonzero(goes == one)]
    return dealt


def _best_cuts(features: Iterable[tuple[np.ndarray, np.ndarray]], sizes: np.ndarray, weight: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature (-1: none) and the value whose cut lowers the squared
    error most. ``features`` have the values of all nodes' rows, and their weights and weighted labels as complex numbers."""
    starts = np.cumsum(sizes) - sizes
    last = starts + sizes - 1
    whole, mean, before, pulled = (np.repeat(v, sizes) for v in (weight, total / weight, np.cumsum(weight) - weight, np.cumsum(total) - total))
    best, cut, at = np.zeros(len(sizes)), np.full(len(sizes), -1, np.int8), np.zeros(len(sizes))
    for k, (values, both) in enumerate(features):
        sums = np.cumsum(both)
        left, gain = sums.real - before, sums.imag - pulled
        gain -= left * mean
        gain *= gain
        left *= whole - left
        left[last] = 1
        gain /= left
        gain[:-1] *= values[1:] > values[:-1]
        gain[last] = 0
        most = np.maximum.reduceat(gain, starts)
        better = np.flatnonzero(most > best)
        top = np.flatnonzero(gain == np.repeat(most, sizes))
        top = top[np.searchsorted(top, starts[better])]  # the first of equal ones
        low, high = values[top], values[np.minimum(top + 1, len(values) - 1)]
        middle = low + (high - low) / 2
        best[better], cut[better], at[better] = most[better], k, np.where(middle < high, middle, low)
    return cut, at


def predict(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """The mean of the trees' predictions for each row of ``x``."""
    first = np.cumsum([0, *[len(feature) for feature, _ in trees]])[:-1]
    left = np.concatenate([start + 2 * np.cumsum(feature >= 0) - 1 for start, (feature, _) in zip(first, trees)])
    feature, value = (np.concatenate(parts) for parts in zip(*trees))
    # a leaf leads to itself
    leaf = feature < 0
    left, column, bound = np.where(leaf, np.arange(len(leaf)), left), np.where(leaf, 0, feature).astype(int), np.where(leaf, np.inf, value)
    scores = np.empty(len(x))
    for start in range(0, len(x), SCORED):
        some = x[start : start + SCORED]
        node, cells = np.tile(first, len(some)), some.ravel()
        row = np.repeat(np.arange(len(some)) * x.shape[1], len(first))
        while not leaf[node].all():
            node = left[node] + (cells[row + column[node]] > bound[node])
        scores[start : start + SCORED] = value[node].reshape(len(some), -1).mean(axis=1)
    return scores
