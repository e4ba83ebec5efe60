"""Forests against a plain version, and how their work grows with the number of symbols."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.models import forest, trees
from barsmith.schemas import FEATURES


def _plain(x, y, times, depth):
    """A tree as nested (feature, bound, left, right), by trying every cut."""
    mean = np.average(y, weights=times)
    errors = lambda part: (times[part] * (y[part] - np.average(y[part], weights=times[part])) ** 2).sum()
    if not depth or y.min() == y.max():
        return mean
    cuts = [(errors(x[:, k] <= v) + errors(x[:, k] > v), k, v) for k in range(x.shape[1]) for v in np.unique(x[:, k])[:-1]]
    if not cuts:
        return mean
    _, k, bound = min(cuts)
    left = x[:, k] <= bound
    return k, bound, _plain(x[left], y[left], times[left], depth - 1), _plain(x[~left], y[~left], times[~left], depth - 1)


def _follow(tree, row):
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def test_trees_take_the_best_cuts():
    made_up = np.random.default_rng(5)
    x, y = made_up.normal(size=(60, 3)).round(1), made_up.normal(size=60)
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    for i, tree in enumerate(trees.grow(x, y, 7, 5, 4)):
        times = np.bincount(np.random.default_rng((7, i)).integers(60, size=60), minlength=60)
        drawn = times > 0
        plain = _plain(x[drawn], y[drawn], times[drawn], 4)
        assert trees.predict([tree], x[drawn]) == pytest.approx([_follow(plain, row) for row in x[drawn]])


def _many(spark, symbols):
    """Made-up training rows, ten per symbol."""
    features = [(F.col("id") * (k + 3) % 11).cast("double").alias(name) for k, name in enumerate(FEATURES)]
    return spark.range(10 * symbols).select(F.concat(F.lit("S"), F.col("id") % symbols).alias("symbol"), *features, (F.col("id") % 7).cast("double").alias("label"))


def test_jobs_do_not_grow_with_symbols(spark, tmp_path):
    begun = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)
    jobs = []
    for symbols in (2, 30):
        rows, root, before = _many(spark, symbols), str(tmp_path / f"models-{symbols}"), begun()
        forest.train_per_symbol(rows, root, num_trees=2, max_depth=2)
        assert forest.score(rows, root).where("predicted_change is not null").count() == 10 * symbols
        jobs.append(begun() - before)
    assert jobs[1] <= jobs[0] + 5


def test_busy_symbols_are_scored_in_pieces(spark, tmp_path, monkeypatch):
    rows, root = _many(spark, 2), str(tmp_path / "models")
    forest.train_per_symbol(rows, root, num_trees=3, max_depth=3)
    whole = sorted(forest.score(rows, root).collect())
    monkeypatch.setattr(forest, "PIECE", 3)
    assert sorted(forest.score(rows, root).collect()) == whole


def test_only_asked_models_are_read(spark, tmp_path):
    rows, root = _many(spark, 3), tmp_path / "models"
    forest.train_per_symbol(rows, str(root), num_trees=2, max_depth=2)
    for path in root.glob("model=*/*.parquet"):
        if "S1-" not in str(path):
            path.write_text("damaged, made up for this test")
    assert forest.score(rows.where("symbol = 'S1'"), str(root)).where("predicted_change is not null").count() == 10


def test_trees_and_scores_with_rows_that_cannot_be_cut():
    """Made-up rows: many equal ones, pure nodes on each level, and values beyond those learned."""
    made_up = np.random.default_rng(9)
    x = made_up.integers(0, 4, size=(80, 3)).astype(float)
    y = (x[:, 0] > 1) * 1.0 + (x[:, 1] > 2) * (x[:, 0] > 2) * made_up.normal(size=80)
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    asked = np.vstack((x, [[-np.inf, 9, 0], [np.inf, np.inf, np.inf]]))
    for i, tree in enumerate(trees.grow(x, y, 3, 6, 5)):
        times = np.bincount(np.random.default_rng((3, i)).integers(80, size=80), minlength=80)
        drawn = times > 0
        plain = _plain(x[drawn], y[drawn], times[drawn], 5)
        assert trees.predict([tree], x[drawn]) == pytest.approx([_follow(plain, row) for row in x[drawn]])
        assert np.isfinite(trees.predict([tree], asked)).all()
