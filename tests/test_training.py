import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.models import forest
from barsmith.operators import features as X
from barsmith.plans import training as P
from barsmith.plans.requests import predict_requests_replay
from barsmith.schemas import FEATURES

JOBS = {
    "price_change": P.price_change,
    "volume_change": P.volume_change,
    "drop_incomplete_rows": P.drop_incomplete_rows,
    "next_change_label": P.next_change_label,
    "trainable_symbols": P.trainable_symbols,
    "training_rows": P.training_rows,
    "training_set": P.training_set,
    "train_test_split_chronological": P.train_test_split_chronological,
    "score_r2": P.score_r2,
    "dashboard_key_metrics": P.dashboard_key_metrics,
}


def _history(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, window_start timestamp_ntz, avg_price decimal(18,4), total_volume bigint, "
        "max_price decimal(18,4), min_price decimal(18,4)"
    )


def test_changes_and_labels_hand_case(spark):
    # Made-up history, fed newest first, with a zero-volume window.
    t = lambda m: dt.datetime(2024, 1, 2, 9, m)
    prices = [(30, 100, 1000), (35, 110, 2000), (40, 99, 0), (45, 99, 500), (50, 118.8, 1000), (55, 59.4, 1500)]
    rows = [("AAA", t(m), p, v, p + 1, p - 1) for m, p, v in reversed(prices)]
    from decimal import Decimal

    rows = [(s, w, Decimal(str(p)), v, Decimal(str(h)), Decimal(str(lo))) for s, w, p, v, h, lo in rows]
    hist = _history(spark, rows)
    changes = {r["window_start"].minute: r for r in X.with_changes(hist).collect()}
    assert changes[30]["price_change"] is None
    assert changes[35]["price_change"] == pytest.approx(0.1)
    assert changes[45]["volume_change"] is None  # growth from zero
    labels = {r["window_start"].minute: r["label"] for r in X.label_next_change(X.drop_incomplete(X.with_changes(hist))).collect()}
    assert sorted(labels) == [35, 40, 50]
    assert labels[35] == pytest.approx(-0.1)
    assert labels[40] == pytest.approx(0.2)
    assert labels[50] == pytest.approx(-0.5)


def test_forward_fill(spark):
    # Made-up prices 50, missing, 100.
    from decimal import Decimal

    rows = [("A", dt.datetime(2024, 1, 2, 9, 30 + 5 * i), None if p is None else Decimal(p), 1, Decimal(1), Decimal(1))
            for i, p in enumerate(["50", None, "100"])]
    got = [r["price_change"] for r in X.with_changes(_history(spark, rows)).orderBy("window_start").collect()]
    assert got[0] is None and got[1] == 0.0 and got[2] == 1.0


def test_r2_fixed_values(spark):
    # Made-up labels and predictions with a known R squared of 0.5.
    df = spark.createDataFrame([("A", 1.0, 1.0), ("A", 2.0, 2.0), ("A", 3.0, 4.0), ("B", 0.1, 0.5), ("B", 0.1, 0.2)],
                               "symbol string, label double, prediction double")
    got = {r["symbol"]: r for r in X.r2_per_symbol(df).collect()}
    assert got["A"]["r2"] == pytest.approx(0.5)
    assert got["B"]["r2"] is None


def test_shuffled_split_exact_and_seeded(spark, sf_dir):
    rows = P.training_rows(spark, sf_dir)
    a = X.split_shuffled(rows, 7)
    counts = a.groupBy("symbol").agg(F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    for r in counts:
        assert r["t"] == -(-r["n"] // 5)
    b = X.split_shuffled(rows.repartition(3), 7)
    assert a.select("symbol", "window_start", "is_test").exceptAll(b.select("symbol", "window_start", "is_test")).count() == 0


def test_planted_signal_is_learned(spark, tmp_path):
    # A made-up price series cycling 100, 110, 90 at constant volume.
    from decimal import Decimal

    start = dt.datetime(2024, 1, 2)
    cycle = [100, 110, 90]
    rows = [("SIG", start + dt.timedelta(minutes=5 * i), Decimal(cycle[i % 3]), 1000 + (i % 3), Decimal(cycle[i % 3] + 1), Decimal(cycle[i % 3] - 1))
            for i in range(500)]
    hist = _history(spark, rows)
    split = X.split_shuffled(X.training_rows(hist), 42)
    root = str(tmp_path / "models")
    forest.train_per_symbol(split.where(~F.col("is_test")), root, num_trees=20)
    scored = forest.score(split.where(F.col("is_test")), root, output="prediction")
    assert X.r2_per_symbol(scored).collect()[0]["r2"] > 0.9


def test_model_path_is_safe():
    assert forest.model_path("/m", "A/B C") != forest.model_path("/m", "a/b c")
    assert "/" not in forest.model_path("/m", "A/B C")[3:]


@pytest.mark.parametrize("count", [1, 3])
def test_scoring_keeps_symbols_exact(spark, tmp_path, monkeypatch, count):
    """Invented symbols that a folder name could not hold."""
    symbols = ["", " A/B ", "x=%2F"]
    rows = [(s, dt.datetime(2025, 3, 3, 10, 5 * i), *[float(i + k) for k in range(len(FEATURES))], 0.5) for s in symbols for i in range(6)]
    schema = "symbol string, window_start timestamp_ntz, " + ", ".join(f"`{f}` double" for f in FEATURES) + ", label double"
    table = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(forest, "GROUP", 2)
    root = str(tmp_path / "models")
    forest.train_per_symbol(table.where(F.col("symbol").isin(symbols[:count])), root, num_trees=2, max_depth=2)
    assert forest.saved_symbols(spark, root) == sorted(symbols[:count])
    scored = forest.score(table.drop("label"), root).collect()
    assert sorted(r["symbol"] for r in scored) == sorted(s for s in symbols for _ in range(6))
    assert {r["symbol"] for r in scored if r["predicted_change"] == 0.5} == set(symbols[:count])
    assert {r["symbol"] for r in scored if r["predicted_change"] is None} == set(symbols[count:])


def _counts(split):
    """Training and test rows by symbol."""
    rows = split.groupBy("symbol").agg(F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("test")).collect()
    return {r["symbol"]: (r["train"], r["test"]) for r in rows}


def test_saved_models_serve_predictions(spark, sf_dir, tmp_path, monkeypatch):
    """Counts follow the split; saved models serve all prediction jobs without new training."""
    split = X.split_shuffled(P.training_rows(spark, sf_dir), 42)
    expected = _counts(split)
    assert expected
    root = str(tmp_path / "models")
    forest.train_per_symbol(split.where(~F.col("is_test")), root, num_trees=3, max_depth=3)

    def untouched(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(forest, "fit_groups", untouched)
    history = P.history_features(P._history(spark, sf_dir)).collect()
    able = {(r["symbol"], r["window_start"]) for r in history if r["symbol"] in expected and None not in [r[f] for f in FEATURES]}
    rows = P.predict_rows(spark, sf_dir, models=root).collect()
    assert len(rows) == len(history)
    assert {(r["symbol"], r["window_start"]) for r in rows if r["predicted_change"] is not None} == able
    latest = {r["symbol"]: r for r in P.predict_latest(spark, sf_dir, models=root).collect()}
    assert {s: r["window_start"] for s, r in latest.items()} == {s: max(r["window_start"] for r in history if r["symbol"] == s) for s in {r["symbol"] for r in history}}
    metrics = {r["symbol"]: r["predicted_change"] for r in P.key_metrics(spark, sf_dir, models=root).collect()}
    assert metrics == {s: r["predicted_change"] for s, r in latest.items()}
    requests = predict_requests_replay(spark, sf_dir, models=root).collect()
    assert {r["symbol"] for r in requests if r["predicted_change"] is not None} <= set(expected)
    assert any(r["symbol"] == "" for r in requests)


def test_training_jobs(spark, sf_dir, monkeypatch):
    """The three training jobs agree with the split on what they trained on."""
    split = X.split_shuffled(P.training_rows(spark, sf_dir), 42)
    counts = _counts(split)
    assert {r["symbol"]: (r["n_train"], r["num_trees"]) for r in P.train_forest(spark, sf_dir).collect()} == {s: (n, 100) for s, (n, _) in counts.items()}
    assert {r["symbol"]: (r["n_train"], r["n_test"]) for r in P.train_symbol_models(spark, sf_dir).collect()} == counts
    trips = P.model_round_trip(spark, sf_dir).collect()
    assert {r["symbol"]: r["max_abs_diff"] for r in trips} == dict.fromkeys(counts, 0.0)
    assert {r["symbol"]: r["n_scored"] for r in trips} == {s: sum(n) for s, n in counts.items()}


def _scans(table, name):
    """How often a plan reads a table's files."""
    return table._jdf.queryExecution().optimizedPlan().toString().count(f"Relation [{name}")


def test_history_is_read_once(spark, sf_dir, tmp_path):
    """Neither the choice of symbols nor that of their latest windows reads the history again."""
    assert _scans(P.training_rows(spark, sf_dir), "batch_id") == 1
    assert _scans(P.latest_features(P._history(spark, sf_dir)), "batch_id") == 1


def test_latest_features_are_those_of_the_latest_window(spark, sf_dir):
    rows = P.history_features(P._history(spark, sf_dir)).collect()
    latest = {r["symbol"]: r for r in sorted(rows, key=lambda r: r["window_start"])}
    assert {r["symbol"]: r for r in P.latest_features(P._history(spark, sf_dir)).collect()} == latest


def test_jobs_resolve_the_history_once(spark, sf_dir, monkeypatch):
    """Training, forecasts and report of a job share one history."""
    kept, keep = [], P.keep_history
    monkeypatch.setattr(P, "keep_history", lambda history: kept.append(keep(history)) or kept[-1])
    fit = forest.fit_groups
    monkeypatch.setattr(forest, "fit_groups", lambda train, seed: fit(train, seed, 2, 2))
    monkeypatch.setattr(forest, "train_changed", lambda train, root, seed: forest.train_per_symbol(train, root, seed))
    monkeypatch.setattr(forest, "train_per_symbol", lambda train, root, seed: [forest.save_models(m, root) for m in forest.fit_groups(train, seed)])
    for job in (P.key_metrics, P.predict_latest, P.predict_rows, P.score_new_windows):
        kept.clear()
        assert job(spark, sf_dir).where("predicted_change is not null").count()
        assert len(kept) == 1


def test_steps_read_only_the_columns_they_need(spark, sf_dir):
    symbols = P.split_rows(P._history(spark, sf_dir), 42).select("symbol")
    assert "ReadSchema: struct<symbol:string>" in symbols._jdf.queryExecution().executedPlan().toString()


def test_round_trip_scores_rows_with_both_forests_at_once(spark, sf_dir, monkeypatch):
    """The reloaded models get the rows with the scores of those in memory, so no join brings the two together."""
    fit, score, seen = forest.fit_groups, forest.score, []
    monkeypatch.setattr(forest, "fit_groups", lambda train, seed: fit(train, seed, 2, 2))
    monkeypatch.setattr(forest, "score", lambda rows, *args: seen.append(rows.columns) or score(rows, *args))
    trips = P.model_round_trip(spark, sf_dir).collect()
    assert trips and {r["max_abs_diff"] for r in trips} == {0.0}
    assert all("_a" in columns for columns in seen)
