"""Feature, training and prediction jobs over the processed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numeric import exact_ratio
from barsmith.functions.times import ntz_literal
from barsmith.models import forest
from barsmith.operators import features as X
from barsmith.operators.current import history
from barsmith.operators.report import symbol_report
from barsmith.schemas import DEFAULT_AS_OF, DEFAULT_DAYS, FEATURES, MIN_TRAIN_ROWS
from barsmith.session import run_folder
from barsmith.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days=DEFAULT_DAYS) -> DataFrame:
    return history(read_table(spark, data_dir, "processed_windows"), as_of, days)


def price_change(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Forward-filled fractional change of avg_price from the previous row."""
    return X.with_changes(_history(spark, data_dir, as_of, days)).select("symbol", "window_start", "price_change")


def volume_change(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Forward-filled fractional change of total_volume from the previous row."""
    return X.with_changes(_history(spark, data_dir, as_of, days)).select("symbol", "window_start", "volume_change")


def drop_incomplete_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """History rows, with their changes, that have no missing value."""
    return X.drop_incomplete(X.with_changes(_history(spark, data_dir, as_of, days)))


def next_change_label(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each surviving row labelled with the next surviving row's change."""
    clean = X.drop_incomplete(X.with_changes(_history(spark, data_dir, as_of, days)))
    return X.label_next_change(clean).select("symbol", "window_start", "label")


def trainable_symbols(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, min_rows: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Symbols with at least ``min_rows`` history rows."""
    return X.trainable(_history(spark, data_dir, as_of, days), min_rows)


def training_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Labelled training rows of every trainable symbol."""
    return X.training_rows(_history(spark, data_dir, as_of, days))


def training_set(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The five features and the label of the training rows."""
    return X.training_set(X.training_rows(_history(spark, data_dir, as_of, days)))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training rows split 80/20 per symbol by a seeded shuffle."""
    rows = X.training_rows(_history(spark, data_dir))
    return X.split_shuffled(rows, seed).select("symbol", "window_start", "is_test")


def train_test_split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with each symbol's newest fifth held out."""
    rows = X.training_rows(_history(spark, data_dir))
    return X.split_chronological(rows).select("symbol", "window_start", "is_test")


def split_rows(history: DataFrame, seed: int) -> DataFrame:
    """Training rows of a history, split by seed, computed once and kept for all steps of a job."""
    return _keep(X.split_shuffled(X.training_rows(history), seed), "split")


def keep_history(history: DataFrame) -> DataFrame:
    """The same history, resolved once and kept for all steps of a job."""
    return _keep(history, "history")


def _keep(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, written once to a new folder, from where each step reads only the columns that it needs."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _split(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return split_rows(_history(spark, data_dir), seed)


def train_models(split: DataFrame, seed: int, models: str | None = None) -> str:
    """Train and save a forest per symbol on the training split; returns the
    models' folder. In a folder that holds models already, only those whose
    training rows changed are fitted again."""
    models = models or run_folder(split.sparkSession, "models")
    forest.train_changed(split.where(~F.col("is_test")), models, seed=seed)
    return models


def train_forest(spark: SparkSession, data_dir: str, seed: int = 42, models: str | None = None) -> DataFrame:
    """Fit a 100-tree forest per trainable symbol on its training split and
    save it; one row per trained symbol with n_train and num_trees. ``models``
    is where they are kept (default: a new folder); equal rows are not fitted twice."""
    split = _split(spark, data_dir, seed)
    train_models(split, seed, models)
    return split.where(~F.col("is_test")).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_train"), F.lit(forest.NUM_TREES).cast("int").alias("num_trees")
    )


def train_symbol_models(spark: SparkSession, data_dir: str, seed: int = 42, models: str | None = None) -> DataFrame:
    """Train, save and score one forest per symbol: n_train, n_test and the
    held-out R squared. ``models`` as in :func:`train_forest`."""
    split = _split(spark, data_dir, seed)
    scored = forest.score(split.where(F.col("is_test")), train_models(split, seed, models), output="prediction")
    r2 = X.r2_per_symbol(scored).select("symbol", "r2")
    counts = split.groupBy("symbol").agg(
        F.count(F.when(~F.col("is_test"), F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("is_test"), F.lit(1))).alias("n_test"),
    )
    return counts.where("n_train > 0").join(r2, "symbol", "left").select("symbol", "n_train", "n_test", "r2")


def model_round_trip(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit each model, save it, save again (overwrite), reload it, and score
    the symbol's training rows with both: the largest difference is 0."""
    split, root = _split(spark, data_dir, seed), run_folder(spark, "models")
    differences = run_folder(spark, "differences")
    schema = "symbol string, n_scored long, max_abs_diff double"
    spark.createDataFrame([], schema).write.parquet(differences)
    for fitted in forest.fit_groups(split.where(~F.col("is_test")), seed):
        fitted.trees.persist()
        forest.save_models(fitted, root)
        forest.save_models(fitted, root)
        own = split.where(F.col("symbol").isin(fitted.symbols)).select("symbol", "window_start", *FEATURES)
        # the reloaded models score the rows that carry the first scores, so the two need no join
        in_memory = forest.score_with(own, fitted.trees, "_a")
        forest.score(in_memory, root, "_b").groupBy("symbol").agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.max(F.abs(F.col("_a") - F.col("_b"))).cast("double").alias("max_abs_diff"),
        ).write.mode("append").parquet(differences)
        fitted.trees.unpersist()
    return spark.read.schema(schema).parquet(differences)


def history_features(hist: DataFrame) -> DataFrame:
    """Every history row with its volume_change, features as double."""
    return X.with_changes(hist).select(
        "symbol", "window_start", *[F.col(c).cast("double").alias(c) for c in FEATURES[:4]], "volume_change"
    )


def latest_features(hist: DataFrame) -> DataFrame:
    """The features of each symbol's latest history row."""
    following = F.lead("window_start").over(X.by_time())
    return history_features(hist.where("symbol is not null")).withColumn("_next", following).where("_next is null").drop("_next")


def _with_models(hist: DataFrame, seed: int, models: str | None) -> tuple[DataFrame, str]:
    """The history, and the folder of its symbols' models, which are trained if none is given."""
    if models:
        return hist, models
    hist = keep_history(hist)
    return hist, train_models(split_rows(hist, seed), seed)


def predict_rows(spark: SparkSession, data_dir: str, seed: int = 42, models: str | None = None) -> DataFrame:
    """Score every history row with its symbol's saved model; NULL when the
    symbol has no model or a feature is NULL. ``models`` is a folder of saved
    models; without it they are trained first."""
    hist, models = _with_models(_history(spark, data_dir), seed, models)
    return forest.score(history_features(hist), models).select("symbol", "window_start", "predicted_change")


def predict_latest(spark: SparkSession, data_dir: str, seed: int = 42, models: str | None = None) -> DataFrame:
    """Predict the next window's change from each symbol's latest window
    (the row training drops for lack of a label). ``models`` as in :func:`predict_rows`."""
    hist, models = _with_models(_history(spark, data_dir), seed, models)
    return forest.score(latest_features(hist), models).select("symbol", "window_start", "predicted_change")


SCORE_FROM = dt.datetime(2025, 3, 8)


def score_new_windows(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = SCORE_FROM, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, seed: int = 42, models: str | None = None
) -> DataFrame:
    """Forecast every window from ``cutoff`` on with models of the time before
    it, and set the real change to the symbol's next window beside the forecast.

    The models learn from the ``days`` days before ``cutoff`` and are saved in
    ``models`` (default: a new folder). They are trained once: with a folder that
    holds them already, the same history fits none again. A forecast looks back
    only, so later windows change neither a model nor an earlier forecast.
    """
    windows = history(read_table(spark, data_dir, "processed_windows"), as_of, (as_of - cutoff).days + 1 + days)
    seen = keep_history(windows.where(F.col("window_start") >= ntz_literal(cutoff - dt.timedelta(days=days))))
    new = F.col("window_start") >= ntz_literal(cutoff)
    models = train_models(split_rows(seen.where(~new), seed), seed, models)
    following = F.lead("avg_price").over(X.by_time())
    actual = exact_ratio(following, F.col("avg_price")) - 1
    later = history_features(seen).withColumn("actual_change", actual).where(new)
    return forest.score(later, models).select("symbol", "window_start", "predicted_change", "actual_change")


def key_metrics(spark: SparkSession, data_dir: str, seed: int = 42, models: str | None = None) -> DataFrame:
    """The report joined with each symbol's live model prediction. ``models``
    as in :func:`predict_rows`."""
    hist, models = _with_models(_history(spark, data_dir), seed, models)
    predictions = forest.score(latest_features(hist), models).select("symbol", "predicted_change")
    return symbol_report(hist).join(predictions, "symbol", "left").select(
        "symbol", "last_price", "30_day_avg", "30_day_high", "30_day_low", "predicted_change"
    )


def latest_logged_prediction(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the logged prediction with the greatest predicted_at,
    ties to the greatest prediction_id."""
    best = F.max(F.struct("predicted_at", "prediction_id", "predicted_change")).alias("_p")
    return log.groupBy(*keys).agg(best).select(*keys, F.col("_p.predicted_change").alias("predicted_change"))


def score_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared of logged predictions against the realised next change."""
    labels = X.training_rows(_history(spark, data_dir)).select("symbol", "window_start", "label")
    logged = latest_logged_prediction(read_table(spark, data_dir, "prediction_log"), ["symbol", "window_start"])
    pairs = logged.join(labels, ["symbol", "window_start"])
    return X.r2_per_symbol(pairs, prediction="predicted_change")


def dashboard_key_metrics(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Last price, 30-day average, high and low per symbol, with the latest
    logged prediction made by as_of."""
    report = symbol_report(_history(spark, data_dir, as_of, days))
    log = read_table(spark, data_dir, "prediction_log").where(
        F.col("predicted_at") <= ntz_literal(as_of)
    )
    latest = latest_logged_prediction(log, ["symbol"])
    return report.join(latest, "symbol", "left").select(
        "symbol", "last_price", "30_day_avg", "30_day_high", "30_day_low", "predicted_change"
    )

