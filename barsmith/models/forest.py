"""One regression forest per symbol, all of them trained in one Spark job.

Each trainable symbol gets its own random forest over the five features, which
predicts the next window's fractional price change. A symbol's rows are one
look-back history, so each forest is grown by one task from its own symbol's
rows, and Spark deals the symbols out to the tasks. Models are kept as a table of
trees with one folder per symbol. Scoring brings each symbol's rows and trees
together in the same way. Neither trees nor rows pass through the driver.
"""

from __future__ import annotations

import hashlib
import urllib.parse
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.models import trees
from barsmith.operators.sinks import next_batch, read_last_wins, write_batch
from barsmith.schemas import FEATURES, LABEL, NUM_TREES
from barsmith.session import run_folder

# tasks get this module's code sent, so that workers need no copy of the library
register_pickle_by_value(trees)

MAX_DEPTH = 10
#: Folder beside the models that says which rows each was trained on.
TRAINED_ON = "_trained_on"
#: Symbols whose models are saved, and noted as trained, at a time.
GROUP = 2048
#: Rows of one symbol that meet its trees in one place, about; a busy symbol is split.
PIECE = 50_000
#: Places per core that symbols are dealt out to, so that no core waits long for another.
SPREAD = 8
#: A row per tree: what each node cuts (-1: a leaf), and where, or the leaf's prediction.
TREES = "symbol string, tree int, feature array<tinyint>, value array<double>"


def _folder_name(symbol: str) -> str:
    """A name safe for any symbol text (and case-insensitive file systems): the
    escaped symbol plus a short digest of the exact text."""
    digest = hashlib.sha1(symbol.encode("utf-8")).hexdigest()[:10]
    return f"{urllib.parse.quote(symbol, safe='')}-{digest}"


def model_path(root: str, symbol: str) -> str:
    """The folder of a symbol's model. Spark escapes the name of a partition once more."""
    return f"{root.rstrip('/')}/model={urllib.parse.quote(_folder_name(symbol), safe='')}"


def _folder(spark: SparkSession, root: str):
    """The file system that holds ``root``, and its path there."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def saved_symbols(spark: SparkSession, root: str) -> list[str]:
    """The symbols that have a model in ``root``. A missing folder raises."""
    files, path = _folder(spark, root)
    names = [found.getPath().getName() for found in files.listStatus(path)]
    models = [urllib.parse.unquote(name.removeprefix("model=")) for name in names if name.startswith("model=")]
    return sorted(urllib.parse.unquote(name.rsplit("-", 1)[0]) for name in models)


@dataclass
class Forests:
    """Forests of several symbols: their names, and a row per tree. The trees are
    grown when they are first used, so persist them to use them twice."""

    symbols: list[str]
    trees: DataFrame

    def __iter__(self) -> Iterator[str]:
        return iter(self.symbols)


def _features() -> Column:
    return F.array(*[F.col(name).cast("double") for name in FEATURES])


def _places(spark: SparkSession) -> int:
    return SPREAD * spark.sparkContext.defaultParallelism


def fit_groups(
    train: DataFrame, seed: int = 42, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, partitions: int | None = None
) -> Iterator[Forests]:
    """One forest per symbol of ``train`` (five features and ``label``), a group of
    symbols at a time. Rows without symbol are ignored.

    The same rows and seed give the same forest, however the rows are dealt out.
    ``partitions`` is the number of tasks that share the symbols.
    """

    def fit(rows: pa.Table) -> pa.Table:
        grown = list(trees.grow(trees.matrix(rows["x"]), rows["y"].to_numpy(), seed, num_trees, max_depth))
        features, values = zip(*grown)
        return pa.table({
            "symbol": pa.repeat(rows["symbol"][0], len(grown)),
            "tree": pa.array(range(len(grown)), pa.int32()),
            "feature": pa.array(features, pa.list_(pa.int8())),
            "value": pa.array(values, pa.list_(pa.float64())),
        })

    spark = train.sparkSession
    # one name per symbol reaches the driver
    symbols = sorted(r["symbol"] for r in train.select("symbol").where("symbol is not null").distinct().collect())
    rows = train.select("symbol", _features().alias("x"), F.col(LABEL).cast("double").alias("y"))
    for group in map(list, batched(symbols, GROUP)):
        own = rows.join(F.broadcast(spark.createDataFrame([(symbol,) for symbol in group], "symbol string")), "symbol", "left_semi")
        yield Forests(group, own.repartition(partitions or _places(spark), "symbol").groupBy("symbol").applyInArrow(fit, TREES))


def save_models(models: Forests, root: str) -> None:
    """Save each model under its symbol's path, replacing an earlier one."""
    names = models.trees.sparkSession.createDataFrame([(symbol, _folder_name(symbol)) for symbol in models], "symbol string, model string")
    table = models.trees.join(F.broadcast(names), "symbol")
    # hardly a value occurs twice in a forest, so a dictionary would only take time
    writer = table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.enable.dictionary", "false")
    writer.partitionBy("model").parquet(root)


def load_models(spark: SparkSession, root: str, symbols: list[str]) -> DataFrame:
    """The trees of these symbols' saved models; no other model is read."""
    if not symbols:
        return spark.createDataFrame([], TREES)
    return spark.read.schema(TREES).parquet(*[model_path(root, symbol) for symbol in symbols])


def train_per_symbol(train: DataFrame, root: str, seed: int = 42, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> None:
    """Fit one forest per symbol of ``train`` and save it in ``root``."""
    files, path = _folder(train.sparkSession, root)
    files.mkdirs(path)
    for models in fit_groups(train, seed, num_trees, max_depth):
        save_models(models, root)


def train_changed(train: DataFrame, root: str, seed: int = 42, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> list[str]:
    """Fit and save only the symbols whose rows, or settings, differ from those
    that their model in ``root`` was trained on; returns these symbols.

    What a model was trained on is noted when it is saved, so that symbols
    missed by a stop are fitted by the next run.
    """
    spark = train.sparkSession
    files, path = _folder(spark, root)
    files.mkdirs(path)
    row = F.xxhash64(F.lit(f"{seed} {num_trees} {max_depth}"), *FEATURES, LABEL).cast("decimal(20,0)")
    # one short row per symbol reaches the driver, as the models' names do
    now = train.where("symbol is not null").groupBy("symbol").agg(F.concat_ws(" ", F.count("*"), F.sum(row)).alias("digest"))
    notes, batch = f"{root}/{TRAINED_ON}", next_batch(spark, f"{root}/{TRAINED_ON}")
    noted = read_last_wins(spark, notes, "symbol string, digest string, n long", ["symbol"], "n")
    held = {r["symbol"]: r["digest"] for r in noted.collect()}
    saved = set(saved_symbols(spark, root))
    changed = {r["symbol"]: r["digest"] for r in now.collect() if r["symbol"] not in saved or held.get(r["symbol"]) != r["digest"]}
    if changed:
        digests = spark.createDataFrame([(symbol, digest, batch) for symbol, digest in changed.items()], "symbol string, digest string, n long")
        train_per_symbol(train.join(F.broadcast(digests), "symbol", "left_semi"), root, seed, num_trees, max_depth)
        write_batch(digests, notes, batch)
    return sorted(changed)


def score_with(rows: DataFrame, models: DataFrame, output: str = "predicted_change") -> DataFrame:
    """``rows`` with ``output``: the prediction of their symbol's trees in ``models``.
    Rows whose symbol has none there, or with a NULL feature, get NULL."""
    complete = reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in FEATURES))
    # one short row per symbol
    pieces = rows.where(complete).groupBy("symbol").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("_pieces"))
    pieces = pieces.join(models.select("symbol").distinct(), "symbol")
    spread = F.when(complete, F.pmod(F.xxhash64(*rows.columns), F.col("_pieces")).cast("int"))
    placed = rows.join(pieces, "symbol", "left").select(*rows.columns, spread.alias("_piece"), _features().alias("_x"))
    copies = models.join(pieces, "symbol").select("*", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece")).drop("_pieces")

    def predict(some: pa.Table, forest: pa.Table) -> pa.Table:
        forest = forest.sort_by("tree")  # a mean's last digits depend on the order
        grown = [(feature.values.to_numpy(), value.values.to_numpy()) for chunk in forest.to_batches() for feature, value in zip(chunk["feature"], chunk["value"])]
        found = trees.predict(grown, trees.matrix(some["_x"])) if len(some) else np.empty(0)
        return some.drop(["_piece", "_x"]).append_column(output, pa.array(found))

    places, keys = _places(rows.sparkSession), ["symbol", "_piece"]
    left, right = (side.repartition(places, *keys).groupBy(*keys) for side in (placed.where("_piece is not null"), copies))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    scored = left.cogroup(right).applyInArrow(predict, f"{schema}, `{output}` double")
    rest = placed.where("_piece is null").select(*rows.columns, F.lit(None).cast("double").alias(output))
    return scored.unionByName(rest)


def score(rows: DataFrame, root: str, output: str = "predicted_change") -> DataFrame:
    """``rows`` with ``output``: the prediction of their symbol's model in
    ``root``, NULL when the symbol has no model or a feature is NULL. Other
    errors raise."""
    spark = rows.sparkSession
    saved = set(saved_symbols(spark, root))
    table = run_folder(spark, "to-score")
    rows.write.parquet(table)
    rows = spark.read.schema(rows.schema).parquet(table)
    # only the models that rows ask for are read
    asked = sorted(r["symbol"] for r in rows.select("symbol").distinct().collect() if r["symbol"] in saved)
    return score_with(rows, load_models(spark, root, asked), output)
