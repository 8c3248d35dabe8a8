"""Generic modelling over a table: a target, categorical columns, id columns.

Every other column is a numeric feature, in table order, followed by the
frequency index of each categorical column.  Indexes and categorical
slots are fitted on all rows before a hash split on the id, so the split
uses no labels and test rows never meet an unseen category.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.features import DEFAULT_MAX_CATEGORIES, apply_index, frequency_index, hash_uniform, split_side
from fieldlens.operators.metrics import correlation_long, rmse
from fieldlens.session import shared_dir
from fieldlens.sources.tables import read_or_empty

MIN_BINS = 32
FIT_SCHEMA = "path string, train_rows bigint, test_rows bigint, train_mean double, max_bins int"


@dataclass
class ModelSpec:
    """Which column is the target, which are categorical and which only identify rows."""

    target: str
    categoricals: list[str] = field(default_factory=list)
    id_cols: list[str] = field(default_factory=list)

    def numeric_features(self, df: DataFrame) -> list[str]:
        skip = {self.target, *self.categoricals, *self.id_cols}
        return [c for c in df.columns if c not in skip]

    def index_column(self, name: str) -> str:
        return f"{name}_index"

    def feature_columns(self, df: DataFrame) -> list[str]:
        """Columns assembled into the feature vector, in slot order."""
        return [*self.numeric_features(df), *[self.index_column(c) for c in self.categoricals]]

    def feature_names(self, df: DataFrame) -> list[str]:
        """Reported feature names: categoricals under their own names."""
        return [*self.numeric_features(df), *self.categoricals]


def index_categoricals(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add a frequency index column for every categorical column (any number of them)."""
    for c in spec.categoricals:
        df = apply_index(df, c, frequency_index(df, c), spec.index_column(c))
    return df


def assemble(df: DataFrame, spec: ModelSpec, output: str = "features") -> DataFrame:
    """Ids, the feature vector and the target as a double ``label``."""
    indexed = index_categoricals(df, spec)
    cols = spec.feature_columns(df)
    assembled = VectorAssembler(inputCols=cols, outputCol=output).transform(indexed)
    return assembled.select(*spec.id_cols, output, F.col(spec.target).cast("double").alias("label"))


def balanced(table: DataFrame, key: str) -> DataFrame:
    """Spread a modelling table evenly for an iterative fit.

    The partition count follows from the row count alone, and rows are hashed
    and sorted by their key, because the forest draws its samples partition by
    partition: the same rows and seed then give the same forest under any
    session settings. For every level of its trees, each partition sends the
    statistics of all their nodes, so large tables get large partitions.
    """
    rows = table.count()
    if not rows:
        raise ValueError("no rows to train on")
    return table.repartition(fit_partitions(rows), key).sortWithinPartitions(key)


def fit_partitions(rows: int) -> int:
    """Partitions of 10,000 rows, up to 24 of them; above that, only more of a million rows each."""
    return min(-(-rows // 10_000), max(24, -(-rows // 1_000_000)))


@dataclass
class ForestFit:
    """A fitted forest with its held-out rows and split statistics."""

    model: object
    test: DataFrame
    train_rows: int
    test_rows: int
    train_mean: float
    max_bins: int
    feature_names: list[str]
    indexer: object = None


def slot_indexer(max_categories: int = DEFAULT_MAX_CATEGORIES) -> VectorIndexer:
    """Finds the categorical slots; values first met when scoring get a category of their own."""
    return VectorIndexer(
        inputCol="raw_features", outputCol="features", maxCategories=max_categories, handleInvalid="keep"
    )


def forest_regressor(seed: int, num_trees: int, max_depth: int, max_bins: int = MIN_BINS) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
        impurity="variance", subsamplingRate=1.0, bootstrap=True, featureSubsetStrategy="onethird", seed=seed,
    )


def elastic_net_regressor(reg: float, l1_share: float, max_iter: int, features: str = "features") -> LinearRegression:
    return LinearRegression(
        featuresCol=features, labelCol="label", maxIter=max_iter, regParam=reg, elasticNetParam=l1_share
    )


def _with_sides(df: DataFrame, spec: ModelSpec, seed: int, weights: tuple[float, float] | None) -> DataFrame:
    """The modelling table with the side of the split each row is on."""
    side = split_side(spec.id_cols[0], weights, seed) if weights else F.lit("train")
    return assemble(df, spec, "raw_features").withColumn("side", side)


def fit_random_forest(
    df: DataFrame,
    spec: ModelSpec,
    seed: int = 42,
    weights: tuple[float, float] | None = (0.8, 0.2),
    num_trees: int = 20,
    max_depth: int = 5,
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> ForestFit:
    """Index, split on the first id column, and fit a regression forest on the training side.

    Without ``weights`` all rows are for training.
    ``maxBins`` is raised above 32 when a categorical slot has more values.
    The modelling table is cached only during the fit.
    """
    if not spec.id_cols:
        raise ValueError("a row key in id_cols is needed for a repeatable split")
    key = spec.id_cols[0]

    cached = balanced(_with_sides(df, spec, seed, weights), key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexer = slot_indexer(max_categories).fit(cached)
        arity = max([len(m) for m in indexer.categoryMaps.values()] or [0])
        data = indexer.transform(cached)
        stats = {r["side"]: r for r in data.groupBy("side").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).collect()}
        if "train" not in stats or (weights and "test" not in stats):
            raise ValueError("no rows to train on" if weights is None else "the split left one side empty")
        forest = forest_regressor(seed, num_trees, max_depth, max(MIN_BINS, arity))
        model = forest.fit(data.where(F.col("side") == "train"))
    finally:
        cached.unpersist()
    test = indexer.transform(_with_sides(df, spec, seed, weights)).where(F.col("side") == "test")
    test_rows = stats["test"]["n"] if "test" in stats else 0
    return ForestFit(model, test, stats["train"]["n"], test_rows, stats["train"]["mean"],
                     max(MIN_BINS, arity), spec.feature_names(df), indexer)


def table_fingerprint(df: DataFrame) -> str:
    """A text that is the same for the same rows, whatever their order and files."""
    row = F.xxhash64(*[F.col(c) for c in df.columns], *[F.isnull(c) for c in df.columns])
    small = F.pmod(F.xxhash64(row), F.lit(1 << 31))
    return "-".join(str(value) for value in df.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(small)).first())


def shared_random_forest(
    df: DataFrame, spec: ModelSpec, seed: int = 42, weights: tuple[float, float] = (0.8, 0.2),
    num_trees: int = 20, max_depth: int = 5, folder: str | None = None,
) -> ForestFit:
    """The forest of :func:`fit_random_forest`, fitted once for the same rows and settings.

    Fits are kept in ``folder``, by default below the session's shared folder. Each
    lies in a folder of its own and counts from when its report is written, so jobs
    that fit side by side or fail do no harm.
    """
    spark = df.sparkSession
    settings = repr((df.columns, spec, seed, weights, num_trees, max_depth))
    key = f"{table_fingerprint(df)}-{zlib.crc32(settings.encode())}"
    kept = os.path.join(folder or os.path.join(shared_dir(spark), "forests"), key)
    known = read_or_empty(spark, os.path.join(kept, "*", "report"), FIT_SCHEMA).first()
    if known is None:
        fit = fit_random_forest(df, spec, seed, weights, num_trees, max_depth)
        path = os.path.join(kept, uuid.uuid4().hex)
        PipelineModel([fit.indexer, fit.model]).save(os.path.join(path, "model"))
        report = (path, fit.train_rows, fit.test_rows, fit.train_mean, fit.max_bins)
        spark.createDataFrame([report], FIT_SCHEMA).coalesce(1).write.parquet(os.path.join(path, "report"))
        return fit
    indexer, model = PipelineModel.load(os.path.join(known["path"], "model")).stages
    test = indexer.transform(_with_sides(df, spec, seed, weights)).where(F.col("side") == "test")
    return ForestFit(model, test, known["train_rows"], known["test_rows"], known["train_mean"],
                     known["max_bins"], spec.feature_names(df), indexer)


def save_forest(fit: ForestFit, df: DataFrame, spec: ModelSpec, path: str) -> None:
    """Save a forest with everything needed to score new rows (see :func:`save_model`)."""
    save_model([fit.indexer, fit.model], df, spec, path)


def save_model(stages: list, df: DataFrame, spec: ModelSpec, path: str) -> None:
    """Save dictionaries and fitted stages (slot indexer and model).

    ``df`` is the table the stages were fitted on (its dictionaries are
    recomputed, which gives the same indexes).  Fails if ``path`` exists.
    """
    spark = df.sparkSession
    spark.createDataFrame(
        [(spec.target, spec.categoricals, spec.id_cols, spec.numeric_features(df))],
        "target string, categoricals array<string>, id_cols array<string>, numeric array<string>",
    ).coalesce(1).write.mode("errorifexists").json(f"{path}/spec")
    for c in spec.categoricals:
        frequency_index(df, c).write.mode("errorifexists").parquet(f"{path}/index_{c}")
    PipelineModel(stages).save(f"{path}/model")


def score_saved_model(df: DataFrame, path: str) -> DataFrame:
    """Predictions of a saved model for new rows: ids, target when present, ``prediction``.

    Categorical values a forest never saw get their own unseen category
    instead of failing the job.
    """
    spark = df.sparkSession
    saved = spark.read.json(f"{path}/spec").first()
    spec = ModelSpec(saved["target"], list(saved["categoricals"]), list(saved["id_cols"]))
    indexed = df
    for c in spec.categoricals:
        indexed = apply_index(indexed, c, spark.read.parquet(f"{path}/index_{c}"), spec.index_column(c))
    columns = [*saved["numeric"], *[spec.index_column(c) for c in spec.categoricals]]
    assembled = VectorAssembler(inputCols=columns, outputCol="raw_features", handleInvalid="keep").transform(indexed)
    scored = PipelineModel.load(f"{path}/model").transform(assembled)
    keep = [*spec.id_cols, *([spec.target] if spec.target in df.columns else [])]
    return scored.select(*keep, "prediction")


def forest_report(fit: ForestFit) -> DataFrame:
    """One row: training and test rows, held-out RMSE and the RMSE of predicting the training mean."""
    scored = fit.model.transform(fit.test)
    return scored.agg(
        F.lit(fit.train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        rmse("label", "prediction").alias("rmse"),
        rmse("label", F.lit(fit.train_mean)).alias("mean_rmse"),
    )


def forest_importances(fit: ForestFit, spark: SparkSession) -> DataFrame:
    """Share of the total variance reduction per feature, averaged over trees."""
    values = [float(v) for v in fit.model.featureImportances.toArray()]
    return spark.createDataFrame(list(zip(fit.feature_names, values)), "feature string, importance double")


def fit_elastic_net(df: DataFrame, spec: ModelSpec, reg: float = 0.3, l1_share: float = 0.8, max_iter: int = 10):
    """Linear regression with elastic-net regularisation on all rows (standardised features).

    With up to 4096 features MLlib solves it from the normal equations,
    which one distributed pass aggregates.
    """
    data = assemble(df, spec)
    if data.isEmpty():
        raise ValueError("no rows to train on")
    return elastic_net_regressor(reg, l1_share, max_iter).fit(data)


def select_model(
    df: DataFrame, spec: ModelSpec, candidates: dict, path: str,
    seed: int = 42, weights: tuple[float, float] = (0.8, 0.2), folds: int = 3,
) -> DataFrame:
    """Choose one of the named estimators by cross-validation, refit it and save it to ``path``.

    Only training rows are fitted and compared; each is predicted once, by a
    fit on the other folds. One row per candidate: its error ``cv_rmse`` and
    whether it was ``chosen`` (ties: the first). The chosen one also has its
    error on the test rows and that of predicting the training mean.
    """
    key = spec.id_cols[0]
    table = assemble(df, spec, "raw_features").withColumn("side", split_side(key, weights, seed))
    fold = F.floor(hash_uniform(key, seed + 1) * folds)
    train = balanced(table.where("side = 'train'").withColumn("fold", fold), key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        slots = slot_indexer().fit(train)
        rows = slots.transform(train)
        errors = {}
        for name, estimator in candidates.items():
            squares = count = 0
            for k in range(folds):
                scored = estimator.fit(rows.where(F.col("fold") != k)).transform(rows.where(F.col("fold") == k))
                part = scored.agg(F.sum(F.pow(F.col("label") - F.col("prediction"), 2)), F.count("*")).first()
                squares, count = squares + (part[0] or 0), count + part[1]
            errors[name] = math.sqrt(squares / count)
        chosen = min(errors, key=errors.get)
        model = candidates[chosen].fit(rows)
        mean = train.agg(F.avg("label")).first()[0]
    finally:
        train.unpersist()
    save_model([slots, model], df, spec, path)
    held_out = model.transform(slots.transform(table.where("side = 'test'")))
    test = held_out.agg(rmse("label", "prediction"), rmse("label", F.lit(mean))).first()
    return df.sparkSession.createDataFrame(
        [(name, error, name == chosen, *(test if name == chosen else (None, None))) for name, error in errors.items()],
        "candidate string, cv_rmse double, chosen boolean, test_rmse double, mean_rmse double",
    )


def linear_summary(model, names: list[str], spark: SparkSession) -> DataFrame:
    """(term, value): one coefficient per feature, then the intercept and the training RMSE."""
    terms = list(zip(names, [float(c) for c in model.coefficients.toArray()]))
    terms.append(("intercept", float(model.intercept)))
    terms.append(("rmse", float(model.summary.rootMeanSquaredError)))
    return spark.createDataFrame(terms, "term string, value double")


def correlation_matrix(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Pearson correlation of every ordered pair of features (target excluded, indexes as numbers)."""
    indexed = index_categoricals(df, spec)
    return correlation_long(indexed, spec.feature_columns(df), spec.feature_names(df))
