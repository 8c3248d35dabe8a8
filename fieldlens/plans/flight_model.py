"""Arrival-delay models over the cleaned flights.

The modelling table is the cleaned flights with target ``ArrDelay``, the
carrier as the one categorical column and ``record_id`` as the row key.
Features, in order: month, weekday, rounded departure hour, scheduled
elapsed time, distance, taxi-out time and the carrier's frequency index.
Slots with at most 21 distinct values are categorical.  A default random
forest is trained on an 80/20 hash split and scored on the held-out side;
an elastic-net regression is fitted on all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import modelling
from fieldlens.operators.features import DEFAULT_MAX_CATEGORIES, feature_array, frequency_index, slot_categories, split_side
from fieldlens.operators.modelling import ForestFit, ModelSpec
from fieldlens.sources.sinks import write_json_new

TARGET = "ArrDelay"
CATEGORICAL = "UniqueCarrier"
SPEC = ModelSpec(target=TARGET, categoricals=[CATEGORICAL], id_cols=["record_id"])
NUMERIC_FEATURES = ["Month", "DayOfWeek", "CRSDepTime", "CRSElapsedTime", "Distance", "TaxiOut"]
FEATURE_NAMES = [*NUMERIC_FEATURES, CATEGORICAL]
DEFAULT_SEED = 42
WEIGHTS = (0.8, 0.2)
# Forest settings: MLlib's defaults, written out so they do not drift.
NUM_TREES = 20
MAX_DEPTH = 5
# Elastic-net settings of the delay regression.
NET_MAX_ITER = 10
NET_REG = 0.3
NET_L1_SHARE = 0.8


def carrier_index(clean: DataFrame) -> DataFrame:
    """(carrier, flights, carrier_index): 0 for the most frequent carrier, ties by text."""
    index = frequency_index(clean, CATEGORICAL)
    return index.select(F.col("value").alias("carrier"), F.col("count").alias("flights"), F.col("index").alias("carrier_index"))


def feature_vectors(clean: DataFrame) -> DataFrame:
    """(record_id, features array<double>, ArrDelay) per cleaned flight."""
    indexed = modelling.index_categoricals(clean, SPEC)
    return indexed.select("record_id", feature_array(SPEC.feature_columns(clean)).alias("features"), TARGET)


def categorical_slots(clean: DataFrame, max_categories: int = DEFAULT_MAX_CATEGORIES) -> DataFrame:
    """Categorical feature slots and the category number of each of their values."""
    return slot_categories(feature_vectors(clean), "features", max_categories)


def train_test_split(clean: DataFrame, weights: tuple[float, float] = WEIGHTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """(record_id, side): a repeatable hash split on record_id."""
    return clean.select("record_id", split_side("record_id", weights, seed).alias("side"))


def fit_delay_forest(clean: DataFrame, seed: int = DEFAULT_SEED, weights: tuple[float, float] = WEIGHTS) -> ForestFit:
    """The default forest on the training side of the split, fitted once for the same flights."""
    return modelling.shared_random_forest(clean, SPEC, seed, weights, NUM_TREES, MAX_DEPTH)


def score_later_file(clean: DataFrame, scored_file: str, path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the delay forest on the files before ``scored_file``, save it to ``path`` and score that file.

    ``clean`` holds the cleaned flights with their ``source_file``; files are
    ordered by name. Returns record_id, source_file, ArrDelay and prediction.
    """
    spec = ModelSpec(target=TARGET, categoricals=[CATEGORICAL], id_cols=["record_id", "source_file"])
    earlier = clean.where(F.col("source_file") < scored_file)
    fit = modelling.fit_random_forest(earlier, spec, seed, None, NUM_TREES, MAX_DEPTH)
    modelling.save_forest(fit, earlier, spec, path)
    return modelling.score_saved_model(clean.where(F.col("source_file") == scored_file), path)


def select_delay_model(clean: DataFrame, path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Choose between two forests and the elastic net, and save the best, refitted, to ``path``."""
    candidates = {
        "forest_5": modelling.forest_regressor(seed, NUM_TREES, MAX_DEPTH),
        "forest_10": modelling.forest_regressor(seed, NUM_TREES, 10),
        "linear": modelling.elastic_net_regressor(NET_REG, NET_L1_SHARE, NET_MAX_ITER, "raw_features"),
    }
    return modelling.select_model(clean, SPEC, candidates, path, seed, WEIGHTS)


def predictions(fit: ForestFit) -> DataFrame:
    """(record_id, ArrDelay, prediction) for every held-out flight."""
    scored = fit.model.transform(fit.test)
    return scored.select("record_id", F.col("label").cast("int").alias(TARGET), "prediction")


def forest_report(fit: ForestFit) -> DataFrame:
    """Training and test rows, held-out RMSE and the RMSE of predicting the mean."""
    return modelling.forest_report(fit)


def forest_importances(fit: ForestFit, spark: SparkSession) -> DataFrame:
    """Share of the total variance reduction per feature."""
    return modelling.forest_importances(fit, spark)


def elastic_net(clean: DataFrame, spark: SparkSession) -> DataFrame:
    """Elastic-net regression of arrival delay on all cleaned rows: coefficients, intercept, RMSE."""
    model = modelling.fit_elastic_net(clean, SPEC, NET_REG, NET_L1_SHARE, NET_MAX_ITER)
    return modelling.linear_summary(model, SPEC.feature_names(clean), spark)


def feature_correlations(clean: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the seven features (target excluded)."""
    return modelling.correlation_matrix(clean, SPEC)


def export_feature_correlations(clean: DataFrame, path: str) -> None:
    """Write the correlation matrix as JSON lines; fails when ``path`` already exists."""
    write_json_new(feature_correlations(clean), path)
