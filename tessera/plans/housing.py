"""Housing-price regression data jobs: feature vectors, training-only
scaling statistics, standardisation, a fixed linear model's export and its
error, splits and slices.

The stand-in split used by the scaling jobs is ``block_id % 10 < 7``
(train), so their results are exact and SQL-checkable; the training jobs use
the seeded random split instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators.encoding import assemble
from tessera.operators.ranking import random_split as exact_split
from tessera.operators.ranking import take_rows as take
from tessera.operators.scaling import fit_scaler, standardize
from tessera.session import work_dir
from tessera.sinks.tables import read_csv, write_csv
from tessera.sources.tables import read_table

FEATURES = ("med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup", "latitude", "longitude")
TARGET = "med_house_value"


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per block_id (rows sharing a block_id are exact copies)."""
    return read_table(spark, data_dir, "housing_blocks").dropDuplicates(["block_id"])


def complete() -> Column:
    """True when no feature is null."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks(spark, data_dir).filter(complete())


def stand_in_split() -> Column:
    return F.when(F.col("block_id") % 10 < 7, F.lit("train")).otherwise(F.lit("valid"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, the eight features as a float vector, and the target; blocks with
    a missing feature are left out."""
    return complete_blocks(spark, data_dir).select(
        "block_id", assemble(FEATURES, "float").alias("features"), F.col(TARGET).alias("target"))


FEATURE_VECTORS_SQL = """
SELECT DISTINCT block_id,
  [med_inc::FLOAT, house_age::FLOAT, ave_rooms::FLOAT, ave_bedrms::FLOAT, population::FLOAT, ave_occup::FLOAT,
   latitude::FLOAT, longitude::FLOAT] AS features, med_house_value AS target
FROM housing_blocks
WHERE med_inc IS NOT NULL AND house_age IS NOT NULL AND ave_rooms IS NOT NULL AND ave_bedrms IS NOT NULL
  AND population IS NOT NULL AND ave_occup IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

_COMPLETE_SQL = """
blocks AS (SELECT DISTINCT * FROM housing_blocks
  WHERE med_inc IS NOT NULL AND house_age IS NOT NULL AND ave_rooms IS NOT NULL AND ave_bedrms IS NOT NULL
    AND population IS NOT NULL AND ave_occup IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
long AS (UNPIVOT (SELECT * FROM blocks WHERE block_id % 10 < 7)
         ON med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude
         INTO NAME feature VALUE value),
stats AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM long GROUP BY feature)"""


def training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = complete_blocks(spark, data_dir).filter(F.col("block_id") % 10 < 7)
    return fit_scaler(rows, FEATURES)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over training blocks."""
    return training_stats(spark, data_dir)


SCALER_FIT_SQL = f"WITH {_COMPLETE_SQL} SELECT * FROM stats"


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = complete_blocks(spark, data_dir).withColumn("split", stand_in_split())
    return standardize(rows, training_stats(spark, data_dir), FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete block standardised with the training statistics."""
    return standardized(spark, data_dir).select("block_id", "split", "features")


def _z(feature: str) -> str:
    return (f"(({feature} - (SELECT mean FROM stats WHERE feature = '{feature}')) / "
            f"(SELECT CASE WHEN sd = 0 THEN 1.0 ELSE sd END FROM stats WHERE feature = '{feature}'))")


_STANDARDIZED_SQL = (f"{_COMPLETE_SQL}, z AS (SELECT block_id, CASE WHEN block_id % 10 < 7 THEN 'train' "
                     f"ELSE 'valid' END AS split, [{', '.join(_z(f) for f in FEATURES)}] AS features, "
                     f"{TARGET} AS actual FROM blocks)")

STANDARDIZE_FEATURES_SQL = f"WITH {_STANDARDIZED_SQL} SELECT block_id, split, features FROM z"

# Weights of the fixed linear model: w_j = ((7j + 1) mod 11 - 5) / 16, j = 0..7.
LINEAR_WEIGHTS = tuple(((7 * j + 1) % 11 - 5) / 16 for j in range(len(FEATURES)))
LINEAR_BIAS = 2.0

EXPORT_COLUMNS = ["block_id", *[f"f{j}" for j in range(len(FEATURES))], "actual", "predicted"]


def linear_predictions(rows: DataFrame) -> DataFrame:
    """Split out the standardised features and apply the fixed linear model."""
    z = [F.col("features")[j].alias(f"f{j}") for j in range(len(FEATURES))]
    pred = F.lit(LINEAR_BIAS)
    for j, w in enumerate(LINEAR_WEIGHTS):
        pred = pred + F.lit(w) * F.col("features")[j]
    return rows.select("block_id", "split", *z, F.col(TARGET).alias("actual"), pred.alias("predicted"))


def housing_prediction_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export key, standardised features, actual and predicted value of the
    fixed linear model as headed CSV; returns the rows read back."""
    out = out_dir or work_dir(spark, "housing_prediction_export")
    rows = linear_predictions(standardized(spark, data_dir)).select(*EXPORT_COLUMNS)
    write_csv(rows, out)
    schema = "block_id bigint, " + ", ".join(f"f{j} double" for j in range(len(FEATURES))) \
        + ", actual double, predicted double"
    return read_csv(spark, out, schema=schema)


_PREDICTED_SQL = (f"{_STANDARDIZED_SQL}, p AS (SELECT block_id, split, "
                  + ", ".join(f"features[{j + 1}] AS f{j}" for j in range(len(FEATURES)))
                  + f", actual, {LINEAR_BIAS} + "
                  + " + ".join(f"({w}) * features[{j + 1}]" for j, w in enumerate(LINEAR_WEIGHTS))
                  + " AS predicted FROM z)")

HOUSING_PREDICTION_EXPORT_SQL = f"WITH {_PREDICTED_SQL} SELECT {', '.join(EXPORT_COLUMNS)} FROM p"


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE of the fixed linear model per split and overall."""
    rows = linear_predictions(standardized(spark, data_dir))
    return metrics.regression_error(rows, "split", "actual", "predicted")


REGRESSION_ERROR_SQL = f"""
WITH {_PREDICTED_SQL}
SELECT coalesce(split, 'ALL') AS split, CAST(count(*) AS BIGINT) AS n_rows, avg((predicted - actual) ^ 2) AS mse,
       sqrt(avg((predicted - actual) ^ 2)) AS rmse
FROM p GROUP BY ROLLUP (split)
"""


def random_split(spark: SparkSession, data_dir: str, fraction: float = 0.7, seed: int = 0) -> DataFrame:
    """Seeded split of the blocks with exactly floor(f * N) training rows."""
    ids = read_table(spark, data_dir, "housing_blocks").select("block_id").distinct()
    return exact_split(ids, "block_id", fraction, seed)


def take_rows(spark: SparkSession, data_dir: str, n: int = 5, offset: int = 0) -> DataFrame:
    """Rows ``offset .. offset + n - 1`` of the blocks ordered by block_id."""
    return take(blocks(spark, data_dir), ["block_id"], n, offset).select("block_id", "med_inc", TARGET)


TAKE_ROWS_SQL = """
SELECT DISTINCT block_id, med_inc, med_house_value FROM housing_blocks ORDER BY block_id LIMIT 5 OFFSET 0
"""
