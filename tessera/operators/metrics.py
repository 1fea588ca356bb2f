"""Evaluation metrics over scored rows, as keyed aggregations: partial
aggregates combine map-side, and grouping sets compute per-group and overall
figures in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models.scoring import cross_entropy


def accuracy_by_group(scored: DataFrame, group_col: str, actual: str, predicted: str,
                      all_label: str = "ALL") -> DataFrame:
    """Share of rows with ``predicted == actual`` per group and overall (the
    overall row's group is ``all_label``)."""
    hit = (F.col(predicted) == F.col(actual)).cast("double")
    rolled = scored.rollup(group_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"), F.grouping(group_col).alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit(all_label)).otherwise(F.col(group_col)).alias("group"),
        "n_rows", "accuracy")


def cross_entropy_summary(scored: DataFrame, logits: str, target: str) -> DataFrame:
    """Row count, mean and summed softmax cross-entropy of raw logits."""
    loss = cross_entropy(F.col(logits), F.col(target))
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias("mean_loss"),
                      F.sum(loss).alias("sum_loss"))


def confusion_matrix(scored: DataFrame, actual: str, predicted: str, n_classes: int) -> DataFrame:
    """Count per (actual, predicted) index pair, with zero cells present.
    The grid of pairs has ``n_classes**2`` rows, numbered row-major."""
    spark = scored.sparkSession
    grid = spark.range(n_classes * n_classes).select(
        (F.col("id") / n_classes).cast("int").alias("actual"), F.pmod("id", F.lit(n_classes)).cast("int").alias("predicted"))
    counts = scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def regression_error(scored: DataFrame, group_col: str, actual: str, predicted: str,
                     all_label: str = "ALL") -> DataFrame:
    """MSE and RMSE per group and overall."""
    sq = F.pow(F.col(predicted) - F.col(actual), 2)
    rolled = scored.rollup(group_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(sq).alias("mse"), F.grouping(group_col).alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit(all_label)).otherwise(F.col(group_col)).alias(group_col),
        "n_rows", "mse", F.sqrt("mse").alias("rmse"))


def row_mse(recon: str, target: str):
    """Mean over elements of (recon - target)^2 for one row."""
    diffs = F.zip_with(F.col(recon), F.col(target), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, d: acc + d) / F.size(F.col(recon))


def reconstruction_error(rows: DataFrame, group_col: str, recon: str, target: str) -> DataFrame:
    """Mean of per-row reconstruction MSE per group, and overall with a null group."""
    err = row_mse(recon, target)
    return rows.rollup(group_col).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(err).alias("mse"))
