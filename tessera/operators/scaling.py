"""Feature scaling with statistics from training rows only.

The statistics table has one row per feature, so it is folded into a single
row that every task receives as a scalar subquery value; its size depends on
the number of features, never on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaler(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: mean and population standard deviation, in double."""
    long = train.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        [], list(features), "feature", "value")
    return long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))


def scaler_row(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """The statistics as one row with one struct column ``_scaler`` holding
    ``<feature>__mean`` and ``<feature>__sd``."""
    fields = []
    for c in features:
        fields.append(F.max(F.when(F.col("feature") == c, F.col("mean"))).alias(f"{c}__mean"))
        fields.append(F.max(F.when(F.col("feature") == c, F.col("sd"))).alias(f"{c}__sd"))
    return stats.agg(F.struct(*fields).alias("_scaler"))


def standardize(rows: DataFrame, stats: DataFrame, features: Sequence[str], out_col: str = "features") -> DataFrame:
    """Append ``(x - mean) / sd`` for each feature as one double array, with a
    zero deviation counting as 1.  The statistics row is a scalar subquery,
    computed once and passed to every task as a value."""
    scaler = scaler_row(stats, features).scalar()
    values = []
    for c in features:
        sd = F.col("_scaler")[f"{c}__sd"]
        values.append((F.col(c).cast("double") - F.col("_scaler")[f"{c}__mean"])
                      / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return rows.withColumn("_scaler", scaler).withColumn(out_col, F.array(*values)).drop("_scaler")
