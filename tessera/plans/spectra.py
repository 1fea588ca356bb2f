"""Spectroscopic classification jobs: validation, class statistics, the
fixed reference network's scores and the metrics computed from them.

Scores come from a 7-18-9-3 ReLU network with deterministic weights (see
``tessera.models.nn.fixed_params``), so every downstream metric has an exact
expected value.  The ``*_SQL`` constants state results in DuckDB SQL.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models import nn
from tessera.models.scoring import argmax, network_column
from tessera.operators import metrics
from tessera.operators.encoding import one_hot
from tessera.operators.ranking import random_split_approx as split_approx
from tessera.operators.spectra import CLASSES, FEATURES, class_index, validate
from tessera.session import work_dir
from tessera.sinks.tables import write_table
from tessera.sources.tables import read_table

SPECTRA_MLP = [
    {"type": "dense", "in": 7, "out": 18}, {"type": "relu"},
    {"type": "dense", "in": 18, "out": 9}, {"type": "relu"},
    {"type": "dense", "in": 9, "out": 3},
]


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """All spectra, one per specobjid, with normalised class, features and status."""
    return validate(read_table(spark, data_dir, "spectro_objects"))


def ok_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated(spark, data_dir).filter(F.col("status") == "ok")


def spectro_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate spectra before training.  One write puts valid rows into the folder
    ``part=training`` and the others, with their status, into ``part=quarantine``; the
    result lists every object with its class and status."""
    out = out_dir or work_dir(spark, "spectro_validation")
    part = F.when(F.col("status") == "ok", "training").otherwise("quarantine")
    written = write_table(validated(spark, data_dir).withColumn("part", part), out, partition_by=["part"])
    return written.select("specobjid", "cls", "status")


# Validated spectra in DuckDB: trimmed, upper-cased class and first failing check.
VALIDATED_SQL = """
v AS (
  SELECT specobjid, cls, ra, dec, mag_u, mag_g, mag_r, mag_i, redshift,
    CASE WHEN cls IS NULL OR cls NOT IN ('GALAXY', 'STAR', 'QSO') THEN 'no_class'
         WHEN ra IS NULL OR dec IS NULL OR mag_u IS NULL OR mag_g IS NULL OR mag_r IS NULL OR mag_i IS NULL
              OR redshift IS NULL OR isnan(ra) OR isnan(dec) OR isnan(mag_u) OR isnan(mag_g) OR isnan(mag_r)
              OR isnan(mag_i) OR isnan(redshift) THEN 'missing_feature'
         WHEN mag_u = -9999 OR mag_g = -9999 OR mag_r = -9999 OR mag_i = -9999 THEN 'sentinel'
         ELSE 'ok' END AS status
  FROM (SELECT DISTINCT specobjid, upper(regexp_replace(class, '^\\s+|\\s+$', '', 'g')) AS cls,
               ra, dec, mag_u, mag_g, mag_r, mag_i, redshift FROM spectro_objects)
)"""

SPECTRO_VALIDATION_SQL = f"WITH {VALIDATED_SQL} SELECT specobjid, cls, status FROM v"


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each class among valid spectra (zero classes kept)."""
    ok = ok_rows(spark, data_dir)
    classes = spark.createDataFrame([(c,) for c in CLASSES], "cls string")
    counts = ok.groupBy("cls").agg(F.count(F.lit(1)).alias("n_rows"))
    total = ok.agg(F.count(F.lit(1))).scalar()
    return (classes.join(counts, "cls", "left").withColumn("_total", total)
            .select("cls", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce(F.try_divide(F.col("n_rows").cast("double"), F.col("_total")), F.lit(0.0))
                    .alias("share")))


CLASS_SHARES_SQL = f"""
WITH {VALIDATED_SQL}, ok AS (SELECT * FROM v WHERE status = 'ok'),
c(cls) AS (VALUES ('GALAXY'), ('QSO'), ('STAR'))
SELECT c.cls, CAST(count(ok.specobjid) AS BIGINT) AS n_rows,
       coalesce(count(ok.specobjid) / (SELECT CAST(count(*) AS DOUBLE) FROM ok), 0.0) AS share
FROM c LEFT JOIN ok ON ok.cls = c.cls GROUP BY c.cls
"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: count, min, max, mean, sample deviation and Pearson
    correlation with the class index, in one pass over a long form."""
    ok = ok_rows(spark, data_dir).withColumn("_y", class_index(F.col("cls")).cast("double"))
    long = ok.unpivot(["_y"], list(FEATURES), "feature", "value")
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.corr("value", "_y").alias("class_corr"))


FEATURE_SUMMARY_SQL = f"""
WITH {VALIDATED_SQL},
ok AS (SELECT *, CASE cls WHEN 'GALAXY' THEN 0 WHEN 'QSO' THEN 1 ELSE 2 END::DOUBLE AS y FROM v WHERE status = 'ok'),
long AS (UNPIVOT ok ON ra, dec, mag_u, mag_g, mag_r, mag_i, redshift INTO NAME feature VALUE value)
SELECT feature, CAST(count(*) AS BIGINT) AS n_rows, min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_samp(value) AS sd, corr(value, y) AS class_corr
FROM long GROUP BY feature
"""


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object's stored class as a one-hot vector over GALAXY, QSO, STAR."""
    raw = read_table(spark, data_dir, "spectro_objects").select("specobjid", "class").distinct()
    cls = F.col("class")
    idx = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), cls)
    return raw.select("specobjid", F.when(idx > 0, idx - 1).cast("int").alias("label_idx"),
                      one_hot(cls, CLASSES).alias("onehot"))


ONE_HOT_LABELS_SQL = """
SELECT DISTINCT specobjid,
  CAST(CASE class WHEN 'GALAXY' THEN 0 WHEN 'QSO' THEN 1 WHEN 'STAR' THEN 2 END AS INTEGER) AS label_idx,
  [CAST(coalesce(class = 'GALAXY', false) AS FLOAT), CAST(coalesce(class = 'QSO', false) AS FLOAT),
   CAST(coalesce(class = 'STAR', false) AS FLOAT)] AS onehot
FROM spectro_objects
"""


def fixed_spectra_model() -> dict[str, np.ndarray]:
    return nn.fixed_params(SPECTRA_MLP)


def score_rows(rows: DataFrame, spec=SPECTRA_MLP, params=None) -> DataFrame:
    """Append raw logits and the predicted class index to feature rows."""
    params = fixed_spectra_model() if params is None else params
    x = F.array(*[F.col(c).cast("double") for c in FEATURES])
    scored = rows.withColumn("logits", network_column(rows, x, spec, params, (len(FEATURES),)))
    return scored.withColumn("predicted", argmax(F.col("logits")))


def score_fixed_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spectra scored by the fixed 7-18-9-3 network."""
    return score_rows(ok_rows(spark, data_dir)).select("specobjid", "logits", "predicted")


def _layer_sql(n_in: int, n_out: int, layer: int, src: str, relu: bool) -> str:
    unit = (f"(((5 * i + {layer}) % 7) - 3) / 16.0 + list_sum(list_transform(range({n_in}), "
            f"lambda j: ((((7 * i + 3 * j + {layer}) % 11) - 5) / 16.0) * {src}[j + 1]))")
    if relu:
        unit = f"greatest({unit}, 0.0)"
    return f"list_transform(range({n_out}), lambda i: {unit})"


# The fixed 7-18-9-3 network written out in SQL list arithmetic.
SCORED_SQL = f"""
ok AS (SELECT specobjid, cls, [ra, dec, mag_u, mag_g, mag_r, mag_i, redshift] AS x FROM v WHERE status = 'ok'),
l1 AS (SELECT specobjid, cls, {_layer_sql(7, 18, 1, 'x', True)} AS h1 FROM ok),
l2 AS (SELECT specobjid, cls, {_layer_sql(18, 9, 2, 'h1', True)} AS h2 FROM l1),
scored AS (
  SELECT specobjid, cls, logits,
         CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS predicted,
         CASE cls WHEN 'GALAXY' THEN 0 WHEN 'QSO' THEN 1 ELSE 2 END AS actual
  FROM (SELECT specobjid, cls, {_layer_sql(9, 3, 3, 'h2', False)} AS logits FROM l2)
)"""

SCORE_FIXED_MLP_SQL = f"WITH {VALIDATED_SQL}, {SCORED_SQL} SELECT specobjid, logits, predicted FROM scored"


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid spectra with logits, predicted index and actual index."""
    return score_rows(ok_rows(spark, data_dir)).withColumn("actual", class_index(F.col("cls")))


def logits_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the largest one-hot value and the largest logit, and the
    largest logit itself, per scored object."""
    labels = one_hot_labels(spark, data_dir)
    scores = score_fixed_mlp(spark, data_dir)
    return labels.join(scores, "specobjid").select(
        "specobjid", argmax(F.col("onehot")).alias("label_argmax"),
        argmax(F.col("logits")).alias("pred_argmax"), F.array_max("logits").alias("pred_max"))


LOGITS_ARGMAX_SQL = f"""
WITH {VALIDATED_SQL}, {SCORED_SQL}, oh AS ({ONE_HOT_LABELS_SQL})
SELECT s.specobjid, CAST(list_position(oh.onehot, list_max(oh.onehot)) - 1 AS INTEGER) AS label_argmax,
       s.predicted AS pred_argmax, list_max(s.logits) AS pred_max
FROM scored s JOIN oh USING (specobjid)
"""


def accuracy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the fixed network per actual class and overall."""
    return metrics.accuracy_by_group(scored_rows(spark, data_dir), "cls", "actual", "predicted")


ACCURACY_BY_GROUP_SQL = f"""
WITH {VALIDATED_SQL}, {SCORED_SQL}
SELECT coalesce(cls, 'ALL') AS "group", CAST(count(*) AS BIGINT) AS n_rows,
       avg(CAST(predicted = actual AS DOUBLE)) AS accuracy
FROM scored GROUP BY ROLLUP (cls)
"""


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and summed cross-entropy of the fixed network's logits."""
    return metrics.cross_entropy_summary(scored_rows(spark, data_dir), "logits", "actual")


CROSS_ENTROPY_LOSS_SQL = f"""
WITH {VALIDATED_SQL}, {SCORED_SQL},
l AS (SELECT list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits)))))
             - logits[actual + 1] AS loss FROM scored)
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(loss) AS mean_loss, sum(loss) AS sum_loss FROM l
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (actual, predicted) class index, zeros included."""
    return metrics.confusion_matrix(scored_rows(spark, data_dir), "actual", "predicted", len(CLASSES))


CONFUSION_MATRIX_SQL = f"""
WITH {VALIDATED_SQL}, {SCORED_SQL}
SELECT CAST(a.i AS INTEGER) AS actual, CAST(p.i AS INTEGER) AS predicted,
       CAST(count(s.specobjid) AS BIGINT) AS n_rows
FROM range(3) a(i) CROSS JOIN range(3) p(i)
LEFT JOIN scored s ON s.actual = a.i AND s.predicted = p.i
GROUP BY a.i, p.i
"""


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored objects whose prediction differs from the actual class."""
    return scored_rows(spark, data_dir).filter(F.col("predicted") != F.col("actual")).select(
        "specobjid", "actual", "predicted")


MISCLASSIFIED_ROWS_SQL = f"""
WITH {VALIDATED_SQL}, {SCORED_SQL}
SELECT specobjid, CAST(actual AS INTEGER) AS actual, predicted FROM scored WHERE predicted <> actual
"""


def prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, actual class and prediction side by side, joined by key."""
    ok = ok_rows(spark, data_dir)
    features = ok.select("specobjid", *FEATURES)
    labels = ok.select("specobjid", F.col("cls").alias("actual"))
    predictions = score_rows(ok).select("specobjid", "predicted")
    return features.join(labels, "specobjid").join(predictions, "specobjid").select(
        "specobjid", "redshift", "actual", "predicted")


PREDICTION_ALIGNMENT_SQL = f"""
WITH {VALIDATED_SQL}, {SCORED_SQL}
SELECT v.specobjid, v.redshift, v.cls AS actual, s.predicted
FROM v JOIN scored s USING (specobjid) WHERE v.status = 'ok'
"""


def random_split_approx(spark: SparkSession, data_dir: str, fraction: float = 0.75, seed: int = 0) -> DataFrame:
    """A shuffle-free seeded split of the objects, about ``fraction`` train."""
    objects = read_table(spark, data_dir, "spectro_objects").select("specobjid").distinct()
    return split_approx(objects, "specobjid", fraction, seed)
