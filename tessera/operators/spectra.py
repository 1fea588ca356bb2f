"""Spectroscopic object preparation: class normalisation, validation and
the feature vector used by the spectra classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = ("GALAXY", "QSO", "STAR")
FEATURES = ("ra", "dec", "mag_u", "mag_g", "mag_r", "mag_i", "redshift")
MAGNITUDES = ("mag_u", "mag_g", "mag_r", "mag_i")
SENTINEL = -9999.0

# Positions of the used columns in a spectroscopic export: the key, the seven
# features and the class.
KEY_POSITION = 0
FEATURE_POSITIONS = tuple(range(2, 9))
CLASS_POSITION = 9


def by_position(raw: DataFrame) -> DataFrame:
    """Select key, features and class by their positions in the export and
    give them their names."""
    cols = raw.columns
    picked = [F.col(cols[KEY_POSITION]).alias("specobjid")]
    picked += [F.col(cols[p]).alias(name) for p, name in zip(FEATURE_POSITIONS, FEATURES)]
    picked.append(F.col(cols[CLASS_POSITION]).alias("class"))
    return raw.select(*picked)


def normalized_class(col) -> F.Column:
    """Class with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def feature_problem() -> F.Column:
    """``missing_feature`` or ``sentinel`` for rows that no network can score, else null."""
    missing = F.lit(False)
    for name in FEATURES:
        missing = missing | F.col(name).isNull() | F.isnan(F.col(name))
    sentinel = F.lit(False)
    for name in MAGNITUDES:
        sentinel = sentinel | (F.col(name) == F.lit(SENTINEL))
    return F.when(missing, F.lit("missing_feature")).when(sentinel, F.lit("sentinel"))


def validate(raw: DataFrame) -> DataFrame:
    """One row per specobjid with its normalised class, its features and a
    status: the first failing check of ``no_class``, ``missing_feature`` and
    ``sentinel``, else ``ok``.  Rows sharing a specobjid are exact copies,
    so a hash distinct keeps one per key."""
    rows = by_position(raw).distinct()
    cls = normalized_class(F.col("class"))
    status = (F.when(cls.isNull() | ~cls.isin(*CLASSES), F.lit("no_class"))
              .otherwise(F.coalesce(feature_problem(), F.lit("ok"))))
    return rows.select("specobjid", cls.alias("cls"), status.alias("status"), *FEATURES)


def class_index(cls) -> F.Column:
    """GALAXY 0, QSO 1, STAR 2, in sorted class order."""
    expr = None
    for i, name in enumerate(CLASSES):
        expr = F.when(cls == name, F.lit(i)) if expr is None else expr.when(cls == name, F.lit(i))
    return expr.cast("int")
