"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema avoids inference, fails fast when an export
changes shape, and lets Catalyst prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VOTE_FRACTIONS = [
    "smooth_frac", "features_frac", "edgeon_frac", "bar_frac", "spiral_frac",
    "arms_tight_frac", "arms_1_frac", "arms_2_frac", "arms_3_frac", "arms_4_frac",
    "arms_more_frac", "merger_frac", "bar_frac_debiased", "merger_frac_debiased",
]

SCHEMAS: dict[str, T.StructType] = {
    "galaxy_catalog": _schema(
        ("objid", _L), ("ra", _D), ("dec", _D), ("rastring", _S), ("decstring", _S),
        ("sample", _S), ("gz2_class", _S), ("total_classifications", _I), ("total_votes", _I),
        *[(name, _D) for name in VOTE_FRACTIONS],
    ),
    "asset_map": _schema(("objid", _L), ("sample", _S), ("asset_id", _L)),
    "galaxy_images": _schema(
        ("path", _S), ("modification_time", T.TimestampType()), ("length", _L),
        ("height", _I), ("width", _I), ("n_channels", _I), ("mode", _I), ("data", T.BinaryType()),
    ),
    "spectro_objects": _schema(
        ("specobjid", _L), ("plate_fiber", _S), ("ra", _D), ("dec", _D), ("mag_u", _D),
        ("mag_g", _D), ("mag_r", _D), ("mag_i", _D), ("redshift", _D), ("class", _S),
        ("subclass", _S), ("z_err", _D), ("zwarning", _I),
    ),
    "housing_blocks": _schema(
        ("block_id", _L), ("med_inc", _D), ("house_age", _D), ("ave_rooms", _D),
        ("ave_bedrms", _D), ("population", _D), ("ave_occup", _D), ("latitude", _D),
        ("longitude", _D), ("med_house_value", _D),
    ),
    "digit_images": _schema(("image_id", _L), ("split", _S), ("label", _I), ("pixels", T.BinaryType())),
    "photo_images": _schema(("image_id", _L), ("split", _S), ("label", _I), ("pixels", T.BinaryType())),
    "corpus_texts": _schema(("text_id", _L), ("path", _S), ("body", _S)),
    "train_runs": _schema(
        ("run_id", _L), ("sweep_id", _L), ("experiment", _S), ("learning_rate", _D),
        ("batch_size", _I), ("latent_dim", _I), ("max_epochs", _I), ("train_fraction", _D),
        ("started_at", T.TimestampType()),
    ),
    "batch_log": _schema(
        ("run_id", _L), ("shard", _I), ("epoch", _I), ("split", _S), ("batch_id", _I),
        ("attempt", _I), ("n_rows", _I), ("loss", _D), ("accuracy", _D),
        ("logged_at", T.TimestampType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
