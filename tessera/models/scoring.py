"""Batch scoring: run a network over a DataFrame column in Arrow batches.

The model (spec and parameter arrays) is broadcast once; its size is the
model's, not the data's.  Rows stream through NumPy a few hundred at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.slices import by_slices
from tessera.models import nn
from tessera.models.distributed import decode_inputs
from tessera.session import ship_package


def network_column(df: DataFrame, inputs: Column, spec: list[dict], params: dict[str, np.ndarray],
                   input_shape: Sequence[int], input_kind: str = "array") -> Column:
    """A column holding the network's flattened output for each row's input
    (``input_shape`` without the batch axis).  ``input_kind`` is ``array``
    for numeric arrays or ``bytes`` for pixel bytes scaled to byte / 255."""
    spark = df.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast({"spec": spec, "params": params})
    shape = tuple(input_shape)

    @by_slices(T.ArrayType(T.DoubleType()))
    def run(col: pd.Series) -> pd.Series:
        m = model.value
        x = decode_inputs(col, input_kind, shape)
        out, _, _ = nn.forward(m["spec"], m["params"], x)
        return pd.Series(list(out.reshape(len(out), -1).astype(np.float64)))

    return run(inputs)


def argmax(values: Column) -> Column:
    """Zero-based position of the largest element, the first on ties; NaN
    counts as larger than any number."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def cross_entropy(logits: Column, target: Column) -> Column:
    """log(sum_k exp(z_k)) - z_y, computed stably as m + log(sum exp(z - m))."""
    m = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, z: acc + F.exp(z - m))
    return m + F.log(total) - F.get(logits, target)
