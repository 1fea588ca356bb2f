"""Column functions that hold few rows at a time.

Spark hands ten thousand rows at once to a Python function.  Where each becomes an
array of thousands of numbers, the results of a whole batch take gigabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def by_slices(returns: DataType, rows: int = 256) -> Callable:
    """Decorator: a pandas UDF of a function from Series to a Series, which is called with at
    most ``rows`` rows; each result leaves before the next is made."""
    def wrap(function: Callable[..., pd.Series]):
        def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                columns = columns if isinstance(columns, tuple) else (columns,)
                for start in range(0, len(columns[0]), rows):
                    yield function(*(column.iloc[start:start + rows] for column in columns))

        return F.pandas_udf(run, returns)
    return wrap


def by_arrow_slices(returns: DataType, rows: int = 16) -> Callable:
    """Like :func:`by_slices`, of a function from Arrow arrays to an Arrow array.  The rows of a
    batch stay as they came, so long texts are never all Python strings at once."""
    def wrap(function: Callable[..., pa.Array]):
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                columns = columns if isinstance(columns, tuple) else (columns,)
                for start in range(0, len(columns[0]), rows):
                    yield function(*(column.slice(start, rows) for column in columns))

        return F.arrow_udf(run, returns)
    return wrap
