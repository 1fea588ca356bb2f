"""Distributed model computation on Spark.

Rows never leave the executors.  Each task streams its partition through the
network in Arrow batches and emits parameter-sized partial results (gradient
sums, or locally trained weights), cut into chunks of at most ``CHUNK``
values.  The partials are summed on executors in levels, grouped by
(parameter, chunk), so the driver receives exactly one model's worth of
numbers however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.models import nn
from tessera.session import ship_package

CHUNK = 1 << 20
# Partial results travel as raw float64 bytes: no per-element Python objects.
PARTIAL_SCHEMA = "name string, chunk int, values binary"


def decode_inputs(col: pd.Series, kind: str, shape) -> np.ndarray:
    """Stack one Arrow batch of inputs: ``array`` columns as given, ``bytes``
    columns as byte / 255."""
    if len(col) == 0:
        return np.zeros((0, *shape))
    if kind == "bytes":
        raw = np.frombuffer(b"".join(col.tolist()), dtype=np.uint8)
        return (raw.astype(np.float64) / 255.0).reshape(len(col), *shape)
    return np.stack([np.asarray(v, dtype=np.float64) for v in col]).reshape(len(col), *shape)


def slices(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time: as floating-point numbers a whole batch of images takes gigabytes."""
    for pdf in batches:
        for start in range(0, len(pdf), rows):
            yield pdf.iloc[start:start + rows]


def chunks(name: str, values: np.ndarray) -> Iterator[tuple[str, int, np.ndarray]]:
    flat = np.asarray(values, dtype=np.float64).reshape(-1)
    for i in range(0, max(flat.size, 1), CHUNK):
        yield name, i // CHUNK, flat[i:i + CHUNK]


def partials_frame(items: list[tuple[str, int, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({"name": [n for n, _, _ in items], "chunk": [c for _, c, _ in items],
                         "values": [np.asarray(v, dtype=np.float64).tobytes() for _, _, v in items]})


def _values(raw) -> np.ndarray:
    return np.frombuffer(bytes(raw), dtype=np.float64)


def _sum_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("part")  # always the same order of additions
    total = np.zeros(len(_values(pdf["values"].iloc[0])))
    for raw in pdf["values"]:
        total += _values(raw)
    return pd.DataFrame({"name": [pdf["name"].iloc[0]], "chunk": [int(pdf["chunk"].iloc[0])],
                         "values": [total.tobytes()], "part": [int(pdf["part"].iloc[0]) // FAN_IN]})


# Copies of one array that a task sums at once.
FAN_IN = 16
# Bytes of partial results that the driver sums itself.
DRIVER_BYTES = 32 << 20


def reduce_partials(partials: DataFrame, partitions: int | None = None, n_values: int | None = None) -> dict[str, np.ndarray]:
    """Sum partial arrays by (name, chunk) and return the totals, reassembled
    per name, on the driver.

    The executors sum in levels, ``FAN_IN`` partitions at a time, so neither a
    task nor the driver ever holds a copy of the arrays for each partition.  Where
    ``partitions`` times ``n_values``, the most numbers that one of them emits, are few, the
    driver adds them up by itself."""
    left = partitions or partials.rdd.getNumPartitions()
    summed = partials.withColumn("part", F.spark_partition_id().cast("bigint"))
    few = n_values is not None and 8 * left * n_values <= DRIVER_BYTES
    while not few:
        summed = summed.groupBy("name", "chunk", F.floor(F.col("part") / FAN_IN)).applyInPandas(
            _sum_group, f"{PARTIAL_SCHEMA}, part bigint")
        left = -(-left // FAN_IN)
        few = left <= 1
    totals: dict[tuple[str, int], np.ndarray] = {}
    for r in sorted(summed.collect(), key=lambda r: r["part"]):
        key, values = (r["name"], r["chunk"]), _values(r["values"])
        totals[key] = totals[key] + values if key in totals else values
    parts: dict[str, list[np.ndarray]] = {}
    for (name, _), values in sorted(totals.items()):
        parts.setdefault(name, []).append(values)
    return {name: np.concatenate(values) for name, values in parts.items()}


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInPandas(fn, PARTIAL_SCHEMA)


def mean_input(df: DataFrame, x_col: str, input_shape, x_kind: str = "array") -> np.ndarray:
    """The mean of all rows' inputs; zeros without rows."""
    shape = tuple(input_shape)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(shape), 0
        for pdf in slices(batches):
            total, n = total + decode_inputs(pdf[x_col], x_kind, shape).sum(axis=0), n + len(pdf)
        yield partials_frame(list(chunks("total", np.append(total, n))))

    total = reduce_partials(map_partitions(df.select(x_col), add)).get("total", np.zeros(np.prod(shape) + 1))
    return (total[:-1] / max(total[-1], 1)).reshape(shape)


def gradient_sums(df: DataFrame, x_col: str, y_col: str, spec: list[dict], params: dict[str, np.ndarray],
                  input_shape, loss: str = "ce", x_kind: str = "array") -> tuple[dict[str, np.ndarray], float, int]:
    """Full-batch gradient of the summed loss over all rows, the summed loss
    and the row count.  Independent of partitioning up to rounding."""
    spark = df.sparkSession
    model = spark.sparkContext.broadcast({"spec": spec, "params": params})
    shape = tuple(input_shape)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = model.value
        acc = {k: np.zeros_like(v, dtype=np.float64) for k, v in m["params"].items()}
        loss_sum, n = 0.0, 0
        for pdf in slices(batches):
            x = decode_inputs(pdf[x_col], x_kind, shape)
            out, caches, _ = nn.forward(m["spec"], m["params"], x, keep=True)
            if loss == "ce":
                per_row, grad = nn.cross_entropy(out, pdf[y_col].to_numpy().astype(np.int64))
            else:
                target = decode_inputs(pdf[y_col], "array", out.shape[1:])
                per_row, grad = nn.squared_error(out, target)
            for k, g in nn.backward(m["spec"], m["params"], caches, grad).items():
                acc[k] += g
            loss_sum += float(per_row.sum())
            n += len(pdf)
        items = [c for k, v in acc.items() for c in chunks(k, v)]
        items.append(("__loss", 0, np.array([loss_sum, float(n)])))
        yield partials_frame(items)

    totals = reduce_partials(map_partitions(df.select(x_col, y_col), per_partition))
    loss_sum, n = totals.pop("__loss")
    grads = {k: totals[k].reshape(v.shape) for k, v in params.items()}
    return grads, float(loss_sum), int(n)


def loss_sum(df: DataFrame, x_col: str, y_col: str, spec, params, input_shape, loss: str = "ce",
             x_kind: str = "array") -> tuple[float, int]:
    """Summed loss and row count at the given parameters."""
    _, total, n = gradient_sums(df, x_col, y_col, spec, params, input_shape, loss, x_kind)
    return total, n
