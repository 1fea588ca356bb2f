"""Near-duplicate search among embeddings by cross-polytope hashing.

A vector is spun by fast pseudo-random rotations (signs and Hadamard transforms)
and named after the axis it then lies closest to (A. Andoni et al.: Practical and
Optimal LSH for Angular Distance, 2015).  Vectors meet in the buckets of several
such hashes, and each also visits its next-best buckets.  Every meeting is
verified by the exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import packed, pair_tiles, settle, smallest_member
from tessera.session import ship_package

#: Hash tables, rotations that make up one table's bucket, and rotations' rounds.
TABLES, HASHES, ROUNDS = 6, 2, 3
#: Vectors in a slice of a large bucket, and in a pack of small tiles.
SLICE_VECTORS, PACK_VECTORS = 128, 4000
#: Most vectors in a tile that is verified together with others.
SMALL_TILE = 32


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def buckets(x: np.ndarray, seed: int = 5) -> np.ndarray:
    """For each row of ``x`` its buckets, ``1 + HASHES`` for each table: the nearest
    axes of all rotations, and those with one axis replaced by the runner-up."""
    rng, rows = np.random.default_rng(seed), np.arange(len(x))
    size = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    out = np.empty((len(x), TABLES, 1 + HASHES), np.int64)
    for table in range(TABLES):
        axes = np.empty((len(x), HASHES, 2), np.int64)
        for k in range(HASHES):
            spun = x
            for _ in range(ROUNDS):
                spun = hadamard(spun * rng.choice([-1.0, 1.0], size))
            near = np.argpartition(-np.abs(spun), 1, 1)[:, :2]
            height = np.take_along_axis(spun, near, 1)
            swap = np.abs(height[:, 1]) > np.abs(height[:, 0])
            near[swap], height[swap] = near[swap, ::-1], height[swap, ::-1]
            axes[:, k] = 2 * near + (height < 0)
        for probe in range(1 + HASHES):
            code = np.full(len(x), table)
            for k in range(HASHES):
                code = code * 2 * size + axes[rows, k, int(probe == k + 1)]
            out[:, table, probe] = code
    return out.reshape(len(x), -1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def close_pairs(x: np.ndarray, tile: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``x`` whose cosine reaches ``least``: of all rows, or of those with
    the same number in ``tile``, which is sorted."""
    if tile is None:
        return np.nonzero(np.triu(x @ x.T >= least, 1))
    rows, found = np.arange(len(x)), [np.zeros((2, 0), np.int64)]
    for apart in range(1, len(x)):
        rows = rows[:np.searchsorted(rows, len(x) - apart)]
        rows = rows[tile[rows] == tile[rows + apart]]
        if not len(rows):
            break
        close = rows[np.einsum("ij,ij->i", x[rows], x[rows + apart]) >= least]
        found.append(np.stack([close, close + apart]))
    a, b = np.concatenate(found, 1)
    return a, b


def verify_tile(rows: pd.DataFrame, least: float, tile: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows whose cosine reaches ``least`` and that meet here first.  The rows are
    one tile, or several small ones with their sorted numbers in ``tile``.

    Returns for each row the copies it is linked with and the smallest row that links
    lead to (itself included), and the rows for which that is another one.  A pair that
    shares several buckets counts in the smallest of them, and a pair within one slice
    in that slice's own tile."""
    own, copies, bucket = (rows[c].to_numpy() for c in ("own", "copies", "bucket"))
    a, b = close_pairs(_matrix(rows["unit"]), tile, least)
    meet = (rows["tile_a"] == rows["tile_b"]).to_numpy()[a] | (own[a] != own[b])
    a, b = a[meet], b[meet]
    codes, first = np.array(rows["codes"].tolist()), np.ones(len(a), bool)
    for k in range(codes.shape[1]):
        earlier = np.flatnonzero(codes[a, k] < bucket[a])
        first[earlier] &= ~(codes[a[earlier], k][:, None] == codes[b[earlier]]).any(1)
    linked = np.bincount(a[first], copies[b[first]], len(rows)) + np.bincount(b[first], copies[a[first]], len(rows))
    least_row, before = np.arange(len(rows)), None
    while not np.array_equal(least_row, before):
        before = least_row.copy()
        np.minimum.at(least_row, a, before[b])
        np.minimum.at(least_row, b, before[a])
        least_row = least_row[least_row]
    return linked.astype(np.int64), least_row, np.flatnonzero(least_row < np.arange(len(rows)))


def verify_pack(pack: pd.DataFrame, least: float) -> pd.DataFrame:
    """The links within the tiles of ``pack``: the classes ``a`` with the number of rows
    ``linked`` here, and the class ``b`` that links lead to.

    Nearly all tiles hold a few vectors, where a call for each would take far longer than
    its cosines, so the small ones are verified together."""
    tile = pack.groupby(["group", "bucket", "tile_a", "tile_b"], sort=False).ngroup().to_numpy()
    size = np.bincount(tile, minlength=1)[tile]
    alone = np.where(size > SMALL_TILE, tile, -1)
    found = [pd.DataFrame({"a": [], "b": [], "linked": []}, dtype=np.int64)]
    order = np.argsort(tile, kind="stable")
    pack, tile, alone, size = pack.iloc[order], tile[order], alone[order], size[order]
    for (large, _), at in pack.groupby([alone, pack["unit"].map(len).to_numpy()]).indices.items():
        at = at[size[at] > 1]
        if len(at):
            rows = pack.iloc[at]
            linked, least_row, joined = verify_tile(rows, least, tile[at] if large < 0 else None)
            kept, ids = np.union1d(np.flatnonzero(linked), joined), rows["class_id"].to_numpy()
            found.append(pd.DataFrame({"a": ids[kept], "b": ids[least_row[kept]], "linked": linked[kept]}))
    return pd.concat(found)


def near_duplicates(df: DataFrame, key: str, vector: str, label: str, least: float = 0.93) -> DataFrame:
    """Link vectors of equal, non-null ``label`` whose cosine is at least ``least``.

    Returns for each row ``key``, ``n_links`` (other rows linked directly) and
    ``component_id``, the smallest key that links lead to.  Vectors that are null
    or zero or hold null, NaN or infinite components, and rows without a label,
    link with nothing.  Equal vectors are compared once.  Vectors of different
    lengths never meet."""
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("vec"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    sound = F.col("label").isNotNull() & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) \
        & F.exists("v", lambda c: c != 0)
    classed = settle(rows.withColumn("class_id", F.when(sound, F.xxhash64("label", "v"))), "vectors")
    distinct = (classed.filter("class_id is not null").groupBy("class_id")
                .agg(F.first("v").alias("v"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies")))

    def place(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["v"].map(len)):
                x = np.array(part["v"].tolist())
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield part[["class_id", "group", "copies"]].assign(unit=[r.tobytes() for r in x], codes=list(buckets(x)))

    placed = settle(distinct.select("class_id", "copies", "v", F.xxhash64("label", F.size("v")).alias("group"))
                    .mapInPandas(place, "class_id long, group long, copies long, unit binary, codes array<long>"), "hashed-vectors")
    meeting = (placed.withColumn("bucket", F.explode(F.array_distinct("codes")))
               .withColumn("place", F.xxhash64("group", "bucket")))

    tiles = pair_tiles(meeting, "place", F.col("class_id"), SLICE_VECTORS)
    links = settle(packed(tiles, ["place", "tile_a", "tile_b"], placed.count() * TABLES, PACK_VECTORS)
                   .applyInPandas(lambda pack: verify_pack(pack, least), "a long, b long, linked long"), "vector-links")
    degree = (links.groupBy(F.col("a").alias("class_id")).agg(F.sum("linked").alias("others"))
              .join(placed.select("class_id", "copies"), "class_id", "right")
              .select("class_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (smallest_member(classed.select("vec", "class_id"), links.select("a", "b"), "vec")
            .join(degree, "class_id", "left")
            .select(F.col("vec").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id"))
