"""Ordering operators: global rank, per-class caps, splits, batches and slices.

None of these runs an unpartitioned window over the data.  A global rank is
computed by dealing the rows into consecutive ranges of the order, numbering
the rows of each range, and adding offsets from a table with one row per
range.  A per-class cap ranks inside salted
sub-groups first, so a class holding a third of all rows is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir
from tessera.sinks.tables import write_table

#: Bits of a hash that one count tells apart, and rounds of a shuffle of positions.
RANGE_BITS, SHUFFLE_ROUNDS = 12, 16
#: The bits of ``monotonically_increasing_id`` that number the rows of a partition.
ROW_BITS = (1 << 33) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_rank(df: DataFrame, order_by, rank_col: str = "position",
                total_col: str | None = None, ranges: int | None = None) -> DataFrame:
    """Append the zero-based position of each row in the total order
    ``order_by`` (unique and non-null, e.g. ending with the key).

    The rows are dealt into ``ranges`` consecutive ranges of the order (by
    default as many as the session has shuffle partitions), sorted, and
    written once to the shared working folder with their positions in their
    range.  These are shifted by the row count of all earlier ranges, from a
    stored table with one row per range, so however often the result is read,
    nothing is ranked again.  It depends only on the data, never on where the
    ranges begin.

    The result is spread over tasks by position.  A filter on it runs before
    that, so only the rows of a slice move, which would otherwise lie in a few
    files."""
    spark, order = df.sparkSession, _cols(order_by)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS))
    ranged = (df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
              .withColumn("__gr_range", F.spark_partition_id()).withColumn("__gr_local", within))
    path = work_dir(spark, "global_rank")
    laid = write_table(ranged, f"{path}/rows")
    counts = laid.groupBy("__gr_range").agg(F.count(F.lit(1)).alias("__gr_n"))
    before = Window.orderBy("__gr_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__gr_range", F.coalesce(F.sum("__gr_n").over(before), F.lit(0)).alias("__gr_offset"),
                            F.sum("__gr_n").over(Window.partitionBy()).alias("__gr_total"))
    offsets = write_table(offsets, f"{path}/offsets")
    out = laid.join(F.broadcast(offsets), "__gr_range")
    out = out.withColumn(rank_col, (F.col("__gr_offset") + F.col("__gr_local")).cast("bigint"))
    if total_col:
        out = out.withColumn(total_col, F.col("__gr_total").cast("bigint"))
    return out.drop("__gr_range", "__gr_local", "__gr_offset", "__gr_total").repartition(rank_col)


def cap_per_class(df: DataFrame, class_cols, order_by, n: int, rank_col: str = "rank",
                  salt_buckets: int = 64) -> DataFrame:
    """Keep the first ``n`` rows of each class by ``order_by`` (a unique
    order), with their one-based rank.

    Stage one ranks inside (class, salt) groups and keeps the top ``n`` of
    each, which is exact because the overall top ``n`` of a class is inside
    the union of its groups' top ``n``.  Stage two ranks at most
    ``salt_buckets * n`` rows per class."""
    classes = _cols(class_cols if isinstance(class_cols, (list, tuple)) else [class_cols])
    order = _cols(order_by)
    salt = F.pmod(F.xxhash64(*order), F.lit(salt_buckets))
    w_salted = Window.partitionBy(*classes, F.col("_salt")).orderBy(*order)
    stage1 = (df.withColumn("_salt", salt)
              .withColumn("_r1", F.row_number().over(w_salted))
              .filter(F.col("_r1") <= n)
              .drop("_r1", "_salt"))
    w_class = Window.partitionBy(*classes).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w_class)).filter(F.col(rank_col) <= n)


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of ``(seed, cols)`` that depends only on the values."""
    return F.xxhash64(F.lit(int(seed)), *_cols(cols))


def seeded_uniform(seed: int, *cols) -> Column:
    """A number in [0, 1) from ``(seed, cols)`` alone."""
    return F.pmod(seeded_hash(seed, *cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


def train_count(fraction: float, total: Column) -> Column:
    """floor(f * N) with the product in double precision (0.7 * 90 gives 62)."""
    return F.floor(F.lit(float(fraction)) * total.cast("double")).cast("bigint")


def first_by_hash(df: DataFrame, hash_col: str, key: str, fraction: float) -> Column:
    """A condition that exactly floor(f * N) rows of ``df`` meet, those with the lowest
    (``hash_col``, ``key``); keys are unique.

    The range of hashes in which the last of them lies is found by counting ever finer
    ranges, ``2 ** RANGE_BITS`` at a time, so the rows are neither sorted nor moved."""
    rows, shift, left, inside = df.select(hash_col, key), 64 - RANGE_BITS, None, F.lit(True)
    while True:
        part = F.shiftright(hash_col, shift)
        counts = dict(map(tuple, rows.filter(inside).groupBy(part).count().collect()))
        if left is None:
            left = int(fraction * float(sum(counts.values())))
        for start in sorted(counts):
            if left < counts[start]:
                break
            left -= counts[start]
        else:
            return F.lit(True)
        inside = part == start
        if shift == 0 or counts[start] <= 1 << RANGE_BITS:
            cut = rows.filter(inside).orderBy(hash_col, key).offset(left).first()
            return (F.col(hash_col) < cut[0]) | ((F.col(hash_col) == cut[0]) & (F.col(key) < cut[1]))
        shift = max(0, shift - RANGE_BITS)


def random_split(df: DataFrame, key: str, fraction: float = 0.7, seed: int = 0,
                 train: str = "train", rest: str = "valid", split_col: str = "split") -> DataFrame:
    """Exact seeded split: exactly floor(f * N) rows get ``train``.

    They are the first by a seeded hash of the key (ties by key), so the
    assignment does not depend on partitioning."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    return (hashed.withColumn(split_col, F.when(first_by_hash(hashed, "_h", key, fraction), F.lit(train)).otherwise(F.lit(rest)))
            .drop("_h"))


def random_split_approx(df: DataFrame, key: str, fraction: float = 0.75, seed: int = 0,
                        train: str = "train", rest: str = "test", split_col: str = "split") -> DataFrame:
    """Split without a shuffle: each row trains with probability ``fraction``,
    decided by a seeded hash of its key alone."""
    return df.withColumn(split_col, F.when(seeded_uniform(seed, key) < float(fraction), F.lit(train))
                         .otherwise(F.lit(rest)))


def ordered_split(df: DataFrame, order_by, fraction: float = 0.8, train: str = "train",
                  rest: str = "test", split_col: str = "split") -> DataFrame:
    """The first floor(f * N) rows in an explicit, unique order train."""
    ranked = global_rank(df, order_by, "_pos", total_col="_total")
    return (ranked.withColumn(split_col, F.when(F.col("_pos") < train_count(fraction, F.col("_total")), F.lit(train))
                              .otherwise(F.lit(rest)))
            .drop("_pos", "_total"))


def ordered_batches(df: DataFrame, order_by, size: int = 32, drop_last: bool = False,
                    position_col: str = "position", batch_col: str = "batch_id") -> DataFrame:
    """Consecutive batches of ``size`` rows in an explicit order; with
    ``drop_last`` a short final batch is left out."""
    ranked = global_rank(df, order_by, position_col, total_col="_total")
    out = ranked.withColumn(batch_col, F.floor(F.col(position_col) / F.lit(size)).cast("bigint"))
    if drop_last:
        full = F.floor(F.col("_total") / F.lit(size)) * F.lit(size)
        out = out.filter(F.col(position_col) < full)
    return out.drop("_total")


def shuffled_position(position: Column, total: Column, *seeds) -> Column:
    """Where a permutation of 0 to ``total - 1``, chosen by ``seeds``, puts ``position``.

    It is a swap-or-not shuffle (Hoang, Morris and Rogaway 2012): each round pairs the
    positions up by a random sum and swaps a random half of the pairs, so every position
    finds its new place by arithmetic alone."""
    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*_cols(seeds), turn), total) - x, total)
        heads = F.xxhash64(*_cols(seeds), turn, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(heads, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), position, swap_or_not)


def shuffled_batches(df: DataFrame, key: str, size: int = 100, seed: int = 0, epochs: int = 3,
                     epoch_col: str = "epoch", batch_col: str = "batch_id") -> DataFrame:
    """Assign every row to one batch of ``size`` per epoch, in a new seeded order each
    epoch; only the last batch can be short.

    The rows are ranked once, by a seeded hash of the key.  Each epoch permutes those
    positions, which needs no further sort."""
    ranked = global_rank(df.withColumn("_h", seeded_hash(seed, key)), ["_h", key], "_pos", total_col="_total")
    rows = ranked.withColumn(epoch_col, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    position = shuffled_position(F.col("_pos"), F.col("_total"), F.lit(seed), F.col(epoch_col))
    return rows.withColumn(batch_col, F.floor(position / F.lit(size)).cast("bigint")).drop("_h", "_pos", "_total")


def take_rows(df: DataFrame, order_by, n: int = 5, offset: int = 0) -> DataFrame:
    """Rows at positions ``offset .. offset + n - 1`` of an explicit order.
    Planned as a per-partition top-k and a final merge."""
    return df.orderBy(*_cols(order_by)).offset(offset).limit(n)
