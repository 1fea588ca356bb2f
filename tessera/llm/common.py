"""Building blocks shared by the corpus operators: tables written between
steps, gapless ranks, groups cut into bounded tiles, and connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tessera.session import work_dir

#: Rows ranked together in one window partition by :func:`gapless_rank`.
RANK_ROWS = 4096


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared working folder and read it back, so later
    steps neither repeat its work nor depend on the executors that did it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gapless_rank(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add column ``name``: a long from 0 without gaps within each group of
    ``keys``.  ``df`` should be cheap to read twice.

    A group is cut by a hash of its ``order`` columns into parts of a few
    thousand rows; each part is ranked by itself and starts where the parts
    before it end, so a group that holds most rows is still ranked by many
    tasks.  Rows that agree in all ``order`` columns are interchangeable."""
    parts = max(1, -(-df.count() // RANK_ROWS))
    cut = df.withColumn("rank_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*keys).orderBy("rank_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*keys, "rank_part").agg(F.count(F.lit(1)).alias("part_rows"))
              .withColumn("part_start", F.coalesce(F.sum("part_rows").over(before), F.lit(0)))
              .drop("part_rows"))
    within = Window.partitionBy(*keys, "rank_part").orderBy(*order)
    return (cut.withColumn("in_part", F.row_number().over(within))
            .join(starts, [*keys, "rank_part"])
            .withColumn(name, F.col("part_start") + F.col("in_part") - 1)
            .drop("rank_part", "in_part", "part_start"))


def pair_tiles(df: DataFrame, key: str, member: Column, slice_rows: int) -> DataFrame:
    """Lay out the rows of each group of ``key`` so that every two of them meet
    in some tile of at most about ``2 * slice_rows`` rows.

    Groups are cut into slices by a hash of ``member``; tile (a, b) holds the
    slices a and b.  Groups of one row are left out.  Adds ``own`` (the row's
    slice), ``tile_a`` and ``tile_b``.  The sizes are written first: joined to a
    table, and not to an aggregate, a large group can be split over tasks."""
    sizes = settle(df.groupBy(key).agg(F.count(F.lit(1)).alias("group_rows")).filter("group_rows > 1")
                   .select(key, F.ceil(F.col("group_rows") / slice_rows).cast("int").alias("slices")), "group-sizes")
    return (df.join(sizes, key)
            .withColumn("own", F.pmod(F.xxhash64(member), F.col("slices")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
            .withColumn("tile_a", F.least("own", "other"))
            .withColumn("tile_b", F.greatest("own", "other"))
            .drop("slices", "other"))


def packed(df: DataFrame, keys: list[str], rows: int, pack_rows: int):
    """Group many small tiles into packs of about ``pack_rows`` rows, so one
    call of a batch function serves hundreds of them.  ``rows`` is the number
    of rows of ``df``."""
    packs = max(1, -(-rows // pack_rows))
    return df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(packs)).alias("pack"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges (``a``, ``b``), both long.

    Returns ``node`` and ``root``, a label that exactly the nodes of one component
    share, for every node with an edge to another.  Each round points every node at
    its smallest neighbour and replaces nodes by a hash of what they point at, until
    no edge between different nodes is left.  The hash deals the order out anew, so
    that long chains, too, shrink by a share of their length in each round."""
    pairs = lambda df: df.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    left = settle(pairs(edges), "components-edges")
    rounds = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        up = settle(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("least"))
                    .select("node", F.xxhash64(F.least("node", "least")).alias("root")), "components-roots")
        rounds.append(up)
        left = settle(pairs(
            left.join(up.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(up.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))), "components-edges")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for up in rounds[1:]:
        found = (found.join(up.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return found


def smallest_member(rows: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id`` to ``rows``: the smallest ``id_col`` among the rows
    whose ``class_id`` is connected to the row's own by ``edges``.  Rows without
    a class are their own component."""
    own = F.xxhash64(F.lit("alone"), "class_id")
    classed = settle(rows.join(components(edges).withColumnRenamed("node", "class_id"), "class_id", "left")
                     .withColumn("root", F.when(F.col("class_id").isNotNull(), F.coalesce("root", own))), "classed-rows")
    least = settle(classed.filter("root is not null").groupBy("root").agg(F.min(id_col).alias("least_id")), "least-ids")
    return (classed.join(least, "root", "left")
            .withColumn("component_id", F.when(F.col("root").isNull(), F.col(id_col)).otherwise(F.col("least_id")))
            .drop("root", "least_id"))
