"""Properties of the relational operators on small rows built here,
including the awkward cases: flags, ties, skewed classes, short batches."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import metrics
from tessera.operators.ranking import (cap_per_class, first_by_hash, global_rank, ordered_batches, random_split,
                                       random_split_approx, shuffled_batches, shuffled_position)
from tessera.models.scoring import argmax


@pytest.mark.parametrize("partitions", [1, 7])
def test_global_rank_matches_sorting(spark, partitions):
    rows = spark.range(0, 500).select((F.col("id") * 7919 % 1009).alias("k"), F.col("id")).repartition(partitions)
    ranked = global_rank(rows, ["k", "id"], "pos")
    got = sorted((r.pos, r.k, r.id) for r in ranked.collect())
    want = [(i, k, x) for i, (k, x) in enumerate(sorted((r.k, r.id) for r in rows.collect()))]
    assert got == want


def test_global_rank_of_few_rows_and_none(spark):
    rows = spark.range(0, 50).select((F.col("id") * 17 % 50).alias("k"))
    assert global_rank(rows.limit(0), ["k"], "pos", total_col="n").count() == 0
    assert sorted((r.pos, r.n) for r in global_rank(rows.limit(3), ["k"], "pos", total_col="n").collect()) == [(i, 3) for i in range(3)]
    assert sorted((r.pos, r.k) for r in global_rank(rows, ["k"], "pos", total_col="n").collect()) == \
        [(i, i) for i in range(50)]


def test_global_rank_puts_nulls_first_and_keeps_repeated_rows(spark):
    rows = spark.createDataFrame([(2, "b"), (None, "x"), (1, None), (2, "b"), (None, None), (1, "a")], "k int, v string")
    got = [tuple(r) for r in global_rank(rows, ["k", "v"], "pos", total_col="n").orderBy("pos").collect()]
    assert got == [(None, None, 0, 6), (None, "x", 1, 6), (1, None, 2, 6), (1, "a", 3, 6), (2, "b", 4, 6), (2, "b", 5, 6)]


def test_slices_of_a_global_rank_neither_rank_again_nor_move_other_rows(spark):
    ranked = global_rank(spark.range(0, 500), ["id"], "pos", total_col="n")
    part = ranked.filter(F.floor(F.col("pos") * 5 / F.col("n")) == 3)
    plan = part._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan
    assert plan.index("RepartitionByExpression") < plan.index("FLOOR")
    assert sorted(r.id for r in part.collect()) == list(range(300, 400))


def test_cap_per_class_with_a_hot_class(spark):
    hot = [(0, i) for i in range(300)]  # one class holds most rows
    rest = [(c, 1000 + c * 10 + i) for c in range(1, 4) for i in range(c * 3)]
    rows = spark.createDataFrame(hot + rest, "label int, image_id long").repartition(5)
    got = {(r.label, r.rank, r.image_id) for r in cap_per_class(rows, ["label"], ["image_id"], 5).collect()}
    want = set()
    for label in range(4):
        ids = sorted(i for lab, i in hot + rest if lab == label)[:5]
        want |= {(label, k + 1, i) for k, i in enumerate(ids)}
    assert got == want


def test_random_split_counts_and_stability(spark):
    rows = spark.range(90).withColumnRenamed("id", "block_id")
    a = {r.block_id: r.split for r in random_split(rows, "block_id", 0.7, seed=3).collect()}
    b = {r.block_id: r.split for r in random_split(rows.repartition(4), "block_id", 0.7, seed=3).collect()}
    c = {r.block_id: r.split for r in random_split(rows, "block_id", 0.7, seed=4).collect()}
    assert sum(v == "train" for v in a.values()) == 62
    assert a == b and a != c and len(a) == 90


def test_approximate_split_is_within_bounds(spark):
    n, f = 4000, 0.75
    rows = spark.range(n).withColumnRenamed("id", "k")
    share = random_split_approx(rows, "k", f, seed=1).filter("split = 'train'").count() / n
    assert abs(share - f) <= 4 * math.sqrt(f * (1 - f) / n) + 1 / n


def test_ordered_batches_keep_or_drop_the_short_batch(spark):
    rows = spark.range(105).withColumnRenamed("id", "image_id")
    kept = ordered_batches(rows, ["image_id"], 10)
    dropped = ordered_batches(rows, ["image_id"], 10, drop_last=True)
    assert kept.select("batch_id").distinct().count() == 11
    assert dropped.select("batch_id").distinct().count() == 10 and dropped.count() == 100


def test_shuffled_batches_cover_every_row_once_per_epoch(spark):
    rows = spark.range(237).withColumnRenamed("id", "image_id")
    out = shuffled_batches(rows, "image_id", size=10, seed=5, epochs=2).collect()
    for epoch in (0, 1):
        ids = [r.image_id for r in out if r.epoch == epoch]
        assert sorted(ids) == list(range(237))
        sizes = {}
        for r in out:
            if r.epoch == epoch:
                sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
        assert sorted(sizes) == list(range(len(sizes)))
        assert sizes.pop(23) == 7 and set(sizes.values()) == {10}
    order0 = [r.image_id for r in sorted(out, key=lambda r: (r.batch_id, r.image_id)) if r.epoch == 0]
    order1 = [r.image_id for r in sorted(out, key=lambda r: (r.batch_id, r.image_id)) if r.epoch == 1]
    assert order0 != order1


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_positions_are_permuted_anew_for_each_seed(spark, n):
    rows = spark.range(n).select("id", F.lit(n).cast("bigint").alias("n"))
    orders = [[r.p for r in rows.orderBy("id").select(shuffled_position(F.col("id"), F.col("n"), F.lit(k)).alias("p")).collect()] for k in range(2)]
    assert all(sorted(order) == list(range(n)) for order in orders)
    if n == 1000:
        moved = np.abs(np.array(orders[0]) - np.arange(n))
        assert orders[0] != orders[1] and 250 < moved.mean() < 420  # a third of n for a random order


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.7, 1.0])
def test_first_by_hash_counts_exactly(spark, fraction):
    for n, spread in ((0, 1), (90, 1), (20000, 7), (20000, 20000)):  # few hashes: many ties that keys decide
        rows = spark.range(n).select("id", (F.xxhash64(F.col("id") % spread)).alias("h"))
        want = sorted((r.h, r.id) for r in rows.collect())[:int(fraction * n)]
        assert sorted((r.h, r.id) for r in rows.filter(first_by_hash(rows, "h", "id", fraction)).collect()) == want


def test_argmax_ties_and_cross_entropy_extremes(spark):
    rows = spark.createDataFrame([([1.0, 3.0, 3.0], 1), ([1000.0, -1000.0, 0.0], 1), ([0.0, 0.0, 0.0], 0)],
                                 "logits array<double>, y int")
    got = rows.select(argmax(F.col("logits")).alias("p")).collect()
    assert [r.p for r in got] == [1, 0, 0]
    ce = metrics.cross_entropy_summary(rows, "logits", "y").first()
    first = math.log(math.exp(1.0) + 2 * math.exp(3.0)) - 3.0
    assert ce.n_rows == 3
    assert ce.sum_loss == pytest.approx(first + 2000.0 + math.log(3.0), rel=1e-12)


def test_confusion_matrix_keeps_zero_cells(spark):
    scored = spark.createDataFrame([(0, 0), (0, 2), (2, 2)], "actual int, predicted int")
    cells = {(r.actual, r.predicted): r.n_rows for r in metrics.confusion_matrix(scored, "actual", "predicted", 3).collect()}
    assert len(cells) == 9 and sum(cells.values()) == 3 and cells[(1, 1)] == 0


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "run_id long, shard int, epoch int, split string, batch_id int, attempt int, n_rows int, "
              "loss double, accuracy double, logged_at timestamp")
