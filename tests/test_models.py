"""Distributed model jobs on small rows: exact gradients independent of
partitioning, sharded fitting, and save/load."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.functions.slices import by_slices
from tessera.models import nn
from tessera.models.distributed import gradient_sums, slices
from tessera.plans import housing, training
from tessera.session import ship_package

SPEC = [{"type": "dense", "in": 3, "out": 5}, {"type": "relu"}, {"type": "dense", "in": 5, "out": 2}]


def _rows(spark, n=120):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    data = [(i, x[i].tolist(), int(y[i])) for i in range(n)]
    return spark.createDataFrame(data, "key long, x array<double>, y int"), x, y


@pytest.mark.parametrize("partitions", [1, 4])
def test_full_batch_gradient_matches_numpy(spark, partitions):
    df, x, y = _rows(spark)
    params = nn.fixed_params(SPEC)
    grads, total, n = gradient_sums(df.repartition(partitions), "x", "y", SPEC, params, (3,))
    out, caches, _ = nn.forward(SPEC, params, x, keep=True)
    per_row, g = nn.cross_entropy(out, y)
    want = nn.backward(SPEC, params, caches, g)
    assert n == len(y) and total == pytest.approx(per_row.sum())
    for k in params:
        assert np.allclose(grads[k], want[k], rtol=1e-10, atol=1e-12)


def test_softmax_learns_digits_and_reports_capped_fits(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = training.digit_softmax_training(spark, folder).toPandas()
    assert (found["label"] == found["predicted"]).mean() >= 0.8
    curve = {r.per_class: r for r in training.learning_curve(spark, folder, caps=(5, 100)).collect()}
    assert curve[5].n_train == 50 and curve[100].n_train > 500
    assert curve[100].test_accuracy >= curve[5].test_accuracy - 0.05


def test_every_holdout_run_beats_the_mean_despite_extreme_blocks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    spread = housing.complete_blocks(spark, folder).agg(F.stddev_pop(housing.TARGET)).first()[0]
    runs = training.repeated_holdout(spark, folder, epochs=12).collect()
    assert len(runs) == 4 and all(r.n_train == int(0.7 * (r.n_train + r.n_valid)) and r.best_rmse < 0.8 * spread for r in runs)


def test_partial_sums_in_several_levels(spark):
    from tessera.models.distributed import chunks, map_partitions, partials_frame, reduce_partials

    def count(batches):
        yield partials_frame(list(chunks("rows", np.array([sum(len(b) for b in batches), 1.0]))))

    totals = reduce_partials(map_partitions(spark.range(0, 1000, 1, 40), count))
    assert totals["rows"].tolist() == [1000.0, 40.0]


def rates_of(losses, rate, factor=0.1, patience=5):
    """The rates that the rule gives, worked out from the losses alone."""
    out, best, worse = [], None, 0
    for loss in losses:
        out.append(rate)
        if best is None or loss < 0.9999 * best:
            best, worse = loss, 0
        else:
            worse += 1
        if worse == patience:
            rate, worse = max(rate * factor, 1e-8), 0
    return out


def test_new_spectra_are_classified_by_the_saved_model(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    rows = training.score_new_spectra(spark, folder, epochs=20, out_dir=str(tmp_path)).toPandas()
    known = rows[rows["actual"].notna()]
    assert rows["specobjid"].is_unique and len(known) < len(rows)
    assert (known["actual"] == known["predicted"]).mean() >= 0.85 > known["actual"].value_counts(normalize=True).max()
    assert (known["specobjid"] % 10 > 6).all()
    few = spark.read.parquet(f"{tmp_path}/objects").filter("specobjid % 97 = 1 AND status = 'ok'")
    for r in training.classify_spectra(few, f"{tmp_path}/model").filter("specobjid % 10 > 6").collect():
        assert rows.loc[rows["specobjid"] == r.specobjid, "predicted"].item() == r.predicted


def test_column_functions_get_few_rows_at_a_time(spark):
    ship_package(spark)
    count = by_slices(LongType(), rows=3)(lambda ids: ids * 0 + len(ids))
    got = [r[0] for r in spark.range(10, numPartitions=1).select(count("id")).collect()]
    assert got == [3] * 9 + [1]


def test_batches_are_decoded_few_rows_at_a_time():
    parts = list(slices(iter([pd.DataFrame({"x": range(600)}), pd.DataFrame({"x": []}), pd.DataFrame({"x": [600]})])))
    assert [len(p) for p in parts] == [256, 256, 88, 1] and [int(x) for p in parts for x in p["x"]] == list(range(601))
