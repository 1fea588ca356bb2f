"""Training and experiment jobs for the tabular and digit models.

Each job prepares its rows with Spark (validation, splits, scaling
statistics), fits with the sharded trainer in :mod:`tessera.models.training`,
saves models and per-epoch histories below the job's work folder, and
returns the scored held-out rows or a per-run summary.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.images import unit_doubles
from tessera.models import nn
from tessera.models.distributed import gradient_sums, mean_input
from tessera.models.scoring import argmax, network_column
from tessera.models.store import load_model, save_model
from tessera.models.training import TABLE_SHARD, FitOptions, FitResult, Run, evaluate, fit, history_frame, prepare, shard_count
from tessera.operators.ranking import cap_per_class, random_split
from tessera.operators.scaling import fit_scaler
from tessera.operators.spectra import CLASSES, FEATURES, class_index, feature_problem
from tessera.plans import digits as dg
from tessera.plans import housing as hs
from tessera.plans import spectra as sp
from tessera.session import ship_package, work_dir
from tessera.sinks.tables import write_csv, write_table


def scaler_layer(train: DataFrame, features) -> dict:
    """A fixed standardisation layer from training rows: mean and
    population deviation per feature (a zero deviation counts as 1).  The
    statistics table has one row per feature."""
    stats = {r["feature"]: (r["mean"], r["sd"]) for r in fit_scaler(train, features).collect()}
    return {"type": "standardize", "mean": [stats[f][0] for f in features],
            "sd": [stats[f][1] if stats[f][1] else 1.0 for f in features]}


def _vector(features) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in features])


# ------------------------------------------------------------------ spectra

def _split_spectra(ok: DataFrame, fraction: float, seed: int) -> tuple[DataFrame, dict]:
    """Valid spectra with split, feature vector and class index, and the scaler of
    the training rows."""
    rows = random_split(ok, "specobjid", fraction, seed).select(
        "specobjid", "cls", "split", _vector(FEATURES).alias("x"), class_index(F.col("cls")).alias("y"))
    scaler = scaler_layer(rows.filter(F.col("split") == "train").select(
        *[F.col("x")[i].alias(f) for i, f in enumerate(FEATURES)]), FEATURES)
    return rows, scaler


def fit_spectra_classifier(ok: DataFrame, out: str, seed: int, epochs: int) -> DataFrame:
    """Fit the 7-18-9-3 ReLU classifier on a seeded 75 % of the valid spectra ``ok``, keep
    it at its lowest loss on the others, and save it as ``out/model`` with classes
    and scaler, and its history.  Returns the rows, persisted."""
    spark = ok.sparkSession
    rows, scaler = _split_spectra(ok, 0.75, seed)
    spec = [scaler, *sp.SPECTRA_MLP]
    data = prepare(rows, "specobjid", ["x", "y", "split", "cls"], shard_count(rows.count(), TABLE_SHARD), seed)
    opts = FitOptions(epochs=epochs, batch_size=10, lr=0.001, keep="best_loss")
    [result] = fit(data, [Run(1, spec, nn.init_params(spec, seed, np.float64), opts, seed)], "x", "y", (7,))
    save_model(spark, f"{out}/model", spec, result.params, {"classes": list(CLASSES), "features": list(FEATURES)})
    write_table(history_frame(spark, [result]), f"{out}/history")
    return data


def classify_spectra(rows: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted``, the class that a saved classifier gives to each row's features:
    the one with the largest logit, the first on ties."""
    spec, params, meta = load_model(rows.sparkSession, model_path)
    names = F.array(*[F.lit(c) for c in meta["classes"]])
    logits = network_column(rows, _vector(meta["features"]), spec, params, (len(meta["features"]),))
    return rows.withColumn("predicted", F.get(names, argmax(logits)))


def spectra_classifier_training(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 50,
                                out_dir: str | None = None) -> DataFrame:
    """Train the spectra classifier on valid spectra; returns
    held-out objects with actual and predicted class names.  The model (with
    classes and scaler), the history and the confusion counts are written."""
    out = out_dir or work_dir(spark, "spectra_classifier_training")
    data = fit_spectra_classifier(sp.ok_rows(spark, data_dir), out, seed, epochs)
    held = data.filter(F.col("split") == "valid").select(
        "specobjid", F.col("cls").alias("actual"), *[F.col("x")[i].alias(f) for i, f in enumerate(FEATURES)])
    written = write_table(classify_spectra(held, f"{out}/model").select("specobjid", "actual", "predicted"), f"{out}/predictions")
    write_table(written.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n_rows")), f"{out}/confusion")
    data.unpersist()
    return written


def score_new_spectra(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 50,
                      out_dir: str | None = None) -> DataFrame:
    """Train and save the spectra classifier on the valid objects whose id ends in 0 to 6,
    then load it and classify all other objects with complete features, also those
    without a class of their own (``actual`` is null)."""
    out = out_dir or work_dir(spark, "score_new_spectra")
    checked = write_table(sp.validated(spark, data_dir), f"{out}/objects")
    taught = (F.col("status") == "ok") & (F.abs("specobjid") % 10 <= 6)
    fit_spectra_classifier(checked.filter(taught), out, seed, epochs).unpersist()
    new = checked.filter(~taught & feature_problem().isNull()).select(
        "specobjid", F.when(F.col("cls").isin(*CLASSES), F.col("cls")).alias("actual"), *FEATURES)
    return write_table(classify_spectra(new, f"{out}/model").select("specobjid", "actual", "predicted"), f"{out}/predictions")


def learning_rate_grid(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 50,
                       out_dir: str | None = None) -> DataFrame:
    """One spectra classifier per learning rate 0.1 .. 1e-6, all trained in
    the same jobs over one seeded 70/30 split; best validation loss and
    accuracy per rate."""
    out = out_dir or work_dir(spark, "learning_rate_grid")
    rows, scaler = _split_spectra(sp.ok_rows(spark, data_dir), 0.7, seed)
    spec = [scaler, *sp.SPECTRA_MLP]
    rates = [0.1 ** (1 + i) for i in range(6)]
    runs = [Run(i + 1, spec, nn.init_params(spec, seed, np.float64),
                FitOptions(epochs=epochs, batch_size=10, lr=rate, keep="best_loss"), seed)
            for i, rate in enumerate(rates)]
    data = prepare(rows, "specobjid", ["x", "y", "split"], shard_count(rows.count(), TABLE_SHARD), seed)
    results = fit(data, runs, "x", "y", (7,))
    data.unpersist()
    write_table(history_frame(spark, results), f"{out}/history")
    for res in results:
        save_model(spark, f"{out}/model_{res.run_id}", spec, res.params, {"classes": list(CLASSES)})
    summary = []
    for rate, res in zip(rates, results):
        losses = [h["valid_loss"] for h in res.history if h["valid_loss"] is not None and not np.isnan(h["valid_loss"])]
        accs = [h["valid_accuracy"] for h in res.history if h["valid_accuracy"] is not None]
        summary.append((rate, min(losses) if losses else None, max(accs) if accs else None))
    return spark.createDataFrame(summary, "learning_rate double, best_loss double, best_accuracy double")


def spectra_mlp_gradient_step(spark: SparkSession, data_dir: str, rate: float = 0.001) -> DataFrame:
    """One exact full-batch gradient step of the fixed 7-18-9-3 network on
    validated spectra: new bias and weights per unit and the starting loss."""
    ok = sp.ok_rows(spark, data_dir).select(_vector(FEATURES).alias("x"), class_index(F.col("cls")).alias("y"))
    params = nn.fixed_params(sp.SPECTRA_MLP)
    grads, total, n = gradient_sums(ok, "x", "y", sp.SPECTRA_MLP, params, (7,), "ce")
    new = {k: v - rate * grads[k] / n for k, v in params.items()}
    loss_before = total / n if n else None
    rows = []
    for layer in range(1, 4):
        W, b = new[f"{layer}.W"], new[f"{layer}.b"]
        for unit in range(W.shape[0]):
            rows.append((layer, unit, float(b[unit]), W[unit].tolist(), loss_before))
    return spark.createDataFrame(rows, "layer int, unit int, bias double, weights array<double>, loss_before double")


def model_save_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fixed spectra network with its class list, load it back and
    score validated spectra with the loaded model."""
    out = out_dir or work_dir(spark, "model_save_load")
    save_model(spark, out, sp.SPECTRA_MLP, sp.fixed_spectra_model(), {"classes": list(CLASSES)})
    spec, params, meta = load_model(spark, out)
    scored = sp.score_rows(sp.ok_rows(spark, data_dir), spec, params)
    names = F.array(*[F.lit(c) for c in meta["classes"]])
    return scored.select("specobjid", "logits", "predicted",
                         F.element_at(names, F.col("predicted") + 1).alias("predicted_class"))


MODEL_SAVE_LOAD_SQL = (f"WITH {sp.VALIDATED_SQL}, {sp.SCORED_SQL} SELECT specobjid, logits, predicted, "
                       "['GALAXY', 'QSO', 'STAR'][predicted + 1] AS predicted_class FROM scored")


# ------------------------------------------------------------------ housing

HOUSING_MLP = [
    {"type": "dense", "in": 8, "out": 32}, {"type": "relu"},
    {"type": "dense", "in": 32, "out": 16}, {"type": "relu"},
    {"type": "dense", "in": 16, "out": 8}, {"type": "relu"},
    {"type": "dense", "in": 8, "out": 4}, {"type": "relu"},
    {"type": "dense", "in": 4, "out": 1},
]
# Deviations from the mean beyond which a feature says no more to the network: a
# few blocks have hundreds of times the usual occupancy.
HOUSING_LIMIT = 10.0
HOUSING_OPTIONS = dict(batch_size=20, lr=0.003, loss="mse", keep="best_loss")


def housing_regression_training(spark: SparkSession, data_dir: str, seed: int = 0, epochs: int = 50,
                                out_dir: str | None = None) -> DataFrame:
    """Seeded 70/30 split, training-only standardisation, an 8-32-16-8-4-1
    ReLU regressor kept at its lowest validation MSE; returns validation
    blocks with standardised features, actual and predicted value, also
    written as headed CSV with the model and history."""
    out = out_dir or work_dir(spark, "housing_regression_training")
    rows = random_split(hs.complete_blocks(spark, data_dir), "block_id", 0.7, seed).select(
        "block_id", "split", _vector(hs.FEATURES).alias("x"), F.col(hs.TARGET).alias("y"), *hs.FEATURES)
    scaler = scaler_layer(rows.filter(F.col("split") == "train"), hs.FEATURES)
    spec = [scaler | {"limit": HOUSING_LIMIT}, *HOUSING_MLP]
    data = prepare(rows, "block_id", ["x", "y", "split"], shard_count(rows.count(), TABLE_SHARD), seed)
    [result] = fit(data, [Run(1, spec, nn.init_params(spec, seed, np.float64),
                              FitOptions(epochs=epochs, **HOUSING_OPTIONS), seed)], "x", "y", (8,))
    save_model(spark, f"{out}/model", spec, result.params, {"features": list(hs.FEATURES)})
    write_table(history_frame(spark, [result]), f"{out}/history")
    held = data.filter(F.col("split") == "valid")
    mean, sd = F.array(*[F.lit(v) for v in scaler["mean"]]), F.array(*[F.lit(v) for v in scaler["sd"]])
    standardized = F.zip_with(F.zip_with(F.col("x"), mean, lambda a, m: a - m), sd, lambda a, s: a / s)
    scored = held.select("block_id", standardized.alias("features"), F.col("y").alias("actual"),
                         F.get(network_column(held, F.col("x"), spec, result.params, (8,)), 0).alias("predicted"))
    written = write_table(scored, f"{out}/predictions")
    flat = written.select("block_id", *[F.col("features")[j].alias(f"f{j}") for j in range(8)], "actual", "predicted")
    write_csv(flat, f"{out}/predictions_csv")
    data.unpersist()
    return written


def repeated_holdout(spark: SparkSession, data_dir: str, n_runs: int = 4, epochs: int = 50,
                     out_dir: str | None = None) -> DataFrame:
    """The housing regressor refitted ``n_runs`` times, each with its own
    seeded split, scaler and initial weights; all runs train in the same
    jobs.  Per run: row counts and the best validation RMSE and its epoch."""
    out = out_dir or work_dir(spark, "repeated_holdout")
    base = hs.complete_blocks(spark, data_dir)
    splits = base.select("block_id")
    for r in range(n_runs):
        splits = splits.join(random_split(base.select("block_id"), "block_id", 0.7, r)
                             .withColumnRenamed("split", f"split_{r}"), "block_id")
    rows = base.join(splits, "block_id").select(
        "block_id", _vector(hs.FEATURES).alias("x"), F.col(hs.TARGET).alias("y"),
        F.array(*[F.col(f"split_{r}") for r in range(n_runs)]).alias("splits"), *hs.FEATURES,
        *[F.col(f"split_{r}") for r in range(n_runs)]).persist()
    runs = []
    for r in range(n_runs):
        scaler = scaler_layer(rows.filter(F.col(f"split_{r}") == "train"), hs.FEATURES)
        spec = [scaler | {"limit": HOUSING_LIMIT}, *HOUSING_MLP]
        runs.append(Run(r, spec, nn.init_params(spec, r, np.float64), FitOptions(epochs=epochs, **HOUSING_OPTIONS), r))
    data = prepare(rows, "block_id", ["x", "y", "splits"], shard_count(rows.count(), TABLE_SHARD), 0)
    results = fit(data, runs, "x", "y", (8,), split_col="splits")
    write_table(history_frame(spark, results), f"{out}/history")
    summary = []
    for run, res in zip(runs, results):
        save_model(spark, f"{out}/model_{run.run_id}", run.spec, res.params, {"features": list(hs.FEATURES)})
        valid = [(h["valid_loss"], h["epoch"]) for h in res.history if h["valid_loss"] is not None]
        best_mse, best_epoch = min(valid) if valid else (None, None)
        n_train = res.history[0]["n_train"] if res.history else 0
        n_valid = res.history[0]["n_valid"] if res.history else 0
        summary.append((run.run_id, n_train, n_valid, float(np.sqrt(best_mse)) if best_mse is not None else None,
                        best_epoch))
    data.unpersist()
    rows.unpersist()
    return spark.createDataFrame(summary, "run int, n_train bigint, n_valid bigint, best_rmse double, best_epoch int")


# ------------------------------------------------------------------- digits

SOFTMAX = [{"type": "dense", "in": dg.DIGIT_BYTES, "out": 10}]


def _digit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.well_formed(spark, data_dir).select(
        "image_id", "label", "pixels", F.when(F.col("split") == "train", F.lit("train"))
        .when(F.col("split") == "test", F.lit("valid")).alias("split"))


def fit_softmax(train: DataFrame, iterations: int, run_id: int = 1) -> FitResult:
    """Multinomial logistic regression of ``label`` on ``pixels`` (bytes / 255),
    by Spark's own distributed solver.  Without training rows all weights are
    zero.  The history holds the mean training loss after each iteration."""
    rows = train.select(array_to_vector(unit_doubles(F.col("pixels"))).alias("features"), F.col("label").cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "name": "label", "num_vals": SOFTMAX[0]["out"]}}))
    n_train = rows.count()
    if not n_train:
        return FitResult(run_id, {"1.W": np.zeros((10, dg.DIGIT_BYTES)), "1.b": np.zeros(10)}, 0)
    model = LogisticRegression(family="multinomial", maxIter=iterations, standardization=False).fit(rows)
    params = {"1.W": model.coefficientMatrix.toArray(), "1.b": model.interceptVector.toArray()}
    history = [{"epoch": k, "train_loss": float(loss), "train_accuracy": None, "n_train": n_train,
                "valid_loss": None, "valid_accuracy": None, "n_valid": None}
               for k, loss in enumerate(model.summary.objectiveHistory)]
    return FitResult(run_id, params, max(0, len(history) - 1), history)


def _predicted_digits(rows: DataFrame, result: FitResult) -> DataFrame:
    logits = network_column(rows, F.col("pixels"), SOFTMAX, result.params, (dg.DIGIT_BYTES,), "bytes")
    return rows.select("image_id", "label", argmax(logits).alias("predicted"))


def digit_softmax_training(spark: SparkSession, data_dir: str, iterations: int = 50,
                           out_dir: str | None = None) -> DataFrame:
    """Multinomial logistic regression on digit pixels; saves the model and its
    history, and returns each test image with its label and predicted digit."""
    ship_package(spark)
    out = out_dir or work_dir(spark, "digit_softmax_training")
    rows = _digit_rows(spark, data_dir)
    result = fit_softmax(rows.filter(F.col("split") == "train"), iterations)
    save_model(spark, f"{out}/model", SOFTMAX, result.params, {"input": "bytes/255"})
    write_table(history_frame(spark, [result]), f"{out}/history")
    return write_table(_predicted_digits(rows.filter(F.col("split") == "valid"), result), f"{out}/predictions")


def learning_curve(spark: SparkSession, data_dir: str, caps=(10, 100, 1000), iterations: int = 50,
                   out_dir: str | None = None) -> DataFrame:
    """Softmax regression trained on at most n images per digit for each cap
    n, scored on all test digits."""
    ship_package(spark)
    out = out_dir or work_dir(spark, "learning_curve")
    rows = _digit_rows(spark, data_dir)
    ranked = cap_per_class(rows.filter(F.col("split") == "train").select("image_id", "label"),
                           ["label"], ["image_id"], max(caps)).select("image_id", "rank")
    train = write_table(rows.join(ranked, "image_id").select("pixels", "label", "rank"), f"{out}/capped")
    test = rows.filter(F.col("split") == "valid")
    results = [fit_softmax(train.filter(F.col("rank") <= cap), iterations, run_id) for run_id, cap in enumerate(caps)]
    write_table(history_frame(spark, results), f"{out}/history")
    summary = []
    for cap, result in zip(caps, results):
        right = _predicted_digits(test, result).agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
        summary.append((cap, result.history[0]["n_train"] if result.history else 0, right))
    return spark.createDataFrame(summary, "per_class int, n_train bigint, test_accuracy double")


def autoencoder_spec(width: int) -> list[dict]:
    return [{"type": "dense", "in": dg.DIGIT_BYTES, "out": width}, {"type": "sigmoid"},
            {"type": "dense", "in": width, "out": dg.DIGIT_BYTES}, {"type": "tanh"}]


def _autoencoder_start(width: int, seed: int, mean: np.ndarray) -> dict[str, np.ndarray]:
    """Initial weights that reconstruct every digit about as the mean digit.  Most pixels are
    black, so the encoder needs larger weights for its codes to differ at all."""
    spec = autoencoder_spec(width)
    params = nn.init_params(spec, seed, np.float64)
    params["1.W"] *= 6
    params["2.W"] *= 0.3
    nn.start_at_mean(spec, params, mean)
    return params


def digit_autoencoder_sweep(spark: SparkSession, data_dir: str, epochs: int = 15, seed: int = 0,
                            out_dir: str | None = None) -> DataFrame:
    """One dense autoencoder per bottleneck width 784 div (10i + 10), all
    trained in the same jobs; final train and test reconstruction MSE."""
    out = out_dir or work_dir(spark, "digit_autoencoder_sweep")
    widths = [dg.DIGIT_BYTES // (10 * i + 10) for i in range(9)]
    rows = _digit_rows(spark, data_dir)
    data = prepare(rows, "image_id", ["pixels", "split"], shard_count(rows.count()), seed)
    mean = mean_input(data.filter(F.col("split") == "train"), "pixels", (dg.DIGIT_BYTES,), "bytes")
    opts = FitOptions(epochs=epochs, batch_size=100, lr=0.01, loss="reconstruct", keep="last")
    runs = [Run(k, autoencoder_spec(k), _autoencoder_start(k, seed + k, mean), opts, seed) for k in widths]
    results = fit(data, runs, "pixels", None, (dg.DIGIT_BYTES,), x_kind="bytes")
    write_table(history_frame(spark, results), f"{out}/history")
    for run, res in zip(runs, results):
        save_model(spark, f"{out}/model_{run.run_id}", run.spec, res.params, {"latent_dim": run.run_id})
    errors = evaluate(data, [(r.run_id, r.spec, res.params, "reconstruct") for r, res in zip(runs, results)],
                      "pixels", None, (dg.DIGIT_BYTES,), "split", "bytes")
    data.unpersist()
    summary = [(k, errors.get((k, "train"), {}).get("loss"), errors.get((k, "valid"), {}).get("loss"))
               for k in widths]
    return spark.createDataFrame(summary, "latent_dim int, train_mse double, test_mse double")


def mean_pixel_baseline(spark: SparkSession, data_dir: str) -> float:
    """Test MSE of predicting every pixel as its training mean."""
    rows = _digit_rows(spark, data_dir)
    vec = rows.withColumn("v", unit_doubles(F.col("pixels")))
    long = vec.select("split", F.posexplode("v").alias("k", "value"))
    means = long.filter(F.col("split") == "train").groupBy("k").agg(F.avg("value").alias("m"))
    test = long.filter(F.col("split") == "valid").join(means, "k")
    return test.agg(F.avg(F.pow(F.col("value") - F.col("m"), 2))).first()[0]
