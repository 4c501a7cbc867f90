"""Jobs that train, calibrate, evaluate and apply churn models.

Two model recipes exist:

* baseline: candidate features screened for near-constant columns and
  leaks, filled by rule, robust-scaled, boosted trees with early stopping on
  the later-in-time validation rows;
* calibrated: the saved feature list screened for low variance on
  zero-filled rows, a classifier fitted on a stratified 80% of the training
  rows, and a calibrator chosen by the size of the held-out 20%.

Each fitted model is computed once per session and data folder and saved
under the shared folder; the jobs that score with it load it from there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import calibration as cal
from lapse.operators import metrics as m
from lapse.operators import models as mdl
from lapse.operators import preprocess as prep
from lapse.operators import selection as sel
from lapse.operators import splits as sp
from lapse.operators.calibrated import CalibratedModel, with_isotonic_map
from lapse.operators.features import LAST_STRICT
from lapse.operators.quality import feature_drift
from lapse.plans import training_jobs as tj
from lapse.plans.features_jobs import feature_table
from lapse.session import run_dir, shared_dir
from lapse.sources.sinks import table_version, write_report, write_table
from lapse.sources.versions import current_version, publish, replace_table, stored_table

KEYS = ["user_id", "as_of_ts"]
TS_CV_FEATURES = ("avg_amount_7d", "avg_amount_30d", "pct_active_60d", "orders_30d", "avg_order_value")
TS_CV_ROUNDS = 200
BASELINE = mdl.BoostingParams()

_FITTED: dict = {}


def forget_fitted_models() -> None:
    """Drop the per-session fitted models (they are refitted on next use)."""
    _FITTED.clear()


def _memo(spark: SparkSession, data_dir: str, name: str, build):
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "user_events"), data_dir, name)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def _positives(df: DataFrame) -> int:
    return df.filter(F.col("label") == 1).count()


# ---------------------------------------------------------------- baseline model


def baseline_model(spark: SparkSession, data_dir: str) -> dict:
    """Fit (once) and save the baseline pipeline; returns its path and facts."""
    def build():
        split = tj.split_rows(spark, data_dir).checkpoint(eager=True)
        train = split.filter(F.col("split") == sp.TRAIN)
        validation = split.filter(F.col("split") == sp.VALIDATION)
        kept = tj.screened_features(spark, data_dir)["kept"]
        if not kept:
            raise ValueError("no feature survives the screens")
        fills = {r["column_name"]: r["fill_value"] for r in prep.fit_impute_by_rule(train, kept).collect()}
        scaler = prep.fit_robust_scale(prep.apply_fill(train, fills), kept)
        scale = {r["column_name"]: (r["median"], r["iqr"]) for r in scaler.collect()}
        model, rounds = mdl.fit_with_early_stopping(train, validation, kept, fills, scale, BASELINE)
        out = run_dir(spark, "baseline_model")
        model.write().save(f"{out}/pipeline")
        write_table(spark.createDataFrame([(i + 1, c) for i, c in enumerate(kept)], "position int, column_name string"),
                    f"{out}/features")
        write_table(spark.createDataFrame(list(fills.items()), "column_name string, fill_value double"), f"{out}/fills")
        write_table(scaler, f"{out}/scaler")
        return {"path": f"{out}/pipeline", "dir": out, "features": kept, "rounds": rounds}

    return _memo(spark, data_dir, "baseline", build)


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation scores of the baseline model, with its reports written."""
    fitted = baseline_model(spark, data_dir)
    model = PipelineModel.load(fitted["path"])
    validation = tj.split_rows(spark, data_dir).filter(F.col("split") == sp.VALIDATION)
    scored = mdl.score(model, validation, [*KEYS, "label"]).withColumn("predicted", m.predicted(F.col("score")))
    scored = write_table(scored, f"{fitted['dir']}/validation_scores", mode="overwrite")
    reports = fitted["dir"]
    auc = m.roc_auc(scored, []).first()
    acc = m.accuracy(scored, []).first()
    write_report(
        spark.createDataFrame(
            [(auc["positives"], auc["negatives"], auc["auc"], acc["accuracy"] if acc else None)],
            "positives long, negatives long, auc double, accuracy double",
        ),
        f"{reports}/metrics",
    )
    write_report(m.confusion_matrix(scored, []), f"{reports}/confusion_matrix")
    write_report(m.classification_report(scored, []), f"{reports}/classification_report")
    write_report(feature_importance_of(spark, model), f"{reports}/feature_importance")
    return scored


def feature_importance_of(spark: SparkSession, model: PipelineModel) -> DataFrame:
    counts = mdl.split_counts(model, mdl.model_features(model))
    ranked = sorted(counts, key=lambda fc: (-fc[1], fc[0]))
    return spark.createDataFrame(
        [(i + 1, c, float(n)) for i, (c, n) in enumerate(ranked)], "rank int, column_name string, importance double"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_importance_of(spark, PipelineModel.load(baseline_model(spark, data_dir)["path"]))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _ = feature_table(spark, data_dir, LAST_STRICT)
    return features


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest feature table with the saved baseline model."""
    model = PipelineModel.load(baseline_model(spark, data_dir)["path"])
    scored = mdl.score(model, latest_features(spark, data_dir), KEYS)
    return scored.withColumn("predicted", m.predicted(F.col("score")))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model feature between the training rows and the table being scored."""
    _, chosen, _ = tj.training_data(spark, data_dir)
    return feature_drift(tj.train_rows(spark, data_dir), latest_features(spark, data_dir), chosen)


def persist_and_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fitted pipeline, read it back and score the latest features in batch."""
    out = run_dir(spark, "persist_and_score_batch")
    PipelineModel.load(baseline_model(spark, data_dir)["path"]).write().overwrite().save(f"{out}/pipeline")
    reloaded = PipelineModel.load(f"{out}/pipeline")
    scored = mdl.score(reloaded, latest_features(spark, data_dir), KEYS).withColumn(
        "predicted", m.predicted(F.col("score"))
    )
    return write_table(scored, f"{out}/scores", mode="overwrite")


# ---------------------------------------------------------------- calibrated model


def calibration_parts(training: DataFrame, chosen: list[str]) -> dict:
    """Features, fit/calib parts and the zero-fill + scaling fit of the calibrated recipe."""
    shared_dir(training.sparkSession)
    projected = [c for c, _ in sel.project_feature_list(training, chosen)]
    split = sp.temporal_split(training).checkpoint(eager=True)
    train = split.filter(F.col("split") == sp.TRAIN)
    screen = sel.low_variance_screen(prep.impute_zero(train, projected), projected).collect()
    dropped = [r["column_name"] for r in screen if r["dropped"]]
    used = [c for c in projected if c not in dropped]
    parts = sp.stratified_split(train).checkpoint(eager=True)
    fit_rows = parts.filter(F.col("part") == sp.FIT)
    zeros = {c: 0.0 for c in used}
    scaler = prep.fit_robust_scale(prep.apply_fill(fit_rows, zeros), used).collect()
    scale = {r["column_name"]: (r["median"], r["iqr"]) for r in scaler}
    return {"used": used, "dropped": dropped, "train": train, "fit": fit_rows, "calib": parts.filter(F.col("part") == sp.CALIB),
            "zeros": zeros, "scale": scale, "validation": split.filter(F.col("split") == sp.VALIDATION)}


def fit_classifier(inp: dict, rows: DataFrame) -> PipelineModel:
    """The classifier of the calibrated recipe, fitted on ``rows``."""
    params = mdl.relaxed_params(BASELINE, _positives(rows), len(inp["used"]))
    return mdl.fit_churn_model(rows, inp["used"], inp["zeros"], inp["scale"], params)


def fit_cross_validated(inp: dict) -> CalibratedModel:
    """Five stratified folds of the training rows: per fold a classifier on the
    other four and a sigmoid on its own scores; outputs are averaged."""
    folded = sp.global_positions(inp["train"].withColumn("_u", sp.seeded_uniform(42, KEYS)), ["label", "_u", *KEYS])
    offsets = folded.groupBy("label").agg(F.min("position").alias("_first"))
    folded = folded.join(F.broadcast(offsets), "label").withColumn(
        "fold", F.pmod(F.col("position") - F.col("_first"), F.lit(5))
    ).drop("_first", "_u", "position").checkpoint(eager=True)

    def fit_fold(k: int):
        def run():
            model = fit_classifier(inp, folded.filter(F.col("fold") != k))
            ab = cal.sigmoid_calibration(mdl.score(model, folded.filter(F.col("fold") == k), ["label"]), []).first()
            return model, (ab["a"], ab["b"])
        return run

    return CalibratedModel("cv_sigmoid", mdl.fit_in_parallel([fit_fold(k) for k in range(5)]))


def fit_calibrated(inp: dict, classifier: PipelineModel) -> tuple[CalibratedModel, int]:
    """Calibrate ``classifier`` by the rule for the size of the calibration set.

    Returns the calibrated model and the positives in the calibration set.
    """
    scores = mdl.score(classifier, inp["calib"], ["label"]).checkpoint(eager=True)
    # Without any calibration row, there is nothing to choose by.
    strategy = cal.calibration_strategy(scores, []).first()
    method, positives = strategy["method"], int(strategy["positives"] or 0)
    if method == "isotonic":
        fitted = cal.fit_isotonic(cal.score_histogram(scores, []))
        return CalibratedModel(method, [(with_isotonic_map(classifier, fitted), None)]), positives
    if method == "sigmoid":
        ab = cal.sigmoid_calibration(scores, []).first()
        return CalibratedModel(method, [(classifier, (ab["a"], ab["b"]))]), positives
    return fit_cross_validated(inp), positives


def require_both_classes(rows: DataFrame) -> None:
    if rows.select("label").distinct().count() < 2:
        raise ValueError("the rows to fit on hold a single label class")


def calibration_inputs(spark: SparkSession, data_dir: str) -> dict:
    """The parts of the stored training set, which is built first if need be."""
    def build():
        path = run_dir(spark, "stored_training_set")
        tj.training_set(spark, data_dir, path)
        return calibration_parts(*tj.read_training_set(spark, path))

    return _memo(spark, data_dir, "calibration_inputs", build)


def classifier_model(spark: SparkSession, data_dir: str) -> dict:
    """Fit (once) and save the uncalibrated classifier."""
    def build():
        inp = calibration_inputs(spark, data_dir)
        require_both_classes(inp["fit"])
        out = run_dir(spark, "classifier")
        fit_classifier(inp, inp["fit"]).write().save(f"{out}/pipeline")
        return {"path": f"{out}/pipeline"}

    return _memo(spark, data_dir, "classifier", build)


def calibrated_model(spark: SparkSession, data_dir: str, path: str | None = None) -> dict:
    """Fit the calibrated model of the stored training set (once) and save it.

    With a ``path``, the model there is replaced.
    """
    def build():
        model, positives = fit_calibrated(calibration_inputs(spark, data_dir), PipelineModel.load(classifier_model(spark, data_dir)["path"]))
        saved = publish(spark, run_dir(spark, "calibrated_model"), model.save)
        return {"path": saved, "method": model.method, "positives": positives}

    fitted = _memo(spark, data_dir, "calibrated", build)
    if path:
        return fitted | {"path": publish(spark, path, CalibratedModel.load(fitted["path"]).save)}
    return fitted


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the held-out calibration rows by the classifier fitted on the rest."""
    model = PipelineModel.load(classifier_model(spark, data_dir)["path"])
    return mdl.score(model, calibration_inputs(spark, data_dir)["calib"], [*KEYS, "label"])


def cross_validated_calibration(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Scores of the validation rows by five calibrated models, saved as one."""
    inp = calibration_inputs(spark, data_dir)
    saved = publish(spark, path or run_dir(spark, "cross_validated_calibration"), fit_cross_validated(inp).save)
    return CalibratedModel.load(saved).transform(inp["validation"]).select(*KEYS, "label", "score")


def score_stored_features(spark: SparkSession, model_path: str, features_path: str, path: str) -> DataFrame:
    """Score a stored feature table with a saved calibrated model, and store the scores at ``path``."""
    model = CalibratedModel.load(current_version(spark, model_path))
    scored = model.transform(tj.timed_rows(stored_table(spark, features_path), "as_of_ts"))
    return replace_table(scored.select(*KEYS, "score", m.predicted(F.col("score")).cast("int").alias("predicted")), path)


def score_with_calibrated_model(spark: SparkSession, data_dir: str, model_path: str | None = None, path: str | None = None) -> DataFrame:
    """Train and calibrate from the stored training set, save the result as one
    model, then load it and score the stored table of latest features."""
    out = run_dir(spark, "score_with_calibrated_model")
    saved = calibrated_model(spark, data_dir, model_path or f"{out}/model")["path"]
    features = f"{out}/features"
    replace_table(latest_features(spark, data_dir), features)
    return score_stored_features(spark, saved, features, path or f"{out}/scores")


def calibrate_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier, calibration by the rule for the calibration set, one-row report."""
    inp = calibration_inputs(spark, data_dir)
    out = run_dir(spark, "calibrate_and_report")
    fitted = calibrated_model(spark, data_dir, f"{out}/model")
    before = mdl.score(PipelineModel.load(classifier_model(spark, data_dir)["path"]), inp["validation"], [*KEYS, "label"]).checkpoint(eager=True)
    after = CalibratedModel.load(fitted["path"]).transform(inp["validation"]).select(*KEYS, "label", "score").checkpoint(eager=True)
    auc_b, auc_a = m.roc_auc(before, []).first()["auc"], m.roc_auc(after, []).first()["auc"]
    brier_b, brier_a = m.brier_score(before, []).first()["brier"], m.brier_score(after, []).first()["brier"]
    curve = m.calibration_curve(after, []).orderBy("bin").collect()
    report = spark.createDataFrame(
        [(
            fitted["method"], fitted["positives"], auc_b, auc_a, brier_b, brier_a, inp["dropped"],
            ([float(r["prob_true"]) for r in curve], [float(r["prob_pred"]) for r in curve]), inp["used"],
        )],
        "method string, positives_in_calib bigint, auc_before double, auc_after double, brier_before double, "
        "brier_after double, dropped_features array<string>, "
        "calibration_curve struct<prob_true:array<double>,prob_pred:array<double>>, features_used array<string>",
    )
    write_report(report, f"{out}/report")
    return report


# ---------------------------------------------------------------- time-series cross-validation


def time_series_cv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """AUC of a 200-round model per expanding time fold, and their mean."""
    training, _, _ = tj.training_data(spark, data_dir)
    features = [c for c in TS_CV_FEATURES if c in training.columns]
    folds = sp.expanding_time_folds(training.select(*KEYS), k=k)
    rows = folds.join(training.select(*KEYS, *features, "label"), KEYS).checkpoint(eager=True)
    params = replace(BASELINE, max_iter=TS_CV_ROUNDS)
    zeros = {c: 0.0 for c in features}

    def fold_job(i: int):
        def run():
            fold = rows.filter(F.col("fold") == i)
            train = fold.filter(F.col("role") == "train")
            val = fold.filter(F.col("role") == "validation")
            model = mdl.fit_churn_model(train, features, zeros, None, params)
            auc = m.roc_auc(mdl.score(model, val, ["label"]), []).first()
            return i, train.count(), val.count(), auc["auc"] if auc else None
        return run

    results = mdl.fit_in_parallel([fold_job(i) for i in range(1, k + 1)])
    aucs = [a for _, _, _, a in results if a is not None]
    mean_auc = sum(aucs) / len(aucs) if aucs else None
    return spark.createDataFrame(
        [(i, int(tr), int(va), a, mean_auc) for i, tr, va, a in results],
        "fold int, train_rows bigint, val_rows bigint, auc double, mean_auc double",
    )
