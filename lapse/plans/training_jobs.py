"""Jobs from events to the labelled training set and its audits, splits and screens.

The training set is the strict feature table at each user's second-to-last
event, joined to the first purchase after that anchor and labelled churned
when none follows within 30 days. Many jobs start from it, so it is built
once per session and data folder and checkpointed to the shared folder.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapse.functions.columns import require_columns
from lapse.functions.columns import unique_column_names as dedupe_names
from lapse.functions.columns import with_unique_names
from lapse.operators import preprocess as prep
from lapse.operators import quality as q
from lapse.operators import selection as sel
from lapse.operators import splits as sp
from lapse.operators.features import PENULTIMATE_STRICT, build_user_features
from lapse.operators.labels import HORIZON_DAYS, churn_label
from lapse.operators.labels import next_purchase as next_purchase_op
from lapse.plans.features_jobs import feature_table
from lapse.session import run_dir, shared_dir
from lapse.sources.events import conform_events
from lapse.sources.sinks import read_table, table_version, write_report, write_table
from lapse.sources.snapshots import repair_feature_snapshots
from lapse.sources.versions import current_version, publish

KEYS = ["user_id", "as_of_ts"]


def build_training_set(raw_events: DataFrame, horizon_days: float = HORIZON_DAYS, features: DataFrame | None = None):
    """Events to (training set, chosen features, labelled feature table).

    ``features`` is the strict penultimate feature table when already built.
    """
    shared_dir(raw_events.sparkSession)
    if features is None:
        features, _ = build_user_features(raw_events, PENULTIMATE_STRICT)
    features = features.filter(F.col("as_of_ts").isNotNull())
    # Repeated events can't change which purchase comes next.
    following = next_purchase_op(conform_events(raw_events), features.select(*KEYS), KEYS)
    labelled = churn_label(features.join(following, KEYS, "left"), horizon_days).checkpoint(eager=True)
    chosen = sel.choose_features(labelled)
    if not chosen:
        raise ValueError("no numeric feature column qualifies for the training set")
    training = with_unique_names(labelled.select(*KEYS, *chosen, "next_purchase_ts", "days_to_next", "label"))
    return training, chosen, labelled


_BUILT: dict = {}


def forget_training_data() -> None:
    """Drop the per-session training sets (they are rebuilt on next use)."""
    _BUILT.clear()


def training_data(spark: SparkSession, data_dir: str):
    """The (checkpointed) training set of ``data_dir``, built once per session."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "user_events"), data_dir)
    if key not in _BUILT:
        features, _ = feature_table(spark, data_dir, PENULTIMATE_STRICT)
        _BUILT[key] = build_training_set(read_table(spark, data_dir, "user_events"), features=features)
    return _BUILT[key]


def training_summary_of(training: DataFrame, n_features: int, horizon_days: float = HORIZON_DAYS) -> DataFrame:
    agg = training.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("next_purchase_ts").isNull()).alias("no_next_purchase"),
    )
    return agg.select(
        "n_rows",
        F.lit(n_features).cast("long").alias("n_features"),
        "positives",
        "negatives",
        "no_next_purchase",
        F.lit(int(horizon_days)).cast("int").alias("horizon_days"),
        ((F.col("positives") == 0) | (F.col("negatives") == 0)).cast("int").alias("single_class"),
    )


def write_training_set(spark: SparkSession, training: DataFrame, chosen: list[str], path: str) -> DataFrame:
    """Replace the training set at ``path``, with its feature list and summary, in one step."""
    def write(folder: str) -> None:
        stored = write_table(training, f"{folder}/training_set")
        names = [(i + 1, c) for i, c in enumerate(chosen)]
        write_table(spark.createDataFrame(names, "position int, column_name string"), f"{folder}/features")
        summary = training_summary_of(stored, len(chosen))
        write_report(summary, f"{folder}/summary")
        if summary.first()["single_class"]:
            warnings.warn("the training set holds a single label class", stacklevel=2)

    return spark.read.parquet(f"{publish(spark, path, write)}/training_set")


def read_training_set(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """The training set stored at ``path`` and its feature list."""
    folder = current_version(spark, path)
    training = timed_rows(spark.read.parquet(f"{folder}/training_set"), "as_of_ts")
    require_columns(training, ["label"], "training set")
    features = spark.read.parquet(f"{folder}/features").orderBy("position").collect()
    return training, [r["column_name"] for r in features]


def timed_rows(stored: DataFrame, time_col: str, dropped: Observation | None = None) -> DataFrame:
    """The rows of a stored table that have a time; ``dropped`` counts the others."""
    require_columns(stored, ["user_id", time_col], "stored table")
    if dropped is not None:
        stored = stored.observe(dropped, F.count_if(F.col(time_col).isNull()).alias("without_time"))
    return stored.where(F.col(time_col).isNotNull())


def training_set(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the training set and store it at ``path``, replacing what is there."""
    training, chosen, _ = training_data(spark, data_dir)
    return write_training_set(spark, training, chosen, path or run_dir(spark, "training_set"))


def label_stored_features(spark: SparkSession, data_dir: str, path: str | None = None, horizon_days: float = HORIZON_DAYS) -> DataFrame:
    """A training set from stored feature snapshots, each labelled by what followed it.

    Features aren't rebuilt. A user has a row per snapshot time, from the
    snapshot written last; ``path`` is where the training set is stored.
    """
    path, dropped = path or run_dir(spark, "label_stored_features"), Observation("label_stored_features")
    stored = timed_rows(repair_feature_snapshots(read_table(spark, data_dir, "feature_snapshots")), "event_ts", dropped)
    values = ["avg_order_value", "orders_30d"]
    newest = stored.groupBy("user_id", F.col("event_ts").alias("as_of_ts")).agg(F.max(F.struct("created_ts", *values)).alias("newest"))
    rows = newest.select(*KEYS, *(f"newest.{c}" for c in values))
    # Repeated events can't change which purchase comes next.
    purchases = conform_events(read_table(spark, data_dir, "user_events"))
    labelled = churn_label(next_purchase_op(purchases, rows, rows.columns), horizon_days)
    written = write_training_set(spark, labelled.select(*KEYS, *values, "next_purchase_ts", "days_to_next", "label"), values, path)
    write_report(spark.createDataFrame([(int(dropped.get["without_time"]),)], "rows_without_time long"), f"{path}/dropped-{uuid.uuid4().hex[:8]}")
    return written


def training_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    training, chosen, _ = training_data(spark, data_dir)
    summary = training_summary_of(training, len(chosen))
    write_report(summary, f"{run_dir(spark, 'training_set_summary')}/summary")
    return summary


def choose_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, chosen, _ = training_data(spark, data_dir)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(chosen)], "position int, column_name string")


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    label, cands = sel.candidate_features(training)
    return spark.createDataFrame(
        [(i + 1, c, label) for i, c in enumerate(cands)], "position int, column_name string, label_column string"
    )


def project_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    training, chosen, _ = training_data(spark, data_dir)
    kept = sel.project_feature_list(training, chosen)
    return spark.createDataFrame(
        [(i + 1, c, s) for i, (c, s) in enumerate(kept)], "position int, column_name string, source string"
    )


def unique_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the training set joined once more with ``days_to_next``."""
    training, _, _ = training_data(spark, data_dir)
    names = training.columns + ["days_to_next"]
    unique = dedupe_names(names)
    return spark.createDataFrame(
        [(i + 1, a, b) for i, (a, b) in enumerate(zip(names, unique))], "position int, original string, unique_name string"
    )


# ---------------------------------------------------------------- audits


def constant_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return q.constant_column_audit(training)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return sp.temporal_split(training)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "user_events"), data_dir, "train_rows")
    if key not in _BUILT:
        _BUILT[key] = split_rows(spark, data_dir).filter(F.col("split") == sp.TRAIN).checkpoint(eager=True)
    return _BUILT[key]


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return q.label_distribution(training, split_rows(spark, data_dir))


def label_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return q.label_identity_check(training)


def label_correlation_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return q.label_correlation_topk(training, k=20)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _, chosen, _ = training_data(spark, data_dir)
    return q.feature_profile(train_rows(spark, data_dir), chosen)


def churn_rate_by_recency_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users stop buying: churn and 30-day spend per recency bucket."""
    training, _, labelled = training_data(spark, data_dir)
    rows = training.select(*KEYS, "label").join(labelled.select(*KEYS, "recency_bucket", "avg_amount_30d"), KEYS)
    return rows.groupBy("recency_bucket").agg(
        F.count("*").alias("n_users"),
        F.count_if(F.col("label") == 1).alias("churned"),
        (F.count_if(F.col("label") == 1) / F.count("*")).alias("churn_rate"),
        F.avg("avg_amount_30d").alias("avg_spend_30d"),
    )


# ---------------------------------------------------------------- splits


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select(*KEYS, "split", "cutoff")


def approx_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return sp.approx_temporal_split(training).select(*KEYS, "split", "cutoff")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.stratified_split(train_rows(spark, data_dir)).select(*KEYS, "label", "part")


def expanding_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return sp.expanding_time_folds(training.select(*KEYS), k=5).select("fold", *KEYS, "role")


# ---------------------------------------------------------------- screens and preprocessing


def candidate_names(spark: SparkSession, data_dir: str) -> list[str]:
    training, _, _ = training_data(spark, data_dir)
    return sel.candidate_features(training)[1]


def near_constant_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.near_constant_screen(train_rows(spark, data_dir), candidate_names(spark, data_dir))


def screened_features(spark: SparkSession, data_dir: str) -> dict:
    """The baseline screen chain on training rows, as column lists per stage
    (computed once per session and data folder)."""
    key = (spark.sparkContext.applicationId, table_version(spark, data_dir, "user_events"), data_dir, "screens")
    if key not in _BUILT:
        _BUILT[key] = _screen_chain(spark, data_dir)
    return _BUILT[key]


def _screen_chain(spark: SparkSession, data_dir: str) -> dict:
    train = train_rows(spark, data_dir)
    cands = candidate_names(spark, data_dir)
    near = sel.near_constant_screen(train, cands).collect()
    after_near = [r["column_name"] for r in near if not r["dropped"]]
    thresh = sel.threshold_leak_screen(train, after_near).collect()
    leaks = {r["column_name"] for r in thresh if r["leak"]}
    after_thresh = [c for c in after_near if c not in leaks]
    corr = sel.correlation_leak_screen(train, after_thresh).collect()
    dropped = {r["column_name"] for r in corr if r["dropped"]}
    kept = [c for c in after_thresh if c not in dropped]
    return {"candidates": cands, "after_near": after_near, "after_threshold": after_thresh, "kept": kept}


def threshold_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_rows(spark, data_dir)
    near = sel.near_constant_screen(train, candidate_names(spark, data_dir)).collect()
    kept = [r["column_name"] for r in near if not r["dropped"]]
    return sel.threshold_leak_screen(train, kept)


def correlation_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = screened_features(spark, data_dir)
    return sel.correlation_leak_screen(train_rows(spark, data_dir), stages["after_threshold"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    training, _, _ = training_data(spark, data_dir)
    return sel.coerce_numeric(training, candidate_names(spark, data_dir))


def low_variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    _, chosen, _ = training_data(spark, data_dir)
    filled = prep.impute_zero(train_rows(spark, data_dir), chosen)
    return sel.low_variance_screen(filled, chosen)


def impute_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = screened_features(spark, data_dir)["kept"]
    return prep.fit_impute_by_rule(train_rows(spark, data_dir), kept)


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    training, chosen, _ = training_data(spark, data_dir)
    return prep.impute_zero(training, chosen)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on imputed training rows and save the fit for scoring."""
    kept = screened_features(spark, data_dir)["kept"]
    train = train_rows(spark, data_dir)
    fills = {r["column_name"]: r["fill_value"] for r in prep.fit_impute_by_rule(train, kept).collect()}
    fit = prep.fit_robust_scale(prep.apply_fill(train, fills), kept)
    return write_table(fit, f"{run_dir(spark, 'robust_scale')}/scaler", mode="overwrite")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.class_weight(train_rows(spark, data_dir))
