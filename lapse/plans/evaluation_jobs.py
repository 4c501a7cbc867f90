"""Jobs over the log of scores written by deployed churn models.

Each groups by ``model_version``; rows without a score or a label are left
out (the score distribution only needs scores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.time import utc_date
from lapse.operators import calibration as cal
from lapse.operators import metrics as m
from lapse.session import run_dir
from lapse.sources.sinks import read_table, write_table

GROUP = ["model_version"]


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_auc(prediction_log(spark, data_dir), GROUP)


def roc_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    log = prediction_log(spark, data_dir).withColumn("month", F.trunc(utc_date(F.col("as_of_ts")), "month"))
    return m.roc_auc(log, GROUP + ["month"])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.accuracy(prediction_log(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.confusion_matrix(prediction_log(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.classification_report(prediction_log(spark, data_dir), GROUP)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.brier_score(prediction_log(spark, data_dir), GROUP)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.calibration_curve(prediction_log(spark, data_dir), GROUP)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.score_distribution(prediction_log(spark, data_dir), GROUP)


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many churners a retention campaign reaches by contacting the highest scores first."""
    return m.campaign_lift(prediction_log(spark, data_dir), GROUP)


def calibration_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calibration_strategy(prediction_log(spark, data_dir), GROUP)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-version isotonic maps and save them for scoring."""
    fitted = cal.isotonic_calibration(prediction_log(spark, data_dir), GROUP)
    return write_table(fitted, f"{run_dir(spark, 'isotonic_calibration')}/maps", mode="overwrite")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-version Platt parameters and save them for scoring."""
    fitted = cal.sigmoid_calibration(prediction_log(spark, data_dir), GROUP)
    return write_table(fitted, f"{run_dir(spark, 'sigmoid_calibration')}/params", mode="overwrite")
