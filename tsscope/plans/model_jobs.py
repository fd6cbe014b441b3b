"""Incident model jobs: train on labelled source days, score every source day."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsscope.operators.incidents import FEATURES, day_features, incident_pipeline, label_days, score
from tsscope.plans.workspace import table_dir
from tsscope.sources.stored_table import StoredTable
from tsscope.sources.tables import read_table

HELD_OUT = 4  # one source id in so many is held out, so no incident has days on both sides


def labelled_days(spark: SparkSession, base: str) -> DataFrame:
    days = day_features(read_table(spark, base, "observations"))
    return label_days(days, read_table(spark, base, "incidents"))


def _is_held_out() -> Column:
    return F.pmod("source_id", F.lit(HELD_OUT)) == 0


def _registry(spark: SparkSession, base: str) -> StoredTable:
    """The path of the latest fit and when it was made."""
    return StoredTable(spark, f"{table_dir(spark, 'incident_model', base)}/registry")


def _fit(spark: SparkSession, base: str, days: DataFrame) -> PipelineModel:
    """Train on the sources that aren't held out, and save the model as the latest."""
    model = incident_pipeline().fit(days.where(~_is_held_out()))
    path = f"{table_dir(spark, 'incident_model', base)}/model-{uuid.uuid4().hex[:10]}"
    model.write().save(path)
    _registry(spark, base).replace(spark.createDataFrame([(path, dt.datetime.now())], "path string, trained_at timestamp_ntz"))
    return model


def latest_model(spark: SparkSession, base: str) -> PipelineModel | None:
    """The most recently trained incident model for these tables, if any."""
    saved = _registry(spark, base).read()
    return PipelineModel.load(saved.first()["path"]) if saved is not None else None


def _auc(df: DataFrame) -> float | None:
    stats = df.agg(F.countDistinct("label").alias("classes")).first()
    if stats["classes"] < 2:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability")
    return float(evaluator.evaluate(df))


def train_incident_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit the incident model on three quarters of the sources; report its quality on the others.

    The fitted pipeline is saved under the shared folder.  Returns one row
    per metric (``n_train``, ``n_holdout``, ``positives``, ``auc_train``,
    ``auc_holdout``) and per feature coefficient (``coef:<feature>``).
    """
    data = labelled_days(spark, base).persist()
    try:
        train, holdout = data.where(~_is_held_out()), data.where(_is_held_out())
        model = _fit(spark, base, data)
        train_scored = score(model, train).withColumn("probability", F.col("probability").cast("double"))
        hold_scored = score(model, holdout).withColumn("probability", F.col("probability").cast("double"))
        lr = model.stages[-1]
        rows = [
            ("n_train", float(train.count())),
            ("n_holdout", float(holdout.count())),
            ("positives", float(data.where(F.col("label") == 1.0).count())),
            ("auc_train", _auc(train_scored)),
            ("auc_holdout", _auc(hold_scored)),
            ("intercept", float(lr.intercept)),
        ] + [(f"coef:{name}", float(c)) for name, c in zip(FEATURES, lr.coefficients.toArray())]
        return spark.createDataFrame(rows, "metric string, value double")
    finally:
        data.unpersist()


def incident_risk(spark: SparkSession, base: str) -> DataFrame:
    """Probability of an incident for every source day, ranked within each source (1 = riskiest).

    Uses the latest model trained by :func:`train_incident_model`; when none
    exists yet, the same one is trained and saved first.
    """
    data = labelled_days(spark, base)
    model = latest_model(spark, base)
    if model is None:
        model = _fit(spark, base, data)
    scored = score(model, data)
    rank = F.row_number().over(Window.partitionBy("source_id").orderBy(F.col("probability").desc(), "ts_index"))
    return scored.select(
        "source_id", "ts_index", "probability", rank.cast("int").alias("risk_rank"), "label"
    ).orderBy(F.col("probability").desc(), "source_id", "ts_index")
