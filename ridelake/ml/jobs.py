"""Tip model jobs over a folder of raw tables; models and tables go to a fresh run workspace."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ridelake.ml import tip_model as tm
from ridelake.sinks.tables import create_table_as
from ridelake.sources.tables import read_table
from ridelake.workspace import Workspace


def build_features(spark: SparkSession, folder: str, ws: Workspace) -> DataFrame:
    """Create (or replace) the feature table with its declared column types."""
    features = tm.feature_table(read_table(spark, folder, "yellow_trips"))
    return create_table_as(features, ws.table("tip_features"), tm.FEATURE_TABLE_DDL)


def tip_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """The tip model's feature table from yellow trips with a non-zero fare."""
    return build_features(spark, folder, Workspace.for_run(spark, "tip_model_features"))


def _trained(spark: SparkSession, folder: str, job: str) -> tuple[Workspace, DataFrame, tm.TrainedTipModel]:
    ws = Workspace.for_run(spark, job)
    features = build_features(spark, folder, ws)
    trained = tm.fit_tip_model(features)
    trained.model.write().overwrite().save(ws.path("models", "tip_model"))
    return ws, features, trained


def tip_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the tip model and report error and fit on its train and evaluation splits."""
    _, _, trained = _trained(spark, folder, "tip_model_train")
    return tm.split_report(trained)


def tip_model_feature_info(spark: SparkSession, folder: str) -> DataFrame:
    """Range, centre, spread, categories and nulls of each tip model feature."""
    ws = Workspace.for_run(spark, "tip_model_feature_info")
    return tm.feature_info(tm.training_rows(build_features(spark, folder, ws)))


def tip_model_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Regression metrics of the trained tip model over the feature table."""
    _, features, trained = _trained(spark, folder, "tip_model_evaluate")
    return tm.evaluate(tm.predict(trained.model, tm.training_rows(features)))


def tip_model_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with the tip model's prediction."""
    _, features, trained = _trained(spark, folder, "tip_model_predict")
    return tm.predict(trained.model, tm.training_rows(features))


def tip_model_explain(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions with their baseline and the three features that moved each most."""
    _, features, trained = _trained(spark, folder, "tip_model_explain")
    return tm.explain(trained, tm.training_rows(features))


def tip_model_tune(spark: SparkSession, folder: str) -> DataFrame:
    """Five regularization trials, two at a time, with the best marked."""
    ws = Workspace.for_run(spark, "tip_model_tune")
    table, best = tm.tune(build_features(spark, folder, ws))
    best.write().overwrite().save(ws.path("models", "tip_model_best"))
    return table


def score_with_saved_model(session: SparkSession, model_path: str, feature_table: str) -> DataFrame:
    """Load an exported model and score the rows of a feature table with it."""
    model = PipelineModel.load(model_path)
    return tm.predict(model, tm.training_rows(session.table(feature_table)))


def tip_model_export_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train and export the model, then score in a separate session that only sees the saved files."""
    ws, _, _ = _trained(spark, folder, "tip_model_export_score")
    return score_with_saved_model(spark.newSession(), ws.path("models", "tip_model"), ws.table("tip_features"))
