"""Tip regression model on yellow trips: features, training, evaluation, prediction, explanation,
tuning and export.

Features: numeric ``passenger_count``, ``trip_distance``, ``fare_amount``, ``tolls_amount``
(nulls replaced by the training mean) and categorical ``PULocationID``, ``DOLocationID``,
``payment_type`` (one-hot; unseen or null categories map to no column). Label: ``tip_amount``.

The evaluation split is a hash of the row's content, so equal rows fall on one side and
the split is the same on every run. Training is distributed: the linear solver
aggregates the feature cross-products over all partitions in one pass.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORICAL = ("PULocationID", "DOLocationID", "payment_type")
FEATURES = ("passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
            "fare_amount", "tolls_amount")
LABEL = "tip_amount"
FEATURE_TABLE_DDL = ("passenger_count bigint, trip_distance double, PULocationID string, DOLocationID string, "
                     "payment_type string, fare_amount double, tolls_amount double, tip_amount double")
FEATURE_COLUMNS = [*FEATURES, LABEL]
PREDICTION = "predicted_tip_amount"

EVAL_PERCENT = 20


def feature_table(trips: DataFrame) -> DataFrame:
    """Trips with a non-zero fare; IDs as decimal text for one-hot encoding, counts as 64-bit integers."""
    return trips.where(F.col("fare_amount") != 0).select(
        F.col("passenger_count").cast(T.LongType()).alias("passenger_count"),
        F.col("trip_distance").cast(T.DoubleType()).alias("trip_distance"),
        F.col("PULocationID").cast(T.StringType()).alias("PULocationID"),
        F.col("DOLocationID").cast(T.StringType()).alias("DOLocationID"),
        F.col("payment_type").cast(T.StringType()).alias("payment_type"),
        F.col("fare_amount").cast(T.DoubleType()).alias("fare_amount"),
        F.col("tolls_amount").cast(T.DoubleType()).alias("tolls_amount"),
        F.col("tip_amount").cast(T.DoubleType()).alias("tip_amount"),
    )


def training_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col(LABEL).isNotNull())


def is_eval(percent: int = EVAL_PERCENT) -> Column:
    """Rows of the evaluation split: a hash of the whole row, so equal rows land together."""
    content = F.xxhash64(*[F.col(c) for c in FEATURE_COLUMNS])
    return F.pmod(content, F.lit(100)) < percent


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    flagged = rows.withColumn("__eval", is_eval())
    return (flagged.where(~F.col("__eval")).drop("__eval"), flagged.where(F.col("__eval")).drop("__eval"))


def pipeline(reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    numeric_in = [f"{c}__num" for c in NUMERIC]
    numeric_out = [f"{c}__imp" for c in NUMERIC]
    index_out = [f"{c}__idx" for c in CATEGORICAL]
    onehot_out = [f"{c}__vec" for c in CATEGORICAL]
    stages = [
        Imputer(inputCols=numeric_in, outputCols=numeric_out, strategy="mean"),
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=index_out, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=index_out, outputCols=onehot_out, dropLast=True),
        VectorAssembler(inputCols=[*numeric_out, *onehot_out], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION,
                         regParam=reg_param, elasticNetParam=elastic_net, standardization=True),
    ]
    return Pipeline(stages=stages)


def with_numeric_inputs(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}__num": F.col(c).cast(T.DoubleType()) for c in NUMERIC})


def train(train_rows: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0) -> PipelineModel:
    return pipeline(reg_param, elastic_net).fit(with_numeric_inputs(train_rows))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows' own columns plus the model's prediction."""
    return model.transform(with_numeric_inputs(rows)).select(*rows.columns, PREDICTION)


def regression_metrics(baseline: Column | None = None) -> list[Column]:
    err = F.col(LABEL) - F.col(PREDICTION)
    metrics = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        (F.lit(1.0) - F.sum(err * err) / (F.var_pop(LABEL) * F.count(F.lit(1)))).alias("r2"),
    ]
    if baseline is not None:
        metrics.append(F.avg(F.abs(F.col(LABEL) - baseline)).alias("baseline_mae"))
    return metrics


@dataclass
class TrainedTipModel:
    model: PipelineModel
    train_rows: DataFrame
    eval_rows: DataFrame
    train_mean_tip: float


def fit_tip_model(features: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0) -> TrainedTipModel:
    rows = training_rows(features)
    train_rows, eval_rows = split(rows)
    model = train(train_rows, reg_param, elastic_net)
    mean_tip = train_rows.agg(F.avg(LABEL)).first()[0]
    return TrainedTipModel(model, train_rows, eval_rows, mean_tip)


def split_report(trained: TrainedTipModel) -> DataFrame:
    """Per split: rows, the model's MAE, the MAE of predicting the training mean, and R2."""
    scored = (predict(trained.model, trained.train_rows).withColumn("split", F.lit("train"))
              .unionByName(predict(trained.model, trained.eval_rows).withColumn("split", F.lit("eval"))))
    metrics = regression_metrics(F.lit(trained.train_mean_tip))
    return scored.groupBy("split").agg(*metrics).select("split", "rows", "mean_absolute_error", "baseline_mae", "r2")


MEDIAN_ACCURACY = 10_000


def evaluate(scored: DataFrame) -> DataFrame:
    """MAE, MSE, median absolute error, R2 and explained variance in one aggregate."""
    err = F.col(LABEL) - F.col(PREDICTION)
    n = F.count(F.lit(1))
    return scored.agg(
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.percentile_approx(F.abs(err), 0.5, MEDIAN_ACCURACY).alias("median_absolute_error"),
        (F.lit(1.0) - F.sum(err * err) / (F.var_pop(LABEL) * n)).alias("r2_score"),
        (F.lit(1.0) - F.var_pop(err) / F.var_pop(LABEL)).alias("explained_variance"),
    )


def feature_info(rows: DataFrame) -> DataFrame:
    """Per input feature: range, centre, spread, categories and nulls, in one aggregate."""
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast(T.DoubleType())
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.percentile_approx(x, 0.5, MEDIAN_ACCURACY).alias(f"{c}__median"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    for c in CATEGORICAL:
        aggs += [F.count_distinct(c).alias(f"{c}__categories"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    agg = rows.agg(*aggs)
    none = F.lit(None).cast(T.DoubleType())
    structs = []
    for c in FEATURES:
        if c in NUMERIC:
            structs.append(F.struct(F.lit(c).alias("input"), F.col(f"{c}__min").alias("min"),
                                    F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                                    F.col(f"{c}__median").alias("median"), F.col(f"{c}__stddev").alias("stddev"),
                                    F.lit(None).cast(T.LongType()).alias("category_count"),
                                    F.col(f"{c}__nulls").cast(T.LongType()).alias("null_count")))
        else:
            structs.append(F.struct(F.lit(c).alias("input"), none.alias("min"), none.alias("max"),
                                    none.alias("mean"), none.alias("median"), none.alias("stddev"),
                                    F.col(f"{c}__categories").cast(T.LongType()).alias("category_count"),
                                    F.col(f"{c}__nulls").cast(T.LongType()).alias("null_count")))
    return agg.select(F.inline(F.array(*structs)))


@dataclass
class Explainer:
    """Linear attributions of a trained tip model, as column expressions."""

    intercept: float
    numeric_weights: dict[str, float]
    numeric_means: dict[str, float]
    level_weights: dict[str, dict[str, float]]
    level_mean_weight: dict[str, float]

    @property
    def baseline(self) -> float:
        return (self.intercept + sum(self.numeric_weights[c] * self.numeric_means[c] for c in NUMERIC)
                + sum(self.level_mean_weight.values()))

    def attribution(self, feature: str) -> Column:
        if feature in NUMERIC:
            x = F.col(feature).cast(T.DoubleType())
            return F.coalesce(F.lit(self.numeric_weights[feature]) * (x - F.lit(self.numeric_means[feature])),
                              F.lit(0.0))
        weights = self.level_weights[feature]
        if weights:
            lookup = F.create_map(*[v for k, w in weights.items() for v in (F.lit(k), F.lit(w))])
            own = F.coalesce(lookup[F.col(feature)], F.lit(0.0))
        else:
            own = F.lit(0.0)
        return own - F.lit(self.level_mean_weight[feature])


def explainer(trained: TrainedTipModel) -> Explainer:
    """Weights from the fitted model; level frequencies from the training rows (one aggregate each)."""
    stages = trained.model.stages
    imputer, indexer, lr = stages[0], stages[1], stages[-1]
    coefficients = list(lr.coefficients.toArray())
    numeric_weights = dict(zip(NUMERIC, coefficients[:len(NUMERIC)]))
    means = imputer.surrogateDF.first().asDict()
    numeric_means = {c: means[f"{c}__num"] for c in NUMERIC}
    level_weights, position = {}, len(NUMERIC)
    for c, labels in zip(CATEGORICAL, indexer.labelsArray):
        # The indexer adds a bucket for unseen and null values after the labels; one-hot drops
        # that last bucket, so each label has one column and the bucket has weight 0.
        level_weights[c] = dict(zip(labels, coefficients[position:position + len(labels)]))
        position += len(labels)
    if position != len(coefficients):
        raise ValueError(f"model has {len(coefficients)} weights, expected {position}")
    # Level frequencies of all categorical features in one aggregate (at most one row per level).
    levels = trained.train_rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in CATEGORICAL])).alias("x"))
    counts = levels.groupBy("x.feature", "x.level").count().collect()
    totals = {c: sum(r["count"] for r in counts if r.feature == c) for c in CATEGORICAL}
    level_mean = {c: 0.0 for c in CATEGORICAL}
    for r in counts:
        if r.level is not None and totals[r.feature]:
            level_mean[r.feature] += level_weights[r.feature].get(r.level, 0.0) * r["count"] / totals[r.feature]
    return Explainer(lr.intercept, numeric_weights, numeric_means, level_weights, level_mean)


TOP_K = 3


def explain(trained: TrainedTipModel, rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Prediction, the baseline prediction, and the ``k`` largest attributions by magnitude."""
    ex = explainer(trained)
    scored = predict(trained.model, rows)
    items = [F.struct((-F.abs(ex.attribution(c))).alias("rank"), F.lit(c).alias("feature"),
                      ex.attribution(c).alias("attribution")) for c in FEATURES]
    top = F.transform(F.slice(F.sort_array(F.array(*items)), 1, k),
                      lambda s: F.struct(s["feature"].alias("feature"), s["attribution"].alias("attribution")))
    return scored.select(*rows.columns, PREDICTION, F.lit(ex.baseline).alias("baseline_prediction_value"),
                         top.alias("top_feature_attributions"))


L2_CHOICES = (0.0, 0.1, 1.0, 10.0)
L1_RANGE = (0.0, 20.0)


def regularization(l1: float, l2: float) -> tuple[float, float]:
    """Separate L1 and L2 strengths as Spark's (regParam, elasticNetParam)."""
    total = l1 + l2
    return total, (l1 / total if total > 0 else 0.0)


def tune(features: DataFrame, trials: int = 5, parallel: int = 2, seed: int = 7) -> tuple[DataFrame, PipelineModel]:
    """Train ``trials`` regularization settings, ``parallel`` at a time, on one split; mark the best by eval R2."""
    rng = random.Random(seed)
    settings = [(i + 1, rng.uniform(*L1_RANGE), rng.choice(L2_CHOICES)) for i in range(trials)]
    rows = training_rows(features)
    train_rows, eval_rows = split(rows)

    def run(setting):
        trial_id, l1, l2 = setting
        reg, mix = regularization(l1, l2)
        model = train(train_rows, reg, mix)
        metrics = predict(model, eval_rows).agg(*regression_metrics()).first()
        return trial_id, l1, l2, metrics["mean_absolute_error"], metrics["r2"], model

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, settings))
    best = max(results, key=lambda r: (r[4] if r[4] is not None else float("-inf"), -r[0]))
    spark = features.sparkSession
    table = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[0] == best[0]) for r in results],
        "trial_id bigint, l1_reg double, l2_reg double, mean_absolute_error double, r2_score double, "
        "is_optimal boolean")
    return table, best[5]
