"""Diagnosis classifier on the Gold features, the use Gold is prepared for.

Spark ML end to end: code fields are one-hot encoded, measures standardised,
and a logistic regression is fitted on the training rows (record id not
divisible by 5).  Every Gold row is scored with the probability of a positive
diagnosis; held-out rows measure the model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import RecordContract
from ..operators.odds import odds_ratios
from ..presets import CARDIAC
from ..session import run_dir
from . import records


def held_out(contract: RecordContract = CARDIAC, every: int = 5):
    return (F.col(contract.id_column) % every) == 0


def diagnosis_pipeline(contract: RecordContract = CARDIAC) -> Pipeline:
    coded = [f.name for f in contract.coded if f.name != contract.label]
    measures = [f.name for f in contract.ranged]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_code" for c in coded], outputCols=[f"{c}_vec" for c in coded],
        handleInvalid="keep",
    )
    measure_vec = VectorAssembler(inputCols=measures, outputCol="measures")
    scaler = StandardScaler(inputCol="measures", outputCol="measures_scaled",
                            withMean=True, withStd=True)
    features = VectorAssembler(
        inputCols=["measures_scaled", *[f"{c}_vec" for c in coded]], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[encoder, measure_vec, scaler, features, model])


def _prepared(gold: DataFrame, contract: RecordContract) -> DataFrame:
    coded = [f.name for f in contract.coded if f.name != contract.label]
    return gold.select(
        contract.id_column,
        *[F.col(f.name).cast("double").alias(f.name) for f in contract.ranged],
        *[F.col(c).cast("double").alias(f"{c}_code") for c in coded],
        F.col(contract.label).cast("double").alias("label"),
    )


def fit_and_score(gold: DataFrame, model_path: str, contract: RecordContract = CARDIAC
                  ) -> tuple[PipelineModel, DataFrame]:
    """Fit on training rows, save the model to ``model_path``, score every row.

    Scoring uses the saved model as loaded back: a freshly fitted logistic
    regression keeps its training summary, which holds the session and cannot
    be shipped to executors once the session has observed metrics.
    """
    data = (
        _prepared(gold, contract).withColumn("held_out", held_out(contract))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    diagnosis_pipeline(contract).fit(data.filter(~F.col("held_out"))).write().overwrite().save(
        model_path
    )
    model = PipelineModel.load(model_path)
    scored = model.transform(data).select(
        contract.id_column, "held_out", "label",
        vector_to_array("probability")[1].alias("score"),
    )
    return model, scored


def held_out_auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.filter("held_out"))


def target_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every Gold record of the snapshot with a model trained on 4/5 of them."""
    model_path = f"{run_dir(spark, 'classifier')}/model"
    _, scored = fit_and_score(records.gold_frame(spark, data_dir), model_path)
    return scored.select(CARDIAC.id_column, "held_out", "score")


def diagnosis_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each clinical feature goes with the diagnosis, the others held equal.

    The vessel count is a number although the contract lists its values; all other coded fields
    get one term per code.
    """
    numbers = [*[f.name for f in CARDIAC.ranged], "ca"]
    codes = [f.name for f in CARDIAC.coded if f.name not in ("ca", CARDIAC.label)]
    return odds_ratios(records.silver_valid_frame(spark, data_dir), CARDIAC.label, numbers, codes)
