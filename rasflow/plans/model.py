"""Training an alert forest on labelled lines, and checking forests against labels."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasflow.functions.forest import Forest
from rasflow.functions.templates import Template
from rasflow.operators.events import features_of, label_lines
from rasflow.operators.records import spread
from rasflow.operators.scoring import score
from rasflow.operators.structure import accepted_only, fence, structure_lines
from rasflow.schemas import ALERT, FEATURES, NON_ALERT
from rasflow.session import new_work_path
from rasflow.sinks.versions import publish, read_latest
from rasflow.sources.tables import Tables

FIELDS = ["node", "type", "component", "level", "content"]


def accepted_labelled_lines(labelled: DataFrame) -> DataFrame:
    """Structured, accepted labelled lines: ``id, actual`` and the text fields."""
    lines = spread(labelled.select("id", F.col("label").alias("actual"), "message"), ["id"])
    return accepted_only(fence(structure_lines(lines, "message"))).select("id", "actual", *FIELDS)


def labelled_features(labelled: DataFrame, templates: list[Template]) -> DataFrame:
    """``id, actual`` and the 30 model inputs of every accepted labelled line."""
    return features_of(accepted_labelled_lines(labelled), templates, keep=["id", "actual"])


def holdout_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by id: one in five ids (id % 5 = 0) is held out."""
    held = F.pmod(F.col("id"), F.lit(5)) == 0
    return df.filter(~held), df.filter(held)


def forest_pipeline(num_trees: int = 60, max_depth: int = 10, seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="target", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, maxBins=64)
    return Pipeline(stages=[assembler, forest])


def train_forest(training: DataFrame, **params) -> PipelineModel:
    data = training.withColumn("target", F.col("actual").cast("double"))
    return forest_pipeline(**params).fit(data)


def apply_model(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``p_alert`` (probability of an alert) and ``label``."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("p_alert")).withColumn(
        "label", F.when(F.col("p_alert") > 0.5, F.lit(ALERT)).otherwise(F.lit(NON_ALERT)))


def holdout_metrics(scored: DataFrame) -> dict[str, float]:
    """Accuracy of ``label`` against ``actual`` and ROC area of ``p_alert``."""
    acc = scored.agg(F.avg(((F.col("label") == ALERT) == F.col("actual")).cast("double"))).first()[0]
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_alert", labelCol="target",
                                        metricName="areaUnderROC").evaluate(
        scored.withColumn("target", F.col("actual").cast("double")))
    return {"accuracy": float(acc or 0.0), "roc_auc": float(auc), "rows": scored.count()}


def train_and_evaluate(labelled: DataFrame, templates: list[Template], model_path: str,
                       **params) -> tuple[DataFrame, dict[str, float]]:
    """Train on the training ids, save the model, score the held-out ids.

    Returns the held-out predictions and their metrics; the metrics are also
    written next to the model as JSON.
    """
    feats = labelled_features(labelled, templates).checkpoint()
    training, held_out = holdout_split(feats)
    model = train_forest(training, **params)
    model.write().overwrite().save(f"{model_path}/model")
    scored = apply_model(model, held_out, ["id", "actual"]).checkpoint()
    metrics = holdout_metrics(scored)
    spark = labelled.sparkSession
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{model_path}/metrics")
    return scored, metrics


def train_alert_forest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of a forest trained on labelled lines."""
    t = Tables(spark, root)
    scored, _ = train_and_evaluate(t.labelled_lines, t.templates, new_work_path(spark, "alert_forest_model"))
    return scored.select("id", "p_alert", "label")


def exported_forest(spark: SparkSession, path: str) -> DataFrame:
    """A saved MLlib forest over the model inputs as a node table, which every scoring job can use.

    ``path`` is where the random forest model itself was saved, not a pipeline. Its leaves hold class counts; a leaf's
    ``p_alert`` is the share of alerts.
    """
    nodes = spark.read.parquet(f"{path}/data").select(F.col("treeID").alias("tree"), "nodeData.*")
    inner, counts = F.col("leftChild") >= 0, F.col("impurityStats")
    alerts = F.coalesce(F.get(counts, F.lit(1)), F.lit(0.0)) / F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return nodes.select(
        "tree", F.col("id").alias("node"),
        F.when(inner, F.get(F.array(*map(F.lit, FEATURES)), F.col("split.featureIndex"))).alias("feature"),
        F.when(inner, F.get("split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold"),
        F.when(inner, F.col("leftChild")).alias("left"), F.when(inner, F.col("rightChild")).alias("right"),
        F.when(~inner, alerts).alias("p_alert"))


def correct_labels(features: DataFrame, forest: Forest) -> int:
    """How many rows the forest labels as ``actual`` says; a row that it cannot label is not correct."""
    scored = score(features, forest, ["actual"])
    return scored.where((F.col("label") == ALERT) == F.col("actual")).count()


def retrain_forest(labelled: DataFrame, templates: list[Template], forest_path: str, work_path: str, **params) -> DataFrame:
    """Train a forest on the training ids, and put it in place of the stored one if it labels held-out lines better.

    ``forest_path`` is a versioned table (:mod:`rasflow.sinks.versions`); scoring jobs that start later use the new
    forest. The figures of both forests are written to ``work_path/report`` and returned: ``forest, correct, rows, active``.
    """
    spark = labelled.sparkSession
    training, held_out = holdout_split(labelled_features(labelled, templates).checkpoint())
    stored, rows = Forest.from_table(read_latest(spark, forest_path)), held_out.count()
    correct = {"stored": correct_labels(held_out, stored), "new": -1}
    if not training.isEmpty():
        train_forest(training, **params).stages[-1].write().overwrite().save(f"{work_path}/model")
        new = exported_forest(spark, f"{work_path}/model")
        correct["new"] = correct_labels(held_out, Forest.from_table(new))
        if correct["new"] > correct["stored"]:
            publish(forest_path, new)
    better = correct["new"] > correct["stored"]
    report = [("stored", correct["stored"], rows, not better)] + [("new", correct["new"], rows, better)] * (correct["new"] >= 0)
    table = spark.createDataFrame(report, "forest string, correct long, rows long, active boolean").coalesce(1)
    table.write.mode("overwrite").parquet(f"{work_path}/report")
    return spark.read.parquet(f"{work_path}/report")


def confusion_matrix_of(labelled: DataFrame, tables: Tables) -> DataFrame:
    lines = accepted_labelled_lines(labelled)
    scored = label_lines(lines, tables.templates, tables.forest, keep=["id", "actual"])
    return scored.groupBy("actual", F.col("label").alias("predicted")).agg(F.count(F.lit(1)).alias("lines"))


def forest_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (true label, stored forest's label) over accepted labelled lines."""
    t = Tables(spark, root)
    return confusion_matrix_of(t.labelled_lines, t)
