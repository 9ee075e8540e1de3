"""Shared steps for supervised models: split, train, save, score and evaluate."""

import logging
import uuid

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    try_divide,
    when,
)

from vulnscope.operators.keys import union_all, join_summary
from vulnscope.operators.placement import repartition_deterministically
from vulnscope.session import materialize
from vulnscope.sources.store import Store

logger = logging.getLogger(__name__)

TRAIN, TEST, SCORE = "train", "test", "score"

_TEST_SPLIT_MODULUS = 5
_NUM_FEATURES = 2**16
_ROC_STEPS = 10_000


def split_by_id(id_column: str, is_labelled: Column) -> Column:
    """Split labelled rows 80/20 into `train` and `test` by id, and assign the rest to `score`."""
    is_held_out = col(id_column) % _TEST_SPLIT_MODULUS == 0
    return when(~is_labelled, SCORE).when(is_held_out, TEST).otherwise(TRAIN)


def train_and_save(
    examples: DataFrame,
    key: str,
    estimator: Estimator,
    priors: list[float],
    output: str,
) -> str:
    """Fit a model on the training set, save it under `output` and return its path.

    The model predicts `target` from `terms`. Each value in `priors` adds a synthetic example with
    no terms, which keeps the fit well defined when the training set is small, constant or empty.
    """
    prior_rows = examples.sparkSession.range(1, numPartitions=1).select(
        array().cast("array<string>").alias("terms"),
        explode(lit(priors)).alias("target"),
    )
    train_rows = examples.where(col("split") == TRAIN).select(key, "terms", "target")
    train_df = repartition_deterministically(
        union_all([train_rows, prior_rows]), key, "target"
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    model = estimator.fit(
        materialize(hasher.transform(train_df).select("features", "target"))
    )
    model_path = f"{output}/model/{uuid.uuid4().hex}"
    PipelineModel([hasher, model]).save(model_path)
    return model_path


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model published to `output`. The model expects a `terms` input column."""
    return PipelineModel.load(Store.open(spark, output).read("quality").first().model)


def publish_metrics(metrics: DataFrame, model_path: str, output: str) -> None:
    """Write the metrics and model path to the single-row `quality` table and log them."""
    store = Store.open(metrics.sparkSession, output)
    updated_store = store.write(quality=metrics.withColumn("model", lit(model_path)))
    logger.info(
        "Quality on the test rows: %s", updated_store.read("quality").first().asDict()
    )


def evaluate_classifier(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and the predicted and actual positive rates on the test set."""
    test_df = scored.where(col("split") == TEST)
    cumulative_negatives = F.sum("negatives").over(Window.orderBy("step"))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    auc = (
        test_df.groupBy(floor(col("probability") * _ROC_STEPS).alias("step"))
        .agg(
            count_if("label").alias("positives"),
            count_if(~col("label")).alias("negatives"),
        )
        .withColumn("outranked", cumulative_negatives - col("negatives") / 2)
        .agg(try_divide(expr("sum(positives * outranked)"), pair_count).alias("auc"))
    )
    calibration = test_df.selectExpr(
        "count(*) AS test_rows",
        "avg(probability) AS mean_probability",
        "avg(int(label)) AS share",
    )
    return join_summary(calibration, auc)
