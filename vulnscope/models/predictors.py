"""Supervised models for critical exposure, scan failure, finding counts and advisory severity."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, lit, log1p, median, when

from vulnscope.analytics.findings import (
    get_critical_vulnerability_ids,
    with_finding_counts,
)
from vulnscope.functions.images import has_failed, has_succeeded
from vulnscope.functions.severity import severity_rank
from vulnscope.models import training
from vulnscope.models.features import (
    size_terms,
    vulnerability_terms,
    with_listing_terms,
)
from vulnscope.operators.keys import scalar
from vulnscope.operators.placement import spread
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse

# Without standardisation, regularisation shrinks rare terms more than common ones.
_FIT_OPTIONS = {"labelCol": "target", "standardization": False, "maxIter": 30}

_LEAST_SEVERE_RANK = 5


def predict_critical_exposure(warehouse: Warehouse, output: str) -> DataFrame:
    """Predict each image's `probability` of a critical vulnerability from catalog metadata only."""
    exposed_images = (
        warehouse.findings.join(
            get_critical_vulnerability_ids(warehouse), "vulnerability_id"
        )
        .select("image_id", lit(True).alias("exposed"))
        .distinct()
    )
    label = when(has_succeeded(), col("exposed").isNotNull())
    images = warehouse.images.join(exposed_images, "image_id", "left").withColumn(
        "label", label
    )
    return _classify_images(images, output, penalty=0.001)


def predict_scan_failure(warehouse: Warehouse, output: str) -> DataFrame:
    """Predict each image's `probability` of a pull or scan failure from catalog metadata only."""
    label = when(has_failed(), True).when(has_succeeded(), False)
    return _classify_images(
        warehouse.images.withColumn("label", label), output, penalty=0.003
    )


def expected_finding_count(warehouse: Warehouse, output: str) -> DataFrame:
    """Return actual and expected finding counts for each successfully scanned image.

    The expected count is predicted from the image's size, age and other catalog metadata.
    """
    images = with_finding_counts(
        warehouse.images.where(has_succeeded()), warehouse.findings
    )
    examples = with_listing_terms(
        materialize(spread(images, "image_id")), *size_terms()
    ).select(
        "image_id",
        training.split_by_id("image_id", lit(True)).alias("split"),
        "findings",
        log1p("findings").alias("target"),
        "terms",
    )
    estimator = LinearRegression(regParam=0.003, **_FIT_OPTIONS)
    model_path = training.train_and_save(
        examples, "image_id", estimator, [0.0, 1.0], output
    )
    scored = PipelineModel.load(model_path).transform(examples)
    scored = scored.withColumn("prediction", greatest("prediction", lit(0.0)))

    metrics = _test_rows_with_baseline(scored, avg("target")).selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(prediction - target, 2))) AS log_error",
        "sqrt(avg(pow(baseline - target, 2))) AS baseline_log_error",
    )
    training.publish_metrics(metrics, model_path, output)
    return scored.selectExpr(
        "image_id", "split", "findings", "expm1(prediction) expected_findings"
    )


def infer_unrated_severity(warehouse: Warehouse, output: str) -> DataFrame:
    """Predict the severity of each vulnerability that has findings.

    `predicted_rank` ranges from 1 (critical) to 5 (negligible).
    """
    known_rank = when(severity_rank() <= _LEAST_SEVERE_RANK, severity_rank())
    examples = materialize(
        vulnerability_terms(warehouse).select(
            "vulnerability_name",
            training.split_by_id("vulnerability_id", known_rank.isNotNull()).alias(
                "split"
            ),
            known_rank.alias("known_rank"),
            known_rank.cast("double").alias("target"),
            "terms",
        )
    )
    estimator = LinearRegression(regParam=0.0003, **_FIT_OPTIONS)
    model_path = training.train_and_save(
        examples, "vulnerability_name", estimator, [2.0, 4.0], output
    )
    rank = expr(f"int(greatest(1, least({_LEAST_SEVERE_RANK}, rint(prediction))))")
    scored = (
        PipelineModel.load(model_path)
        .transform(examples)
        .withColumn("predicted_rank", rank)
    )

    metrics = _test_rows_with_baseline(scored, median("target")).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted_rank - target)) AS rank_error",
        "avg(abs(baseline - target)) AS baseline_rank_error",
    )
    training.publish_metrics(metrics, model_path, output)
    return scored.select("vulnerability_name", "split", "known_rank", "predicted_rank")


def _classify_images(images: DataFrame, output: str, penalty: float) -> DataFrame:
    examples = with_listing_terms(materialize(spread(images, "image_id"))).select(
        "image_id",
        training.split_by_id("image_id", col("label").isNotNull()).alias("split"),
        "label",
        col("label").cast("double").alias("target"),
        "terms",
    )
    estimator = LogisticRegression(regParam=penalty, **_FIT_OPTIONS)
    model_path = training.train_and_save(
        examples, "image_id", estimator, [0.0, 1.0], output
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    scored = PipelineModel.load(model_path).transform(examples)
    scored = scored.select("image_id", "split", "label", probability)
    training.publish_metrics(training.evaluate_classifier(scored), model_path, output)
    return scored


def _test_rows_with_baseline(scored: DataFrame, baseline_agg: Column) -> DataFrame:
    """Return the test rows with a constant `baseline` prediction computed from the training set."""
    baseline = scalar(scored.where(col("split") == training.TRAIN), baseline_agg)
    return scored.where(col("split") == training.TEST).withColumn("baseline", baseline)
