"""Train each model on the warehouse tables in a data directory and return its predictions.

The model and its metrics are written to `output`, which defaults to a new path in the session's
shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from vulnscope.models import clustering, predictors
from vulnscope.session import new_scratch_path
from vulnscope.sources.warehouse import read_warehouse


def predict_critical_exposure(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Predict each image's probability of having a critical vulnerability, to prioritise scans."""
    warehouse = read_warehouse(spark, data_dir)
    return predictors.predict_critical_exposure(
        warehouse, output or new_scratch_path(spark, "model")
    )


def predict_scan_failure(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Predict each image's probability of a pull or scan failure, to conserve scanner quota."""
    warehouse = read_warehouse(spark, data_dir)
    return predictors.predict_scan_failure(
        warehouse, output or new_scratch_path(spark, "model")
    )


def expected_finding_count(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Estimate the expected number of findings for each scanned image."""
    warehouse = read_warehouse(spark, data_dir)
    return predictors.expected_finding_count(
        warehouse, output or new_scratch_path(spark, "model")
    )


def infer_unrated_severity(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Predict the severity of each vulnerability that has findings, including unrated ones."""
    warehouse = read_warehouse(spark, data_dir)
    return predictors.infer_unrated_severity(
        warehouse, output or new_scratch_path(spark, "model")
    )


def cluster_severity_profiles(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Group scanned images into six clusters by severity distribution."""
    warehouse = read_warehouse(spark, data_dir)
    return clustering.cluster_severity_profiles(
        warehouse, output or new_scratch_path(spark, "model")
    )
