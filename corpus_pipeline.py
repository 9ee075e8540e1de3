"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All
stages except the last return the document columns and drop any others. Every stage handles texts
of any length without truncation and returns no rows for empty input.

    spark-submit <options> corpus_pipeline.py <input folder> <output folder>
"""

import argparse
from contextlib import AbstractContextManager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from vulnscope.llm.near_duplicates import drop_near_duplicates
from vulnscope.llm.queries import (
    build_target_mixture,
    tokenize_and_batch,
    read_table,
    with_quality_scores,
    with_secrets,
)
from vulnscope.llm.secret_scan import redact
from vulnscope.session import build_session, stage_as_parquet, temporary_settings
from vulnscope.sources.files import qualify_path
from vulnscope.sources.store import Changes, Store, StoreError

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# By default, Spark sends texts to Python in 64 MB batches, all held outside the executor heap.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "4m"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Keep all if there are no labels.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. When called
    standalone, this stage lowers the session's Arrow batch size unless it is already configured.
    """
    _set_arrow_batch_size(spark)
    scored_df = with_quality_scores(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored_df.where("predicted = 1").select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the document with the lowest ID in each near-duplicate group.

    Null and empty texts form a single group. Rows with a null ID are not assigned to any group.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`.

    All rows are kept, including duplicates. Rows without secrets (e.g. null text) are unchanged.
    """
    scanned_df = with_secrets(docs.select(DOCUMENT_COLUMNS))
    redacted_df = scanned_df.withColumn("text", redact(col("text"), col("secrets")))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the target data mixture. A document used in two epochs appears twice.

    A null source counts as part of the web domain, and a null language as an "other" language.
    """
    return build_target_mixture(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return padded training batches.

    Null or empty text yields only an end token, long text spans multiple sequences, and duplicate
    rows are packed once per occurrence. When called standalone, this stage lowers the session's
    Arrow batch size unless it is already configured.
    """
    _set_arrow_batch_size(spark)
    return tokenize_and_batch(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with _small_arrow_batches(spark):
        for name, stage_fn in STAGES:
            docs = stage_as_parquet(stage_fn(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run all stages, write their results as Parquet under `output`, and return their paths.

    The batches in `packing` contain the texts from `mixing`. Rerunning an interrupted call resumes
    after the last committed stage. Each output is tied to one input directory, whose tables must
    not change between runs. Raises `StoreError` if `output` was created from a different input.
    """
    store, input_path_hash = (
        Store.open(spark, output),
        sha256(qualify_path(spark, sf_dir).encode()).hexdigest(),
    )
    if any(note != input_path_hash for note in store.notes):
        raise StoreError(f"{output} holds results that were not made from {sf_dir}")
    docs = read_table(spark, sf_dir, "documents")
    with _small_arrow_batches(spark):
        for name, stage_fn in STAGES:
            if name not in store.tables:
                store = store.commit(
                    Changes(replace={name: stage_fn(spark, docs, sf_dir)}),
                    input_path_hash,
                )
            docs = store.read(name)
    return {name: store.tables[name][0] for name, _ in STAGES}


def main(argv: list[str] | None = None) -> None:
    """Run `publish` from the command line and print each stage's output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args(argv)
    for name, path in publish(build_session(), args.input, args.output).items():
        print(name, path)


def _small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that temporarily applies the same limit as `_set_arrow_batch_size`."""
    batch_size = spark.conf.get(_ARROW_BATCH_SETTING, None) or _ARROW_BATCH_BYTES
    return temporary_settings(spark, {_ARROW_BATCH_SETTING: batch_size})


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size for a standalone stage, unless the session already configures it."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


if __name__ == "__main__":
    main()
