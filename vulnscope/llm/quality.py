"""Text quality classifier: a linear SVM over naive Bayes features (NBSVM).

Each n-gram in a text is weighted by its log-count ratio between high-quality and low-quality texts
(Wang and Manning, "Baselines and Bigrams", 2012). The hinge loss is minimised by dual
coordinate descent (Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM",
2008).
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from vulnscope.llm.arrays import balanced_slices, mix64, pack_bytes
from vulnscope.llm.expressions import text_or_empty
from vulnscope.llm.words import Words, ngram_hashes

logger = logging.getLogger(__name__)

_FEATURE_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_BITS
_BATCH_BYTES = 1024 * 1024

_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3)

_TOLERANCE = 0.05
# Chosen so that a text on the SVM margin scores 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM with log-count `ratios` and learned `weights` for all hashed n-grams."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    converged: bool = True

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text, with 0.5 on the decision boundary."""
        features, offsets = _hashed_ngram_features(texts)
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
        dot_products = np.add.reduceat(values * self.weights[features], offsets[:-1])
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return 0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 48 * 1024 * 1024,
    cost: float = 1.0,
    max_epochs: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a binary classifier on the texts in `docs` and the 0/1 labels in `labels`.

    The model is fitted on whole labelled documents, sampled by id hash: at most `max_rows`, up to
    and including the one that reaches `max_bytes` of text. These limits bound the single task that
    runs the solver. `cost` is the SVM's C parameter, trading hinge loss against regularisation. If
    the solver has not converged after `max_epochs` epochs, a warning is logged and the model's
    `converged` flag is false.

    Rows with a null id or label, labels other than 0 and 1, and ids with conflicting labels are
    ignored. Duplicate documents count once, and null text is treated as empty. With no training
    examples, every text scores 0.5. Other columns are not read.
    """
    texts = docs.select(
        col(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(texts.select("id"), "id", "left_semi")
        .select("id", "label", xxhash64("id").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )

    @arrow_udf("binary")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pack_bytes(*_hashed_ngram_features(chunk))
                for chunk in _split_into_batches(batch)
            ]
        )

    def fit(examples: pa.Table) -> pa.Table:
        order = np.argsort(examples["draw"].to_numpy())
        packed = examples["features"]
        rows = [np.frombuffer(packed[i].as_buffer(), np.uint32) for i in order]
        signs = 2 * examples["label"].to_numpy()[order] - 1
        ratios = log_count_ratios(rows, signs, _NUM_FEATURES).astype(np.float32)
        weights, bias, converged = dual_coordinate_descent(
            rows, signs, ratios, cost, max_epochs
        )
        vectors = np.stack([ratios, weights.astype(np.float32)])
        return pa.table(
            {"vectors": [vectors.tobytes()], "bias": [bias], "converged": [converged]}
        )

    preceding_bytes = F.sum("bytes").over(Window.orderBy("draw")) - col("bytes")
    model_rows = (
        texts.join(broadcast(sampled_labels), "id")
        .withColumns({"bytes": length("text"), "features": extract_features("text")})
        .groupBy("draw", "label")
        .agg(F.max("bytes").alias("bytes"), F.max("features").alias("features"))
        .withColumn("fits", preceding_bytes < max_bytes)
        .where("fits")
        .groupBy("fits")
        .applyInArrow(fit, "vectors binary, bias double, converged boolean")
        .collect()
    )
    if not model_rows:
        return QualityModel(*np.zeros((2, _NUM_FEATURES), np.float32), bias=0.0)
    vectors, bias, converged = model_rows[0]
    if not converged:
        logger.warning(
            "The quality model had not converged after %d epochs", max_epochs
        )
    return QualityModel(
        *np.frombuffer(vectors, np.float32).reshape(2, -1), bias, converged
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace `score` (0 to 1, over the full text) and `predicted` (1 if `score` >= 0.5).

    Rows are scored independently. All rows and other columns are preserved, so empty input gives
    empty output. Null text is scored as an empty string.
    """

    @arrow_udf("double")
    def quality_score(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.scores(chunk) for chunk in _split_into_batches(batch)]
            )
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    score = quality_score.asNondeterministic()(
        text_or_empty(text_column).cast("binary")
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def log_count_ratios(
    rows: list[np.ndarray], signs: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each binary feature's relative frequency, positive over negative.

    Two pseudocounts are split between the classes by size, so an unseen feature is neutral.
    """
    counts = np.zeros((2, num_features))
    for row, sign in zip(rows, signs):
        counts[int(sign > 0), row] += 1
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    negative, positive = counts / class_totals + 2 / class_totals.sum()
    return np.log(positive / negative)


def dual_coordinate_descent(
    rows: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_epochs: int,
) -> tuple[np.ndarray, float, bool]:
    """Minimise the hinge loss for up to `max_epochs` and return (weights, bias, converged).

    Each row holds indices into `ratios`, and the resulting feature vector is L2-normalised.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            row = rows[i].astype(np.intp)
            values = ratios[row].astype(np.float64)
            values /= np.sqrt(values @ values) or 1
            gradient = signs[i] * (weights[row] @ values + bias) - 1
            curvature = values @ values + 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[row] += step * signs[i] * values
                bias += step * signs[i]
                max_step = max(max_step, abs(step) * curvature)
        if max_step < _TOLERANCE:
            return weights, float(bias), True
    return weights, float(bias), False


def _split_into_batches(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy()
    return (texts[rows] for rows in balanced_slices(sizes, _BATCH_BYTES))


def _hashed_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array with per-text offsets.

    N-grams are built from words and from word shapes, which generalise to unseen words. An extra
    indicator encodes the log-scale length bucket, so even an empty text has a feature.
    """
    words = Words(texts)
    hashes = words.hashes()[0]
    text_ids = np.arange(len(texts) + 1)
    length_buckets = np.round(2 * np.log2(words.counts + 1)).astype(np.uint64)
    ngrams = [(text_ids[:-1], mix64(~length_buckets))]
    for tokens, ngram_sizes in (hashes, _WORD_NGRAM_SIZES), (
        _word_shape_hashes(words, hashes),
        _SHAPE_NGRAM_SIZES,
    ):
        for n in ngram_sizes:
            starts = np.flatnonzero(words.begins_run(n))
            ngrams.append((words.text_of[starts], ngram_hashes(tokens, starts, n)))

    shift = np.uint64(64 - _FEATURE_BITS)
    keys = [
        text_id << _FEATURE_BITS | (ngram >> shift).view(np.int64)
        for text_id, ngram in ngrams
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys, text_ids << _FEATURE_BITS)
    return (keys & (_NUM_FEATURES - 1)).astype(np.uint32), offsets


def _word_shape_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's character classes and whether it repeats the previous word."""
    char_classes = np.zeros(256, np.uint64)
    for bit, byte in enumerate(b for b in range(0x21, 0x7F) if not chr(b).isalnum()):
        char_classes[byte] = 16 << bit
    char_classes[ord("a") : ord("z") + 1] = 2
    char_classes[ord("A") : ord("Z") + 1] = 4
    char_classes[ord("0") : ord("9") + 1] = 8
    shapes = np.bitwise_or.reduceat(
        char_classes[words.letters], words.letter_offsets[:-1]
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (np.diff(words.text_of) == 0)
    return mix64(shapes + np.uint64(1))
