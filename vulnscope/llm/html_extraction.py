"""Main text extraction from web pages, using a linear-chain CRF to classify text blocks."""

import json
import logging
from dataclasses import asdict
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from vulnscope.llm.chain_crf import LinearChainCRF, LabelledSequences, fit_crf
from vulnscope.llm.expressions import text_or_empty
from vulnscope.llm.page_blocks import LINK_TYPES, Page
from vulnscope.llm.page_labels import generate_synthetic_layouts, label_by_markup
from vulnscope.session import materialize
from vulnscope.sources import files

logger = logging.getLogger(__name__)

_PAGES_PER_TASK = 200
_FEATURES_TYPE = pa.list_(pa.list_(pa.string()))
_PAGE_FEATURES_TYPE = pa.struct(
    {"features": _FEATURES_TYPE, "links": pa.list_(pa.int8())}
)


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, html_column: str = "html"
) -> DataFrame:
    """Add or replace the `text` column with the blocks that the model classifies as main text.

    Character references are decoded, whitespace within a block (including `<br>`) is collapsed to
    one space, and blocks are joined by newlines in page order. Scripts, styles, comments, controls
    and hidden elements are always excluded. No shuffle is required.

    Rows are processed independently, so duplicates and all other columns are preserved. A null or
    empty page, or one without an article, produces an empty string. Pages are parsed in full
    regardless of length, nesting depth or malformed markup, and invalid UTF-8 bytes become
    replacement characters. A block is kept if its scores tie. Empty input returns no rows.
    """

    def extract_text(html: bytes) -> str:
        page = Page(html.decode(errors="replace"))
        labels = model.decode(page.features(), page.links())
        return "\n".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    @arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text(html.as_py()) for html in batch), pa.string(), size=len(batch)
        )

    return pages.withColumn(
        "text", extract_text_udf(text_or_empty(html_column).cast("binary"))
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 5_000,
    max_blocks: int = 100_000,
    penalty: float = 1.0,
    max_steps: int = 300,
) -> LinearChainCRF:
    """Train a CRF to separate main text from boilerplate, on pages labelled by `page_labels`.

    The model is fitted on whole pages sampled by content hash: at most `max_pages`, up to and
    including the page that reaches `max_blocks`. Features are extracted on the executors, and these
    limits bound the size of the single task that maximises the likelihood. If the fit does not
    converge within `max_steps`, a warning is logged and the model's `converged` flag is false.

    Pages are deduplicated, and those without exactly one non-null label per block are ignored.
    With no training examples, the model keeps every block.
    """

    @arrow_udf(from_arrow_type(_PAGE_FEATURES_TYPE))
    def extract_features_udf(batch: pa.Array) -> pa.Array:
        pages = (Page(html.as_py().decode(errors="replace")) for html in batch)
        return pa.array(
            [(page.features(), page.links()) for page in pages], _PAGE_FEATURES_TYPE
        )

    def fit(examples: pa.Table) -> pa.Table:
        links, labels = (
            pc.list_value_length(examples[name]) for name in ("links", "is_main")
        )
        valid_pages = examples.filter(pc.equal(links, labels)).sort_by("draw")
        list_columns = valid_pages.select(["features", "links", "is_main"]).columns
        blocks, links, labels = (
            pc.list_flatten(column).combine_chunks() for column in list_columns
        )
        encoded = blocks.flatten().dictionary_encode()
        columns = encoded.indices, pc.list_parent_indices(blocks), links, labels
        sequences = LabelledSequences(
            *[np.asarray(column).astype(np.intp) for column in columns]
        )
        model = fit_crf(
            sequences,
            encoded.dictionary.to_pylist(),
            len(LINK_TYPES),
            penalty,
            max_steps,
        )
        return pa.table({"model": [json.dumps(asdict(model))]})

    examples_df = labelled_pages.select(
        text_or_empty("html").alias("html"), "is_main"
    ).where("size(is_main) > 0 AND size(array_compact(is_main)) = size(is_main)")
    preceding_blocks = F.sum(size("is_main")).over(Window.orderBy("draw")) - size(
        "is_main"
    )
    sample_df = sample_pages(examples_df, max_pages, "html")
    training_df = materialize(
        sample_df.withColumn("fits", preceding_blocks < max_blocks).where("fits")
    )
    model_rows = (
        _repartition_sample(training_df)
        .withColumn("described", extract_features_udf(col("html").cast("binary")))
        .select("fits", "draw", "is_main", "described.*")
        .groupBy("fits")
        .applyInArrow(fit, "model string")
        .collect()
    )
    if not model_rows:
        return LinearChainCRF({}, np.zeros((len(LINK_TYPES), 2, 2)).tolist())
    model = LinearChainCRF(**json.loads(model_rows[0].model))
    if not model.converged:
        logger.warning("The extractor was still improving after %d steps", max_steps)
    return model


def evaluate_extractor(labelled_pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Evaluate a model on labelled pages, which should be held out from training.

    Returns one row with the number of `pages`, the number of `exact_pages` (every block classified
    correctly) and the character-level `precision` and `recall` of main text, each null if its
    denominator is zero. All rows count except those without exactly one non-null label per block.
    """
    counts_type = pa.struct(dict.fromkeys(("kept", "wanted", "both"), pa.int64()))

    def count_chars(html: bytes, expected: list[bool] | None) -> tuple[int, ...] | None:
        page = Page(html.decode(errors="replace"))
        if expected is None or None in expected or len(expected) != len(page.blocks):
            return None
        predicted = model.decode(page.features(), page.links())
        lengths = [len(block.text) for block in page.blocks]
        return tuple(
            sum(compress(lengths, mask))
            for mask in (predicted, expected, map(min, predicted, expected))
        )

    @arrow_udf(from_arrow_type(counts_type))
    def count_chars_udf(pages: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(
            [
                count_chars(html.as_py(), mask.as_py())
                for html, mask in zip(pages, labels)
            ],
            counts_type,
        )

    char_counts = count_chars_udf(
        text_or_empty("html").cast("binary"), "is_main"
    ).alias("chars")
    return labelled_pages.select(char_counts).selectExpr(
        "count(chars) AS pages",
        "count_if(chars.kept = chars.both AND chars.wanted = chars.both) AS exact_pages",
        "try_divide(sum(chars.both), sum(chars.kept)) AS precision",
        "try_divide(sum(chars.both), sum(chars.wanted)) AS recall",
    )


def save_extractor(spark: SparkSession, model: LinearChainCRF, path: str) -> None:
    """Save a model to a new JSON file so that extraction stays consistent across crawls."""
    files.create_text_file(
        spark, files.qualify_path(spark, path), json.dumps(asdict(model))
    )


def load_extractor(spark: SparkSession, path: str) -> LinearChainCRF:
    """Load a model saved by `save_extractor`."""
    return LinearChainCRF(**json.loads(files.read_text(spark, path)))


def build_weakly_labelled_pages(
    pages: DataFrame,
    max_pages: int = 300,
    n_layouts: int = 900,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Build training data for an unlabelled crawl from up to `max_pages` pages sampled by id.

    The result contains the sampled pages whose markup identifies the article, plus about
    `n_layouts` synthetic layouts filled with text from the sample.
    """
    source_df = pages.select(col(id_column).alias("id"), col(html_column).alias("html"))
    sample_df = materialize(sample_pages(source_df, max_pages, "id"))
    layouts_per_page = -(-n_layouts // max(sample_df.count(), 1))
    synthetic_df = generate_synthetic_layouts(
        _repartition_sample(sample_df), layouts_per_page
    )
    return materialize(label_by_markup(sample_df).union(synthetic_df))


def sample_pages(pages: DataFrame, max_pages: int, key_column: str) -> DataFrame:
    """Sample up to `max_pages` distinct keys, returning one row per key with its hash as `draw`.

    The hashes are selected first, so only the sampled pages are shuffled.
    """
    hashed_df = pages.withColumn("draw", xxhash64(key_column))
    sampled_hashes_df = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    return (
        hashed_df.join(broadcast(sampled_hashes_df), "draw", "left_semi")
        .groupBy("draw")
        .agg(F.max(struct(*pages.columns)).alias("page"))
        .select("draw", "page.*")
    )


def _repartition_sample(sample: DataFrame) -> DataFrame:
    """Repartition based on page count, as Spark would run a sample this small in a single task."""
    return sample.repartition(sample.count() // _PAGES_PER_TASK + 1, "draw")
