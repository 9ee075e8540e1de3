"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality), `embeddings` (vec_id, embedding), `pages` (page_id, url, html) and `benchmark` (text) as
Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from vulnscope.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN, text_or_empty
from vulnscope.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    build_weakly_labelled_pages,
)
from vulnscope.llm.importance import importance_resample
from vulnscope.llm.maxscore import quantize, top_inner_products
from vulnscope.llm.mixing import MixtureLevel, mix_sources
from vulnscope.llm.multiprobe import nearest_neighbours
from vulnscope.llm.near_duplicates import near_duplicate_classes
from vulnscope.llm.packing import build_padded_batches
from vulnscope.llm.quality import fit_quality_model, score_quality
from vulnscope.llm.randomness import fit_randomness_model, build_labelled_samples
from vulnscope.llm.secret_scan import RULE_KINDS, find_secrets
from vulnscope.llm.substrings import remove_repeated_passages
from vulnscope.llm.token_counts import count_tokens, resolve_tokenizer_path
from vulnscope.llm.token_ids import encode_tokens

# Tokenizer model, its unknown (padding) and end token ids, and the byte width of a token id.
TOKENIZER = "piece_bpe_32k.model"
PAD_ID, END_ID, TOKEN_BYTES = 0, 2, 2

CONTEXT_TOKENS = 4096
RESAMPLING_SEED = 2024

# Target data mixture. Sources not listed under a domain default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.2, "news": 0.15, "science": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of those spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return with_secrets(
        read_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(TOKENIZER)).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    normalized_text = trim(regexp_replace("text", WHITESPACE_PATTERN, " "))
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = with_quality_scores(docs, labels)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by quantised inner product for every 100th embedding."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target mixture, with one row per document and epoch in which it is sampled."""
    return build_target_mixture(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "epoch",
        _source_domain().alias("domain"),
        "lang",
        "source",
        _word_count().alias("n_tokens"),
    )


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into padded training batches, bucketed by sequence length."""
    return tokenize_and_batch(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on weak labels from the same pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        pages, fit_extractor(build_weakly_labelled_pages(pages))
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark, and its rank if sampled."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resample(docs, target, seed=RESAMPLING_SEED).drop("n_words")


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents using a model trained with a third of the labels held out."""
    return score_quality(docs, fit_quality_model(docs, labels.where(~_is_held_out())))


def with_secrets(docs: DataFrame, whole_assignments: bool = False) -> DataFrame:
    """Detect secrets using a model trained with the corpus vocabulary as non-random examples."""
    model = fit_randomness_model(build_labelled_samples(docs))
    return find_secrets(docs, model, whole_assignments=whole_assignments)


def build_target_mixture(docs: DataFrame) -> DataFrame:
    """Resample to the target mixture at the same word count, using each document at most twice."""
    levels = [
        MixtureLevel(_source_domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return mix_sources(docs, levels, tokens=_word_count())


def tokenize_and_batch(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append an end token and build padded batches."""
    texts = docs.select("doc_id", "text")
    encoded = encode_tokens(
        texts, resolve_tokenizer_path(TOKENIZER), END_ID, TOKEN_BYTES
    )
    return build_padded_batches(
        encoded, PAD_ID, CONTEXT_TOKENS, token_bytes=TOKEN_BYTES
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _source_domain() -> Column:
    cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return coalesce(*cases, lit("web"))


def _word_count() -> Column:
    return regexp_count(text_or_empty("text"), lit(WORD_PATTERN)).cast("bigint")
