"""Feature extraction into arrays of terms such as `proxy` or `pulls=3`.

Feature hashing maps terms to a fixed-size vector, so there is no vocabulary to collect. Missing
values are encoded as ordinary terms, and terms unseen in training need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    datediff,
    floor,
    lit,
    log1p,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    year,
)

from vulnscope.functions.images import popularity_stratum, repository
from vulnscope.functions.versions import version_scheme
from vulnscope.sources.warehouse import Warehouse


def with_listing_terms(images: DataFrame, *extra_terms: Column) -> DataFrame:
    """Add a `terms` column built from each image's catalog metadata and any `extra_terms`."""
    text = lower(concat_ws(" ", repository(), "short_description"))
    created = col("created_at").cast("date")
    updated = col("updated_at").cast("date")
    categorical_terms = array(
        _term("publisher", col("publisher")),
        _term("described", col("short_description") != ""),
        _term("official", ~col("image_name").contains("/")),
        _term("pulls", popularity_stratum()),
        _term("created", year(created)),
        _term("updated", year(updated)),
        _term("updated_era", floor(year(updated) / 3)),
        _term("maintained", floor(log1p(F.abs(datediff(updated, created))))),
        *extra_terms,
    )
    # Cross words with the update year: a base image ships different package versions each year.
    word_year_terms = transform("_words", lambda word: concat(word, "_year"))
    words = array_distinct(regexp_extract_all(text, lit(r"\p{L}+"), 0))
    return images.withColumns(
        {"_words": words, "_year": _term("@", year(updated))}
    ).select(
        *images.columns,
        concat("_words", word_year_terms, categorical_terms).alias("terms"),
    )


def size_terms() -> list[Column]:
    """Bucket log image size at several resolutions, so rare sizes share terms with nearby ones."""
    log_size = log2("image_size")
    return [_term(f"size/{width}", floor(log_size / width)) for width in (0.5, 1, 2, 4)]


def vulnerability_terms(warehouse: Warehouse) -> DataFrame:
    """Return each vulnerability that has findings, with `terms` built from its name and findings.

    The aggregated package names and fix states are bounded by the size of their source tables.
    """
    finding_stats = (
        warehouse.findings.groupBy("vulnerability_id", "package_id", "fix_state")
        .count()
        .join(warehouse.packages, "package_id", "left")
        .groupBy("vulnerability_id")
        .agg(
            collect_set(_term("package", col("package_name"))).alias("packages"),
            collect_set(_term("scheme", version_scheme("package_version"))).alias(
                "schemes"
            ),
            F.max(struct("count", "fix_state"))["fix_state"].alias("usual_fix_state"),
            F.sum("count").alias("findings"),
        )
    )
    source = regexp_extract("vulnerability_name", r"^\p{L}*", 0)
    categorical_terms = array(
        _term("source", source),
        _term("fix_state", col("usual_fix_state")),
        _term("findings", floor(log2("findings"))),
    )
    terms = concat("packages", "schemes", categorical_terms)
    return warehouse.vulnerabilities.join(finding_stats, "vulnerability_id").select(
        *warehouse.vulnerabilities.columns, terms.alias("terms")
    )


def _term(name: str, *values: Column) -> Column:
    return concat_ws("=", lit(name), *[value.cast("string") for value in values])
