"""Column expressions for ratios and counts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, collect_set, lit, size, try_divide


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator * 100.0, denominator)


def or_zero(column: str) -> Column:
    """Replace null counts, such as those from an outer join, with 0 and keep the column name."""
    return coalesce(column, lit(0)).alias(column)


def bounded_count_distinct(column: str) -> Column:
    """Return an exact distinct count of IDs from a dimension table, whose size bounds each set.

    Unlike `count_distinct`, using several in one aggregation does not multiply the input rows.
    """
    return size(collect_set(column)).cast("bigint")
