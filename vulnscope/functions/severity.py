"""Column expressions for severity labels and fix states."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, upper, when

from vulnscope.schemas import FIXED, SEVERITIES

OTHER_RANK = len(SEVERITIES) + 1


def severity_rank(column: str = "severity") -> Column:
    """Rank severity from 1 (critical) to 6 (unknown), ignoring case. Null or other labels get 7."""
    labels = lit([label.upper() for label in SEVERITIES])
    position = array_position(labels, upper(column))
    return when(position > 0, position).otherwise(OTHER_RANK).cast("int")


def is_critical(column: str = "severity") -> Column:
    """Return whether the severity is critical (case-insensitive). Never null."""
    return upper(column).eqNullSafe("CRITICAL")


def is_fixable(column: str = "fix_state") -> Column:
    """Return whether a fixed version of the package exists. Never null."""
    return col(column).eqNullSafe(FIXED)
