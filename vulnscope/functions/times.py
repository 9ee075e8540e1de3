"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`timestampdiff`, `date_trunc` and `unix_micros` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. Intervals from the epoch are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, trunc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    seconds = (col(column) - expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp. Inverse of `epoch_micros`."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def epoch_days(column: str) -> Column:
    """Convert a timestamp to fractional days since 1970-01-01 00:00."""
    return epoch_micros(column) / float(MICROS_PER_DAY)


def period_start(column: str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of a fixed-length period, such as an hour."""
    micros = epoch_micros(column)
    return from_epoch_micros(micros - pmod(micros, lit(period_micros)))


def week_start(column: str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(col(column).cast("date"), "week")
