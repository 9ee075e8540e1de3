"""Deduplicate scan attempt deliveries before their reports are parsed.

Scanners use at-least-once delivery, so the input can contain duplicate attempts. The report payload
makes up most of each row, so duplicates are identified by name and timestamp alone, then filtered
out by file and row position at read time. This avoids sorting or shuffling the payloads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, row_number

from vulnscope.operators.placement import MAX_BROADCAST_BYTES
from vulnscope.schemas import ATTEMPT_KEY, DELIVERY_KEY
from vulnscope.session import materialize, stage_as_parquet
from vulnscope.sources.inputs import with_delivery_key

# Maximum number of duplicate keys to broadcast per pass, at 32 bytes each.
REPEATS_PER_PASS = MAX_BROADCAST_BYTES // 32

# Files are assigned to this many buckets, and each pass reads whole buckets.
_NUM_BUCKETS = 4096


def ensure_file_positions(attempts: DataFrame) -> DataFrame:
    """Return attempts with file and row positions, staging them as Parquet if those are missing."""
    has_positions = set(DELIVERY_KEY) <= set(attempts.columns)
    return (
        attempts
        if has_positions
        else with_delivery_key(stage_as_parquet(attempts, "attempts"))
    )


def list_deliveries(attempts: DataFrame) -> DataFrame:
    """Materialize each delivery's attempt key, file and row position, and `is_repeat` flag."""
    attempt_window = Window.partitionBy(*ATTEMPT_KEY).orderBy(*DELIVERY_KEY)
    is_duplicate = row_number().over(attempt_window) > 1
    return materialize(
        attempts.select(*ATTEMPT_KEY, *DELIVERY_KEY, is_duplicate.alias("is_repeat"))
    )


def deduplicate_deliveries(
    attempts: DataFrame, deliveries: DataFrame
) -> list[DataFrame]:
    """Return deduplicated attempts as one DataFrame per pass, to be processed sequentially.

    Each pass reads only its own files, which contain at most `REPEATS_PER_PASS` duplicates, so the
    duplicate keys can be broadcast regardless of input size. One pass is usually enough. A shuffle
    is needed only when a single bucket of files exceeds that limit.
    """
    duplicates = deliveries.where("is_repeat").select(*DELIVERY_KEY)
    start_buckets, duplicate_counts = [0], [0]
    for bucket, count in sorted(duplicates.groupBy(_lane()).count().collect()):
        if duplicate_counts[-1] and duplicate_counts[-1] + count > REPEATS_PER_PASS:
            start_buckets.append(bucket)
            duplicate_counts.append(0)
        duplicate_counts[-1] += count

    def build_pass(start: int, end: int, num_duplicates: int) -> DataFrame:
        in_range = (
            _lane().between(start, end - 1) if len(start_buckets) > 1 else lit(True)
        )
        pass_keys = duplicates.where(in_range)
        keys_to_drop = (
            broadcast(pass_keys) if num_duplicates <= REPEATS_PER_PASS else pass_keys
        )
        return attempts.where(in_range).join(keys_to_drop, DELIVERY_KEY, "left_anti")

    if not duplicate_counts[0]:
        return [attempts]
    return list(
        map(
            build_pass,
            start_buckets,
            [*start_buckets[1:], _NUM_BUCKETS],
            duplicate_counts,
        )
    )


def repeated_deliveries(attempts: DataFrame) -> DataFrame:
    """Return the attempts that were delivered more than once, with their `deliveries` count."""
    counts = attempts.groupBy(*ATTEMPT_KEY).agg(F.count("*").alias("deliveries"))
    return counts.where("deliveries > 1")


def _lane() -> Column:
    return pmod(DELIVERY_KEY[0], lit(_NUM_BUCKETS))
