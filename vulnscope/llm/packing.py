"""Build training batches that minimize padding for a given number of length buckets."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from vulnscope.llm.arrays import lengths_to_offsets, unpack_bytes
from vulnscope.operators.ordering import with_position, with_running_aggregates
from vulnscope.operators.placement import prepare_lookup_table
from vulnscope.session import materialize, stage_as_parquet


def bucket_batches(
    docs: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign every token of every document to a batch of at most `batch_tokens`, padding included.

    Documents longer than `max_length` are split into multiple sequences, never truncated. Each
    sequence is padded to its bucket length, and each bucket's sequences fill batches in a seeded
    random order, so only the last batch of a bucket can be partial. Only the length histogram (at
    most `max_length` rows) is collected, and buckets of any size are distributed across tasks.

    Returns one row per sequence: `doc_id`, `copy`, `token_start`, `n_tokens`, `bucket_length`,
    `padding`, `batch_id` (contiguous from 0) and its `slot` in the batch. `copy` distinguishes rows
    with the same id and length, such as those repeated across epochs. A null id is treated like any
    other id. Null or non-positive lengths produce no sequences, and empty input returns no rows.
    Other columns are not read.
    """
    if not 0 < max_length <= batch_tokens:
        raise ValueError(
            "A batch must hold at least one sequence of the greatest length"
        )
    doc_id = col(id_column)
    total_tokens = col(length_column).cast("bigint")
    copy_counts = docs.groupBy(
        doc_id.alias("doc_id"), total_tokens.alias("total")
    ).count()
    lengths = materialize(copy_counts).where("total > 0")
    sequences = lengths.withColumn(
        "token_start", _explode_range("total", max_length)
    ).withColumn("n_tokens", least(col("total") - col("token_start"), lit(max_length)))
    histogram = dict(sequences.groupBy("n_tokens").agg(F.sum("count")).collect())

    bounds = optimal_bucket_boundaries(histogram, buckets)
    bucket_sizes = np.zeros(len(bounds), np.int64)
    np.add.at(
        bucket_sizes, np.searchsorted(bounds, list(histogram)), list(histogram.values())
    )
    batch_sizes = batch_tokens // np.array(bounds, np.int64)
    batch_counts = -(-bucket_sizes // batch_sizes)

    def get_bucket_value(values) -> Column:
        return _bigint_array_literal(values)[col("bucket")]

    bucketed = sequences.withColumn("copy", _explode_range("count", 1)).select(
        "doc_id",
        "copy",
        "token_start",
        "n_tokens",
        F.size(
            F.filter(
                _bigint_array_literal(bounds), lambda bound: bound < col("n_tokens")
            )
        ).alias("bucket"),
        xxhash64("doc_id", "total", "copy", "token_start", lit(seed)).alias("draw"),
    )
    rank = col("position") - 1 - get_bucket_value(lengths_to_offsets(bucket_sizes))
    batch_id = get_bucket_value(lengths_to_offsets(batch_counts)) + call_function(
        "div", rank, get_bucket_value(batch_sizes)
    )
    return with_position(
        bucketed, ["bucket", "draw", "doc_id", "copy", "token_start"]
    ).select(
        "doc_id",
        "copy",
        "token_start",
        "n_tokens",
        get_bucket_value(bounds).alias("bucket_length"),
        (get_bucket_value(bounds) - col("n_tokens")).alias("padding"),
        batch_id.alias("batch_id"),
        (rank % get_bucket_value(batch_sizes)).cast("int").alias("slot"),
    )


def build_padded_batches(
    docs: DataFrame,
    pad_id: int = 0,
    max_length: int = 4096,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
    token_bytes: int | None = None,
    **options,
) -> DataFrame:
    """Build padded batches of token ids, forwarding `options` to `bucket_batches` for the layout.

    Token ids are arrays or, if `token_bytes` is set, packed bytes as produced by `encode_tokens`.
    Packed ids are not unpacked until their batch is assembled. Returns one row per batch:
    `batch_id`, `bucket_length` and, in slot order, the `input_ids` padded with `pad_id`, their
    unpadded `lengths`, their `doc_ids` and their `token_starts`.

    `docs` is evaluated once. The layout is computed from lengths alone, documents are split before
    the shuffle, and no group is larger than one batch.

    Duplicate rows are packed once per occurrence, and rows that share an id (including null) keep
    their own tokens. Null or empty values produce no sequences, and empty input returns no batches.
    Null tokens keep their positions. Other columns are not read.
    """
    tokens, stride = col("tokens"), token_bytes or 1
    if token_bytes:
        size = F.length(tokens)
        content_hash = xxhash64(tokens)
        slice_fn = substring
    else:
        # Spark's hash skips null elements, so hash their positions as well.
        content_hash = xxhash64(tokens, transform(tokens, isnull))
        size, slice_fn = array_size(tokens), F.slice
    rows = stage_as_parquet(
        docs.select(
            col(id_column).alias("id"), col(tokens_column).alias("tokens")
        ).select(
            struct("id", content_hash.alias("content")).alias("doc_id"),
            floor(size / stride).alias("n_tokens"),
            monotonically_increasing_id().alias("row"),
            tokens,
        ),
        "tokens",
    ).where("n_tokens > 0")

    # Duplicate rows are interchangeable, so their storage order does not affect the batches.
    copy_numbers = with_running_aggregates(
        rows.select("doc_id", "row"), ["doc_id"], ["row"], F.sum, nth=lit(1)
    )
    layout = bucket_batches(rows, max_length, **options).join(
        copy_numbers.selectExpr("doc_id", "nth - 1 AS copy", "row"), ["doc_id", "copy"]
    )
    sequences = rows.select(
        "row", _explode_range("n_tokens", max_length).alias("token_start"), tokens
    )
    fields = {
        "input_ids": tokens,
        "lengths": col("n_tokens"),
        "doc_ids": col("doc_id.id"),
        "token_starts": col("token_start"),
    }
    sequence_struct = struct(
        "slot", *[value.alias(name) for name, value in fields.items()]
    )
    sequence_tokens = slice_fn(
        tokens, col("token_start") * stride + 1, max_length * stride
    )
    batches = (
        sequences.withColumn("tokens", sequence_tokens)
        .join(
            prepare_lookup_table(layout.drop("copy", "padding")), ["row", "token_start"]
        )
        .repartition("batch_id")
        .groupBy("batch_id", "bucket_length")
        .agg(sort_array(collect_list(sequence_struct)).alias("slots"))
        .select("batch_id", "bucket_length", *[f"slots.{name}" for name in fields])
    )

    def pad_sequence(ids: Column) -> Column:
        pad_length = col("bucket_length") - F.size(ids)
        return concat(ids, array_repeat(lit(pad_id), pad_length.cast("int")))

    if token_bytes:
        return _unpack_batches(batches, pad_id, token_bytes)
    return batches.withColumn("input_ids", transform("input_ids", pad_sequence))


def optimal_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most `buckets` buckets that minimize padding.

    `histogram` maps each length to its sequence count. Uses dynamic programming: a bucket always
    ends at an observed length, and the optimal split up to a length extends an optimal shorter one.
    """
    if buckets < 1:
        raise ValueError("There must be at least one bucket")
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    buckets = min(buckets, len(lengths))

    # cost[k, end] is the minimum padded size of the first `end` lengths in exactly k buckets.
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    last_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        cost[1:, end], last_start[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)

    bounds, end = [], len(lengths)
    for num_buckets in range(buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = last_start[num_buckets, end]
    return bounds[::-1]


def _unpack_batches(batches: DataFrame, pad_id: int, token_bytes: int) -> DataFrame:
    """Unpack the packed `input_ids` of each batch into a padded matrix."""

    def unpack_and_pad(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk.slice(row, 1) for chunk in chunks for row in range(len(chunk))
        ):
            packed, offsets = unpack_bytes(batch["input_ids"].flatten())
            lengths = np.diff(offsets) // token_bytes
            width = batch["bucket_length"][0].as_py()
            matrix = np.full((len(lengths), width), pad_id, np.int32)
            matrix[np.arange(width) < lengths[:, None]] = packed.view(
                f"<u{token_bytes}"
            )
            sequences = pa.ListArray.from_arrays(
                np.arange(0, matrix.size + 1, width), matrix.ravel()
            )
            input_ids = pa.ListArray.from_arrays([0, len(sequences)], sequences)
            yield batch.set_column(
                batch.schema.get_field_index("input_ids"), "input_ids", input_ids
            )

    output_types = dict(batches.dtypes) | {"input_ids": "array<array<int>>"}
    return batches.mapInArrow(
        unpack_and_pad, ", ".join(map(" ".join, output_types.items()))
    )


def _explode_range(stop_column: str, step: int) -> Column:
    """Generate one row per multiple of `step` from 0 up to, but excluding, `stop_column`."""
    return explode(sequence(lit(0), col(stop_column) - 1, lit(step)))


def _bigint_array_literal(numbers) -> Column:
    return lit([int(number) for number in numbers]).cast("array<bigint>")
