"""Top-k search over the cross product of table shards and query blocks, with merged results."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from vulnscope.operators.ordering import top_k_per_group
from vulnscope.session import get_task_count

SHARD_VALUES = 2_000_000
BLOCK_QUERIES = 32_768

# Per-row overhead used when sizing shards, so that many short vectors cannot overfill one.
ROW_OVERHEAD_VALUES = 8
# Minimum number of queries that justifies shuffling and indexing another copy of a shard.
MIN_WORTHWHILE_QUERIES = 1024

# Takes a shard sorted by ascending `id` and queries; yields each query's top row indices and scores.
ShardSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has only finite components."""
    finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return vector.isNotNull() & finite


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    search: ShardSearch,
    k: int,
    score_type: str,
    shard_values: int,
    block_queries: int,
) -> DataFrame:
    """Return each query's top `k` matches across shards: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have a bigint `id` and an array `values`. Rows are hash-partitioned by id, so
    identical vectors do not cause skew. Each task holds one shard of about `shard_values` values
    and one block of at most that size, with up to about `block_queries` queries, and emits `k` rows
    per query. Rows are deduplicated by id, with a content hash as tiebreaker; null ids are dropped.
    """
    rows, queries = (
        df.where("id IS NOT NULL").withColumn("version", xxhash64(*df.columns))
        for df in (rows, queries)
    )
    total_size = coalesce(F.sum(size("values") + ROW_OVERHEAD_VALUES), lit(0))
    n_shards = rows.agg(total_size).first()[0] // shard_values + 1
    n_queries, query_values = queries.agg(count("*"), total_size).first()
    # Each block replicates all shards, so add blocks only to fit in memory or use idle task slots.
    blocks_for_memory = max(n_queries // block_queries, query_values // shard_values)
    blocks_for_tasks = min(
        get_task_count(rows.sparkSession) // n_shards,
        n_queries // MIN_WORTHWHILE_QUERIES,
    )
    partition_counts = {
        "shard": n_shards,
        "block": max(blocks_for_memory, blocks_for_tasks) + 1,
    }

    def assign_cells(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        hashed_df = df.withColumn(
            hash_col, pmod(xxhash64("id"), lit(partition_counts[hash_col])).cast("int")
        )
        return hashed_df.withColumn(
            replica_col,
            explode(sequence(lit(0), lit(partition_counts[replica_col] - 1))),
        )

    cell_inputs = assign_cells(rows, "shard", "block"), assign_cells(
        queries, "block", "shard"
    )
    return rank_top_k(search_cells(*cell_inputs, search, score_type), k)


def search_cells(
    rows: DataFrame, queries: DataFrame, search: ShardSearch, score_type: str
) -> DataFrame:
    """Run `search` on each (shard, block) cell and return `query_id`, `vec_id` and `score`."""

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            types = {"query_id": "int64", "vec_id": "int64", "score": score_type}
            return pa.schema(types).empty_table()
        shard = _deduplicate_by_id(shard)
        block = _deduplicate_by_id(block)
        match_indices, scores = zip(*search(shard, block))
        return pa.table(
            {
                "query_id": np.repeat(
                    block["id"].to_numpy(), [len(indices) for indices in match_indices]
                ),
                "vec_id": shard["id"].to_numpy()[np.concatenate(match_indices)],
                "score": np.concatenate(scores),
            }
        )

    spark_type = {"int64": "bigint", "float64": "double"}[score_type]
    cells = rows.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    return cells.applyInArrow(
        search_cell, f"query_id bigint, vec_id bigint, score {spark_type}"
    )


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates for each query, with their `rank`."""
    ranked_df = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked_df.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def top_k_rows(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` rows and scores by descending score, breaking ties by lowest row index."""
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    order = np.lexsort((table["version"].to_numpy(), ids))
    return table.take(order[np.unique(ids[order], return_index=True)[1]])
