"""Approximate maximum inner product search with multiprobe p-stable LSH.

Rows are partitioned into levels of similar norm, and each level is sharded by the bucket that one
coarse hash table assigns to the normalized vector. A query first searches the shard of a nearby,
well-populated bucket. The k-th score from that shard bounds the distance to its neighbours: levels
whose norms are too small to reach that score are pruned, and in the other levels only the shards
containing the probed buckets are searched. Each shard is searched with its own LSH index, and the
candidates are ranked by exact score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from vulnscope.llm.arrays import unpack_lists
from vulnscope.llm.hash_tables import (
    LSHConfig,
    LSHFunctions,
    LSHIndex,
    cosine_to_distance,
    l2_norm,
)
from vulnscope.llm.search_grid import (
    BLOCK_QUERIES,
    ROW_OVERHEAD_VALUES,
    SHARD_VALUES,
    MIN_WORTHWHILE_QUERIES,
    is_finite,
    rank_top_k,
    search_cells,
)
from vulnscope.operators.ordering import top_k_per_group, with_running_aggregates
from vulnscope.operators.placement import broadcast_if_small, prepare_lookup_table
from vulnscope.session import materialize, get_task_count

# Configuration of the hash table that routes unit vectors to shards.
DEFAULT_ROUTING_HASHING = LSHConfig(
    tables=1, projections=16, probes=1024, width=3.0, seed=1
)

# Buckets probed to pick a query's initial shard, since its own bucket may contain only the edge of
# its cluster.
_HOME_BUCKET_PROBES = 16

# Norms within a level differ by at most 4.4%.
_LEVELS_PER_DOUBLING = 16

# Fraction of the allowed recall loss that may come from shards that are not searched.
_ROUTING_FRACTION = 0.2
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    hashing: LSHConfig = LSHConfig(),
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_values: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product.

    The output columns are `query_id`, `rank`, `vec_id` and `score`. Scores are exact in double
    precision, and ties are broken by ascending id. Each true neighbour is found with a probability
    of about `recall` or more. When probing cannot guarantee that, a query falls back to searching
    all shards of a level or scanning a whole shard; a `recall` of 1 is brute force. Each task holds
    one shard of about `shard_values` values and up to about `block_queries` queries.

    Vectors that are null, zero, or contain a null or non-finite component are dropped, as are rows
    with a null id. Shorter vectors are zero-padded. Queries are deduplicated by id, and an id
    appears at most once among a query's neighbours. If either input is empty, the result is empty.
    Other columns are not read.
    """

    def select_valid(vectors: DataFrame) -> DataFrame:
        vector = col(vector_column)
        return (
            vectors.where(is_finite(vector) & exists(vector, lambda x: x != 0))
            .select(col(id_column).cast("bigint").alias("id"), vector.alias("values"))
            .where("id IS NOT NULL")
            .withColumn("version", xxhash64("values"))
        )

    routing_recall = 1 - (1 - recall) * _ROUTING_FRACTION

    def search_shard(
        shard: pa.Table, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = shard["id"].to_numpy()
        thresholds = block["floor"].to_numpy()
        vectors = _to_padded_matrix(shard["values"], block["values"])
        index = LSHIndex(vectors[: len(ids)], k, hashing)
        for query_id, query, threshold in zip(
            block["id"].to_numpy(), vectors[len(ids) :], thresholds
        ):
            allowed = (ids != query_id) | (not skip_own_id)
            yield index.search(query, allowed, recall / routing_recall, threshold)

    def run_search(routes: DataFrame, query_vectors: DataFrame) -> DataFrame:
        cells = shards.cells(routes, query_vectors, block_queries)
        return search_cells(*cells, search_shard, "float64")

    shards = Shards.of(select_valid(rows), shard_values)
    unique_queries = materialize(
        top_k_per_group(select_valid(queries), ["id"], ["version"], 1).drop("position")
    )
    initial_routes = materialize(shards.homes(unique_queries, k))
    initial_hits = materialize(
        run_search(initial_routes, unique_queries.withColumn("floor", lit(-math.inf)))
    )

    thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = unique_queries.join(thresholds, "id", "left").fillna(
        {"floor": -math.inf}
    )
    remaining_routes = materialize(
        shards.within_reach(bounded_queries, routing_recall).subtract(initial_routes)
    )
    hits = initial_hits.union(run_search(remaining_routes, bounded_queries))
    return rank_top_k(
        hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` (query, row) pairs in `approximate`; 1 if `exact` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    matched = exact.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_pairs = matched.agg(count("hit"), count("*")).first()
    return n_hits / n_pairs if n_pairs else 1.0


@dataclass(frozen=True)
class Shards:
    """Sharded vectors and their routing metadata.

    `rows` holds each vector with its `shard`, and `owners` maps each `level` and `bucket` to its
    shards. `levels` maps each level to its maximum norm and its first and last shard. Its size is
    bounded because the range of a double allows only about 34,000 levels.
    """

    rows: DataFrame
    owners: DataFrame
    levels: dict[int, tuple[float, int, int]]
    shard_values: int

    @classmethod
    def of(cls, rows: DataFrame, shard_values: int) -> "Shards":
        """Range-partition the buckets of each level into equal-sized shards.

        Buckets are sorted by the mean projection of their rows onto one axis, so buckets from the
        same cluster tend to share a shard. A bucket that spans shards is hash-partitioned by id.
        """
        bucketed = _with_norm_and_bucket(rows)
        bucket_key = ["level", "bucket"]
        bucket_stats = materialize(
            bucketed.groupBy(bucket_key).agg(
                F.sum(_row_size()).alias("size"),
                F.max("length").alias("top"),
                (F.sum("along") / count("*")).alias("middle"),
            )
        )
        sort_keys = ["middle", "bucket"]
        offsets = materialize(
            with_running_aggregates(
                bucket_stats, ["level"], sort_keys, F.sum, end=col("size")
            )
        )

        levels, n_shards = {}, 0
        for level, max_norm, size in sorted(
            offsets.groupBy("level").max("top", "end").collect()
        ):
            levels[level] = max_norm, n_shards, n_shards + (size - 1) // shard_values
            n_shards = levels[level][2] + 1
        starts = [first for _, first, _ in levels.values()]
        first_shard = map_from_arrays(
            *[lit(values).cast("array<int>") for values in ([*levels], starts)]
        )

        def get_shard(offset_from_end: Column) -> Column:
            return first_shard[col("level")] + floor(
                (col("end") - 1 - offset_from_end) / shard_values
            )

        row_shard = get_shard(pmod(xxhash64("id"), "size")).alias("shard")
        bucket_shards = explode(
            sequence(get_shard(col("size") - 1), get_shard(lit(0)))
        ).alias("shard")
        bucket_ranges = broadcast_if_small(offsets.select(*bucket_key, "size", "end"))
        sharded = bucketed.join(bucket_ranges, bucket_key).select(
            *rows.columns, row_shard
        )
        return cls(
            sharded,
            offsets.select(*bucket_key, "size", bucket_shards),
            levels,
            shard_values,
        )

    def homes(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the initial `shard` for each query `id` that has rows in its nearest buckets.

        Any bucket with at least 2 * `k` rows is large enough. Among those, the highest level is
        preferred because larger norms give higher scores.
        """

        @arrow_udf("array<bigint>")
        def find_nearest_buckets(values: pa.Array) -> pa.Array:
            matrix = _to_padded_matrix(values)
            lsh = LSHFunctions(matrix.shape[1], DEFAULT_ROUTING_HASHING)
            unit_vectors = matrix / l2_norm(matrix)[:, None]
            return pa.array(
                [lsh.probes(unit).keys[:_HOME_BUCKET_PROBES] for unit in unit_vectors]
            )

        buckets = posexplode_outer(find_nearest_buckets("values")).alias(
            "probe", "bucket"
        )
        capped_size = least("size", "enough")
        priority = struct(capped_size, "level", -col("probe"), xxhash64("id", "shard"))
        return (
            queries.select("id", (2 * k * _row_size()).alias("enough"), buckets)
            .join(self.owners, "bucket")
            .groupBy("id")
            .agg(max_by("shard", priority).alias("shard"))
        )

    def within_reach(self, queries: DataFrame, recall: float) -> DataFrame:
        """Route each query `id` to the shards it needs to search.

        A row scoring the query's threshold (`floor`) is in those shards with probability `recall`.
        """
        levels = self.levels

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _to_padded_matrix(batch["values"])
                routes = []
                lsh = LSHFunctions(vectors.shape[1], DEFAULT_ROUTING_HASHING)
                norms = l2_norm(vectors)
                min_norms = batch["floor"].to_numpy() / norms
                for query_id, unit, min_norm in zip(
                    batch["id"], vectors / norms[:, None], min_norms
                ):
                    probes = lsh.probes(unit)
                    for level, (max_norm, first, last) in levels.items():
                        if min_norm <= max_norm * (1 + _ROUNDING_TOLERANCE):
                            selected = lsh.best_probes(
                                probes, cosine_to_distance(min_norm / max_norm), recall
                            )
                            buckets = (
                                None if selected is None else probes.keys[selected]
                            )
                            routes.append(
                                (query_id.as_py(), level, first, last, buckets)
                            )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(routes, pa.struct(fields))
                )

        fields = dict.fromkeys(["id", "level", "first", "last"], pa.int64())
        schema = (
            ", ".join(f"{name} bigint" for name in fields) + ", buckets array<bigint>"
        )
        fields["buckets"] = pa.list_(pa.int64())
        routes = materialize(queries.mapInArrow(route_queries, schema))
        probed_buckets = routes.select(
            "id", "level", explode("buckets").alias("bucket")
        )
        level_shards = explode(sequence("first", "last"))
        return (
            probed_buckets.join(self.owners, ["level", "bucket"])
            .select("id", "shard")
            .union(routes.where("buckets IS NULL").select("id", level_shards))
        )

    def cells(
        self, routes: DataFrame, queries: DataFrame, block_queries: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows and queries of the routed shards, both keyed by `shard` and `block`.

        Each block replicates its shard, so blocks are added only to stay within memory limits or
        to use idle task slots.
        """
        n_shards = sum(last + 1 - first for _, first, last in self.levels.values())
        tasks_per_shard = get_task_count(routes.sparkSession) // max(n_shards, 1)
        memory_blocks = greatest(
            count("*") / block_queries, F.sum("size") / self.shard_values
        )
        parallel_blocks = least(
            lit(tasks_per_shard), count("*") / MIN_WORTHWHILE_QUERIES
        )
        block_counts = prepare_lookup_table(
            routes.join(queries.select("id", _row_size().alias("size")), "id")
            .groupBy("shard")
            .agg((floor(greatest(memory_blocks, parallel_blocks)) + 1).alias("blocks"))
        )
        block_index = explode(sequence(lit(0), col("blocks") - 1))
        routed_queries = routes.join(block_counts, "shard").join(queries, "id")
        return (
            self.rows.join(block_counts, "shard").withColumn("block", block_index),
            routed_queries.withColumn("block", pmod(xxhash64("id"), "blocks")),
        )


def _row_size() -> Column:
    return F.size("values") + ROW_OVERHEAD_VALUES


def _with_norm_and_bucket(vectors: DataFrame) -> DataFrame:
    """Add each vector's L2 norm (`length`), its `level`, and the `bucket` of its unit vector.

    `along` is the first projection of the unit vector, in integer thousandths of the bucket width.
    """
    types = {"length": "double", "level": "int", "bucket": "bigint", "along": "int"}

    @arrow_udf(", ".join(map(" ".join, types.items())))
    def assign_buckets(values: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(values)
        lsh = LSHFunctions(matrix.shape[1], DEFAULT_ROUTING_HASHING)
        norms = l2_norm(matrix)
        unit_vectors = matrix / norms[:, None]
        levels = np.log2(norms) * _LEVELS_PER_DOUBLING
        levels, projections = np.round(
            [levels, unit_vectors @ lsh.directions[0, 0] * 1000]
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [norms, levels, lsh.keys(unit_vectors), projections], list(types)
        )

    # Wrap the UDF in a generator so that a join on these columns does not re-evaluate it.
    return vectors.select("*", inline_outer(array(assign_buckets("values"))))


def _to_padded_matrix(*columns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors of all columns into a float64 matrix, zero-padded to the longest vector."""
    unpacked = [unpack_lists(column.cast(pa.list_(pa.float64()))) for column in columns]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in unpacked])
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(
        [v for v, _ in unpacked]
    )
    return matrix
