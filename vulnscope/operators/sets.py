"""Equality, containment and similarity of sets of ids.

A table of sets has a `set_id` and an array `items` of distinct ids. The ids come from a dimension
table, which bounds the size of a set. Equal sets are deduplicated first, so that a large group of
duplicates costs no more than one set.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from vulnscope.operators.keys import filter_new_rows, union_all
from vulnscope.operators.ordering import with_position, with_running_aggregates
from vulnscope.operators.placement import (
    prepare_lookup_table,
    prepare_for_skew_join,
    spread,
    repartition_at_least,
)
from vulnscope.session import materialize

# Each set has a 256-bit signature, which lets a join prune most pairs before emitting them.
_SIGNATURE_COLUMNS = [f"bits_{word}" for word in range(4)]

# Target shard count for the subset search, subject to the bounds on items per shard.
_NUM_SHARDS = 32
_MIN_SHARD_ITEMS = 30_000
_MAX_SHELF_ITEMS = 500_000

# Approximate number of items per strip, a hash partition of the sets that probe a shard.
_STRIP_ITEMS = 2_500_000

# A key with more sets than this gets a dedicated pass over only the probe sets that contain it.
_SETS_PER_KEY = 4

# Bitmap block size: the number of probe sets and the approximate total items of the candidates.
_BITMAP_SETS = 2_048
_BITMAP_ITEMS = 16_384

_CONTAINMENT_SCHEMA = "set_id bigint, subset_id bigint, subset_size int"

# An LSH band is a slice of the MinHash values. The values after it sort the sets within a bucket.
_NUM_MINHASHES = 48
_HASHES_PER_BAND = 4
_BAND_STRIDE = 2
_SORT_HASHES = 8
_SORT_NEIGHBOURS = 2

# The sorted buckets are read in slices of this many sets, which overlap so that no pair is lost.
_SLICE_SETS = 100_000

# Sets that share a join key are joined in tiles of about this many sets per side.
_TILE_SETS = 2_000

_ROUNDING_TOLERANCE = 1e-9

# Pairs are counted in dense blocks of at most this many sets by this many items.
_BLOCK_SETS = 8_192
_BLOCK_ITEMS = 1_024


def set_fingerprint(*columns: str) -> Column:
    """Return an aggregate that fingerprints a group's distinct rows by `size` and a 128-bit hash.

    It is order-independent, so groups of any size are partially aggregated before the shuffle.
    """
    hashes = [
        bit_xor(xxhash64(lit(seed), *columns)).alias(f"hash_{seed}") for seed in (1, 2)
    ]
    return struct(count("*").alias("size"), *hashes)


def deduplicate_sets(
    owner_sets: DataFrame, owner_column: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate sorted `items` arrays, given one array per value of `owner_column`.

    Returns the distinct sets, with their number of `owners` and the minimum owner as `set_id`, and
    the input rows with that id in place of the items.
    """
    owner_sets = materialize(owner_sets)
    sets = materialize(
        owner_sets.groupBy("items").agg(
            F.min(owner_column).alias("set_id"), count("*").alias("owners")
        )
    )
    return sets, owner_sets.join(
        prepare_for_skew_join(sets.drop("owners")), "items"
    ).drop("items")


def find_contained_sets(
    sets: DataFrame,
    eligible: Column,
    largest: bool = False,
    proper: bool = False,
    times: tuple[str, str] | None = None,
) -> DataFrame:
    """Return the `subset_id` and `subset_size` of every `eligible` subset of each `set_id`.

    A set counts as its own subset unless `proper` is true. `times` names two timestamp columns: the
    subset's first must not be later than the set's second, and nulls always pass this check.

    The number of pairs can grow quadratically. With `largest` the full list is never materialized,
    and each set gets only its largest subset, with ties broken by the lowest id.
    """
    candidates = containment_candidates(sets, eligible, largest, proper, times)
    if not largest:
        return candidates
    return candidates.groupBy("set_id").agg(
        expr("min_by(subset_id, struct(-subset_size, subset_id)) AS subset_id"),
        F.max("subset_size").alias("subset_size"),
    )


def containment_candidates(
    sets: DataFrame,
    eligible: Column,
    largest: bool = False,
    proper: bool = False,
    times: tuple[str, str] | None = None,
) -> DataFrame:
    """Return the candidate pairs for `find_contained_sets`: all, or the `largest` per shard.

    Eligible sets are assigned to a shard (`shelf`) by their key, which is their rarest item. A set
    probes every shard that has one of its items as a key. A shard's probe sets are hash-partitioned
    into strips, and each (shard, strip) pair is a tile of bounded size. Only sets are shuffled, and
    no list is truncated.
    """
    since, until = map(col, times) if times else [lit(None).cast("timestamp_ntz")] * 2
    derived_columns = {
        "size": size("items"),
        "eligible": eligible,
        "since": since,
        "until": until,
    }
    sets = materialize(
        sets.withColumns(derived_columns).select("set_id", "items", *derived_columns)
    )
    members = sets.select("set_id", "size", "eligible", explode("items").alias("item"))
    shard_assignments = _assign_shards(members)
    probe_shards = materialize(
        members.join(
            prepare_lookup_table(
                shard_assignments.selectExpr("key AS item", "shelf").distinct()
            ),
            "item",
        )
        .groupBy("set_id", "size")
        .agg(collect_set("shelf").alias("shelves"))
    )
    strip_counts = prepare_lookup_table(
        probe_shards.select("size", explode("shelves").alias("shelf"))
        .groupBy("shelf")
        .agg(ceil(F.sum("size") / _STRIP_ITEMS).alias("strips"))
    )
    columns = "shelf", "set_id", "items", "size"
    probes = (
        sets.join(probe_shards.drop("size"), "set_id")
        .withColumn("shelf", explode("shelves"))
        .join(strip_counts, "shelf")
        .selectExpr(
            *columns, "until AS time", "pmod(xxhash64(set_id), strips) AS strip"
        )
    )
    candidates = (
        sets.where("eligible")
        .join(shard_assignments, "set_id")
        .join(strip_counts, "shelf")
        .selectExpr(
            *columns,
            "since AS time",
            "explode(sequence(0, strips - 1)) AS strip",
            "key",
        )
    )
    (num_tiles,) = strip_counts.agg(F.sum("strips")).first()
    return (
        repartition_at_least(
            union_all([probes, candidates]), num_tiles or 0, "shelf", "strip"
        )
        .groupBy("shelf", "strip")
        .applyInArrow(_make_tile_subset_search(largest, proper), _CONTAINMENT_SCHEMA)
    )


def find_largest_subsets(sets: DataFrame, eligible: Column) -> DataFrame:
    """Return each set's largest `eligible` subset, possibly itself, as `subset_id`.

    Ties are broken by the lowest id. Sets with no eligible subset are omitted.
    """
    return find_contained_sets(sets, eligible, largest=True).drop("subset_size")


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find one `neighbour_id` per set whose Jaccard `similarity` is at least `threshold`.

    Every set that has a neighbour at a threshold above 0 gets one, and every pair is verified
    exactly. MinHash LSH matches most sets cheaply, and the rest are searched exhaustively.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return (
            _with_overlap(pairs, sets)
            .withColumn("similarity", expr("shared / (size_a + size_b - shared)"))
            .where(col("similarity") >= threshold)
            .selectExpr("stack(2, a, b, b, a) AS (set_id, neighbour_id)", "similarity")
        )

    lsh_matches = materialize(verify_pairs(lsh_candidate_pairs(sets, threshold)))
    return (
        lsh_matches.union(
            verify_pairs(prefix_filter_candidate_pairs(sets, lsh_matches, threshold))
        )
        .groupBy("set_id")
        .agg(
            expr(
                "min_by(neighbour_id, struct(-similarity, neighbour_id)) AS neighbour_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )


def lsh_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs `a`, `b` that share a MinHash band and are neighbours in its sorted bucket.

    Buckets are sorted by additional MinHash values, so the most similar sets are adjacent. A set
    has the same small number of candidates regardless of table or bucket size.
    """
    hashes = array(
        *[F.min(F.hash(lit(seed), "item")) for seed in range(_NUM_MINHASHES)]
    )
    sketches = (
        sets.select("set_id", explode("items").alias("item"))
        .groupBy("set_id")
        .agg(hashes.alias("hashes"), struct(*_size_and_signature()).alias("own"))
    )

    def slice_hashes(offset: int, length: int) -> Column:
        return F.slice(concat("hashes", "hashes"), col("band") + offset, length)

    bands = explode(sequence(lit(1), lit(_NUM_MINHASHES), lit(_BAND_STRIDE)))
    entries = materialize(sketches).withColumn("band", bands)
    entries = entries.select(
        xxhash64("band", slice_hashes(0, _HASHES_PER_BAND)).alias("bucket"),
        slice_hashes(_HASHES_PER_BAND, _SORT_HASHES).alias("further"),
        "set_id",
        "own",
    )
    slice_ids = [
        floor((col("position") - offset) / _SLICE_SETS)
        for offset in (0, _SORT_NEIGHBOURS)
    ]
    window = Window.partitionBy("bucket", "slice").orderBy("position")
    other = struct("set_id", "own.*")
    neighbours = [
        lead(other, step + 1).over(window) for step in range(_SORT_NEIGHBOURS)
    ]
    return (
        with_position(entries, ["bucket", "further", "set_id"])
        .withColumn("slice", explode(array_distinct(array(*slice_ids))))
        .select("set_id", "own", array(*neighbours).alias("ahead"))
        .withColumn("other", explode("ahead"))
        .where(_passes_signature_filter(threshold))
        .selectExpr(
            "least(set_id, other.set_id) AS a", "greatest(set_id, other.set_id) AS b"
        )
        .distinct()
    )


def prefix_filter_candidate_pairs(
    sets: DataFrame, matched: DataFrame, threshold: float
) -> DataFrame:
    """Return candidates `a`, `b` covering every similar pair with a `set_id` not in `matched`.

    With items sorted rarest first, the overlap of two sets is bounded by each one's suffix length
    (`tail`) from their first common item. Similar sets therefore share an item in both prefixes,
    and the smaller set needs an even shorter prefix (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", 2008). The items of a widely used base sort last, so they rarely
    generate candidates.
    """
    members = sets.select("set_id", explode("items").alias("item"))
    items_by_frequency = sort_array(collect_list(struct("count", "item")))["item"]
    prefixes = materialize(
        members.join(prepare_lookup_table(members.groupBy("item").count()), "item")
        .groupBy("set_id")
        .agg(items_by_frequency.alias("items"), *_size_and_signature())
        .select(
            "set_id",
            "size",
            *_SIGNATURE_COLUMNS,
            posexplode("items").alias("place", "item"),
        )
        .withColumn("tail", expr("size - place"))
        .where(col("tail") >= col("size") * threshold - _ROUNDING_TOLERANCE)
    )

    # Similar sets overlap by at least this fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    in_short_prefix = (
        col("tail") >= col("size") * (2 * min_overlap_ratio) - _ROUNDING_TOLERANCE
    )
    own_is_smaller = col("own_is_smaller")
    prefixes_by_role = prefixes.withColumn(
        "own_is_smaller", explode(lit([True, False]))
    )
    own = filter_new_rows(
        prefixes_by_role.where(in_short_prefix | ~own_is_smaller), matched, ["set_id"]
    )
    other = prefixes_by_role.where(in_short_prefix | own_is_smaller)

    min_overlap = (
        expr("own.size + other.size") * min_overlap_ratio - _ROUNDING_TOLERANCE
    )
    id_columns = "own.set_id", "other.set_id"
    return (
        _tiled_skew_join(own, other, ["item", "own_is_smaller"])
        .where(
            "own.set_id != other.set_id AND own_is_smaller = (own.size <= other.size)"
        )
        .where(
            (least("own.tail", "other.tail") >= min_overlap)
            & _passes_signature_filter(threshold)
        )
        .select(least(*id_columns).alias("a"), greatest(*id_columns).alias("b"))
        .distinct()
    )


def count_cooccurrences(sets: DataFrame) -> DataFrame:
    """Count the rows of `sets` that contain `both` items of each pair `a` < `b`.

    The pairs within a set are never enumerated. Each task multiplies blocks of the set-by-item
    matrix with their transposes and emits one count per pair and block.
    """

    def count_block_pairs(items: pa.Array) -> Iterator[pa.RecordBatch]:
        rows = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
        item_ids, columns = np.unique(items.flatten().to_numpy(), return_inverse=True)

        def build_block(start: int) -> np.ndarray:
            in_block = (columns >= start) & (columns < start + _BLOCK_ITEMS)
            matrix = np.zeros(
                (len(items), min(_BLOCK_ITEMS, len(item_ids) - start)), np.float32
            )
            matrix[rows[in_block], columns[in_block] - start] = 1
            return matrix

        for start_a in range(0, len(item_ids), _BLOCK_ITEMS):
            left = build_block(start_a)
            for start_b in range(start_a, len(item_ids), _BLOCK_ITEMS):
                cooccurrences = (
                    np.triu(left.T @ left, 1)
                    if start_a == start_b
                    else left.T @ build_block(start_b)
                )
                a, b = np.nonzero(cooccurrences)
                counts = cooccurrences[a, b].astype(np.int64)
                yield pa.record_batch(
                    {
                        "a": item_ids[start_a + a],
                        "b": item_ids[start_b + b],
                        "both": counts,
                    }
                )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_SETS):
                yield from count_block_pairs(
                    batch.column("items").slice(start, _BLOCK_SETS)
                )

    return (
        sets.select("items")
        .mapInArrow(count_partition_pairs, "a bigint, b bigint, both bigint")
        .groupBy("a", "b")
        .agg(F.sum("both").alias("both"))
    )


def _size_and_signature() -> list[Column]:
    """Return the aggregates that compute a set's size and signature from its `item` rows."""
    bit = f"pmod(hash(item), {64 * len(_SIGNATURE_COLUMNS)})"
    words = [
        expr(f"bit_or(if({bit} DIV 64 = {word}, shiftleft(1L, {bit} % 64), 0L))").alias(
            name
        )
        for word, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    return [count("*").cast("int").alias("size"), *words]


def _passes_signature_filter(threshold: float) -> Column:
    """Return a predicate that is false only if `own` and `other` differ too much to be similar."""
    hamming_distance = expr(
        " + ".join(
            f"bit_count(own.{word} ^ other.{word})" for word in _SIGNATURE_COLUMNS
        )
    )
    max_distance = (
        expr("own.size + other.size") * ((1 - threshold) / (1 + threshold))
        + _ROUNDING_TOLERANCE
    )
    return hamming_distance <= max_distance


def _tiled_skew_join(own: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Join `own` and `other` on `keys`, distributing skewed keys across tasks.

    Each side of a key is salted into strips, and each strip is replicated to join with every strip
    of the opposite side.
    """

    def count_strips(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            ceil(count("*") / _TILE_SETS).alias(f"{side}_strips")
        )

    strip_counts = prepare_lookup_table(
        count_strips(own, "own").join(count_strips(other, "other"), keys)
    )
    tile_keys = [*keys, "own_strip", "other_strip"]

    def partition_by_tile(df: DataFrame, side: str, opposite: str) -> DataFrame:
        salted = (
            df.join(strip_counts, keys)
            .withColumn(f"{side}_strip", pmod(xxhash64("set_id"), f"{side}_strips"))
            .withColumn(
                f"{opposite}_strip",
                expr(f"explode(sequence(0, {opposite}_strips - 1))"),
            )
        )
        return spread(salted, *tile_keys).alias(side)

    return partition_by_tile(own, "own", "other").join(
        partition_by_tile(other, "other", "own"), tile_keys
    )


def _assign_shards(members: DataFrame) -> DataFrame:
    """Assign each eligible set a `key` and a shard (`shelf`). A hot key can span several shards."""
    item_ranks = prepare_lookup_table(
        with_position(members.groupBy("item").count(), ["count", "item"])
    )
    keyed_sets = (
        members.where("eligible")
        .join(item_ranks, "item")
        .groupBy("set_id", "size")
        .agg(
            min_by("item", "position").alias("key"), F.min("position").alias("position")
        )
    )
    running_totals = with_running_aggregates(
        keyed_sets, [], ["position", "set_id"], F.sum, filled=col("size")
    )
    (total_items,) = running_totals.agg(F.sum("size")).first()
    items_per_shard = min(
        max((total_items or 0) // _NUM_SHARDS, _MIN_SHARD_ITEMS), _MAX_SHELF_ITEMS
    )
    shard_expr = f"(filled - size) DIV {items_per_shard} AS shelf"
    return materialize(running_totals.selectExpr("set_id", "key", shard_expr))


def _make_tile_subset_search(largest: bool, proper: bool) -> Callable:
    """Build an Arrow function that finds which candidates each probe set in a tile contains.

    Candidates have a `key` and probe sets do not. Each item gets a bitmap with one bit per probe
    set. The bitwise AND of a candidate's item bitmaps gives the probe sets that contain it, so each
    operation checks 64 of them.
    """

    def explode_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()

    def match_block(
        probe_items: pa.Array, candidate_items: pa.Array, num_codes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_codes, code_indices = np.unique(
            candidate_items.flatten().to_numpy(), return_inverse=True
        )
        # Bitmap row 0 is reserved for items that appear in no candidate.
        code_to_row = np.zeros(num_codes, np.int32)
        code_to_row[unique_codes] = np.arange(1, len(unique_codes) + 1)
        (probe_rows, probe_codes), num_words = (
            explode_lists(probe_items),
            len(probe_items) // 64 + 1,
        )
        bitmaps = np.zeros((len(unique_codes) + 1, num_words), "<i8")
        np.add.at(
            bitmaps.ravel(),
            code_to_row[probe_codes] * num_words + (probe_rows >> 6),
            1 << (probe_rows & 63),
        )
        matches = np.bitwise_and.reduceat(
            bitmaps[code_indices + 1], candidate_items.offsets.to_numpy()[:-1]
        )
        subset_idx, word_idx = np.nonzero(matches)
        match_bits = np.unpackbits(
            matches[subset_idx, word_idx].view(np.uint8), bitorder="little"
        )
        bit_positions = np.flatnonzero(match_bits.view(bool))
        return (
            word_idx[bit_positions >> 6] * 64 + (bit_positions & 63),
            subset_idx[bit_positions >> 6],
        )

    def find_pairs(
        probes: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        dictionary = pc.unique(pc.list_flatten(candidates["items"]))

        def encode_items(table: pa.Table) -> pa.Array:
            lists = table["items"].combine_chunks()
            codes = pc.index_in(lists.values, dictionary).fill_null(len(dictionary))
            return pa.ListArray.from_arrays(lists.offsets, codes)

        probe_items = encode_items(probes)
        candidate_items = encode_items(candidates)
        sizes = candidates["size"].to_numpy()
        keys = pc.index_in(candidates["key"], dictionary).to_numpy()
        key_counts = np.bincount(keys, minlength=len(dictionary) + 1)
        # Each pass has its own range of slots, one per probe set. Sparse keys share the first pass.
        key_offsets = np.where(
            key_counts > _SETS_PER_KEY,
            np.arange(1, len(key_counts) + 1) * len(probe_items),
            0,
        )
        probe_rows, probe_codes = explode_lists(probe_items)
        slots = np.sort(
            (key_offsets[probe_codes] + probe_rows)[key_counts[probe_codes] > 0]
        )
        pass_offsets = key_offsets[keys]
        slots = slots[np.diff(slots, prepend=-1) > 0]
        for offset in np.unique(pass_offsets):
            pass_probes = (
                slots[
                    slice(*np.searchsorted(slots, [offset, offset + len(probe_items)]))
                ]
                - offset
            )
            pass_candidates = np.flatnonzero(pass_offsets == offset)
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(sizes[pass_candidates]) // _BITMAP_ITEMS)
                )
                + 1
            )
            for start in range(0, len(pass_probes), _BITMAP_SETS):
                probe_block = pass_probes[start : start + _BITMAP_SETS]
                probe_block_items = probe_items.take(probe_block)
                for candidate_block in np.split(pass_candidates, split_points):
                    probe_idx, subset_idx = match_block(
                        probe_block_items,
                        candidate_items.take(candidate_block),
                        len(key_counts),
                    )
                    yield probe_block[probe_idx], candidate_block[subset_idx]

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        probes, candidates = tile.filter(tile["key"].is_null()), tile.filter(
            tile["key"].is_valid()
        )
        candidates = candidates.sort_by(
            [("size", "descending"), ("set_id", "ascending")]
        )
        (probe_ids, probe_sizes, until), (subset_ids, subset_sizes, since) = (
            [table[name].to_numpy() for name in ("set_id", "size", "time")]
            for table in (probes, candidates)
        )

        def to_record_batch(
            probe_idx: np.ndarray, subset_idx: np.ndarray
        ) -> pa.RecordBatch:
            set_ids = probe_ids[probe_idx].astype(np.int64)
            matched_ids = subset_ids[subset_idx].astype(np.int64)
            columns = {
                "set_id": set_ids,
                "subset_id": matched_ids,
                "subset_size": subset_sizes[subset_idx],
            }
            return pa.record_batch(columns)

        best_subset_idx = np.full(len(probes), len(candidates))
        for probe_idx, subset_idx in find_pairs(probes, candidates):
            is_valid = ~(since[subset_idx] > until[probe_idx])
            if proper:
                is_valid &= subset_sizes[subset_idx] < probe_sizes[probe_idx]
            if largest:
                np.minimum.at(
                    best_subset_idx, probe_idx[is_valid], subset_idx[is_valid]
                )
            else:
                yield to_record_batch(probe_idx[is_valid], subset_idx[is_valid])
        matched_probes = np.flatnonzero(best_subset_idx < len(candidates))
        yield to_record_batch(matched_probes, best_subset_idx[matched_probes])

    return search_tile


def _with_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add both sizes and the exact number of `shared` items to pairs of set ids."""
    # Side `a` can be a huge set that appears in many pairs. Join it last to avoid copying it.
    for side in ("b", "a"):
        pairs = pairs.join(
            sets.select("set_id", "items").toDF(side, f"items_{side}"), side
        )
    return pairs.selectExpr(
        "a",
        "b",
        "size(items_a) AS size_a",
        "size(items_b) AS size_b",
        "size(array_intersect(items_a, items_b)) AS shared",
    )
