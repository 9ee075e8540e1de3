"""Near-duplicate clustering with weighted MinHash LSH and weighted Jaccard verification.

Identical shingle sets are deduplicated first. The rest are grouped into candidate components,
connected by shared band keys, and verified in tiles of bounded size, so each set is shuffled once
per tile instead of once per pair. A tile compares two sets only while they are in different
clusters, and emits one edge per set.

Documents built from the same template share bands without being near duplicates. An exact prefix
filter avoids both comparing such sets and shuffling them to each other's tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from vulnscope.llm.arrays import expand_ranges, lengths_to_offsets, unpack_lists
from vulnscope.llm.expressions import text_or_empty
from vulnscope.llm.prefixes import (
    WeightedPrefixes,
    compute_prefix_keys,
    min_overlap_fraction,
)
from vulnscope.llm.shingle_sets import build_weighted_sets
from vulnscope.llm.tallies import BLOCK_BYTES
from vulnscope.llm.weighted_sampling import Banding
from vulnscope.operators.graphs import (
    connected_components,
    build_star_edges,
    with_component,
)
from vulnscope.operators.ordering import top_k_per_group
from vulnscope.operators.placement import prepare_lookup_table, prepare_for_skew_join
from vulnscope.session import materialize, stage_as_parquet

# Fixed per-set overhead, in shingles, so that many small sets cannot overfill a tile.
_ROW_OVERHEAD_SHINGLES = 100
# Number of sets replicated to every tile of a large component to merge clusters across tiles.
_MAX_REPRESENTATIVES = 16
# Compare each set with a few candidates first, then apply the prefix filter if many remain.
_FIRST_TRIES, _WORTH_FILTERING = 4, 32


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: Banding = Banding(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = 1_000_000,
) -> DataFrame:
    """Return each input row's `doc_id` and `class_id`, the minimum id among its near duplicates.

    Two documents are linked if they share a band and the weighted Jaccard similarity of their
    TF-IDF weighted shingles is at least `threshold`. Clusters are the transitive closure of these
    links. Buckets are not capped: every pair that shares a band either ends up in the same cluster
    or is found to be below the threshold.

    Words are split on ASCII whitespace and compared case-insensitively. A text with fewer than
    `shingle_words` words is a single shingle, so all null, empty and blank texts form one cluster.
    Rows with the same id share a cluster. Rows with a null id are not clustered and get a null
    `class_id`. A very long text is still a single set, held in full by one task. Empty input
    returns no rows, and other columns are not read.
    """
    doc_id = col(id_column).cast("bigint")
    text = lower(text_or_empty(text_column))
    valid_docs = docs.where(doc_id.isNotNull())
    sets = build_weighted_sets(
        valid_docs, doc_id, text, shingle_words, threshold, banding, block_bytes
    )
    sets = stage_as_parquet(sets, "shingle-sets")

    canonical_ids = sets.groupBy("fingerprint").agg(F.min("id").alias("original"))
    id_mapping = materialize(
        sets.select("id", "fingerprint", "bands", "size").join(
            prepare_for_skew_join(canonical_ids), "fingerprint"
        )
    )
    verified_edges = _build_verified_edges(
        id_mapping.where("id = original"), sets, threshold, tile_shingles
    )
    edges = verified_edges.union(id_mapping.select("id", "original")).toDF("a", "b")
    return with_component(
        docs.select(doc_id.alias("doc_id")), "doc_id", edges, "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the minimum-id row of each `near_duplicate_classes` cluster, with all its columns.

    Rows with the same id and text are deduplicated, using a hash of all columns as the tiebreaker.
    Otherwise, rows with a null id are kept, as are distinct texts that share the minimum id. The
    texts are shuffled again only if the list of ids to drop is large.
    """
    clusters = near_duplicate_classes(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicate_ids = prepare_lookup_table(
        clusters.groupBy("doc_id")
        .agg(
            count("*").alias("rows"), expr("any(NOT doc_id <=> class_id) AS is_surplus")
        )
        .where("is_surplus OR rows > 1")
    )
    rows = docs.select(struct("*").alias("row"))
    row_id = col("row")[id_column]
    row_text = col("row")[text_column]
    join_condition = row_id.eqNullSafe(col("doc_id"))
    repeated_rows = rows.join(
        duplicate_ids.where("NOT is_surplus"), join_condition
    ).select("row", "doc_id", sha2(row_text, 256).alias("digest"))
    deduplicated = top_k_per_group(
        repeated_rows, ["doc_id", "digest"], [xxhash64(to_json("row"))], 1
    )
    return (
        rows.join(duplicate_ids, join_condition, "left_anti")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _build_verified_edges(
    distinct_sets: DataFrame, sets: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return edges between distinct sets that connect all verified pairs.

    Almost every candidate component (`home`) fits in one tile. Larger ones are first verified
    within each tile, which merges a large group of near duplicates into one core cluster in linear
    time. Each set is then sent only to the tiles where its prefix overlaps that of another cluster.
    """
    bands = distinct_sets.select("id", "fingerprint", explode("bands").alias("band"))
    roots = connected_components(build_star_edges(bands, "id", ["band"]))
    components = roots.toDF("id", "home").union(roots.select("root", "root").distinct())
    members = distinct_sets.join(components, "id").select(
        "id", "fingerprint", "size", "home"
    )
    members = materialize(_assign_tiles(members, ["home"], tile_shingles))

    def verify_tile_pairs(assignments: DataFrame) -> DataFrame:
        """Verify the sets in each cell, an unordered (`tile`, `other`) pair within a component."""
        cells = (
            assignments.select("id", "fingerprint", "home", "tile", "other")
            .join(sets, ["id", "fingerprint"])
            .withColumn("cell", sort_array(array("tile", "other")))
            .select(
                "home", "cell", "tile", "id", "bands", "total", "shingles", "weights"
            )
            .groupBy("home", "cell")
        )
        return cells.applyInArrow(
            lambda cell: _link_similar_sets_in_cell(cell, threshold),
            "a bigint, b bigint",
        )

    multi_tile_members = members.where("tiles > 1")
    representatives = top_k_per_group(
        multi_tile_members, ["home"], ["fingerprint"], _MAX_REPRESENTATIVES
    ).drop("position")
    representatives = representatives.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    edges = verify_tile_pairs(
        members.unionByName(representatives).withColumn("other", col("tile"))
    )
    if multi_tile_members.isEmpty():
        return edges
    edges = materialize(edges)
    multi_tile_sets = sets.join(
        multi_tile_members.select("id", "fingerprint"),
        ["id", "fingerprint"],
        "left_semi",
    )
    keys = stage_as_parquet(compute_prefix_keys(multi_tile_sets, threshold), "prefixes")
    return edges.union(
        verify_tile_pairs(
            _plan_cross_tile_comparisons(multi_tile_members, keys, edges, tile_shingles)
        )
    )


def _plan_cross_tile_comparisons(
    members: DataFrame, keys: DataFrame, links: DataFrame, tile_shingles: int
) -> DataFrame:
    """Reassign each component's tiles and list the `other` tiles to compare each set against.

    The core (largest) cluster gets negative tile ids and is never compared with itself. A set is
    replicated at most once per candidate, regardless of component size, and at most once per tile,
    regardless of bucket size.
    """
    member_edges = links.join(members.select(col("id").alias("a")), "a", "left_semi")
    clustered = with_component(
        members.drop("tile", "tiles"), "id", member_edges, "class"
    )
    core_clusters = (
        clustered.groupBy("home", "class")
        .count()
        .groupBy("home")
        .agg(F.max(struct("count", "class"))["class"].alias("core"))
    )
    flagged = clustered.join(prepare_for_skew_join(core_clusters), "home").withColumn(
        "inside", expr("class = core")
    )
    tiled = _assign_tiles(flagged, ["home", "inside"], tile_shingles)
    tiled = materialize(tiled.withColumn("tile", expr("if(inside, -1 - tile, tile)")))
    prefix_rows = tiled.join(keys, ["id", "fingerprint"]).select(
        *tiled.columns, inline("keys")
    )

    # The first shingle shared by two similar sets is a leading shingle of at least one of them.
    join_keys = ["home", "key", "side", "other_leads"]
    prefix_index = (
        prefix_rows.withColumnsRenamed(
            {"inside": "side", "leads": "other_leads", "tile": "other"}
        )
        .groupBy(*join_keys, "other")
        .agg(F.min("class").alias("least"), F.max("class").alias("greatest"))
    )
    return (
        prefix_rows.withColumn(
            "side", expr("explode(if(inside, array(false), array(false, true)))")
        )
        .withColumn(
            "other_leads", expr("explode(if(leads, array(false, true), array(true)))")
        )
        .join(prepare_lookup_table(prefix_index), join_keys)
        .where("least != class OR greatest != class")
        .select("id", "fingerprint", "home", "tile", "other")
        .distinct()
    )


def _assign_tiles(
    members: DataFrame, group_columns: list[str], tile_shingles: int
) -> DataFrame:
    """Add each group's required tile count (`tiles`) and each set's hash-assigned `tile`."""
    num_tiles = ceil(F.sum(col("size") + _ROW_OVERHEAD_SHINGLES) / tile_shingles).alias(
        "tiles"
    )
    with_tile_counts = members.join(
        prepare_for_skew_join(members.groupBy(*group_columns).agg(num_tiles)),
        group_columns,
    )
    return with_tile_counts.withColumn("tile", pmod(xxhash64("id"), "tiles"))


def _link_similar_sets_in_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Cluster the sets in a tile or tile pair and link each to the minimum id in its cluster."""
    cell = cell.sort_by("id")
    ids, tiles, totals = (cell[name].to_numpy() for name in ("id", "tile", "total"))
    bands = unpack_lists(cell["bands"])[0].reshape(len(ids), -1)
    prefixes = WeightedPrefixes(cell, threshold)
    overlap_fraction = min_overlap_fraction(threshold)
    weights = prefixes.weights
    starts = prefixes.offsets[:-1]
    sizes = np.diff(prefixes.offsets)
    shingles, shingle_indices = np.unique(prefixes.shingles, return_inverse=True)
    max_overlap = np.add.reduceat(weights, starts)
    is_single_tile = tiles.min() == tiles.max()

    clusters = np.arange(len(ids))
    row_weights = np.zeros(len(shingles))
    for row in range(1, len(ids)):
        min_overlap = overlap_fraction * (totals[:row] + totals[row])
        can_match = np.minimum(max_overlap[:row], max_overlap[row]) >= min_overlap
        candidates = np.flatnonzero(
            can_match & (is_single_tile | (tiles[:row] != tiles[row]))
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        row_slice = slice(starts[row], starts[row] + sizes[row])
        row_weights[shingle_indices[row_slice]] = weights[row_slice]

        # Start with a small batch, since one match skips all other comparisons with that cluster.
        batch_size = _FIRST_TRIES
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            entries = expand_ranges(starts[batch], sizes[batch])
            min_weights = np.minimum(
                row_weights[shingle_indices[entries]], weights[entries]
            )
            matches = batch[
                np.add.reduceat(min_weights, lengths_to_offsets(sizes[batch])[:-1])
                >= min_overlap[batch]
            ]
            if len(matches):
                clusters_to_merge = np.append(clusters[matches], clusters[row])
                clusters[np.isin(clusters, clusters_to_merge)] = clusters_to_merge.min()
                candidates = candidates[clusters[candidates] != clusters[row]]
            if batch_size == _FIRST_TRIES and len(candidates) > _WORTH_FILTERING:
                candidates = candidates[prefixes.partners(row)[candidates]]
            batch_size *= 8
        row_weights[shingle_indices[row_slice]] = 0

    is_linked = ids[clusters] != ids
    return pa.table({"a": ids[is_linked], "b": ids[clusters][is_linked]})
