"""Tiled set similarity comparison using the bitmap filter of Sandes, Teodoro and Melo (2020).

A cell is a group of candidate sets in the same size band. Each cell is compared in tiles of bounded
size. A tile emits at most one link or count per set instead of every matching pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtally.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from coldtally.llm.joins import join_skewed_groups
from coldtally.operators.graph import connected_components
from coldtally.storage.scratch import pin, unpin

CELL_KEYS = ["leader", "band"]

#: Target number of sets per block, reduced if the block would exceed 2^20 shingles.
BLOCK_SETS = 128


def size_band(size: Column) -> Column:
    """Return the bit length of ``size``, which buckets sizes into power-of-two bands."""
    return F.length(F.bin(size))


def find_similar_components(
    cells: DataFrame, sets: DataFrame, min_percent: int, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a similar node in one of its cells.

    Nearly all cells fit in one tile. Oversized cells are first hashed into blocks with two seeds,
    which connects large near-duplicate clusters in linear time. Only sets outside the cell's largest
    component are then compared with all the others, two blocks per tile, so no link is missed.
    """
    count_blocks = partial(_num_blocks, block_sets=block_sets)
    cell_sizes = pin(
        cells.groupBy(*CELL_KEYS).agg(F.count("*").alias("members")), like=cells
    )
    with_sizes = join_skewed_groups(cells, cell_sizes, CELL_KEYS, "members")
    num_blocks = count_blocks("members")
    block_ids = F.array_distinct(
        F.array(_assign_block(0, num_blocks), _assign_block(1, num_blocks))
    )
    singletons = with_sizes.withColumn("component", F.col("node"))
    components = connected_components(_links(singletons, block_ids, sets, min_percent))
    if cell_sizes.filter(num_blocks > 1).isEmpty():
        unpin(cell_sizes)
        return components

    oversized = with_sizes.filter(num_blocks > 1).join(components, "node", "left")
    current_component = F.coalesce("component", "node").alias("component")
    oversized = pin(oversized.select(*CELL_KEYS, "node", current_component), like=cells)
    unresolved = pin(
        oversized.groupBy(*CELL_KEYS, "component")
        .count()
        .groupBy(*CELL_KEYS)
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.sum("count").alias("members"),
        )
        .filter("members > main.count"),
        like=cells,
    )
    residual_blocks = count_blocks(F.expr("members - main.count"))
    main_blocks = count_blocks("main.count")
    in_main = F.expr("component = main.component")
    block_id = F.when(
        in_main, residual_blocks + _assign_block(2, main_blocks)
    ).otherwise(_assign_block(2, residual_blocks))
    other_block_ids = F.sequence(
        F.lit(0),
        F.when(in_main, residual_blocks).otherwise(residual_blocks + main_blocks) - 1,
    )
    block_pairs = F.transform(
        F.array_remove(other_block_ids, block_id),
        lambda b: F.sort_array(F.array(block_id, b)),
    )
    new_links = pin(
        _links(
            join_skewed_groups(oversized, unresolved, CELL_KEYS, "members"),
            block_pairs,
            sets,
            min_percent,
        )
    )
    if not new_links.isEmpty():
        prev_components = components
        components = connected_components(
            new_links.union(prev_components.select("node", "component"))
        )
        unpin(prev_components)
    unpin(cell_sizes, oversized, unresolved, new_links)
    return components


def count_linked_duplicates(
    cells: DataFrame, sets: DataFrame, min_percent: int, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Sum the ``copies`` of similar sets as ``linked`` for every ``node`` with at least one link.

    Each pair of blocks in a cell forms a tile. Sets that share several cells are counted only in
    the first, so per-tile counts can be summed without materializing any pairs.
    """
    # Bands are below 64, so this ID is unique per cell.
    cell_id = F.col("leader") * 64 + F.col("band")
    cells_by_node = cells.groupBy("node").agg(F.collect_list(cell_id).alias("cells"))
    cell_sizes = cells.groupBy(*CELL_KEYS).agg(F.count("*").alias("members"))
    num_blocks = _num_blocks("members", block_sets)
    block_id = _assign_block(0, num_blocks)
    tiles = F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda b: F.sort_array(F.array(block_id, b)),
    )
    earlier_cells = F.filter("cells", lambda cell: cell < cell_id)

    def count_tile_links(tile: pa.Table) -> pa.Table:
        link_counts = _count_links(tile, min_percent)
        return pa.table({"node": tile["node"], "linked": link_counts}).filter(
            link_counts > 0
        )

    return (
        join_skewed_groups(cells, cell_sizes, CELL_KEYS, "members")
        .join(sets.join(cells_by_node, "node"), "node")
        .withColumns({"block": block_id, "earlier": earlier_cells})
        .select(
            *CELL_KEYS,
            "node",
            "copies",
            "block",
            "earlier",
            "shingles",
            tiles.alias("tile")
        )
        .withColumn("tile", F.explode("tile"))
        .groupBy(*CELL_KEYS, "tile")
        .applyInArrow(count_tile_links, "node bigint, linked bigint")
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
    )


def _count_links(tile: pa.Table, min_percent: int) -> np.ndarray:
    """Sum the copies of each set's matches in a tile, skipping pairs counted by other tiles."""
    sets, earlier_cells = (
        tile[name].combine_chunks() for name in ("shingles", "earlier")
    )
    copies, block_ids = (tile[name].to_numpy() for name in ("copies", "block"))
    values = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    link_counts = np.zeros(len(sizes), np.int64)
    bitmaps = build_bitmap_signatures(values, offsets, tile["band"][0].as_py())
    cell_ids = earlier_cells.flatten().to_numpy()
    parent_indices = offsets_to_parent_indices(earlier_cells.offsets.to_numpy())
    first_block, second_block = tile["tile"][0].as_py()

    for i in range(1, len(sizes)):
        should_compare = (block_ids != block_ids[i]) | (first_block == second_block)
        should_compare[
            parent_indices[np.isin(cell_ids, cell_ids[parent_indices == i])]
        ] = False
        candidates = np.flatnonzero(should_compare[:i])
        upper_bounds = overlap_upper_bounds(bitmaps, sizes, i, candidates)
        candidates = candidates[
            _meets_jaccard_threshold(sizes, min_percent, upper_bounds, i, candidates)
        ]

        probe = sets[i].values.to_numpy()
        candidate_values = values[concat_ranges(offsets[candidates], sizes[candidates])]
        is_shared = (
            probe.take(np.searchsorted(probe, candidate_values), mode="clip")
            == candidate_values
        )
        overlaps = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )
        matches = candidates[
            _meets_jaccard_threshold(sizes, min_percent, overlaps, i, candidates)
        ]
        link_counts[matches] += copies[i]
        link_counts[i] += copies[matches].sum()
    return link_counts


def _num_blocks(count: Column | str, block_sets: int) -> Column:
    sets_per_block = F.greatest(
        F.least(F.pow(2, 20 - F.col("band")), F.lit(block_sets)), F.lit(2)
    )
    return F.ceil(F.try_divide(count, sets_per_block))


def _assign_block(seed: int, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "node"), num_blocks)


def _meets_jaccard_threshold(
    sizes: np.ndarray,
    percent: int,
    shared: np.ndarray | int,
    own: int,
    others: np.ndarray | int,
) -> np.ndarray:
    return 100 * shared >= percent * (sizes[own] + sizes[others] - shared)


def _links(
    members: DataFrame, tiles: Column, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Explode cell members into ``tiles`` and link components with similar sets in each tile."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        components = tile["component"].to_numpy()
        band = tile["band"][0].as_py()
        links = np.array(
            find_spanning_links(shingles, components, band, min_percent), np.int64
        )
        return pa.table(list(links.reshape(-1, 2).T), ["node", "other"])

    return (
        members.join(sets, "node")
        .select(*CELL_KEYS, F.explode(tiles).alias("tile"), "component", "shingles")
        .groupBy(*CELL_KEYS, "tile")
        .applyInArrow(find_tile_links, "node bigint, other bigint")
    )


def find_spanning_links(
    sets: pa.ListArray, components: np.ndarray, band: int, min_percent: int
) -> list[tuple[int, int]]:
    """Link each component to the smallest component ID reachable through similar sets."""
    values = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    roots = components.copy()
    bitmaps = build_bitmap_signatures(values, offsets, band)
    arrays = np.split(values, offsets[1:-1])
    meets_threshold = partial(_meets_jaccard_threshold, sizes, min_percent)

    for i in range(1, len(sizes)):
        candidates = np.flatnonzero(roots[:i] != roots[i])
        upper_bounds = overlap_upper_bounds(bitmaps, sizes, i, candidates)
        passes_filter = meets_threshold(upper_bounds, i, candidates)
        for j in candidates[passes_filter][np.argsort(-upper_bounds[passes_filter])]:
            min_root, max_root = sorted([roots[i], roots[j]])
            if min_root != max_root and meets_threshold(
                intersection_size(arrays[i], arrays[j]), i, j
            ):
                roots[roots == max_root] = min_root
    return sorted({link for link in zip(components, roots) if link[0] != link[1]})


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty arrays."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def build_bitmap_signatures(
    values: np.ndarray, offsets: np.ndarray, band: int
) -> np.ndarray:
    """Build a bitmap per set, sized to at least four bits per shingle; each shingle sets one bit."""
    width = max(4 << band, 64)
    bits = np.zeros((len(offsets) - 1, width), bool)
    bits[offsets_to_parent_indices(offsets), values & (width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_upper_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, own: int, others: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of set ``own`` with each set in ``others``.

    A bit set in only one of two bitmaps implies at least one shingle unique to that set.
    """
    own_only_bits = np.bitwise_count(bitmaps[own] & ~bitmaps[others]).sum(
        axis=1, dtype=np.int64
    )
    other_only_bits = np.bitwise_count(bitmaps[others] & ~bitmaps[own]).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(sizes[own] - own_only_bits, sizes[others] - other_only_bits)
