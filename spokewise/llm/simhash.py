"""Near-duplicate document detection using SimHash and pivot-based filtering.

A distance table stores the Hamming distance from each distinct fingerprint to a set of reference
fingerprints (pivots). By the triangle inequality, the largest per-pivot difference is a lower bound on the
distance between two fingerprints, so pairs are pruned using the table before exact distances are computed.

Pivot distances cluster around 32, which makes them unsuitable for range partitioning. The table is instead
partitioned into cells by matching bit blocks, which bounds the size of every cell without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spokewise.llm.corpus import KEY_COLUMNS, identity, row_as_struct
from spokewise.operators.components import connected_components
from spokewise.operators.graph import Graph, endpoints
from spokewise.plans.joins import lookup_join, salted_join
from spokewise.plans.ranking import top_k
from spokewise.plans.staging import stage, stage_table

_SEED = 42
_FINGERPRINT_BITS = 64
# Batch sizes that limit how much data a task processes at once.
_SHINGLES_PER_BATCH = 2**16
_CELLS_PER_BATCH = 256


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42). Only A-Z is
    lowercased, and every occurrence of a shingle is counted. Text shorter than ``shingle_words`` is
    treated as a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            (_compute_fingerprint(item.as_py(), shingle_words) for item in encoded),
            pa.int64(),
        )

    return fingerprint_udf(text)


def compute_pivot_distances(fingerprints_df: DataFrame, pivots: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its Hamming ``distances`` to fixed pseudo-random pivots."""
    distance_exprs = (
        f"tinyint(bit_count(fingerprint ^ xxhash64('pivot', {i})))"
        for i in range(pivots)
    )
    distinct_df = fingerprints_df.select("fingerprint").dropna().distinct()
    return distinct_df.selectExpr(
        "fingerprint", f"array({', '.join(distance_exprs)}) AS distances"
    )


def _split_mask_round_robin(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin into an array of ``num_blocks`` masks."""
    single_bits = expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % num_blocks == block_index)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_block_mask)


def _assign_bounded_cells(
    distances_df: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Replicate rows into cells so that every pair within ``max_distance`` shares at least one cell.

    The bits that vary within an oversized cell are divided into ``max_distance + 1`` blocks. A close pair
    must match on at least one whole block, so the cell is split once per block. This repeats until every
    cell has at most ``max_cell`` rows or varies in at most ``max_distance`` bits.
    """
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    must_split = (col("members") > max_cell) & (bit_count("varying") > max_distance)
    block_masks = _split_mask_round_robin(col("varying"), max_distance + 1).alias(
        "blocks"
    )
    subcell_id = xxhash64(
        "cell", "block", col("fingerprint").bitwiseAND(col("block"))
    ).alias("cell")

    pending_df = stage_table(distances_df.withColumn("cell", lit(0).cast("long"))).frame
    completed_dfs = []
    while True:
        cell_stats_df = pending_df.groupBy("cell").agg(
            F.count("*").alias("members"), varying_bits
        )
        oversized_cells = stage(
            cell_stats_df.where(must_split).select("cell", block_masks)
        )
        if not oversized_cells.rows:
            return reduce(DataFrame.unionByName, completed_dfs, pending_df)
        completed_dfs.append(lookup_join(pending_df, oversized_cells, ["cell"], "anti"))
        exploded_df = lookup_join(pending_df, oversized_cells, ["cell"]).withColumn(
            "block", explode("blocks")
        )
        pending_df = stage_table(
            exploded_df.select("fingerprint", "distances", subcell_id)
        ).frame


def _find_close_pairs(
    cell_ids: np.ndarray, distances: np.ndarray, hashes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the same-cell pairs within ``max_distance`` as a ``(2, n)`` array of indexes.

    Inputs must be sorted by cell, then by distance to the first pivot.
    """
    pairs, left = [], np.arange(len(cell_ids))
    for offset in count(1):
        left = left[left + offset < len(cell_ids)]
        left = left[cell_ids[left + offset] == cell_ids[left]]
        left = left[distances[left + offset, 0] - distances[left, 0] <= max_distance]
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1)
            <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
            <= max_distance
        ]
        pairs.append(np.stack([verified, verified + offset]))
        if not len(left):
            return np.hstack(pairs)


def _find_component_roots(num_nodes: int, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, treating ``pairs`` as edges."""
    roots = np.arange(num_nodes)
    while np.diff(pair_roots := roots[pairs], axis=0).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    *,
    pivots: int = 32,
    max_cell: int = 512,
) -> DataFrame:
    """Build ``src``/``dst`` edges that connect near-duplicate fingerprints.

    The edges give the same connected components as linking every pair within ``max_distance``, but each
    cell emits at most one edge per member. ``pivots`` and ``max_cell`` affect performance, not the components.
    """
    if max_distance < 0 or pivots < 1:
        raise ValueError("max_distance must not be negative, and there must be a pivot")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CELLS_PER_BATCH):
                member_lists = batch["members"].slice(start, _CELLS_PER_BATCH)
                cell_ids = np.repeat(
                    np.arange(len(member_lists)), member_lists.value_lengths()
                )
                distances = (
                    member_lists.flatten()
                    .field("distances")
                    .flatten()
                    .to_numpy()
                    .reshape(-1, pivots)
                )
                hashes = member_lists.flatten().field("fingerprint").to_numpy()
                pairs = _find_close_pairs(
                    cell_ids, distances, hashes.view(np.uint64), max_distance
                )
                roots = hashes[_find_component_roots(len(hashes), pairs)]
                yield pa.record_batch(
                    {"src": hashes[roots != hashes], "dst": roots[roots != hashes]}
                )

    cells_df = _assign_bounded_cells(
        compute_pivot_distances(fingerprints_df, pivots), max_distance, max_cell
    )
    members = sort_array(collect_list(struct("distances", "fingerprint"))).alias(
        "members"
    )
    candidate_cells_df = (
        cells_df.groupBy("cell").agg(members).where(size("members") > 1)
    )
    return candidate_cells_df.select("members").mapInArrow(
        generate_edges, "src long, dst long"
    )


def _assign_duplicate_groups(
    df: DataFrame, shingle_words: int, max_distance: int, max_cell: int
) -> DataFrame:
    """Return each row's identity columns, ``fingerprint`` and ``group`` (its component's minimum fingerprint)."""
    hashes_df = stage_table(
        df.select(
            "doc_id", *identity(), simhash("text", shingle_words).alias("fingerprint")
        )
    ).frame
    edges_df = stage(
        build_fingerprint_edges(hashes_df, max_distance, max_cell=max_cell)
    ).frame
    groups_df = connected_components(Graph(endpoints(edges_df), edges_df)).selectExpr(
        "id AS fingerprint", "group_id"
    )
    joined_df = lookup_join(hashes_df, groups_df, ["fingerprint"], "left")
    return joined_df.withColumn("group", coalesce("group_id", "fingerprint"))


def near_duplicate_groups(
    df: DataFrame, *, shingle_words: int = 3, max_distance: int = 2, max_cell: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Documents are linked if their full-text fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the component, or null if all its IDs are null. Null and
    empty texts share fingerprint 0. Duplicate rows are counted individually, other columns are ignored, and
    empty input produces empty output. Fingerprints are deduplicated before the search, so any number of
    exact copies is searched only once.
    """
    members_df = _assign_duplicate_groups(df, shingle_words, max_distance, max_cell)
    agg_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    labeled_df = salted_join(members_df, stage_table(agg_df).frame, ["group"])
    return labeled_df.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    df: DataFrame, *, shingle_words: int = 3, max_distance: int = 2, max_cell: int = 512
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken
    deterministically by row content.
    """
    members_df = _assign_duplicate_groups(df, shingle_words, max_distance, max_cell)
    min_keys_df = (
        members_df.groupBy("group")
        .agg(F.min(struct(*KEY_COLUMNS)).alias("first"))
        .select("first.*")
    )
    keyed_df = df.select(*identity(), row_as_struct())
    deduplicated_df = top_k(
        keyed_df, KEY_COLUMNS, [to_json(col("row").dropFields("text"))], 1
    )
    return deduplicated_df.join(min_keys_df, list(KEY_COLUMNS), "semi").select("row.*")
