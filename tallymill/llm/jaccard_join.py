"""An exact self-join of documents on the Jaccard similarity of their word shingles.

PartEnum signatures group the sets into cells (:mod:`tallymill.llm.jaccard_candidates`). This module
compares the sets in each cell in *tiles* of bounded size, spreading a large cell across many tasks.

Near-duplicate grouping takes two passes. The first splits each cell into blocks, replicates its
central node to every block and keeps a spanning forest of the edges found. This connects a large
cluster of near duplicates in linear time. The second compares only the nodes outside a split cell's
largest component with the rest of that cell, so that no edge is missed. Shingles are compared by
their 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallymill.llm.batches import Ragged
from tallymill.llm.columns import unique_column_name
from tallymill.llm.jaccard_candidates import (
    Candidates,
    unpack_shingle_sets,
    find_candidates,
)
from tallymill.llm.partenum import PartEnum
from tallymill.operators.components import connected_components, relabel_nodes
from tallymill.runtime.scratch import release, write_scratch_table
from tallymill.runtime.session import parallelism
from tallymill.runtime.tasks import map_partitions

BLOCK_WEIGHT = 1 << 19
# A set's weight is its shingle count plus this overhead, which also bounds the sets per block.
_SET_WEIGHT = 1024
_MAX_MATRIX_CELLS = 1 << 22
_TILE_KEYS = ["cell", "row", "block"]

EdgeSelector = Callable[[np.ndarray], Iterable[tuple[int, int]]]


def find_near_duplicate_groups(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold``, and ``component_id`` is the smallest id in the connected component. A text
    with no words matches nothing. Rows with duplicate ids are compared like any others. Rows with a
    null id are included, and get a null component if every id in their group is null.
    ``block_weight`` controls the tile size and does not affect the result.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    candidates = find_candidates(docs_df, width, scheme)
    blocks_df = _assign_blocks(candidates.members, block_weight)

    def find_components(tiles_df: DataFrame) -> DataFrame:
        return connected_components(
            _find_similarity_edges(
                tiles_df, candidates.nodes, scheme.threshold, _select_spanning_edges
            )
        )

    is_central_node = col("node") == col("cell")
    target_blocks = when(is_central_node, _index_sequence("n_blocks")).otherwise(
        array("block")
    )
    first_pass_df = find_components(
        blocks_df.withColumn("row", lit(0)).withColumn("block", explode(target_blocks))
    )

    split_cells_df = write_scratch_table(
        relabel_nodes(blocks_df.where(col("n_blocks") > 1), "label", first_pass_df)
    )
    largest_component = F.max(struct("weight", "label"))
    unresolved_cells_df = (
        split_cells_df.groupBy("cell", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            largest_component["label"].alias("largest"),
            ceil((F.sum("weight") - largest_component["weight"]) / block_weight).alias(
                "n_rows"
            ),
        )
    )
    unresolved_cells_df = write_scratch_table(
        unresolved_cells_df.where(col("n_rows") > 0)
    )
    second_pass_df = find_components(
        _build_tiles(
            split_cells_df.join(unresolved_cells_df, "cell"),
            col("label") != col("largest"),
        )
    )

    labels_df = candidates.nodes.select("digest", col("node").alias("label"))
    groups_df = _assign_group_ids(
        candidates,
        relabel_nodes(
            relabel_nodes(labels_df, "label", first_pass_df), "label", second_pass_df
        ),
    )
    release(
        *candidates,
        blocks_df,
        first_pass_df,
        split_cells_df,
        unresolved_cells_df,
        second_pass_df,
    )
    return groups_df.select(
        "doc_id", "n_shingles", col("first_id").alias("component_id")
    )


def find_similar_pairs(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs, not just the spanning edges :func:`find_near_duplicate_groups` uses.

    Documents with identical sets form an equivalence class, identified by its smallest id. The first
    DataFrame has each row's ``doc_id`` and ``class_id``; the second has ``left_id`` and ``right_id``
    for each pair of similar classes. Edge cases are handled as in :func:`find_near_duplicate_groups`.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    candidates = find_candidates(docs_df, width, scheme)
    blocks_df = _assign_blocks(candidates.members, block_weight)
    classes_df = _assign_group_ids(
        candidates, candidates.nodes.select("digest", col("node").alias("label"))
    )
    class_ids_df = write_scratch_table(
        classes_df.select("label", "first_id").dropna().distinct()
    )
    class_blocks_df = blocks_df.join(class_ids_df, "label").withColumns(
        {"label": "first_id", "n_rows": "n_blocks"}
    )
    edges_df = _find_similarity_edges(
        _build_tiles(class_blocks_df, lit(True)),
        candidates.nodes,
        scheme.threshold,
        _select_all_edges,
    )
    pair_cols = least("src", "dst").alias("left_id"), greatest("src", "dst").alias(
        "right_id"
    )
    pairs_df = write_scratch_table(edges_df.select(*pair_cols).distinct())
    release(*candidates, blocks_df, class_ids_df)
    return classes_df.select("doc_id", col("first_id").alias("class_id")), pairs_df


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share a retained id, the one whose text sorts first is kept. Ties are broken by a
    hash of the other columns, so the result is deterministic. Rows with a null id are dropped.
    """
    groups_df = find_near_duplicate_groups(docs_df, width, threshold)
    canonical_ids_df = write_scratch_table(
        groups_df.where(col("doc_id") == col("component_id")).select("doc_id")
    )
    rank_col = unique_column_name(docs_df, "place")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("text"), rank_col
    )
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    canonical_df = docs_df.join(
        canonical_ids_df, docs_df["doc_id"] == canonical_ids_df["doc_id"], "semi"
    ).withColumn(rank_col, tiebreaker)
    return (
        canonical_df.withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _assign_blocks(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Return a scratch table of each cell's nodes hashed into ``n_blocks`` blocks, labelled by node id."""
    # Cap each weight at half a block so that even very large sets can be compared with each other.
    weight = least(col("n_shingles") + _SET_WEIGHT, lit(block_weight // 2))
    weighted_df = members_df.withColumn("weight", weight)
    n_blocks = ceil(F.sum("weight") / block_weight).alias("n_blocks")
    large_cells_df = write_scratch_table(
        weighted_df.groupBy("cell").agg(n_blocks).where(col("n_blocks") > 1)
    )
    with_block_counts_df = weighted_df.join(large_cells_df, "cell", "left").fillna(
        {"n_blocks": 1}
    )
    block_id = pmod(xxhash64("node"), col("n_blocks"))
    blocks_df = write_scratch_table(
        with_block_counts_df.withColumns({"block": block_id, "label": col("node")})
    )
    release(large_cells_df)
    return blocks_df


def _build_tiles(blocks_df: DataFrame, is_probe: Column) -> DataFrame:
    """Hash the nodes matching ``is_probe`` into ``n_rows`` tile rows and pair each with every block."""
    probe_df = (
        blocks_df.where(is_probe)
        .withColumn("row", pmod(xxhash64("node"), col("n_rows")))
        .withColumn("block", explode(_index_sequence("n_blocks")))
    )
    return probe_df.unionByName(
        blocks_df.withColumn("row", explode(_index_sequence("n_rows")))
    )


def _find_similarity_edges(
    tiles_df: DataFrame,
    nodes_df: DataFrame,
    threshold: Fraction,
    select_edges: EdgeSelector,
) -> DataFrame:
    """Return edges between the labels of similar sets, as chosen per tile by ``select_edges``."""

    def compare_within_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, key=lambda row: row[: len(_TILE_KEYS)]):
            label_by_set = {shingles: label for *_, label, shingles in tile}
            labels = list(label_by_set.values())
            if len(set(labels)) > 1:
                for left, right in select_edges(
                    _build_adjacency_matrix(
                        unpack_shingle_sets(list(label_by_set)), threshold
                    )
                ):
                    if labels[left] != labels[right]:
                        yield labels[left], labels[right]

    shingles_df = nodes_df.select("node", "shingles")
    tile_shingles_df = tiles_df.join(shingles_df, "node").select(
        *_TILE_KEYS, "label", "shingles"
    )
    partitioned_df = tile_shingles_df.repartition(
        parallelism(tiles_df.sparkSession), *_TILE_KEYS
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(*_TILE_KEYS),
        compare_within_tiles,
        "src long, dst long",
    )


def _build_adjacency_matrix(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of similar sets. Intersections are matrix products over shared shingles."""
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_shingles = Ragged(shingle_ids, sets.counts).where(is_shared[shingle_ids])
    rows = shared_shingles.owners()
    columns = (np.cumsum(is_shared) - 1)[shared_shingles.values]
    n_sets = len(sets.counts)
    n_columns = int(is_shared.sum())

    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // n_sets
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    union_sizes = sets.counts[:, None] + sets.counts - intersection_sizes
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _select_all_edges(linked: np.ndarray) -> Iterable[tuple[int, int]]:
    return zip(*np.nonzero(np.triu(linked, 1)), strict=True)


def _select_spanning_edges(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield edges from each connected component's root to its other nodes, using breadth-first search."""
    unvisited = np.ones(len(linked), bool)
    for root in np.flatnonzero(linked.any(axis=1)):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
            yield from ((root, node) for node in frontier)


def _assign_group_ids(candidates: Candidates, labels_df: DataFrame) -> DataFrame:
    """Add each document's set ``label``, if any, and the smallest id with that label as ``first_id``."""
    labelled_df = write_scratch_table(
        candidates.documents.join(labels_df, "digest", "left")
    )
    grouped = labelled_df.where(col("label").isNotNull()).groupBy("label")
    min_ids_df = write_scratch_table(grouped.agg(F.min("doc_id").alias("first_id")))
    joined_df = labelled_df.join(min_ids_df, "label", "left")
    return joined_df.withColumn("first_id", coalesce("first_id", "doc_id"))
