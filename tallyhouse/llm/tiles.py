"""Find links within arbitrarily large groups using memory-bounded, tiled pairwise comparison.

Each group is split into blocks that fit in memory, and a tile compares one block with itself or
with another. Pairs are never materialized as rows: for each member, a tile emits a link count and
one representative node that the member is connected to.

Counting links requires every tile of a group. Finding only the connected components does not,
since members that are already connected need no comparison.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import SLICE_BYTES, release_memory, get_shuffle_partitions
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize_as_parquet

Pairs = tuple[np.ndarray, np.ndarray]


class Tile(NamedTuple):
    """The ``members`` of one or two blocks; the second, if any, starts at row ``second_part``."""

    members: pa.Table
    second_part: int

    def panels(self, pairs_per_panel: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield row slices, column slices and masks that cover each pair of the tile once."""
        size = len(self.members)
        is_probe = self.members["guest"].to_numpy()
        panel_height = max(1, pairs_per_panel // size)
        for start in range(0, self.second_part, panel_height):
            rows = slice(start, min(start + panel_height, self.second_part))
            columns = slice(
                start + 1 if self.second_part == size else self.second_part, size
            )
            upper_tri = np.arange(rows.start, rows.stop)[:, None] < np.arange(
                columns.start, size
            )
            yield rows, columns, upper_tri & ~(is_probe[rows, None] & is_probe[columns])


PairFinder = Callable[[Tile], Iterator[Pairs]]


def assign_tiles(seats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each group membership into one row per tile it belongs to.

    Each row of ``seats`` assigns a ``node`` to the group identified by ``keys``; ``load`` is the
    fraction of a block it occupies. Nodes flagged ``guest`` are probe-only and are never compared
    with each other. If they do not fit in the build (non-probe) blocks, they get separate blocks
    that are paired only with the build blocks.
    """
    build_blocks = ceil(F.sum(when(~col("guest"), col("load"))))
    probe_blocks = ceil(F.sum(when(col("guest"), col("load"))))
    probes_overflow = ceil(F.sum("load")) > build_blocks
    groups = (
        seats.groupBy(*keys)
        .agg(
            build_blocks.alias("host_parts"),
            coalesce(when(probes_overflow, probe_blocks), lit(0)).alias("guest_parts"),
            _has_pairs(),
        )
        .where("has_pairs")
    )
    n_build = col("host_parts")
    n_probe = col("guest_parts")
    node_hash = xxhash64("node")
    in_probe_block = col("guest") & (n_probe > 0)
    block = when(in_probe_block, n_build + pmod(node_hash, n_probe)).otherwise(
        pmod(node_hash, n_build)
    )
    n_paired_blocks = when(in_probe_block, n_build).otherwise(n_build + n_probe)
    return (
        lookup_join(seats, groups, keys)
        .withColumn("other_part", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(*keys, "node", "guest", *_tile_coordinates(block, col("other_part")))
    )


def link_in_tiles(
    nodes: DataFrame, seats: DataFrame, keys: Sequence[str], find_links: PairFinder
) -> DataFrame:
    """Return the link count ``n_links`` and the ``component_id`` of each linked ``node``.

    Each row of ``nodes`` represents ``copies`` duplicates whose smallest ID is ``first_id``. Its
    other columns are passed to ``find_links``, which yields pairs of row indices within a tile. A
    link counts once per copy of the neighbor. A component's ID is the smallest ID it contains.
    """
    links = _compare_within_tiles(nodes, assign_tiles(seats, keys), keys, find_links)
    return _attach_component_ids(links, connected_components(_to_edges(links)))


def connect_in_tiles(
    nodes: DataFrame, seats: DataFrame, keys: Sequence[str], find_links: PairFinder
) -> DataFrame:
    """Like ``link_in_tiles`` without ``n_links``, in linear time for mutual near-duplicates.

    A multi-block group is first hash-partitioned twice with different salts, and each block is
    compared only with itself. The largest resulting component is then marked probe-only for the
    full tiled pass. This skips only pairs known to be connected, so the components are exact.
    """
    group_sizes = seats.groupBy(*keys).agg(
        ceil(F.sum("load")).alias("parts"), _has_pairs()
    )
    seats = materialize_as_parquet(
        lookup_join(seats, group_sizes.where("has_pairs"), keys)
    )
    block = col("deal") * col("parts") + pmod(xxhash64("node", "deal"), col("parts"))
    diagonal_tiles = seats.withColumn(
        "deal", explode(sequence(lit(0), (col("parts") > 1).cast("int")))
    ).select(*keys, "node", "guest", *_tile_coordinates(block, block))
    initial_links = _compare_within_tiles(nodes, diagonal_tiles, keys, find_links)
    components = connected_components(_to_edges(initial_links))

    large_groups = _mark_largest_component_probe_only(
        seats.where(col("parts") > 1), components, keys
    )
    extra_links = _compare_within_tiles(
        nodes, assign_tiles(large_groups, keys), keys, find_links
    )
    if not extra_links.isEmpty():
        known_edges = components.selectExpr("node AS a", "component AS b")
        components = connected_components(known_edges.union(_to_edges(extra_links)))
    return _attach_component_ids(initial_links.union(extra_links), components).drop(
        "n_links"
    )


def _mark_largest_component_probe_only(
    seats: DataFrame, components: DataFrame, keys: Sequence[str]
) -> DataFrame:
    seats = lookup_join(seats, components, ["node"], "left")
    largest_components = (
        seats.where(col("component").isNotNull())
        .groupBy(*keys, "component")
        .count()
        .groupBy(*keys)
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    is_probe = coalesce(col("component") == col("largest"), lit(False)).alias("guest")
    return materialize_as_parquet(
        lookup_join(seats, largest_components, keys, "left").select(
            *keys, "node", "load", is_probe
        )
    )


def _has_pairs() -> Column:
    return ((count("*") > 1) & ~bool_and("guest")).alias("has_pairs")


def _tile_coordinates(block: Column, other_block: Column) -> list[Column]:
    return [
        least(block, other_block).alias("tile_row"),
        greatest(block, other_block).alias("tile_column"),
        (block > other_block).alias("in_second_part"),
    ]


def _compare_within_tiles(
    nodes: DataFrame, tiles: DataFrame, keys: Sequence[str], find_links: PairFinder
) -> DataFrame:
    """Return the link count and union-find ``root`` of each linked member in each tile."""

    def compare_tile(members: pa.Table) -> pa.Table:
        members = members.sort_by("in_second_part")
        split_index = len(members) - int(members["in_second_part"].to_numpy().sum())
        is_missing_block = split_index == len(members) and (
            members["tile_row"][0] != members["tile_column"][0]
        )
        links = _aggregate_links(
            members, () if is_missing_block else find_links(Tile(members, split_index))
        )
        if members.nbytes > SLICE_BYTES:
            release_memory()
        return links

    tile_keys = [*keys, "tile_row", "tile_column"]
    return materialize_as_parquet(
        lookup_join(tiles, nodes, ["node"])
        # Tiles are compute-heavy for their size, so Spark must not coalesce these partitions.
        .repartition(get_shuffle_partitions(nodes), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            compare_tile, "node bigint, first_id bigint, root bigint, n_links bigint"
        )
    )


def _to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("node AS a", "root AS b")


def _attach_component_ids(links: DataFrame, components: DataFrame) -> DataFrame:
    linked = materialize_as_parquet(
        links.groupBy("node")
        .agg(F.min("first_id").alias("first_id"), F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(linked, min_ids, ["component"]).select(
        "node", "n_links", "component_id"
    )


def _aggregate_links(members: pa.Table, links: Iterator[Pairs]) -> pa.Table:
    size = len(members)
    copies = members["copies"].to_numpy()
    n_links = np.zeros(size, np.int64)
    roots = np.arange(size)
    for left, right in links:
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = _union_roots(roots, left, right)
    return (
        members.select(["node", "first_id"])
        .append_column("root", members["node"].take(roots))
        .append_column("n_links", pa.array(n_links))
        .filter(n_links > 0)
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: attach each pair's larger root to the smaller, then compress paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
