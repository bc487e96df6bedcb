from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.tiles import connect_in_tiles, assign_tiles
from tests.support import to_multiset

PART_SIZE = 16


def make_single_group(
    spark: SparkSession, size: int, guest_expr: str = "false"
) -> tuple[DataFrame, DataFrame]:
    """Build the nodes and block assignments for one group spanning ``size / PART_SIZE`` parts."""
    ids = spark.range(size, numPartitions=3)
    return (
        ids.selectExpr("id AS node", "id AS first_id", "1L AS copies"),
        ids.selectExpr(
            "0 AS block",
            "id AS node",
            f"1D / {PART_SIZE} AS load",
            f"{guest_expr} AS guest",
        ),
    )


def find_group_components(
    spark: SparkSession, size: int, has_edge
) -> tuple[DataFrame, int]:
    """Return the connected components of one group and the number of pairwise comparisons."""
    comparisons = spark.sparkContext.accumulator(0)

    def find_edges(tile):
        nodes = tile.members["node"].to_numpy()
        for rows, columns, candidate_mask in tile.panels(1000):
            left, right = np.nonzero(candidate_mask)
            left = left + rows.start
            right = right + columns.start
            comparisons.add(len(left))
            edge_mask = has_edge(nodes[left], nodes[right])
            yield left[edge_mask], right[edge_mask]

    return (
        connect_in_tiles(*make_single_group(spark, size), ["block"], find_edges),
        comparisons.value,
    )


@pytest.mark.parametrize(
    ("size", "hosts"), [(10, 3), (20, 18), (100, 1), (100, 40), (50, 50)]
)
def test_tiles_cover_each_candidate_pair_once_and_no_tile_is_guest_only(
    spark, size, hosts
):
    tiles, pair_counts = defaultdict(list), Counter()
    for member in assign_tiles(
        make_single_group(spark, size, f"id >= {hosts}")[1], ["block"]
    ).collect():
        tiles[member.tile_row, member.tile_column].append(member)
    for (row, column), members in tiles.items():
        assert not all(member.guest for member in members)
        pair_counts.update(
            (left.node, right.node)
            for left, right in combinations(sorted(members), 2)
            if not left.guest
            and (row == column or left.in_second_part != right.in_second_part)
        )
    assert pair_counts == Counter(
        pair for pair in combinations(range(size), 2) if pair[0] < hosts
    )


def test_near_duplicate_clique_is_connected_with_linear_comparisons(spark):
    size = 4000
    components, comparisons = find_group_components(
        spark, size, lambda left, right: left != right
    )
    assert to_multiset(components) == to_multiset([(node, 0) for node in range(size)])
    assert comparisons < 2 * PART_SIZE * size


def test_finds_sparse_edges_missed_by_initial_passes(spark):
    def has_edge(left, right):
        low = np.minimum(left, right)
        high = np.maximum(left, right)
        same_clique = (high < 200) & (low // 120 == high // 120)
        bridge = (low == 7) & (high == 150)
        isolated_edge = (low == 210) & (high == 290)
        return same_clique | bridge | isolated_edge | (low == 3) & (high == 250)

    expected = [(node, 0) for node in (*range(200), 250)] + [(210, 210), (290, 210)]
    assert to_multiset(find_group_components(spark, 300, has_edge)[0]) == to_multiset(
        expected
    )
