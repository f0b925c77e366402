import random
from itertools import pairwise

from fleettrail.operators import graphs, zones
from tests.support import make_df


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(1000), 300)
    chains = nodes[:250], nodes[250:298], nodes[298:]
    pairs = [(7, 7)] + [pair for chain in chains for pair in pairwise(chain)]
    edges = make_df(spark, {"a": "bigint", "b": "bigint"}, pairs)
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert sorted(map(tuple, graphs.connected_components(edges).collect())) == expected


def test_cells_connect_diagonally_and_across_grid_blocks(spark):
    v_shape = [(x, abs(x) - 1) for x in range(-100, 100)]
    vertical_line = [(0, y) for y in range(3, 200)]
    groups = v_shape, vertical_line, [(31, -32), (32, -33)], [(34, -33)]
    cells = make_df(
        spark,
        {"cell_x": "bigint", "cell_y": "bigint"},
        [cell for group in groups for cell in group],
    )
    expected = sorted((*cell, *min(group)) for group in groups for cell in group)
    assert sorted(map(tuple, zones.label_connected_cells(cells).collect())) == expected


def test_serpentine_path_across_service_area_is_one_zone(spark):
    grid = spark.range(800 * 500).selectExpr(
        "id % 800 AS cell_x", "id DIV 800 AS cell_y"
    )
    path_cells = grid.filter("cell_y % 2 = 0 OR cell_x = if(cell_y % 4 = 1, 799, 0)")
    assert zones.label_connected_cells(path_cells).groupBy(
        "zone_x", "zone_y"
    ).count().collect() == [(0, 0, 200_250)]


def test_shortest_paths_handles_long_paths_and_breaks_ties_by_fewest_hops(spark):
    chain = [(stop, stop + 1, 10) for stop in range(20)]
    extra_edges = [(0, 2, 20), (0, 14, 141), (5, 0, 1)]
    edges = make_df(
        spark,
        {"source": "bigint", "target": "bigint", "cost": "bigint"},
        chain + extra_edges,
    )
    paths = graphs.shortest_paths(
        edges, make_df(spark, {"origin": "bigint"}, [(0,), (99,)]), max_cost=150
    )
    expected = [(0, stop, 10 * stop, stop - (stop >= 2)) for stop in range(16)]
    assert sorted(map(tuple, paths.collect())) == [*expected, (99, 99, 0, 0)]
