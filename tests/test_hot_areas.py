import random

from quadrant.operators.components import connected_components
from quadrant.operators.hotspots import hot_areas


def _areas(cells):
    """Areas by flood fill."""
    left, found = dict(cells), []
    while left:
        todo, area = [min(left)], []
        while todo:
            z, x, y = cell = todo.pop()
            if cell in left:
                area.append((cell, left.pop(cell)))
                todo += [(z, x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        found.append((*min(c for c, _ in area), len(area), sum(n for _, n in area)))
    return sorted(found)


def test_areas_equal_flood_fill(spark):
    rng = random.Random(6)
    snake = [(0, x, y) for x in range(-7450, -7420) for y in ((range(4050, 4075)) if x % 2 == 0 else [4050 if x % 4 == 1 else 4074])]
    cells = {c: 3 for c in snake} | {(1, rng.randrange(40), rng.randrange(40)): rng.randrange(9) for _ in range(500)} | {(2, 5, 5): 1, (3, 5, 5): 1}
    rows = [(x, y, z, n, 2.576) for (z, x, y), n in cells.items()] + [(5, 6, 2, 50, 2.575), (6, 6, 3, 50, None)]
    found = hot_areas(spark.createDataFrame(rows, "x int, y int, z int, n long, score double"), 2.576)
    assert sorted(map(tuple, found.collect())) == _areas(cells)
    assert (0, -7450, 4050, len(snake), 3 * len(snake)) in _areas(cells)
    assert hot_areas(found.sparkSession.createDataFrame(rows[:0], "x int, y int, z int, n long, score double"), 1.0).count() == 0


def test_long_chain_in_random_order(spark):
    nodes = random.Random(1).sample(range(10**6), 700)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (-5, -5), (-7, -6), (-6, -7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {n: min(nodes) for n in nodes} | {-7: -7, -6: -7}
