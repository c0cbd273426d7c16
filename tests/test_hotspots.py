"""Cube statistics, neighbour weights and Getis-Ord scores on hand-built cells."""

import math

from pyspark.sql import functions as F

from quadrant.operators import hotspots as H


def _counts(spark, cells):
    return spark.createDataFrame(cells, "x int, y int, z int, n long")


def test_cell_index_rounds_down(spark):
    df = spark.createDataFrame([(40.55,), (-73.995,), (-0.001,)], "v double")
    got = [r.c for r in df.select(H.cell_index("v").alias("c")).collect()]
    assert got == [4054, -7400, -1]


def test_weights_on_a_small_cube(spark):
    cube = H.Cube(0, 2, 0, 2, 0, 2)
    cells = [(x, y, z, 1) for x in range(3) for y in range(3) for z in range(3)]
    sums = {(r.x, r.y, r.z): (r.s, r.w) for r in H.neighbourhood_sums(_counts(spark, cells), cube).collect()}
    assert sums[(1, 1, 1)] == (27, 26)
    assert sums[(0, 1, 1)] == (18, 17)
    assert sums[(0, 0, 1)] == (12, 11)
    assert sums[(0, 0, 0)] == (8, 7)
    star = {(r.x, r.y, r.z): r.w for r in
            H.neighbourhood_sums(_counts(spark, cells), cube, include_self_weight=True).collect()}
    assert star[(1, 1, 1)] == 27 and star[(0, 0, 0)] == 8


def test_thin_axis_and_empty_neighbours(spark):
    cube = H.Cube(0, 4, 0, 4, 7, 7)
    counts = _counts(spark, [(2, 2, 7, 5), (3, 2, 7, 1), (0, 0, 7, 2)])
    sums = {(r.x, r.y): (r.s, r.w) for r in H.neighbourhood_sums(counts, cube).collect()}
    assert sums[(2, 2)] == (6, 8)
    assert sums[(0, 0)] == (2, 3)
    assert len(sums) == 3


def test_statistics_and_scores_match_the_formula(spark):
    cube = H.Cube(0, 3, 0, 3, 1, 2)
    cells = [(0, 0, 1, 4), (1, 0, 1, 2), (3, 3, 2, 7), (2, 2, 2, 1)]
    counts = _counts(spark, cells)
    stats = H.cell_statistics(counts, cube).first()
    n_cells = 32
    total, squares = 14.0, 16 + 4 + 49 + 1
    mean = total / n_cells
    sd = math.sqrt(squares / n_cells - mean ** 2)
    assert stats.num_cells == n_cells
    assert math.isclose(stats.mean, mean) and math.isclose(stats.sd, sd)
    scores = {(r.x, r.y, r.z): r.score for r in H.getis_ord_scores(counts, cube).collect()}
    # cell (0, 0, 1): block sum 4 + 2, weight 2 * 2 * 2 - 1
    s, w = 6, 7
    want = (s - mean * w) / (sd * math.sqrt((n_cells * w - w * w) / (n_cells - 1)))
    assert math.isclose(scores[(0, 0, 1)], want)


def test_crowded_cell_does_not_overflow(spark):
    cube = H.Cube(0, 1, 0, 1, 1, 1)
    cells = spark.range(50_000).select(F.lit(0).alias("x"), F.lit(0).alias("y"), F.lit(1).alias("z"))
    counts = H.cell_counts(cells, cube)
    stats = H.cell_statistics(counts, cube).first()
    assert math.isclose(stats.mean, 12_500.0)
    assert math.isclose(stats.sd, math.sqrt(50_000.0 ** 2 / 4 - 12_500.0 ** 2))


def test_uniform_cube_has_null_scores(spark):
    cube = H.Cube(0, 1, 0, 1, 1, 1)
    counts = _counts(spark, [(x, y, 1, 3) for x in range(2) for y in range(2)])
    assert all(r.score is None for r in H.getis_ord_scores(counts, cube).collect())
    assert H.top_cells(H.getis_ord_scores(counts, cube)).count() == 0


def test_top_cells_breaks_ties_by_position(spark):
    scores = spark.createDataFrame([(2, 1, 1, 5.0), (1, 2, 1, 5.0), (1, 1, 2, 5.0), (9, 9, 9, 1.0),
                                    (0, 0, 0, None)], "x int, y int, z int, score double")
    got = [(r.rank, r.x, r.y, r.z) for r in H.top_cells(scores, 3).orderBy("rank").collect()]
    assert got == [(1, 1, 1, 2), (2, 1, 2, 1), (3, 2, 1, 1)]


def test_far_off_trip_has_no_cell(spark):
    trips = spark.sql("SELECT 1L AS trip_id, TIMESTAMP'2024-01-05 10:00:00' AS pickup_ts, -73.995D AS x, 40.755D AS y "
                      "UNION ALL SELECT 2L, TIMESTAMP'2024-01-05 10:00:00', 99999999999D, 1e300D")
    rows = H.assign_cells(trips).collect()
    assert [(r.trip_id, r.x, r.y, r.z) for r in rows] == [(1, -7400, 4075, 5)]
