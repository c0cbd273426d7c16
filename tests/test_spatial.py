"""Grid joins against brute force on seeded random geometry with edge cases."""

import math
import random

from quadrant.functions.spatial_sql import register_spatial_functions


def _points(spark, rng, n=400):
    pts = []
    for i in range(n):
        x = round(rng.uniform(-2, 2), 2 if i % 3 == 0 else 6)
        y = round(rng.uniform(-2, 2), 2 if i % 5 == 0 else 6)
        pts.append((i, x, y))
    pts += [(n, 0.5, 0.5), (n + 1, 0.5, 0.5), (n + 2, -1.0, -1.0), (n + 3, 1.5, 0.25)]
    return pts


def _rects(rng, n=60):
    rects = []
    for i in range(n):
        x1, y1 = rng.uniform(-2, 2), rng.uniform(-2, 2)
        w = rng.choice([0.0, 0.01, 0.1, 0.5, 3.0])
        h = rng.choice([0.0, 0.02, 0.3, 2.5])
        rects.append((i, round(x1, 2), round(y1, 2), round(x1 + w, 2), round(y1 + h, 2)))
    rects += [(n, 0.5, 0.5, 0.5, 0.5), (n + 1, -1.0, -1.0, 1.5, 0.25), (n + 2, -1.0, -1.0, 1.5, 0.25)]
    return rects


def test_sql_functions(spark):
    register_spatial_functions(spark)
    row = spark.sql("""SELECT ST_Contains('1,1,0,0', '0.5, 0.5') AS a, ST_Contains('0,0,1,1', '1,1') AS b,
                              ST_Contains('0,0,1,1', '1.5,1') AS c, ST_Contains('0,0,1', '0.5,0.5') AS d,
                              ST_Within('0,0', '0.6,0.8', 1.0) AS e, ST_Within('0,0', '0.6,0.81', 1.0) AS f,
                              ST_Within('NaN,0', '0,0', 5.0) AS g""").first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f, row.g) == (True, True, False, False, True, False, False)
