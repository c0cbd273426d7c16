"""ST_Contains and ST_Within as SQL functions over 'x1,y1,x2,y2' and 'x,y' text.

They are SQL-bodied temporary functions: Spark inlines their expression into
the query plan, so predicates stay JVM-side and inside whole-stage codegen (no
Python round trip).  Malformed geometry gives false.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quadrant.functions.parsing import NUMBER_PATTERN


def _field(text: str, i: int) -> str:
    raw = f"regexp_replace(get(split({text}, ','), {i}), '^\\\\s+|\\\\s+$', '')"
    return (f"(CASE WHEN {raw} RLIKE '{NUMBER_PATTERN.replace(chr(92), chr(92) * 2)}' "
            f"AND abs(try_cast({raw} AS DOUBLE)) < double('inf') "
            f"THEN try_cast({raw} AS DOUBLE) END)")


def contains_sql(rect: str, point: str) -> str:
    x1, y1, x2, y2 = (_field(rect, i) for i in range(4))
    px, py = _field(point, 0), _field(point, 1)
    return (f"coalesce(least({x1}, {x2}) <= {px} AND {px} <= greatest({x1}, {x2}) "
            f"AND least({y1}, {y2}) <= {py} AND {py} <= greatest({y1}, {y2}), false)")


def within_sql(p1: str, p2: str, d: str) -> str:
    ax, ay, bx, by = _field(p1, 0), _field(p1, 1), _field(p2, 0), _field(p2, 1)
    dx, dy = f"({ax} - {bx})", f"({ay} - {by})"
    return f"coalesce(sqrt({dx} * {dx} + {dy} * {dy}) <= {d}, false)"


def register_spatial_functions(spark: SparkSession) -> None:
    """Create ST_Contains(rect, point) and ST_Within(point1, point2, d) for this session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION ST_Contains(rect STRING, point STRING) "
              f"RETURNS BOOLEAN RETURN {contains_sql('rect', 'point')}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION ST_Within(point1 STRING, point2 STRING, d DOUBLE) "
              f"RETURNS BOOLEAN RETURN {within_sql('point1', 'point2', 'd')}")
