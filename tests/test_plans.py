"""Plan shapes: joins that must not become nested loops, and no Python in any plan."""

import random

from quadrant.operators import hotspots as H

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbourhood_sums_are_an_aggregation(spark):
    counts = spark.createDataFrame([(0, 0, 1, 3), (1, 0, 1, 2)], "x int, y int, z int, n long")
    plan = _plan(H.neighbourhood_sums(counts))
    assert "Join" not in plan and "HashAggregate" in plan


def test_trip_parsing_is_pushed_and_pruned(spark, data_root):
    from quadrant.plans import hotspots
    plan = _plan(hotspots.cell_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<trip_id:bigint,pickup_time:string,pickup_point:string,received_at:timestamp>" in plan
    assert not any(node in plan for node in PYTHON_NODES)
