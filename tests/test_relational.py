"""Sort, join and missing-row report on made-up rows with nulls, repeats and clashes."""

from quadrant.operators import relational as R


def test_sort_orders_every_row_nulls_last(spark):
    rows = [(1, 1, 3.0, 1), (1, 2, None, 1), (2, 1, 1.0, 1), (2, 1, 1.0, 1), (3, 3, 5.0, 1), (4, 4, None, 2)]
    df = spark.createDataFrame(rows, "userid long, movieid long, rating double, timestamp long")
    got = R.parallel_sort(df.repartition(3), "rating").orderBy("position").collect()
    assert [r.position for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.rating for r in got] == [1.0, 1.0, 3.0, 5.0, None, None]
    assert R.parallel_sort(df, "rating", drop_nulls=True).count() == 4
    assert R.parallel_sort(df.where("rating > 100"), "rating").count() == 0


def test_join_keeps_every_match_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (None, 30)], "tagid long, movieid long")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "n")], "tagid long, content string")
    out = R.parallel_join(left, right, "tagid", "tagid")
    assert out.columns == ["tagid", "movieid", "tagid_right", "content"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 1, "a")] * 2 + [(1, 10, 1, "b")] * 2
    missing = R.missing_rows(left, out, "tagid")
    assert sorted((r.tagid is None, r.movieid) for r in missing.collect()) == [(False, 20), (True, 30)]
