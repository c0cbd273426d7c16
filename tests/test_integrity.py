"""Constraint audits with planted violations (all rows made up for the test)."""

from quadrant.operators import integrity as I


def _tables(spark):
    return {
        "users": spark.createDataFrame([(1, "ann"), (2, None), (3, "  ")], "userid long, name string"),
        "movies": spark.createDataFrame([(1, "A"), (2, "B"), (2, "B2"), (3, None)], "movieid long, title string"),
        "genres": spark.createDataFrame([(5, "Comedy")], "genreid long, name string"),
        "taginfo": spark.createDataFrame([(1, "fun")], "tagid long, content string"),
        "ratings": spark.createDataFrame(
            [(1, 1, 4.0, 1), (1, 1, 4.0, 1), (1, 2, 9.0, 2), (1, 3, None, 3), (7, 1, 2.0, 4), (2, 2, 3.0, 5)],
            "userid long, movieid long, rating double, timestamp long"),
        "tags": spark.createDataFrame([(1, 1, 1, 1), (1, 1, 9, 1), (3, 3, 1, 1)],
                                      "userid long, movieid long, tagid long, timestamp long"),
        "hasagenre": spark.createDataFrame([(1, 5), (1, 5), (2, 25), (8, 5)], "movieid long, genreid long"),
    }


def test_violations_keys_and_orphans(spark):
    t = _tables(spark)
    v = {(r.table_name, r.column_name, r.reason): r.violations for r in I.check_violations(t).collect()}
    assert v == {("users", "name", "null"): 1, ("movies", "title", "null"): 1,
                 ("ratings", "rating", "null"): 1, ("ratings", "rating", "out_of_range"): 1}
    d = {(r.table_name, r.key_value): (r.copies, r.distinct_rows) for r in I.duplicate_keys(t).collect()}
    assert d == {("movies", "2"): (2, 2), ("ratings", "1,1"): (2, 1), ("hasagenre", "1,5"): (2, 1)}
    o = {(r.table_name, r.column_name): (r.orphan_rows, r.missing_keys) for r in I.orphan_rows(t).collect()}
    assert o[("ratings", "userid")] == (1, 1)
    assert o[("tags", "tagid")] == (1, 1)
    assert o[("hasagenre", "genreid")] == (1, 1) and o[("hasagenre", "movieid")] == (1, 1)
    assert o[("ratings", "movieid")] == (0, 0) and len(o) == 7


def test_cascade_and_constraint_load(spark):
    t = _tables(spark)
    kept = I.cascade_delete(t, t["users"].where(I.blank("name")), t["movies"].where(I.blank("title")))
    assert kept["users"].count() == 1 and kept["movies"].count() == 3
    assert sorted(r.movieid for r in kept["tags"].collect()) == [1, 1]
    assert kept["ratings"].count() == 4
    clean, rejected = I.enforce_constraints(t)
    assert sorted((r.userid, r.movieid) for r in clean["ratings"].collect()) == [(1, 1)]
    reasons = sorted(r.reason for r in rejected["ratings"].collect())
    assert reasons == ["duplicate_key", "null", "orphan", "orphan", "out_of_range"]
    assert all(t[name].count() == clean[name].count() + rejected[name].count() for name in clean)
    assert clean["hasagenre"].count() == 1
    assert clean["movies"].count() == 2
