"""Write-then-read round trips of the writers (rows made up for the test)."""

import os

from quadrant.sources.sinks import export_tsv, materialize, read_csv, write_csv

SCHEMA = "userid long, title string, rating double"
ROWS = [(1, "  padded title ", 4.5), (2, None, None), (3, "comma, inside", 0.0), (4, "", 1.5)]


def _key(r):
    return (r[0], r[1] or "", -1.0 if r[2] is None else r[2])


def test_tsv_export_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "tsv")
    export_tsv(df, path)
    back = read_csv(spark, path, SCHEMA, sep="\t", null_value="\\N").collect()
    got = sorted((tuple(r) for r in back), key=_key)
    want = sorted(ROWS, key=_key)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert got[0][1] == "  padded title " and got[1][1] is None and got[1][2] is None
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert "\\N" in text


def test_csv_append_and_single_file(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "csv")
    write_csv(df, path, single_file=True)
    write_csv(df, path, mode="append")
    back = read_csv(spark, path, SCHEMA).collect()
    assert len(back) == 2 * len(ROWS)
    assert sum(1 for r in back if r.title == "comma, inside") == 2
    assert sum(1 for r in back if r.title == "  padded title ") == 2


def test_named_results(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    view = materialize(df, "round_trip_view")
    assert view.count() == 4 and spark.sql("SELECT count(*) FROM round_trip_view").first()[0] == 4
    table = materialize(df, "round_trip_table", kind="table", path=os.path.join(scratch, "t"))
    assert sorted(r.userid for r in table.collect()) == [1, 2, 3, 4]
