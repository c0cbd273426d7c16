from quadrant.functions.parsing import folded_text
from quadrant.plans.text_files import text_file_load
from quadrant.sources import text_files as T
from quadrant.sources.tables import SCHEMAS, read_table


def test_fields_survive_with_quotes_breaks_and_empty_lines(spark, scratch):
    rows = [('"1,2', None, 'a "b"\tc'), (None, None, None), ("3,4\r\n", "x;y", "'"), ("", " ", "é")]
    T.write_lines(spark.createDataFrame(rows, "point string, category string, name string"), T.POINTS, f"{scratch}/p")
    found = T.read_fields(spark, f"{scratch}/p", T.POINTS).collect()
    assert sorted(map(tuple, found)) == sorted([('"1,2', "", 'a "b" c'), ("", "", ""), ("3,4  ", "x;y", "'"), ("", " ", "é")])
    T.write_lines(spark.createDataFrame([(None,), ("",), ("1::2::3::4",)], "line string"), T.RATINGS, f"{scratch}/r")
    assert T.read_fields(spark, f"{scratch}/r", T.RATINGS).count() == 3
    assert [tuple(r) for r in T.load_ratings(spark, f"{scratch}/r").collect()] == [(1, 2, 3.0, 4)]
    spark.createDataFrame([("7;2024-01-01 00:00:00",)], "value string").write.text(f"{scratch}/short")
    assert T.read_fields(spark, f"{scratch}/short", T.TRIPS).first().pickup_point is None


def test_report_counts_every_line(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    found = {(r.file, r.column_name): r for r in text_file_load(spark, folder, scratch).collect()}
    assert len(found) == 13
    for file, table in {"ratings": "rating_feed", "points": "places", "rectangles": "zones", "trips": "trips"}.items():
        assert {r.lines for k, r in found.items() if k[0] == file} == {read_table(spark, folder, table).count()}
    stored = spark.read.parquet(f"{scratch}/tables/trips")
    assert found["trips", "x"].loaded == stored.count() and {"pickup_ts", "vendor", "fare_amount"} <= set(stored.columns)
    # January to March 2024
    assert 1704067200 <= found["trips", "pickup_ts"].min_value <= found["trips", "pickup_ts"].max_value < 1711929600
    assert "line" in SCHEMAS["rating_feed"].names


def test_case_and_white_space_are_folded(spark):
    texts = ["İ  x", "ΟΔΟΣ", "a 　B\u0085c", " \t", "É", "​Z", "ẞ"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", folded_text("t").alias("t")).collect()
    assert [r.t for r in sorted(found)] == ["i̇ x", "οδος", "a b c", "", "é", "​z", "ß"]
